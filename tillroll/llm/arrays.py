"""Running totals over array columns, and the places of pattern matches, in native expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements scanned together. Growing an array copies it, so long arrays are scanned in chunks.
CHUNK = 256


def running(values: Column, kind: str, merge: Callable[[Column, Column], Column]) -> Column:
    """For each element, the elements up to it merged; ``merge`` is associative and ``kind`` the elements' type."""
    none = F.array().cast(f"array<{kind}>")

    def grow(done: Column, x: Column) -> Column:
        return F.concat(done, F.array(F.when(F.size(done) == 0, x).otherwise(merge(F.get(done, F.size(done) - 1), x))))

    chunks = F.transform(F.sequence(F.lit(1), F.size(values), F.lit(CHUNK)),
                         lambda at: F.aggregate(F.slice(values, at, CHUNK), none, grow))
    ends = F.aggregate(F.transform(chunks, lambda chunk: F.element_at(chunk, -1)), none, grow)
    before = F.concat(F.array(F.lit(None).cast(kind)), F.slice(ends, 1, F.greatest(F.size(ends) - 1, F.lit(0))))
    whole = F.flatten(F.zip_with(chunks, before, lambda chunk, start: F.when(start.isNull(), chunk).otherwise(
        F.transform(chunk, lambda x: merge(start, x)))))
    return F.when(F.size(values) > 0, whole).otherwise(none)


def located(text: Column, pattern: str, matches: Column) -> Column:
    """``start, end`` of each of the pattern's ``matches`` in the text, in code points, the end exclusive.

    The text is split at the matches; lengths of gaps and matches add up to the places.
    """
    gaps = F.slice(F.split(text, pattern, -1), 1, F.greatest(F.size(matches), F.lit(1)))
    ends = running(F.zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match)), "int", lambda a, b: a + b)
    spans = F.zip_with(ends, matches, lambda end, match: F.struct((end - F.length(match)).alias("start"), end.alias("end")))
    return F.when(F.size(matches) > 0, spans).otherwise(F.array().cast("array<struct<start:int,end:int>>"))
