"""Exact order statistics without gathering the values.

``percentile_disc`` keeps every distinct value of a group in one aggregation
buffer, which does not fit when a column holds billions of values. Here the
k-th smallest value is found by repeated histogram narrowing: each pass counts
values per equal-width bucket of the current range (a partial aggregate, at most
``buckets`` rows reach the driver), keeps the bucket that holds rank k, and
recurses into it. Once the range holds few values, or a single value, the
exact answer is read from a per-value count.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096
FINAL_ROWS = 4096
MAX_PASSES = 64


def _values(values: DataFrame, column: str) -> DataFrame:
    return values.select(F.col(column).alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))


def _extent(band: DataFrame) -> tuple[int, float | None, float | None]:
    row = band.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    return row["n"], row["lo"], row["hi"]


def kth_smallest(values: DataFrame, column: str, k: int, buckets: int = BUCKETS,
                 extent: tuple[int, float | None, float | None] | None = None) -> float | None:
    """The k-th smallest (1-based) non-NULL value of a column, or None if out of range.

    ``values`` should be persisted by the caller: each pass rescans it.
    ``extent`` is the already known ``(count, min, max)`` of the values.
    """
    band = _values(values, column)
    rank = k
    for _ in range(MAX_PASSES):
        n, lo, hi = extent if extent is not None else _extent(band)
        extent = None
        if n == 0 or rank < 1 or rank > n:
            return None
        if lo == hi:
            return float(lo)
        if n <= FINAL_ROWS:
            counts = band.groupBy("v").count().orderBy("v").collect()
            seen = 0
            for r in counts:
                seen += r["count"]
                if seen >= rank:
                    return float(r["v"])
            return None
        width = (hi - lo) / buckets
        bucket = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)), F.lit(buckets - 1)).cast("long")
        hist = band.groupBy(bucket.alias("b")).count().orderBy("b").collect()
        seen = 0
        chosen = None
        for r in hist:
            if seen + r["count"] >= rank:
                chosen = r["b"]
                break
            seen += r["count"]
        rank -= seen
        band = band.filter(bucket == F.lit(chosen))
    raise RuntimeError("exact quantile did not converge")


def lower_quantile(values: DataFrame, column: str, q: float) -> float | None:
    """Smallest value with at least a fraction ``q`` of the values at or below it."""
    extent = _extent(_values(values, column))
    if extent[0] == 0:
        return None
    return kth_smallest(values, column, max(1, math.ceil(q * extent[0])), extent=extent)
