"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import settled


def connected_components(links: DataFrame) -> DataFrame:
    """``vertex, component`` for every vertex of ``links`` (``a long, b long``) but the smallest of each component.

    ``component`` is the smallest vertex reachable. Each pass first hangs every
    vertex's larger neighbours, then its smaller ones, on its smallest
    neighbour, until each component is a star. No vertex's neighbours are ever
    gathered: minima are aggregates combined before the shuffle, and the joins
    can be split where one vertex has very many links. Self-links and links
    with a null end are ignored.
    """
    spans = settled(links.select(F.greatest("a", "b").alias("vertex"), F.least("a", "b").alias("low"))
                    .where("a is not null and b is not null and a <> b").distinct(), "component-links")
    state = _state(spans)
    while state[0]:
        both = spans.select("vertex", "low").union(spans.select("low", "vertex"))
        least = both.groupBy("vertex").agg(F.min("low").alias("least"))
        hung = (both.join(least, "vertex").where("low > vertex")
                .select(F.col("low").alias("vertex"), F.least("vertex", "least").alias("low")).distinct())
        least = hung.groupBy("vertex").agg(F.min("low").alias("least"))
        spans = settled(hung.join(least, "vertex").where("low <> least")
                        .select(F.col("low").alias("vertex"), F.col("least").alias("low"))
                        .union(least).distinct(), "component-links")
        before, state = state, _state(spans)
        if state == before:
            break
    return spans.select("vertex", F.col("low").alias("component"))


def _state(spans: DataFrame) -> tuple:
    """The number of links and a digest of them; equal when a pass changed nothing."""
    return tuple(spans.agg(F.count("*"), F.bit_xor(F.xxhash64("vertex", "low"))).first())
