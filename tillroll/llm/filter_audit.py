"""How the filters of a corpus interact: what each removes in any order, and its fair share of all removals.

Documents are counted by the filters they fail. These counts give the removals of
all 32 coalitions of filters, and differences between coalitions give every step of
every order. A filter's Shapley value is the weight it gets in the least-squares fit
of an additive model to the coalitions, each weighted by the Shapley kernel and the
weights held to the removals of all filters together. The normal equations are
solved in rationals, so the values are exact.
"""

from __future__ import annotations

import itertools
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import settled

FILTERS = "ABCDE"
#: Coalitions of filters as bit sets: bit i is the filter FILTERS[i].
COALITIONS = range(1 << len(FILTERS))
ORDERS = math.factorial(len(FILTERS))
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 50, 65, 5
SIGNS = "[#$%&*|]"
#: Filter E, which a text's copies fail.
COPY = 1 << FILTERS.index("E")
_SPACE = " \t\n\x0b\f\r"


def failed_alone(text: Column) -> Column:
    """The filters A to D that a non-null text fails, as a bit set.

    A: fewer than ``LEAST_WORDS`` words. B: of 100 words, fewer than ``LEAST_DISTINCT``
    are distinct. C: of 100 characters, more than ``MOST_CAPITALS`` are capitals A to Z.
    D: one of ``SIGNS`` occurs. Words are parted by spaces and U+0009 to U+000D.
    """
    inner = F.btrim(text, F.lit(_SPACE))
    words = F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x20\x09-\x0D]+"))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    fails = [F.size(words) < LEAST_WORDS, 100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT * F.size(words),
             100 * capitals.cast("long") > MOST_CAPITALS * F.length(text).cast("long"), text.rlike(SIGNS)]
    return sum((F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, documents, good, toxic``: documents by source and set of filters failed.

    Of equal texts, only the one with the smallest ``doc_id`` passes filter E. Copies fail
    the same other filters, so a text is combined to one row a source before it is
    shuffled, however many copies it has: all of them count as failing E, and the first is moved.
    """
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max((F.col("quality") == 1).cast("long")).alias("good"),
                                                            F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    text = F.coalesce("text", F.lit(""))
    read = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), failed_alone(text).alias("failed"),
                       F.unhex(F.sha2(text, 256)).alias("name"))
    rows = (read.join(marks, F.col("doc_id") == F.col("id"), "left")
            .select("name", "failed", "part", "doc_id", F.coalesce("good", F.lit(0)).alias("good"),
                    F.coalesce("toxic", F.lit(0)).alias("toxic")))
    sums = [F.sum(c).alias(c) for c in ("documents", "good", "toxic")]
    texts = settled(rows.groupBy("name", "failed", "part")
                    .agg(F.min(F.struct("doc_id", "part", "good", "toxic")).alias("first"), F.count("*").alias("documents"),
                         *sums[1:]), "audited-texts")
    copies = texts.groupBy("part", "failed").agg(*sums).withColumn("failed", F.col("failed") + COPY)
    first = (texts.groupBy("name", "failed").agg(F.min("first").alias("first"))
             .groupBy("first.part", "failed").agg(F.count("*").alias("documents"), F.sum("first.good").alias("good"),
                                                  F.sum("first.toxic").alias("toxic")))
    moved = first.select("part", (F.col("failed") + COPY).alias("failed"), *[(-F.col(c)).alias(c) for c in ("documents", "good", "toxic")])
    return copies.unionByName(first).unionByName(moved).groupBy("part", "failed").agg(*sums)


def shapley_weights() -> list[list[int]]:
    """For each filter, how often each coalition's removals count in its Shapley value times ``ORDERS``.

    The additive model's weights w minimise the sum over proper coalitions S of
    ``kernel(S) * (removed(S) - sum of w in S)^2`` under ``sum of w = removed(all)``.
    The solution is linear in the removals, so the equations are solved once, for each
    coalition's removals set to one and all others to none.
    """
    n, every = len(FILTERS), COALITIONS[-1]
    kernel = {s: Fraction(n - 1, math.comb(n, s.bit_count()) * s.bit_count() * (n - s.bit_count())) for s in COALITIONS[1:-1]}
    # One row for each filter's derivative, one for the constraint, whose multiplier is the last unknown.
    rows = [[sum(k for s, k in kernel.items() if s >> i & s >> j & 1) for j in range(n)] + [Fraction(1)]
            + [kernel.get(s, Fraction(0)) * (s >> i & 1) for s in COALITIONS] for i in range(n)]
    rows.append([Fraction(1)] * n + [Fraction(0)] + [Fraction(s == every) for s in COALITIONS])
    for i in range(n + 1):
        pivot = next(r for r in range(i, n + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    weights = [[x * ORDERS for x in row[n + 1:]] for row in rows[:n]]
    if any(x.denominator != 1 for row in weights for x in row):
        raise ArithmeticError("Shapley values times the number of orders are whole numbers")
    return [[int(x) for x in row] for row in weights]


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every step of every order of the filters, for each source of ``docs`` (``doc_id, source, text``).

    One row per ``part`` (the source; null counts as an empty name), ``filter_order`` and
    ``step``: documents ``kept`` after the step and ``removed`` by it, those ``redundant``
    (they fail the step's filter but went earlier), ``unique_fails`` (they fail no other
    filter), ``good_lost`` and ``toxic_lost`` (removed here, by ``labels``: ``doc_id, quality,
    toxic``), and ``shapley``, the filter's removals summed over all orders. A null text
    counts as empty. Of equal texts, one row with the smallest ``doc_id`` passes filter E,
    null before any other. Labels that repeat a document count together. No documents give no rows.
    """
    removed = F.col("failed").bitwiseAND(F.col("coalition")) != 0
    coalitions = (failure_counts(docs, labels)
                  .withColumn("coalition", F.explode(F.array(*map(F.lit, COALITIONS))))
                  .groupBy("part", "coalition")
                  .agg(F.sum("documents").alias("all"),
                       *[F.sum(F.when(removed, F.col(c)).otherwise(0)).alias(c) for c in ("documents", "good", "toxic")]))
    parts = coalitions.groupBy("part").agg(F.max("all").alias("all"), F.sort_array(
        F.collect_list(F.struct("coalition", "documents", "good", "toxic"))).alias("c"))
    shares = [sum((weight * F.col("c")[s]["documents"] for s, weight in enumerate(weights) if weight), F.lit(0))
              for weights in shapley_weights()]
    orders = F.array(*[F.lit("".join(order)) for order in itertools.permutations(FILTERS)])
    steps = (parts.select("part", "all", "c", F.array(*shares).alias("shares"), F.explode(orders).alias("filter_order"))
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step")))

    def members(letters: Column) -> Column:
        return sum((F.when(F.contains(letters, F.lit(f)), 1 << i).otherwise(0) for i, f in enumerate(FILTERS)), F.lit(0))

    own = F.substring("filter_order", F.col("step"), F.lit(1))
    steps = steps.select("*", members(F.substring("filter_order", F.lit(1), F.col("step") - 1)).alias("before"), members(own).alias("own"),
                         F.position(own, F.lit(FILTERS)).alias("filter"))
    c, after = F.col("c"), F.col("before") + F.col("own")
    lost = {name: c[after][name] - c[F.col("before")][name] for name in ("documents", "good", "toxic")}
    every = COALITIONS[-1]
    return steps.select(
        "part", "filter_order", "step", (F.col("all") - c[after]["documents"]).alias("kept"), lost["documents"].alias("removed"),
        (c[F.col("own")]["documents"] - lost["documents"]).alias("redundant"),
        (c[every]["documents"] - c[every - F.col("own")]["documents"]).alias("unique_fails"),
        lost["good"].alias("good_lost"), lost["toxic"].alias("toxic_lost"), F.element_at("shares", F.col("filter")).alias("shapley"))
