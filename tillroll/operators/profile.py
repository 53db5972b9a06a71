"""Corpus profiles over current OCR records and labelled words.

Record-level figures come from ``latest_figures``, one small row per receipt,
and are summed in a single aggregate; only the exact median needs the
confidences themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.quantiles import lower_quantile

QUARTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def corpus_counts(figures: DataFrame) -> DataFrame:
    """Records, raw and clean tokens, receipts with tokens, price-like tokens, parsed totals."""
    return figures.agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("raw_tokens"), F.lit(0)).cast("long").alias("raw_tokens"),
        F.coalesce(F.sum("clean_tokens"), F.lit(0)).cast("long").alias("clean_tokens"),
        F.count_if(F.col("clean_tokens") > 0).alias("receipts_with_tokens"),
        F.coalesce(F.sum("price_like"), F.lit(0)).cast("long").alias("price_like"),
        F.count_if(F.col("truth").isNotNull()).alias("parsed_totals"),
    )


def confidence_summary(figures: DataFrame) -> DataFrame:
    """Unrounded mean, minimum and maximum confidence over clean tokens, and their count."""
    return figures.agg(
        F.try_divide(F.sum("conf_sum"), F.sum("conf_n")).alias("conf_mean"),
        F.min("conf_min").alias("conf_min"),
        F.max("conf_max").alias("conf_max"),
        F.coalesce(F.sum("conf_n"), F.lit(0)).cast("long").alias("conf_n"),
    )


def approx_median(figures_with_confs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median of the clean confidences (rank error at most n/accuracy)."""
    confs = figures_with_confs.select(F.explode("confs").alias("conf"))
    return confs.agg(F.percentile_approx("conf", 0.5, accuracy).alias("conf_median"))


def exact_lower_median(figures_with_confs: DataFrame) -> float | None:
    """Smallest clean confidence with at least half the confidences at or below it."""
    confs = figures_with_confs.select(F.explode("confs").alias("conf")).persist()
    try:
        return lower_quantile(confs, "conf", 0.5)
    finally:
        confs.unpersist()


def low_confidence_rate(figures: DataFrame, places: int | None = 1) -> DataFrame:
    """Clean tokens below the threshold, all clean tokens, and their share (rounded to ``places``)."""
    agg = figures.agg(
        F.coalesce(F.sum("low_conf"), F.lit(0)).cast("long").alias("low_conf"),
        F.coalesce(F.sum("clean_tokens"), F.lit(0)).cast("long").alias("tokens"),
    )
    pct = F.try_divide(F.col("low_conf") * F.lit(100.0), F.col("tokens"))
    return agg.withColumn("low_conf_pct", pct if places is None else F.round(pct, places))


def tokens_per_document(figures: DataFrame) -> DataFrame:
    """Mean (unrounded), minimum and maximum clean tokens over records having any."""
    some = figures.filter(F.col("clean_tokens") > 0)
    return some.agg(
        F.avg("clean_tokens").alias("tokens_mean"),
        F.min("clean_tokens").cast("long").alias("tokens_min"),
        F.max("clean_tokens").cast("long").alias("tokens_max"),
    )


def total_value_stats(figures: DataFrame) -> DataFrame:
    """Mean (unrounded), minimum and maximum of the truths read as numbers."""
    amount = F.col("truth").try_cast("double")
    return figures.filter(F.col("truth").isNotNull()).agg(
        F.avg(amount).alias("total_mean"),
        F.min(amount).alias("total_min"),
        F.max(amount).alias("total_max"),
    )


def tokens_per_receipt(words: DataFrame) -> DataFrame:
    """Receipts, mean/min/max words per receipt, and the largest receipt's share.

    Per-receipt counts are a partial aggregate, so the hot receipt costs one row
    per partition in the shuffle.
    """
    per = words.groupBy("idx").agg(F.count(F.lit(1)).alias("n"))
    agg = per.agg(
        F.count(F.lit(1)).alias("receipts"),
        F.round(F.avg("n"), 1).alias("tokens_mean"),
        F.min("n").alias("tokens_min"),
        F.max("n").alias("tokens_max"),
        F.min_by("idx", F.struct((-F.col("n")).alias("neg_n"), F.col("idx"))).alias("top_idx"),
        F.max("n").alias("_top_n"),
        F.sum("n").alias("_all"),
    )
    return agg.select("receipts", "tokens_mean", "tokens_min", "tokens_max", "top_idx",
                      F.try_divide(F.col("_top_n").cast("double"), F.col("_all")).alias("top_share"))


def approx_quantiles(words: DataFrame, probabilities=QUARTILES, accuracy: int = 10000) -> DataFrame:
    """Row count, exact mean and approximate quantiles of ``conf`` (rank error n/accuracy)."""
    agg = words.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("conf").alias("mean"),
        F.percentile_approx("conf", list(probabilities), accuracy).alias("_q"),
    )
    names = [f"p{int(round(p * 100))}" for p in probabilities]
    return agg.select("n", "mean", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])
