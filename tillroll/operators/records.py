"""Settling OCR restarts: one current record per receipt.

A receipt may have identical repeats and earlier, shorter records written
before a crash. The current record of a ``(split, idx)`` is the one with the
latest ``written_at``; among equal times, the one with most segments; a content
hash breaks any remaining tie so reruns pick the same row.

The choice is a ``max_by`` aggregate, which Spark combines map-side, so each
partition ships at most one row per receipt to the shuffle. Jobs that need only
per-receipt figures compute them where the record is read and ship those small
rows instead of the segment arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.annotation import true_total
from tillroll.functions.text import (
    LOW_CONFIDENCE,
    clean_segments,
    is_price_like,
    segment_numbers,
    trim_spaces,
)

KEY = ["split", "idx"]
ORDER = "_order"


def record_order(full: bool = False) -> Column:
    """Ordering of a receipt's records: time, then segment count, then content hash.

    The hash covers the annotation and the segment texts and confidences, read
    as ``ocr.text`` and ``ocr.conf`` so the Parquet scan can skip the boxes.
    With ``full`` (for jobs that read the boxes anyway) a hash of the whole
    record breaks the remaining ties, so exactly one record wins.
    """
    parts = [
        F.col("written_at").alias("t"),
        F.size(F.col("ocr.text")).alias("n"),
        F.xxhash64("ground_truth", F.col("ocr.text"), F.col("ocr.conf")).alias("h"),
    ]
    if full:
        parts.append(F.xxhash64("ground_truth", "ocr").alias("f"))
    return F.struct(*parts)


def latest_per_receipt(df: DataFrame, columns: list[str], order: str = ORDER) -> DataFrame:
    """Per ``(split, idx)``, the given columns of the row with the greatest order."""
    best = df.groupBy(*KEY).agg(F.max_by(F.struct(*columns), F.col(order)).alias("_best"))
    return best.select("idx", "split", *[F.col("_best")[c].alias(c) for c in columns])


def latest_records(records: DataFrame, boxes: bool = True) -> DataFrame:
    """The current record of every receipt: ``idx, split, ground_truth, ocr, written_at``.

    With ``boxes=False`` the segments keep only ``text`` and ``conf``: the scan
    skips the boxes and the settling shuffle carries far fewer bytes.
    """
    if not boxes:
        records = records.select(
            "idx", "split", "ground_truth", "written_at",
            F.arrays_zip(F.col("ocr.text").alias("text"), F.col("ocr.conf").alias("conf")).alias("ocr"))
    ordered = records.withColumn(ORDER, record_order(full=boxes))
    return latest_per_receipt(ordered, ["ground_truth", "ocr", "written_at"])


def current_records(records: DataFrame, key: list[str] = KEY) -> DataFrame:
    """The current record of every receipt and ``copies``, the rows found for its key.

    Rows that are already settled bring their ``copies`` along.
    """
    if "copies" not in records.columns:
        records = records.withColumn("copies", F.lit(1).cast("long"))
    best = records.withColumn(ORDER, record_order(full=True)).groupBy(*key).agg(
        F.max_by(F.struct("ground_truth", "ocr", "written_at"), F.col(ORDER)).alias("_best"),
        F.sum("copies").alias("copies"),
    )
    return best.select(
        "idx", "split",
        F.col("_best.ground_truth").alias("ground_truth"),
        F.col("_best.ocr").alias("ocr"),
        F.col("_best.written_at").alias("written_at"),
        "copies", *[k for k in key if k not in KEY],
    )


def upsert_current_records(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge new raw records into a current-record table keyed by ``(split, idx)``.

    A key's row is replaced when an incoming record orders higher; ``copies``
    adds the incoming rows.
    """
    fresh = incoming.withColumn("copies", F.lit(1).cast("long"))
    return current_records(fresh if current is None else current.unionByName(fresh))


def record_figures(records: DataFrame, low_confidence: float = LOW_CONFIDENCE,
                   with_confs: bool = False) -> DataFrame:
    """Per-record figures computed where the record is read, before any shuffle.

    Only segment texts and confidences are referenced, so boxes are never read.

    Columns: the key, the record order, ``truth`` (robust normalised total),
    segment counts, confidence sums, ``total_words`` (clean segments the weak
    rule labels TOTAL), and the OCR-ceiling flags ``total_exact``
    and ``total_substr`` (NULL when the record has no digit string). With
    ``with_confs`` it also keeps ``confs``, the clean segments' confidences.
    """
    narrow = records.select(
        "split", "idx", "written_at", "ground_truth",
        F.col("ocr.text").alias("_texts"), F.col("ocr.conf").alias("_confs_all"))
    order = F.struct(
        F.col("written_at").alias("t"),
        F.size("_texts").alias("n"),
        F.xxhash64("ground_truth", "_texts", "_confs_all").alias("h"),
    )
    segments = F.arrays_zip(F.col("_texts").alias("text"), F.col("_confs_all").alias("conf"))
    step1 = narrow.select(
        "split", "idx",
        order.alias(ORDER),
        true_total("ground_truth").alias("truth"),
        F.size("_texts").alias("raw_tokens"),
        clean_segments(segments).alias("_clean"),
    )
    step2 = step1.select(
        "split", "idx", ORDER, "truth", "raw_tokens",
        F.size("_clean").alias("clean_tokens"),
        F.size(F.filter("_clean", lambda s: is_price_like(trim_spaces(s["text"])))).alias("price_like"),
        F.size(F.filter("_clean", lambda s: s["conf"] < F.lit(low_confidence))).alias("low_conf"),
        F.transform("_clean", lambda s: s["conf"]).alias("_confs"),
        segment_numbers("_clean").alias("_numbers"),
    )
    has_numbers = F.size("_numbers") > 0
    cols = [
        "split", "idx", ORDER, "truth", "raw_tokens", "clean_tokens", "price_like", "low_conf",
        F.size(F.filter("_confs", lambda c: c.isNotNull())).alias("conf_n"),
        F.aggregate("_confs", F.lit(0.0), lambda acc, c: acc + F.coalesce(c, F.lit(0.0))).alias("conf_sum"),
        F.array_min("_confs").alias("conf_min"),
        F.array_max("_confs").alias("conf_max"),
        F.size(F.filter("_numbers", lambda d: d == F.col("truth"))).alias("total_words"),
        F.when(has_numbers, F.exists("_numbers", lambda d: d == F.col("truth"))).alias("total_exact"),
        F.when(has_numbers, F.exists("_numbers", lambda d: F.instr(d, F.col("truth")) > 0)).alias("total_substr"),
    ]
    if with_confs:
        cols.append(F.filter("_confs", lambda c: c.isNotNull()).alias("confs"))
    return step2.select(*cols)


FIGURES = ["truth", "raw_tokens", "clean_tokens", "price_like", "low_conf", "conf_n", "conf_sum",
           "conf_min", "conf_max", "total_words", "total_exact", "total_substr"]


def latest_figures(records: DataFrame, low_confidence: float = LOW_CONFIDENCE,
                   with_confs: bool = False) -> DataFrame:
    """Figures of each receipt's current record; only small rows are shuffled."""
    figures = record_figures(records, low_confidence, with_confs)
    columns = FIGURES + (["confs"] if with_confs else [])
    return latest_per_receipt(figures, columns)


def restart_report(records: DataFrame) -> DataFrame:
    """Per split: receipts, records, exact repeats, superseded receipts, largest gap.

    Rows are compared by a 96-bit fingerprint of their content (two independent
    hashes) together with key and time, so no segment array is shuffled.
    """
    rows = records.select(
        "split", "idx", "written_at",
        F.size("ocr").alias("n"),
        F.xxhash64("ground_truth", "ocr").alias("h1"),
        F.hash("ground_truth", "ocr").alias("h2"),
    )
    distinct_rows = rows.groupBy("split", "idx", "written_at", "n", "h1", "h2").agg(
        F.count(F.lit(1)).alias("copies"))
    per_receipt = distinct_rows.groupBy("split", "idx").agg(
        F.sum("copies").alias("records"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.max_by("n", F.struct("written_at", "n")).alias("latest_n"),
        F.min("n").alias("min_n"),
        F.max("written_at").alias("last_at"),
        F.min("written_at").alias("first_at"),
    )
    gap_hours = F.floor(
        (F.unix_micros("last_at") - F.unix_micros("first_at")) / F.lit(3_600_000_000)).cast("long")
    return per_receipt.groupBy("split").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.sum("records").cast("long").alias("records"),
        (F.sum("records") - F.sum("distinct_records")).cast("long").alias("exact_repeats"),
        F.count_if(F.col("min_n") < F.col("latest_n")).alias("superseded"),
        F.coalesce(F.max(gap_hours), F.lit(0)).cast("long").alias("late_hours_max"),
    )
