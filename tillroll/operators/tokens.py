"""Token tables: one row per OCR segment of the current records.

``pos`` is the segment's 0-based place in the record's OCR output, assigned
before cleaning, so cleaned tables have gaps. All steps are narrow: they run
where the record was read, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.text import (
    LOW_CONFIDENCE,
    ascii_digits,
    is_clean,
    is_price_like,
    price_number,
    trim_spaces,
)


def explode_tokens(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per segment: ``idx, split, pos, text, conf, box`` plus ``keep`` columns.

    An empty segment list gives no rows; NULL fields are kept.
    Records whose segments carry no ``box`` (see ``latest_records``) give a
    NULL ``box``.
    """
    keep = keep or []
    has_box = "box" in records.schema["ocr"].dataType.elementType.fieldNames()
    exploded = records.select("idx", "split", *keep, F.posexplode("ocr").alias("pos", "_seg"))
    box = F.col("_seg.box") if has_box else F.lit(None).cast(schemas.BOX)
    return exploded.select(
        "idx", "split", *keep,
        F.col("pos").cast("int").alias("pos"),
        F.col("_seg.text").alias("text"),
        F.col("_seg.conf").alias("conf"),
        box.alias("box"),
    )


def clean_tokens(tokens: DataFrame) -> DataFrame:
    """Trim U+0020 spaces and drop NULL or empty texts; positions are kept."""
    return tokens.filter(is_clean("text")).withColumn("text", trim_spaces("text"))


def flag_low_confidence(tokens: DataFrame, threshold: float = LOW_CONFIDENCE) -> DataFrame:
    """Add ``low_conf = conf < threshold`` (NULL when conf is NULL); all rows kept."""
    return tokens.withColumn("low_conf", F.col("conf") < F.lit(threshold))


def detect_prices(tokens: DataFrame) -> DataFrame:
    """Add ``is_price_like`` and ``price_num`` (separators removed, else NULL)."""
    return tokens.withColumn("is_price_like", is_price_like("text")).withColumn(
        "price_num", price_number("text"))


def token_digits(tokens: DataFrame) -> DataFrame:
    """Add ``ocr_digits``: the text reduced to its ASCII digits, possibly empty."""
    return tokens.withColumn("ocr_digits", ascii_digits("text"))


def receipt_listing(current: DataFrame, keys: DataFrame, limit: int = 60) -> DataFrame:
    """Clean tokens of chosen receipts in ``(split, idx, pos)`` order, first ``limit`` rows.

    ``keys`` holds ``split, idx``. The chosen receipts are picked from the
    current records (already partitioned by receipt) before anything is
    exploded, and the top-k sort keeps only ``limit`` rows per partition.
    """
    chosen = current.join(keys.select("split", "idx").distinct(), ["split", "idx"], "left_semi")
    tokens = clean_tokens(explode_tokens(chosen))
    return tokens.orderBy("split", "idx", "pos").limit(limit).select("idx", "split", "pos", "text", "conf")
