"""Jobs over receipt images: page sizes, valid-image scans and OCR progress."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import layout, ocr
from tillroll.plans import sql_parts as _q
from tillroll.sources import tables, versioned
from tillroll.sources.workspace import job_folder

log = logging.getLogger(__name__)


def page_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Width and height of every receipt image, from its PNG header."""
    return layout.page_sizes(tables.read_receipt_images(spark, data_dir))


def read_image_split(spark: SparkSession, data_dir: str, split: str = "train",
                     quarantine: str | None = None) -> DataFrame:
    """Valid PNG images of a split; missing or unreadable ones go to a quarantine table."""
    quarantine = quarantine or job_folder(spark, "image_quarantine")
    images = tables.read_receipt_images(spark, data_dir, split)
    valid, rejected = ocr.screen_images(images)
    versioned.write_version(rejected, quarantine)
    return valid


def pending_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts without an OCR record, with whether their image bytes exist."""
    images = tables.read_receipt_images(spark, data_dir)
    records = tables.read_ocr_records(spark, data_dir)
    # Reduce the image bytes to a flag before the anti join shuffles the rows.
    flagged = images.select("idx", "split", F.col("content").isNotNull().alias("has_content"))
    pending = ocr.pending_documents(flagged, records)
    progress = ocr.progress_by_split(images.withColumn("content", F.lit(None).cast("binary")), records).collect()
    for r in progress:
        log.info("split %s: %s pending, %s finished", r["split"], r["pending"], r["done"])
    return pending.select("idx", "split", "has_content")


def ocr_progress_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: images, images with a record, pending and unreadable pending images."""
    return ocr.progress_by_split(tables.read_receipt_images(spark, data_dir),
                                 tables.read_ocr_records(spark, data_dir))


# ---- reference SQL (DuckDB) -------------------------------------------------------------

PAGE_SIZES_SQL = f"""SELECT idx, split, {_q.png_size(16)} AS width, {_q.png_size(20)} AS height FROM receipt_images"""

READ_IMAGE_SPLIT_SQL = """SELECT idx, split, content, ground_truth FROM receipt_images
WHERE split = 'train' AND content IS NOT NULL AND octet_length(content) >= 24
  AND substr(hex(content), 1, 16) = '89504E470D0A1A0A' AND substr(hex(content), 25, 8) = '49484452'"""

PENDING_RECEIPTS_SQL = """SELECT idx, split, content IS NOT NULL AS has_content FROM receipt_images i
WHERE NOT EXISTS (SELECT 1 FROM ocr_records o WHERE o.split = i.split AND o.idx = i.idx)"""

OCR_PROGRESS_BY_SPLIT_SQL = """WITH m AS (
  SELECT i.split, EXISTS (SELECT 1 FROM ocr_records o WHERE o.split = i.split AND o.idx = i.idx) AS done,
    coalesce(substr(hex(i.content), 1, 16) = '89504E470D0A1A0A', false) AS png
  FROM receipt_images i
)
SELECT split, count(*) AS images, count(*) FILTER (WHERE done) AS done,
  count(*) FILTER (WHERE NOT done) AS pending, count(*) FILTER (WHERE NOT done AND NOT png) AS unreadable
FROM m GROUP BY split"""
