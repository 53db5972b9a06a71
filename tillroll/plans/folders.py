"""Jobs that start from plain folders of receipt files instead of tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.png import has_png_header
from tillroll.operators import ocr
from tillroll.plans.storage import publish_labels
from tillroll.sources import receipt_files, versioned
from tillroll.sources.workspace import job_folder


log = logging.getLogger(__name__)


def _settled(files: DataFrame, job: str, quarantine: str | None) -> DataFrame:
    """Store the rows of a folder's files, quarantine the unreadable ones by path, and return the others."""
    spark = files.sparkSession
    folder = job_folder(spark, job)
    versioned.write_version(files, folder)
    rows = versioned.read_current(spark, folder)
    versioned.write_version(rows.filter("not readable").select("path", "split"), quarantine or f"{folder}_quarantine")
    return rows.filter("readable")


def import_ocr_files(spark: SparkSession, pattern: str, split: str, table: str | None = None,
                     quarantine: str | None = None) -> DataFrame:
    """Append the OCR records of a folder's JSON files to the record table; returns the imported rows.

    Damaged files are quarantined with their paths, so their receipts stay
    pending and are read again. Importing a folder twice does no harm: jobs
    settle repeated records to one per receipt.
    """
    found = _settled(receipt_files.read_ocr_files(spark, pattern, split), "ocr_files", quarantine)
    found.select(*schemas.RECORD_COLUMNS).write.mode("append").parquet(table or job_folder(spark, "ocr_records"))
    return found.select("idx", "split", "ground_truth", "ocr")


def label_ocr_files(spark: SparkSession, pattern: str, split: str = "train", target: str | None = None,
                    quarantine: str | None = None) -> DataFrame:
    """Label the words of a folder's OCR JSON files and publish them as the labelled-words table."""
    found = _settled(receipt_files.read_ocr_files(spark, pattern, split), "ocr_files", quarantine)
    return publish_labels(found.select(*schemas.RECORD_COLUMNS), target)


def import_image_files(spark: SparkSession, folder: str, split: str, quarantine: str | None = None) -> DataFrame:
    """A folder's PNG images and annotation files as an image table, ready for OCR.

    The many small files are read once and stored as Parquet, where the returned
    rows come from. Images without a PNG header are quarantined with their paths.
    """
    found = _settled(receipt_files.read_image_files(spark, folder, split), "image_files", quarantine)
    return found.select("idx", "split", "content", "ground_truth")


def resume_ocr_folder(images: DataFrame, folder: str, factory: ocr.RecogniserFactory, quarantine: str | None = None) -> DataFrame:
    """Read the receipts that have no complete OCR file in ``folder`` and write their files.

    ``images`` is one split of an image table. Returns ``idx, found, readable`` of each receipt without a
    complete file before the run: ``found`` is ``missing``, ``empty`` or ``damaged``, and ``readable`` tells whether its
    image is a PNG. Complete files stay as they are. Empty and damaged files go to the quarantine table with their
    path and content before they are replaced. A later run finds only the unreadable images, and those that the recogniser refused.
    """
    spark = images.sparkSession
    home = job_folder(spark, "resumed_ocr")
    receipt_files.write_files(spark.createDataFrame([], "name string, content binary"), folder)
    versioned.write_version(receipt_files.file_states(spark, folder), f"{home}/files")
    files = versioned.read_current(spark, f"{home}/files")
    versioned.write_version(files.where("state <> 'complete'"), quarantine or f"{home}/quarantine")
    # A receipt counts by its best file, should there be several for its number.
    best = files.groupBy("idx").agg(F.min(F.when(F.col("state") == "complete", "a").otherwise(F.col("state"))).alias("found"))
    wanted = (images.select("split", "idx").join(best, "idx", "left").where("found is null or found <> 'a'")
              .withColumn("found", F.coalesce("found", F.lit("missing"))))
    readable = F.coalesce(has_png_header("content"), F.lit(False))
    for block in ocr.images_of_keys(images, wanted):
        block.select("idx", "found", readable.alias("readable")).write.mode("append").parquet(f"{home}/receipts")
        read = ocr.ocr_images(block.where(readable), factory).where("error is null")
        text = F.to_json(F.struct("idx", "ground_truth", "ocr"), {"ignoreNullFields": "false"})
        receipt_files.write_files(read.select(F.format_string("%04d.json", "idx").alias("name"), text.cast("binary").alias("content")), folder)
    receipts = spark.read.schema("idx long, found string, readable boolean").parquet(f"{home}/receipts")
    counts = receipts.agg(F.count("*").alias("pending"), F.count_if("readable").alias("read")).first()
    log.info("%d receipts had no complete file; %d images were given to the recogniser, %d are unreadable",
             counts["pending"], counts["read"], counts["pending"] - counts["read"])
    log.info("%d receipts were skipped", best.where("found = 'a'").count())
    return receipts
