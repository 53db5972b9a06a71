"""Scans of the receipt tables with declared schemas.

Every reader returns a lazy DataFrame, so Catalyst prunes columns and pushes
filters (such as the split) down to the Parquet scan.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.sources import versioned
from tillroll.sources.workspace import fingerprint, stable_folder

RECEIPT_IMAGES = "receipt_images"
OCR_RECORDS = "ocr_records"
LABELED_WORDS = "labeled_words"


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_receipt_images(spark: SparkSession, data_dir: str, split: str | None = None) -> DataFrame:
    """Receipt images with their annotations; one split when given."""
    df = spark.read.schema(schemas.RECEIPT_IMAGES).parquet(table_path(data_dir, RECEIPT_IMAGES))
    return df if split is None else df.filter(F.col("split") == split)


def read_ocr_records(spark: SparkSession, data_dir: str, split: str | None = None) -> DataFrame:
    """Raw OCR records, repeats and superseded rows included; one split when given."""
    df = spark.read.schema(schemas.OCR_RECORDS).parquet(table_path(data_dir, OCR_RECORDS))
    return df if split is None else df.filter(F.col("split") == split)


def ocr_record_files(spark: SparkSession, data_dir: str) -> list[str]:
    """Paths of the files that hold the raw OCR records."""
    files = spark.read.schema(schemas.OCR_RECORDS).parquet(table_path(data_dir, OCR_RECORDS)).inputFiles()
    return sorted(map(unquote, files))


def read_ocr_record_files(spark: SparkSession, files: list[str]) -> DataFrame:
    """Raw OCR records of some of the files; no files have no rows."""
    return spark.read.schema(schemas.OCR_RECORDS).parquet(*files) if files else spark.createDataFrame([], schemas.OCR_RECORDS)


def read_labeled_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled-words table as stored, repeats included."""
    return spark.read.schema(schemas.LABELED_WORDS).parquet(table_path(data_dir, LABELED_WORDS))


def read_page_sizes(spark: SparkSession, data_dir: str, split: str | None = None) -> DataFrame:
    """``idx, split, width, height`` of the receipt images.

    The header bytes are decoded once for each data folder: the sizes are stored
    under the shared folder and read from there until the image files change.
    """
    from tillroll.operators.layout import page_sizes

    images = table_path(data_dir, RECEIPT_IMAGES)
    stored = stable_folder(spark, "page_sizes", data_dir, fingerprint(spark, images))
    if not versioned.committed_versions(spark, stored):
        versioned.write_version(page_sizes(read_receipt_images(spark, data_dir).select("idx", "split", "content")), stored)
    sizes = versioned.read_current(spark, stored).select("idx", "split", "width", "height")
    return sizes if split is None else sizes.filter(F.col("split") == split)
