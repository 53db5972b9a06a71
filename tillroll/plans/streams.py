"""Streaming jobs run to completion over a data folder's tables.

Each job reads its table as a file stream, processes everything available,
and returns the resolved result. Sinks and checkpoints live in a folder named
after the job and its data folder under the shared folder, so a rerun resumes
from the checkpoint instead of starting over.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.ocr import RecogniserFactory
from tillroll.plans.records import TOTAL_CAPTURE_REPORT_SQL
from tillroll.plans.storage import LABEL_RECEIPT_WORDS_SQL
from tillroll.sources import tables
from tillroll.sources.workspace import is_folder, stable_folder
from tillroll.streaming import labels, recognition, retries

log = logging.getLogger(__name__)


def _stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A table stored as a folder streams its files; a single file streams through a name filter."""
    if is_folder(spark, path):
        return path, None
    folder, _, name = path.rstrip("/").rpartition("/")
    return folder, name


def stream_label_words(spark: SparkSession, data_dir: str, split: str = "train",
                       home: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Label OCR records as they arrive; the resolved labelled-words table."""
    home = home or stable_folder(spark, f"stream_label_words_{split}", data_dir)
    folder, glob = _stream_location(spark, tables.table_path(data_dir, tables.OCR_RECORDS))
    recs = labels.read_record_stream(spark, folder, split, max_files_per_trigger, glob)
    labels.start_label_stream(recs, f"{home}/sink", f"{home}/checkpoint").awaitTermination()
    return labels.current_words(spark, f"{home}/sink")


def stream_total_capture(spark: SparkSession, data_dir: str, split: str = "train",
                         home: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the OCR ceiling current as records arrive; the figures after all rows."""
    home = home or stable_folder(spark, f"stream_total_capture_{split}", data_dir)
    folder, glob = _stream_location(spark, tables.table_path(data_dir, tables.OCR_RECORDS))
    recs = labels.read_record_stream(spark, folder, split, max_files_per_trigger, glob)
    labels.start_capture_stream(recs, f"{home}/sink", f"{home}/checkpoint").awaitTermination()
    return labels.current_capture(spark, f"{home}/sink")


def stream_ocr_new_images(spark: SparkSession, data_dir: str, factory: RecogniserFactory,
                          home: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """OCR receipt images as they arrive, never re-reading a finished one; all records written."""
    home = home or stable_folder(spark, "stream_ocr_new_images", data_dir)
    folder, glob = _stream_location(spark, tables.table_path(data_dir, tables.RECEIPT_IMAGES))
    images = recognition.read_image_stream(spark, folder, max_files_per_trigger, glob)
    finished = tables.read_ocr_records(spark, data_dir)
    query = recognition.start_ocr_stream(images, finished, factory, f"{home}/sink", f"{home}/checkpoint")
    query.awaitTermination()
    out = recognition.read_sink(spark, f"{home}/sink")
    if out is None:
        schema = "idx bigint, split string, ground_truth string, ocr array<struct<box:array<array<double>>," \
                 "text:string,conf:double>>, written_at timestamp"
        return spark.createDataFrame([], schema)
    return out.select(*recognition.RECORD_OUTPUT)


def stream_ocr_with_retries(spark: SparkSession, data_dir: str, read: retries.Reader, home: str | None = None,
                            max_attempts: int = retries.MAX_ATTEMPTS, max_files_per_trigger: int | None = None) -> DataFrame:
    """OCR images as they arrive, trying again what failed for a passing reason; each receipt's ``status`` and ``attempts``.

    Records are the ``ok`` rows of the sink. Receipts given up and unreadable ones are its rows of
    that outcome, with the reason; their numbers are logged.
    """
    home = home or stable_folder(spark, "stream_ocr_with_retries", data_dir, str(max_attempts))
    folder, glob = _stream_location(spark, tables.table_path(data_dir, tables.RECEIPT_IMAGES))
    images = recognition.read_image_stream(spark, folder, max_files_per_trigger, glob)
    retries.start_retrying_stream(images, read, f"{home}/sink", f"{home}/checkpoint", max_attempts).awaitTermination()
    rows = retries.finished(spark, f"{home}/sink")
    for r in rows.where("outcome <> 'ok'").groupBy("outcome", "error").count().orderBy("outcome", "count").limit(20).collect():
        log.info("%s: %d receipts (%s)", r["outcome"], r["count"], r["error"])
    status = F.when(F.col("outcome") == "ok", "read").otherwise(F.col("outcome"))
    return rows.select("idx", "split", status.alias("status"), F.col("attempt").alias("attempts"))


# ---- reference SQL (DuckDB) -------------------------------------------------------------
# After all rows have arrived, the streams equal their batch counterparts.

STREAM_LABEL_WORDS_SQL = LABEL_RECEIPT_WORDS_SQL

STREAM_TOTAL_CAPTURE_SQL = TOTAL_CAPTURE_REPORT_SQL
