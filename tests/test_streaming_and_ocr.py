"""Streams converge to their batch results; OCR runs resume without writing a receipt twice."""

from __future__ import annotations

import struct
import sys
import tempfile
import zlib

import pytest
from pyspark import cloudpickle
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from tillroll import schemas
from tillroll.operators import labeling, records
from tillroll.plans import storage
from tillroll.sources import tables
from tillroll.sources.workspace import job_folder
from tillroll.streaming import labels
from tillroll.streaming import recognition as stream_ocr

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _scrambled_files(spark, data_dir: str, folder: str, parts: int = 6) -> list[str]:
    """Write the record table as several files, newest rows first and repeats last."""
    raw = tables.read_ocr_records(spark, data_dir)
    ordered = raw.withColumn("_b", F.ntile(parts).over(Window.orderBy(F.col("written_at").desc(), "idx")))
    paths = []
    for b in range(1, parts + 1):
        path = f"{folder}/part{b:02d}"
        ordered.filter(F.col("_b") == b).drop("_b").write.parquet(path)
        paths.append(path)
    repeats = f"{folder}/part{parts + 1:02d}"
    raw.limit(25).write.parquet(repeats)
    paths.append(repeats)
    return paths


def test_label_stream_converges_after_restart(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    home = job_folder(spark, "test_label_stream")
    staging = f"{home}/staging"
    source = f"{home}/source"
    paths = _scrambled_files(spark, data_dir, staging)
    # First run sees half of the files, the restart sees all of them.
    for i, p in enumerate(paths):
        if i < len(paths) // 2:
            spark.read.parquet(p).write.mode("append").parquet(source)
    recs = labels.read_record_stream(spark, source, "train", max_files_per_trigger=1)
    labels.start_label_stream(recs, f"{home}/sink", f"{home}/ckpt").awaitTermination()
    for i, p in enumerate(paths):
        if i >= len(paths) // 2:
            spark.read.parquet(p).write.mode("append").parquet(source)
    recs = labels.read_record_stream(spark, source, "train", max_files_per_trigger=1)
    labels.start_label_stream(recs, f"{home}/sink", f"{home}/ckpt").awaitTermination()
    got = labels.current_words(spark, f"{home}/sink")
    want = storage.label_receipt_words(spark, data_dir, "train", job_folder(spark, "test_label_batch"))
    assert rows_of_spark(got) == rows_of_spark(want)
    labels.compact_words(spark, f"{home}/sink", f"{home}/table")
    from tillroll.sources import versioned
    assert rows_of_spark(versioned.read_current(spark, f"{home}/table")) == rows_of_spark(want)


def test_capture_stream_converges(spark, data_root):
    data_dir = f"{data_root}/odd"
    home = job_folder(spark, "test_capture_stream")
    paths = _scrambled_files(spark, data_dir, f"{home}/staging", parts=4)
    for p in paths:
        spark.read.parquet(p).write.mode("append").parquet(f"{home}/source")
    recs = labels.read_record_stream(spark, f"{home}/source", "train", max_files_per_trigger=2)
    labels.start_capture_stream(recs, f"{home}/sink", f"{home}/ckpt").awaitTermination()
    got = labels.current_capture(spark, f"{home}/sink")
    figures = records.latest_figures(tables.read_ocr_records(spark, data_dir, "train"))
    want = labeling.capture_summary(figures)
    assert rows_of_spark(got) == rows_of_spark(want)


# ---- OCR resumption over small generated images ----------------------------------------

def _blank_png(width: int, height: int) -> bytes:
    """A blank one-bit PNG of the given size, made up for the test."""
    def chunk(kind: bytes, data: bytes) -> bytes:
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))
    rows = b"".join(b"\x00" + b"\xff" * ((width + 7) // 8) for _ in range(height))
    header = struct.pack(">IIBBBBB", width, height, 1, 0, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(rows)) + chunk(b"IEND", b"")


def size_reader():
    """Recogniser made up for the test: reads the page size and rejects non-PNG bytes."""
    def recognise(content: bytes, scale: float):
        if not content.startswith(b"\x89PNG"):
            raise ValueError("not a PNG")
        w, h = struct.unpack(">II", content[16:24])
        return [([[0.0, 0.0], [w * scale, 0.0], [w * scale, h * scale], [0.0, h * scale]], f"{w}x{h}", 0.9)]
    return recognise


@pytest.fixture()
def small_tables(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    images = [(i, "train", _blank_png(40 + i, 30), '{"gt_parse": {"total": {"total_price": "1,000"}}}')
              for i in range(12)]
    images += [(12, "train", None, None), (13, "train", b"\xff\xd8\xff\xe0jpeg", None),
               (0, "test", _blank_png(16, 16), None)]
    spark.createDataFrame(images, schemas.RECEIPT_IMAGES).write.parquet(f"{folder}/receipt_images.parquet")
    done = [(0, "train", None, [], None), (1, "train", None, [], None)]
    spark.createDataFrame(done, "idx long, split string, ground_truth string, "
                          "ocr array<struct<box:array<array<double>>,text:string,conf:double>>, "
                          "written_at timestamp").withColumn("written_at", F.current_timestamp()).write.parquet(
        f"{folder}/ocr_records.parquet")
    return folder


def test_ocr_stream_never_rereads_a_finished_receipt(spark, small_tables):
    home = job_folder(spark, "test_ocr_stream")
    images = stream_ocr.read_image_stream(spark, f"{small_tables}/receipt_images.parquet")
    finished = tables.read_ocr_records(spark, small_tables)
    stream_ocr.start_ocr_stream(images, finished, size_reader, f"{home}/sink", f"{home}/ckpt").awaitTermination()
    stream_ocr.start_ocr_stream(images, finished, size_reader, f"{home}/sink", f"{home}/ckpt").awaitTermination()
    out = stream_ocr.read_sink(spark, f"{home}/sink")
    keys = [(r["split"], r["idx"]) for r in out.collect()]
    assert len(keys) == len(set(keys)) == 11
    assert ("train", 0) not in keys and ("test", 0) in keys


def test_ocr_stream_ignores_an_uncommitted_attempt(spark, small_tables):
    home = job_folder(spark, "test_ocr_stream_retry")
    # Leftover of a failed attempt at batch 0: data files but no _SUCCESS marker.
    spark.createDataFrame([(99, "train")], "idx long, split string").write.parquet(
        f"{home}/sink/batch=000000000000-failed/outcome=ok")
    from tillroll.sources.workspace import path_exists
    assert not path_exists(spark, f"{home}/sink/batch=000000000000-failed/_SUCCESS")
    images = stream_ocr.read_image_stream(spark, f"{small_tables}/receipt_images.parquet")
    finished = tables.read_ocr_records(spark, small_tables)
    stream_ocr.start_ocr_stream(images, finished, size_reader, f"{home}/sink", f"{home}/ckpt").awaitTermination()
    keys = [(r["split"], r["idx"]) for r in stream_ocr.read_sink(spark, f"{home}/sink").collect()]
    assert len(keys) == len(set(keys)) == 11 and ("train", 99) not in keys
