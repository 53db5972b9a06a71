"""Incremental labelling and a live OCR ceiling as OCR records stream in.

Records may arrive in any order, repeated, and late. Each arriving record is
labelled (or summarised) on its own, with no state, and appended to a Parquet
file sink together with its *version*: the record order (time, segment count,
content hash). Spark's file sink commits each micro-batch exactly once through
its metadata log, so a restart from the checkpoint neither loses nor repeats a
batch. Readers resolve each receipt to its highest version, which upserts a
receipt's rows when a later record arrives, whatever the arrival order. So
rows any number of hours late still land; nothing is dropped behind a
watermark, and the resolved table equals the batch job over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll import schemas
from tillroll.functions.annotation import true_total
from tillroll.functions.labels import weak_label
from tillroll.functions.text import ascii_digits, trim_spaces
from tillroll.operators import labeling, records
from tillroll.operators.layout import per_receipt_join
from tillroll.sources import versioned

VERSION = "version"


def read_record_stream(spark: SparkSession, source: str, split: str | None = None,
                       max_files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """OCR records arriving as Parquet files in a folder, with the declared schema."""
    reader = spark.readStream.schema(schemas.OCR_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    stream = reader.parquet(source)
    return stream if split is None else stream.filter(F.col("split") == split)


def versioned_words(recs: DataFrame) -> DataFrame:
    """Labelled clean tokens of each record, tagged with the record's version.

    Each record also gives one row with a NULL ``pos``, so that a record without
    any clean token still supersedes earlier ones.
    """
    base = recs.select("idx", "split", records.record_order(full=True).alias(VERSION),
                       true_total("ground_truth").alias("true_total"), "ocr")
    segments = F.coalesce("ocr", F.array().cast(schemas.OCR))
    marked = base.select("idx", "split", VERSION, "true_total", F.size(segments).alias("n"),
                         F.posexplode(F.concat(segments, F.array(F.lit(None).cast(schemas.OCR.elementType)))).alias("pos", "s"))
    words = marked.select("idx", "split", F.when(F.col("pos") < F.col("n"), F.col("pos")).alias("pos"),
                          trim_spaces("s.text").alias("text"), "s.conf", "s.box", "true_total", VERSION)
    return words.filter(F.col("pos").isNull() | (F.length("text") > 0)).select(
        "idx", "split", "pos", "text", "conf", "box",
        F.when(F.col("pos").isNotNull(), weak_label(ascii_digits("text"), "true_total")).alias("label"), VERSION)


def versioned_figures(recs: DataFrame) -> DataFrame:
    """Per-record OCR-ceiling figures tagged with the record's version."""
    return records.record_figures(recs).withColumnRenamed(records.ORDER, VERSION)


def _start(df: DataFrame, sink: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(sink)


def start_label_stream(recs: DataFrame, sink: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append each arriving record's labelled words to the sink."""
    return _start(versioned_words(recs), sink, checkpoint, available_now)


def start_capture_stream(recs: DataFrame, sink: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Append each arriving record's OCR-ceiling figures to the sink."""
    return _start(versioned_figures(recs), sink, checkpoint, available_now)


def _latest_versions(df: DataFrame) -> DataFrame:
    return df.groupBy("split", "idx").agg(F.max(VERSION).alias(VERSION))


def current_words(spark: SparkSession, sink: str) -> DataFrame:
    """The labelled-words table resolved from the sink: rows of each receipt's latest record.

    The latest version per receipt is a partial aggregate (one small row per
    receipt), joined back by position bucket so a very long receipt spreads
    over many tasks; identical repeated records give identical rows, kept once.
    """
    words = spark.read.parquet(sink)
    latest = per_receipt_join(words.filter(F.col("pos").isNotNull()), _latest_versions(words), "left_semi",
                              key=["split", "idx", VERSION], dedupe=True)
    return latest.select(*schemas.LABELED_COLUMNS)


def compact_words(spark: SparkSession, sink: str, target: str) -> str:
    """Publish the resolved words as a new version of a table; readers of the
    table then skip the sink's superseded rows. Returns the version folder."""
    return versioned.write_version(current_words(spark, sink), target)


def current_capture(spark: SparkSession, sink: str) -> DataFrame:
    """The OCR ceiling over each receipt's latest figures in the sink."""
    figures = spark.read.parquet(sink).withColumnRenamed(VERSION, records.ORDER)
    latest = records.latest_per_receipt(figures, records.FIGURES)
    return labeling.capture_summary(latest)
