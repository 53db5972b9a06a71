"""OCR of arriving receipt images that tries failed ones again.

Images without a PNG header are set aside untried. The others of a micro-batch
are read in rounds: each round tries those that failed in the one before, until
none is left or ``max_attempts`` is reached. Every round is one committed
Parquet folder, so receipts that were read are available at once, and a stopped
stream goes on with the round it was in and counts no attempt twice.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.png import has_png_header
from tillroll.operators import ocr
from tillroll.sources.workspace import run_id
from tillroll.streaming.recognition import committed_batches

#: Takes ``idx, split, ground_truth, content, attempt`` and returns ``idx, split, ground_truth, ocr, error``; ``error`` is NULL for what was read.
Reader = Callable[[DataFrame], DataFrame]
MAX_ATTEMPTS = 5
COLUMNS = ["idx", "split", "ground_truth", "ocr", "error", "attempt", "written_at", "outcome"]
SCHEMA = T.StructType([*[f for f in ocr.OUTPUT_SCHEMA if f.name != "outcome"], T.StructField("attempt", T.IntegerType()),
                       T.StructField("outcome", T.StringType())])


def start_retrying_stream(images: DataFrame, read: Reader, sink: str, checkpoint: str, max_attempts: int = MAX_ATTEMPTS,
                          pause: float = 0.0, available_now: bool = True) -> StreamingQuery:
    """Read arriving images in up to ``max_attempts`` rounds each, ``pause`` seconds apart.

    Outcomes are ``ok`` (an OCR record), ``failed`` (to be tried again), ``given_up`` and ``unreadable``.
    A batch's rounds end before the next batch begins.
    """
    spark = images.sparkSession

    def round_of(batch: DataFrame, attempt: int) -> DataFrame:
        outcome = F.when(F.col("error").isNull(), "ok").otherwise("given_up" if attempt == max_attempts else "failed")
        rows = read(batch.withColumn("attempt", F.lit(attempt))).withColumn("attempt", F.lit(attempt)).withColumn("outcome", outcome)
        return rows.withColumn("written_at", F.current_timestamp()).select(*COLUMNS)

    def process(batch: DataFrame, batch_id: int) -> None:
        readable = F.coalesce(has_png_header("content"), F.lit(False))
        pending = batch.where(readable)
        unreadable = batch.where(~readable).select(
            "idx", "split", "ground_truth", F.lit(None).cast(SCHEMA["ocr"].dataType).alias("ocr"),
            F.when(F.col("content").isNull(), "missing").otherwise("not_png").alias("error"), F.lit(0).alias("attempt"),
            F.current_timestamp().alias("written_at"), F.lit("unreadable").alias("outcome"))
        for attempt in range(1, max_attempts + 1):
            prefix = f"batch={batch_id:012d}-{attempt:03d}-"
            done = [f for f in committed_batches(spark, sink) if f.rsplit("/", 1)[-1].startswith(prefix)]
            folder = done[0] if done else f"{sink}/{prefix}{run_id()}"
            if not done:
                rows = round_of(pending, attempt)
                (rows.unionByName(unreadable) if attempt == 1 else rows).write.partitionBy("outcome").parquet(folder)
            failed = spark.read.schema(SCHEMA).parquet(folder).where("outcome = 'failed'").select("split", "idx")
            if failed.isEmpty():
                return
            pending = batch.where(readable).join(ocr.few(failed), ["split", "idx"], "left_semi")
            if not done:
                time.sleep(pause)

    writer = images.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def finished(spark: SparkSession, sink: str) -> DataFrame:
    """Receipts that were read, given up or unreadable, with their ``outcome``, number of the last ``attempt``, OCR result or ``error``."""
    folders = committed_batches(spark, sink)
    if not folders:
        return spark.createDataFrame([], SCHEMA)
    rows = spark.read.schema(SCHEMA).option("basePath", sink).parquet(*folders)
    return rows.where("outcome <> 'failed'").select(*COLUMNS)
