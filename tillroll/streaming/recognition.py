"""Continuous OCR of receipt images as they arrive.

Each micro-batch drops receipts that already have a record (in the record
table or in an earlier committed batch), runs the recogniser on the rest, and
writes one Parquet dataset per batch attempt, split by outcome: ``ok`` rows
are records, ``failed`` rows (missing or undecodable images) the quarantine.
Only attempts whose Spark job committed count. A batch that is replayed after
a restart finds its committed attempt and writes nothing, so no receipt gets a
second record; a replay after a failed attempt writes a fresh folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll import schemas
from tillroll.operators import ocr
from tillroll.operators.ocr import RecogniserFactory
from tillroll.sources.workspace import list_folders, path_exists, run_id

RECORD_OUTPUT = ["idx", "split", "ground_truth", "ocr", "written_at"]


def read_image_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                      glob: str | None = None) -> DataFrame:
    """Receipt images arriving as Parquet files in a folder."""
    reader = spark.readStream.schema(schemas.RECEIPT_IMAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(source)


def committed_batches(spark: SparkSession, sink: str) -> list[str]:
    """Committed batch folders of the sink."""
    return [f"{sink}/{n}" for n in list_folders(spark, sink)
            if n.startswith("batch=") and path_exists(spark, f"{sink}/{n}/_SUCCESS")]


def read_sink(spark: SparkSession, sink: str, outcome: str = "ok") -> DataFrame | None:
    """Rows of the committed batches with one outcome, or None before the first batch."""
    batches = committed_batches(spark, sink)
    if not batches:
        return None
    df = spark.read.schema(ocr.OUTPUT_SCHEMA).option("basePath", sink).parquet(*batches)
    return df.filter(F.col("outcome") == outcome).drop("outcome", "batch")


def start_ocr_stream(images: DataFrame, finished: DataFrame, factory: RecogniserFactory, sink: str,
                     checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Recognise arriving images that have no record in ``finished`` or in the sink."""
    spark = images.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        prefix = f"batch={batch_id:012d}-"
        if any(f.rsplit("/", 1)[-1].startswith(prefix) for f in committed_batches(spark, sink)):
            return
        # Each attempt writes its own folder, so a replay after a failed attempt never collides.
        folder = f"{sink}/{prefix}{run_id()}"
        done = finished.select("split", "idx")
        earlier = read_sink(spark, sink)
        if earlier is not None:
            done = done.unionByName(earlier.select("split", "idx"))
        pending = ocr.pending_documents(batch, done)
        results = ocr.ocr_images(pending, factory).withColumn("written_at", F.current_timestamp())
        results = results.withColumn("outcome", F.when(F.col("error").isNull(), "ok").otherwise("failed"))
        results.drop("scale").write.partitionBy("outcome").parquet(folder)

    writer = images.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
