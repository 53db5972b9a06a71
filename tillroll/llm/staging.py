"""Tables written between the steps of a job, in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.workspace import job_folder


def settled(df: DataFrame, step: str) -> DataFrame:
    """Write a step's rows as Parquet and read them back.

    Later steps then read the rows instead of computing them again, and a lost
    executor costs only its running tasks. The folder is new for every call and
    lies under ``spark.checkpoint.dir``, whose owner expires old runs.
    """
    spark = df.sparkSession
    folder = job_folder(spark, step)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


#: Rows of identifiers and digests that may be broadcast (under 100 MB).
BROADCAST_ROWS = 1_000_000


def small(rows: DataFrame) -> DataFrame:
    """Mark narrow, settled rows for broadcasting when they are few; more are joined by a shuffle."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows
