"""Atomic replacement of a Parquet table by publishing versions.

``mode("overwrite")`` deletes the old files before the new ones are committed,
so a failed write leaves nothing readable. Instead, each write goes to a new
version folder inside the target, and readers take the newest version whose
Spark job committed (its ``_SUCCESS`` marker exists). A failed or running write
is never seen, and the previous version stays readable. Older versions are left
in place for the owner of the folder to expire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.workspace import create_new, list_files, list_folders, path_exists

VERSION_PREFIX = "version-"


def claim_version(spark: SparkSession, target: str) -> str:
    """The folder of the target's next version, which no other writer gets.

    Versions are numbered in the order in which they are claimed. A claim is a
    small file that only one writer can create.
    """
    target = target.rstrip("/")
    number = max([0, *map(int, list_files(spark, f"{target}/_claims"))]) + 1
    while not create_new(spark, f"{target}/_claims/{number:012d}"):
        number += 1
    return f"{target}/{VERSION_PREFIX}{number:012d}"


def committed_versions(spark: SparkSession, target: str, marker: str = "_SUCCESS") -> list[str]:
    """Committed version folders of a target, oldest first."""
    names = [n for n in list_folders(spark, target) if n.startswith(VERSION_PREFIX)]
    return [n for n in names if path_exists(spark, f"{target}/{n}/{marker}")]


def write_version(df: DataFrame, target: str, partition_by: list[str] | None = None) -> str:
    """Write a new version of the table and return its folder.

    The version is visible to readers only once Spark has committed it.
    """
    folder = claim_version(df.sparkSession, target)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return folder


def current_version(spark: SparkSession, target: str) -> str:
    """Folder of the newest committed version; raises when there is none."""
    versions = committed_versions(spark, target)
    if not versions:
        raise FileNotFoundError(f"no committed version under {target}")
    return f"{target.rstrip('/')}/{versions[-1]}"


def read_current(spark: SparkSession, target: str, schema=None) -> DataFrame:
    """All parts of the newest committed version as one table."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(current_version(spark, target))
