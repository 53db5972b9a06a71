"""A table with one row per key, kept in buckets that are replaced one by one.

All rows of a key lie in one bucket. A manifest names the folder of each bucket's rows
and the increments merged so far. An upsert writes only the buckets that its rows
touch and then publishes a new manifest, so until that moment, or if the write fails,
readers see the table as it was. An increment that was merged before is left out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources import versioned
from tillroll.sources.workspace import run_id

#: Buckets of a table. A table's number of buckets never changes.
BUCKETS = 256
BUCKET = "bucket"
MANIFEST = "bucket int, folder string, increment string"


def _bucket(key: list[str]) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(BUCKETS)).cast("int")


def _manifest(spark: SparkSession, target: str) -> tuple[dict[int, str], set[str]]:
    """The folder of each bucket that has rows, and the names of all merged increments."""
    if not versioned.committed_versions(spark, target):
        return {}, set()
    rows = versioned.read_current(spark, target, MANIFEST).collect()
    return ({r["bucket"]: r["folder"] for r in rows if r["folder"] is not None},
            {r["increment"] for r in rows if r["increment"] is not None})


def new_increments(spark: SparkSession, target: str, names: list[str]) -> list[str]:
    """Those of the increments that the table has not merged yet."""
    merged = _manifest(spark, target)[1]
    return [name for name in names if name not in merged]


def read_keyed(spark: SparkSession, target: str, schema) -> DataFrame:
    """All rows of the table as last published."""
    folders = sorted(_manifest(spark, target)[0].values())
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def upsert(rows: DataFrame, target: str, key: list[str], increments: list[str],
           merge: Callable[[DataFrame, list[str]], DataFrame]) -> None:
    """Merge ``rows``, which are the named new ``increments``, into the table.

    ``merge`` gets the rows with the stored ones of the same buckets, and the columns
    to group them by; it returns one row for each of these groups.
    """
    spark = rows.sparkSession
    folders, merged = _manifest(spark, target)
    keyed = rows.withColumn(BUCKET, _bucket(key))
    touched = [r[0] for r in keyed.select(BUCKET).distinct().collect()]
    if stored := [folders[bucket] for bucket in touched if bucket in folders]:
        earlier = spark.read.schema(rows.schema).parquet(*stored)
        keyed = keyed.unionByName(earlier.withColumn(BUCKET, _bucket(key)))
    if touched:
        folder = f"{target.rstrip('/')}/rows/{run_id()}"
        # Grouping needs no shuffle of its own, as the bucket is one of its columns.
        merge(keyed.repartition(BUCKET), [BUCKET, *key]).write.partitionBy(BUCKET).parquet(folder)
        folders |= {bucket: f"{folder}/{BUCKET}={bucket}" for bucket in touched}
    manifest = [(b, f, None) for b, f in folders.items()] + [(None, None, name) for name in merged.union(increments)]
    versioned.write_version(spark.createDataFrame(manifest, MANIFEST).coalesce(1), target)
