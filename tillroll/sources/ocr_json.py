"""OCR records as UTF-8 JSON Lines, one folder per split.

Records are appended as new part files under ``split=<name>/``; finished parts
are never rewritten. Reading parses each line against a declared schema;
lines that do not parse are returned separately as a quarantine instead of
failing the job or being silently nulled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas

# Microsecond timestamps survive the round trip only with an explicit pattern.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CORRUPT = "_corrupt_record"

LINE_SCHEMA = T.StructType(
    [f for f in schemas.OCR_RECORDS.fields if f.name != "split"]
    + [T.StructField(CORRUPT, T.StringType())]
)


def write_ocr_json(records: DataFrame, folder: str) -> None:
    """Append records as JSON Lines under ``folder/split=<split>/``; non-ASCII text is kept."""
    (records.select(*schemas.RECORD_COLUMNS).write.mode("append").partitionBy("split")
     .option("timestampFormat", TIMESTAMP_FORMAT).option("encoding", "UTF-8")
     .option("ignoreNullFields", "false").json(folder))


def _parsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    lines = spark.read.option("encoding", "UTF-8").text(folder)
    parsed = F.from_json("value", LINE_SCHEMA, {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT,
        "timestampFormat": TIMESTAMP_FORMAT,
    })
    return lines.select("split", "value", parsed.alias("r"))


def read_ocr_json(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """``(records, quarantine)`` from a JSON Lines folder.

    Records follow the declared schema with ``split`` taken from the folder;
    the quarantine holds ``split`` and the raw ``line`` of every unparsable line.
    """
    parsed = _parsed_lines(spark, folder)
    bad = F.col(f"r.{CORRUPT}").isNotNull() | F.col("r").isNull()
    good = parsed.filter(~bad).select(
        F.col("r.idx").alias("idx"), "split",
        F.col("r.ground_truth").alias("ground_truth"),
        F.col("r.ocr").alias("ocr"),
        F.col("r.written_at").alias("written_at"))
    quarantine = parsed.filter(bad).select("split", F.col("value").alias("line"))
    return good, quarantine
