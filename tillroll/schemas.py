"""Declared schemas of the tables the jobs read and write.

Schemas are declared rather than inferred: inference makes ``box`` bigint or
double depending on the data and adds a corrupt-record column for cut files.
"""

from __future__ import annotations

from pyspark.sql import types as T

BOX = T.ArrayType(T.ArrayType(T.DoubleType()))

SEGMENT = T.StructType([
    T.StructField("box", BOX),
    T.StructField("text", T.StringType()),
    T.StructField("conf", T.DoubleType()),
])

OCR = T.ArrayType(SEGMENT)

RECEIPT_IMAGES = T.StructType([
    T.StructField("idx", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("ground_truth", T.StringType()),
])

OCR_RECORDS = T.StructType([
    T.StructField("idx", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("ground_truth", T.StringType()),
    T.StructField("ocr", OCR),
    T.StructField("written_at", T.TimestampType()),
])

LABELED_WORDS = T.StructType([
    T.StructField("idx", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("conf", T.DoubleType()),
    T.StructField("box", BOX),
    T.StructField("label", T.StringType()),
])

GRID_BOX = T.StructType([
    T.StructField("x0", T.IntegerType()),
    T.StructField("y0", T.IntegerType()),
    T.StructField("x1", T.IntegerType()),
    T.StructField("y1", T.IntegerType()),
])

EXAMPLES = T.StructType([
    T.StructField("idx", T.LongType()),
    T.StructField("words", T.ArrayType(T.StringType())),
    T.StructField("boxes", T.ArrayType(GRID_BOX)),
    T.StructField("labels", T.ArrayType(T.IntegerType())),
])

LABELED_COLUMNS = [f.name for f in LABELED_WORDS.fields]
RECORD_COLUMNS = [f.name for f in OCR_RECORDS.fields]
