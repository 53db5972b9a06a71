"""Hand-worked cases for the annotation, text, PNG and geometry expressions."""

from __future__ import annotations

import json
import struct

import pytest
from pyspark.sql import functions as F

from tillroll.functions import annotation, labels, png, text


def _gt(price) -> str:
    return json.dumps({"gt_parse": {"total": {"total_price": price}}})


EXTRACTION = [
    (_gt("75,000"), "75,000"),
    (_gt(["9,000", "1"]), "9,000"),
    (_gt(25000), "25000"),
    (_gt(25000.5), "25000.5"),
    (_gt("[5]"), "[5]"),
    (_gt([]), None),
    (_gt(None), None),
    (json.dumps({"gt_parse": {"menu": []}}), None),
    ('{"gt_parse": {"total": {"total_price": "7', None),  # cut-off JSON, made up for the test
    (None, None),
    (json.dumps({"gt_parse": {"total": [{"total_price": "116,000"}]}}), None),
    (json.dumps({"gt_parse": {"total": {}}}), None),
    (_gt("Rp. 75,000"), "Rp. 75,000"),
]


def test_total_price_raw(spark):
    df = spark.createDataFrame(EXTRACTION, "gt string, want string")
    got = df.select(annotation.total_price_raw("gt").alias("got"), "want").collect()
    assert [r["got"] for r in got] == [r["want"] for r in got]


# raw, separators, dot_cents, robust
NORMALISATION = [
    ("75,000", "75000", "75000", "75000"),
    ("1.591.600", "1591600", "1591600", "1591600"),
    ("25,000.00", "2500000", "25000", "25000"),
    ("25.000,00", "2500000", "2500000", "25000"),
    ("Rp. 45.500", "Rp 45500", "Rp 45500", "45500"),
    (" 9,000 ", " 9000 ", "9000", "9000"),
    ("12.5", "125", "125", "125"),
    ("0.99", "099", "0", "0"),
    (".50", "50", "50", None),
    ("-5,000", "-5000", "-5000", "5000"),
    ("007", "007", "007", "007"),
    ("25,000.00.", "2500000", "2500000", "2500000"),
    ("free", "free", "free", None),
    ("", "", "", None),
    ("６４,５００", "６４５００",
     "６４５００", None),
    (None, None, None, None),
]


@pytest.mark.parametrize("mode,column", [("separators", 1), ("dot_cents", 2), ("robust", 3)])
def test_normalisation_modes(spark, mode, column):
    df = spark.createDataFrame(NORMALISATION, "raw string, s string, d string, r string")
    got = df.select(annotation.normalize_total("raw", mode).alias("v")).collect()
    assert [r["v"] for r in got] == [row[column] for row in NORMALISATION]


def test_annotation_problem_reasons(spark):
    rows = [
        (None, "null"),
        ("{broken", "bad_json"),  # malformed on purpose
        (json.dumps({"gt_parse": {"menu": []}}), "no_total"),
        (json.dumps({"gt_parse": {"total": [{"total_price": "1"}]}}), "total_not_object"),
        (json.dumps({"gt_parse": {"total": {}}}), "no_price"),
        (_gt([]), "no_price"),
        (_gt("free"), "unparsable"),
        (_gt("75,000"), None),
    ]
    df = spark.createDataFrame(rows, "gt string, want string")
    got = df.select(annotation.annotation_problem("gt").alias("got"), "want").collect()
    assert [r["got"] for r in got] == [r["want"] for r in got]


def test_text_rules(spark):
    rows = [("  TOTAL ",), ("\t",), ("2 x 15,000",), ("75.000",), ("７５",), (None,), ("",), ("12a",)]
    df = spark.createDataFrame(rows, "t string").select(
        "t",
        text.is_clean("t").alias("clean"),
        text.trim_spaces("t").alias("trimmed"),
        text.ascii_digits("t").alias("digits"),
        text.is_price_like("t").alias("price"),
        text.price_number("t").alias("num"),
        text.token_shape("t").alias("shape"),
    )
    got = {r["t"]: r for r in df.collect()}
    assert got["  TOTAL "]["trimmed"] == "TOTAL" and got["  TOTAL "]["clean"]
    assert got["\t"]["clean"] is True  # tabs survive trimming
    assert got[""]["clean"] is False and got[None]["clean"] is None
    assert got["2 x 15,000"]["digits"] == "215000"
    assert got["75.000"]["price"] and got["75.000"]["num"] == "75000"
    assert got["７５"]["digits"] == "" and not got["７５"]["price"]
    assert got["12a"]["shape"] == "99a" and got["12a"]["num"] is None


def test_weak_label_and_ids(spark):
    rows = [("75000", "75000"), ("", None), ("", ""), ("5000", "75000"), ("1", None)]
    df = spark.createDataFrame(rows, "d string, t string").select(labels.weak_label("d", "t").alias("l"))
    assert [r["l"] for r in df.collect()] == ["TOTAL", "OTHER", "OTHER", "OTHER", "OTHER"]
    ids = spark.createDataFrame([("OTHER",), ("TOTAL",), ("total",), (None,)], "l string").select(
        labels.encode_label("l").alias("i"))
    decoded = ids.select("i", labels.decode_label("i").alias("back")).collect()
    assert [r["i"] for r in decoded] == [0, 1, None, None]
    assert [r["back"] for r in decoded] == ["OTHER", "TOTAL", None, None]


def _png(width: int, height: int) -> bytes:
    return b"\x89PNG\r\n\x1a\n" + struct.pack(">I4sII", 13, b"IHDR", width, height) + b"\x01\x00\x00\x00"


def test_png_header(spark):
    rows = [(_png(600, 800),), (_png(600, 800)[:20],), (b"\xff\xd8\xff\xe0" + b"\x00" * 30,), (None,),
            (_png(4000000000, 7),)]
    df = spark.createDataFrame(rows, "c binary").select(
        png.png_width("c").alias("w"), png.png_height("c").alias("h"), png.has_png_header("c").alias("ok"))
    got = [(r["w"], r["h"], r["ok"]) for r in df.collect()]
    assert got[0] == (600, 800, True)
    assert got[1][:2] == (None, None) and got[1][2] is False
    assert got[2][:2] == (None, None)
    assert got[3] == (None, None, None)
    assert got[4][0] is None and got[4][1] == 7


def test_segment_numbers_keep_reading_order(spark):
    ocr = [{"box": None, "text": " 25 ", "conf": 0.3}, {"box": None, "text": None, "conf": 0.1},
           {"box": None, "text": "000", "conf": 0.7}, {"box": None, "text": "TOTAL", "conf": 0.9}]
    df = spark.createDataFrame([(ocr,)], "ocr array<struct<box:array<array<double>>,text:string,conf:double>>")
    got = df.select(text.segment_numbers("ocr").alias("n")).first()["n"]
    assert got == ["25", "000"]
    assert df.select(F.size(text.clean_segments("ocr"))).first()[0] == 3


def test_command_line_lists_only_dataframe_jobs():
    from tillroll.__main__ import jobs
    names = set(jobs())
    assert {"total_capture_report", "label_receipt_words", "train_total_tagger"} <= names
    assert not names & {"train", "model_home", "load_or_train", "latest_model_path"}
