"""Small worked cases, with the expected rows written out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from tillroll import schemas
from tillroll.functions.annotation import annotation_problem, gt_parse_keys, normalize_robust, total_price_raw
from tillroll.operators import labeling, layout, misses, tagger
from tillroll.plans import records, tagging
from tillroll.sources import versioned
from tillroll.sources.workspace import job_folder
from tillroll.streaming import labels, retries


def _annotation(price: str) -> str:
    return '{"gt_parse": {"menu": [], "total": {"total_price": ' + price + "}}}"


@pytest.mark.parametrize("text, raw, whole, problem", [
    (_annotation("25000.50"), "25000.50", "25000", None),
    (_annotation("25000.00"), "25000.00", "25000", None),
    (_annotation("1e3"), "1e3", "13", None),
    (_annotation("[12.50, 3]"), "12.50", "12", None),
    (_annotation('"75,000"'), "75,000", "75000", None),
    (_annotation("[]"), None, None, "no_price"),
    (_annotation("null"), None, None, "no_price"),
    (_annotation('"free"'), "free", None, "unparsable"),
    (_annotation("5") + "]", None, None, "bad_json"),
    (_annotation("5") + "] junk [", None, None, "bad_json"),
    (_annotation("5") + ", 0]", None, None, "bad_json"),
    ('{"gt_parse": {"total": {"tax": {"rate": 1}, "note": "a } 7", "total_price": 25000.50}}}', "25000.50", "25000", None),
    ('{"total": {"total_price": 1}, "gt_parse": {"total": {"total_price": [-2.50E+1]}}}', "-2.50E+1", "2501", None),
    (_annotation("5") + " junk", None, None, "bad_json"),
    ('{"gt_parse": {"total": [1]}}', None, None, "total_not_object"),
    ('{"gt_parse": {"menu": 1}}', None, None, "no_total"),
    ('{"gt_parse": {"menu": 1, "menu": 2, "total": {"total_price": "7"}}}', "7", "7", None),
    (None, None, None, "null"),
])
def test_annotated_totals(spark, text, raw, whole, problem):
    df = spark.createDataFrame([(text,)], "gt string").select(
        total_price_raw("gt").alias("raw"), normalize_robust(total_price_raw("gt")).alias("whole"),
        annotation_problem("gt").alias("problem"))
    assert tuple(df.first()) == (raw, whole, problem)


def test_keys_of_annotations_that_repeat_a_key(spark):
    df = spark.createDataFrame([('{"gt_parse": {"menu": 1, "menu": 2, "Total ": {}}}',), ("{",), (None,)], "gt string")
    assert [r[0] and sorted(set(r[0])) for r in df.select(gt_parse_keys("gt")).collect()] == [["Total ", "menu"], None, None]


def test_equal_amounts_do_not_depend_on_bucket_edges(spark):
    positions = [*range(0, 20), 40, 64, 65, 130, 200, 201, 202, 16380, 16383, 16384, 16385, 16390]
    texts = {p: str(p % 3) if p % 5 else "word" for p in positions}
    box = [[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0]]
    rows = spark.createDataFrame([(1, p, t, box) for p, t in texts.items()],
                                 "idx long, pos int, text string, box array<array<double>>")
    pages = spark.createDataFrame([(1, 10, 10)], "idx long, width int, height int")
    expected = {}
    for i, p in enumerate(positions):
        near = positions[max(0, i - tagger.NEAR):i] + positions[i + 1:i + 1 + tagger.NEAR]
        expected[p] = 0 if texts[p] == "word" else sum(texts[q] == texts[p] for q in near)
    for size in (3, 64, 16384):
        found = tagger.token_features(rows, pages, dedupe=True, bucket_size=size)
        assert {r["pos"]: r["same_amount_near"] for r in found.collect()} == expected


def test_malformed_corners_do_not_stop_box_jobs(spark):
    rows = spark.createDataFrame([(1, 0, [[3.0, 4.0], [1.0], [], None])], "idx long, pos int, box array<array<double>>")
    assert tuple(layout.bounding_boxes(rows).first()) == (1, 0, 1.0, 4.0, 3.0, 4.0)


def test_immediate_rewrites_read_back_the_newest_version(spark):
    target = job_folder(spark, "rewrites")
    for i in range(12):
        versioned.write_version(spark.range(i, i + 1), target)
        assert versioned.read_current(spark, target).first()[0] == i


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_a_later_empty_record_removes_streamed_words(spark, order):
    home = job_folder(spark, "label-stream")
    full = (2, "train", json.dumps({"gt_parse": {}}), [([[0.0, 0.0]], "TOTAL", 0.9)], "2026-03-02 10:00:00")
    empty = (2, "train", json.dumps({"gt_parse": {}}), [], "2026-03-02 11:00:00")
    for i in order:
        record = spark.createDataFrame([[full, empty][i]], "idx long, split string, ground_truth string, "
                                       "ocr array<struct<box:array<array<double>>,text:string,conf:double>>, at string")
        record.withColumn("written_at", F.to_timestamp("at")).drop("at").write.mode("append").parquet(f"{home}/in")
        stream = labels.read_record_stream(spark, f"{home}/in")
        labels.start_label_stream(stream, f"{home}/sink", f"{home}/checkpoint").awaitTermination()
    assert labels.current_words(spark, f"{home}/sink").count() == 0


def test_repeats_of_a_row_are_each_listed(spark, monkeypatch):
    monkeypatch.setattr(layout, "REPEATS", 3)
    box = [[0.0, 0.0]] * 4
    rows = spark.createDataFrame([(1, 0, "a", 0.5, box, "OTHER")] * 8 + [(1, 1, "b", 0.5, box, "OTHER")],
                                 "idx long, pos int, text string, conf double, box array<array<double>>, label string")
    assert [tuple(r) for r in layout.invalid_words(rows).collect()] == [(1, 0, "repeat")] * 7


def test_a_model_remembers_its_holdout(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    _, path = tagging.train(spark, data_dir, fraction=0.25, seed=7, max_iter=2)
    assert tagging.saved_holdout(spark, path) == (0.25, 7)
    assert tagging.latest_model_path(spark, tagging.model_home(spark, data_dir)) == path
    losses = tagging.train_total_tagger(spark, data_dir, max_iter=3).collect()
    assert [r["pass"] for r in losses] == [1, 2, 3]


def test_record_table_merges_each_file_once(spark, tmp_path):
    """Made-up records in three files, merged one after another or at once."""
    seg = {"box": None, "text": "75,000", "conf": 0.8}
    day = lambda n: dt.datetime(2026, 3, n)
    files = [[(i, "train", "a", [seg], day(2)) for i in range(40)],
             [(3, "train", "b", [seg, seg], day(3)), (3, "train", "b", [seg, seg], day(3)), (3, "test", None, [], day(1))],
             [(3, "train", "old", [seg], day(1))]]
    folder, target = f"{tmp_path}/ocr_records.parquet", f"{tmp_path}/table"
    counts = []
    for rows in files:
        spark.createDataFrame(rows, schemas.OCR_RECORDS).coalesce(1).write.mode("append").parquet(folder)
        merged = records.current_ocr_records(spark, str(tmp_path), target)
        counts.append(len({path.rsplit("/", 2)[0] for path in merged.inputFiles()}))
    again = rows_of_spark(records.current_ocr_records(spark, str(tmp_path), target))
    assert again == rows_of_spark(merged) == rows_of_spark(records.current_ocr_records(spark, str(tmp_path)))
    row = merged.where("idx = 3 and split = 'train'").first()
    assert (row.ground_truth, len(row.ocr), row.copies) == ("b", 2, 4) and merged.count() == 41
    # The later files touch one or two buckets; all others stay in the first run's folder.
    assert counts[0] == 1 and counts[-1] in (2, 3)


def test_causes_of_missed_totals(spark):
    """Made-up receipts with a total of 12345."""
    texts = {1: [], 2: ["TOTAL", "12,345.00"], 3: ["12", "345"], 4: ["12", "x", "345"], 5: ["I2,34S"], 6: ["No 9123456"], 7: ["12745", "1"],
             8: ["99"], 9: ["12345", "7"], 10: [None, "  "], 11: ["1", "2", "3", "4", "5"], 12: ["112", "345"]}
    rows = [(i, "train", _annotation('"12,345.00"'), [(None, t, 1.0) for t in found]) for i, found in texts.items()]
    rows += [(20, "train", None, [(None, "5", 1.0)]), (21, "train", _annotation("null"), [])]
    current = spark.createDataFrame([(*r, None) for r in rows], schemas.OCR_RECORDS)
    assert {r.idx: r.cause for r in misses.explain_misses(current).collect()} == {
        1: "no_text", 2: "cents", 3: "parts", 4: "absent", 5: "letters", 6: "inside", 7: "one_digit", 8: "absent", 10: "no_text",
        11: "parts", 12: "absent"}


def test_failed_images_are_read_again_after_a_stop(spark):
    """Made-up images; receipt 2 fails twice, 9 always, and the recogniser breaks down in the second round."""
    home = job_folder(spark, "retries")
    png = bytes.fromhex("89504E470D0A1A0A0000000D49484452") + bytes(16)
    images = [(1, "train", png, None), (2, "train", png, None), (9, "test", png, None), (3, "train", None, None), (4, "train", b"x", None)]
    spark.createDataFrame(images, schemas.RECEIPT_IMAGES).write.parquet(f"{home}/images")
    down, tried = [True], []

    def read(rows):
        tried.append(rows.select("attempt").first())
        if len(tried) == 2 and down.pop():
            raise RuntimeError("the recogniser is down")
        failed = (F.col("idx") == 9) | (F.col("idx") == 2) & (F.col("attempt") <= 2)
        return rows.select("idx", "split", "ground_truth", F.array().cast(schemas.OCR).alias("ocr"), F.when(failed, "busy").alias("error"))

    def run():
        stream = spark.readStream.schema(schemas.RECEIPT_IMAGES).parquet(f"{home}/images")
        retries.start_retrying_stream(stream, read, f"{home}/sink", f"{home}/checkpoint", max_attempts=4).awaitTermination()

    with pytest.raises(Exception, match="the recogniser is down"):
        run()
    run()
    run()
    assert sorted((r.idx, r.outcome, r.attempt) for r in retries.finished(spark, f"{home}/sink").collect()) == [
        (1, "ok", 1), (2, "ok", 3), (3, "unreadable", 0), (4, "unreadable", 0), (9, "given_up", 4)]
