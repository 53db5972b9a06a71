"""Token tables and reports on a few made-up receipts, with the expected rows written out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tillroll import schemas
from tillroll.operators import labeling, layout, records, tokens

BOX = [[0.0, 0.0], [100.0, 0.0], [100.0, 50.0], [0.0, 50.0]]


def _total(price: str) -> str:
    return '{"gt_parse": {"total": {"total_price": "' + price + '"}}}'


@pytest.fixture(scope="module")
def receipts(spark):
    """One receipt written twice, one without confidences, and one without text or annotation."""
    when = dt.datetime(2026, 3, 2)
    first = (1, "train", _total("75,000"), [(BOX, " TOTAL ", 0.9), (BOX, "75,000", 0.4), (BOX, None, 0.1), (BOX, "", 0.2)], when)
    rows = [first, first, (2, "train", _total("Rp. 23.45"), [(BOX, "23.45", None)], when), (3, "train", None, [], when)]
    return spark.createDataFrame(rows, schemas.OCR_RECORDS)


def test_token_tables(spark, receipts):
    current = records.latest_records(receipts)
    exploded = tokens.explode_tokens(current)
    assert sorted((r.idx, r.pos, r.text) for r in exploded.where("text is not null").collect()) == [
        (1, 0, " TOTAL "), (1, 1, "75,000"), (1, 3, ""), (2, 0, "23.45")]
    assert exploded.count() == 5
    flagged = tokens.flag_low_confidence(tokens.clean_tokens(exploded)).collect()
    assert {(r.text, r.low_conf) for r in flagged} == {("TOTAL", False), ("75,000", True), ("23.45", None)}
    keys = spark.createDataFrame([("train", 2), ("train", 1), ("test", 1)], "split string, idx long")
    assert [r.text for r in tokens.receipt_listing(current, keys, limit=2).collect()] == ["TOTAL", "75,000"]


def test_labels_and_boxes_of_words(spark):
    words = spark.createDataFrame([(1, 0, "a", 1.0, BOX, "TOTAL"), (1, 1, "b", 1.0, BOX, "OTHER"), (2, 0, "c", 1.0, BOX, "OTHER"),
                                   (2, 1, "d", 1.0, BOX, "SUM"), (3, 0, "e", 1.0, BOX, "OTHER"), (4, 0, "f", 1.0, None, None)],
                                  schemas.LABELED_WORDS)
    pages = spark.createDataFrame([(1, 100, 50), (2, 50, 50), (4, 100, 50)], "idx long, width int, height int")
    assert {tuple(r) for r in labeling.label_distribution(words).collect()} == {("TOTAL", 1), ("OTHER", 3), ("SUM", 1), (None, 1)}
    assert {tuple(r) for r in layout.validate_examples(words, pages).collect()} == {(2, 1, 2), (3, 0, 1), (4, 1, 1)}
