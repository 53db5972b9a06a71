"""Laws of the jobs that have no exact reference SQL: sizes, bounds, round trips, convergence."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from tillroll.operators import layout, quantiles
from tillroll.plans import images, records, storage, tagging, words
from tillroll.sources import tables, versioned
from tillroll.sources.workspace import job_folder


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def sf01(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize("n,held", [(4, 0), (5, 1), (499, 99), (0, 0)])
def test_holdout_has_exact_size(spark, n, held):
    ids = spark.range(n).select(F.col("id").alias("idx"))
    out = layout.seeded_holdout(ids, 0.2, 42)
    assert out.count() == n
    assert out.filter("holdout").count() == held


def test_holdout_ignores_partitioning_and_order(spark):
    rng = random.Random(7)
    ids = spark.createDataFrame([(v,) for v in {rng.getrandbits(62) for _ in range(3000)}], "idx long")
    a = {r["idx"] for r in layout.seeded_holdout(ids, 0.2, 42).filter("holdout").collect()}
    b = {r["idx"] for r in layout.seeded_holdout(ids.repartition(13).orderBy(F.rand(3)), 0.2, 42)
         .filter("holdout").collect()}
    c = {r["idx"] for r in layout.seeded_holdout(ids, 0.2, 43).filter("holdout").collect()}
    assert a == b and len(a) == math.floor(0.2 * ids.count()) and a != c


def test_split_receipts_covers_receipts_with_total(spark, sf):
    split = words.split_receipts(spark, sf)
    having = layout.receipts_having_total(tables.read_labeled_words(spark, sf))
    assert {r["idx"] for r in split.collect()} == {r["idx"] for r in having.collect()}
    assert split.filter("holdout").count() == math.floor(0.2 * having.count())


def test_kth_smallest_matches_sorting(spark):
    rng = random.Random(11)
    values = [round(rng.random(), 2) for _ in range(20000)] + [None, float("nan")] + [0.5] * 5000
    df = spark.createDataFrame([(v,) for v in values], "v double").persist()
    clean = sorted(v for v in values if v is not None and not math.isnan(v))
    for k in (1, 2, 777, len(clean) // 2, len(clean)):
        assert quantiles.kth_smallest(df, "v", k) == clean[k - 1]
    assert quantiles.kth_smallest(df, "v", len(clean) + 1) is None
    small = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "v double")
    assert quantiles.lower_quantile(small, "v", 0.5) == 2.0


def test_approximate_quantiles_within_rank_error(spark, sf01):
    out = words.approx_confidence_quantiles(spark, sf01).first()
    confs = sorted(r["conf"] for r in tables.read_labeled_words(spark, sf01).select("conf").collect())
    n = len(confs)
    assert out["n"] == n
    assert out["mean"] == pytest.approx(sum(confs) / n)
    for q, name in [(0.1, "p10"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
        v = out[name]
        ranks = [i + 1 for i, c in enumerate(confs) if c == v]
        assert ranks, f"{name} is not an observed value"
        assert min(abs(r - math.ceil(q * n)) for r in ranks) <= 0.01 * n


def test_approximate_median_within_rank_error(spark, sf01):
    out = records.confidence_stats(spark, sf01).first()
    exact = records.confidence_stats_exact(spark, sf01).first()
    assert out["conf_mean"] == exact["conf_mean"]
    assert out["conf_min"] == exact["conf_min"] and out["conf_max"] == exact["conf_max"]
    assert abs(out["conf_median"] - exact["conf_median"]) < 0.05


def test_bucketed_neighbours_equal_a_plain_window(spark, sf01):
    df = layout.distinct_words(tables.read_labeled_words(spark, sf01)).select("idx", "pos", "text")
    got = layout.neighbour_texts(df, bucket_size=3)
    w = Window.partitionBy("idx").orderBy("pos")
    want = df.withColumn("prev_text", F.lag("text").over(w)).withColumn("next_text", F.lead("text").over(w))
    cols = ["idx", "pos", "text", "prev_text", "next_text"]
    assert rows_of_spark(got.select(*cols)) == rows_of_spark(want.select(*cols))


def test_coverage_laws(spark, sf01):
    report = records.total_capture_report(spark, sf01).first()
    assert report["exact"] <= report["substring"] <= report["checked"]
    cov = records.total_coverage(spark, sf01)
    assert cov.filter("total_exact AND NOT total_substr").count() == 0
    misses = records.coverage_misses(spark, sf01).count()
    assert misses + report["substring"] == report["checked"]


def test_current_records_upsert_is_idempotent(spark, sf):
    target = job_folder(spark, "test_current_records")
    first = rows_of_spark(records.current_ocr_records(spark, sf, target))
    second = rows_of_spark(records.current_ocr_records(spark, sf, target))
    assert first == second
    assert len(versioned.committed_versions(spark, target)) == 2


def test_failed_write_leaves_previous_version(spark, sf):
    target = job_folder(spark, "test_versioned")
    versioned.write_version(spark.range(3), target)
    with pytest.raises(Exception):
        versioned.write_version(spark.range(5).select(F.assert_true(F.col("id") < 2).alias("id")), target)
    assert versioned.read_current(spark, target).count() == 3


def test_labeled_words_round_trip(spark, sf):
    target = job_folder(spark, "test_labeled_words")
    back = storage.write_labeled_words(spark, sf, target)
    assert rows_of_spark(back) == rows_of_spark(tables.read_labeled_words(spark, sf))
    again = storage.write_labeled_words(spark, sf, target)
    assert again.count() == back.count()


def test_json_export_round_trip_and_quarantine(spark, sf):
    folder = job_folder(spark, "test_json")
    back = storage.export_ocr_json(spark, sf, folder)
    assert rows_of_spark(back) == rows_of_spark(tables.read_ocr_records(spark, sf).select(*back.columns))
    # A corrupt line, made up for the test, appended as a new part.
    spark.createDataFrame([("{\"idx\": 1, \"ocr\": [",)], "value string").write.mode("append").text(
        f"{folder}/split=train")
    from tillroll.sources import ocr_json
    good, bad = ocr_json.read_ocr_json(spark, folder)
    assert good.count() == back.count()
    assert bad.count() == 1 and bad.first()["split"] == "train"


def test_image_split_and_quarantine_cover_the_split(spark, data_root):
    odd = f"{data_root}/odd"
    quarantine = job_folder(spark, "test_images")
    valid = images.read_image_split(spark, odd, "train", quarantine).count()
    rejected = versioned.read_current(spark, quarantine).count()
    assert valid + rejected == tables.read_receipt_images(spark, odd, "train").count()


def test_pending_and_progress_agree(spark, data_root):
    odd = f"{data_root}/odd"
    progress = images.ocr_progress_by_split(spark, odd).collect()
    pending = images.pending_receipts(spark, odd)
    assert sum(r["pending"] for r in progress) == pending.count()
    assert all(r["done"] + r["pending"] == r["images"] for r in progress)


def test_tagger_learns_and_survives_reload(spark, sf01):
    losses = tagging.train_total_tagger(spark, sf01).collect()
    assert [r["pass"] for r in losses] == list(range(1, len(losses) + 1))
    assert losses[-1]["loss"] < losses[0]["loss"]
    metrics = tagging.evaluate_total_tagger(spark, sf01).first()
    n = layout.receipts_having_total(tables.read_labeled_words(spark, sf01)).count()
    assert metrics["receipts"] == math.floor(0.2 * n)
    assert metrics["tp"] > 0  # an always-OTHER tagger finds no TOTAL token
    persisted = tagging.persist_tagger(spark, sf01)
    assert persisted.filter("before IS NULL OR after IS NULL OR before <> after").count() == 0
    errors = {r["error"]: r["n"] for r in tagging.tagger_error_contexts(spark, sf01)
              .groupBy("error").agg(F.sum("tokens").alias("n")).collect()}
    assert errors.get("false_positive", 0) == metrics["fp"]
    assert errors.get("false_negative", 0) == metrics["fn"]
    tagged = tagging.tag_tokens(spark, sf01)
    assert tagged.filter(F.col("prediction").isNull()).count() == 0


def test_predictions_tell_no_text_from_none_found(spark, data_root):
    odd = f"{data_root}/odd"
    out = tagging.predict_receipt_totals(spark, odd)
    current = records.clean_tokens(spark, odd).filter(F.col("split") == "train").select("idx").distinct()
    no_text = {r["idx"] for r in out.filter(F.col("status") == "no_text").collect()}
    with_tokens = {r["idx"] for r in current.collect()}
    all_keys = {r["idx"] for r in out.collect()}
    assert no_text == all_keys - with_tokens
    assert out.filter((F.col("status") != "found") & (F.size("words") > 0)).count() == 0


def test_training_set_is_aligned_and_exactly_split(spark, sf01):
    out = tagging.prepare_training_set(spark, sf01)
    having = layout.receipts_having_total(tables.read_labeled_words(spark, sf01))
    assert out.count() == having.count()
    assert out.filter("holdout").count() == math.floor(0.2 * having.count())
    assert out.filter((F.size("words") != F.size("labels")) | (F.size("words") != F.size("boxes"))).count() == 0
    assert out.filter(~F.array_contains("labels", 1)).count() == 0
    sizes = layout.distinct_words(tables.read_labeled_words(spark, sf01)).groupBy("idx").count()
    joined = out.join(sizes, "idx").filter(F.size("words") != F.col("count"))
    assert joined.count() == 0


def test_bucketed_lookup_equals_a_plain_join_on_a_hot_receipt(spark):
    # One made-up receipt with 5,000 words next to small ones; tiny buckets split it many ways.
    rows = [(7, p, f"w{p}") for p in range(0, 10000, 2)] + [(i, p, "x") for i in range(20) for p in range(5)]
    words = spark.createDataFrame(rows + rows[:50], "idx long, pos int, text string")
    lookup = spark.createDataFrame([(7, 600), (3, 800), (99, 1)], "idx long, width int")
    for how in ("left", "inner", "left_semi"):
        got = layout.per_receipt_join(words, lookup, how, bucket_size=64)
        want = words.join(lookup, "idx", how)
        assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)
    deduped = layout.per_receipt_join(words, lookup, "left", bucket_size=64, dedupe=True)
    assert rows_of_spark(deduped) == rows_of_spark(words.distinct().join(lookup, "idx", "left").select(
        *deduped.columns))


def test_total_label_exactly_when_total_read_whole(spark, sf01):
    labelled = records.label_tokens(spark, sf01).filter((F.col("split") == "train") & (F.col("label") == "TOTAL"))
    with_label = {r["idx"] for r in labelled.select("idx").distinct().collect()}
    exact = {r["idx"] for r in records.total_coverage(spark, sf01).filter("total_exact").collect()}
    assert with_label == exact


def test_clamped_boxes_stay_on_the_grid(spark, data_root):
    boxes = words.scale_boxes(spark, f"{data_root}/odd")
    off = boxes.filter(" OR ".join(f"{c} < 0 OR {c} > 1000" for c in ("x0", "y0", "x1", "y1")))
    assert off.count() == 0
    raw = words.scale_boxes(spark, f"{data_root}/odd", clamp=False)
    assert raw.filter("x1 > 1000").count() > 0  # the unclamped grid does leave the page


def test_reports_on_an_empty_split(spark, sf):
    capture = records.total_capture_report(spark, sf, split="nosuchsplit").first()
    assert (capture["checked"], capture["exact"], capture["pct_exact"], capture["pct_substring"]) == (0, 0, None, None)
    profile = records.corpus_profile_report(spark, sf, split="nosuchsplit").first()
    assert profile["records"] == 0 and profile["conf_median"] is None and profile["low_conf_pct"] is None
    assert records.confidence_stats_exact(spark, sf, split="nosuchsplit").first()["conf_median"] is None
    assert records.tokens_per_document(spark, sf, split="nosuchsplit").first()["tokens_mean"] is None


def test_page_sizes_are_stored_for_each_data_folder(spark, sf, data_root):
    before = rows_of_spark(words.scale_boxes(spark, sf))
    again = words.scale_boxes(spark, sf)
    assert "content" not in again._jdf.queryExecution().executedPlan().toString()
    assert rows_of_spark(again) == before
    other = tables.read_page_sizes(spark, f"{data_root}/sf0.01")
    assert other.count() > tables.read_page_sizes(spark, sf).count()


def test_command_line_publishes_a_job(spark, sf):
    from tillroll.__main__ import main
    target = job_folder(spark, "test_cli")
    main(["label_distribution", sf, "--output", target])
    got = rows_of_spark(versioned.read_current(spark, target))
    assert got == rows_of_spark(words.label_distribution(spark, sf))


def test_bucketed_dedupe_collapses_a_hot_copy_group(spark):
    # Made-up rows: 30,000 identical copies of one word next to a few distinct ones.
    rows = [(7, 3, "TOTAL", 0.9)] * 30000 + [(7, p, f"w{p}", 0.5) for p in range(40000, 40100, 7)]
    words = spark.createDataFrame(rows + [(1, 0, None, None), (1, 0, None, None)], "idx long, pos int, text string, conf double")
    keyed = layout.receipt_buckets(words, bucket_size=64)
    got = layout.distinct_by_bucket(keyed)
    assert rows_of_spark(got) == rows_of_spark(keyed.distinct())
    assert got.columns == keyed.columns


def test_upsert_keeps_the_newer_record_either_way(spark):
    import datetime as dt
    from tillroll.operators import records as ops
    schema = "idx long, split string, ground_truth string, " \
             "ocr array<struct<box:array<array<double>>,text:string,conf:double>>, written_at timestamp"
    t0, t1, t2 = (dt.datetime(2026, 3, d) for d in (2, 3, 4))
    seg = [{"box": None, "text": "75,000", "conf": 0.8}]
    # Made-up records of one receipt written at three times.
    old = spark.createDataFrame([(1, "train", "a", seg, t1)], schema)
    newer = spark.createDataFrame([(1, "train", "b", seg + seg, t2)], schema)
    older = spark.createDataFrame([(1, "train", "c", [], t0)], schema)
    current = ops.upsert_current_records(None, old)
    after_newer = ops.upsert_current_records(current, newer).first()
    after_older = ops.upsert_current_records(current, older).first()
    assert after_newer["ground_truth"] == "b" and after_newer["written_at"] == t2
    assert after_older["ground_truth"] == "a" and after_older["written_at"] == t1


def test_json_export_keeps_non_ascii_text(spark, data_root):
    folder = job_folder(spark, "test_json_utf8")
    storage.export_ocr_json(spark, f"{data_root}/odd", folder)
    lines = spark.read.text(folder).select("value")
    source = tables.read_ocr_records(spark, f"{data_root}/odd").filter(
        F.exists("ocr", lambda s: s["text"].rlike("[０-９]"))).count()
    assert source > 0
    assert lines.filter(F.col("value").rlike("[０-９]")).count() >= source
