"""Tagger jobs: training set, training, persistence, scoring and evaluation.

Only receipts with at least one TOTAL word take part; exactly a fifth of them
(seed 42) is held out by ``seeded_holdout``, which every job here recomputes
identically. Trained models are kept under the shared folder, one folder per
data folder, and published as versions: a model is used only once its
``_COMMITTED`` marker exists.
"""

from __future__ import annotations

import functools
import logging
import statistics

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.annotation import true_total
from tillroll.functions.labels import encode_label
from tillroll.functions.text import ascii_digits, clean_segments
from tillroll.operators import labeling, layout, records, tagger, tokens
from tillroll.sources import tables, versioned
from tillroll.sources.workspace import fingerprint, job_folder, mark_done, stable_folder

log = logging.getLogger(__name__)

SEED = 42
TEST_FRACTION = 0.2


def _raw_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_labeled_words(spark, data_dir)


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_page_sizes(spark, data_dir, "train").select("idx", "width", "height")


def _split(words: DataFrame, fraction: float, seed: int) -> DataFrame:
    return layout.split_receipts(words, fraction, seed)


def model_home(spark: SparkSession, data_dir: str) -> str:
    """Folder holding the versions of the tagger trained on a data folder's present words."""
    return stable_folder(spark, "total_tagger", data_dir,
                         fingerprint(spark, tables.table_path(data_dir, tables.LABELED_WORDS)))


def latest_model_path(spark: SparkSession, home: str) -> str | None:
    """Newest committed model version in a model folder, or None."""
    done = versioned.committed_versions(spark, home, "_COMMITTED")
    return f"{home}/{done[-1]}" if done else None


def save_model(spark: SparkSession, model: PipelineModel, home: str, fraction: float = TEST_FRACTION,
               seed: int = SEED) -> str:
    """Save a model with its featuriser and its hold-out as a new committed version."""
    path = versioned.claim_version(spark, home)
    model.write().save(path)
    spark.createDataFrame([(fraction, seed)], "fraction double, seed long").coalesce(1).write.json(f"{path}/holdout")
    mark_done(spark, path)
    return path


def saved_holdout(spark: SparkSession, path: str) -> tuple[float, int]:
    """The fraction and seed that chose the receipts held out from a saved model."""
    row = spark.read.schema("fraction double, seed long").json(f"{path}/holdout").first()
    return row["fraction"], row["seed"]


def token_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagger features of every labelled word: text, shape, grid box and neighbours."""
    return tagger.token_features(_raw_words(spark, data_dir), _pages(spark, data_dir), dedupe=True).select(
        *tagger.FEATURE_COLUMNS)


def _training_rows(spark: SparkSession, data_dir: str, fraction: float, seed: int) -> DataFrame:
    split = _split(_raw_words(spark, data_dir), fraction, seed)
    lookup = split.join(_pages(spark, data_dir), "idx", "left")
    features = tagger.token_features(_raw_words(spark, data_dir), lookup, how="inner", dedupe=True)
    return tagger.with_targets(features)


def train(spark: SparkSession, data_dir: str, fraction: float = TEST_FRACTION, seed: int = SEED,
          max_iter: int = 15) -> tuple[PipelineModel, str]:
    """Fit the tagger on the training receipts and save it; returns the model and its folder."""
    rows = _training_rows(spark, data_dir, fraction, seed)
    model = tagger.fit_tagger(rows.filter(~F.col("holdout")), max_iter=max_iter)
    path = save_model(spark, model, model_home(spark, data_dir), fraction, seed)
    log.info("saved tagger to %s", path)
    return model, path


def load_or_train(spark: SparkSession, data_dir: str, model_path: str | None = None) -> tuple[PipelineModel, str]:
    """The given model, else the newest saved for this data folder, else a new one; and its folder."""
    path = model_path or latest_model_path(spark, model_home(spark, data_dir))
    if path is not None:
        return PipelineModel.load(path), path
    return train(spark, data_dir)


def train_total_tagger(spark: SparkSession, data_dir: str, fraction: float = TEST_FRACTION,
                       seed: int = SEED, max_iter: int = 15) -> DataFrame:
    """Train and save the tagger; one row per optimiser pass with its weighted mean loss."""
    model, _ = train(spark, data_dir, fraction, seed, max_iter)
    return spark.createDataFrame(tagger.loss_history(model), "pass int, loss double")


def _heldout_predictions(spark: SparkSession, data_dir: str, model: PipelineModel,
                         fraction: float, seed: int) -> DataFrame:
    rows = _training_rows(spark, data_dir, fraction, seed).filter(F.col("holdout"))
    return tagger.tag(model, rows)


def evaluate_total_tagger(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Held-out token-level precision, recall and F1 for TOTAL, and the receipts held out."""
    model, path = load_or_train(spark, data_dir, model_path)
    fraction, seed = saved_holdout(spark, path)
    metrics = tagger.tagger_metrics(_heldout_predictions(spark, data_dir, model, fraction, seed))
    held = _split(_raw_words(spark, data_dir), fraction, seed).agg(
        F.count_if("holdout").alias("receipts"))
    return metrics.crossJoin(held).select("tp", "fp", "fn", "precision", "recall", "f1", "receipts")


def tagger_error_contexts(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Held-out tagging errors grouped by the word before the token.

    ``error`` is ``false_positive`` (tagged TOTAL, labelled OTHER) or
    ``false_negative``; the counts show which lines, such as SUBTOTAL, CASH or
    TAX, the tagger confuses with the grand total.
    """
    model, path = load_or_train(spark, data_dir, model_path)
    fraction, seed = saved_holdout(spark, path)
    preds = _heldout_predictions(spark, data_dir, model, fraction, seed)
    wrong = preds.filter(F.col("label_id").isNotNull() & (F.col("prediction") != F.col("label_id")))
    error = F.when(F.col("prediction") == 1, F.lit("false_positive")).otherwise(F.lit("false_negative"))
    return wrong.groupBy(error.alias("error"), F.col("prev_text")).agg(F.count(F.lit(1)).alias("tokens"))


def tag_tokens(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The saved tagger's prediction for every labelled word."""
    model, _ = load_or_train(spark, data_dir, model_path)
    features = tagger.token_features(_raw_words(spark, data_dir), _pages(spark, data_dir), dedupe=True)
    features = features.withColumn("label_id", encode_label("label"))
    return tagger.tag(model, features).select("idx", "pos", "text", "label_id", "prediction")


def persist_tagger(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Save the tagger to a folder, load it in a fresh session, and compare predictions."""
    model, trained = load_or_train(spark, data_dir)
    folder = folder or job_folder(spark, "persisted_tagger")
    path = save_model(spark, model, folder, *saved_holdout(spark, trained))
    fresh = spark.newSession()
    reloaded = PipelineModel.read().session(fresh).load(path)
    before = tagger.tag(model, tagger.token_features(_raw_words(spark, data_dir), _pages(spark, data_dir),
                                                     dedupe=True))
    after = tagger.tag(reloaded, tagger.token_features(_raw_words(fresh, data_dir), _pages(fresh, data_dir),
                                                       dedupe=True))
    return (before.select("idx", "pos", F.col("prediction").alias("before"))
            .join(after.select("idx", "pos", F.col("prediction").alias("after")), ["idx", "pos"], "full"))


def predict_receipt_totals(spark: SparkSession, data_dir: str, split: str = "train",
                           model_path: str | None = None) -> DataFrame:
    """Per current record of a split: the words tagged TOTAL, or why there are none.

    Tokens are cleaned as in training and boxes are scaled to the receipt's own
    page in the split. ``status`` is ``no_text`` without a clean token,
    ``none_found`` when nothing is tagged, else ``found``.
    """
    model, _ = load_or_train(spark, data_dir, model_path)
    current = records.latest_records(tables.read_ocr_records(spark, data_dir, split))
    present = current.select("idx", "split", F.size(clean_segments("ocr")).alias("n_clean"))
    clean = tokens.clean_tokens(tokens.explode_tokens(current)).select("idx", "pos", "text", "box")
    pages = tables.read_page_sizes(spark, data_dir, split).select("idx", "width", "height")
    scored = tagger.tag(model, tagger.token_features(clean, pages))
    found = scored.groupBy("idx").agg(F.array_sort(F.collect_list(
        F.when(F.col("prediction") == 1, F.struct("pos", "text")))).alias("_hits"))
    joined = present.join(found, "idx", "left")
    hits = F.coalesce(F.transform("_hits", lambda h: h["text"]), F.array().cast("array<string>"))
    status = (F.when(F.col("n_clean") == 0, F.lit("no_text"))
              .when(F.size(hits) == 0, F.lit("none_found")).otherwise(F.lit("found")))
    return joined.select("idx", "split", status.alias("status"), hits.alias("words"))


def tagger_report_with_ceiling(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Held-out precision, recall and F1 next to the train split's OCR ceiling."""
    metrics = evaluate_total_tagger(spark, data_dir, model_path)
    figures = records.latest_figures(tables.read_ocr_records(spark, data_dir, "train"))
    ceiling = labeling.capture_summary(figures)
    return metrics.crossJoin(ceiling).select(
        "precision", "recall", "f1", "receipts", "checked", "exact", "pct_exact")


def cross_validate_tagger(spark: SparkSession, data_dir: str, folds: int = 5, seed: int = SEED,
                          max_iter: int = 15) -> DataFrame:
    """Score every receipt with a tagger trained on the other folds; one row per fold.

    The features are computed once and checkpointed for all folds. The mean and
    spread of F1 are logged. There must be at least ``folds`` receipts with a TOTAL word.
    """
    words = _raw_words(spark, data_dir)
    dealt = layout.seeded_folds(layout.receipts_having_total(words), folds, seed)
    lookup = dealt.join(_pages(spark, data_dir), "idx", "left")
    rows = tagger.with_targets(tagger.token_features(words, lookup, how="inner", dedupe=True))
    rows = rows.filter(F.col("label_id").isNotNull()).checkpoint()
    scored = []
    for fold in range(1, folds + 1):
        model = tagger.build_tagger(max_iter).fit(rows.filter(F.col("fold") != fold))
        scored.append(tagger.tag(model, rows.filter(F.col("fold") == fold)).select("fold", "label_id", "prediction"))
    metrics = tagger.tagger_metrics(functools.reduce(DataFrame.union, scored), ["fold"])
    sizes = dealt.groupBy("fold").agg(F.count(F.lit(1)).alias("receipts"))
    found = sizes.join(metrics, "fold").select("fold", "receipts", "tp", "fp", "fn", "precision", "recall", "f1")
    results = found.orderBy("fold").collect()
    f1 = [r["f1"] for r in results]
    log.info("F1 over %d folds: mean %.3f, standard deviation %.3f", folds, statistics.fmean(f1), statistics.pstdev(f1))
    return spark.createDataFrame(results, found.schema)


def total_extraction_funnel(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Per split, how many receipts' totals survive annotation, OCR and tagging.

    Each count keeps only receipts of the one before: annotated, with readable
    text, with the total among the tokens, with it tagged, and with no other
    number tagged. Receipts of all splits are tagged together, named by split and ``idx``.
    """
    model, _ = load_or_train(spark, data_dir, model_path)
    receipt = F.struct("split", "idx").alias("idx")
    truths = tables.read_receipt_images(spark, data_dir).select(receipt, true_total("ground_truth").alias("truth"))
    lookup = truths.join(tables.read_page_sizes(spark, data_dir).select(receipt, "width", "height"), "idx", "left")
    current = records.latest_records(tables.read_ocr_records(spark, data_dir))
    clean = tokens.clean_tokens(tokens.explode_tokens(current)).select(receipt, "pos", "text", "box")
    scored = tagger.tag(model, tagger.token_features(clean, lookup))
    digits, tagged = ascii_digits("text"), F.col("prediction") == 1
    is_total = F.coalesce(digits == F.col("truth"), F.lit(False))
    read = scored.groupBy("idx").agg(
        F.lit(True).alias("readable"), F.max(is_total).alias("captured"), F.max(is_total & tagged).alias("tagged"),
        (~F.max(tagged & (digits != "") & ~is_total)).alias("correct"))
    steps, kept = [], F.col("truth").isNotNull()
    for name in ("annotated", "readable", "captured", "tagged", "correct"):
        kept = kept if name == "annotated" else kept & F.coalesce(F.col(name), F.lit(False))
        steps.append(F.count_if(kept).alias(name))
    counts = truths.join(read, "idx", "left").groupBy(F.col("idx.split").alias("split")).agg(
        F.count(F.lit(1)).alias("images"), *steps)
    return counts.withColumn("pct_correct", labeling.percentage("correct", "annotated"))


def prepare_training_set(spark: SparkSession, data_dir: str, fraction: float = TEST_FRACTION,
                         seed: int = SEED, target: str | None = None) -> DataFrame:
    """One example per receipt with a TOTAL word and its hold-out flag, written as a table.

    Label ids and box ranges are validated and receipts lacking a page size are
    counted; both reports are logged.
    """
    words = _raw_words(spark, data_dir)
    pages = _pages(spark, data_dir)
    split = _split(words, fraction, seed)
    lookup = split.join(pages, "idx", "left")
    examples = layout.assemble_examples(words, lookup, dedupe=True, how="inner").join(split, "idx", "inner")
    problems = layout.problem_counts(layout.validate_examples(words, lookup, dedupe=True, how="inner")).first()
    unsized = split.join(pages.filter(F.col("width").isNotNull() & F.col("height").isNotNull()),
                         "idx", "left_anti").count()
    log.info("examples: %d receipts with bad labels, %d with off-grid boxes, %d without a page size",
             problems["receipts_bad_labels"], problems["receipts_bad_boxes"], unsized)
    target = target or job_folder(spark, "training_set")
    versioned.write_version(examples, target)
    return versioned.read_current(spark, target).select("idx", "words", "boxes", "labels", "holdout")
