"""A two-class token tagger for the grand total, on MLlib.

Each token is described by its text, its shape, its digit count, its box on
the 0..1000 page grid and the texts of its neighbours in reading order; the
annotation is never a feature. The featuriser (a SQL transformer and a feature
hasher) and a class-weighted logistic regression form one ``PipelineModel``,
so saving the model saves the featuriser with it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.labels import LABEL_IDS, TOTAL, encode_label
from tillroll.functions.text import ascii_digits, digit_count, token_shape
from tillroll.functions.geometry import rectangle, scale_rectangle
from tillroll.operators.layout import LOOKUP_BUCKET, distinct_by_bucket, join_by_bucket, neighbour_texts, receipt_buckets

FEATURE_COLUMNS = ["idx", "pos", "text", "prev_text", "next_text", "shape", "digits", "x0", "y0", "x1", "y1"]
# Tokens on either side searched for an equal amount (a subtotal or cash line equal to the total).
NEAR = 6
CLASS_WEIGHTS = {"OTHER": 1.0, "TOTAL": 15.0}
HASH_FEATURES = 1 << 16

# Model inputs derived from the feature columns; part of the saved featuriser.
_DERIVE = (
    "SELECT *, lower(text) AS f_text, lower(prev_text) AS f_prev, lower(next_text) AS f_next, "
    "shape AS f_shape, CAST(digits AS DOUBLE) AS f_digits, "
    "CAST(coalesce(x0, -1) AS DOUBLE) AS f_x0, CAST(coalesce(y0, -1) AS DOUBLE) AS f_y0, "
    "CAST(coalesce(x1, -1) AS DOUBLE) AS f_x1, CAST(coalesce(y1, -1) AS DOUBLE) AS f_y1, "
    "CAST(text RLIKE '^[0-9][0-9.,]*$' AS DOUBLE) AS f_price, "
    "CAST(coalesce(same_amount_near, 0) AS DOUBLE) AS f_near "
    "FROM __THIS__"
)
_HASHED = ["f_text", "f_prev", "f_next", "f_shape", "f_digits", "f_x0", "f_y0", "f_x1", "f_y1", "f_price",
           "f_near"]


def token_features(words: DataFrame, pages: DataFrame, how: str = "left", dedupe: bool = False,
                   bucket_size: int = LOOKUP_BUCKET) -> DataFrame:
    """Feature columns of each word: text, neighbours, shape, digits and the clamped grid box.

    ``pages`` has one row per receipt: ``idx, width, height`` and any extra
    columns to carry (such as a hold-out flag); ``how`` is the join type
    (``inner`` keeps only receipts listed in ``pages``). With ``dedupe``,
    identical repeated word rows count once. One shuffle by ``(idx, pos
    bucket)`` serves the page lookup, the de-duplication and the neighbour
    window; extra columns of ``words`` (such as ``label``) are carried through.
    ``same_amount_near`` counts the other tokens within ``NEAR`` places whose
    ASCII digits equal this token's (0 without digits). It uses the same window
    partitioning; the few tokens beyond a bucket's edges come from a small table,
    so the features do not depend on ``bucket_size``.
    """
    raw = receipt_buckets(words, bucket_size=bucket_size)
    keyed = distinct_by_bucket(raw) if dedupe else raw
    joined = join_by_bucket(keyed, pages, how, buckets_from=raw)
    grid = scale_rectangle(rectangle("box"), "width", "height", clamp=True)
    extra = [c for c in pages.columns if c not in ("idx", "width", "height")]
    with_grid = joined.select(
        *[c for c in words.columns if c != "box"], *extra, "_lb",
        grid["x0"].alias("x0"), grid["y0"].alias("y0"), grid["x1"].alias("x1"), grid["y1"].alias("y1"),
        token_shape("text").alias("shape"), digit_count("text").cast("int").alias("digits"))
    near = Window.partitionBy("idx", "_lb").orderBy("pos").rowsBetween(-NEAR, NEAR)
    own = ascii_digits("text")
    order = Window.partitionBy("idx", "_lb").orderBy("pos")
    ranked = (with_grid.withColumn("_near", F.collect_list(own).over(near))
              .withColumn("_from_start", F.row_number().over(order))
              .withColumn("_from_end", F.count(F.lit(1)).over(Window.partitionBy("idx", "_lb")) - F.col("_from_start"))
              .join(tokens_beyond(raw), ["idx", "_lb"], "left"))

    def equal(tokens: str, places: Column) -> Column:
        """Equal amounts among the ``places`` tokens nearest to the bucket."""
        return F.coalesce(F.size(F.filter(tokens, lambda d, i: (i < places) & (d == own))), F.lit(0))

    same = (F.size(F.filter("_near", lambda d: d == own)) - 1 + equal("_before", NEAR + 1 - F.col("_from_start"))
            + equal("_after", NEAR - F.col("_from_end")))
    with_near = ranked.withColumn("same_amount_near", F.when(own != "", same).otherwise(F.lit(0)).cast("int")).drop(
        "_near", "_from_start", "_from_end", "_before", "_after")
    return neighbour_texts(with_near, "idx", "pos", "text", bucket="_lb", edges_from=raw).drop("_lb")


def tokens_beyond(raw: DataFrame) -> DataFrame:
    """``idx, _lb, _before, _after``: digits of the ``NEAR`` distinct tokens on either side of a bucket, nearest first.

    Every bucket gives its first and last few tokens, and takes them from as many
    buckets around it, however few tokens those hold. Receipts of one bucket are left out.
    """
    token = F.struct("pos", ascii_digits("text").alias("d"))
    ends = raw.groupBy("idx", "_lb").agg(F.array_sort(F.collect_set(token)).alias("t"))
    ends = ends.select("idx", "_lb", F.slice("t", 1, NEAR).alias("first"), F.slice(F.reverse("t"), 1, NEAR).alias("last"))
    w = Window.partitionBy("idx").orderBy("_lb")
    before = F.flatten(F.reverse(F.collect_list("last").over(w.rowsBetween(-NEAR, -1))))
    after = F.flatten(F.collect_list("first").over(w.rowsBetween(1, NEAR)))
    return (ends.withColumn("_before", before).withColumn("_after", after)
            .filter((F.size("_before") > 0) | (F.size("_after") > 0))
            .select("idx", "_lb", F.transform("_before", lambda t: t["d"]).alias("_before"),
                    F.transform("_after", lambda t: t["d"]).alias("_after")))


def with_targets(features: DataFrame, weights: dict[str, float] = CLASS_WEIGHTS) -> DataFrame:
    """Add ``label_id`` and the class ``weight`` from ``label``."""
    weight = F.when(F.col("label") == TOTAL, F.lit(weights[TOTAL])).otherwise(F.lit(weights["OTHER"]))
    return features.withColumn("label_id", encode_label("label")).withColumn("weight", weight)


def build_tagger(max_iter: int = 15, reg_param: float = 0.0) -> Pipeline:
    """Featuriser and class-weighted logistic regression as one pipeline."""
    return Pipeline(stages=[
        SQLTransformer(statement=_DERIVE),
        FeatureHasher(inputCols=_HASHED, outputCol="features", numFeatures=HASH_FEATURES,
                      categoricalCols=["f_text", "f_prev", "f_next", "f_shape"]),
        LogisticRegression(featuresCol="features", labelCol="label_id", weightCol="weight",
                           predictionCol="prediction_d", probabilityCol="probability",
                           rawPredictionCol="raw", maxIter=max_iter, regParam=reg_param,
                           family="binomial"),
    ])


def fit_tagger(train: DataFrame, max_iter: int = 15, reg_param: float = 0.0) -> PipelineModel:
    """Fit on feature rows with ``label_id`` and ``weight``; rows without a label id are skipped.

    The optimiser passes over the rows many times, so they are first written to
    the session's checkpoint folder: a lost executor then re-reads its part
    instead of recomputing the feature joins and shuffles.
    """
    rows = train.filter(F.col("label_id").isNotNull()).checkpoint(eager=True)
    return build_tagger(max_iter, reg_param).fit(rows)


def loss_history(model: PipelineModel) -> list[tuple[int, float]]:
    """``(pass, loss)`` per optimiser pass, counted from 1: the weighted mean training loss."""
    history = model.stages[-1].summary.objectiveHistory[1:]  # the first is the loss before any pass
    return [(i + 1, float(v)) for i, v in enumerate(history)]


def tag(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``prediction``, the most likely class (0 OTHER, 1 TOTAL), never NULL."""
    scored = model.transform(features)
    return scored.withColumn("prediction", F.col("prediction_d").cast("int")).drop(
        "features", "raw", "probability", "prediction_d",
        *[c for c in scored.columns if c.startswith("f_")])


def tagger_metrics(predictions: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``tp, fp, fn``, precision, recall and F1 for TOTAL over rows with a label id, for each group."""
    rows = predictions.filter(F.col("label_id").isNotNull())
    total = LABEL_IDS[TOTAL]
    counts = rows.groupBy(*(by or [])).agg(
        F.count_if((F.col("prediction") == total) & (F.col("label_id") == total)).alias("tp"),
        F.count_if((F.col("prediction") == total) & (F.col("label_id") != total)).alias("fp"),
        F.count_if((F.col("prediction") != total) & (F.col("label_id") == total)).alias("fn"),
    )
    p = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")), F.lit(0.0))
    withpr = counts.withColumn("precision", p).withColumn("recall", r)
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall")), F.lit(0.0))
    return withpr.withColumn("f1", f1)
