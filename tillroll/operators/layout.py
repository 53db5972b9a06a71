"""Training-set preparation over labelled words: boxes, ids, examples, split.

Receipts are very uneven: one paper roll can hold a large share of all words.
Nothing here sorts or windows a whole receipt in one task except where the
output itself is one row per receipt (``assemble_examples``), and that list is
built from partial aggregates.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.geometry import GRID, rectangle, scale_rectangle
from tillroll.functions.labels import LABEL_IDS, TOTAL, encode_label
from tillroll.functions.png import png_height, png_width
from tillroll.functions.text import trim_spaces

NEIGHBOUR_BUCKET = 16384
LOOKUP_BUCKET = 16384
# Repeats of one row listed by one array.
REPEATS = 10_000


def receipt_buckets(words: DataFrame, order: str = "pos", bucket_size: int = LOOKUP_BUCKET,
                    name: str = "_lb") -> DataFrame:
    """Add a position bucket column that, with ``idx``, splits long receipts."""
    return words.withColumn(name, F.floor(F.col(order) / F.lit(bucket_size)).cast("long"))


def distinct_by_bucket(keyed: DataFrame, key: str | list[str] = "idx", bucket: str = "_lb") -> DataFrame:
    """Identical rows once, shuffled by ``(key, bucket)`` rather than by every column.

    Rows are gathered per bucket as a set, an aggregate Spark combines
    map-side, so a huge group of identical copies shrinks to one row per
    partition before the shuffle. A set holds at most one bucket of a receipt.
    The output is hash-partitioned by ``(key, bucket)``, which the bucketed
    join and the neighbour window then reuse without another shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in keyed.columns if c not in (*keys, bucket)]
    grouped = keyed.groupBy(*keys, bucket).agg(F.collect_set(F.struct(*rest)).alias("_rows"))
    return grouped.select(*keys, bucket, F.explode("_rows").alias("_row")).select(
        *keys, bucket, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*keyed.columns)


def join_by_bucket(keyed: DataFrame, lookup: DataFrame, how: str = "left", key: str | list[str] = "idx",
                   bucket: str = "_lb", buckets_from: DataFrame | None = None) -> DataFrame:
    """Join bucketed word rows to a one-row-per-receipt table on ``(key, bucket)``.

    The lookup rows are copied once per bucket that the receipt actually has (a
    small, partially aggregated key list), so the join is keyed by both columns
    and the output stays hash-partitioned by them for later windows and
    aggregates on the same keys. ``key`` may name several columns. The bucket
    column is kept. ``buckets_from`` is a cheaper source of the same
    ``(key, bucket)`` pairs, such as the rows before de-duplication.
    """
    keys = [key] if isinstance(key, str) else list(key)
    buckets = (keyed if buckets_from is None else buckets_from).select(*keys, bucket).distinct()
    copies = buckets.join(lookup, keys, "inner")
    return keyed.join(copies, [*keys, bucket], how)


def per_receipt_join(words: DataFrame, lookup: DataFrame, how: str = "left", key: str | list[str] = "idx",
                     order: str = "pos", bucket_size: int = LOOKUP_BUCKET, dedupe: bool = False) -> DataFrame:
    """Join word rows to a table with one row per receipt, without a hot-receipt task.

    A plain join on ``key`` sends all words of a receipt to one task. Here the
    words are keyed by ``(key, order // bucket_size)`` (see ``join_by_bucket``),
    so a receipt with millions of words spreads over many tasks. ``how`` is
    ``left``, ``inner``, ``left_semi`` or ``left_anti``. With ``dedupe``,
    identical word rows count once; they are removed before the join by
    ``distinct_by_bucket``, which combines copies map-side, so even a huge group
    of identical copies never lands in one task, and its shuffle is the join's.
    """
    raw = receipt_buckets(words, order, bucket_size)
    keyed = distinct_by_bucket(raw, key) if dedupe else raw
    return join_by_bucket(keyed, lookup, how, key, buckets_from=raw).drop("_lb")


def distinct_words(words: DataFrame) -> DataFrame:
    """Labelled words with identical repeated rows counted once."""
    return words.distinct()


def page_sizes(images: DataFrame) -> DataFrame:
    """``idx, split, width, height`` from each image's PNG header (NULL if unreadable)."""
    return images.select("idx", "split", png_width("content").alias("width"),
                         png_height("content").alias("height"))


def train_pages(images: DataFrame) -> DataFrame:
    """Page size per ``idx`` of the train split, the pages labelled words lie on."""
    return page_sizes(images.filter(F.col("split") == "train")).select("idx", "width", "height")


def bounding_boxes(words: DataFrame) -> DataFrame:
    """``idx, pos, x0, y0, x1, y1`` in pixels: min and max of the corners."""
    return words.select("idx", "pos", rectangle("box").alias("r")).select(
        "idx", "pos", "r.x0", "r.y0", "r.x1", "r.y1")


def with_grid_box(words: DataFrame, pages: DataFrame, clamp: bool = True, dedupe: bool = False,
                  how: str = "left") -> DataFrame:
    """Add ``grid``, the word's rectangle on the 0..1000 grid of its page.

    The page lookup is a ``per_receipt_join``, so a very long receipt does not
    land in one task; ``dedupe`` drops identical word rows first.
    ``how="inner"`` keeps only the receipts listed in ``pages``.
    """
    joined = per_receipt_join(words, pages, how, dedupe=dedupe)
    return joined.withColumn("grid", scale_rectangle(rectangle("box"), "width", "height", clamp))


def scale_boxes(words: DataFrame, pages: DataFrame, clamp: bool = True, dedupe: bool = False) -> DataFrame:
    """``idx, pos, x0, y0, x1, y1`` scaled to the page grid (NULL if the size is unknown)."""
    return with_grid_box(words, pages, clamp, dedupe).select("idx", "pos", "grid.x0", "grid.y0", "grid.x1", "grid.y1")


def encode_labels(words: DataFrame) -> DataFrame:
    """``idx, pos, label, label_id`` with OTHER 0, TOTAL 1, anything else NULL."""
    return words.select("idx", "pos", "label", encode_label("label").alias("label_id"))


def assemble_examples(words: DataFrame, pages: DataFrame, dedupe: bool = False, how: str = "left") -> DataFrame:
    """One example per receipt: aligned ``words``, clamped grid ``boxes`` and ``labels``.

    The per-receipt list is a ``collect_list`` (combined map-side) sorted by
    ``pos``; the order never depends on the shuffle.
    """
    rows = with_grid_box(words, pages, clamp=True, dedupe=dedupe, how=how).select(
        "idx", F.struct("pos", "text", "grid", encode_label("label").alias("label_id")).alias("t"))
    grouped = rows.groupBy("idx").agg(F.array_sort(F.collect_list("t")).alias("ts"))
    return grouped.select(
        "idx",
        F.transform("ts", lambda t: t["text"]).alias("words"),
        F.transform("ts", lambda t: t["grid"]).alias("boxes"),
        F.transform("ts", lambda t: t["label_id"]).alias("labels"),
    )


def validate_examples(words: DataFrame, pages: DataFrame, dedupe: bool = False, how: str = "left") -> DataFrame:
    """Receipts with an unknown label id or an unclamped box value outside 0..1000 or unknown."""
    grid = with_grid_box(words, pages, clamp=False, dedupe=dedupe, how=how)
    values = [F.col(f"grid.{c}") for c in ("x0", "y0", "x1", "y1")]
    bad_box = F.lit(False)
    for v in values:
        bad_box = bad_box | v.isNull() | (v < 0) | (v > GRID)
    per = grid.groupBy("idx").agg(
        F.count_if(encode_label("label").isNull()).alias("bad_labels"),
        F.count_if(bad_box).alias("bad_boxes"),
    )
    return per.filter((F.col("bad_labels") > 0) | (F.col("bad_boxes") > 0))


def problem_counts(problems: DataFrame) -> DataFrame:
    """Receipts with bad labels and receipts with bad boxes."""
    return problems.agg(
        F.count_if(F.col("bad_labels") > 0).alias("receipts_bad_labels"),
        F.count_if(F.col("bad_boxes") > 0).alias("receipts_bad_boxes"),
    )


def receipts_having_total(words: DataFrame) -> DataFrame:
    """Distinct ``idx`` with at least one TOTAL word."""
    return words.filter(F.col("label") == TOTAL).select("idx").distinct()


def seeded_holdout(ids: DataFrame, fraction: float = 0.2, seed: int = 42, key: str = "idx") -> DataFrame:
    """``key, holdout`` with exactly ``floor(fraction * n)`` of the n keys held out.

    Keys are ranked by a seeded 64-bit hash (ties by key), so the choice depends
    only on the seed and the keys, never on partitioning or row order. The ranks
    are found without a global sort: keys are counted per hash prefix (at most
    4096 rows reach the driver), every key below the boundary prefix is held
    out, and only the boundary prefix (about n/4096 keys) is sorted for the last one.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    hashed = ids.select(key, h.alias("_h"), F.shiftright(h, 52).alias("_b"))
    counts = sorted((r["_b"], r["count"]) for r in hashed.groupBy("_b").count().collect())
    n = sum(c for _, c in counts)
    k = int(Fraction(str(fraction)) * n)  # floor for non-negative values
    if k == 0:
        return hashed.select(key, F.lit(False).alias("holdout"))
    before = 0
    boundary = counts[-1][0]
    for b, c in counts:
        if before + c >= k:
            boundary = b
            break
        before += c
    need = k - before
    # The last key held out; every other key then needs one comparison.
    last = hashed.filter(F.col("_b") == boundary).orderBy("_h", key).select("_h", key).limit(need).agg(
        F.max(F.struct("_h", key)).alias("last")).first()["last"]
    held = (F.col("_h") < last["_h"]) | ((F.col("_h") == last["_h"]) & (F.col(key) <= last[key]))
    return hashed.select(key, held.alias("holdout"))


def seeded_folds(ids: DataFrame, folds: int = 5, seed: int = 42, key: str = "idx") -> DataFrame:
    """``key, fold`` with the keys dealt into folds 1 to ``folds`` whose sizes differ by at most one.

    Keys are dealt in the order of a seeded hash (ties by key), whatever the
    partitioning. Ranks are counted within 4096 hash prefixes, so no sort is global.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    hashed = ids.select(key, h.alias("_h"), F.shiftright(h, 52).alias("_b"))
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = hashed.groupBy("_b").count().select("_b", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_n"))
    rank = F.row_number().over(Window.partitionBy("_b").orderBy("_h", key)) - 1 + F.col("_n")
    return hashed.join(F.broadcast(before), "_b").select(key, (F.pmod(rank, F.lit(folds)) + 1).cast("int").alias("fold"))


def split_receipts(words: DataFrame, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """``idx, holdout`` over the receipts having a TOTAL word."""
    return seeded_holdout(receipts_having_total(words), fraction, seed)


def validation_reason(words: DataFrame) -> DataFrame:
    """Add ``reason``, the first broken schema rule of a labelled-words row, or NULL."""
    labels = list(LABEL_IDS)
    box = F.col("box")
    bad_box = (
        box.isNull() | (F.size(box) != 4)
        | F.exists(box, lambda p: p.isNull() | (F.size(p) != 2) | p[0].isNull() | p[1].isNull())
    )
    conf = F.col("conf")
    reason = (
        F.when(F.col("label").isNull() | ~F.col("label").isin(*labels), F.lit("bad_label"))
        .when(bad_box, F.lit("bad_box"))
        .when(conf.isNull() | ~conf.between(0.0, 1.0), F.lit("bad_conf"))
        .when(F.coalesce(F.length(trim_spaces("text")), F.lit(0)) == 0, F.lit("empty_text"))
    )
    return words.withColumn("reason", reason)


def invalid_words(words: DataFrame) -> DataFrame:
    """Rows breaking a schema rule, with the first rule broken.

    Rows passing the first four rules are grouped by content; each group reports
    ``copies - 1`` repeats, so the first copy is kept and never listed.
    """
    checked = validation_reason(words)
    broken = checked.filter(F.col("reason").isNotNull()).select("idx", "pos", "reason")
    fine = checked.filter(F.col("reason").isNull()).drop("reason")
    groups = fine.groupBy(*fine.columns).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    # A large group's repeats are listed in chunks, so no array grows with the group.
    chunk = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 2, F.lit(REPEATS).cast("long")))
    size = F.least(F.lit(REPEATS), F.col("_n") - 1 - F.col("_chunk")).cast("int")
    repeats = groups.select("idx", "pos", "_n", chunk.alias("_chunk")).repartition("idx", "pos", "_chunk").select(
        "idx", "pos", F.explode(F.array_repeat(F.lit("repeat"), size)).alias("reason"))
    return broken.unionByName(repeats)


def neighbour_texts(df: DataFrame, key: str = "idx", order: str = "pos", value: str = "text",
                    bucket_size: int = NEIGHBOUR_BUCKET, bucket: str | None = None,
                    edges_from: DataFrame | None = None) -> DataFrame:
    """Add ``prev_<value>`` and ``next_<value>``: values at the nearest smaller and larger order.

    A plain window over ``key`` would sort a whole receipt in one task. Rows are
    windowed within ``(key, order // bucket_size)`` instead, and the first and
    last row of each bucket are linked to the neighbouring buckets through a
    small edge table (one row per bucket), so no task holds more than one
    bucket of a receipt. ``bucket`` names an existing bucket column to reuse;
    rows already partitioned by ``(key, bucket)`` then need no further shuffle.
    ``edges_from`` is a cheaper source of the same rows (with that bucket
    column) for the edge table, such as the words before a join; identical
    repeats do not change a bucket's first and last value.
    """
    prev_col, next_col = f"prev_{value}", f"next_{value}"
    if bucket is None:
        bucketed = df.withColumn("_nb", F.floor(F.col(order) / F.lit(bucket_size)).cast("long"))
    else:
        bucketed = df.withColumn("_nb", F.col(bucket))
    w = Window.partitionBy(key, "_nb").orderBy(order)
    inner = (bucketed
             .withColumn("_prev_o", F.lag(order).over(w))
             .withColumn("_prev_v", F.lag(value).over(w))
             .withColumn("_next_o", F.lead(order).over(w))
             .withColumn("_next_v", F.lead(value).over(w)))
    source = bucketed if edges_from is None else edges_from.withColumn("_nb", F.col(bucket))
    edges = source.groupBy(key, "_nb").agg(
        F.min_by(value, order).alias("_first_v"),
        F.max_by(value, order).alias("_last_v"),
    )
    wb = Window.partitionBy(key).orderBy("_nb")
    edges = edges.select(
        key, "_nb",
        F.lag("_last_v").over(wb).alias("_edge_prev"),
        F.lead("_first_v").over(wb).alias("_edge_next"),
    )
    joined = inner.join(edges, [key, "_nb"], "left")
    return (joined
            .withColumn(prev_col, F.when(F.col("_prev_o").isNull(), F.col("_edge_prev")).otherwise(F.col("_prev_v")))
            .withColumn(next_col, F.when(F.col("_next_o").isNull(), F.col("_edge_next")).otherwise(F.col("_next_v")))
            .drop("_nb", "_prev_o", "_prev_v", "_next_o", "_next_v", "_edge_prev", "_edge_next"))
