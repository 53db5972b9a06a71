"""Weak labels and the OCR ceiling.

A token is ``TOTAL`` when its ASCII digits equal the receipt's normalised total.
The truth travels on the record row, so labelling needs no join: the
annotation is parsed once per receipt and the segments are labelled where they
are exploded. The OCR-ceiling flags are computed inside each record's segment
array, so coverage needs neither an explode nor a shuffle of tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.annotation import true_total
from tillroll.functions.labels import TOTAL, weak_label
from tillroll.functions.text import (
    ascii_digits,
    clean_segments,
    is_price_like,
    misread_digits,
    repair_misreads,
    segment_numbers,
    trim_spaces,
)
from tillroll.operators.layout import per_receipt_join
from tillroll.operators.tokens import clean_tokens, explode_tokens

CEILING_NOTE = ("These shares are an upper bound for any tagger: a total that OCR did not read "
                "as a token cannot be tagged.")


def label_tokens(current: DataFrame) -> DataFrame:
    """Clean tokens of current records with ``ocr_digits``, ``true_total`` and ``label``.

    Columns: ``idx, split, pos, text, conf, box, ocr_digits, true_total, label``.
    """
    with_truth = current.withColumn("true_total", true_total("ground_truth"))
    tokens = clean_tokens(explode_tokens(with_truth, keep=["true_total"]))
    return (tokens.withColumn("ocr_digits", ascii_digits("text"))
            .withColumn("label", weak_label("ocr_digits", "true_total")))


def label_repaired_tokens(current: DataFrame) -> DataFrame:
    """Labels that also accept a total in which OCR read letters for digits.

    Adds ``repaired_digits`` to the labelled tokens and ``repaired``, which is
    true for the words that are TOTAL only because of it.
    """
    read = label_tokens(current).withColumn("repaired_digits", misread_digits("text"))
    repaired = (F.col("label") != TOTAL) & F.coalesce(F.col("repaired_digits") == F.col("true_total"), F.lit(False))
    return read.withColumn("repaired", repaired).withColumn(
        "label", F.when(F.col("repaired"), F.lit(TOTAL)).otherwise(F.col("label")))


def compare_passes(words: DataFrame, figures: DataFrame) -> DataFrame:
    """Each receipt's words, confidence and captured total in an earlier and a later OCR pass.

    ``words`` are the earlier pass's labelled words (rows equal in ``idx, pos``
    count once), ``figures`` the later one's figures per receipt. ``change`` is
    ``gained``, ``lost``, ``both`` or ``neither``.
    """
    once = words.groupBy("idx", "pos").agg(F.first("conf").alias("conf"), F.max(F.col("label") == TOTAL).alias("total"))
    before = once.groupBy("idx").agg(F.count(F.lit(1)).alias("words_before"), F.avg("conf").alias("conf_before"),
                                     F.max("total").alias("total_before"))
    after = figures.select("idx", F.col("clean_tokens").cast("long").alias("words_after"),
                           F.try_divide("conf_sum", "conf_n").alias("conf_after"), F.col("total_exact").alias("total_after"))
    both = before.join(after, "idx", "full").na.fill(0, ["words_before", "words_after"]).na.fill(
        False, ["total_before", "total_after"])
    change = (F.when(F.col("total_before") & F.col("total_after"), "both").when(F.col("total_after"), "gained")
              .when(F.col("total_before"), "lost").otherwise("neither"))
    return both.select("idx", "words_before", "words_after", "conf_before", "conf_after", "total_before", "total_after",
                       change.alias("change"))


def choose_passes(earlier: DataFrame, new: DataFrame) -> DataFrame:
    """Which OCR pass gives each receipt's words: ``idx, pass, in_earlier, in_new``.

    The new pass, unless it has no words of the receipt or only the earlier one read its total.
    ``in_earlier`` and ``in_new`` tell whether a pass has a word labelled TOTAL.
    """
    before, after = (words.groupBy("idx").agg(F.max(F.col("label") == TOTAL).alias(name))
                     for words, name in ((earlier, "in_earlier"), (new, "in_new")))
    both = before.join(after, "idx", "full")
    kept = F.col("in_new").isNull() | F.coalesce(F.col("in_earlier") & ~F.col("in_new"), F.lit(False))
    return both.select("idx", F.when(kept, "earlier").otherwise("new").alias("pass"),
                       *[F.coalesce(name, F.lit(False)).alias(name) for name in ("in_earlier", "in_new")])


def combine_passes(earlier: DataFrame, new: DataFrame, chosen: DataFrame) -> DataFrame:
    """Labelled words of two OCR passes, each receipt's from its ``chosen`` one; repeated rows of the earlier count once."""
    parts = [per_receipt_join(words, chosen.where(F.col("pass") == name).select("idx"), "left_semi", dedupe=name == "earlier")
             .withColumn("pass", F.lit(name)) for words, name in ((earlier, "earlier"), (new, "new"))]
    return parts[0].unionByName(parts[1])


def receipt_numbers(current: DataFrame) -> DataFrame:
    """Per record with a digit string: sorted distinct ``ocr_numbers`` and ``ocr_blob``."""
    nums = current.select("idx", "split", segment_numbers("ocr").alias("_nums"))
    return (nums.filter(F.size("_nums") > 0)
            .select("idx", "split",
                    F.array_sort(F.array_distinct("_nums")).alias("ocr_numbers"),
                    F.array_join("_nums", " ").alias("ocr_blob")))


def total_coverage(current: DataFrame) -> DataFrame:
    """Per record with a truth: its numbers and whether OCR read the total.

    ``total_exact``: the truth is one of the numbers; ``total_substr``: it occurs
    in the space-joined blob. Both are NULL when the record has no digit string.
    """
    step = current.select(
        "idx", "split", true_total("ground_truth").alias("true_total"),
        segment_numbers("ocr").alias("_nums"))
    has = F.size("_nums") > 0
    step = step.filter(F.col("true_total").isNotNull()).select(
        "idx", "split", "true_total",
        F.when(has, F.array_sort(F.array_distinct("_nums"))).alias("ocr_numbers"),
        F.when(has, F.array_join("_nums", " ")).alias("ocr_blob"))
    return step.select(
        "idx", "split", "true_total", "ocr_numbers", "ocr_blob",
        F.array_contains("ocr_numbers", F.col("true_total")).alias("total_exact"),
        (F.instr("ocr_blob", F.col("true_total")) > 0).alias("total_substr"),
    )


def percentage(count: str, total: str):
    """Share of ``total`` in per cent, to one place; NULL when there is none."""
    return F.round(F.try_divide(F.col(count) * F.lit(100.0), F.col(total)), 1)


def capture_summary(figures: DataFrame, by: list[str] | None = None) -> DataFrame:
    """OCR ceiling from per-record figures: checked, exact, substring and shares.

    A record with a truth but no digit string counts as checked and not found.
    """
    by = by or []
    with_truth = figures.filter(F.col("truth").isNotNull())
    agg = with_truth.groupBy(*by).agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(F.coalesce("total_exact", F.lit(False))).alias("exact"),
        F.count_if(F.coalesce("total_substr", F.lit(False))).alias("substring"),
    )
    note = {"comment": CEILING_NOTE}
    return agg.select(*by, "checked", "exact", "substring",
                      percentage("exact", "checked").alias("pct_exact", metadata=note),
                      percentage("substring", "checked").alias("pct_substring", metadata=note))


def coverage_misses(coverage: DataFrame, level: str = "substring") -> DataFrame:
    """Coverage rows whose flag for the level is not true, NULL flags included."""
    flag = {"substring": "total_substr", "exact": "total_exact"}.get(level)
    if flag is None:
        raise ValueError("level must be 'substring' or 'exact'")
    return (coverage.filter(~F.coalesce(F.col(flag), F.lit(False)))
            .select("idx", "split", "true_total", "ocr_numbers"))


def label_distribution(words: DataFrame) -> DataFrame:
    """Rows per label value."""
    return words.groupBy("label").agg(F.count(F.lit(1)).alias("tokens"))


def receipts_with_total(words: DataFrame, dedupe: bool = False) -> DataFrame:
    """All words of the receipts having at least one TOTAL word.

    The receipt list is a partial aggregate (one row per receipt), joined back
    by position bucket so a very long receipt spreads over many tasks.
    """
    having = words.filter(F.col("label") == TOTAL).select("idx").distinct()
    return per_receipt_join(words, having, "left_semi", dedupe=dedupe)


def relabel(words: DataFrame, truth: DataFrame, dedupe: bool = False) -> DataFrame:
    """Recompute each word's label from its receipt's truth (``idx, true_total``).

    A receipt without a truth row gets NULL ``true_total`` and so OTHER.
    """
    joined = per_receipt_join(words, truth, "left", dedupe=dedupe)
    return joined.withColumn("expected", weak_label(ascii_digits("text"), "true_total"))


def label_multiplicity(figures: DataFrame) -> DataFrame:
    """Receipts with a truth per split by how many words the weak rule labels TOTAL."""
    return (figures.filter(F.col("truth").isNotNull())
            .groupBy("split", F.col("total_words").cast("long").alias("total_words"))
            .agg(F.count(F.lit(1)).alias("receipts")))


def recoverable_misses(current: DataFrame) -> DataFrame:
    """Receipts whose total OCR missed, and whether repairing misread letters recovers it.

    A miss has a truth that no clean token's digits contain. A token is repaired
    by upper-casing it and reading common misread letters as digits; it
    recovers the total when the repaired text looks like a price and its digits
    equal the truth. ``repaired_text`` is the first such token in reading order.
    """
    # As rows of a generator these are worked out once a record, not for every text that is compared with the total.
    step = current.select("idx", "split", F.inline(F.array(F.struct(
        true_total("ground_truth").alias("true_total"), segment_numbers("ocr").alias("_nums"),
        F.transform(clean_segments("ocr"), lambda s: trim_spaces(s["text"])).alias("_texts")))))
    missed = step.filter(F.col("true_total").isNotNull()).filter(
        ~F.exists("_nums", lambda d: F.instr(d, F.col("true_total")) > 0))
    hits = F.filter("_texts", lambda t: is_price_like(repair_misreads(t))
                    & (ascii_digits(repair_misreads(t)) == F.col("true_total")))
    return missed.select(
        "idx", "split", "true_total",
        (F.size(hits) > 0).alias("recovered"),
        F.get(hits, 0).alias("repaired_text"))
