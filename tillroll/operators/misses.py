"""Which annotated amounts OCR read, and why it missed a receipt's total.

Everything is worked out within one record's segment array, so only small rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.annotation import item_prices_raw, normalize_robust, total_price_raw, true_total
from tillroll.functions.text import ascii_digits, clean_segments, misread_digits, segment_numbers, trim_spaces

#: Annotated amounts of a receipt besides the prices of its items.
AMOUNTS = ("sub_total.subtotal_price", "sub_total.tax_price", "total.total_price", "total.cashprice", "total.changeprice")


def miss_cause(words: Column, truth: Column) -> Column:
    """Why none of a record's clean texts reads as its total: the first cause that holds.

    ``no_text``: there is no text. ``cents``: a text holds the total with cents. ``parts``: it is split over successive texts.
    ``letters``: letters were read for digits. ``inside``: it lies within a longer number. ``one_digit``: one digit is wrong.
    ``absent``: none of these.
    """
    numbers = F.concat(F.lit(","), F.array_join(F.transform(words, ascii_digits), ","), F.lit(","))
    # Between two digits of the total one text may end and the next begin; a text without digits leaves two commas.
    split_total = F.concat(F.lit(","), F.regexp_replace(truth, "(?<=.)(?=.)", ",?"), F.lit(","))
    return (F.when(F.size(words) == 0, "no_text")
            .when(F.exists(words, lambda w: F.coalesce(normalize_robust(w) == truth, F.lit(False))), "cents")
            .when(F.regexp_like(numbers, split_total), "parts")
            .when(F.exists(words, lambda w: misread_digits(w) == truth), "letters")
            .when(F.contains(numbers, truth), "inside")
            .when(F.exists(words, lambda w: (F.length(ascii_digits(w)) == F.length(truth))
                           & (F.levenshtein(ascii_digits(w), truth) == 1)), "one_digit")
            .otherwise("absent"))


def explain_misses(current: DataFrame) -> DataFrame:
    """``idx, split, true_total, cause`` of every current record whose total equals no text's digits."""
    words = F.transform(clean_segments("ocr"), lambda s: trim_spaces(s["text"]))
    # As rows of a generator, the total and the texts are worked out once a record. Otherwise
    # Spark would put their expressions into the comparison and parse the annotation for every text.
    read = current.select("idx", "split", F.inline(F.array(F.struct(true_total("ground_truth").alias("true_total"), words.alias("_words")))))
    missed = ~F.exists("_words", lambda w: ascii_digits(w) == F.col("true_total"))
    return read.where(F.col("true_total").isNotNull() & missed).select(
        "idx", "split", "true_total", miss_cause(F.col("_words"), F.col("true_total")).alias("cause"))


def amount_capture(current: DataFrame) -> DataFrame:
    """Per split and annotated field: its amounts, those that OCR read, and their share in percent."""
    fields = {"menu.price": item_prices_raw("ground_truth")}
    fields |= {name: F.array(total_price_raw("ground_truth", f"$.gt_parse.{name}")) for name in AMOUNTS}
    amounts = F.array(*[F.struct(F.lit(name).alias("field"), F.transform(raw, normalize_robust).alias("amounts"))
                        for name, raw in fields.items()])
    rows = (current.select("split", segment_numbers("ocr").alias("numbers"), F.explode(amounts).alias("a"))
            .select("split", "numbers", "a.field", F.filter("a.amounts", lambda x: x.isNotNull()).alias("amounts")))
    read = F.filter("amounts", lambda x: F.array_contains("numbers", x))
    counts = rows.groupBy("split", "field").agg(F.sum(F.coalesce(F.size("amounts"), F.lit(0))).alias("annotated"),
                                                F.sum(F.coalesce(F.size(read), F.lit(0))).alias("captured"))
    share = F.when(F.col("annotated") > 0, F.round(100 * F.col("captured") / F.col("annotated"), 1))
    return counts.withColumn("pct", share)
