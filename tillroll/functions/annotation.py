"""Column expressions over a receipt's JSON annotation.

The annotation is parsed once per receipt into a VARIANT with ``try_parse_json``
(malformed JSON gives NULL instead of an error), and the grand total is read
natively, so no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Path of the annotated grand total inside the annotation.
TOTAL_PRICE_PATH = "$.gt_parse.total.total_price"
TOTAL_PATH = "$.gt_parse.total"
GT_PARSE_PATH = "$.gt_parse"
MENU_PATH = "$.gt_parse.menu"

NORMALIZE_MODES = ("robust", "dot_cents", "separators")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json(gt: Column | str) -> Column:
    """Whether the text is one JSON value with nothing after it; repeated keys are allowed.

    The text must be the only element of an array around it. A bracket that closes this
    array early would hide what follows, so a second element behind the text must be seen too.
    """
    alone, followed = (F.json_array_length(F.concat(F.lit("["), _col(gt), F.lit(end))) for end in ("]", ",0]"))
    return F.coalesce((alone == 1) & (followed == 2), F.lit(False))


def _numbers_as_written(gt: Column) -> Column:
    """The JSON text with its numbers in quotes, so that parsing keeps their digits and exponents."""
    return F.regexp_replace(gt, r'\G((?:"(?:[^"\\]|\\.)*+"|[^"0-9-])*+)(-?[0-9][0-9.eE+-]*+)', '$1"$2"')


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out a single time, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def _object_at(gt: Column, path: str) -> Column:
    """The JSON text at a path when it is an object; also reads objects that repeat a key."""
    found = F.get_json_object(gt, path)
    return F.when(is_json(gt) & found.startswith("{"), found)


def _first_text(value: Column) -> Column:
    """A variant's text, or that of its first element if it is a list."""
    is_list = F.schema_of_variant(value).startswith("ARRAY")
    return F.try_variant_get(value, F.when(is_list, "$[0]").otherwise("$"), "string")


def item_prices_raw(gt: Column | str) -> Column:
    """Raw prices of the receipt's items, whose ``menu`` is one object or a list of objects.

    Each is read like a raw total; items without a price give NULL.
    """
    def prices(value: Column) -> Column:
        items = F.coalesce(F.try_variant_get(value, MENU_PATH, "array<variant>"), F.array(F.try_variant_get(value, MENU_PATH, "variant")))
        return F.transform(items, lambda item: _once(F.try_variant_get(item, "$.price", "variant"), _first_text))

    return _once(F.try_parse_json(F.when(is_json(gt), _numbers_as_written(_col(gt)))), prices)


def total_price_raw(gt: Column | str, path: str = TOTAL_PRICE_PATH) -> Column:
    """Raw annotated total as a string.

    A string is returned as is, a JSON number as its JSON text, and a list by its
    first element (likewise). NULL for NULL or malformed JSON, a missing value, a
    ``total`` that is not an object (object-key paths do not descend into lists),
    a JSON null and an empty list.
    """
    def price(text: Column) -> Column:
        # Objects that repeat a key cannot be parsed whole; their value is read by its path.
        plain = F.get_json_object(text, path)
        repeated = F.when(plain.startswith("["), F.get_json_object(text, f"{path}[0]")).otherwise(plain)
        is_object = F.get_json_object(text, path.rpartition(".")[0]).startswith("{")
        return _once(F.try_parse_json(text), lambda value: F.when(
            value.isNotNull(), _once(F.try_variant_get(value, path, "variant"), _first_text)).when(is_object, repeated))

    return _once(F.when(is_json(gt), _numbers_as_written(_col(gt))), price)


def normalize_robust(raw: Column | str) -> Column:
    """Whole currency units as a digit string; the rule that defines labels.

    Keep ASCII digits, '.' and ','; drop a final separator plus exactly two digits
    (cents are cut, not rounded); delete the remaining separators; NULL if empty.
    """
    kept = F.regexp_replace(_col(raw), r"[^0-9.,]", "")
    no_cents = F.regexp_replace(kept, r"[.,][0-9]{2}\z", "")
    return F.nullif(F.translate(no_cents, ".,", ""), F.lit(""))


def normalize_dot_cents(raw: Column | str) -> Column:
    """Earlier rule: strip outer white space, cut '.dd' from all-numeric values,
    then delete separators. Letters and inner spaces stay."""
    stripped = F.regexp_replace(_col(raw), r"(?U)^\s+|\s+\z", "")
    # The integer part must be non-empty: '.50' keeps its digits.
    no_cents = F.when(
        stripped.rlike(r"^[0-9.,]+\.[0-9]{2}\z"),
        F.regexp_replace(stripped, r"\.[0-9]{2}\z", ""),
    ).otherwise(stripped)
    return F.translate(no_cents, ".,", "")


def normalize_separators(raw: Column | str) -> Column:
    """First rule: delete every '.' and ',' and nothing else."""
    return F.translate(_col(raw), ".,", "")


def normalize_total(raw: Column | str, mode: str = "robust") -> Column:
    """Normalise a raw total by one of ``NORMALIZE_MODES``."""
    if mode == "robust":
        return normalize_robust(raw)
    if mode == "dot_cents":
        return normalize_dot_cents(raw)
    if mode == "separators":
        return normalize_separators(raw)
    raise ValueError(f"unknown normalisation mode {mode!r}; expected one of {NORMALIZE_MODES}")


def true_total(gt: Column | str) -> Column:
    """The receipt's truth: the robust normalisation of its raw total."""
    return normalize_robust(total_price_raw(gt))


def gt_parse_keys(gt: Column | str) -> Column:
    """Top-level keys of ``gt_parse`` when it is an object, else NULL."""
    return F.json_object_keys(_object_at(_col(gt), GT_PARSE_PATH))


def annotation_problem(gt: Column | str) -> Column:
    """Why an annotation yields no usable total, or NULL when it yields one.

    The first reason that applies: ``null``, ``bad_json``, ``no_total`` (gt_parse
    or its total missing), ``total_not_object``, ``no_price`` (missing, null or an
    empty list) and ``unparsable`` (normalises to nothing).
    """
    gt = _col(gt)
    total = F.get_json_object(gt, TOTAL_PATH)
    raw = total_price_raw(gt)
    return (
        F.when(gt.isNull(), F.lit("null"))
        .when(~is_json(gt), F.lit("bad_json"))
        .when(total.isNull(), F.lit("no_total"))
        .when(~total.startswith("{"), F.lit("total_not_object"))
        .when(raw.isNull(), F.lit("no_price"))
        .when(normalize_robust(raw).isNull(), F.lit("unparsable"))
    )
