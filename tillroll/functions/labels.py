"""Label names and the tagger's class ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL = "TOTAL"
OTHER = "OTHER"
# Class ids of the two-class tagger: OTHER is 0 and TOTAL is 1.
LABEL_IDS = {OTHER: 0, TOTAL: 1}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_label(label: Column | str) -> Column:
    """0 for OTHER, 1 for TOTAL, NULL for anything else (case-sensitive)."""
    pairs = []
    for name, cid in LABEL_IDS.items():
        pairs += [F.lit(name), F.lit(cid)]
    return F.create_map(*pairs)[_col(label)].cast("int")


def decode_label(label_id: Column | str) -> Column:
    """Label name for a class id, NULL for an unknown id."""
    pairs = []
    for name, cid in LABEL_IDS.items():
        pairs += [F.lit(cid), F.lit(name)]
    return F.create_map(*pairs)[_col(label_id)]


def weak_label(digits: Column | str, truth: Column | str) -> Column:
    """TOTAL when the token's digits are non-empty and equal the truth, else OTHER.

    A NULL truth gives OTHER, so every token of a receipt without a usable total
    is OTHER.
    """
    digits, truth = _col(digits), _col(truth)
    return F.when((digits != "") & (digits == truth), F.lit(TOTAL)).otherwise(F.lit(OTHER))
