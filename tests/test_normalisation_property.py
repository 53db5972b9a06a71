"""Spark's total normalisations agree with a plain-Python statement of each rule."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillroll.functions import annotation, text

ALPHABET = "0123456789.,-Rp IDR\t７５٢ab"


def robust(raw):
    if raw is None:
        return None
    kept = "".join(c for c in raw if c in "0123456789.,")
    if len(kept) >= 3 and kept[-3] in ".," and kept[-2:].isascii() and kept[-2:].isdigit():
        kept = kept[:-3]
    out = kept.replace(".", "").replace(",", "")
    return out or None


def dot_cents(raw):
    if raw is None:
        return None
    s = raw.strip(" \t\n\r\x0b\x0c")
    numeric = s != "" and all(c in "0123456789.," for c in s)
    if numeric and len(s) >= 4 and s[-3] == "." and s[-2:].isdigit():
        s = s[:-3]
    return s.replace(".", "").replace(",", "")


def digits(raw):
    return None if raw is None else "".join(c for c in raw if c in "0123456789")


def price_like(raw):
    return None if raw is None else bool(re.fullmatch(r"[0-9][0-9.,]*", raw, flags=re.ASCII))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)), min_size=300, max_size=300))
def test_rules_match_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    out = df.select(
        annotation.normalize_robust("raw").alias("r"),
        annotation.normalize_dot_cents("raw").alias("d"),
        annotation.normalize_separators("raw").alias("s"),
        text.ascii_digits("raw").alias("g"),
        text.is_price_like("raw").alias("p"),
    ).collect()
    for v, row in zip(values, out):
        assert row["r"] == robust(v), v
        assert row["d"] == dot_cents(v), v
        assert row["s"] == (None if v is None else v.replace(".", "").replace(",", "")), v
        assert row["g"] == digits(v), v
        assert row["p"] == price_like(v), v
