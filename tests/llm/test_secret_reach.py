"""Reach between the parts of a credential."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.llm import secret_spans


def test_a_login_after_a_long_secret_is_within_reach(spark):
    """The credentials here are made up."""
    token = "token = " + "aB3x" * 75
    docs = spark.createDataFrame([(1, f"{token}\nuser = bob42"), (2, token + " ." * 101 + " user = bob42")], "doc_id long, text string")
    found = secret_spans.find_secrets(docs).orderBy("doc_id").select(secret_spans.span_list(F.col("linked"))).collect()
    assert [r[0] for r in found] == ["login:309:321", ""]
