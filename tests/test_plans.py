"""Physical-plan checks: native evaluation, partitioned windows, pruned scans."""

import re

import pytest

from tillroll.plans import records, words

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")

WITHOUT_BOXES = ["total_capture_report", "coverage_by_split", "total_coverage", "coverage_misses",
                 "label_tokens", "receipt_numbers", "token_digits", "detect_price_tokens",
                 "flag_low_confidence", "corpus_counts", "low_confidence_rate", "total_value_stats",
                 "recoverable_misses"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _partitioned(window_line: str) -> bool:
    """A Window node prints ``[exprs], [partition keys], [order]``; unpartitioned ones omit the keys."""
    return re.search(r"\], \[([^\[\]]+)\], \[([^\[\]]*)\]\s*$", window_line) is not None


def test_window_check_flags_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    bad = spark.range(5).withColumn("r", F.row_number().over(Window.orderBy("id")))
    good = spark.range(5).withColumn("r", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))

    def windows(df):
        return [line for line in _plan(df).splitlines() if re.search(r"\bWindow \[", line)]

    assert windows(bad) and not any(_partitioned(l) for l in windows(bad))
    assert windows(good) and all(_partitioned(l) for l in windows(good))


def test_settling_restarts_is_one_shuffle(spark, data_root):
    plan = _plan(records.total_capture_report(spark, f"{data_root}/sf0.001"))
    keyed = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(keyed) == 1 and "split" in keyed[0] and "idx" in keyed[0], keyed
