"""Jobs that tell what OCR missed and make the most of what it read."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators import labeling, misses, records
from tillroll.plans import sql_parts as _q
from tillroll.sources import tables, versioned
from tillroll.sources.workspace import job_folder

log = logging.getLogger(__name__)


def explain_missed_totals(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Why OCR did not capture a receipt's total, for each such receipt; receipts per split and cause are logged.

    It shows which repair would raise the share of captured totals most.
    """
    target = target or job_folder(spark, "missed_totals")
    versioned.write_version(misses.explain_misses(records.latest_records(tables.read_ocr_records(spark, data_dir), boxes=False)), target)
    causes = versioned.read_current(spark, target)
    for r in causes.groupBy("split", "cause").count().orderBy("split", "cause").collect():
        log.info("%s, %s: %d receipts", r["split"], r["cause"], r["count"])
    return causes


def capture_by_amount_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often OCR read each annotated amount, from item prices to tax and cash, per split.

    It helps to choose the next field to extract.
    """
    return misses.amount_capture(records.latest_records(tables.read_ocr_records(spark, data_dir), boxes=False))


def combine_ocr_passes(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One labelled-words table of two OCR passes, each receipt's words from the pass that read its total.

    The earlier pass is the stored labelled-words table, the new one the train split's current records.
    A tagger learns from more receipts this way. How many have a TOTAL word in each pass and combined is logged.
    """
    target = target or job_folder(spark, "combined_words")
    fresh = job_folder(spark, "new_pass_words")
    current = records.latest_records(tables.read_ocr_records(spark, data_dir, "train"))
    versioned.write_version(labeling.label_tokens(current).select(*schemas.LABELED_COLUMNS), fresh)
    earlier, new = tables.read_labeled_words(spark, data_dir), versioned.read_current(spark, fresh, schemas.LABELED_WORDS)
    chosen = labeling.choose_passes(earlier, new).checkpoint()
    log.info("receipts with a TOTAL word: %s", chosen.agg(
        F.count_if("in_earlier").alias("earlier"), F.count_if("in_new").alias("new"),
        F.count_if(F.col("in_earlier") | F.col("in_new")).alias("combined")).first().asDict())
    versioned.write_version(labeling.combine_passes(earlier, new, chosen).select(*schemas.LABELED_COLUMNS, "pass"), target)
    return versioned.read_current(spark, target)


# ---- reference SQL (DuckDB) -------------------------------------------------------------

EXPLAIN_MISSED_TOTALS_SQL = f"""WITH {_q.current()},
{_q.truth('cur')},
t AS (
  SELECT idx, split, true_total, list_filter(list_transform(ocr, lambda s: trim(s.text, ' ')), lambda x: length(x) > 0) AS words
  FROM tr WHERE true_total IS NOT NULL
),
d AS (SELECT *, list_transform(words, lambda x: {_q.digits('x')}) AS nums FROM t),
parts AS (
  SELECT DISTINCT d.idx, d.split FROM d, unnest(range(1, len(nums))) a(i), unnest(range(1, length(true_total))) b(k)
  WHERE i + k <= len(nums) AND NOT list_contains(nums[i:i + k], '') AND array_to_string(nums[i:i + k], '') = true_total
)
SELECT idx, split, true_total, CASE
  WHEN len(words) = 0 THEN 'no_text'
  WHEN list_contains(list_transform(words, lambda x: {_q.robust('x')}), true_total) THEN 'cents'
  WHEN (idx, split) IN (SELECT (idx, split) FROM parts) THEN 'parts'
  WHEN list_contains(list_transform(words, lambda x: {_q.misread('x')}), true_total) THEN 'letters'
  WHEN len(list_filter(nums, lambda x: contains(x, true_total))) > 0 THEN 'inside'
  WHEN len(list_filter(nums, lambda x: length(x) = length(true_total) AND hamming(
    CASE WHEN length(x) = length(true_total) THEN x ELSE true_total END, true_total) = 1)) > 0 THEN 'one_digit'
  ELSE 'absent' END AS cause
FROM d WHERE NOT list_contains(nums, true_total)"""

_PRICES = "CASE json_type(g, '$.gt_parse.menu') WHEN 'ARRAY' THEN json_extract(g, '$.gt_parse.menu[*].price') " \
          "ELSE [json_extract(g, '$.gt_parse.menu.price')] END"
_FIELDS = " UNION ALL ".join([f"SELECT idx, split, 'menu.price' AS field, unnest({_PRICES}) AS v FROM g", *[
    f"SELECT idx, split, '{name}', json_extract(g, '$.gt_parse.{name}') FROM g" for name in misses.AMOUNTS]])

CAPTURE_BY_AMOUNT_FIELD_SQL = f"""WITH {_q.current()},
g AS (SELECT idx, split, CASE WHEN json_valid(ground_truth) THEN ground_truth END AS g FROM cur),
v AS ({_FIELDS}),
f AS (SELECT idx, split, field, CASE WHEN json_type(v) = 'ARRAY' THEN json_extract(v, '$[0]') ELSE v END AS v FROM v),
a AS (
  SELECT idx, split, field, {_q.robust("CASE json_type(v) WHEN 'VARCHAR' THEN json_extract_string(v, '$') WHEN 'NULL' THEN NULL ELSE v::VARCHAR END")} AS amount
  FROM f
),
n AS (SELECT idx, split, list_transform(ocr, lambda s: {_q.digits('s.text')}) AS nums FROM cur)
SELECT split, field, count(amount) AS annotated, count(amount) FILTER (list_contains(nums, amount)) AS captured,
  round(100.0 * captured / nullif(annotated, 0), 1)::DOUBLE AS pct
FROM a JOIN n USING (idx, split) GROUP BY split, field"""

COMBINE_OCR_PASSES_SQL = f"""WITH {_q.current('train')},
{_q.truth('cur')},
{_q.tokens('tr', keep='true_total')},
{_q.clean('tok')},
{_q.distinct_words()},
n AS (SELECT idx, pos, text, conf, box, CASE WHEN {_q.digits('text')} = true_total THEN 'TOTAL' ELSE 'OTHER' END AS label FROM cln),
u AS (SELECT *, 'earlier' AS pass FROM w UNION ALL BY NAME SELECT *, 'new' AS pass FROM n),
c AS (
  SELECT idx, bool_or(pass = 'new') AND NOT (bool_or(pass = 'earlier' AND label = 'TOTAL') AND NOT bool_or(pass = 'new' AND label = 'TOTAL')) AS newer
  FROM u GROUP BY idx
)
SELECT u.idx, pos, text, conf, box, label, pass FROM u JOIN c ON c.idx = u.idx AND (pass = 'new') = newer"""
