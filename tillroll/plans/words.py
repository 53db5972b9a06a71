"""Jobs over the labelled-words table: balance, audits, boxes and training examples.

Identical repeated rows of the table count once (``distinct``), except in the
jobs that validate or profile the table as stored.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.annotation import true_total
from tillroll.operators import labeling, layout, profile
from tillroll.plans import sql_parts as _q
from tillroll.sources import tables, versioned
from tillroll.sources.workspace import job_folder

log = logging.getLogger(__name__)


def _words(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout.distinct_words(tables.read_labeled_words(spark, data_dir))


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_labeled_words(spark, data_dir)


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_page_sizes(spark, data_dir, "train").select("idx", "width", "height")


def receipts_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """All words of the receipts having at least one TOTAL word."""
    return labeling.receipts_with_total(_raw(spark, data_dir), dedupe=True)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words per label."""
    return labeling.label_distribution(_words(spark, data_dir))


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, mean and approximate 10/25/50/75/90th confidence percentiles, repeats included."""
    return profile.approx_quantiles(tables.read_labeled_words(spark, data_dir))


def tokens_per_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words per receipt: mean, extremes and the largest receipt's share."""
    return profile.tokens_per_receipt(_words(spark, data_dir))


def bounding_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word's axis-aligned rectangle in pixels."""
    return layout.bounding_boxes(_words(spark, data_dir))


def scale_boxes(spark: SparkSession, data_dir: str, clamp: bool = True) -> DataFrame:
    """Each word's rectangle on the 0..1000 grid of its train page."""
    return layout.scale_boxes(_raw(spark, data_dir), _pages(spark, data_dir), clamp, dedupe=True)


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word's label and class id."""
    return layout.encode_labels(_words(spark, data_dir))


def assemble_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One training example per receipt with aligned words, grid boxes and label ids."""
    return layout.assemble_examples(_raw(spark, data_dir), _pages(spark, data_dir), dedupe=True)


def validate_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts whose example has an unknown label id or an off-grid or unknown box."""
    problems = layout.validate_examples(_raw(spark, data_dir), _pages(spark, data_dir), dedupe=True)
    counts = layout.problem_counts(problems).first()
    log.info("receipts with bad labels: %s, with bad boxes: %s",
             counts["receipts_bad_labels"], counts["receipts_bad_boxes"])
    return problems


def split_receipts(spark: SparkSession, data_dir: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded exact-size hold-out of the receipts having a TOTAL word."""
    return layout.split_receipts(_raw(spark, data_dir), test_fraction, seed)


def weak_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored labels that disagree with the labelling rule applied to the train annotation."""
    images = tables.read_receipt_images(spark, data_dir, "train").select("idx", "ground_truth")
    truth = images.select("idx", true_total("ground_truth").alias("true_total"))
    relabelled = labeling.relabel(_raw(spark, data_dir), truth, dedupe=True)
    return (relabelled.filter(~F.col("label").eqNullSafe(F.col("expected")))
            .select("idx", "pos", "text", "label", "expected", "true_total"))


def validate_labeled_words(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Rows breaking the table's rules with the first rule broken, written to a quarantine table."""
    quarantine = quarantine or job_folder(spark, "labeled_words_quarantine")
    rejected = layout.invalid_words(tables.read_labeled_words(spark, data_dir))
    versioned.write_version(rejected, quarantine)
    return versioned.read_current(spark, quarantine)


# ---- reference SQL (DuckDB) -------------------------------------------------------------

RECEIPTS_WITH_TOTAL_SQL = f"""WITH {_q.distinct_words()}
SELECT * FROM w WHERE idx IN (SELECT idx FROM w WHERE label = 'TOTAL')"""

LABEL_DISTRIBUTION_SQL = f"WITH {_q.distinct_words()}\nSELECT label, count(*) AS tokens FROM w GROUP BY label"

BOUNDING_BOXES_SQL = f"WITH {_q.distinct_words()}\nSELECT idx, pos, {_q.rect()} FROM w"

_GRID = f"""WITH {_q.distinct_words()}, {_q.train_pages()},
r AS (SELECT w.idx, w.pos, w.label, w.text, {_q.rect('w.box')}, pg.width, pg.height
      FROM w LEFT JOIN pg ON pg.idx = w.idx)
"""

SCALE_BOXES_SQL = _GRID + f"""SELECT idx, pos, {_q.grid('x0', 'width')} AS x0, {_q.grid('y0', 'height')} AS y0,
  {_q.grid('x1', 'width')} AS x1, {_q.grid('y1', 'height')} AS y1 FROM r"""

ENCODE_LABELS_SQL = f"""WITH {_q.distinct_words()}
SELECT idx, pos, label, CASE label WHEN 'OTHER' THEN 0 WHEN 'TOTAL' THEN 1 END AS label_id FROM w"""

ASSEMBLE_EXAMPLES_SQL = _GRID + f"""SELECT idx,
  list(text ORDER BY pos) AS words,
  list({{'x0': {_q.grid('x0', 'width')}, 'y0': {_q.grid('y0', 'height')},
         'x1': {_q.grid('x1', 'width')}, 'y1': {_q.grid('y1', 'height')}}} ORDER BY pos) AS boxes,
  list(CASE label WHEN 'OTHER' THEN 0 WHEN 'TOTAL' THEN 1 END ORDER BY pos) AS labels
FROM r GROUP BY idx"""

VALIDATE_EXAMPLES_SQL = _GRID + f""", g AS (
  SELECT idx, label, {_q.grid('x0', 'width', False)} AS a, {_q.grid('y0', 'height', False)} AS b,
         {_q.grid('x1', 'width', False)} AS c, {_q.grid('y1', 'height', False)} AS d FROM r
), per AS (
  SELECT idx,
    count(*) FILTER (WHERE label IS NULL OR label NOT IN ('OTHER', 'TOTAL')) AS bad_labels,
    count(*) FILTER (WHERE a IS NULL OR b IS NULL OR c IS NULL OR d IS NULL
                     OR least(a, b, c, d) < 0 OR greatest(a, b, c, d) > 1000) AS bad_boxes
  FROM g GROUP BY idx
)
SELECT idx, bad_labels, bad_boxes FROM per WHERE bad_labels > 0 OR bad_boxes > 0"""

WEAK_LABEL_AUDIT_SQL = f"""WITH {_q.distinct_words()},
img AS (SELECT idx, ground_truth FROM receipt_images WHERE split = 'train'),
{_q.truth('img')},
e AS (
  SELECT w.idx, w.pos, w.text, w.label,
    CASE WHEN {_q.digits('w.text')} <> '' AND {_q.digits('w.text')} = tr.true_total THEN 'TOTAL' ELSE 'OTHER' END
      AS expected, tr.true_total
  FROM w LEFT JOIN tr ON tr.idx = w.idx
)
SELECT * FROM e WHERE label IS DISTINCT FROM expected"""

TOKENS_PER_RECEIPT_SQL = f"""WITH {_q.distinct_words()},
per AS (SELECT idx, count(*) AS n FROM w GROUP BY idx)
SELECT count(*) AS receipts, round(avg(n), 1) AS tokens_mean, min(n) AS tokens_min, max(n) AS tokens_max,
  arg_min(idx, (-n, idx)) AS top_idx, max(n) / sum(n) AS top_share
FROM per"""

VALIDATE_LABELED_WORDS_SQL = """WITH r AS (
  SELECT *, CASE
      WHEN label IS NULL OR label NOT IN ('OTHER', 'TOTAL') THEN 'bad_label'
      WHEN box IS NULL OR len(box) <> 4
        OR len(list_filter(box, lambda p: p IS NULL OR len(p) <> 2 OR p[1] IS NULL OR p[2] IS NULL)) > 0 THEN 'bad_box'
      WHEN conf IS NULL OR NOT (conf BETWEEN 0 AND 1) THEN 'bad_conf'
      WHEN text IS NULL OR length(trim(text, ' ')) = 0 THEN 'empty_text'
    END AS reason
  FROM labeled_words
), reps AS (
  SELECT idx, pos, count(*) - 1 AS extra FROM r WHERE reason IS NULL
  GROUP BY idx, pos, text, conf, box, label HAVING count(*) > 1
)
SELECT idx, pos, reason FROM r WHERE reason IS NOT NULL
UNION ALL
SELECT idx, pos, 'repeat' AS reason FROM reps, range(extra)"""

TOKEN_FEATURES_SQL = _GRID + f"""SELECT idx, pos, text,
  lag(text) OVER (PARTITION BY idx ORDER BY pos) AS prev_text,
  lead(text) OVER (PARTITION BY idx ORDER BY pos) AS next_text,
  regexp_replace(regexp_replace(text, '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g') AS shape,
  CAST(length({_q.digits('text')}) AS INTEGER) AS digits,
  {_q.grid('x0', 'width')} AS x0, {_q.grid('y0', 'height')} AS y0,
  {_q.grid('x1', 'width')} AS x1, {_q.grid('y1', 'height')} AS y1
FROM r"""
