"""Jobs over OCR records: settle restarts, tokens, labels, the OCR ceiling and profiles.

Every job reads the record table of a data folder, settles restarts to one
current record per receipt, and derives its result from there. Jobs reporting
per-receipt or corpus figures ship only small per-receipt rows through the
shuffle; token jobs explode segments after the settling shuffle.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import labeling, profile, records, tokens
from tillroll.plans import sql_parts as _q
from tillroll.sources import keyed, tables
from tillroll.sources.workspace import job_folder

log = logging.getLogger(__name__)


def _current(spark: SparkSession, data_dir: str, split: str | None = None, boxes: bool = True) -> DataFrame:
    return records.latest_records(tables.read_ocr_records(spark, data_dir, split), boxes)


def _figures(spark: SparkSession, data_dir: str, split: str | None, with_confs: bool = False,
             threshold: float = 0.5) -> DataFrame:
    raw = tables.read_ocr_records(spark, data_dir, split)
    return records.latest_figures(raw, threshold, with_confs)


# ---- settling restarts -----------------------------------------------------------------

def current_ocr_records(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Upsert the OCR records into a table of one record per receipt, with ``copies``.

    Each file of records is an increment. Files merged before are not read again, so
    ``copies`` counts every delivered row once, and only buckets with a new row's receipt
    are rewritten. ``target`` is the table's folder, by default a fresh one under the
    shared folder; the returned rows are read back from it.
    """
    target = target or job_folder(spark, "current_ocr_records")
    new = keyed.new_increments(spark, target, tables.ocr_record_files(spark, data_dir))
    rows = tables.read_ocr_record_files(spark, new).withColumn("copies", F.lit(1).cast("long"))
    keyed.upsert(rows, target, records.KEY, new, records.current_records)
    return keyed.read_keyed(spark, target, rows.schema).select("idx", "split", "ground_truth", "ocr", "written_at", "copies")


def restart_duplicates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: receipts, records, exact repeats, superseded receipts, largest rewrite gap."""
    return records.restart_report(tables.read_ocr_records(spark, data_dir))


# ---- token tables ------------------------------------------------------------------------

def explode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per segment of every current record."""
    return tokens.explode_tokens(_current(spark, data_dir))


def clean_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean segments of every current record, positions from before cleaning."""
    return tokens.clean_tokens(tokens.explode_tokens(_current(spark, data_dir)))


def flag_low_confidence(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Clean tokens with ``low_conf``."""
    clean = tokens.clean_tokens(tokens.explode_tokens(_current(spark, data_dir, boxes=False)))
    return tokens.flag_low_confidence(clean, threshold).select("idx", "split", "pos", "conf", "low_conf")


def detect_price_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean tokens with ``is_price_like`` and ``price_num``."""
    clean = tokens.clean_tokens(tokens.explode_tokens(_current(spark, data_dir, boxes=False)))
    return tokens.detect_prices(clean).select("idx", "split", "pos", "text", "is_price_like", "price_num")


def token_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean tokens with ``ocr_digits``."""
    clean = tokens.clean_tokens(tokens.explode_tokens(_current(spark, data_dir, boxes=False)))
    return tokens.token_digits(clean).select("idx", "split", "pos", "text", "ocr_digits")


def receipt_token_listing(spark: SparkSession, data_dir: str, keys: list[tuple[str, int]] | None = None,
                          limit: int = 60, split: str = "train") -> DataFrame:
    """Clean tokens of chosen receipts in reading order, at most ``limit`` rows.

    Without ``keys``, the receipts whose total OCR missed in ``split`` are listed.
    """
    current = _current(spark, data_dir, boxes=False)
    if keys is None:
        chosen = labeling.coverage_misses(labeling.total_coverage(current.filter(F.col("split") == split)))
    else:
        schema = T.StructType([T.StructField("split", T.StringType()), T.StructField("idx", T.LongType())])
        chosen = spark.createDataFrame([(s, int(i)) for s, i in keys], schema)
    return tokens.receipt_listing(current, chosen, limit)


# ---- labels and the OCR ceiling -------------------------------------------------------

def label_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every split's clean tokens labelled TOTAL or OTHER against the receipt's total."""
    return labeling.label_tokens(_current(spark, data_dir, boxes=False)).select(
        "idx", "split", "pos", "text", "ocr_digits", "true_total", "label")


def label_repaired_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every split's clean tokens labelled after reading misread letters (O for 0) as digits."""
    return labeling.label_repaired_tokens(_current(spark, data_dir, boxes=False)).select(
        "idx", "split", "pos", "text", "repaired_digits", "true_total", "label", "repaired")


def compare_ocr_passes(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """The labelled words of an earlier OCR pass against the split's current records, per receipt."""
    return labeling.compare_passes(tables.read_labeled_words(spark, data_dir), _figures(spark, data_dir, split))


def receipt_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current record: the distinct digit strings OCR read and all of them joined."""
    return labeling.receipt_numbers(_current(spark, data_dir, boxes=False))


def total_coverage(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """Per receipt with a truth: whether OCR read the total whole or inside a token."""
    return labeling.total_coverage(_current(spark, data_dir, split, boxes=False))


def total_capture_report(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """The OCR ceiling of a split: checked receipts and the share whose total OCR read.

    The shares are an upper bound for any tagger: a total OCR never read as a
    token cannot be tagged.
    """
    log.info(labeling.CEILING_NOTE)
    return labeling.capture_summary(_figures(spark, data_dir, split))


def coverage_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The OCR ceiling of every split."""
    return labeling.capture_summary(_figures(spark, data_dir, None), by=["split"])


def recoverable_misses(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """Receipts whose total OCR missed, with whether repairing misread letters (O for 0) recovers it."""
    return labeling.recoverable_misses(_current(spark, data_dir, split, boxes=False))


def total_label_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts per split by the number of words labelled TOTAL.

    Several TOTAL words mean an equal subtotal or cash line shares the label:
    the noise a tagger trained on weak labels has to live with.
    """
    return labeling.label_multiplicity(_figures(spark, data_dir, None))


def coverage_misses(spark: SparkSession, data_dir: str, split: str = "train",
                    level: str = "substring") -> DataFrame:
    """Receipts whose total OCR did not capture at the level, NULL flags included."""
    return labeling.coverage_misses(labeling.total_coverage(_current(spark, data_dir, split, boxes=False)), level)


# ---- profiles ------------------------------------------------------------------------

def corpus_counts(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """Records, raw and clean tokens, receipts with tokens, price-like tokens, parsed totals."""
    return profile.corpus_counts(_figures(spark, data_dir, split))


def confidence_stats(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """Mean, approximate median, minimum and maximum clean confidence, to 3 places."""
    figures = _figures(spark, data_dir, split, with_confs=True)
    summary = profile.confidence_summary(figures)
    median = profile.approx_median(figures)
    return summary.crossJoin(median).select(
        F.round("conf_mean", 3).alias("conf_mean"),
        F.round("conf_median", 3).alias("conf_median"),
        F.round("conf_min", 3).alias("conf_min"),
        F.round("conf_max", 3).alias("conf_max"))


def confidence_stats_exact(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """Mean, exact lower median, minimum and maximum clean confidence, to 3 places."""
    figures = _figures(spark, data_dir, split, with_confs=True).persist()
    try:
        median = profile.exact_lower_median(figures)
        summary = profile.confidence_summary(figures).first()
    finally:
        figures.unpersist()
    schema = "conf_mean double, conf_median double, conf_min double, conf_max double"
    row = (summary["conf_mean"], median, summary["conf_min"], summary["conf_max"])
    df = spark.createDataFrame([row], schema)
    return df.select(*[F.round(c, 3).alias(c) for c in df.columns])


def low_confidence_rate(spark: SparkSession, data_dir: str, split: str = "train",
                        threshold: float = 0.5) -> DataFrame:
    """Clean tokens below the threshold and their share."""
    return profile.low_confidence_rate(_figures(spark, data_dir, split, threshold=threshold))


def tokens_per_document(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """Mean (1 place), minimum and maximum clean tokens per record having any."""
    out = profile.tokens_per_document(_figures(spark, data_dir, split))
    return out.withColumn("tokens_mean", F.round("tokens_mean", 1))


def total_value_stats(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """Mean (0 places), minimum and maximum annotated total over records with one."""
    out = profile.total_value_stats(_figures(spark, data_dir, split))
    return out.withColumn("total_mean", F.round("total_mean", 0))


def corpus_profile_report(spark: SparkSession, data_dir: str, split: str = "train",
                          threshold: float = 0.5) -> DataFrame:
    """One-row profile of a split's OCR output: counts, confidence, tokens and totals.

    The per-receipt figures are computed once and persisted; each part of the
    profile is one aggregate over them, and the exact median narrows a
    histogram of the confidences instead of sorting them.
    """
    figures = _figures(spark, data_dir, split, with_confs=True, threshold=threshold).persist()
    try:
        counts = profile.corpus_counts(figures)
        conf = profile.confidence_summary(figures)
        low = profile.low_confidence_rate(figures, places=None).select("low_conf", "low_conf_pct")
        per_doc = profile.tokens_per_document(figures)
        totals = profile.total_value_stats(figures)
        median = profile.exact_lower_median(figures)
        parts = counts.crossJoin(conf).crossJoin(low).crossJoin(per_doc).crossJoin(totals)
        row = parts.first()
    finally:
        figures.unpersist()
    out = spark.createDataFrame([row], parts.schema).withColumn(
        "conf_median", F.lit(median).cast("double"))
    return out.select(
        "records", "raw_tokens", "clean_tokens", "receipts_with_tokens", "price_like", "parsed_totals",
        "conf_mean", "conf_median", "conf_min", "conf_max", "low_conf", "low_conf_pct",
        "tokens_mean", "tokens_min", "tokens_max", "total_mean", "total_min", "total_max")


# ---- reference SQL (DuckDB) -------------------------------------------------------------

_CLEAN_ALL = f"WITH {_q.current()},\n{_q.tokens('cur')},\n{_q.clean('tok')}\n"

EXPLODE_TOKENS_SQL = f"WITH {_q.current()},\n{_q.tokens('cur')}\nSELECT idx, split, pos, text, conf, box FROM tok"

CLEAN_TOKENS_SQL = _CLEAN_ALL + "SELECT idx, split, pos, text, conf, box FROM cln"

FLAG_LOW_CONFIDENCE_SQL = _CLEAN_ALL + "SELECT idx, split, pos, conf, conf < 0.5 AS low_conf FROM cln"

DETECT_PRICE_TOKENS_SQL = _CLEAN_ALL + """SELECT idx, split, pos, text,
  regexp_full_match(text, '[0-9][0-9.,]*') AS is_price_like,
  CASE WHEN regexp_full_match(text, '[0-9][0-9.,]*') THEN regexp_replace(text, '[.,]', '', 'g') END AS price_num
FROM cln"""

TOKEN_DIGITS_SQL = _CLEAN_ALL + f"SELECT idx, split, pos, text, {_q.digits('text')} AS ocr_digits FROM cln"

LABEL_TOKENS_SQL = f"""WITH {_q.current()},
{_q.truth('cur')},
{_q.tokens('tr', keep='true_total')},
{_q.clean('tok')}
SELECT idx, split, pos, text, {_q.digits('text')} AS ocr_digits, true_total,
  CASE WHEN {_q.digits('text')} <> '' AND {_q.digits('text')} = true_total THEN 'TOTAL' ELSE 'OTHER' END AS label
FROM cln"""

RECEIPT_NUMBERS_SQL = _CLEAN_ALL + f""", num AS (
  SELECT idx, split, pos, {_q.digits('text')} AS d FROM cln WHERE {_q.digits('text')} <> ''
)
SELECT idx, split, list_sort(list_distinct(list(d))) AS ocr_numbers, string_agg(d, ' ' ORDER BY pos) AS ocr_blob
FROM num GROUP BY idx, split"""

TOTAL_COVERAGE_SQL = f"""WITH {_q.current('train')},
{_q.truth('cur')},
{_q.tokens('tr')},
{_q.clean('tok')},
num AS (
  SELECT idx, split, list_sort(list_distinct(list({_q.digits('text')}))) AS ocr_numbers,
         string_agg({_q.digits('text')}, ' ' ORDER BY pos) AS ocr_blob
  FROM cln WHERE {_q.digits('text')} <> '' GROUP BY idx, split
)
SELECT t.idx, t.split, t.true_total, n.ocr_numbers, n.ocr_blob,
  list_contains(n.ocr_numbers, t.true_total) AS total_exact,
  contains(n.ocr_blob, t.true_total) AS total_substr
FROM tr t LEFT JOIN num n ON n.idx = t.idx AND n.split = t.split
WHERE t.true_total IS NOT NULL"""

COVERAGE_MISSES_SQL = f"""WITH cov AS ({TOTAL_COVERAGE_SQL})
SELECT idx, split, true_total, ocr_numbers FROM cov WHERE NOT coalesce(total_substr, false)"""


def _capture(split: str | None, by: str) -> str:
    group = f"GROUP BY {by}" if by else ""
    lead = f"{by}, " if by else ""
    return _q.figures(split) + f"""
SELECT {lead}count(*) AS checked,
  count(*) FILTER (WHERE coalesce(total_exact, false)) AS exact,
  count(*) FILTER (WHERE coalesce(total_substr, false)) AS substring,
  round(100.0 * count(*) FILTER (WHERE coalesce(total_exact, false)) / count(*), 1) AS pct_exact,
  round(100.0 * count(*) FILTER (WHERE coalesce(total_substr, false)) / count(*), 1) AS pct_substring
FROM fig WHERE true_total IS NOT NULL {group}"""


TOTAL_CAPTURE_REPORT_SQL = _capture("train", "")

COVERAGE_BY_SPLIT_SQL = _capture(None, "split")

RECEIPT_TOKEN_LISTING_SQL = f"""WITH miss AS ({COVERAGE_MISSES_SQL}),
{_q.current(name='allcur')},
{_q.tokens('allcur')},
{_q.clean('tok')}
SELECT c.idx, c.split, c.pos, c.text, c.conf FROM cln c
WHERE EXISTS (SELECT 1 FROM miss m WHERE m.idx = c.idx AND m.split = c.split)
ORDER BY c.split, c.idx, c.pos LIMIT 60"""

_TRAIN_CLEAN = f"""WITH {_q.current('train')},
{_q.truth('cur')},
{_q.tokens('cur')},
{_q.clean('tok')},
per AS (SELECT c.idx, c.split, count(t.pos) AS n FROM cur c LEFT JOIN cln t ON t.idx = c.idx AND t.split = c.split
        GROUP BY c.idx, c.split)
"""

CORPUS_COUNTS_SQL = _TRAIN_CLEAN + """SELECT
  (SELECT count(*) FROM cur) AS records,
  (SELECT CAST(coalesce(sum(len(ocr)), 0) AS BIGINT) FROM cur) AS raw_tokens,
  (SELECT count(*) FROM cln) AS clean_tokens,
  (SELECT count(*) FROM per WHERE n > 0) AS receipts_with_tokens,
  (SELECT count(*) FROM cln WHERE regexp_full_match(text, '[0-9][0-9.,]*')) AS price_like,
  (SELECT count(*) FROM tr WHERE true_total IS NOT NULL) AS parsed_totals"""

CONFIDENCE_STATS_EXACT_SQL = _TRAIN_CLEAN + """SELECT round(avg(conf), 3) AS conf_mean,
  round(quantile_disc(conf, 0.5), 3) AS conf_median, round(min(conf), 3) AS conf_min, round(max(conf), 3) AS conf_max
FROM cln"""

LOW_CONFIDENCE_RATE_SQL = _TRAIN_CLEAN + """SELECT count(*) FILTER (WHERE conf < 0.5) AS low_conf, count(*) AS tokens,
  round(100.0 * count(*) FILTER (WHERE conf < 0.5) / nullif(count(*), 0), 1) AS low_conf_pct
FROM cln"""

TOKENS_PER_DOCUMENT_SQL = _TRAIN_CLEAN + """SELECT round(avg(n), 1) AS tokens_mean, min(n) AS tokens_min, max(n) AS tokens_max
FROM per WHERE n > 0"""

TOTAL_VALUE_STATS_SQL = _TRAIN_CLEAN + """SELECT round(avg(TRY_CAST(true_total AS DOUBLE)), 0) AS total_mean,
  min(TRY_CAST(true_total AS DOUBLE)) AS total_min, max(TRY_CAST(true_total AS DOUBLE)) AS total_max
FROM tr WHERE true_total IS NOT NULL"""

CORPUS_PROFILE_REPORT_SQL = _TRAIN_CLEAN + """SELECT
  (SELECT count(*) FROM cur) AS records,
  (SELECT CAST(coalesce(sum(len(ocr)), 0) AS BIGINT) FROM cur) AS raw_tokens,
  (SELECT count(*) FROM cln) AS clean_tokens,
  (SELECT count(*) FROM per WHERE n > 0) AS receipts_with_tokens,
  (SELECT count(*) FROM cln WHERE regexp_full_match(text, '[0-9][0-9.,]*')) AS price_like,
  (SELECT count(*) FROM tr WHERE true_total IS NOT NULL) AS parsed_totals,
  (SELECT avg(conf) FROM cln) AS conf_mean,
  (SELECT quantile_disc(conf, 0.5) FROM cln) AS conf_median,
  (SELECT min(conf) FROM cln) AS conf_min,
  (SELECT max(conf) FROM cln) AS conf_max,
  (SELECT count(*) FILTER (WHERE conf < 0.5) FROM cln) AS low_conf,
  (SELECT 100.0 * count(*) FILTER (WHERE conf < 0.5) / nullif(count(*), 0) FROM cln) AS low_conf_pct,
  (SELECT avg(n) FROM per WHERE n > 0) AS tokens_mean,
  (SELECT min(n) FROM per WHERE n > 0) AS tokens_min,
  (SELECT max(n) FROM per WHERE n > 0) AS tokens_max,
  (SELECT avg(TRY_CAST(true_total AS DOUBLE)) FROM tr WHERE true_total IS NOT NULL) AS total_mean,
  (SELECT min(TRY_CAST(true_total AS DOUBLE)) FROM tr WHERE true_total IS NOT NULL) AS total_min,
  (SELECT max(TRY_CAST(true_total AS DOUBLE)) FROM tr WHERE true_total IS NOT NULL) AS total_max"""

RESTART_DUPLICATES_REPORT_SQL = """WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY split, idx ORDER BY written_at DESC, len(ocr) DESC) AS rn
  FROM ocr_records
), per AS (
  SELECT split, idx, count(*) AS records,
    max(len(ocr)) FILTER (WHERE rn = 1) AS latest_n, min(len(ocr)) AS min_n,
    CAST(floor(epoch_us(max(written_at)) / 3600000000.0 - epoch_us(min(written_at)) / 3600000000.0) AS BIGINT) AS gap
  FROM ranked GROUP BY split, idx
), reps AS (
  SELECT split, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ocr_records) d WHERE d.split = o.split) AS r
  FROM ocr_records o GROUP BY split
)
SELECT p.split, count(*) AS receipts, CAST(sum(records) AS BIGINT) AS records, any_value(r.r) AS exact_repeats,
  count(*) FILTER (WHERE min_n < latest_n) AS superseded, CAST(coalesce(max(gap), 0) AS BIGINT) AS late_hours_max
FROM per p JOIN reps r ON r.split = p.split GROUP BY p.split"""

CURRENT_OCR_RECORDS_SQL = """SELECT idx, split, ground_truth, ocr, written_at, count(*) OVER (PARTITION BY split, idx) AS copies
FROM ocr_records
QUALIFY row_number() OVER (PARTITION BY split, idx ORDER BY written_at DESC, len(ocr) DESC) = 1"""

TOTAL_LABEL_MULTIPLICITY_SQL = _q.figures(None) + f""",
lab AS (
  SELECT t.split, t.idx, count(n.d) FILTER (WHERE n.d = t.true_total) AS k
  FROM tr t LEFT JOIN num n ON n.split = t.split AND n.idx = t.idx
  WHERE t.true_total IS NOT NULL GROUP BY t.split, t.idx
)
SELECT split, k AS total_words, count(*) AS receipts
FROM lab GROUP BY ALL"""

RECOVERABLE_MISSES_SQL = f"""WITH {_q.current('train')},
{_q.truth('cur')},
{_q.tokens('tr', keep='true_total')},
{_q.clean('tok')},
miss AS (
  SELECT t.idx, t.split, t.true_total FROM tr t
  WHERE t.true_total IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM cln c WHERE c.idx = t.idx AND c.split = t.split AND contains({_q.digits('c.text')}, t.true_total))
),
fix AS (
  SELECT idx, split, pos, text, translate(upper(text), 'OQDILZSGB', '000112568') AS r FROM cln
),
hit AS (
  SELECT m.idx, m.split, min_by(f.text, f.pos) AS repaired_text
  FROM miss m JOIN fix f ON f.idx = m.idx AND f.split = m.split
  WHERE regexp_full_match(f.r, '[0-9][0-9.,]*') AND {_q.digits('f.r')} = m.true_total
  GROUP BY m.idx, m.split
)
SELECT m.idx, m.split, m.true_total, h.repaired_text IS NOT NULL AS recovered, h.repaired_text
FROM miss m LEFT JOIN hit h ON h.idx = m.idx AND h.split = m.split"""

LABEL_REPAIRED_TOKENS_SQL = f"""WITH {_q.current()},
{_q.truth('cur')},
{_q.tokens('tr', keep='true_total')},
{_q.clean('tok')},
rep AS (
  SELECT *, {_q.digits('text')} AS own, {_q.digits("""translate(array_to_string(list_filter(
    regexp_extract_all(text, '[0-9.,OoIlSB]+'), lambda run: regexp_matches(run, '[0-9]')), ''), 'OoIlSB', '001158')""")} AS fixed
  FROM cln
)
SELECT idx, split, pos, text, fixed AS repaired_digits, true_total,
  CASE WHEN true_total IN (own, fixed) THEN 'TOTAL' ELSE 'OTHER' END AS label,
  coalesce(true_total = fixed AND true_total <> own, false) AS repaired FROM rep"""

COMPARE_OCR_PASSES_SQL = f"""WITH {_q.current('train')},
{_q.truth('cur')},
{_q.tokens('tr', keep='true_total')},
{_q.clean('tok')},
{_q.distinct_words()},
b AS (SELECT idx, count(*) AS n, avg(conf) AS c, bool_or(label = 'TOTAL') AS t FROM w GROUP BY idx),
a AS (
  SELECT tr.idx, count(cln.text) AS n, avg(cln.conf) AS c, coalesce(bool_or({_q.digits('cln.text')} = tr.true_total), false) AS t
  FROM tr LEFT JOIN cln ON cln.idx = tr.idx GROUP BY tr.idx
)
SELECT idx, coalesce(b.n, 0), coalesce(a.n, 0), b.c, a.c, coalesce(b.t, false) AS tb, coalesce(a.t, false) AS ta,
  CASE WHEN tb AND ta THEN 'both' WHEN ta THEN 'gained' WHEN tb THEN 'lost' ELSE 'neither' END
FROM b FULL JOIN a USING (idx)"""
