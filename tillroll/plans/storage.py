"""Jobs that write tables: JSON Lines export, the labelled-words table, labelling runs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas
from tillroll.operators import labeling, records
from tillroll.plans import sql_parts as _q
from tillroll.sources import ocr_json, tables, versioned
from tillroll.sources.workspace import job_folder

log = logging.getLogger(__name__)


def export_ocr_json(spark: SparkSession, data_dir: str, folder: str | None = None,
                    quarantine: str | None = None) -> DataFrame:
    """Write every OCR record as a JSON line under its split's folder and read them back.

    Unparsable lines found on reading are written to a quarantine table. The
    returned rows are the parsed read-back rows.
    """
    folder = folder or job_folder(spark, "ocr_json")
    ocr_json.write_ocr_json(tables.read_ocr_records(spark, data_dir), folder)
    good, bad = ocr_json.read_ocr_json(spark, folder)
    quarantine = quarantine or f"{folder}_quarantine"
    versioned.write_version(bad, quarantine)
    return good.select(*schemas.RECORD_COLUMNS)


def write_labeled_words(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish the labelled-words table as a new version of ``target`` and read all its parts back."""
    target = target or job_folder(spark, "labeled_words")
    words = tables.read_labeled_words(spark, data_dir).select(*schemas.LABELED_COLUMNS)
    versioned.write_version(words, target)
    return versioned.read_current(spark, target, schemas.LABELED_WORDS)


def label_receipt_words(spark: SparkSession, data_dir: str, split: str = "train",
                        target: str | None = None) -> DataFrame:
    """Label a split's current OCR records and publish them as the labelled-words table.

    Records are read with the declared schema, settled to one per receipt,
    cleaned and labelled where they are exploded; the table is replaced
    atomically and its per-label row counts are logged.
    """
    return publish_labels(tables.read_ocr_records(spark, data_dir, split), target)


def publish_labels(raw: DataFrame, target: str | None = None) -> DataFrame:
    """Settle raw OCR records, label their words and publish them as a new version of ``target``."""
    spark = raw.sparkSession
    target = target or job_folder(spark, "labeled_words")
    words = labeling.label_tokens(records.latest_records(raw)).select(*schemas.LABELED_COLUMNS)
    versioned.write_version(words, target)
    out = versioned.read_current(spark, target, schemas.LABELED_WORDS)
    for r in labeling.label_distribution(out).orderBy("label").collect():
        log.info("label %s: %d words", r["label"], r["tokens"])
    return out


# ---- reference SQL (DuckDB) -------------------------------------------------------------

EXPORT_OCR_JSON_SQL = "SELECT idx, split, ground_truth, ocr, written_at FROM ocr_records"

WRITE_LABELED_WORDS_SQL = "SELECT idx, pos, text, conf, box, label FROM labeled_words"

LABEL_RECEIPT_WORDS_SQL = f"""WITH {_q.current('train')},
{_q.truth('cur')},
{_q.tokens('tr', keep='true_total')},
{_q.clean('tok')}
SELECT idx, pos, text, conf, box,
  CASE WHEN {_q.digits('text')} <> '' AND {_q.digits('text')} = true_total THEN 'TOTAL' ELSE 'OTHER' END AS label
FROM cln"""
