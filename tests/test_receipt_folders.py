"""Folders of receipt files, comparing OCR passes, repaired labels and folds, on small made-up rows."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tests.compare import duck
from tillroll import schemas
from tillroll.functions.text import misread_digits
from tillroll.operators import labeling, layout, misses, records
from tillroll.plans import folders, sql_parts, tagging
from tillroll.sources import receipt_files, versioned
from tillroll.sources.workspace import job_folder

BOX = [[0, 0], [9, 0], [9, 5], [0, 5]]
TRUTH = '{"gt_parse": {"total": {"total_price": "75,000"}}}'


def _record(idx: int, *texts: str | None) -> str:
    return json.dumps({"idx": idx, "ground_truth": TRUTH, "ocr": [{"box": BOX, "text": t, "conf": 1} for t in texts]},
                      ensure_ascii=False, indent=1)


@pytest.fixture
def ocr_files(tmp_path):
    """Three whole files and, made for the test, damaged ones."""
    whole = _record(7, " Café\t ", None, "75,000", "")
    files = {"0007.json": whole, "0008.json": '{"idx": 8, "ground_truth": null, "ocr": null}', "0009.json": _record(9),
             "cut.json": whole[:-9], "more.json": _record(10) + "{}", "list.json": f"[{_record(11)}]", "none.json": "",
             "nameless.json": '{"ocr": []}', "notes.txt": _record(12)}
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    return tmp_path


def test_import_of_ocr_files(spark, ocr_files):
    table, bad = job_folder(spark, "records"), job_folder(spark, "bad")
    for _ in range(2):
        found = folders.import_ocr_files(spark, f"{ocr_files}/*.json", "test", table, bad).orderBy("idx").collect()
    sizes = [None if r["ocr"] is None else len(r["ocr"]) for r in found]
    assert ([r["idx"] for r in found], {r["split"] for r in found}, sizes) == ([7, 8, 9], {"test"}, [4, None, 0])
    assert found[0]["ocr"][0].asDict() == {"box": [[float(x) for x in p] for p in BOX], "text": " Café\t ", "conf": 1.0}
    assert found[0]["ground_truth"] == TRUTH
    assert spark.read.parquet(table).where("written_at is not null").count() == 6
    names = {r["path"].rsplit("/", 1)[1] for r in versioned.read_current(spark, bad).collect()}
    assert names == {"cut.json", "more.json", "list.json", "nameless.json", "none.json"}


def test_a_stopped_run_over_a_folder_goes_on(spark, tmp_path):
    """Made-up receipts; some files are missing, empty or cut, as after a crash."""
    png = b"\x89PNG\r\n\x1a\n" + b"\0\0\0\rIHDR" + bytes(8)
    images = [(1, png), (2, png), (3, png), (4, None), (5, b"\xff\xd8"), (12345, png)]
    table = job_folder(spark, "images")
    spark.createDataFrame([(i, "train", content, TRUTH) for i, content in images], schemas.RECEIPT_IMAGES).write.parquet(table)
    (tmp_path / "ocr files+").mkdir()
    folder = tmp_path / "ocr files+"
    before = {"0001.json": _record(1, "kept"), "0002.json": _record(2, "x")[:-9], "0003.json": "", "0005.json": ""}
    for name, text in before.items():
        (folder / name).write_text(text, encoding="utf-8")

    def run():
        found = folders.resume_ocr_folder(spark.read.parquet(table), str(folder), lambda: lambda content, scale: [(None, "read", 1.0)],
                                          quarantine=(bad := job_folder(spark, "bad")))
        return {tuple(r) for r in found.collect()}, {r["path"][-9:]: r["state"] for r in versioned.read_current(spark, bad).collect()}

    unreadable = {(4, "missing", False), (5, "empty", False)}
    assert run() == ({(2, "damaged", True), (3, "empty", True), (12345, "missing", True)} | unreadable,
                     {"0002.json": "damaged", "0003.json": "empty", "0005.json": "empty"})
    assert (folder / "0001.json").read_text(encoding="utf-8") == before["0001.json"]
    assert json.loads((folder / "12345.json").read_text()) == {
        "idx": 12345, "ground_truth": TRUTH, "ocr": [{"box": None, "text": "read", "conf": 1.0}]}
    assert run()[0] == unreadable


def test_labels_of_ocr_files(spark, ocr_files):
    found = folders.label_ocr_files(spark, f"{ocr_files}/*.json").orderBy("pos").collect()
    assert [(r["idx"], r["pos"], r["text"], r["label"]) for r in found] == [(7, 0, "Café\t", "OTHER"), (7, 2, "75,000", "TOTAL")]


def test_import_of_image_files(spark, tmp_path):
    header = b"\x89PNG\r\n\x1a\n" + b"\0\0\0\rIHDR" + bytes(8)
    for name, content in {"0001.png": header, "12345.png": header + b"x", "0003.png": b"\xff\xd8 not a PNG", "0004.png": b"",
                          "0001.json": b"{cut", "0003.json": b"{}", "0005.json": b"{}"}.items():
        (tmp_path / name).write_bytes(content)
    bad = job_folder(spark, "bad")
    found = folders.import_image_files(spark, str(tmp_path), "train", bad).orderBy("idx").collect()
    assert [tuple(r) for r in found] == [(1, "train", header, "{cut"), (12345, "train", header + b"x", None)]
    assert {r["path"][-8:] for r in versioned.read_current(spark, bad).collect()} == {"0003.png", "0004.png"}


@pytest.mark.parametrize("text, digits", [
    ("Rp75,OO0", "75000"), ("TOTAL", ""), ("356,95O", "356950"), ("SB 1l.I Sold 2", "1112"), ("o5S8B", "05588"), ("", ""), (None, None)])
def test_misread_digits(spark, text, digits):
    assert spark.createDataFrame([(text,)], "t string").select(misread_digits("t")).first()[0] == digits


def test_comparing_passes(spark):
    words = spark.createDataFrame([(1, 0, 0.5, "TOTAL"), (1, 0, 0.5, "TOTAL"), (1, 1, 1.0, "OTHER"), (2, 0, 0.2, "OTHER"),
                                   (3, 0, 0.2, "TOTAL")], "idx long, pos int, conf double, label string")
    figures = spark.createDataFrame([(1, 0, 0.0, 0, None), (2, 3, 1.0, 2, True), (3, 1, 0.5, 1, True), (4, 1, 0.5, 1, False)],
                                    "idx long, clean_tokens int, conf_sum double, conf_n int, total_exact boolean")
    found = labeling.compare_passes(words, figures).orderBy("idx").collect()
    assert [tuple(r) for r in found] == [
        (1, 2, 0, 0.75, None, True, False, "lost"), (2, 1, 3, 0.2, 0.5, False, True, "gained"),
        (3, 1, 1, 0.2, 0.5, True, True, "both"), (4, 0, 1, None, 0.5, False, False, "neither")]


def test_folds_are_even_and_free_of_partitioning(spark):
    ids = spark.range(1003).select(F.col("id").alias("idx"))
    folds = {tuple(sorted(map(tuple, layout.seeded_folds(ids.repartition(n)).collect()))) for n in (1, 7)}
    assert len(folds) == 1
    sizes = [sum(fold == k for _, fold in next(iter(folds))) for k in range(1, 6)]
    assert sorted(sizes) == [200, 200, 201, 201, 201]


def test_funnel_counts_receipts_that_ocr_captured(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    sql = f"""WITH {sql_parts.truth('receipt_images')}, {sql_parts.current()}, {sql_parts.tokens('cur')}, {sql_parts.clean('tok')}
        SELECT tr.split, count(DISTINCT tr.idx) FILTER (WHERE true_total IS NOT NULL),
          count(DISTINCT tr.idx) FILTER (WHERE true_total IS NOT NULL AND cln.idx IS NOT NULL),
          count(DISTINCT tr.idx) FILTER (WHERE {sql_parts.digits('cln.text')} = true_total)
        FROM tr LEFT JOIN cln ON cln.split = tr.split AND cln.idx = tr.idx GROUP BY tr.split"""
    found = tagging.total_extraction_funnel(spark, data_dir).collect()
    assert {(r["split"], r["annotated"], r["readable"], r["captured"]) for r in found} == set(duck(data_dir).execute(sql).fetchall())
    assert all(r["captured"] >= r["tagged"] >= r["correct"] for r in found)


def test_every_total_word_is_scored_once_in_cross_validation(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    found = tagging.cross_validate_tagger(spark, data_dir, max_iter=3).collect()
    receipts, words = duck(data_dir).execute(
        "SELECT count(DISTINCT idx), count(*) FROM (SELECT DISTINCT idx, pos FROM labeled_words WHERE label = 'TOTAL')").fetchone()
    assert [r["fold"] for r in found] == [1, 2, 3, 4, 5]
    assert (sum(r["receipts"] for r in found), sum(r["tp"] + r["fn"] for r in found)) == (receipts, words)


@pytest.mark.parametrize("job", [misses.explain_misses, labeling.recoverable_misses])
def test_annotations_are_parsed_once_a_record(spark, job):
    """Not once more for every text of the record that is compared with its total."""
    current = records.latest_records(spark.createDataFrame([], schemas.OCR_RECORDS), boxes=False)
    # Rows that are not known to be empty keep their plan.
    table = job_folder(spark, "current")
    current.write.parquet(table)
    plan = job(spark.read.parquet(table))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1


def test_spark_driver_holds_no_list_of_the_images(spark, tmp_path):
    for i in range(300):
        (tmp_path / f"{i:04d}.png").write_bytes(b"made up")
        (tmp_path / f"{i:04d}.json").write_text("{}")
    found = receipt_files.read_image_files(spark, str(tmp_path), "train")
    assert len(found.inputFiles()) < 20
    assert found.where("ground_truth = '{}'").count() == 300


def test_ocr_files_of_several_folders(spark, tmp_path):
    """A pattern may name folders, whose files count; hidden files and deeper folders do not."""
    for name in ("a/1/0001.json", "a/2 +%/0002.json", "a/2 +%/_0003.json", "a/2 +%/deeper/0004.json", "b/1/0005.json", "c/1/0006.json"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(_record(int(name[-9:-5]), "x"), encoding="utf-8")

    def ids(pattern):
        found = receipt_files.read_ocr_files(spark, f"{tmp_path}/{pattern}", "train")
        assert not any(name.endswith(".json") for name in found.inputFiles())
        return sorted(r["idx"] for r in found.collect())

    assert ids("{a,b}/*/*.json") == ids("[ab]/*") == [1, 2, 5]
    assert ids("c/1") == ids("c/1/0006.json") == [6]
    with pytest.raises(FileNotFoundError):
        ids("a/*.txt")
