"""Plain folders with one file per receipt: OCR output as JSON, images and annotations.

Such folders hold millions of small files, more than a driver's memory has room for as
Spark lists them for a scan. A task lists the folder instead and stores the paths as a
table, whose rows are dealt out to the tasks that read the files. Each file is opened
once; jobs store the rows as Parquet before using them more than once.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.annotation import is_json
from tillroll.functions.png import has_png_header
from tillroll.sources.ocr_json import CORRUPT, LINE_SCHEMA, TIMESTAMP_FORMAT
from tillroll.sources.workspace import full_path, is_folder, job_folder, matching_folders, name_pattern

#: Paths that a listing passes on together; most files that one task reads where there are enough to keep all cores busy.
PATHS, FILES = 10_000, 4096
#: Bytes of file contents that a task holds before it passes them on.
HELD = 1 << 24


def _opener() -> Callable[[str], tuple[fs.FileSystem, str]]:
    """A function for tasks that gives a folder's file system and the folder's path there."""
    def opened(folder: str) -> tuple[fs.FileSystem, str]:
        place = re.sub(r"^s3[an]:", "s3:", re.sub(r"^(file:)?/+", "file:///", folder.rstrip("/")))
        return fs.FileSystem.from_uri(quote(place, safe="/:@?=&"))

    return opened


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """``path`` of each file in a folder, or of those that a path pattern names.

    Folders that the pattern names stand for their files. Hidden files are left out, as Spark's scans do.
    """
    whole = is_folder(spark, pattern)
    if whole:
        folders, names = [full_path(spark, pattern)], ".*"
    else:
        parent, _, name = pattern.rstrip("/").rpartition("/")
        folders, names = matching_folders(spark, parent or "/"), name_pattern(spark, name)
    wanted, opened, together = re.compile(names), _opener(), PATHS

    def entries(folder: str) -> Iterator[tuple[str, bool]]:
        store, root = opened(folder)
        if isinstance(store, fs.LocalFileSystem):
            with os.scandir(root) as found:
                yield from ((entry.name, entry.is_dir()) for entry in found)
        else:
            yield from ((info.base_name, info.type == fs.FileType.Directory) for info in store.get_file_info(fs.FileSelector(root)))

    def paths(folder: str) -> Iterator[str]:
        for name, inner in entries(folder):
            if name.startswith(("_", ".")) or not wanted.fullmatch(name):
                continue
            if not inner:
                yield f"{folder}/{name}"
            elif not whole:
                yield from (f"{folder}/{name}/{file}" for file, deeper in entries(f"{folder}/{name}")
                            if not deeper and not file.startswith(("_", ".")))

    def listed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for folder in part["folder"].to_pylist():
                for some in batched(paths(folder.rstrip("/")), together):
                    yield pa.RecordBatch.from_pydict({"path": list(some)})

    table = job_folder(spark, "file_lists")
    spark.createDataFrame([(folder,) for folder in folders], "folder string").mapInArrow(listed, "path string").write.parquet(table)
    files = spark.read.schema("path string").parquet(table)
    if not whole and files.isEmpty():
        raise FileNotFoundError(f"no file matches {pattern}")
    return files


def _dealt(files: DataFrame, number: int) -> DataFrame:
    """The rows of ``number`` files dealt out evenly, to at least as many tasks as there are cores if files suffice."""
    cores = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(max(1, min(number, max(cores, math.ceil(number / FILES)))))


def _with_contents(files: DataFrame, contents: dict[str, str]) -> DataFrame:
    """``files`` with the bytes of the files that its columns of paths name, and when the first of them was ``changed``.

    ``contents`` gives the column of paths for each new column; NULL paths give NULL.
    """
    opened, columns, held = _opener(), list(contents.values()), HELD
    names = [*files.columns, *contents, "changed"]

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stores: dict[str, tuple[fs.FileSystem, str]] = {}

        def place(path: str) -> tuple[fs.FileSystem, str]:
            folder, _, name = path.rpartition("/")
            if folder not in stores:
                stores[folder] = opened(folder)
            return stores[folder][0], f"{stores[folder][1]}/{name}"

        def content(path: str | None) -> bytes | None:
            if path is None:
                return None
            store, name = place(path)
            with store.open_input_file(name) as file:
                return file.read()

        def changed(path: str) -> int:
            store, name = place(path)
            return store.get_file_info(name).mtime_ns // 1_000_000

        for part in parts:
            rows, size, begin = [], 0, 0
            for i, paths in enumerate(zip(*(part[column].to_pylist() for column in columns)), 1):
                rows.append([content(path) for path in paths] + [changed(paths[0])])
                size += sum(len(found or b"") for found in rows[-1][:-1])
                if size >= held or i == part.num_rows:
                    *found, times = zip(*rows)
                    yield pa.RecordBatch.from_arrays([*part.slice(begin, len(rows)).columns, *(pa.array(c, pa.binary()) for c in found),
                                                      pa.array(times, pa.int64())], names)
                    rows, size, begin = [], 0, i

    added = [*(T.StructField(name, T.BinaryType()) for name in contents), T.StructField("changed", T.LongType())]
    return files.mapInArrow(read, T.StructType([*files.schema.fields, *added])).withColumn("changed", F.timestamp_millis("changed"))


def _named(spark: SparkSession, names: str) -> Column:
    """Whether the last part of ``path`` matches a pattern of file names."""
    return F.substring_index("path", "/", -1).rlike(rf"^(?:{name_pattern(spark, names)})\z")


def _number_in_name() -> Column:
    return F.regexp_extract("path", r"([0-9]+)\.[^./]*$", 1).try_cast("long")


def write_files(files: DataFrame, folder: str) -> None:
    """Write ``name, content`` rows as single files of a shared folder; a file of that name is replaced.

    A write that a crash cuts short leaves a damaged file, which the readers here report as such.
    """
    opened = _opener()

    def write(rows: Iterable[Row]) -> None:
        store, root = opened(folder)
        store.create_dir(root)
        for row in rows:
            with store.open_output_stream(f"{root}/{row['name']}") as out:
                out.write(bytes(row["content"]))

    files.select("name", "content").foreachPartition(write)


def read_ocr_files(spark: SparkSession, pattern: str, split: str) -> DataFrame:
    """OCR records of the JSON files that a path pattern names, with ``path`` and ``readable``.

    A readable file holds one complete JSON object with an ``idx``; files cut
    short or with anything after the object are not readable, nor are files of no bytes. The files
    belong to ``split``. A file without ``written_at`` counts as written when it
    was last changed.
    """
    listed = list_files(spark, pattern)
    files = _with_contents(_dealt(listed, listed.count()), {"content": "path"})
    parsed = files.select("path", "changed", F.col("content").cast("string").alias("text")).withColumn(
        "r", F.from_json("text", LINE_SCHEMA, {"columnNameOfCorruptRecord": CORRUPT, "timestampFormat": TIMESTAMP_FORMAT}))
    whole = is_json("text") & F.col("text").rlike(r"^\s*\{") & F.col("r.idx").isNotNull() & F.col(f"r.{CORRUPT}").isNull()
    return parsed.select(
        F.col("r.idx").alias("idx"), F.lit(split).alias("split"), F.col("r.ground_truth").alias("ground_truth"),
        F.col("r.ocr").alias("ocr"), F.coalesce("r.written_at", "changed").alias("written_at"),
        "path", F.coalesce(whole, F.lit(False)).alias("readable"))


def read_image_files(spark: SparkSession, folder: str, split: str, images: str = "*.png",
                     annotations: str = "*.json") -> DataFrame:
    """Receipt images of a folder with their annotation texts, ``path`` and ``readable``.

    Files are matched by the number in their names (``0007.png``, ``0007.json``).
    ``ground_truth`` is the annotation file's text unchanged, valid or not, and
    NULL without such a file. Only paths are joined; both files are read by the same task.
    """
    listed = list_files(spark, folder).withColumn("idx", _number_in_name())
    # Spark cannot tell how many annotations there are, so it must not broadcast them.
    notes = listed.where(_named(spark, annotations)).select("idx", F.col("path").alias("note")).hint("merge")
    pictures = listed.where(_named(spark, images))
    files = _with_contents(_dealt(pictures.join(notes, "idx", "left"), pictures.count()), {"content": "path", "text": "note"})
    readable = F.coalesce(has_png_header("content"), F.lit(False)) & F.col("idx").isNotNull()
    return files.select("idx", F.lit(split).alias("split"), "content", F.col("text").cast("string").alias("ground_truth"),
                        "path", readable.alias("readable"))


def file_states(spark: SparkSession, folder: str) -> DataFrame:
    """``idx, path, state, content`` of a folder's OCR files (``0007.json``), matched by the number in their names.

    The state is ``complete`` (one whole JSON object), ``empty`` (no bytes) or ``damaged``.
    """
    listed = list_files(spark, folder).where(_named(spark, "*.json"))
    files = _with_contents(_dealt(listed, listed.count()), {"content": "path"})
    text = F.col("content").cast("string")
    whole = F.coalesce(is_json(text) & text.rlike(r"^\s*\{"), F.lit(False))
    state = F.when(F.length("content") == 0, "empty").when(whole, "complete").otherwise("damaged")
    return files.select(_number_in_name().alias("idx"), "path", state.alias("state"), F.when(state == "damaged", F.col("content")).alias("content"))
