"""Where jobs put the folders they create.

Jobs that write (exports, labelled tables, models, stream checkpoints) put
their output under the shared folder the cluster names in
``spark.checkpoint.dir``, never under a machine-local temporary folder. Each
run takes a new, uniquely named subfolder, so reruns never clobber each other.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Raises when the session names none: a shared folder must be configured
    (``spark.checkpoint.dir``) before a job that writes can run.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")


def run_id() -> str:
    """A sortable, unique name for one run."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"-{uuid.uuid4().hex[:10]}"


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_root(spark)}/tillroll/{job}/{run_id()}"


def stable_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder named after a job and its inputs, reused across runs."""
    digest = hashlib.sha1("\0".join(inputs).encode("utf-8")).hexdigest()[:16]
    return f"{shared_root(spark)}/tillroll/{job}/{digest}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at the path."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of a folder (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def mark_done(spark: SparkSession, folder: str, name: str = "_COMMITTED") -> None:
    """Create an empty marker file in a folder once everything in it is written."""
    p, fs = _fs(spark, f"{folder.rstrip('/')}/{name}")
    fs.create(p, True).close()


def create_new(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False when it exists, so of several callers only one succeeds."""
    p, fs = _fs(spark, path)
    fs.mkdirs(p.getParent())
    return bool(fs.createNewFile(p))


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly in a folder (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def fingerprint(spark: SparkSession, path: str) -> str:
    """Changes when files are added to, removed from or rewritten in a table's folder (or file)."""
    p, fs = _fs(spark, path)
    parts = sorted(f"{s.getPath().getName()}:{s.getLen()}:{s.getModificationTime()}" for s in fs.listStatus(p))
    return hashlib.sha1("\0".join([*parts, str(fs.getContentSummary(p).getLength())]).encode("utf-8")).hexdigest()[:16]


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when the path is an existing folder."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def full_path(spark: SparkSession, path: str) -> str:
    """The path with its file system's scheme, as Spark writes it."""
    p, fs = _fs(spark, path)
    return str(fs.makeQualified(p).toString())


def matching_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths of the folders that a path pattern names."""
    p, fs = _fs(spark, pattern)
    return [str(s.getPath().toString()) for s in fs.globStatus(p) or [] if s.isDirectory()]


def name_pattern(spark: SparkSession, names: str) -> str:
    """The regular expression of a pattern of file names, such as ``*.json``."""
    return str(spark.sparkContext._jvm.org.apache.hadoop.fs.GlobPattern(names).compiled().pattern())
