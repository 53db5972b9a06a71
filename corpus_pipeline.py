"""From raw documents to tokens: one pass over a corpus, in stages.

Each stage reads what the one before it kept. ``run`` writes every stage's rows
to the shared folder before the next begins, so a lost executor never repeats a
finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, decontamination, exact_duplicates, language_id, near_duplicates
from tillroll.llm.queries import read_table
from tillroll.llm.staging import settled


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is recognised; texts without letters and doubtful ones go."""
    rows = docs.select(F.struct("*").alias("document"), "text")  # so no column of the result hides one of the documents
    return language_id.identify(rows, language_id.train(docs)).where("not rejected").select("document.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_duplicates.without_copies(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no item of the folder's benchmark."""
    return decontamination.without_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with ``tokens`` (packed unsigned 32-bit ids) and ``n_tokens``."""
    encoded = docs.withColumn("tokens", byte_bpe.encode(spark, docs["text"], byte_bpe.read_ranks()))
    return encoded.withColumn("n_tokens", (F.length("tokens") / 4).cast("long"))


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("benchmarks", free_of_benchmarks),
    ("tokens", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
