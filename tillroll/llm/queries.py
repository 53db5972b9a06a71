"""Corpus jobs over the tables of a data folder, each taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (byte_bpe, chat_format, decontamination, exact_duplicates, filter_audit, html_text, language_id, near_duplicates,
                          secret_spans, sentence_pieces, spelling_variants, warc_packages)
from tillroll.llm.staging import settled


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A named table of the data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's predicted language, learned from four fifths of the labelled documents.

    ``held_out`` marks the fifth (by ``crc32`` of ``doc_id``) that the model has not seen.
    """
    docs = read_table(spark, data_dir, "documents")
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5))
    model = language_id.train(docs.where(fold != 0))
    return language_id.identify(docs, model).select(
        "doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and a digest of the secrets in every document."""
    found = secret_spans.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    counts = [F.size(secret_spans.of_kind(F.col("base"), name)).cast("long").alias(f"n_{name}") for name in secret_spans.BASE]
    return found.select("doc_id", *counts, F.sha2(secret_spans.span_list(F.col("base")), 256).alias("base_sha256"),
                        secret_spans.span_list(F.array_sort(F.concat("base", "linked"))).alias("spans"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near-duplicates, and whether it stands for the group."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of what they decode to."""
    ranks = byte_bpe.read_ranks()
    docs = read_table(spark, data_dir, "documents")
    encoded = docs.select("doc_id", byte_bpe.encode(spark, F.col("text"), ranks).alias("tokens"))
    return encoded.select("doc_id", (F.length("tokens") / 4).cast("long").alias("n_tokens"),
                          F.sha2("tokens", 256).alias("ids_sha256"),
                          F.sha2(byte_bpe.decode(spark, F.col("tokens"), ranks), 256).alias("decoded_sha256"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of equal texts, and the one that is kept."""
    return exact_duplicates.exact_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of the item found."""
    return decontamination.contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All visible text of every web page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages")).select("page_id", "text")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece counts of every document, with digests of its ids and of the text they decode to."""
    model = sentence_pieces.read_model()
    docs = read_table(spark, data_dir, "documents")
    encoded = docs.select("doc_id", sentence_pieces.encode(spark, F.col("text"), model).alias("tokens"))
    return encoded.select("doc_id", (F.length("tokens") / 4).cast("long").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"),
                          F.sha2(sentence_pieces.decode(spark, F.col("tokens"), model), 256).alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five quality filters removes from each source, in every order, and its fair share of all removals."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of all documents with the more frequent words they are likely misspelt from."""
    words = settled(spelling_variants.misspelt_words(read_table(spark, data_dir, "documents")), "spelling-words")
    return spelling_variants.spelling_forms(words)


def chat_digests(records: DataFrame) -> DataFrame:
    """Chat records formatted and read back: turns and learned text of each conversation, as counts and digests."""
    chats = chat_format.format_chats(records)
    read = chats.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"),
                        chat_format.learned_text(F.col("segments")).alias("learned"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       "formatted_chars")


def packaged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as packaged web archives and read back: sizes, digests, and which record each revisit refers to."""
    pages = read_table(spark, data_dir, "pages").select(
        F.col("page_id").alias("record_id"), F.col("url").alias("target_uri"), F.col("html").cast("binary").alias("payload"))
    found = warc_packages.read_packages(warc_packages.write_packages(pages))

    def number(urn: str) -> Column:
        return F.nullif(F.regexp_extract(urn, ":(-?[0-9]*)>$", 1), F.lit("")).cast("long")

    return found.select(number("record_id").alias("page_id"), "payload_bytes",
                        F.when(F.col("record_type") == "response", F.sha2("payload", 256))
                        .otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
                        "record_type", number("refers_to").alias("refers_to"))
