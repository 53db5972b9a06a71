"""Near-duplicate documents by a chosen-path set similarity join.

A document is its set of five-word shingles. In each of several independent
trees, documents branch by their minwise tokens: a node holds the documents
that chose the same tokens so far. Nodes branch until they are small, and the
documents of a small node are compared exhaustively on their full sets. A pair
of similarity J stays together for d branchings with probability J^d, so a few
trees find nearly every linked pair: at J = 0.85 and depth 2, twelve trees miss
one pair in several million.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.shingles import mix, shingle_set
from tillroll.llm.staging import settled, small

#: Independent trees.
TREES = 12
#: A document first branches by this many tokens at once, and at most by MOST_TOKENS.
FIRST_TOKENS, MOST_TOKENS = 2, 8
#: Documents compared exhaustively in one node.
NODE_SIZE = 400
#: Shingles hashed at once for all trees.
PART = 2048
#: Characters of text that one comparing task holds on average.
TASK_CHARACTERS = 6_000_000


def _paths(shingles: np.ndarray, least: int, most: int) -> np.ndarray:
    """For each tree, a hash of the first ``least``..``most`` minwise tokens."""
    seeds = mix(np.arange(1, TREES * MOST_TOKENS + 1, dtype=np.uint64)).reshape(TREES, MOST_TOKENS, 1)[:, :most]
    lowest = np.full((TREES, most), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), PART):
        tokens = (shingles[start:start + PART] ^ seeds) * np.uint64(0x9E3779B97F4A7C15)
        tokens ^= tokens >> np.uint64(29)
        np.minimum(lowest, tokens.min(axis=2), out=lowest)
    keys = np.empty((TREES, most), np.uint64)
    key = np.arange(1, TREES + 1, dtype=np.uint64)
    for depth in range(most):
        keys[:, depth] = key = mix(key + lowest[:, depth])
    return keys[:, least - 1:].view(np.int64)


def _signature(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        shingles = shingle_set(text)
        rows.append((len(shingles), hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(),
                     _paths(shingles, FIRST_TOKENS, FIRST_TOKENS)[:, 0] if len(shingles) else []))
    return pd.DataFrame(rows, columns=["n_shingles", "digest", "nodes"])


def _deeper_nodes(texts: pd.Series) -> pd.Series:
    return pd.Series([_paths(shingle_set(text), FIRST_TOKENS + 1, MOST_TOKENS).ravel() for text in texts])


def links_within(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Link each document to the smallest one of its component among the given documents.

    Two documents are linked when ``100 * intersection >= percent * union``.
    """
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    new = np.diff(values[order], prepend=values[order[:1]] ^ np.uint64(1)) != 0
    column = np.empty(len(values), np.int64)
    column[order] = np.cumsum(new) - 1
    times = np.bincount(column)
    shared = np.cumsum(times > 1) - 1
    owner, keep = np.repeat(np.arange(len(sets)), sizes), times[column] > 1
    owner, column = owner[keep], shared[column[keep]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = max(1, 4_000_000 // len(sets))  # shingles held as a dense block at a time
    by_column = np.argsort(column, kind="stable")
    owner, column = owner[by_column], column[by_column]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        block = np.zeros((len(sets), min(width, int(column[b - 1]) - start + 1)), np.float32)
        block[owner[a:b], column[a:b] - start] = 1
        common += block @ block.T
    linked = 100 * common.astype(np.int64) >= percent * (sizes[:, None] + sizes - common.astype(np.int64))
    np.fill_diagonal(linked, True)
    label = ids.copy()
    while True:
        lower = np.where(linked, label, np.iinfo(np.int64).max).min(axis=1)
        if (lower == label).all():
            return [(int(a), int(b)) for a, b in zip(ids, label) if a != b]
        label = lower


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id, text``; others are ignored).

    Documents are linked when their sets' intersection is at least ``percent``
    hundredths of their union. ``component_id`` is the smallest ``doc_id``
    reachable over links, and that document is ``kept``. Texts that are null,
    empty or without words have no shingle and are linked with nothing. Rows
    with a null ``doc_id`` cannot be named by others: they stay alone and kept,
    with a null ``component_id``. Rows that repeat a ``doc_id`` are one document.
    """
    docs = docs.select("doc_id", "text")
    signature = F.pandas_udf(_signature, "n_shingles long, digest binary, nodes array<long>")
    signed = settled(docs.select("doc_id", signature("text").alias("s")).select("doc_id", "s.*"), "near-signatures")
    named = signed.where("doc_id is not null and n_shingles > 0")
    classes = named.groupBy("digest").agg(F.min("doc_id").alias("rep"), F.max("doc_id").alias("last"),
                                          F.max("n_shingles").alias("size"), F.first("nodes").alias("nodes"))
    classes = settled(classes, "near-classes")
    labels = connected_components(_links(docs, classes, percent))

    merged = (classes.join(labels, F.col("rep") == F.col("vertex"), "left")
              .where("component is not null or last <> rep")
              .select("digest", F.coalesce("component", "rep").alias("component")))
    alone = F.col("doc_id").isNull() | (F.col("n_shingles") == 0)
    return (signed.drop("nodes").join(merged, "digest", "left")
            .withColumn("component_id", F.when(alone, F.col("doc_id")).otherwise(F.coalesce("component", "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def _links(docs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that join the representatives of every component."""
    docs = docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    nodes = classes.select(F.col("rep").alias("doc_id"), F.posexplode("nodes").alias("tree", "node"))
    first = settled(_sized(nodes).where("members > 1"), "near-tops")

    # Documents in a small node stop there; those in a large one go on to the first small node below it.
    depths = MOST_TOKENS - FIRST_TOKENS
    large = first.where(F.col("members") > NODE_SIZE).select("doc_id", "tree")
    crowded = small(settled(large.select(F.col("doc_id").alias("rep")).distinct(), "near-crowded"))
    paths = settled(docs.join(crowded, F.col("doc_id") == F.col("rep"), "left_semi")
                    .select("doc_id", F.pandas_udf(_deeper_nodes, "array<long>")("text").alias("nodes")), "near-paths")
    below = F.slice("nodes", F.col("tree") * depths + 1, depths)
    deeper = _sized(large.distinct().join(paths, "doc_id")
                    .select("doc_id", "tree", F.posexplode(below).alias("depth", "node")))
    step = F.struct(F.when(F.col("members") <= NODE_SIZE, F.col("depth")).otherwise(depths), -F.col("depth"), "node", "members")
    stops = (first.where(F.col("members") <= NODE_SIZE).select("doc_id", "node", "members")
             .union(deeper.groupBy("doc_id", "tree").agg(F.min(step).alias("s"))
                    .select("doc_id", "s.node", "s.members").where("members > 1")))

    # A node that is still large is dealt into blocks, and every two blocks meet.
    blocks = F.ceil(F.col("members") * 2 / F.lit(NODE_SIZE)).cast("int")
    split = (stops.withColumn("blocks", F.when(F.col("members") <= NODE_SIZE, 1).otherwise(blocks))
             .withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    groups = (split.groupBy("node", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
              .agg(F.sort_array(F.collect_set("doc_id")).alias("members"), F.max("blocks").alias("blocks"))
              .where("size(members) > 1").groupBy("members").agg(F.max("blocks").alias("blocks")))
    # Copies meet in most trees. Small nodes with the same first member go to one place, so a text is sent there once.
    place = F.xxhash64(F.when(F.col("blocks") == 1, F.array(F.get("members", 0))).otherwise(F.col("members")))
    members = small(settled(
        groups.select(place.alias("place"), F.hash("members").alias("node"), F.explode("members").alias("doc_id"))
        .groupBy("place", "doc_id").agg(F.collect_list("node").alias("nodes")), "near-nodes"))
    sizes = docs.select("doc_id", F.length("text").alias("characters")).join(members, "doc_id")
    tasks = max(1, math.ceil((sizes.agg(F.sum("characters")).first()[0] or 0) / TASK_CHARACTERS))

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int]] = []
        # Texts shuffle in less space than their shingles, which are random.
        part["text"] = [shingle_set(text) for text in part["text"]]
        for _, node in part.explode("nodes").groupby("nodes"):
            found += links_within(node["doc_id"].to_numpy(), list(node["text"]), percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return (docs.join(members, "doc_id").groupBy(F.pmod("place", F.lit(tasks)).alias("task"))
            .applyInPandas(compare, "a long, b long"))


def _sized(rows: DataFrame) -> DataFrame:
    """``rows`` with the number of ``members`` in each one's ``node``."""
    shared = settled(rows.groupBy("node").agg(F.count("*").alias("shared")).where("shared > 1"), "near-shared")
    return rows.join(small(shared), "node", "left").withColumn("members", F.coalesce("shared", F.lit(1))).drop("shared")


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, all columns kept."""
    gone = small(settled(near_duplicates(docs, percent).where("not kept").select(F.col("doc_id").alias("__id")).distinct(), "near"))
    return docs.join(gone, docs["doc_id"] == F.col("__id"), "left_anti")
