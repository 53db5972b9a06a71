"""Exact duplicates by deterministic block naming.

Texts are cut into fixed-size blocks. All blocks are sorted (by a digest first), and each distinct
block gets an integer name. Pairs of adjacent names are then named the same way
until every document has a single name. Names come from comparing contents,
not from hashes, so documents share a name exactly when their texts are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.staging import settled, small

#: Characters in a block.
BLOCK = 16384


def named(blocks: DataFrame) -> DataFrame:
    """Replace ``block`` (a non-null string) by ``name``, an integer for each distinct block.

    Rows need a column ``row`` and none named ``digest``; all other columns are kept. One shuffle sorts the
    blocks into ranges. ``row`` is part of the sort key, so even a block that a
    third of all rows share spreads over many ranges. Each range counts its
    distinct blocks; how many came before it follows from one summary row a range.
    """
    keys = [f for f in blocks.schema.fields if f.name != "block"]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in keys] + ["part int", "rank long", "edge string"])

    def ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rank, last = TaskContext.get().partitionId(), -1, None
        for batch in batches:
            if not batch.num_rows:
                continue
            block = batch.column("block")
            first = block[0].as_py() != last
            new = pc.cast(pc.not_equal(block[1:], block[:-1]), pa.int64())
            counted = pc.cumulative_sum(pa.concat_arrays([pa.array([int(first)], pa.int64()), new]))
            counted = pc.add(counted, rank)
            edge = pa.array([block[0].as_py() if last is None else None] + [None] * (batch.num_rows - 1), pa.string())
            columns = [batch.column(f.name) for f in keys]
            yield pa.RecordBatch.from_arrays(columns + [pa.array([part] * batch.num_rows, pa.int32()), counted, edge],
                                             [f.name for f in keys] + ["part", "rank", "edge"])
            rank, last = counted[-1].as_py(), block[-1].as_py()
            types = [c.type for c in columns]
        if last is not None:
            yield pa.RecordBatch.from_arrays([pa.nulls(1, t) for t in types] + [pa.array([part], pa.int32()),
                                             pa.array([rank], pa.int64()), pa.array([last], pa.string())],
                                             [f.name for f in keys] + ["part", "rank", "edge"])

    # Spark samples the keys of the ranges to its driver, so they are short digests. Blocks are compared whole within a range.
    short = blocks.withColumn("digest", F.unhex(F.sha2("block", 256)))
    ranked = settled(short.repartitionByRange("digest", "row").sortWithinPartitions("digest", "block").mapInArrow(ranks, schema),
                     "block-names")
    parts = (ranked.where("edge is not null").groupBy("part")
             .agg(F.min_by("edge", "rank").alias("first"), F.max_by("edge", "rank").alias("last"),
                  (F.max("rank") + 1).alias("distinct")))
    order = Window.orderBy("part")
    repeats = F.coalesce((F.lag("last").over(order) == F.col("first")).cast("long"), F.lit(0))
    before = (parts.withColumn("repeats", repeats)
              .select("part", (F.sum(F.col("distinct") - F.col("repeats")).over(order) - F.col("distinct")).alias("before")))
    return (ranked.where("row is not null").join(F.broadcast(before), "part")
            .select(*[f.name for f in keys], (F.col("before") + F.col("rank")).alias("name")))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs`` (``doc_id, text``).

    Of rows with equal texts, the one with the largest ``doc_id`` is kept; of
    rows that repeat that ``doc_id``, one. A null text counts as empty, and a
    null ``doc_id`` as smaller than any other.
    """
    text = F.coalesce("text", F.lit(""))
    size = F.greatest(F.lit(1), F.ceil(F.length("text") / BLOCK)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), F.col("size") - 1), lambda i: F.substring("text", i * BLOCK + 1, F.lit(BLOCK)))
    rows = (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"))
            .select("row", "doc_id", F.unhex(F.sha2("text", 256)).alias("sha"), size.alias("size"), "text")
            .select("row", "doc_id", "sha", "size", F.posexplode(cut).alias("at", "block")))
    first = settled(named(rows), "block-names")
    level = first.where("size > 1").select("row", "at", "name")
    most = first.agg(F.max("size")).first()[0] or 1
    while most > 1:
        pair = F.concat_ws(",", F.max(F.when(F.col("at") % 2 == 0, F.col("name"))),
                           F.max(F.when(F.col("at") % 2 == 1, F.col("name"))))
        level = named(level.groupBy("row", F.floor(F.col("at") / 2).cast("int").alias("at")).agg(pair.alias("block")))
        most = (most + 1) // 2
    whole = first.where("at = 0")
    texts = settled(whole.where("size = 1").select("row", "doc_id", "sha", "size", "name")
                    .union(whole.drop("name").where("size > 1").join(level.select("row", "name"), "row")
                           .select("row", "doc_id", "sha", "size", "name")), "text-names")
    groups = (texts.groupBy("size", "name").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("n")))
    return (texts.join(groups, ["size", "name"])
            .select("doc_id", F.col("keep.doc_id").alias("keep_id"), F.col("n").alias("group_size"),
                    (F.col("row") == F.col("keep.row")).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256")))


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept."""
    found = exact_duplicates(docs).groupBy(F.col("doc_id").alias("__id"), F.col("text_sha256").alias("__sha"))
    changed = small(settled(found.agg(F.max("kept").alias("__kept"), F.count("*").alias("__n"))
                            .where("not __kept or __n > 1"), "copies"))
    same = docs["doc_id"].eqNullSafe(F.col("__id")) & (F.sha2(F.coalesce(docs["text"], F.lit("")), 256) == F.col("__sha"))
    repeated = docs.join(changed.where("__kept"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(changed, same, "left_anti").union(repeated)
