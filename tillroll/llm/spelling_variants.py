"""Spelling variants: words that differ by one edit, grouped by their most frequent form.

All words form a trie whose edges are a table. A frontier of states (word, position,
node, edits) starts with every word at the root and moves down level by level, by joins
with the edges that leave its nodes. A state without an edit follows its own word and may
leave it once: by another character, or by skipping one. After that, it must match. Where
a state with one edit reaches the end of its word at the end of another, the two are near.

An edge spans all characters up to the next fork or end of a word, so a level needs no
pass for each character. An edit is only possible at a fork or an end. Near its root the
trie forks widely, so each word is walked from both ends, and edited only past its middle.
"""

from __future__ import annotations

import os.path
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import settled

_RUN = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
#: Words are misspelt on purpose where a hash of the document and the word is a multiple of this.
EVERY = 97
LEAST_LENGTH, LEAST_COUNT = 5, 3
#: A form is at least this many times as frequent as its variant.
TIMES = 2


def misspelt_words(docs: DataFrame) -> DataFrame:
    """``word, n``: the distinct words of ``docs`` (``doc_id, text``) with their number.

    A word is a whole run of letters up to U+00FF; A-Z count as a-z. One word in ``EVERY``,
    chosen by ``crc32`` of ``doc_id:word``, loses a character. Words that are shorter than
    ``LEAST_LENGTH`` or rarer than ``LEAST_COUNT`` are left out. Null texts have no words.
    Each batch of documents is counted before anything is shuffled.
    """
    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            counts: Counter = Counter()
            for doc, text in zip(part["doc_id"], part["text"]):
                for run, n in Counter(_RUN.findall(text or "")).items():
                    if len(run) < LEAST_LENGTH:
                        continue
                    word = run.lower() if run.isascii() else run.translate(_LOWER)
                    h = zlib.crc32(f"{doc or ''}:{word}".encode())
                    if h % EVERY == 0:
                        word = word[:h % len(word)] + word[h % len(word) + 1:]
                    counts[word] += n
            yield pd.DataFrame({"word": list(counts.keys()), "n": list(counts.values())})

    return (docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(count, "word string, n long")
            .where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT))


def _char(word: Column, position: Column) -> Column:
    return F.substring(word, position + 1, F.lit(1))


def _edges(states: DataFrame) -> DataFrame:
    """The edges that leave the nodes of ``states``, each to the ``child`` that all words along it share.

    ``ends`` tells whether the child is a word, ``leads`` whether edges leave it.
    """
    common = F.pandas_udf(lambda a, b: pd.Series([os.path.commonprefix(pair) for pair in zip(a, b)], dtype=str), "string")
    words = states.where("edits = 0").select(F.col("back").alias("turned"), F.col("node").alias("parent"),
                                             _char(F.col("word"), F.col("position")).alias("char"), "word")
    spans = words.groupBy("turned", "parent", "char").agg(F.min("word").alias("low"), F.max("word").alias("high"))
    return (spans.select("turned", "parent", "char", "low", common("low", "high").alias("child"), (F.col("low") != F.col("high")).alias("leads"))
            .select("turned", "parent", "char", "child", (F.col("low") == F.col("child")).alias("ends"), "leads"))


def near_words(words: DataFrame) -> DataFrame:
    """``word, near``: each two of the distinct, non-empty ``words`` (``word``) that one edit parts, once.

    An edit inserts, deletes or replaces one code point.
    """
    word, position, edits, back = F.col("word"), F.col("position"), F.col("edits"), F.col("back")
    both = words.select("word", F.lit(False).alias("back")).union(words.select(F.reverse("word"), F.lit(True)))
    states = settled(both.select("back", "word", F.lit(0).alias("position"), F.lit("").alias("node"), F.lit(0).alias("edits")), "spelling-states")
    # Edits of a word's first half are made in the reversed word, where they come late and the trie has few forks.
    past_middle = 2 * position + 1 - F.length("word")
    late = F.when(back, past_middle > 0).otherwise(past_middle >= 0)
    levels = [states]
    while not states.isEmpty():
        states = states.where(position < F.length("word"))
        edges = settled(_edges(states), "spelling-edges")
        here = (back == F.col("turned")) & (F.col("node") == F.col("parent"))
        # Without an edit yet, a state may also skip a character. Of equal neighbours only the last is skipped.
        skips = (edits == 0) & late & (_char(word, position + 1) != "") & (_char(word, position) != _char(word, position + 1))
        moves = F.array_compact(F.array(F.struct(position.alias("position"), edits.alias("edits")),
                                        F.when(skips, F.struct((position + 1).alias("position"), F.lit(1).alias("edits")))))
        onward = states.select("back", "word", "node", F.explode(moves).alias("m")).select("back", "word", "node", "m.*")
        matched = onward.join(edges, here & (_char(word, position) == F.col("char")))
        # Each pair is found from one of its words, so another character must be a larger one.
        replaced = (states.where((edits == 0) & late).join(edges, here & (_char(word, position) < F.col("char")))
                    .withColumn("edits", F.lit(1)))
        # The rest of the edge must match, too.
        rest = F.substring("child", F.length("parent") + 2, F.length("child"))
        reached = (matched.unionByName(replaced.select(matched.columns))
                   .where((edits == 0) | (F.substring(word, position + 2, F.length(rest)) == rest))
                   .select("back", "word", (position + 1 + F.length(rest)).alias("position"), F.col("child").alias("node"), "edits", "ends", "leads"))
        # A word whose last character alone is left may skip it, if the node is a word.
        short = (edits == 0) & F.col("ends") & (position == F.length("word") - 1)
        ended = F.struct(F.length("word").alias("position"), F.lit(1).alias("edits"), F.lit(False).alias("leads"))
        reached = (reached.select("back", "word", "node", "ends", F.explode(F.array_compact(F.array(
            F.struct("position", "edits", "leads"), F.when(short, ended)))).alias("m")).select("back", "word", "m.*", "node", "ends"))
        states = settled(reached.where(F.when(position == F.length("word"), (edits == 1) & F.col("ends")).otherwise(F.col("leads")))
                         .select("back", "word", "position", "node", "edits"), "spelling-states")
        levels.append(states)
    found = reduce(DataFrame.union, [level.where((edits == 1) & (position == F.length("word"))) for level in levels])
    # A skipped character in a run of equal ones across the middle is found from both ends.
    return found.select(*[F.when(back, F.reverse(c)).otherwise(F.col(c)).alias(name) for c, name in (("word", "word"), ("node", "near"))]).distinct()


def spelling_forms(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each of the distinct ``words`` (``word, n``).

    ``n_near`` counts the words that one edit parts from the word. The most frequent of
    them, of equals the first in code-point order, is its ``form``, if it is at least
    ``TIMES`` as frequent as the word. ``root`` is where following forms ends: the word
    itself if it has none.
    """
    both = (near_words(words).select(F.explode(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))).alias("p"))
            .select("p.*"))
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    near = (both.join(counts, "near").groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    chosen = F.col("best.less") <= -TIMES * F.col("n")
    forms = settled(words.join(near, "word", "left").select(
        "word", F.when(chosen, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(chosen, -F.col("best.less")).alias("form_n")), "spelling-forms")
    # Forms grow more frequent at every step, so there is no circle. Each pass doubles the steps taken.
    steps = forms.where("form is not null").select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while not steps.where("moved").isEmpty():
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = settled(steps.join(onward, "root", "left")
                        .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
    return (forms.join(steps.select("word", "root"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
