"""Benchmark decontamination by latent semantic retrieval.

Overlapping passages of the corpus become TF-IDF vectors. A distributed randomised
singular value decomposition finds their main directions, and benchmark items and
all passages are compared in that latent space. Items with a high cosine are
candidates. A candidate is confirmed by the longest common subsequence of words;
looser matches, as paraphrases are, must also contain the item's answer.

A cosine depends on what stands around an item, so word-for-word copies are found by
their own way: each item's rarest run of three words leads to the places where the
whole item may stand.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shingles import word_hashes, word_lots
from tillroll.llm.staging import settled, small

#: Hashed words, and dimensions of the latent space.
FEATURES, RANK = 1 << 16, 256
#: Words of a passage, between the starts of two, and looked at together.
PASSAGE, STEP, PART = 32, 16, 8192
#: The latent space is fitted to all passages, in this many passes over them; words that are multiplied together.
PASSES, TOGETHER = 2, 1 << 15
#: Of these words, the most frequent ones make up most of a text. They are counted and multiplied as a dense matrix.
FREQUENT = 128
#: Rows that are added up at a time, few enough for a processor's cache.
CACHED = 256
#: Items of more words are searched for by their passages. Two passages side by side cover any shorter one.
WHOLE = PASSAGE + STEP
#: Least cosine of a candidate; least shares of an item's words, in order, with and without its answer.
COSINE, LOOSE, CLOSE = 0.3, 0.6, 0.8
#: Items of up to this many words are left out early where too few of them stand near a passage.
NEAR = 64
#: Places of a table that tells whether an item has a word.
SLOTS = 1 << 11
#: Pairs of passages and items whose words are compared together.
PAIRS = 1 << 14
#: Items, or passages of long ones, that are searched for in one pass over the corpus.
ITEMS_AT_ONCE = 32_768
#: Words of the run by which copies are found. Shorter items are too common to be searched for.
RUN = 3
_ALL = np.uint64(2**64 - 1)
_SENTENCE = re.compile(r"[^.?!\n]*\w[^.?!\n]*")


@dataclass(frozen=True)
class Space:
    """The latent space, spanned by the benchmark's words."""

    weight: np.ndarray       # of each feature, from corpus counts
    row: np.ndarray          # each feature's row of basis, or -1 if no item has it
    basis: np.ndarray        # with the features' weights; its last row, that of row -1, is zeros


@dataclass(frozen=True)
class Index:
    """Benchmark items, with what they are searched by."""

    space: Space
    latent: np.ndarray       # unit vectors of the items, or of long ones' passages
    owners: np.ndarray       # the item of each vector
    least: np.ndarray        # words that a passage must share with it
    lengths: np.ndarray      # number of words of each vector's item
    sought: np.ndarray       # these words' features, rarest first, filled up with FEATURES; none for items of over NEAR words
    held: np.ndarray         # SLOTS for each vector: whether its text has a word there
    ids: np.ndarray
    words: list[np.ndarray]
    distinct: list[frozenset[int]]
    answers: list[np.ndarray]
    runs: np.ndarray         # hashes of the items' rarest runs, sorted
    run_items: np.ndarray    # each run's item, and where in the item it starts
    run_starts: np.ndarray
    run_held: np.ndarray     # whether one of them has a feature, as words have


def _features(words: np.ndarray) -> np.ndarray:
    return (words & np.uint64(FEATURES - 1)).astype(np.int64)


def _slots(features: np.ndarray) -> np.ndarray:
    """Each feature's place among ``SLOTS``; few of a text's words share one."""
    return (features.astype(np.uint32) * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.int64) % SLOTS


def feature_lists(texts: DataFrame) -> DataFrame:
    """``features``: the hashed words of each row of ``text``, in order, two bytes a word."""
    def hashed(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = []
            for words, sizes in word_lots(part["text"], punctuation=False):
                data, ends = _features(words).astype(np.uint16).tobytes(), 2 * np.cumsum(sizes)
                found += [data[end - 2 * size:end] for size, end in zip(sizes.tolist(), ends.tolist())]
            yield pd.DataFrame({"features": found})

    return texts.select("text").mapInPandas(hashed, "features binary")


def feature_counts(lists: DataFrame) -> tuple[np.ndarray, int]:
    """How many rows of ``features`` have each hashed word, and the number of rows."""
    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, last = np.zeros(FEATURES + 1, np.int64), np.zeros(FEATURES, np.int64)
        for part in parts:
            for features in part["features"]:
                at = np.frombuffer(features, np.uint16).astype(np.int64)
                place = np.arange(len(at))
                last[at] = place
                total[at[last[at] == place]] += 1  # each word once, where it stands last
            total[FEATURES] += len(part)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"feature": seen, "n": total[seen]})

    rows = lists.mapInPandas(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(FEATURES + 1, np.int64)
    total[rows["feature"]] = rows["n"]
    return total[:FEATURES], int(total[FEATURES])


def _add_rows(total: np.ndarray, to: np.ndarray, rows: np.ndarray, at: np.ndarray) -> None:
    """Add ``rows[at]`` to ``total[to]``, where a row of the total may occur several times.

    Rows of the total that occur most often come first, so that each turn adds to the beginning of one small array.
    """
    order = np.argsort(to, kind="stable")
    to, at = to[order], at[order]
    first = np.flatnonzero(np.diff(to, prepend=-1))
    times = np.diff(first, append=len(to))
    order = np.argsort(-times, kind="stable")
    for some in np.split(order, range(CACHED, len(order), CACHED)):
        begin, fewer = first[some], -times[some]
        sums = rows.take(at[begin], axis=0)
        for turn in range(1, times[some].max(initial=0)):
            more = begin[:fewer.searchsorted(-turn)] + turn
            sums[:len(more)] += rows.take(at[more], axis=0)
        total[to[begin]] += sums


def _with_zeros(rows: np.ndarray) -> np.ndarray:
    return np.vstack([rows, np.zeros((1, rows.shape[1]), np.float32)])


def _halves(features: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features of half passages, each half's text, and the word at which it begins.

    ``features`` are those of several texts of ``sizes`` words. A half of fewer words is filled up with ``FEATURES``.
    """
    count, ends = -(-sizes // STEP), np.cumsum(sizes)
    text = np.repeat(np.arange(len(sizes)), count)
    start = (ends - sizes)[text] + (np.arange(len(text)) - (np.cumsum(count) - count)[text]) * STEP
    at = start[:, None] + np.arange(STEP)
    return np.where(at < ends[text][:, None], np.append(features, np.full(STEP, FEATURES)).take(at), FEATURES), text, start


def _batches(lists: Iterator[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The features of half passages, about ``TOGETHER`` at a time, and each half's text.

    Texts of more than ``PART`` words count as several.
    """
    def together() -> tuple[np.ndarray, np.ndarray]:
        return _halves(np.frombuffer(b"".join(held), np.uint16), np.array([len(part) // 2 for part in held]))[:2]

    held, size = [], 0
    for features in lists:
        for begin in range(0, len(features), 2 * PART):
            held.append(features[begin:begin + 2 * PART])
            size += len(held[-1]) // 2
            if size >= TOGETHER:
                yield together()
                held, size = [], 0
    if held:
        yield together()


@dataclass(frozen=True)
class Projected:
    """Half passages in the latent space, with the words that they were added up from."""

    sums: np.ndarray         # of the basis' rows, for each half
    often: np.ndarray        # the basis' rows of the most frequent words
    counts: np.ndarray       # of these words in each half
    half: np.ndarray         # the half of each other word, and its row of the basis
    row: np.ndarray


def _projected(halves: np.ndarray, space: Space) -> Projected:
    """The sum of the basis' rows over each half passage. Frequent words are multiplied as a dense matrix."""
    row = np.append(space.row, -1)[halves]
    often = np.argsort(-np.bincount(row[row >= 0], minlength=len(space.basis) - 1), kind="stable")[:FREQUENT]
    column = np.full(len(space.basis), len(often))  # the last column is for all other words
    column[often] = np.arange(len(often))
    column = column[row]
    rare = np.flatnonzero((column == len(often)) & (row >= 0))
    half, row = rare // STEP, row.ravel()[rare]
    width = len(often) + 1
    column += np.arange(0, len(halves) * width, width)[:, None]
    counts = np.bincount(column.ravel(), minlength=len(halves) * width).reshape(-1, width)[:, :-1].astype(np.float32)
    sums = counts @ space.basis[often]
    _add_rows(sums, half, space.basis, row)
    return Projected(sums, often, counts, half, row)


def _add_products(total: np.ndarray, halves: np.ndarray, text: np.ndarray, space: Space) -> None:
    """Add to each row of the total, which is one of the basis, what the passages of these halves give it."""
    found = _projected(halves, space)
    sums = found.sums
    squares = (np.append(space.weight, np.float32(0))[halves] ** 2).sum(axis=1)
    # A passage is two halves side by side, or a text's only half. A half belongs to the passage that it begins and to the one that it ends.
    follows = text[1:] == text[:-1]
    alone = ~np.append(follows, False) & ~np.append(False, follows)
    latent = sums[:-1] + sums[1:]
    latent *= (follows / (squares[:-1] + squares[1:])).astype(np.float32)[:, None]
    sums *= (alone / squares).astype(np.float32)[:, None]
    sums[:-1] += latent
    sums[1:] += latent
    total[found.often] += found.counts.T @ sums
    _add_rows(total, found.row, sums, found.half)


def _multiplied(lists: DataFrame, space: Space) -> np.ndarray:
    """The passages' TF-IDF matrix, transposed, times itself, times the basis: one pass over ``lists``.

    Each task adds up its passages and sends one row a word; the rows are added by word.
    """
    shared, size, width = lists.sparkSession.sparkContext.broadcast(space), len(space.basis) - 1, space.basis.shape[1]

    def multiply(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        space = shared.value
        total = np.zeros((size, width), np.float32)
        for batch in _batches(features for part in parts for features in part["features"]):
            _add_products(total, *batch, space)
        seen = np.flatnonzero(total.any(axis=1))
        yield pd.DataFrame({"word": seen, "sums": [total[i].tobytes() for i in seen]})

    def add(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for part in parts:
            for word, sums in zip(part["word"], part["sums"]):
                total[word] = total.get(word, 0) + np.frombuffer(sums, np.float32)
        yield pd.DataFrame({"word": list(total), "sums": [sums.tobytes() for sums in total.values()]}).astype({"word": "int64"})

    schema = "word long, sums binary"
    rows = lists.mapInPandas(multiply, schema).repartition("word").mapInPandas(add, schema).toPandas()
    product = np.zeros((size, width))
    for word, sums in zip(rows["word"], rows["sums"]):
        product[word] = np.frombuffer(sums, np.float32)
    shared.unpersist()
    return product * space.weight[np.flatnonzero(space.row >= 0)][:, None]


def latent_space(docs: DataFrame, benchmark: DataFrame) -> Space:
    """The main directions of the corpus' passages among the benchmark's words.

    A randomised singular value decomposition: random directions are multiplied by the
    matrix of all passages ``PASSES`` times. What reaches Spark's driver is one row for each of at most ``FEATURES``
    hashed words, whatever the corpus' size. Directions are divided by the root of their singular value,
    so that languages and common topics do not outweigh the rest.
    """
    lists = settled(feature_lists(docs), "features")
    counts, rows = feature_counts(lists)
    weight = (np.log((1 + rows) / (1 + counts)) + 1).astype(np.float32)
    features = np.flatnonzero(feature_counts(feature_lists(benchmark))[0])
    row = np.full(FEATURES, -1, np.int32)
    row[features] = np.arange(len(features))
    own = weight[features][:, None]
    if not len(features):
        return Space(weight, row, np.zeros((1, 0), np.float32))
    product = np.random.default_rng(0).standard_normal((len(features), min(RANK, len(features))))
    for _ in range(PASSES):
        directions = np.linalg.qr(product)[0]
        product = _multiplied(lists, Space(weight, row, _with_zeros((directions * own).astype(np.float32))))
    squares, turned = np.linalg.eigh(directions.T @ product)
    kept = squares > max(squares[-1], 0) * 1e-6
    return Space(weight, row, _with_zeros((directions @ turned[:, kept] / squares[kept] ** 0.25 * own).astype(np.float32)))


def item_passages(words: np.ndarray) -> list[np.ndarray]:
    """An item's words, or its overlapping passages if it is long."""
    if len(words) <= WHOLE:
        return [words]
    last = len(words) - PASSAGE
    return [words[start:start + PASSAGE] for start in [*range(0, last, STEP), last]]


def run_hashes(words: np.ndarray) -> np.ndarray:
    """One hash for each run of ``RUN`` words; none for fewer words. Words' own hashes are scattered, so few runs share one."""
    count = max(0, len(words) - RUN + 1)
    sums = np.zeros(count, np.uint64)
    for i in range(RUN):
        sums = sums * np.uint64(0x9E3779B97F4A7C15) + words[i:i + count]
    return sums


def _rarest_runs(items: list[np.ndarray], weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of the items' rarest runs, sorted, with each one's item and start."""
    found = []
    for item, words in enumerate(items):
        if len(words) >= RUN:
            start = int(np.convolve(weight[_features(words)], np.ones(RUN), "valid").argmax())
            found.append((int(run_hashes(words[start:start + RUN])[0]), item, start))
    found.sort()
    return (np.array([f[0] for f in found], np.uint64), *(np.array([f[i] for f in found], np.int64) for i in (1, 2)))


def copies(words: np.ndarray, ends: np.ndarray, index: Index) -> Iterator[tuple[int, int]]:
    """``text, item`` of the items that stand word for word in one of the texts, whose words end at ``ends``."""
    runs = run_hashes(words)
    likely = np.flatnonzero(index.run_held[_features(runs)])
    first = np.searchsorted(index.runs, runs[likely])
    for place, at in zip(likely.tolist(), first.tolist()):
        text = int(np.searchsorted(ends, place, "right"))
        while at < len(index.runs) and index.runs[at] == runs[place]:
            item, begin = int(index.run_items[at]), int(place - index.run_starts[at])
            wanted = index.words[item]
            if begin >= (ends[text - 1] if text else 0) and np.array_equal(words[begin:min(begin + len(wanted), ends[text])], wanted):
                yield text, item
            at += 1


def build_index(items: DataFrame, space: Space) -> Index:
    """An index of ``items`` (``item_id, text``, perhaps ``answer``); items of fewer than ``RUN`` words are left out.

    An item's answer is its last sentence unless there is a column ``answer``.
    """
    columns = ["item_id", "text", *(["answer"] if "answer" in items.columns else [])]
    rows = items.select(*columns).where("item_id is not null").toPandas()
    words = [word_hashes(text, punctuation=False) for text in rows["text"]]
    rows, words = rows[np.array([len(w) >= RUN for w in words], bool)], [w for w in words if len(w) >= RUN]
    answers = [a if isinstance(a, str) else (_SENTENCE.findall(t) or [""])[-1]
               for a, t in zip(rows["answer"] if "answer" in rows else [None] * len(rows), rows["text"])]
    passages = [(_features(passage), item) for item, w in enumerate(words) for passage in item_passages(w)]
    latent = np.zeros((len(passages), space.basis.shape[1]), np.float32)
    least = np.zeros(len(passages))
    sought = np.full((len(passages), NEAR), FEATURES)
    held = np.zeros((len(passages), SLOTS), bool)
    for i, (at, item) in enumerate(passages):
        latent[i] = space.basis[space.row[at]].sum(axis=0)
        least[i] = LOOSE / 2 * len(np.unique(at))
        held[i, _slots(at)] = True
        if len(words[item]) <= NEAR:
            distinct = _features(np.unique(words[item]))
            sought[i, :len(distinct)] = distinct[np.argsort(-space.weight[distinct], kind="stable")]
    owners = np.array([item for _, item in passages], np.int64)
    lengths = np.array([len(words[item]) for item in owners], np.int64)
    runs, run_items, run_starts = _rarest_runs(words, space.weight)
    run_held = np.zeros(FEATURES, bool)
    run_held[_features(runs)] = True
    return Index(space, _unit(latent), owners, least, lengths, sought, held, rows["item_id"].to_numpy(),
                 words, [frozenset(w.tolist()) for w in words], [word_hashes(a, punctuation=False) for a in answers],
                 runs, run_items, run_starts, run_held)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _sharing(vector: np.ndarray, passages: np.ndarray, place: np.ndarray, index: Index) -> np.ndarray:
    """Whether the vectors' items share enough words with ``passages[place]``, whose words are given as ``_slots``."""
    at = passages.take(place, axis=0)
    at += (vector * SLOTS)[:, None]
    return np.bitwise_count(np.packbits(index.held.take(at), axis=1)).sum(axis=1) >= index.least[vector]


class _Nearby:
    """Tells whether enough words of an item may stand near a passage.

    The words from ``first`` to ``last`` are looked at. Each text's share of them is cut into 64 blocks,
    and each of its words gets a bit for every block that it stands in.
    """

    def __init__(self, words: np.ndarray, ends: np.ndarray, sizes: np.ndarray, first: int, last: int) -> None:
        self.begins = np.maximum(ends - sizes, first)
        seen = np.maximum(np.minimum(ends, last) - self.begins, 0)
        self.block = np.maximum(STEP // 2, -(-seen // 64))
        text = np.repeat(np.arange(len(ends)), seen)
        block = (np.arange(first, last) - self.begins[text]) // self.block[text]
        self.marks = np.zeros(1 << max(10, 4 + int(last - first).bit_length()), np.uint64)
        np.bitwise_or.at(self.marks, self._places(text, _features(words[first:last])), np.uint64(1) << block.astype(np.uint64))

    def _places(self, text: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Where ``marks`` has a text's word; rarely, another word of the texts has the same place."""
        return (text * 0x9E3779B1 ^ features * 0x85EBCA6B) & (len(self.marks) - 1)

    def enough(self, text: np.ndarray, start: np.ndarray, vector: np.ndarray, index: Index) -> np.ndarray:
        """Which of the texts' passages, beginning at ``start``, may have enough words of the vectors' items near them."""
        length, size, start = index.lengths[vector], self.block[text], start - self.begins[text]
        begin = np.maximum(start - length, 0) // size
        end = np.minimum((start + PASSAGE + length - 1) // size, 63)
        window = _ALL << begin.astype(np.uint64) & _ALL >> (63 - end).astype(np.uint64)
        left, missing, most = np.arange(len(vector)), np.zeros(len(vector), np.int64), length - LOOSE * length
        for i in range(0, NEAR, STEP):  # mostly, the rarest words decide
            sought = index.sought[vector[left], i:i + STEP]
            marks = self.marks[self._places(text[left, None], sought)] & window[left, None]
            missing[left] += np.count_nonzero((marks == 0) & (sought < FEATURES), axis=1)
            left = left[missing[left] <= most[left]]
        return left


def candidates(words: np.ndarray, index: Index, sizes: np.ndarray | None = None) -> Iterator[tuple[int, int]]:
    """``item, word position`` of each passage whose cosine with the item reaches ``COSINE``.

    Of these, passages with too few of the item's words are left out. ``words`` may be those of several texts of ``sizes`` words.
    """
    sizes = np.array([len(words)]) if sizes is None else sizes
    ends = np.cumsum(sizes)
    halves, text, start = _halves(_features(words), sizes)
    follows = np.append(text[1:] == text[:-1], False)
    # A passage is two halves side by side, or a text's only half.
    passages = np.flatnonzero(follows | (sizes[text] <= STEP))
    for i in range(0, len(passages), PART // STEP):
        part = passages[i:i + PART // STEP]
        here = halves[part[0]:part[-1] + 2]
        left, right = part - part[0], np.where(follows[part], part - part[0] + 1, len(here))
        sums = _with_zeros(_projected(here, index.space).sums)
        latent = sums.take(left, axis=0)
        latent += sums.take(right, axis=0)
        length = np.sqrt(np.einsum("ij,ij->i", latent, latent))
        vector, place = np.divmod(np.flatnonzero(index.latent @ latent.T >= np.maximum(COSINE * length, 1e-12)), len(part))
        slots = _slots(np.vstack([here, np.full(STEP, FEATURES)]))
        slots = np.hstack([slots[left], slots[right]])
        nearby = None
        for j in range(0, len(place), PAIRS):
            pairs = np.flatnonzero(_sharing(vector[j:j + PAIRS], slots, place[j:j + PAIRS], index)) + j
            if not len(pairs):
                continue
            nearby = nearby or _Nearby(words, ends, sizes, max(0, start[part[0]] - NEAR), min(len(words), start[part[-1]] + PASSAGE + NEAR))
            at = part[place[pairs]]
            kept = nearby.enough(text[at], start[at], vector[pairs], index)
            yield from zip(index.owners[vector[pairs[kept]]].tolist(), start[at[kept]].tolist())


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, by bit-parallel rows."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    rest = full
    for word in b.tolist():
        met = rest & places.get(word, 0)
        rest = ((rest + met) | (rest - met)) & full
    return len(a) - rest.bit_count()


def matches(words: np.ndarray, sizes: np.ndarray, index: Index) -> dict[tuple[int, int], float]:
    """For each text and each benchmark item found in it, the share of the item's words that occur there in order.

    ``words`` are those of several texts of ``sizes`` words.
    """
    if not len(words) or not len(index.ids):
        return {}
    ends = np.cumsum(sizes)
    found = dict.fromkeys(copies(words, ends, index), 1.0)
    seen: set[tuple[int, int, int]] = set()
    for item, start in candidates(words, index, sizes):
        text = int(np.searchsorted(ends, start, "right"))
        wanted = index.words[item]
        begin, end = max(int(ends[text] - sizes[text]), start - len(wanted)), min(int(ends[text]), start + PASSAGE + len(wanted))
        if (item, begin, end) in seen or found.get((text, item)) == 1:
            continue  # several passages of a long item lead to the same place
        seen.add((item, begin, end))
        near = words[begin:end]
        missing = index.distinct[item].difference(near.tolist())
        if len(wanted) - len(missing) < LOOSE * len(wanted):
            continue  # too few of its words are there in any order
        share = common_words(wanted, near) / len(wanted)
        answer = index.answers[item]
        if share >= CLOSE or share >= LOOSE and np.isin(answer, near).mean() >= CLOSE:
            found[text, item] = max(share, found.get((text, item), 0.0))
    return found


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, share`` of every benchmark item found in a document.

    ``docs`` needs ``doc_id, text`` and ``benchmark`` needs ``item_id, text``. Null and
    empty texts match nothing, nor do items of fewer than ``RUN`` words; rows with equal ids are reported each.
    """
    spark = docs.sparkSession
    space = latent_space(docs, benchmark)
    passages = F.pandas_udf(lambda texts: texts.map(lambda text: len(item_passages(word_hashes(text, punctuation=False)))), "long")
    blocks = max(1, math.ceil((benchmark.select(passages("text").alias("n")).agg(F.sum("n")).first()[0] or 0) / ITEMS_AT_ONCE))
    results = []
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast(build_index(part, space))

        def search(parts: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            index = shared.value
            for part in parts:
                rows, first = [], 0
                for words, sizes in word_lots(part["text"], punctuation=False):
                    rows += [(part["doc_id"].iat[first + text], index.ids[item], share)
                             for (text, item), share in matches(words, sizes, index).items()]
                    first += len(sizes)
                found = pd.DataFrame(rows, columns=["doc_id", "item_id", "share"])
                yield found.astype({"doc_id": "Int64", "item_id": "int64", "share": "float64"})

        results.append(docs.select("doc_id", "text").mapInPandas(search, "doc_id long, item_id long, share double"))
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item, all columns kept."""
    gone = small(settled(contaminated(docs, benchmark).select(F.col("doc_id").alias("__id")).distinct(), "contaminated"))
    return docs.join(gone, docs["doc_id"].eqNullSafe(F.col("__id")), "left_anti")
