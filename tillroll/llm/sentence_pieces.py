"""SentencePiece encoding and decoding for merge-type vocabularies.

A word's characters are symbols at first. An agenda holds the adjacent pairs of
symbols that join to a piece of the vocabulary, the highest score first. Pairs
are merged in that order, each merge adding the pairs it makes possible, until
the agenda is empty. Symbols left over without a piece become their bytes' pieces.
"""

from __future__ import annotations

import functools
import os
import re
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MODEL_FILE = "piece_bpe_32k.model"
#: How the library writes a space.
SPACE = "▁"
#: Words remembered with their ids before the older ones not met again are forgotten, and the longest one of them.
WORDS, WORD_LENGTH = 300_000, 64

#: More than the characters of any text.
PLACES = 1 << 40

_WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


def merged(word: str, order: dict[str, int]) -> list[str]:
    """The word's symbols once no two neighbours join to a piece.

    ``order`` has each piece's place by falling score, times ``PLACES``. Adding a pair's
    position makes the agenda's entries: of equal scores, the leftmost pair merges first.
    """
    size, symbols = len(word), list(word)
    before, after = list(range(-1, size - 1)), list(range(1, size + 1))
    agenda = [order[pair] + i for i in range(size - 1) if (pair := word[i:i + 2]) in order]
    heapify(agenda)
    while agenda:
        entry = heappop(agenda)
        left = entry % PLACES
        right = after[left]
        if right == size or not symbols[left] or order.get(pair := symbols[left] + symbols[right]) != entry - left:
            continue  # one of the two has been merged since
        symbols[left], symbols[right] = pair, ""
        after[left] = end = after[right]
        if end < size:
            before[end] = left
            if (joined := pair + symbols[end]) in order:
                heappush(agenda, order[joined] + left)
        if (start := before[left]) >= 0 and (joined := symbols[start] + pair) in order:
            heappush(agenda, order[joined] + start)
    return [symbol for symbol in symbols if symbol]


class Vocabulary(dict):
    """Packed ids by word, worked out when a word is first met.

    ``unchecked`` has the words met since ``check`` last compared them with the library,
    ``older`` those remembered from before; they move back when met again.
    """

    def __init__(self, model: bytes) -> None:
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        pieces = {library.id_to_piece(i): i for i in ids
                  if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))}
        places = {score: place for place, score in enumerate(sorted({library.get_score(i) for i in pieces.values()}, reverse=True))}
        self.order = {piece: places[library.get_score(i)] * PLACES for piece, i in pieces.items()}
        self.packed = {piece: np.uint32(i).astype("<u4").tobytes() for piece, i in pieces.items()}
        self.bytes = [np.uint32(library.piece_to_id(f"<0x{i:02X}>")).astype("<u4").tobytes() for i in range(256)]
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("the vocabulary has pieces that reach over a space")
        self.ends = [np.uint32(i).astype("<u4").tobytes() for i in (library.bos_id(), library.eos_id())]
        self.unchecked: list[str] = []
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if word in self.older:
            self[word] = ids = self.older.pop(word)
            return ids
        ids = b"".join(self.packed[s] if s in self.packed else b"".join(self.bytes[b] for b in s.encode())
                       for s in merged(word, self.order))
        self.unchecked.append(word)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """All ids of a text, begin and end included. Pieces never reach over a space, so each word stands alone."""
        start, end = self.ends
        words = _WORD.findall(self.library.normalize(text)) if text else ()
        return start + b"".join(map(self.__getitem__, words)) + end

    def check(self) -> None:
        """Compare the words met since the last check with the library, and forget long ones and old ones."""
        for start in range(0, len(self.unchecked), 10_000):
            words = self.unchecked[start:start + 10_000]
            # The library puts a space before a text, so it gets the word without its first one.
            for word, ids in zip(words, self.library.encode([word[1:] for word in words])):
                if word[0] == SPACE and word != SPACE and np.asarray(ids, "<u4").tobytes() != self[word]:
                    raise ValueError(f"the library encodes {word[:80]!r} otherwise; is this a merge-type vocabulary?")
        for word in self.unchecked:
            if len(word) > WORD_LENGTH:
                del self[word]
        self.unchecked.clear()
        if len(self) > WORDS:
            self.older = dict(self)
            self.clear()


@functools.lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    """The vocabulary of a model file's content."""
    return Vocabulary(model)


def read_model(folder: str | None = None) -> bytes:
    """The model file of a tokenizer folder (by default the one TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode(spark: SparkSession, text: Column, model: bytes) -> Column:
    """A text's ids with begin and end ids, packed as little-endian unsigned 32-bit integers.

    Null and empty texts have just these two. In every Arrow batch, each word met for the
    first time is also encoded by the library; a difference is an error.
    """
    shared = spark.sparkContext.broadcast(model)

    def packed(texts: pd.Series) -> pd.Series:
        words = vocabulary(shared.value)
        ids = texts.map(lambda t: words.encode(t or ""))
        words.check()
        return ids

    return F.pandas_udf(packed, "binary")(text)


def decode(spark: SparkSession, tokens: Column, model: bytes) -> Column:
    """The text that packed ids stand for, as the library decodes them; null gives null."""
    shared = spark.sparkContext.broadcast(model)

    def texts(packed: pd.Series) -> pd.Series:
        library = vocabulary(shared.value).library
        return packed.map(lambda p: None if p is None else library.decode(np.frombuffer(p, "<u4").astype(np.int32)))

    return F.pandas_udf(texts, "string")(tokens)
