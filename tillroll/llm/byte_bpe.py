"""Byte-level BPE encoding and decoding with a rank file read by tiktoken."""

from __future__ import annotations

import base64
import functools
import os
import re

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: The split pattern that goes with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Longer texts are encoded in parts of about this many characters.
PART = 1 << 18

# Runs of white space this long would exhaust the pattern matcher's stack.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{5000,}")
# No match of the split pattern reaches from a visible character over a space.
_SAFE = re.compile(r"(?<=\S)(?= )")


@functools.lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content, without special tokens."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})


def token_ids(text: str, bpe: tiktoken.Encoding) -> list[int]:
    """The ids that ``encode_ordinary`` gives, for texts of any length.

    Long texts are cut only where the split pattern always ends a match. Of a
    long run of white space before a visible character, the pattern takes all
    but the last character as one match, which is encoded on its own.
    """
    if len(text) < 5000:
        return bpe.encode_ordinary(text)
    ids: list[int] = []
    start = 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += _in_parts(text[start:run.start()], bpe)
        ids += bpe._encode_single_piece(text[run.start():end])
        start = end
    return ids + _in_parts(text[start:], bpe)


def _in_parts(text: str, bpe: tiktoken.Encoding) -> list[int]:
    ids: list[int] = []
    start = 0
    while len(text) - start > PART and (cut := _SAFE.search(text, start + PART)):
        ids += bpe.encode_ordinary(text[start:cut.start()])
        start = cut.start()
    return ids + bpe.encode_ordinary(text[start:])


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file of a tokenizer folder (by default the one TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def encode(spark: SparkSession, text: Column, ranks: bytes) -> Column:
    """A text's token ids, packed as little-endian unsigned 32-bit integers.

    Null and empty texts give no ids (an empty value).
    """
    shared = spark.sparkContext.broadcast(ranks)

    def packed(texts: pd.Series) -> pd.Series:
        bpe = encoding(shared.value)
        return texts.map(lambda t: np.array(token_ids(t or "", bpe), "<u4").tobytes())

    return F.pandas_udf(packed, "binary")(text)


def decode(spark: SparkSession, tokens: Column, ranks: bytes) -> Column:
    """The raw bytes that packed token ids stand for; null gives null.

    Bytes are not turned into text: a cut token sequence may end inside a character.
    """
    shared = spark.sparkContext.broadcast(ranks)

    def raw(packed: pd.Series) -> pd.Series:
        bpe = encoding(shared.value)
        return packed.map(lambda p: None if p is None else bpe.decode_bytes(np.frombuffer(p, "<u4").tolist()))

    return F.pandas_udf(raw, "binary")(tokens)
