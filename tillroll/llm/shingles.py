"""Hashes of words and of word shingles, computed over a text's UTF-8 bytes.

A word is a run of bytes other than space and U+0009..U+000D; A-Z count as a-z.
Every function works on whole texts and holds a few arrays of the text's length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np

_U64 = np.uint64
_BASE = int.from_bytes(hashlib.sha256(b"base").digest()[:8], "little") | 3  # odd, so it has an inverse
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BREAK = _SPACE.copy()
_BREAK[[b for b in range(128) if not chr(b).isalnum()]] = True
_BYTE = np.frombuffer(b"".join(hashlib.sha256(bytes([b + 32 if 65 <= b <= 90 else b])).digest()[:8]
                               for b in range(256)), _U64)
#: Texts are hashed in pieces of about this many bytes, cut between words.
PIECE = 1 << 20
#: Short texts are hashed together, about this many bytes at a time.
LOT = 1 << 15

_powers = (np.ones(1, _U64), np.ones(1, _U64))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's first n powers and their inverses modulo 2^64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 1 << 16)
        factors = np.ones((2, size), _U64)
        factors[:, 1:] = np.array([[_BASE], [pow(_BASE, -1, 1 << 64)]], _U64)
        _powers = tuple(np.cumprod(factors, axis=1, dtype=_U64))
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every bit depends on all bits."""
    x = (x ^ (x >> _U64(32))) * _U64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _U64(32))) * _U64(0xD6E8FEB86659FD93)
    return x ^ (x >> _U64(32))


def pieces(data: str | bytes, space: str | bytes) -> Iterator[str | bytes]:
    """Parts of about ``PIECE`` characters, cut at spaces; a longer word stays whole."""
    start = 0
    while len(data) - start > PIECE:
        cut = data.rfind(space, start + 1, start + PIECE)
        if cut < 0:
            cut = data.find(space, start + PIECE)
        if cut < 0:
            break
        yield data[start:cut]
        start = cut
    yield data[start:]


def _hashed(data: bytes, punctuation: bool) -> tuple[np.ndarray, np.ndarray]:
    """One hash for each word of the UTF-8 ``data``, and the byte at which each word begins."""
    space = (_SPACE if punctuation else _BREAK).tobytes()
    found, begins, offset = [], [], 0
    for piece in pieces(data, b" "):
        codes = np.frombuffer(piece, np.uint8)
        gaps = np.frombuffer(b"\1" + piece.translate(space) + b"\1", np.uint8)
        edges = np.flatnonzero(gaps[1:] != gaps[:-1])
        starts, ends = edges[::2], edges[1::2]
        power, inverse = _powers_to(len(codes) + 1)
        sums = np.zeros(len(codes) + 1, _U64)
        np.cumsum(_BYTE.take(codes) * power[:len(codes)], dtype=_U64, out=sums[1:])
        found.append(mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(_U64)))
        begins.append(starts + offset)
        offset += len(codes)
    return np.concatenate(found), np.concatenate(begins)


def word_hashes(text: str | None, punctuation: bool = True) -> np.ndarray:
    """One 64-bit hash for each word of the text, in order.

    Without ``punctuation``, ASCII signs part words as spaces do.
    """
    return _hashed((text or "").encode("utf-8", "surrogatepass"), punctuation)[0]


def word_lots(texts: Iterable[str | None], punctuation: bool = True) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ``word_hashes`` of consecutive texts in one array, and each text's number of words.

    Many short texts are hashed at once, which takes less than half the time.
    """
    def together() -> tuple[np.ndarray, np.ndarray]:
        words, begins = _hashed(b" ".join(held), punctuation)
        ends = np.cumsum([len(data) + 1 for data in held])
        return words, np.diff(np.searchsorted(begins, ends), prepend=0)

    held, size = [], 0
    for text in texts:
        held.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(held[-1]) + 1
        if size >= LOT:
            yield together()
            held, size = [], 0
    if held:
        yield together()


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles of ``size`` words.

    A text of fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(size, len(words))
    sums = np.full(len(words) - width + 1, width, _U64)
    for i in range(width):
        sums = mix(sums + words[i:len(words) - width + 1 + i])
    return np.unique(sums)
