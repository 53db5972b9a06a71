"""Language identification by averaged subword embeddings and a linear softmax.

A text is the average embedding of its hashed character n-grams. The model is
trained by stochastic gradient descent in numpy on a bounded sample of labelled
documents, and its probabilities are calibrated on a part kept aside. That part also
sets two limits for accepting a text: its probability, which is low between two known
languages, and the share of its n-grams known from training, which is low in noise and
in languages never learned.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shingles import pieces

#: The language given to texts that are null or have no letter.
UNDETERMINED = "und"
#: Labelled documents learned from, for each language.
SAMPLE_PER_LANGUAGE = 500
BUCKETS, WIDTH, PASSES, RATE = 1 << 18, 16, 8, 2.0
NGRAMS = (1, 2, 3, 4)
#: Of rightly named documents set aside, the share below which a limit starts, and the part of that value it is set to.
QUANTILE, MARGIN = 0.01, 0.8

_letters: np.ndarray | None = None


def _is_letter(codes: np.ndarray) -> np.ndarray:
    global _letters
    if _letters is None:
        _letters = np.array([unicodedata.category(chr(i))[0] == "L" for i in range(0x110000)])
    return _letters[codes]


def subwords(text: str | None) -> np.ndarray:
    """Buckets of all n-grams within the words of the text, word ends included; empty without letters."""
    found = []
    for piece in pieces((text or "").lower(), " "):
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = np.concatenate([[False], _is_letter(codes), [False]])
        codes = np.where(letter, np.concatenate([[0], codes, [0]]), 0).astype(np.uint32)
        for n in NGRAMS:
            count = len(codes) - n + 1
            if count < 1:
                continue
            inside = np.ones(count, bool)
            for i in range(1, n - 1):
                inside &= letter[i:i + count]
            inside &= letter[:count] if n < 3 else True
            value = np.full(count, n, np.uint32)
            for i in range(n):
                value = (value ^ codes[i:i + count]) * np.uint32(0x9E3779B1)
                value ^= value >> np.uint32(15)
            found.append(value[inside] % np.uint32(BUCKETS))
    return np.concatenate(found) if found else np.empty(0, np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has each bucket's share in each language's score, ``known`` the buckets met in training.

    ``least`` and ``least_known`` are the lowest accepted probability and share of known n-grams.
    """

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    known: np.ndarray
    sharpness: float = 1.0
    least: float = 0.5
    least_known: float = 0.0

    def probabilities(self, buckets: np.ndarray) -> np.ndarray:
        return _softmax((self.weights[buckets].mean(axis=0) + self.bias) * self.sharpness)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit(features: list[tuple[np.ndarray, np.ndarray, int]], languages: list[str], seed: int = 1) -> LanguageModel:
    """Train on ``(buckets, shares, language index)`` and calibrate on every fifth row."""
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32), np.zeros(BUCKETS, bool))
    random = np.random.default_rng(seed)
    table = random.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    weights = np.zeros((WIDTH, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    features = [features[i] for i in random.permutation(len(features))]
    learned = [x for i, x in enumerate(features) if i % 5] or features
    for step in range(PASSES):
        rate = np.float32(RATE * (1 - step / PASSES))
        for i in random.permutation(len(learned)):
            buckets, shares, label = learned[i]
            average = shares @ table[buckets]
            error = _softmax(average @ weights + bias)
            error[label] -= 1
            back = weights @ error
            weights -= rate * np.outer(average, error)
            bias -= rate * np.float32(0.1) * error
            table[buckets] -= rate * 10 * shares[:, None] * back
    known = np.zeros(BUCKETS, bool)
    for buckets, _, _ in learned:
        known[buckets] = True
    model = LanguageModel(languages, table @ weights, bias, known)
    return _calibrated(model, features[::5])


def _calibrated(model: LanguageModel, aside: list[tuple[np.ndarray, np.ndarray, int]]) -> LanguageModel:
    """Choose the sharpness with the best likelihood, and the limits from what rightly named documents reach.

    The limit for probabilities never passes one half: above it, no other language is likelier than the one given.
    """
    scores = np.array([shares @ model.weights[buckets] + model.bias for buckets, shares, _ in aside])
    labels = np.array([label for _, _, label in aside])
    rows = np.arange(len(labels))
    sharpness = min((2.0 ** k for k in range(-3, 4)),
                    key=lambda s: -np.log(_softmax(scores * s)[rows, labels] + 1e-9).sum())
    chance = _softmax(scores * sharpness)
    right = chance.argmax(axis=1) == labels
    if not right.any():
        return replace(model, sharpness=float(sharpness))
    known = np.array([shares @ model.known[buckets] for buckets, shares, _ in aside])
    least, least_known = (MARGIN * np.quantile(x[right], QUANTILE) for x in (chance.max(axis=1), known))
    return replace(model, sharpness=float(sharpness), least=float(min(least, 0.5)), least_known=float(least_known))


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """A model of the languages in ``labelled`` (``doc_id, text, lang``).

    About ``per_language`` documents of each language are learned from, chosen by a hash of
    ``doc_id``; rows with a null ``doc_id`` or ``lang`` are not used. What is collected is at
    most ``BUCKETS`` numbers for each of them, however long the text. Without any row the
    model knows no language and finds every text undetermined.
    """
    labelled = labelled.where("doc_id is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return fit([], [])
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / counts[lang]))])

    def histogram(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            buckets, times = np.unique(subwords(text), return_counts=True)
            rows.append((buckets.astype(np.int32), (times / max(1, times.sum())).astype(np.float32)))
        return pd.DataFrame(rows, columns=["buckets", "shares"])

    chosen = labelled.where((F.xxhash64("doc_id") / 2.0 ** 64 + 0.5) < F.element_at(share, F.col("lang")))
    rows = (chosen.select("doc_id", "lang", F.pandas_udf(histogram, "buckets array<int>, shares array<float>")("text")
                          .alias("h")).select("doc_id", "lang", "h.*").toPandas())
    rows = rows[rows["buckets"].map(len) > 0].sort_values(["doc_id", "lang"], kind="stable")
    return fit([(np.asarray(b), np.asarray(s, np.float32), languages.index(lang))
                for b, s, lang in zip(rows["buckets"], rows["shares"], rows["lang"])], languages)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (its calibrated probability) and ``rejected``.

    Columns of these names are replaced. Texts that are null or have no letter
    are ``und`` with score 0, and rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pd.Series) -> pd.DataFrame:
        model, rows = shared.value, []
        for text in texts:
            buckets = subwords(text)
            if not len(buckets) or not model.languages:
                rows.append((UNDETERMINED, 0.0, True))
                continue
            chance = model.probabilities(buckets)
            best = int(chance.argmax())
            rows.append((model.languages[best], float(chance[best]), bool(chance[best] < model.least or model.known[buckets].mean() < model.least_known)))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "rejected"])

    found = F.pandas_udf(predict, "lang_pred string, score double, rejected boolean")("text")
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "rejected")]
    return docs.select(*[docs[c] for c in kept], found.alias("__found")).select(*kept, "__found.*")
