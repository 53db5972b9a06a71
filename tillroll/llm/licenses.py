"""Licences of the files of a source tree.

Licence notices and whole licence files are compared with templates by the
cosine of sparse TF-IDF vectors. A file without a notice of its own takes the
licence of the nearest directory above it that has a licence file.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Notices, headers and opening words by which licences are known, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in"
                   " compliance with the License.",
                   "Apache License Version 2.0, January 2004. Terms and conditions for use, reproduction, and distribution."],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted"
                     " provided that the following conditions are met."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.",
                     "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
                     " products derived from this software without specific prior written permission."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                "GNU General Public License Version 2, June 1991."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "GNU General Public License Version 3, 29 June 2007."],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3.",
                 "GNU Lesser General Public License Version 3, 29 June 2007."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
            " documentation files, to deal in the Software without restriction."],
    "MPL-2.0": ["Mozilla Public License Version 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "proprietary": ["All rights reserved.", "Copyright. All rights reserved.", "Proprietary and confidential."],
}
#: Least cosine at which a notice counts as a template's licence.
LEAST = 0.6
#: Names of files that hold the licence of their directory.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([._-].*)?$"
#: Licences whose wording others contain too; they count only where none of those is found.
WEAKER_THAN = {"BSD-2-Clause": {"BSD-3-Clause"}, "proprietary": set(TEMPLATES) - {"proprietary"}}
_USUAL = re.compile(r"licen[cs]e|copyright|endorse or promote|rights reserved|redistribution|permission is|public domain|proprietary", re.I)
_SENTENCE = re.compile(r"(?<=[.;])\s+(?=[A-Z])")
_BLANK = re.compile(r"\n[ \t\r*#/;%-]*\n")
_MARKS = re.compile(r"\s*\n[\s*#/;%-]*")
_WORD = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")


def _words(text: str) -> Counter:
    return Counter(_WORD.findall(text.lower()))


@functools.cache
def _vectors() -> tuple[dict[str, float], float, list[tuple[str, dict[str, float]]]]:
    """Word weights, the weight of words in no template, and each template's unit vector."""
    counted = [(name, _words(text)) for name, texts in TEMPLATES.items() for text in texts]
    within = Counter(word for _, words in counted for word in words)
    weight = {word: math.log((1 + len(counted)) / (1 + n)) + 1 for word, n in within.items()}
    vectors = []
    for name, words in counted:
        length = math.sqrt(sum((n * weight[w]) ** 2 for w, n in words.items()))
        vectors.append((name, {w: n * weight[w] / length for w, n in words.items()}))
    return weight, math.log(1 + len(counted)) + 1, vectors


def _notices(text: str) -> Iterator[str]:
    """Sentences with a licence's usual words, and the lines and paragraphs they stand in.

    A paragraph's lines are joined first, without the marks that make them comments.
    """
    end = 0
    while found := _USUAL.search(text, end):
        start = max((m.end() for m in _BLANK.finditer(text, end, found.start() + 1)), default=end)
        blank = _BLANK.search(text, found.end())
        end = blank.start() if blank else len(text)
        yield from (line for line in text[start:end].split("\n") if _USUAL.search(line))
        joined = _MARKS.sub(" ", text[start:end])
        yield joined
        yield from (sentence for sentence in _SENTENCE.split(joined) if _USUAL.search(sentence))


@functools.lru_cache(maxsize=10_000)
def _closest(passage: str) -> tuple[float, str]:
    weight, rare, vectors = _vectors()
    words = {w: n * weight.get(w, rare) for w, n in _words(passage).items()}
    length = math.sqrt(sum(x * x for x in words.values())) or 1.0
    return max((sum(x * words.get(w, 0.0) for w, x in vector.items()) / length, name) for name, vector in vectors)


def closest_licence(text: str | None) -> tuple[str | None, float]:
    """The licence whose template is closest to any notice in the text, with the cosine.

    Notices are paragraphs, lines and sentences with a licence's usual words. Below
    ``LEAST`` the licence is null. "All rights reserved" and the like stand above many
    licences, so they count only where no licence is found.
    """
    best: dict[str, float] = {}
    for notice in _notices(text or ""):
        score, name = (_closest if len(notice) < 500 else _closest.__wrapped__)(notice)  # only short ones recur
        best[name] = max(score, best.get(name, 0.0))
    found = {name for name, score in best.items() if score >= LEAST}
    kept = [name for name in found if not WEAKER_THAN.get(name, set()) & found]
    if not kept:
        return None, max(best.values(), default=0.0)
    name = max(kept, key=lambda name: (best[name], name))
    return name, best[name]


def scan_licences(files: DataFrame) -> DataFrame:
    """``path, licence, score, found_in`` for every row of ``files`` (``path, text``), with its other columns but ``text``.

    ``found_in`` is the file's own path, or the directory whose licence file
    it inherits from; both are null where no licence applies. Of several licence
    files in a directory the best match counts, ties going to the first name.
    A null path inherits nothing, and null or empty texts have no notice.
    """
    def match(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([closest_licence(text) for text in texts], columns=["licence", "score"])

    rest = [c for c in files.columns if c not in ("path", "text", "licence", "score", "found_in")]
    name = F.element_at(F.split("path", "/"), -1)
    own = files.select("path", *rest, F.pandas_udf(match, "licence string, score double")("text").alias("__own"),
                       F.regexp_replace("path", "/?[^/]*$", "").alias("__dir"))
    granted = (own.where(name.rlike(LICENCE_FILE) & F.col("__own.licence").isNotNull()).groupBy("__dir")
               .agg(F.max(F.struct("__own.score", "__own.licence")).alias("granted")))
    # Every directory is resolved once: its parents, itself included, meet the directories with a licence file.
    parts = F.split("__dir", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (own.select("__dir").where("__dir is not null").distinct()
               .select(F.col("__dir").alias("below"), F.explode(F.array_distinct(above)).alias("__dir"))
               .join(granted, "__dir").groupBy("below")
               .agg(F.max_by(F.struct("__dir", "granted"), F.length("__dir")).alias("near")))
    inherits = F.col("__own.licence").isNull()
    return (own.join(nearest, F.col("__dir") == F.col("below"), "left")
            .select("path", *rest, F.coalesce("__own.licence", "near.granted.licence").alias("licence"),
                    F.when(inherits & F.col("near").isNotNull(), F.col("near.granted.score")).otherwise(F.col("__own.score"))
                    .alias("score"),
                    F.when(inherits, F.col("near.__dir")).otherwise(F.col("path")).alias("found_in")))
