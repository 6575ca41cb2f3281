"""Licence notices in documents, found by a trained paragraph classifier."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimlake.llm.common import documents

UNKNOWN = "unknown"
ALIKE = 0.6  # similarity from which a paragraph counts as a notice

# Notices by which works declare their licence, by family.
NOTICES = {
    "mit": [
        "Released under the MIT License.",
        "Licensed under the MIT license. See LICENSE file in the project root for full license information.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction.",
        "The software is provided as is, without warranty of any kind, express or implied, including but not limited to "
        "the warranties of merchantability, fitness for a particular purpose and noninfringement.",
        "In no event shall the authors or copyright holders be liable for any claim, damages or other liability, whether "
        "in an action of contract, tort or otherwise, arising from the software or the use or other dealings in the software.",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Distributed under the Apache 2.0 license.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
        "on an as is basis, without warranties or conditions of any kind, either express or implied.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Distributed under the terms of the GNU GPL.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or any later version.",
        "This program is distributed in the hope that it will be useful, but without any warranty. "
        "See the GNU General Public License for more details.",
    ],
    "lgpl": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation.",
    ],
    "agpl": ["Licensed under the GNU Affero General Public License, version 3."],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Released under the Mozilla Public License, version 2.0.",
    ],
    "bsd": [
        "Released under the BSD 3-Clause License.",
        "Distributed under the terms of the BSD license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met.",
        "Use of this source code is governed by a BSD-style license.",
        "This software is provided by the copyright holders and contributors as is and any express or implied warranties "
        "are disclaimed.",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "epl": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
    ],
    "eupl": ["Licensed under the EUPL, Version 1.2 or later, as approved by the European Commission."],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "cc0": [
        "Released under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "This work is dedicated to the public domain.",
    ],
    "all-rights-reserved": ["Copyright 2020 the authors. All rights reserved.", "All rights reserved."],
}

# Names of the licences, as declarations use them.
NAMES = {
    "mit": ["MIT", "MIT License"],
    "apache": ["Apache-2.0", "Apache License 2.0"],
    "gpl": ["GPL-3.0-or-later", "GPL-2.0-only", "GNU General Public License"],
    "lgpl": ["LGPL-2.1-or-later", "GNU Lesser General Public License"],
    "agpl": ["AGPL-3.0-only", "GNU Affero General Public License"],
    "mpl": ["MPL-2.0", "Mozilla Public License 2.0"],
    "bsd": ["BSD-3-Clause", "BSD License"],
    "cc-by": ["CC-BY-4.0"],
    "cc-by-sa": ["CC-BY-SA-4.0"],
    "cc-by-nc": ["CC-BY-NC-4.0"],
    "cc0": ["CC0-1.0"],
    "isc": ["ISC", "ISC License"],
    "epl": ["EPL-2.0", "Eclipse Public License"],
    "eupl": ["EUPL-1.2", "European Union Public Licence"],
    "unlicense": ["Unlicense"],
}
DECLARATIONS = [
    "SPDX-License-Identifier: {}",
    "Licensed under the {}.",
    "Released under the {}.",
    "Released under {}.",
    "Available under the terms of the {}.",
]

_WORD = re.compile(r"[^\W\d_]+\d*")


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower().replace("licence", "license"))


def declarations(family: str) -> list[str]:
    """Short sentences that name a licence of the family."""
    return [d.format(name) for d in DECLARATIONS for name in NAMES.get(family, [])]


def _pairs(words: list[str]) -> set[tuple[str, ...]]:
    return set(zip(words, words[1:])) or {tuple(words)}


def _similarity(templates: list[set[tuple[str, ...]]], words: list[str]) -> float:
    if len(words) < 2:
        return 0.0
    pairs = _pairs(words)
    return max(max(len(pairs & t) / len(t), len(pairs & t) / len(pairs) if len(pairs) > 4 else 0) for t in templates)


def _resembles(templates: dict[str, list[set[tuple[str, ...]]]], known: set[tuple[str, ...]], words: list[str]) -> bool:
    # Two pairs at least are needed to resemble any notice.
    return len(_pairs(words) & known) > 1 and any(_similarity(t, words) >= ALIKE for t in templates.values())


@dataclass
class LicenseClassifier:
    """Logistic regression on the words and word pairs of a paragraph, with an unknown class."""

    families: list[str]
    features: dict[tuple[str, ...], int]
    telling: frozenset[str]
    weights: np.ndarray
    templates: dict[str, list[set[tuple[str, ...]]]]
    threshold: float = 0.5

    @classmethod
    def fit(cls, others: list[str], common: float = 0.002, copies: int = 60, seed: int = 7) -> LicenseClassifier:
        """Learns the notices, varied at random, against ``others``: paragraphs of ordinary text.

        Others that resemble a notice are passed over, so a notice stays one
        however many texts carry it.  Words found in more than ``common`` of
        the rest tell nothing on their own: a feature holds at least one other
        word of a notice.  The
        acceptance threshold lies above every third other paragraph, which
        training leaves out, and is a half at least.
        """
        rng = np.random.default_rng(seed)
        templates = {f: [_pairs(_words(n)) for n in texts + declarations(f)] for f, texts in NOTICES.items()}
        known = {pair for family in templates.values() for template in family for pair in template}
        split = [words for o in others if not _resembles(templates, known, words := _words(o))]
        seen = Counter(w for words in split for w in set(words))
        notices = [(family, _words(n), copies) for family, texts in NOTICES.items() for n in texts]
        notices += [(family, _words(n), copies // 5) for family in NAMES for n in declarations(family)]
        usual = {w for w, n in seen.items() if n > common * len(split) + 3} | set("the of and to in or this is by".split())
        telling = frozenset(w for _, words, _ in notices for w in words) - usual
        grams = {g for _, words, _ in notices for g in [*zip(words), *zip(words, words[1:])] if not telling.isdisjoint(g)}
        features = {g: i for i, g in enumerate(sorted(grams))}
        families = [*NOTICES, UNKNOWN]
        model = cls(families, features, telling, np.zeros((len(features) + 1, len(families))), templates)

        rows, truth = [], []
        filler = [w for words in split[:500] for w in words] or ["text"]
        for family, words, times in notices:
            for n in range(times):
                # A short declaration without its name would say nothing.
                kept = [w for w in words if n == 0 or len(words) < 8 or rng.random() > 0.1]
                around = [filler[i] for i in rng.integers(len(filler), size=rng.integers(0, 6))] if n % 2 else []
                rows.append(model._vector(kept + around))
                truth.append(families.index(family))
        vocabulary = sorted(telling)
        for _ in range(copies * 4):  # single telling words in ordinary text
            drawn = [vocabulary[i] for i in rng.integers(len(vocabulary), size=rng.integers(0, 3))]
            rows.append(model._vector(drawn + [filler[i] for i in rng.integers(len(filler), size=8)]))
            truth.append(len(families) - 1)
        for n in range(copies * 4):  # declarations that name something else
            named = filler[rng.integers(len(filler))] + (" license" if n % 2 else "")
            rows.append(model._vector(_words(DECLARATIONS[n % len(DECLARATIONS)].format(named))))
            truth.append(len(families) - 1)
        held = split[::3]
        for words in [w for i, w in enumerate(split) if i % 3 and not telling.isdisjoint(w)][:2000]:
            rows.append(model._vector(words))
            truth.append(len(families) - 1)
        x, y = np.array(rows), np.eye(len(families))[truth]
        for _ in range(400):
            model.weights += 4 * (x.T @ (y - model._softmax(x @ model.weights)) / len(x) - 1e-5 * model.weights)
        scores = [model.score(words)[1] for words in held if not telling.isdisjoint(words)]
        model.threshold = min(max([0.5, *(s + 0.01 for s in scores)]), 0.95)
        return model

    def _vector(self, words: list[str]) -> np.ndarray:
        row = np.zeros(len(self.features) + 1)
        row[[self.features[g] for g in {*zip(words), *zip(words, words[1:])} if g in self.features]] = 1
        row[-1] = 1
        return row

    @staticmethod
    def _softmax(x: np.ndarray) -> np.ndarray:
        e = np.exp(x - x.max(axis=-1, keepdims=True))
        return e / e.sum(axis=-1, keepdims=True)

    def score(self, words: list[str]) -> tuple[str, float]:
        """The likeliest licence family and its probability, unknown counted as another class."""
        at = [self.features[g] for g in {*zip(words), *zip(words, words[1:])} if g in self.features]
        chances = self._softmax(self.weights[at].sum(axis=0) + self.weights[-1])
        best = int(np.argmax(chances[:-1]))
        return self.families[best], float(chances[best])

    def similarity(self, family: str, words: list[str]) -> float:
        """How much of a notice of the family the paragraph holds, or the notice of the paragraph."""
        return _similarity(self.templates[family], words)

    def scan(self, text: str | None) -> list[tuple[int, str, float, float]]:
        """(line, family, score, similarity) of every paragraph that is a licence notice."""
        if not text or self.telling.isdisjoint(_words(text)):
            return []
        found = []
        for number, line in enumerate(text.split("\n")):
            words = _words(line)
            if self.telling.isdisjoint(words):
                continue
            family, chance = self.score(words)
            if chance >= self.threshold and (alike := self.similarity(family, words)) >= ALIKE:
                found.append((number, family, chance, alike))
        return found


def train(docs: DataFrame, text_col: str = "text", sample: int = 1000) -> LicenseClassifier:
    """A classifier that knows the ordinary text of ``docs`` from the lines of about ``sample`` whole texts.

    Longer texts than 100,000 characters are passed over when drawing it.
    """
    texts = docs.where(F.length(text_col) <= 100_000).select(F.col(text_col).alias("text"))
    share = min(1.0, sample / max(1, texts.count()))
    drawn = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003 < share).distinct()
    lines = drawn.select(F.explode(F.split("text", "\n")).alias("line")).where("line <> ''").toPandas()["line"]
    return LicenseClassifier.fit(sorted(lines))


def license_notices(spark: SparkSession, model: LicenseClassifier, text: Column) -> Column:
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("array<struct<line:int,family:string,score:double,similarity:double>>")
    def scan(texts: pd.Series) -> pd.Series:
        names = ("line", "family", "score", "similarity")
        return pd.Series([[dict(zip(names, f)) for f in shared.value.scan(t)] for t in texts], dtype=object)

    return scan(text)


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 1000) -> DataFrame:
    """(id, line, family, score, similarity) for every licence notice in ``docs``.

    A paragraph is a line.  The classifier names its family; probabilities
    below the calibrated threshold count as unknown, and a comparison with the
    family's notices confirms the rest.  Null and empty texts hold none.  Rows
    are judged one by one, so repeated or null ids come back as they are.
    """
    model = train(docs, text_col, sample)
    found = docs.select(F.col(id_col), license_notices(docs.sparkSession, model, F.col(text_col)).alias("found"))
    return found.select(id_col, F.inline("found"))


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_licenses(documents(spark, root))
