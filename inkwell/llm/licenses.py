"""License scans: a trained classifier finds license paragraphs, templates confirm them.

A logistic regression over hashed words and word pairs names a paragraph's license family. It is
trained on variations of the notices below and on ordinary paragraphs, its probabilities are
calibrated on held-out ones, and what it is unsure of is unknown. A named family counts only if
the paragraph also holds most of one of the family's notices.
"""

from __future__ import annotations

import random
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.common import add_text_columns, quoted, table

# Short notices by which texts state their license, by family.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
               "compliance with the License."],
    "mit": ["Released under the MIT License.", "This project is licensed under the terms of the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation."],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted.",
            "Use of this source code is governed by a BSD-style license."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "cc-by": ["This work is licensed under a Creative Commons Attribution 4.0 International License.",
              "Licensed under CC BY 4.0."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "public-domain": ["This is free and unencumbered software released into the public domain."],
    "all-rights-reserved": ["All rights reserved."],
}
FAMILIES = [*NOTICES, "none"]

# Ordinary paragraphs for training, taken from this many documents at most.
ORDINARY_DOCUMENTS = 500

FEATURES = 1 << 16
LOWERED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 or b == 10 else 32
                for b in range(256))


def features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each word and of each word with the next; the last pair runs to the start."""
    single = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    pair = (single * np.uint32(2654435761)) ^ np.roll(single, -1)
    return single % FEATURES, (pair ^ pair >> np.uint32(15)) % FEATURES


def shares(words: list[bytes], notice: list[bytes]) -> float:
    """The share of a notice's words and word pairs that the paragraph holds."""
    own = {*notice, *zip(notice, notice[1:])}
    return len(own & {*words, *zip(words, words[1:])}) / len(own)


class LicenseClassifier:
    """Softmax regression on mean feature weights, with a calibrated bar for naming a family."""

    def __init__(self, ordinary: list[list[bytes]], seed: int = 7, steps: int = 150, unsure: float = 0.5):
        rng = random.Random(seed)
        self.notices = {f: [n.encode().translate(LOWERED).split() for n in texts] for f, texts in NOTICES.items()}
        samples = [(words, len(FAMILIES) - 1) for words in ordinary if words]
        filler = [w for words, _ in samples for w in words] or [b"text"]
        for label, texts in enumerate(self.notices.values()):
            for notice in texts:
                for _ in range(60):  # notices lose a word or stand among others
                    kept = [w for w in notice if rng.random() > 0.05] or notice
                    around = [rng.choice(filler) for _ in range(rng.choice((0, 0, 2, 5, 10)))]
                    cut = rng.randint(0, len(around))
                    samples.append(([*around[:cut], *kept, *around[cut:]], label))
        rng.shuffle(samples)
        held = len(samples) // 5
        self.weights = np.zeros((FEATURES, len(FAMILIES)), np.float32)
        self.bias = np.zeros(len(FAMILIES), np.float32)
        self.heat = 1.0
        self._fit(samples[held:], steps)
        self._calibrate(samples[:held])
        self.unsure = unsure

    def _fit(self, samples: list, steps: int) -> None:
        found = [np.concatenate(features(words)) for words, _ in samples]
        sizes = np.array([len(f) for f in found])
        starts, rows = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(found)), sizes)
        used, columns = np.unique(np.concatenate(found), return_inverse=True)
        by_column = np.argsort(columns, kind="stable")
        column_starts = np.searchsorted(columns[by_column], np.arange(len(used)))
        labels = np.eye(len(FAMILIES), dtype=np.float32)[[y for _, y in samples]]
        balance = (labels / labels.sum(0).clip(1)).sum(1, keepdims=True)
        weights = np.zeros((len(used), len(FAMILIES)), np.float32)
        for _ in range(steps):
            means = np.add.reduceat(weights[columns], starts) / sizes[:, None]
            error = (softmax(means + self.bias) - labels) * balance
            weights -= 60 * np.add.reduceat((error / sizes[:, None])[rows[by_column]], column_starts)
            self.bias -= error.sum(0)
        self.weights[used] = weights

    def _calibrate(self, samples: list) -> None:
        """Choose the temperature under which held-out labels are likeliest."""
        scores = np.array([self.scores(words, [0])[0] for words, _ in samples])
        truth = np.array([y for _, y in samples])
        heats = np.geomspace(0.05, 10, 40)
        loss = [-np.log(softmax(scores / h)[np.arange(len(truth)), truth] + 1e-12).mean() for h in heats]
        self.heat = float(heats[int(np.argmin(loss))])

    def scores(self, words: list[bytes], starts: list[int]) -> np.ndarray:
        """Scores of the paragraphs that begin at ``starts``, none of them empty."""
        single, pair = features(words)
        last = np.array([*starts[1:], len(words)]) - 1
        both = self.weights[single] + self.weights[pair]
        both[last] -= self.weights[pair[last]]  # no pair across paragraphs
        n = last + 1 - np.array(starts)
        return np.add.reduceat(both, starts) / (2 * n - 1)[:, None] + self.bias

    def classify(self, text: bytes) -> list[dict]:
        """The license paragraphs of a text, its lines being the paragraphs."""
        words, starts, lines = [], [], []
        for k, line in enumerate(text.translate(LOWERED).split(b"\n")):
            if own := line.split():
                starts.append(len(words))
                lines.append(k)
                words += own
        if not words:
            return []
        chances = softmax(self.scores(words, starts) / self.heat)
        likeliest = chances.argmax(1)
        found = []
        for k in np.flatnonzero((likeliest < len(FAMILIES) - 1) & (chances.max(1) >= self.unsure)).tolist():
            family = FAMILIES[likeliest[k]]
            own = words[starts[k]:(*starts, len(words))[k + 1]]
            match = max(shares(own, notice) for notice in self.notices[family])
            if match < 0.3:
                continue
            found.append({"line": lines[k], "family": family if match >= 0.7 else "unknown",
                          "probability": float(chances[k].max()), "template_share": match})
        return found


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(1, keepdims=True))
    return powers / powers.sum(1, keepdims=True)


def train_classifier(docs: DataFrame, text_col: str = "text", documents: int = ORDINARY_DOCUMENTS) -> LicenseClassifier:
    """Train on the notices and on paragraphs of at most ``documents`` documents, chosen by hash.

    Paragraphs that hold half of any notice are left out of the ordinary ones.
    """
    text = F.col(quoted(text_col))
    chosen = docs.select(F.substring(text, 1, 5000).cast("binary").alias("text"), F.xxhash64(text).alias("order")).where(
        "text is not null").distinct().orderBy("order").limit(documents).collect()
    notices = [n.encode().translate(LOWERED).split() for texts in NOTICES.values() for n in texts]
    paragraphs = [line.split() for row in chosen for line in bytes(row["text"]).translate(LOWERED).split(b"\n")[:4]]
    return LicenseClassifier([p for p in paragraphs if p and max(shares(p, n) for n in notices) < 0.5])


def find_licenses(docs: DataFrame, text_col: str = "text", classifier: LicenseClassifier | None = None,
                  keep: list[str] | None = None) -> DataFrame:
    """Add ``license_paragraphs`` and ``families``, the distinct families in order.

    A license paragraph has its ``line`` (from 0), ``family``, ``probability`` and ``template_share``. Its
    family is ``unknown`` if it holds less than 70 % of any notice of the predicted family, and below
    30 % it is no license. Null and empty texts have
    none; repeated rows are scanned alike; an empty table gives an empty result. Computed columns
    replace input columns of the same name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier or train_classifier(docs, text_col))

    def make():
        classify = shared.value.classify
        return lambda texts: ([classify(t) for t in texts],)

    paragraph = "struct<line:bigint,family:string,probability:double,template_share:double>"
    found = add_text_columns(docs, text_col, make, f"license_paragraphs array<{paragraph}>", keep=keep)
    return found.withColumn("families", F.array_sort(F.array_distinct("license_paragraphs.family")))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The license paragraphs of every document."""
    return find_licenses(table(spark, root, "documents"), keep=["doc_id"])
