"""Secret scans on very long strings, and the entropy of sliding windows. All strings are made up for the test."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from inkwell.llm import secrets


def test_long_strings_end_without_error(spark):
    rng = random.Random(1)
    key = "".join(rng.choice("ABCDEFghijkl0123456789") for _ in range(300_000))
    texts = ["ab/" * 330_000 + "1x", "a" * 1_000_000, "0f" * 500_000, "word " * 200_000, key, "AKIA" * 250_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r for r in secrets.find_secrets(docs).collect()}
    kinds = {k: [(s.kind, s.start, s.end) for s in (*r.known_secrets, *r.random_secrets)] for k, r in found.items()}
    assert kinds == {0: [], 1: [("hex", 0, 1_000_000)], 2: [("hex", 0, 1_000_000)], 3: [], 4: [("random_text", 0, 300_000)],
                     5: [("access", 0, 1_000_000)]}


def test_window_entropy_equals_a_recount(spark):
    rng = random.Random(2)
    strings = ["".join(rng.choice(letters) for _ in range(rng.randrange(15, 90))) for letters in ("ab", "0123456789abcdef", "aAbB01+/xyz") for _ in range(30)]

    def highest(text, size=secrets.WINDOW):
        windows = [Counter(text[k:k + size]).values() for k in range(len(text) - size + 1)]
        return max((-sum(c / size * math.log2(c / size) for c in w) for w in windows), default=0.0)

    rows = spark.createDataFrame([(s,) for s in strings], "s string").select("s", secrets.window_entropy(F.col("s")).alias("bits")).collect()
    assert all(abs(r.bits - highest(r.s)) < 1e-9 for r in rows)
