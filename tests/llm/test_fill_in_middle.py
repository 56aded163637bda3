"""Fill-in-the-middle against a version that cuts with patterns, and as a round trip."""

import hashlib
import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from inkwell.llm import fill_in_middle as fim

PATTERNS = {"words": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", "lines": r"[^\n]*\n|[^\n]+", "characters": r"(?s)."}


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 7), max_size=200))
def test_ranks_equal_counts(symbols):
    matrix = fim.WaveletMatrix(np.array(symbols, np.uint8), 3)
    for symbol in range(8):
        for end in range(0, len(symbols) + 1, 7):
            assert matrix.rank(symbol, end) == symbols[:end].count(symbol)


@settings(max_examples=300, deadline=None)
@given(st.text("ab \n\t é😀", max_size=80), st.sampled_from(sorted(PATTERNS)))
def test_units_end_where_patterns_end(text, unit):
    found = re.findall(PATTERNS[unit], text)
    units = fim.Units(text, unit)
    assert units.count == len(found)
    assert [units.end(k) for k in range(len(found) + 1)] == [len("".join(found[:k])) for k in range(len(found) + 1)]


def plain_version(doc_id, text, unit):
    text = text or ""
    parts = re.findall(PATTERNS[unit], text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    n = len(parts)
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h3 % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(p) for p in (parts[:a], parts[a:b], parts[b:]))
    if h4 % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", sorted(PATTERNS))
def test_equals_cutting_by_patterns_and_can_be_restored(spark, unit):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(path).select("doc_id", "text").collect()]
    odd = [None, "", " ", "a", "\n\n", " a b \x1f c ", "<P> made up", "x<M", "<S<", "é😀 " * 50_000, "w" * 300_000]
    rows += [(10_000_000 + k, t) for k, t in enumerate(odd * 6)] + [(None, "no id, made up"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    done = fim.fill_in_middle(docs, unit=unit).withColumn("back", fim.restored(F.col("output"), F.col("form"))).collect()
    assert len(done) == len(rows) and {r.form for r in done} == {"plain", "psm", "spm"}
    for r in done:
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_version(r.doc_id, r.text, unit)
        assert r.back == (r.text or "")


def test_clashing_names_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c", "x", 5, 7)], "doc_id int, text string, key string, Form int, `a.b` int")
    done = fim.fill_in_middle(docs)
    assert done.columns == ["doc_id", "text", "key", "a.b", "n_units", "form", "prefix_chars", "middle_chars", "output"]
    assert done.count() == 1 and fim.fill_in_middle(docs.limit(0)).count() == 0
