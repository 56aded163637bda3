"""Suffix sorting and removal of repeated strings, against plain versions."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from inkwell.llm import repeated_spans
from inkwell.llm.suffix_array import suffix_array


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(-2, 3), max_size=40))
def test_suffix_array_is_in_order(symbols):
    found = suffix_array(np.array(symbols, np.int64)).tolist()
    assert found == sorted(range(len(symbols)), key=lambda k: symbols[k:])


def plain_version(texts, length):
    """``n_bytes, n_removed, n_spans, kept_bytes`` by counting every window."""
    seen = Counter(t[k:k + length] for t in texts for k in range(len(t) - length + 1))
    for text in texts:
        gone = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if seen[text[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        spans = sum(g and not before for before, g in zip(b"\0" + gone, gone))
        yield len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)


def texts_with_shared_passages():
    rng = random.Random(5)
    passage = "".join(rng.choice("abcdé \n") for _ in range(2000))
    texts = [None, "", "a" * 900, "ab" * 150, "x" * 199, "y" * 200, passage, passage]
    for _ in range(50):
        start, n = rng.randrange(1600), rng.randrange(150, 400)
        part = passage[start:start + n]
        if rng.random() < 0.5:
            k = rng.randrange(n)
            part = part[:k] + "Z" + part[k + rng.randrange(2):]
        before, after = ("".join(rng.choice("pqrs") for _ in range(rng.randrange(250))) for _ in range(2))
        texts.append(before + part + after)
    return texts


@pytest.mark.parametrize("length, most", [(200, 4096), (200, 3), (60, 4096)])
def test_removes_what_counting_all_windows_removes(spark, monkeypatch, length, most):
    monkeypatch.setattr(repeated_spans, "MOST_STRETCHES", most)
    texts = texts_with_shared_passages()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes))
             for r in repeated_spans.remove_repeated_spans(docs, length=length).collect()}
    for k, want in enumerate(plain_version([(t or "").encode() for t in texts], length)):
        assert found[k] == want, k


def test_long_text_is_searched_across_steps(spark):
    rng = random.Random(6)
    long = "".join(rng.choice("abcdefgh") for _ in range(150_000))
    at = repeated_spans.STEP - 100
    docs = spark.createDataFrame([(1, long), (2, long[at:at + 260])], "doc_id int, text string")
    found = {r.doc_id: r for r in repeated_spans.remove_repeated_spans(docs).collect()}
    assert (found[1].n_removed, found[1].n_spans, found[2].n_removed) == (260, 1, 260)
    assert bytes(found[1].kept_bytes).decode() == long[:at] + long[at + 260:]


def test_repeated_rows_null_ids_empty_tables_and_clashing_names(spark):
    schema = "doc_id int, text string, text_a string, spans int, `n_spans` string, `a.b` int"
    docs = spark.createDataFrame([(None, "k" * 150 + "m" * 150, "x", 1, "old", 2)] * 2 + [(1, "short", None, None, None, None)], schema)
    found = repeated_spans.remove_repeated_spans(docs)
    assert found.columns == ["doc_id", "text", "text_a", "spans", "a.b", "n_bytes", "n_removed", "n_spans", "kept_bytes"]
    assert sorted(found.select("n_bytes", "n_removed", "n_spans").collect()) == [(5, 0, 0), (300, 300, 1), (300, 300, 1)]
    assert repeated_spans.remove_repeated_spans(docs.limit(0)).count() == 0
