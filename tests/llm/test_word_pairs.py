"""The perplexity of texts against a model built from plain dictionaries."""

import math
import random
from collections import Counter, defaultdict

import pytest

from inkwell.llm import quality, word_pairs


def plain_perplexities(texts):
    """``texts`` maps a text's hash to the text and its number of copies."""
    words = {k: [word_pairs.WordSlots()[w] for w in word_pairs.WORDS.findall(t.lower())] for k, (t, _) in texts.items()}
    counts = (Counter(), Counter())
    for k, own in words.items():
        for pair in zip([0, *own], own):
            counts[k % 2][pair] += texts[k][1]
    known = len({c for n in counts for _, c in n})

    def model(n):
        sizes = Counter(n.values())
        n1, n2, n3, n4 = (max(1, sizes[k]) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        cuts = [0] + [min(max(d, 0.1), k - 0.1) for k, d in
                      ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3))]
        ends, total, shared = Counter(c for _, c in n), Counter(), defaultdict(float)
        for (b, _), times in n.items():
            total[b] += times
            shared[b] += cuts[min(times, 3)]

        def chance(b, c):
            alone = (max(ends[c] - 0.5, 0) + 0.5 * len(ends) / known) / len(n) if n else 1 / known
            return (n[b, c] - cuts[min(n[b, c], 3)] + shared[b] * alone) / total[b] if total[b] else alone
        return chance

    models = [model(n) for n in counts]
    return {k: -sum(math.log(models[1 - k % 2](b, c)) for b, c in zip([0, *own], own)) / sum(c % 2 for c in own)
            for k, own in words.items() if any(c % 2 for c in own)}


@pytest.mark.parametrize("range_bytes, common_pairs", [(1 << 20, 1 << 18), (300, 40), (500, 1)])
def test_perplexities_equal_a_plain_model(spark, range_bytes, common_pairs):
    # Made up for the test: texts of few words, copies, one very long text, and texts without words.
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["the", "dog", "cat", "sees", "a", ",", ".", "Öl", "日本", "%"]) for _ in range(rng.randrange(1, 60)))
             for _ in range(60)]
    texts += [texts[0]] * 5 + ["dog " * 20_000, "", " \n", "?!", None]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    keyed = Counter((r[0], r[1]) for r in docs.selectExpr("xxhash64(text)", "text").collect() if r[1] is not None)
    expected = plain_perplexities({k: (t, n) for (k, t), n in keyed.items()})
    found = {r.text_key: r.log_perplexity for r in word_pairs.text_perplexities(
        docs.repartition(4), range_bytes=range_bytes, common_pairs=common_pairs).collect()}
    assert set(found) == {k for k, _ in keyed}
    assert {k: v for k, v in found.items() if v is not None} == pytest.approx(expected, abs=2e-3)


def test_packed_columns_come_back():
    columns = [[1, 5, 5, 1 << 60], [7, 0, 3, 1]]
    assert [list(c) for c in word_pairs.unpack(word_pairs.pack(*columns), 4, 2)] == columns


def test_columns_named_like_helpers_stay(spark):
    names = ["text_key", "middle", "reach", "band_lang", "usual_chars", "scored_key"]
    docs = spark.createDataFrame([("some words here", "en", *range(6))], ["text", "lang", *names])
    row = quality.judge_quality(docs).first()
    assert [row[n] for n in names] == list(range(6))
