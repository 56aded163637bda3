"""Quality rules: plain text statistics and the perplexity of a modified Kneser-Ney model.

The model holds the word pairs of all texts, see :mod:`inkwell.llm.word_pairs`. Texts far above their
language's usual perplexity are no prose, and those far below it are boilerplate.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.common import add_text_columns, quoted, small_or_shuffled, table
from inkwell.llm.word_pairs import text_perplexities

SYMBOLS = b"#*$%&|<>"
SPACES_AND_CONTINUATION = b" \t\n\v\f\r" + bytes(range(128, 192))


def repeated_words(words: list[bytes], size: int = 5) -> int:
    """Words inside windows of ``size`` words that occur at least twice in the text."""
    if len(words) <= size:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n = len(words) - size + 1
    windows = np.zeros(n, np.uint64)
    for k in range(size):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + ids[k:k + n]
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    starts = np.isin(windows, again)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += starts
    edges[size:size + n] -= starts
    return int(np.count_nonzero(np.cumsum(edges)))


def text_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated passages."""
    words = text.split()
    characters = len(text.translate(None, SPACES_AND_CONTINUATION))
    lines = text.split(b"\n")
    repeated = 0
    if len(set(lines)) < len(lines):
        seen = set()
        for line in lines:
            if line in seen:
                repeated += bool(line.strip())
            seen.add(line)
    return len(words), characters, len(text) - len(text.translate(None, SYMBOLS)), repeated, repeated_words(words)


def score_quality(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the text statistics, and ``log_perplexity`` per word (null for a text without letters and digits)."""
    def make():
        def compute(texts):
            rows = [text_statistics(t) for t in texts]
            return [list(c) for c in zip(*rows)] if rows else [[]] * 5
        return compute

    kept = list(docs.columns if keep is None else keep)
    perplexities = text_perplexities(docs, text_col).withColumnRenamed("text_key", "quality_scored_key").checkpoint()
    keyed = docs.drop("log_perplexity").withColumn("quality_text_key", F.xxhash64(quoted(text_col)))
    scored = add_text_columns(keyed, text_col, make, "n_words bigint, word_chars bigint, n_symbols bigint, "
                              "n_dup_lines bigint, n_repeat_words bigint",
                              keep=[*(c for c in kept if c != "log_perplexity"), "quality_text_key"])
    return scored.join(small_or_shuffled(perplexities, 32), F.col("quality_text_key") == F.col("quality_scored_key"), "left").drop(
        "quality_text_key", "quality_scored_key")


def perplexity_bands(scored: DataFrame, lang_col: str = "lang", width: float = 2.0,
                     least: float = 0.5, below: float = 5.0) -> DataFrame:
    """Each language's usual log perplexity: ``quality_middle``, ``quality_reach`` above it, ``quality_depth`` below it, and ``quality_usual_chars``.

    The band reaches ``width`` interquartile ranges above the median, ``least`` at any rate, and ``below`` times
    as far down: good texts are easily foreseen too when some others resemble them, and only boilerplate that
    fills the corpus lies lower still. Copies have equal values and count once, so a mass of them cannot narrow a band.
    Percentiles are exact over rounded values, of which there are some thousands at most. So bands do
    not depend on the order in which tasks end.
    """
    usual = scored.where("not base_failed").select(lang_col, "log_perplexity", "word_chars").distinct()
    low, middle, high = (F.percentile(F.round("log_perplexity", 3), q) for q in (0.25, 0.5, 0.75))
    reach = F.greatest(width * (high - low), F.lit(least))
    return usual.groupBy(F.col(lang_col).alias("quality_band_lang")).agg(
        middle.alias("quality_middle"), reach.alias("quality_reach"), (below * reach).alias("quality_depth"),
        F.exp(F.percentile(F.round(F.ln("word_chars"), 2), 0.5)).alias("quality_usual_chars"))


def judge_quality(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  keep: list[str] | None = None) -> DataFrame:
    """Add text statistics, ``log_perplexity``, ``base_failed`` and ``kept`` to every document.

    A document fails the base rule with fewer than ten words, or with over a fifth of its words in
    repeated five-word passages. Others are kept unless their log perplexity lies above or below the band of
    their language, which widens for texts shorter than usual as their mean varies more. Null and
    empty texts fail the base rule; documents without a language share one band. An empty table
    gives an empty result. Computed columns replace input columns of the same name.
    """
    kept = list(docs.columns if keep is None else keep)
    scored = score_quality(docs, text_col, list(dict.fromkeys([*kept, lang_col])))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    scored = scored.withColumn("base_failed", failed).checkpoint()
    bands = perplexity_bands(scored, lang_col)
    wider = F.sqrt(F.greatest(F.lit(1.0), F.try_divide("quality_usual_chars", "word_chars")))
    usual = (F.col("log_perplexity") - F.col("quality_middle")).between(-F.col("quality_depth") * wider, F.col("quality_reach") * wider)
    # One band for each language: few rows whatever the number of documents.
    judged = scored.join(bands, F.col(quoted(lang_col)).eqNullSafe(F.col("quality_band_lang")), "left")
    judged = judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(False)))
    return judged.select(*map(quoted, [*(c for c in kept if c not in ADDED), *ADDED]))


ADDED = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "log_perplexity",
         "base_failed", "kept"]


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics, perplexity and verdict of every document."""
    return judge_quality(table(spark, root, "documents"), keep=["doc_id"])
