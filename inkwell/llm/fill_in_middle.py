"""Fill-in-the-middle: texts cut in three and put in another order, so that a model learns to fill gaps.

Cuts fall between units: words, lines or characters. Every character gets a class, and a wavelet matrix
over the classes counts any class before any place. A unit's end shows in the classes, so the number of
units before a place is a sum of such ranks, and bisection on it finds where a given unit ends.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.common import add_text_columns, quoted, table

# Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")

# Classes of characters: inside a word, last of a word, white space, line break.
INSIDE, LAST, SPACE, BREAK = range(4)

# Classes that end a unit. White space belongs to the word after it; at the end of a text it is a unit.
UNITS = {"words": (LAST,), "lines": (BREAK,), "characters": (INSIDE, LAST, SPACE, BREAK)}


class WaveletMatrix:
    """Ranks over a sequence of small numbers: one level of bits for each binary digit, highest first.

    Each level lists the numbers sorted by the digits before it, with zeros first, and stores its bits
    in words of 64 with the number of ones before each word.
    """

    def __init__(self, symbols: np.ndarray, digits: int):
        self.size, self.levels = len(symbols), []
        for digit in reversed(range(digits)):
            ones = (symbols >> digit & 1).astype(bool)
            words = np.zeros(len(ones) // 64 + 1, np.uint64)
            packed = np.packbits(ones, bitorder="little")
            words.view(np.uint8)[:len(packed)] = packed
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))
            self.levels.append((words, before, len(ones) - int(before[-1])))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def rank(self, symbol: int, end: int) -> int:
        """How often ``symbol`` stands in the first ``end`` places."""
        begin = 0
        for level, (words, before, zeros) in enumerate(self.levels):
            a, b = (int(before[k >> 6]) + (int(words[k >> 6]) & (1 << (k & 63)) - 1).bit_count() for k in (begin, end))
            if symbol >> len(self.levels) - 1 - level & 1:
                begin, end = zeros + a, zeros + b
            else:
                begin, end = begin - a, end - b
        return end - begin


def character_classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    space = (codes == 0x20) | (codes >= 0x09) & (codes <= 0x0D)
    classes = np.where(codes == 0x0A, BREAK, np.where(space, SPACE, INSIDE)).astype(np.uint8)
    classes[~space & np.concatenate((space[1:], [True]))] = LAST
    return classes


class Units:
    """Counts and finds the ends of a text's units."""

    def __init__(self, text: str, unit: str):
        self.length, self.classes = len(text), UNITS[unit]
        self.matrix = WaveletMatrix(character_classes(text), 2)
        ended = self.before(self.length)
        # What follows the last end is a unit, too.
        self.count = ended + (bool(text) and (ended == 0 or self.before(self.length - 1) == ended))

    def before(self, place: int) -> int:
        """How many units end in the first ``place`` characters."""
        return sum(self.matrix.rank(c, place) for c in self.classes)

    def end(self, unit: int) -> int:
        """The place behind the first ``unit`` units."""
        return self.length if unit == self.count else bisect_left(range(self.length), unit, key=self.before)


def transform(text: str, key: str, unit: str, rate: int, suffix_first: int) -> tuple[int, str, int | None, int | None, str]:
    """Number of units, form, lengths of prefix and middle, and the output, drawn by a hash of ``key``."""
    digest = hashlib.sha256(key.encode()).hexdigest()
    draws = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    units = Units(text, unit)
    if not text or any(m in text for m in MARKS) or draws[2] % 100 >= rate:
        return units.count, "plain", None, None, text
    first, second = (units.end(k) for k in sorted(d % (units.count + 1) for d in draws[:2]))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    before_prefix, before_suffix, before_middle = MARKS
    if draws[3] % 100 < suffix_first:
        return units.count, "spm", len(prefix), len(middle), before_suffix + suffix + before_prefix + prefix + before_middle + middle
    return units.count, "psm", len(prefix), len(middle), before_prefix + prefix + before_suffix + suffix + before_middle + middle


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    def between(mark: str, behind: str | None = None) -> Column:
        part = F.substring(output, F.instr(output, mark) + len(mark), F.length(output))
        return part if behind is None else F.substring_index(part, behind, 1)

    prefix, suffix, middle = MARKS
    return (F.when(form == "psm", F.concat(between(prefix, suffix), between(middle), between(suffix, middle)))
            .when(form == "spm", F.concat(between(prefix, middle), between(middle), between(suffix, prefix))).otherwise(output))


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = "words", seed: int = 42,
                   rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """Add ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Of all texts, ``rate`` percent are cut at two places between units and reordered: ``suffix_first``
    percent of these as suffix, prefix, middle (``spm``), the others as prefix, suffix, middle (``psm``).
    The rest, empty texts and texts that hold a mark already stay as they are (``plain``, with null lengths).
    Draws depend on ``seed`` and the id alone, so a rerun gives the same output and equal ids are drawn
    alike; a null id counts as an empty one. Null texts count as empty. An empty table gives an empty
    result. Computed columns replace input columns of the same name.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {', '.join(UNITS)}, not {unit}")

    def make():
        return lambda texts, keys: list(zip(*(
            transform(t.decode(), k, unit, rate, suffix_first) for t, k in zip(texts, keys)))) or [[]] * 5

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(quoted(id_col)).cast("string"), F.lit("")))
    names = docs.columns
    inner = [f"input_{k}" for k in range(len(names))]
    rows = docs.select(*(F.col(quoted(c)).alias(i) for c, i in zip(names, inner)), key.alias("key"))
    added = "n_units bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    done = add_text_columns(rows, inner[names.index(text_col)], make, added, ("key",), keep=inner)
    new = done.columns[len(inner):]
    return done.select(*(F.col(i).alias(c) for i, c in zip(inner, names) if c.lower() not in new), *new)


def reordered_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents transformed by words, with digests of the outputs and of the texts restored from them."""
    done = fill_in_middle(table(spark, root, "documents").select("doc_id", "text"))
    return done.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
