"""Perplexity of texts under a modified Kneser-Ney model of word pairs, counted over the whole corpus.

A word is known by a hash of ``SLOT_BITS`` bits, its slot, and a pair of neighbours by a mix of their slots.
The pairs' counts grow with the corpus and stay distributed, as sorted arrays of hashes stored by their
differences. What depends on one word alone has one entry for each slot, so its size is bounded.

Texts are dealt to two halves by their hash, and each half is scored by the model of the other: no text,
nor a copy of it, vouches for itself.

The texts are read twice. First every task counts its own pairs, and ranges of hashes are added up. Then
texts are scored: pairs with a notable share of the corpus where the text is, as there is a bounded number
of them, and the others where their range of hashes is counted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm.common import parts, quoted
from inkwell.session import ensure_importable

# Scripts that put no space between words, whose characters count as words: Thai to Tibetan, Burmese,
# Khmer, and Chinese and Japanese.
UNSPACED = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u2e80-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"

# Marks of sentences are words of their own. Other symbols belong to the word that they stand at.
MARKS = r".,;:!?\"'()\-"
WORDS = re.compile(rf"[{UNSPACED}{MARKS}]|[^\s{UNSPACED}{MARKS}]+")

SLOT_BITS = 18
SLOTS = 1 << SLOT_BITS
PAIR_BITS = 2 * SLOT_BITS
PAIR_MASK = np.uint64((1 << PAIR_BITS) - 1)

# An odd factor mixes pairs reversibly, so that ranges of hashes hold equal shares of them.
MIX = 0x9E3779B97F4A7C15 % (1 << PAIR_BITS) | 1
UNMIX = np.uint64(pow(MIX, -1, 1 << PAIR_BITS))
MIX = np.uint64(MIX)

# Costs are summed as whole numbers of this unit, so sums do not depend on their order.
LOG_UNIT = 1 << 10

# Words and texts that a task takes at a time. Numbers of texts fit 16 bits.
CHUNK_WORDS = 3 << 20
CHUNK_TEXTS = 1 << 16

# Bytes of text whose pairs meet in one task.
RANGE_BYTES = 16 << 20

# A pair that occurs once in so many bytes of text, or more often, is scored without a shuffle. Words take
# a byte at least, so there are no more such pairs than this.
COMMON_PAIRS = 1 << 22

# Keys of what is counted over the corpus: slots, common pairs, and one for the counts of counts.
PAIR_KEYS, LAST_KEY = 1 << PAIR_BITS, 2 << PAIR_BITS
N_VALUES = 10

# Groups of slots whose counts are added up, each in one task.
SLOT_GROUPS = 8

SHARE = "range_no int, chunk bigint, n_texts int, size int, body binary"


class WordSlots(dict):
    """Slots of words, odd for those with a letter or digit."""

    def __missing__(self, word: str) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word.encode()) % SLOTS & ~1 | any(map(str.isalnum, word))
        return found


def pack(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers, the first sorted and stored by its differences, compressed byte by byte."""
    first, *rest = (np.asarray(c, np.uint64) for c in columns)
    planes = [c.view(np.uint8).reshape(-1, 8).T.tobytes() for c in (np.diff(first, prepend=np.uint64(0)), *rest)]
    return pa.compress(b"".join(planes), codec="zstd", asbytes=True)


def unpack(body: bytes, size: int, columns: int) -> list[np.ndarray]:
    data = pa.decompress(body, 8 * size * columns, codec="zstd", asbytes=True)
    planes = np.frombuffer(data, np.uint8).reshape(columns, 8, size).transpose(0, 2, 1)
    first, *rest = np.ascontiguousarray(planes).view(np.uint64).reshape(columns, size)
    return [np.cumsum(first, dtype=np.uint64), *rest]


@dataclass
class Chunk:
    """Some texts' hashes ``keys``, and for each of their words its slot, its pair and its text's number."""

    keys: np.ndarray
    words: np.ndarray
    pairs: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, keys: list[int], texts: list[np.ndarray]) -> Chunk:
        lengths = np.array([len(t) for t in texts])
        words = np.concatenate(texts)
        before = np.concatenate([np.zeros(1, np.uint64), words[:-1]])[:len(words)]
        starts = np.cumsum(lengths) - lengths
        before[starts[lengths > 0]] = 0
        pairs = ((before << np.uint64(SLOT_BITS) | words) * MIX) & PAIR_MASK
        return cls(np.array(keys, np.int64), words, pairs, np.repeat(np.arange(len(keys), dtype=np.int32), lengths))


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    keys, texts, size = [], [], 0
    for part in (p for batch in batches for p in parts(batch)):
        slots = WordSlots()
        for key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
            words = WORDS.findall(text.lower())
            keys.append(key)
            texts.append(np.fromiter(map(slots.__getitem__, words), np.uint64, len(words)))
            size += len(words)
            if size >= CHUNK_WORDS or len(keys) == CHUNK_TEXTS:
                yield Chunk.of(keys, texts)
                keys, texts, size = [], [], 0
    if keys:
        yield Chunk.of(keys, texts)


def range_edges(pairs: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of ``ranges`` equal ranges of hashes starts in the sorted ``pairs``, and the end."""
    firsts = np.array([-(-(k << PAIR_BITS) // ranges) for k in range(ranges + 1)], np.uint64)
    return np.searchsorted(pairs, firsts)


def as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


SHARE_ARROW = pa.schema({"range_no": pa.int32(), "chunk": pa.int64(), "n_texts": pa.int32(), "size": pa.int32(),
                         "body": pa.binary()})


def tally_range(rows: pa.Table) -> pa.Table:
    """What one range of pairs adds to the counts of slots, with its common pairs and its counts of counts.

    A slot's values are, for either half, the occurrences of pairs that it begins, how many of these pairs occur
    once, twice and more often, and the number of pairs that it ends.
    """
    least = rows["chunk"][0].as_py()
    found = [unpack(b, n, 2) for b, n in zip(rows["body"].to_pylist(), rows["size"].to_pylist())]
    keys, times = (np.concatenate(c) for c in zip(*found))
    pairs, place = np.unique(keys >> np.uint64(1), return_inverse=True)
    half = (keys & np.uint64(1)).astype(bool)
    plain = (pairs * UNMIX) & PAIR_MASK
    begins, ends = (plain >> np.uint64(SLOT_BITS)).astype(np.int64), (plain & np.uint64(SLOTS - 1)).astype(np.int64)
    counts = [np.bincount(place[half == h], times[half == h], len(pairs)).astype(np.int64) for h in (False, True)]

    slots = np.stack([np.bincount(at, weights, SLOTS).astype(np.int64) for n in counts for at, weights in (
        (begins, n), (begins, n == 1), (begins, n == 2), (begins, n > 2), (ends, n > 0))])
    common = np.flatnonzero(counts[0] + counts[1] >= least)
    others = np.zeros((N_VALUES, len(common) + 1), np.int64)
    others[:2, :-1] = np.stack(counts)[:, common]
    others[:8, -1] = [np.count_nonzero(n == k) for n in counts for k in (1, 2, 3, 4)]
    keys = np.append(pairs[common] + np.uint64(PAIR_KEYS), np.uint64(LAST_KEY))
    out = [(SLOT_GROUPS + rows["range_no"][0].as_py() % SLOT_GROUPS, 0, 0, len(keys), pack(keys, *others))]
    for k, part in enumerate(np.split(slots, SLOT_GROUPS, axis=1)):
        used = np.flatnonzero(part.any(axis=0))
        out.append((k, 0, 0, len(used), pack(used + k * part.shape[1], *part[:, used])))
    return pa.Table.from_batches([as_batch(out, SHARE_ARROW)])


def add_tallies(rows: pa.Table) -> pa.Table:
    """One row for the sums of all values by their key."""
    keys, values = unpack_tallies(rows)
    found, place = np.unique(keys, return_inverse=True)
    sums = [np.bincount(place, v, len(found)) for v in values]
    return pa.Table.from_batches([as_batch([(0, 0, 0, len(found), pack(found, *sums))], SHARE_ARROW)])


def unpack_tallies(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    found = [np.stack(unpack(b, n, 1 + N_VALUES)) for b, n in zip(rows["body"].to_pylist(), rows["size"].to_pylist())]
    keys, *values = np.concatenate([np.zeros((1 + N_VALUES, 0), np.uint64), *found], axis=1)
    return keys, np.stack(values).astype(np.int64)


def discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """Discounts for counts of 0, 1, 2, and 3 or more, from the numbers of pairs that occur 1 to 4 times."""
    n1, n2, n3, n4 = (max(1, int(n)) for n in (n1, n2, n3, n4))
    y = n1 / (n1 + 2 * n2)
    found = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return [0.0, *(min(max(d, 0.1), k - 0.1) for k, d in enumerate(found, 1))]


class PairModel:
    """Interpolated modified Kneser-Ney costs, by either half of the corpus.

    Holds one entry for each slot and for each common pair; other pairs' counts are given when asked.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        sizes = values[:, keys == LAST_KEY].sum(axis=1)
        self.cuts = [np.array(discounts(*sizes[4 * h:4 * h + 4])) for h in (0, 1)]
        slots = np.zeros((N_VALUES, SLOTS), np.int64)
        slots[:, keys[keys < PAIR_KEYS].astype(np.int64)] = values[:, keys < PAIR_KEYS]
        self.totals = [slots[5 * h] for h in (0, 1)]
        self.shared = [(self.cuts[h][1:, None] * slots[5 * h + 1:5 * h + 4]).sum(axis=0) for h in (0, 1)]
        # A word that a half lacks shares the mass of half a pair for each word that it has.
        ends = [slots[5 * h + 4] for h in (0, 1)]
        words = max(1, np.count_nonzero(ends[0] + ends[1]))
        self.alone = [(np.maximum(n - 0.5, 0) + 0.5 * np.count_nonzero(n) / words) / n.sum() if n.any()
                      else np.full(SLOTS, 1 / words) for n in ends]
        common = (keys >= PAIR_KEYS) & (keys < LAST_KEY)
        order = np.argsort(keys[common])
        self.common = keys[common][order] - np.uint64(PAIR_KEYS)
        self.common_costs = self.costs(self.common, values[:2, common][:, order]).astype(np.uint16)

    def costs(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Costs of the pairs' second words after their first, for texts of either half, by the other's counts."""
        plain = (pairs * UNMIX) & PAIR_MASK
        begins, ends = (plain >> np.uint64(SLOT_BITS)).astype(np.int64), (plain & np.uint64(SLOTS - 1)).astype(np.int64)
        found = []
        for h in (1, 0):
            total, alone = self.totals[h][begins], self.alone[h][ends]
            kept = counts[h] - self.cuts[h][np.minimum(counts[h], 3)]
            chance = np.where(total > 0, (kept + alone * self.shared[h][begins]) / np.maximum(total, 1), alone)
            found.append(np.round(-LOG_UNIT * np.log(chance)).astype(np.int64))
        return np.stack(found)


def train(texts: DataFrame, ranges: int, least: int) -> PairModel:
    """The model of all ``texts``, which have ``text_key`` and ``text``. ``least`` makes a pair common."""
    def count(batches):
        for chunk in chunks(batches):
            half = (chunk.keys & 1).astype(np.uint64)[chunk.texts]
            found, times = np.unique(chunk.pairs << np.uint64(1) | half, return_counts=True)
            edges = range_edges(found >> np.uint64(1), ranges)
            yield as_batch([(k, least, 0, b - a, pack(found[a:b], times[a:b]))
                            for k, (a, b) in enumerate(zip(edges, edges[1:])) if a < b], SHARE_ARROW)

    tallies = texts.mapInArrow(count, SHARE).groupBy("range_no").applyInArrow(tally_range, SHARE)
    # One entry for each slot and common pair at most, whatever the size of the corpus.
    return PairModel(*unpack_tallies(tallies.groupBy("range_no").applyInArrow(add_tallies, SHARE).toArrow()))


def text_perplexities(docs: DataFrame, text_col: str = "text", range_bytes: int = RANGE_BYTES,
                      common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """``log_perplexity`` of each different text, by its ``text_key``, the text's hash.

    It is the cost of all words and marks, for each word with a letter or digit: so symbols between
    words add to it, however well they are foreseen. Texts without such words have none.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    text = F.col(quoted(text_col))
    texts = docs.where(text.isNotNull()).select(F.xxhash64(text).alias("text_key"), text.alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = 1 + size // range_bytes
    shared = spark.sparkContext.broadcast(train(texts, ranges, 1 + size // common_pairs))

    def deal(batches):
        """Each text's own row of sums, and its rarer pairs by their range."""
        model = shared.value
        for chunk in chunks(batches):
            n, half = len(chunk.keys), chunk.keys & 1
            place = np.searchsorted(model.common, chunk.pairs)
            known = np.append(model.common, ~np.uint64(0))[place] == chunk.pairs
            costs = model.common_costs[half[chunk.texts[known]], place[known]]
            sums = np.bincount(chunk.texts[known], costs, n)
            words = np.bincount(chunk.texts, chunk.words & np.uint64(1), n)
            name = xxhash.xxh64_intdigest(chunk.keys.tobytes()) >> 1
            rows = [(name % ranges, name, n, n, pack(chunk.keys.view(np.uint64), sums, words))]

            tagged = (chunk.texts << 1 | half[chunk.texts]).astype(np.uint64)[~known]
            found, times = np.unique(chunk.pairs[~known] << np.uint64(17) | tagged, return_counts=True)
            pairs, tagged = found >> np.uint64(17), found & np.uint64((1 << 17) - 1)
            edges = range_edges(pairs, ranges)
            rows += [(k, name, 0, b - a, pack(pairs[a:b], tagged[a:b], times[a:b]))
                     for k, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
            yield as_batch(rows, SHARE_ARROW)

    def score(rows: pa.Table) -> pa.Table:
        """Replace a range's pairs by what they cost each text."""
        rows = rows.to_pylist()
        out = [tuple(r.values()) for r in rows if r["n_texts"]]
        rows = [r for r in rows if not r["n_texts"]]
        if rows:
            pairs, tagged, times = (np.concatenate(c) for c in zip(*(unpack(r["body"], r["size"], 3) for r in rows)))
            different, place = np.unique(pairs, return_inverse=True)
            half = (tagged & np.uint64(1)).astype(np.int64)
            counts = np.bincount(place << 1 | half, times, 2 * len(different)).astype(np.int64).reshape(-1, 2).T
            costs = shared.value.costs(different, counts)[half, place] * times.astype(np.int64)
            end = 0
            for r in rows:
                start, end = end, end + r["size"]
                sums = np.bincount((tagged[start:end] >> np.uint64(1)).astype(np.int64), costs[start:end])
                used = np.flatnonzero(sums)
                out.append((r["range_no"], r["chunk"], 0, len(used), pack(used, sums[used])))
        return pa.Table.from_batches([as_batch(out, SHARE_ARROW)])

    def add_up(rows: pa.Table) -> pa.Table:
        """Each text's whole cost and number of words. Equal chunks share a name, and their sums."""
        rows = rows.to_pylist()
        own = [unpack(r["body"], r["size"], 3) for r in rows if r["n_texts"]]
        keys, cost, words = own[0][0].view(np.int64), sum(o[1] for o in own), sum(o[2] for o in own)
        for r in rows:
            if not r["n_texts"] and r["size"]:
                used, sums = unpack(r["body"], r["size"], 2)
                cost[used.astype(np.int64)] += sums
        return pa.table({"text_key": keys, "cost": cost.astype(np.int64), "words": words.astype(np.int64)})

    scored = texts.mapInArrow(deal, SHARE).groupBy("range_no").applyInArrow(score, SHARE)
    sums = scored.groupBy("chunk").applyInArrow(add_up, "text_key bigint, cost bigint, words bigint")
    return sums.groupBy("text_key").agg(
        F.try_divide(F.sum("cost"), LOG_UNIT * F.sum("words")).alias("log_perplexity"))
