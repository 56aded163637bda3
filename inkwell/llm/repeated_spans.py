"""Repeated passages: every byte that lies in a string of 200 bytes found twice anywhere is removed.

Every window of ``length`` bytes is filed under one short string inside it, its anchor, chosen by
hash, so equal windows have equal anchors. Consecutive windows with one anchor form a stretch. Spark counts
anchors and stretches. An anchor seen once proves its windows unique; copies of a stretch prove them
repeated. Different stretches around one anchor are gathered, and their common parts are found in a
suffix array.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.common import add_text_columns, quoted, small_or_shuffled, table
from inkwell.llm.suffix_array import suffix_array

# Windows whose anchors are found at a time.
STEP = 1 << 16

# Stretches are sorted as sequences of blocks of so many bytes, counted from their anchor.
BLOCK = 8

# Blocks sorted at a time, unless one anchor has more.
SORTED_TOGETHER = 1 << 16

# Different stretches of one anchor that are sorted in one task; with more, Spark counts each window.
MOST_STRETCHES = 4096


class Anchors:
    """Finds the stretches of a text: windows' starts, their anchors, and hashes of both."""

    def __init__(self, length: int):
        self.length, self.size = length, max(1, length // 4)
        odd = 0x9E3779B97F4A7C15
        with np.errstate(over="ignore"):
            self.powers = np.cumprod(np.full(STEP + length, odd, np.uint64))
            self.inverse = np.cumprod(np.full(STEP + length, pow(odd, -1, 1 << 64), np.uint64))

    def of_step(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each window the place of its anchor, and each anchor's hash by place."""
        n, size = len(data), self.size
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self.powers[:n], out=sums[1:])
        hashes = (sums[size:] - sums[:-size]) * self.inverse[:n - size + 1]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        # The least hash wins, and among equal ones the first place.
        least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
        width, reach = self.length - size + 1, 1
        while 2 * reach <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if reach < width:
            least = np.minimum(least[:reach - width], least[width - reach:])
        return (least & np.uint64(0xFFFFFFFF)).astype(np.int64), hashes

    def stretches(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Starts, anchors' places, anchors' hashes and whole stretches' hashes."""
        import xxhash

        windows = len(text) - self.length + 1
        if windows < 1:
            none = np.empty(0, np.int64)
            return none, none, none, none
        data = np.frombuffer(text, np.uint8).astype(np.uint64) if len(text) <= STEP else None
        starts, anchors, keys = [], [], []
        for at in range(0, windows, STEP):
            part = data if data is not None else np.frombuffer(text, np.uint8, min(STEP + self.length - 1, len(text) - at), at).astype(np.uint64)
            chosen, hashes = self.of_step(part)
            first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
            if anchors and anchors[-1][-1] == chosen[0] + at:
                first = first[1:]
            starts.append(first + at)
            anchors.append(chosen[first] + at)
            keys.append(hashes[chosen[first]])
            if not len(first):
                starts.pop(), anchors.pop(), keys.pop()
        starts, anchors, keys = map(np.concatenate, (starts, anchors, keys))
        digest, more = xxhash.xxh3_64_intdigest, self.length - 1
        ends = [*(starts[1:] + more).tolist(), len(text)]
        whole = np.fromiter((digest(text[a:b]) for a, b in zip(starts.tolist(), ends)), np.uint64, len(starts))
        return starts, anchors, keys.view(np.int64), whole.view(np.int64)


def runs(found: np.ndarray) -> list[dict]:
    """First and last index of each run of true values."""
    edges = np.flatnonzero(np.diff(np.r_[False, found, False].astype(np.int8))).reshape(-1, 2)
    return [{"first": a, "last": b - 1} for a, b in edges.tolist()]


def repeated_windows(pieces: list[bytes], anchors: list[int], groups: list[int], length: int) -> list[np.ndarray]:
    """For each piece, which of its windows some other piece of its group has too.

    Equal windows lie alike around their anchor, so they share whole blocks. A suffix array of all
    pieces' blocks finds the runs of blocks that occur twice; of the windows around them, the few bytes
    outside whole blocks are compared last.
    """
    shared = (length - BLOCK + 1) // BLOCK
    skipped = [a % BLOCK for a in anchors]
    blocks = [np.frombuffer(p, np.uint64, (len(p) - s) // BLOCK, s) for p, s in zip(pieces, skipped)]
    sizes = np.array([len(b) + 1 for b in blocks])
    ends = np.cumsum(sizes)
    # Each piece ends with a mark that is less than all blocks.
    symbols = np.zeros(ends[-1], np.int64)
    inside = np.ones(ends[-1], bool)
    inside[ends - 1] = False
    symbols[inside] = np.unique(np.concatenate(blocks), return_inverse=True)[1] + 1
    left = np.repeat(ends, sizes) - np.arange(ends[-1]) - 1

    order = suffix_array(symbols)
    one, other = order[:-1], order[1:]
    alike = (left[one] >= shared) & (left[other] >= shared)
    one, other = one[alike], other[alike]
    for k in range(shared):
        alike = symbols[one + k] == symbols[other + k]
        one, other = one[alike], other[alike]
    common = np.zeros(ends[-1], bool)
    common[one] = common[other] = True

    candidates, seen = [], Counter()
    for piece, skip, group, size, end in zip(pieces, skipped, groups, sizes.tolist(), ends.tolist()):
        first_block = -(-(np.arange(len(piece) - length + 1) - skip) // BLOCK)
        own = np.flatnonzero(common[end - size:end][first_block])
        candidates.append(own)
        seen.update((group, piece[w:w + length]) for w in own.tolist())
    found = []
    for piece, group, own in zip(pieces, groups, candidates):
        repeated = np.zeros(len(piece) - length + 1, bool)
        repeated[[w for w in own.tolist() if seen[group, piece[w:w + length]] > 1]] = True
        found.append(repeated)
    return found


RUNS = "key bigint, whole bigint, runs array<struct<first:int,last:int>>"


def runs_by_sorting(stretches: DataFrame, length: int) -> DataFrame:
    """Repeated windows of stretches ``key, whole, anchor, piece``, compared within each ``key``."""
    def solved(rows):
        pieces, anchors, keys, wholes = zip(*rows)
        found = repeated_windows(pieces, anchors, keys, length)
        return pa.RecordBatch.from_pylist(
            [{"key": k, "whole": w, "runs": runs(f)} for k, w, f in zip(keys, wholes, found) if f.any()], schema)

    schema = pa.schema([("key", pa.int64()), ("whole", pa.int64()),
                        ("runs", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))])

    def run(batches):
        waiting, size, last = [], 0, None
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("piece", "anchor", "key", "whole"))):
                if row[2] != last and size >= SORTED_TOGETHER:
                    yield solved(waiting)
                    waiting, size = [], 0
                last = row[2]
                waiting.append(row)
                size += len(row[0]) // BLOCK
        if waiting:
            yield solved(waiting)

    return stretches.repartition("key").sortWithinPartitions("key").mapInArrow(run, RUNS)


def runs_by_counting(stretches: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many different stretches: no task sees a whole group."""
    windows = stretches.select("key", "whole", "piece", F.explode(
        F.sequence(F.lit(0), F.octet_length("piece") - length)).alias("at"))
    windows = windows.select("key", "whole", "at", F.sha2(F.expr(f"substring(piece, at + 1, {int(length)})"), 256).alias("window"))
    twice = windows.groupBy("key", "window").count().where("count > 1").select("key", "window")
    return windows.join(twice, ["key", "window"]).groupBy("key", "whole").agg(
        F.collect_list(F.struct(F.col("at").alias("first"), F.col("at").alias("last"))).alias("runs"))


def packed_texts(docs: DataFrame, columns: dict[str, Column], text_col: str) -> DataFrame:
    """``columns`` of all rows, and their texts as they are shuffled: ``packed``, with ``size`` in bytes (null: -1).

    ``text_a`` and ``text_b`` are two 64-bit hashes that name the text.
    """
    text = F.col(quoted(text_col))
    named = docs.select(*(c.alias(name) for name, c in columns.items()), text.alias("text"), F.coalesce(F.octet_length(text), F.lit(-1)).alias("size"),
                        *(F.xxhash64(*salt, F.coalesce(text, F.lit(""))).alias(name) for name, salt in (("text_a", []), ("text_b", [F.lit(1)]))))

    def make():
        return lambda texts: [[pa.compress(t, "zstd", asbytes=True) for t in texts]]

    return add_text_columns(named, "text", make, "packed binary", keep=[*columns, "size", "text_a", "text_b"])


def unpacked(packed: bytes, size: int) -> bytes:
    return pa.decompress(packed, size, "zstd", asbytes=True) if size > 0 else b""


def wanted_pieces(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``key, whole, anchor, piece`` of each stretch listed in ``wanted``, read from its text."""
    def make():
        def compute(packed, sizes, starts, behinds):
            cut = []
            for text, begins, ends in zip(map(unpacked, packed, sizes), starts, behinds):
                cut.append([text[a:b + length - 1] for a, b in zip(begins, ends)])
            return [cut]
        return compute

    rows = texts.join(wanted, ["text_a", "text_b", "id"]).select(
        "packed", "size", "wanted", F.col("wanted.start").alias("starts"), F.col("wanted.behind").alias("behinds"))
    cut = add_text_columns(rows, "packed", make, "pieces array<binary>", ("size", "starts", "behinds"), keep=["wanted"])
    each = F.inline(F.arrays_zip("wanted", F.col("pieces").alias("piece")))
    return cut.select(each).select("wanted.key", "wanted.whole", (F.col("wanted.anchor") - F.col("wanted.start")).alias("anchor"), "piece")


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """``text_a, text_b, spans``: for each text, the ranges of bytes that lie in repeated strings.

    Texts are named as in :func:`packed_texts`; copies of a text have the same ranges. Ranges may overlap.
    """
    docs = docs.where(F.octet_length(quoted(text_col)) >= length)
    text, row_id = F.col(quoted(text_col)), F.xxhash64(quoted(id_col))

    def make():
        anchors = Anchors(length)

        def compute(texts):
            found = [anchors.stretches(t) for t in texts]
            return [len(t) for t in texts], *([f[k] for f in found] for k in range(4))
        return compute

    named = docs.select(row_id.alias("id"), text.alias("text"), F.xxhash64(text).alias("text_a"), F.xxhash64(F.lit(1), text).alias("text_b"))
    marked = add_text_columns(named, "text", make,
                              "size int, starts array<int>, anchors array<int>, keys array<bigint>, wholes array<bigint>",
                              keep=["id", "text_a", "text_b"])
    texts = marked.groupBy("text_a", "text_b").agg(F.count("*").alias("copies"), F.min("id").alias("id"), F.first(
        F.struct("size", "starts", "anchors", "keys", "wholes")).alias("own")).checkpoint()
    behind = F.concat(F.expr("slice(own.starts, 2, size(own.starts))"), F.array(F.col("own.size") - (length - 1)))
    cells = texts.select("text_a", "text_b", "id", "copies", F.inline(F.arrays_zip(
        F.col("own.starts").alias("start"), behind.alias("behind"), F.col("own.anchors").alias("anchor"),
        F.col("own.keys").alias("key"), F.col("own.wholes").alias("whole"))))

    keys = cells.groupBy("key").agg(F.sum("copies").alias("n"), (F.min("whole") != F.max("whole")).alias("differ"))
    cells = cells.join(small_or_shuffled(keys.where("n > 1").select("key", "differ").checkpoint(), 16), "key").checkpoint()

    # Each different stretch of a repeated anchor is read from one text.
    differing = cells.where("differ").groupBy("key", "whole").agg(F.sum("copies").alias("n"), F.min(
        F.struct("text_a", "text_b", "id", "start", "behind", "anchor")).alias("at")).checkpoint()
    wanted = differing.select("key", "whole", "at.*").groupBy("text_a", "text_b", "id").agg(
        F.collect_list(F.struct("key", "whole", "start", "behind", "anchor")).alias("wanted"))
    pieces = wanted_pieces(packed_texts(docs, {"id": row_id}, text_col), wanted, length)
    crowded = differing.groupBy("key").count().where(F.col("count") > MOST_STRETCHES).select("key").checkpoint()
    if crowded.isEmpty():
        found = runs_by_sorting(pieces, length)
    else:
        found = runs_by_sorting(pieces.join(crowded, "key", "left_anti"), length).union(
            runs_by_counting(pieces.join(crowded, "key", "left_semi"), length))

    # Stored, so that a stretch of very many texts can be split between tasks in the join below.
    known = differing.select("key", "whole", "n").join(found, ["key", "whole"], "left").where("n > 1 or runs is not null").checkpoint()
    all_windows = F.array(F.struct(F.lit(0).alias("first"), (F.col("behind") - F.col("start") - 1).alias("last")))
    partly = cells.where("differ").join(known, ["key", "whole"]).withColumn("runs", F.when(F.col("n") == 1, F.col("runs")).otherwise(all_windows))
    columns = ["text_a", "text_b", "start", "runs"]
    repeated = partly.select(columns).union(cells.where("not differ").withColumn("runs", all_windows).select(columns))
    span = F.struct((F.col("start") + F.col("first")).alias("begin"), (F.col("start") + F.col("last") + length).alias("end"))
    return repeated.select("text_a", "text_b", "start", F.inline("runs")).groupBy("text_a", "text_b").agg(
        F.collect_list(span).alias("spans"))


def without(text: bytes, begins: list[int], ends: list[int]) -> tuple[int, bytes]:
    """The number of separate ranges, and the text without them."""
    kept, at, n = [], 0, 0
    for begin, end in sorted(zip(begins, ends)):
        if begin > at or not n:
            kept.append(text[at:begin])
            n += 1
        at = max(at, end)
    kept.append(text[at:])
    return n, b"".join(kept)


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_bytes``, the text without repeated strings.

    A byte goes if it lies in a string of ``length`` UTF-8 bytes (16 at least) that also starts anywhere else,
    in the same text or another. All copies go, the first too. A cut may fall inside a character, so what
    is left is returned as bytes. Null texts count as empty and texts below ``length`` bytes stay whole;
    repeated rows are copies like any other. An empty table gives an empty result. Computed columns
    replace input columns of the same name; all others are kept.
    """
    if length < 2 * BLOCK:
        raise ValueError(f"length must be {2 * BLOCK} at least, not {length}")
    added = ["n_bytes", "n_removed", "n_spans", "kept_bytes"]
    names = [c for c in docs.columns if c.lower() not in added]
    others = [c for c in names if c != text_col]
    inner = {f"input_{k}": F.col(quoted(c)) for k, c in enumerate(others)}
    rows = packed_texts(docs, inner, text_col).join(repeated_spans(docs, id_col, text_col, length), ["text_a", "text_b"], "left")
    rows = rows.select(*inner, "packed", "size", F.col("spans.begin").alias("begins"), F.col("spans.end").alias("ends"))

    def make():
        def compute(packed, sizes, begins, ends):
            texts = [unpacked(t, size) for t, size in zip(packed, sizes)]
            cut = [without(t, b or [], e or []) for t, b, e in zip(texts, begins, ends)]
            return ([t.decode() if size >= 0 else None for t, size in zip(texts, sizes)], [len(t) for t in texts],
                    [len(t) - len(kept) for t, (_, kept) in zip(texts, cut)], [n for n, _ in cut], [kept for _, kept in cut])
        return compute

    done = add_text_columns(rows, "packed", make, "text string, n_bytes bigint, n_removed bigint, n_spans bigint, kept_bytes binary",
                            ("size", "begins", "ends"), keep=list(inner))
    return done.toDF(*others, text_col, *added).select(*map(quoted, [*names, *added]))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document lies in strings of 200 bytes that occur elsewhere, and a digest of the rest."""
    rest = remove_repeated_spans(table(spark, root, "documents").select("doc_id", "text"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
