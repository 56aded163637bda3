"""SimHash near-duplicates: exact search for fingerprints within a few bits, tile by tile.

Fingerprints within ``r`` bits agree on at least one of ``r + 1`` bands, so each is compared only
with those that share a band. Inside a band's group, tiles of fingerprints ordered by their
number of set bits are compared by exclusive-or and bit counts, and tile pairs whose numbers of
set bits lie further apart than ``r`` are skipped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.common import add_text_columns, quoted, table
from inkwell.llm.components import connected_components

TILE = 512

# Fingerprints compared in one group. Larger groups are dealt out in parts, each pair of parts once.
PART = 4096


def fingerprint(text: bytes, size: int) -> int:
    """A bit is set if it is in over half the hashes of the text's ``size``-word shingles."""
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - size + 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:n].tolist(), ends[min(size, len(words)) - 1:].tolist())
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, dtype=np.uint32)
    return sum(1 << k for k in np.flatnonzero(2 * counts > n).tolist())


def add_fingerprints(docs: DataFrame, text_col: str = "text", size: int = 4, keep: list[str] | None = None) -> DataFrame:
    """Add ``bits``, the 64-bit fingerprint as a signed number; texts without words have 0."""
    def make():
        return lambda texts: [np.array([fingerprint(t, size) for t in texts], np.uint64).view(np.int64).tolist()]

    return add_text_columns(docs, text_col, make, "bits bigint", keep=keep)


def linked_tiles(bits: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the index of its group's first member, groups being linked within ``bits``."""
    ones = np.bitwise_count(bits)
    order = np.argsort(ones, kind="stable")
    bits, ones = bits[order], ones[order].astype(int)
    parent = np.arange(len(bits))
    for a in range(0, len(bits), TILE):
        for b in range(a, len(bits), TILE):
            if ones[b] - ones[min(a + TILE, len(bits)) - 1] > radius:
                break
            i, j = np.nonzero(np.bitwise_count(bits[a:a + TILE, None] ^ bits[None, b:b + TILE]) <= radius)
            i, j = i + a, j + b
            while len(i):
                while (parent != parent[parent]).any():
                    parent = parent[parent]
                x, y = parent[i], parent[j]
                apart = x != y
                i, j, x, y = i[apart], j[apart], x[apart], y[apart]
                np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
    while (parent != parent[parent]).any():
        parent = parent[parent]
    first = np.empty(len(bits), np.int64)
    first[order] = order[parent]
    return first


def fingerprint_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links ``src, dst`` that connect all distinct fingerprints ``bits`` within ``radius`` bits.

    Each compared group gives one link less than its members at most, whatever the number of pairs.
    """
    edges = np.linspace(0, 64, radius + 2).astype(int).tolist()
    bands = F.array(*(F.struct(F.lit(k).alias("band"), F.shiftrightunsigned(F.shiftleft("bits", 64 - high), 64 - high + low)
                               .alias("value")) for k, (low, high) in enumerate(zip(edges, edges[1:]))))
    rows = fingerprints.select("bits", F.inline(bands))
    crowded = rows.groupBy("band", "value").count().where(F.col("count") > PART)
    crowded = crowded.select("band", "value", F.ceil(F.col("count") / (PART / 2)).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: p != part)
    pairs = F.transform(others, lambda p: F.least(p, part) * F.col("parts") + F.greatest(p, part))
    rows = rows.join(crowded, ["band", "value"], "left").select(
        "bits", "band", "value", F.explode(F.coalesce(pairs, F.array(F.lit(0)))).alias("pair"))
    rows = rows.select("bits", F.xxhash64("band", "value", "pair").alias("group"))

    def run(batches):
        rest_group, rest_bits = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            group = np.concatenate([rest_group, batch.column(1).to_numpy()])
            bits = np.concatenate([rest_bits, batch.column(0).to_numpy()])
            cuts = np.flatnonzero(group[1:] != group[:-1]) + 1
            last = cuts[-1] if len(cuts) else 0
            yield from linked(bits, [0, *cuts.tolist()] if len(cuts) else [])
            rest_group, rest_bits = group[last:], bits[last:]
        yield from linked(rest_bits, [0, len(rest_bits)])

    def linked(bits, cuts):
        src, dst = [], []
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 1:
                own = bits[a:b]
                first = linked_tiles(own.view(np.uint64), radius)
                joined = first != np.arange(b - a)
                src.append(own[joined])
                dst.append(own[first[joined]])
        if src:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(src)), pa.array(np.concatenate(dst))], ["src", "dst"])

    return rows.repartition("group").sortWithinPartitions("group").mapInArrow(run, "src bigint, dst bigint")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 4,
                          radius: int = 4) -> DataFrame:
    """``id_col``, ``bits`` and ``component_id`` (the group's smallest id) of every document.

    Documents are linked if the fingerprints of their ``size``-word shingles differ in at most
    ``radius`` bits, and groups are what links connect. Null, empty and wordless texts have fingerprint
    0, linked like any other. Rows with equal ids keep one row each. An empty table gives an empty
    result, and further columns are ignored.
    """
    marked = add_fingerprints(docs, text_col, size, keep=[id_col]).checkpoint()
    distinct = marked.groupBy("bits").agg(F.min(quoted(id_col)).alias("smallest")).checkpoint()
    groups = connected_components(fingerprint_links(distinct.select("bits"), radius))
    members = distinct.join(groups, distinct["bits"] == groups["node"], "left").select(
        "bits", "smallest", F.coalesce("component", "bits").alias("component"))
    names = members.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = members.join(names, "component").select("bits", "component_id")
    return marked.join(named, "bits").select(quoted(id_col), "bits", "component_id")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    found = near_duplicate_groups(table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
