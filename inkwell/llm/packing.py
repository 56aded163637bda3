"""Packing: token ids of all documents in sequences of one length with little padding.

Documents are cut at multiples of the sequence length. A histogram of the pieces' lengths is all
that the cutting-stock plan needs; its patterns are then dealt to the pieces by their rank among
pieces of like length, so no piece passes through the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkwell.llm.common import add_text_columns, quoted, table
from inkwell.llm.cutting_stock import plan_sequences
from inkwell.llm.token_codes import default_tokenizer, share_tokenizer

# Lengths are planned in units of so many tokens: 256 kinds of pieces for 2048 tokens.
UNIT = 8

# Pieces that are ranked in one task.
RANKED_TOGETHER = 20_000

PIECE = "start:bigint,length:bigint,ids:binary"


def cut_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None,
                  length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of every document's token ids, each document ended by ``end_id``.

    Gives ``id_col``, ``doc_tokens``, ``start``, ``length`` and ``short_ids``, the token ids as little-endian
    numbers of 16 bits if the whole vocabulary fits them, else of 32.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer or default_tokenizer())
    end, short = end_id.to_bytes(4, "little"), max(shared.value.largest_id, end_id) < 1 << 16

    def make():
        codes = shared.value.codes

        def compute(texts):
            totals, pieces = [], []
            for ids in codes.encode(texts):
                ids = np.frombuffer(ids + end, "<u4")
                totals.append(len(ids))
                stored = (ids.astype("<u2") if short else ids).tobytes()
                size = len(stored) // len(ids)
                pieces.append([{"start": at, "length": min(length, len(ids) - at), "ids": stored[size * at:size * (at + length)]}
                               for at in range(0, len(ids), length)])
            return totals, pieces
        return compute

    cut = add_text_columns(docs, text_col, make, f"doc_tokens bigint, pieces array<struct<{PIECE}>>", keep=[id_col])
    return cut.select(quoted(id_col), "doc_tokens", F.inline("pieces")).withColumnRenamed("ids", "short_ids")


def full_ids(pieces: DataFrame) -> DataFrame:
    """Replace ``short_ids`` by ``ids``, 32-bit numbers."""
    def make():
        return lambda stored, lengths: [[np.frombuffer(ids, f"<u{len(ids) // n}").astype("<u4").tobytes()
                                         for ids, n in zip(stored, lengths)]]

    return add_text_columns(pieces, "short_ids", make, "ids binary", ("length",), keep=[c for c in pieces.columns if c != "short_ids"])


def pack_pieces(pieces: DataFrame, id_col: str = "doc_id", length: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``length`` tokens.

    ``pieces`` has ``id_col``, ``start`` and ``length``, and should be checkpointed, as it is read twice.
    """
    size = (F.ceil(F.col("length") / UNIT) * UNIT).cast("int")
    spread = max(1, pieces.count() // RANKED_TOGETHER)
    keyed = pieces.withColumns({"size": size, "share": F.pmod(F.xxhash64(quoted(id_col), "start"), F.lit(spread))})
    shares = keyed.groupBy("size", "share").agg(F.count("*").alias("n")).checkpoint()
    histogram = shares.groupBy("size").agg(F.sum("n").alias("n")).orderBy("size").collect()
    plan = plan_sequences([r["size"] for r in histogram], [r["n"] for r in histogram], length)

    # Of each size, the pieces ranked from ``first`` on go to ``per_sequence`` places in each sequence.
    slots, sequence, taken = [], 0, dict.fromkeys((r["size"] for r in histogram), 0)
    for times, pattern in plan:
        for kind, n in pattern.items():
            slots.append((kind, taken[kind], taken[kind] + times * n, n, sequence))
            taken[kind] += times * n
        sequence += times
    slots = pieces.sparkSession.createDataFrame(
        slots, "size int, first bigint, behind bigint, per_sequence bigint, first_sequence bigint")

    before = Window.partitionBy("size").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.select("size", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    own = Window.partitionBy("size", "share").orderBy(quoted(id_col), "start")
    ranked = keyed.withColumn("own_rank", F.row_number().over(own) - 1).join(shares, ["size", "share"])
    ranked = ranked.withColumn("rank", F.col("earlier") + F.col("own_rank"))
    # The plan has a few rows for each of the sizes, whatever the number of pieces.
    placed = ranked.join(F.broadcast(slots), "size").where("rank >= first and rank < behind").withColumn(
        "sequence_id", F.col("first_sequence") + F.floor((F.col("rank") - F.col("first")) / F.col("per_sequence")))
    inside = Window.partitionBy("sequence_id").orderBy(quoted(id_col), "start", "rank", "size")
    end = F.sum("length").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    return placed.withColumn("offset", end - F.col("length")).select(*map(quoted, pieces.columns), "sequence_id", "offset")


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None,
                   length: int = 2048, end_id: int = 1) -> DataFrame:
    """One row for each piece of a document: its token ids, and its place in a sequence.

    ``ids`` holds little-endian 32-bit numbers; see :func:`cut_documents` and :func:`pack_pieces` for the
    other columns. Null and empty texts consist of
    the end token. Rows with equal ids are packed one by one. An empty table gives an empty result,
    and further columns are ignored.
    """
    pieces = cut_documents(docs, id_col, text_col, tokenizer, length, end_id)
    pieces = pieces.withColumn("piece_key", F.monotonically_increasing_id()).checkpoint()
    # Places are found without the ids, which are shuffled once, to meet them.
    narrow = pieces.select("piece_key", quoted(id_col), "start", "length").checkpoint()
    places = pack_pieces(narrow, id_col, length).select("piece_key", "sequence_id", "offset")
    return full_ids(pieces.join(places, "piece_key").drop("piece_key"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's token ids."""
    packed = pack_documents(table(spark, root, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
