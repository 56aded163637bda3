"""A training corpus from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, root)``, works on all documents that the stage before kept, and
returns documents with the same columns; the last returns the packed pieces instead. ``root`` is
the folder with the input tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.common import table
from inkwell.llm.decontamination import find_test_items
from inkwell.llm.line_dedup import drop_repeated_lines
from inkwell.llm.packing import pack_documents
from inkwell.llm.quality import judge_quality
from inkwell.llm.simhash import near_duplicate_groups
from inkwell.session import work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return judge_quality(docs).where("kept").select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines that an earlier document has, and documents of which nothing is left."""
    rest = drop_repeated_lines(docs).where(r"n_removed_lines = 0 or text rlike '\\S'")
    return rest.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    first = near_duplicate_groups(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def drop_test_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which at least one word in twenty stands in a benchmark passage."""
    return find_test_items(docs, table(spark, root, "benchmark")).where("not contaminated").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_test_items),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared folder and read again."""
    folder = work_dir(spark, f"corpus-{uuid.uuid4().hex}")
    docs = table(spark, root, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
