"""Token counts by the whole-token shortcut.

A vocabulary holds many strings that the tokenizer gives back as one token. They are found once,
by encoding the vocabulary itself; in the texts such words then count as one without any
merging, and only the rest is merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.common import add_text_columns, table
from inkwell.llm.token_codes import default_tokenizer, share_tokenizer


def count_tokens(docs: DataFrame, text_col: str = "text", tokenizer: str | None = None, limit: int = 2048,
                 keep: list[str] | None = None) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Counts are the tokenizer's own, without begin and end tokens. ``tokenizer`` is the path of a
    definition that lower-cases and drops white space (default: ``word_bpe_49k.json`` in
    TOKENIZER_DIR). Null and empty texts have no tokens; repeated rows are counted alike; an empty
    table gives an empty result. Computed columns replace input columns of the same name.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer or default_tokenizer())

    def make():
        codes = shared.value.codes
        return lambda texts: ([len(t) for t in texts], [len(ids) // 4 for ids in codes.encode(texts)])

    counted = add_text_columns(docs, text_col, make, "n_bytes bigint, n_tokens bigint", keep=keep)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 2048-token context."""
    return count_tokens(table(spark, root, "documents"), keep=["doc_id"])
