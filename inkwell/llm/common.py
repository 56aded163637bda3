"""Shared plumbing of the text operators: reading tables and adding columns computed from texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from inkwell.session import ensure_importable


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


#: Bytes of texts that a worker holds as Python objects at a time.
PART_BYTES = 8 << 20


def parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch of about ``PART_BYTES`` each."""
    rows = max(1, batch.num_rows * PART_BYTES // max(1, batch.nbytes))
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def add_text_columns(df: DataFrame, text_col: str, make: Callable[[], Callable], schema: str,
                     extra: tuple[str, ...] = (), keep: list[str] | None = None) -> DataFrame:
    """``df`` with columns computed in Python from ``text_col``, one Arrow batch at a time.

    ``make`` runs once per task and returns a function that takes the batch's texts (UTF-8
    bytes, null as empty) and the Python lists of the ``extra`` columns, and returns one list
    per field of ``schema``. A computed column replaces an input column of the same name.
    ``keep`` names the input columns to pass on (default: all).
    """
    ensure_importable(df.sparkSession)
    added = _parse_datatype_string(schema)
    names = added.fieldNames()
    kept = [c for c in (df.columns if keep is None else keep) if c not in names]
    types = [to_arrow_type(f.dataType) for f in added]
    read = list(dict.fromkeys([*kept, text_col, *extra]))

    def run(batches):
        compute = make()
        for batch in chain.from_iterable(map(parts, batches)):
            column = batch.column(read.index(text_col))
            binary = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
            texts = [t or b"" for t in column.cast(binary).to_pylist()]
            new = compute(texts, *(batch.column(read.index(c)).to_pylist() for c in extra))
            yield pa.RecordBatch.from_arrays(
                [batch.column(read.index(c)) for c in kept]
                + [v if isinstance(v, pa.Array) else pa.array(v, t) for v, t in zip(new, types)],
                names=[*kept, *names])

    fields = {f.name: f for f in df.schema}
    out = StructType([*(StructField(c, fields[c].dataType) for c in kept), *added])
    return df.select(*map(quoted, read)).mapInArrow(run, out)


#: Most bytes of a table that is sent to every executor whole.
BROADCAST_BYTES = 32 << 20


def small_or_shuffled(df: DataFrame, row_bytes: int) -> DataFrame:
    """``df``, marked for a broadcast join if its counted rows fit ``BROADCAST_BYTES``.

    A larger table is left to a shuffled join. Pass a checkpointed table, as it is counted here.
    """
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df
