"""Input layouts of images: flat, 28 x 28, 1 x 28 x 28, or wide pixel columns.

``coerce_pixels`` picks the layout from the schema the way a scoring
service receives it: a ``pixels`` column if there is one; else exactly 784
columns named ``pixel_<digits>``, ordered by their numeric suffix (so
``pixel_10`` follows ``pixel_9``); else every non-key column by position.
``validate_shape`` accepts one image as (784), (28, 28) or (1, 28, 28) and
either fails on anything else or sets it aside with a reason.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SIDE = 28
SIZE = SIDE * SIDE
_WIDE = re.compile(r"^pixel_([0-9]+)$")


def _depth(dtype: T.DataType) -> int:
    d = 0
    while isinstance(dtype, T.ArrayType):
        dtype = dtype.elementType
        d += 1
    return d


def coerce_pixels(df: DataFrame, keys: tuple[str, ...] = (), size: int = SIZE) -> DataFrame:
    """Add ``pixels`` as floats, whatever the input layout."""
    if "pixels" in df.columns:
        depth = _depth(df.schema["pixels"].dataType)
        return df.withColumn("pixels", F.col("pixels").cast("array<" * depth + "float" + ">" * depth))
    candidates = [c for c in df.columns if c not in keys]
    wide = [c for c in candidates if _WIDE.match(c)]
    if len(wide) == size:
        ordered = sorted(wide, key=lambda c: (int(_WIDE.match(c).group(1)), c))
    else:
        ordered = candidates
    return df.select(*keys, F.array(*[F.col(c).cast("float") for c in ordered]).alias("pixels"))


def shape_problem(pixels: Column, dtype: T.DataType) -> Column:
    """Null for (784), (28, 28) and (1, 28, 28) images, else the reason."""
    depth = _depth(dtype)
    if depth == 1:
        ok = F.size(pixels) == SIZE
    elif depth == 2:
        ok = (F.size(pixels) == SIDE) & F.forall(pixels, lambda r: F.size(r) == SIDE)
    elif depth == 3:
        ok = ((F.size(pixels) == 1)
              & F.forall(pixels, lambda p: (F.size(p) == SIDE) & F.forall(p, lambda r: F.size(r) == SIDE)))
    else:
        return F.lit(f"unsupported nesting depth {depth}")
    return (F.when(pixels.isNull(), F.lit("null"))
             .when(~F.coalesce(ok, F.lit(False)), F.lit("shape")))


def flat_pixels(pixels: Column, dtype: T.DataType) -> Column:
    for _ in range(_depth(dtype) - 1):
        pixels = F.flatten(pixels)
    return pixels


def validate_shape(df: DataFrame, col: str = "pixels", on_error: str = "raise") -> DataFrame:
    """Flatten accepted images to 784 values; ``on_error`` 'raise' fails on
    the first bad image, 'quarantine' keeps the row with a ``shape_error``."""
    dtype = df.schema[col].dataType
    problem = shape_problem(F.col(col), dtype)
    if on_error == "raise":
        checked = F.when(problem.isNull(), flat_pixels(F.col(col), dtype)).otherwise(
            F.raise_error(F.concat(F.lit("bad image shape: "), problem)))
        return df.withColumn(col, checked)
    out = df.withColumn("shape_error", problem)
    return out.withColumn(col, F.when(F.col("shape_error").isNull(), flat_pixels(F.col(col), dtype)))


def reshape_pixels(pixels: Column, shape: str = "grid") -> Column:
    """Flat row-major -> 'grid' (28 x 28) or 'channels' (1 x 28 x 28)."""
    grid = F.transform(F.sequence(F.lit(0), F.lit(SIDE - 1)), lambda r: F.slice(pixels, r * SIDE + 1, SIDE))
    return F.array(grid) if shape == "channels" else grid


def encode_labels(df: DataFrame, labels: DataFrame, name_col: str = "class_name") -> DataFrame:
    """Add ``label_id`` from a label dictionary; an unknown name is an error.

    The dictionary is one run's class list, bounded by that list, so it is
    broadcast.
    """
    joined = df.join(F.broadcast(labels.select(F.col("class_name").alias(name_col), "label_id")), name_col, "left")
    return joined.withColumn("label_id", F.when(F.col("label_id").isNotNull(), F.col("label_id")).otherwise(
        F.raise_error(F.concat(F.lit("unknown class: "), F.coalesce(F.col(name_col), F.lit("null"))))))
