"""Nearest-centroid classification: a baseline showing the data is learnable.

Centroids are position-wise means of the train features per label,
computed by exploding pixels into (label, position) cells and averaging
with partial aggregation. The C x 784 centroid matrix is bounded by the
run's class list; it is collected and broadcast, and validation rows are
classified in Arrow batches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkwell.session import ensure_importable

# Upper bound on centroid values that may be broadcast.
MAX_CENTROID_VALUES = 50_000_000


def centroids(train: DataFrame, features: str = "x") -> DataFrame:
    """``label_id, centroid array<double>`` for labels with train rows."""
    cells = (train.select("label_id", F.posexplode(features).alias("pos", "v"))
             .groupBy("label_id", "pos").agg(F.avg("v").alias("mean")))
    return (cells.groupBy("label_id")
            .agg(F.array_sort(F.collect_list(F.struct("pos", "mean"))).alias("cells"))
            .select("label_id", F.transform("cells", lambda c: c["mean"]).alias("centroid")))


def nearest_centroids(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """For each row the index of the nearest centroid, the first one on ties.

    One matrix product finds it; where several are closer to each other than the product's rounding, their
    distances are computed in full.
    """
    rough = (c * c).sum(axis=1) - 2 * (x @ c.T)
    best = rough.argmin(axis=1)
    close = rough <= rough.min(axis=1, keepdims=True) + 1e-6
    for row in np.flatnonzero(close.sum(axis=1) > 1):
        among = np.flatnonzero(close[row])
        best[row] = among[((x[row] - c[among]) ** 2).sum(axis=1).argmin()]
    return best


def classify(spark: SparkSession, rows: DataFrame, cents: DataFrame, features: str = "x") -> DataFrame:
    """Add ``predicted_label_id``: nearest centroid, the lowest label on ties."""
    ensure_importable(spark)
    size = cents.agg(F.sum(F.size("centroid"))).first()[0] or 0
    if size > MAX_CENTROID_VALUES:
        raise ValueError(f"{size} centroid values exceed the broadcast bound")
    got = sorted(cents.collect(), key=lambda r: r["label_id"])
    labels = np.asarray([r["label_id"] for r in got], dtype=np.int64)
    matrix = np.asarray([r["centroid"] for r in got], dtype=np.float64)
    bc = spark.sparkContext.broadcast((labels, matrix))

    @F.pandas_udf(T.IntegerType())
    def nearest(x: pd.Series) -> pd.Series:
        labs, cm = bc.value
        if len(labs) == 0:
            return pd.Series([None] * len(x), dtype="Int32")
        xs = np.stack([np.asarray(v, dtype=np.float64) for v in x])
        return pd.Series(labs[nearest_centroids(xs, cm)].astype(np.int32))

    return rows.withColumn("predicted_label_id", nearest(F.col(features)))
