"""Stored linear softmax models: loading, scoring, class mappings, packages.

A model is a handful of tensor rows (``weight`` of shape [C, 784] and
``bias`` of shape [C]). Its size is checked before it is loaded on the
driver and broadcast; scoring then runs as an Arrow UDF, one
matrix product per batch, with the model read once per executor.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkwell.functions import scores as S
from inkwell.operators.common import computed_once
from inkwell.operators.pixels import SIZE
from inkwell.session import ensure_importable
from inkwell.sources.tables import LINEAR_MODELS

# Upper bound on the values a scorer may broadcast (about 400 MB as float64).
MAX_MODEL_VALUES = 50_000_000


class LinearModels:
    """Broadcast weights of one or more linear models, keyed by model_id."""

    def __init__(self, spark: SparkSession, tensors: dict[int, tuple[list[str], np.ndarray, np.ndarray]]):
        ensure_importable(spark)
        self.class_names = {m: names for m, (names, _, _) in tensors.items()}
        self._bc = spark.sparkContext.broadcast(
            {m: (w.astype(np.float64), b.astype(np.float64)) for m, (_, w, b) in tensors.items()})

    @classmethod
    def load(cls, spark: SparkSession, models: DataFrame, model_ids: list[int] | None = None,
             max_values: int = MAX_MODEL_VALUES) -> "LinearModels":
        """Collect the tensors of ``model_ids`` (default: all) after a size check."""
        if model_ids is not None:
            models = models.where(F.col("model_id").isin(model_ids))
        models = models.dropDuplicates(["model_id", "tensor"])
        total = models.agg(F.sum(F.size("values")).alias("n")).first()["n"] or 0
        if total > max_values:
            raise ValueError(f"models hold {total} values, above the broadcast bound {max_values}")
        tensors: dict[int, dict] = {}
        for r in models.select("model_id", "class_names", "tensor", "shape", "values").collect():
            t = tensors.setdefault(r["model_id"], {"names": list(r["class_names"])})
            t[r["tensor"]] = np.asarray(r["values"], dtype=np.float32).reshape(r["shape"])
        out = {}
        for m, t in tensors.items():
            if "weight" not in t or "bias" not in t:
                raise ValueError(f"model {m} lacks a weight or bias tensor")
            out[m] = (t["names"], t["weight"], t["bias"])
        return cls(spark, out)

    def logits_udf(self, scale: float = 1.0):
        """Arrow UDF (model_id, values array) -> logits array<double>, of the values divided by ``scale``.

        Rows of one Arrow batch are scored with one matrix product per model, and images are
        views of the batch; unknown models give null.
        """
        bc = self._bc

        @F.arrow_udf(T.ArrayType(T.DoubleType()))
        def logits(model_id: pa.Array, values: pa.Array) -> pa.Array:
            found, sizes = [], np.full(len(values), -1)
            for m in model_id.unique().to_pylist():
                if m in bc.value:
                    w, b = bc.value[m]
                    own = pc.fill_null(pc.equal(model_id, m), False).to_numpy(zero_copy_only=False)
                    x = image_rows(values if own.all() else values.filter(pa.array(own)), w.shape[1])
                    found.append((own, row_logits(x, w, b, scale=scale)))
                    sizes[own] = len(b)
            ends = np.concatenate([[0], np.cumsum(np.maximum(sizes, 0))])
            flat = np.empty(ends[-1])
            for own, z in found:
                flat[ends[:-1][own][:, None] + np.arange(z.shape[1])] = z
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat), mask=pa.array(sizes < 0))
        return logits

    def names_frame(self, spark: SparkSession) -> DataFrame:
        """``model_id, label_id, class_name`` of every loaded model."""
        rows = [(m, i, c) for m, names in self.class_names.items() for i, c in enumerate(names)]
        return spark.createDataFrame(rows, "model_id long, label_id int, class_name string")


def image_rows(images: pa.ListArray, width: int) -> np.ndarray:
    """Images as rows of one matrix, null values as NaN; another number of values is an error."""
    if images.null_count or pc.any(pc.not_equal(pc.list_value_length(images), width)).as_py():
        raise ValueError(f"an image does not have {width} values")
    return images.flatten().to_numpy(zero_copy_only=False).reshape(len(images), width)


@F.arrow_udf(T.FloatType())
def largest_value(images: pa.Array) -> pa.Array:
    """Each image's largest value apart from NaN, null if there is none."""
    return pa.array(np.fmax.reduce(image_rows(images, SIZE), axis=1), from_pandas=True)


def row_logits(x: np.ndarray, w: np.ndarray, b: np.ndarray, block: int = 128, scale: float = 1.0) -> np.ndarray:
    """z = w . (x / scale) + b per row, by matrix products of one fixed shape.

    A product may round differently when other numbers of rows share it, so the last block is filled
    up with zeros: a row's logits then do not depend on how rows were batched (stream or batch).
    """
    out = np.empty((x.shape[0], w.shape[0]), dtype=np.float64)
    for start in range(0, x.shape[0], block):
        part = x[start:start + block].astype(np.float64) / scale
        full = part if len(part) == block else np.concatenate([part, np.zeros((block - len(part), x.shape[1]))])
        out[start:start + block] = (full @ w.T)[:len(part)] + b
    return out


def features_float(pixels: Column) -> Column:
    """x = pixel / 255 rounded to float32, as the model's input."""
    return F.transform(pixels, lambda x: (x.cast("double") / 255.0).cast("float"))


def with_predictions(df: DataFrame, logits_col: str = "logits") -> DataFrame:
    """Add ``pred_id`` (lowest label on ties), probabilities and confidence.

    NaN logits give label 0 and NaN probabilities. Logits, their maximum and sum are computed once for
    each row: a filter on the results would otherwise repeat them for every class.
    """
    scored = computed_once(S.with_softmax_parts(computed_once(df.withColumn("_z", F.col(logits_col))), "_z", "_p"))
    all_nan = F.forall("_z", lambda v: F.isnan(v))
    pred = F.when(all_nan, F.lit(0)).otherwise(S.argmax(F.col("_z")))
    return (scored.withColumn("pred_id", pred.cast("int"))
            .withColumn("probabilities", S.softmax_from_parts("_z", "_p"))
            .withColumn("confidence", F.array_max("probabilities"))
            .drop("_z", "_p_max", "_p_sum"))


def class_mapping_json(models: DataFrame) -> DataFrame:
    """Each model's class list as name->id and id->name maps."""
    per_model = models.groupBy("model_id").agg(F.first("class_names").alias("class_names"))
    ids = F.sequence(F.lit(0), F.size("class_names") - 1)
    return per_model.select(
        "model_id", "class_names",
        F.map_from_arrays("class_names", ids).alias("label_to_id"),
        F.map_from_arrays(F.transform(ids, lambda i: i.cast("string")), "class_names").alias("id_to_label"))


SIGNATURE = {
    "inputs": [{"name": "pixels", "type": "array<double>", "shape": [-1, 784]}],
    "outputs": [{"name": "predicted_label_id", "type": "int"},
                {"name": "predicted_class", "type": "string"},
                {"name": "confidence", "type": "double"},
                {"name": "probabilities", "type": "array<double>"}],
}


def export_package(spark: SparkSession, models: DataFrame, model_id: int, path: str) -> str:
    """Write one model as a package folder and return its path.

    ``tensors`` (Parquet: tensor, shape, values with model name and creation
    time), ``class_mapping`` (UTF-8 JSON) and ``signature`` (JSON with an
    all-zero 784-value input example).
    """
    rows = models.where(F.col("model_id") == model_id).dropDuplicates(["tensor"])
    rows.select("model_id", "model_name", "created_at", "class_names", "tensor", "shape", "values") \
        .write.mode("overwrite").parquet(os.path.join(path, "tensors"))
    (class_mapping_json(rows).coalesce(1).write.mode("overwrite")
     .option("encoding", "UTF-8").json(os.path.join(path, "class_mapping")))
    signature = dict(SIGNATURE, input_example={"pixels": [0.0] * 784})
    spark.createDataFrame([(model_id, json.dumps(signature))], "model_id long, signature string") \
        .coalesce(1).write.mode("overwrite").json(os.path.join(path, "signature"))
    return path


def read_package(spark: SparkSession, path: str) -> DataFrame:
    """Tensor rows of a package, in the stored model table's layout."""
    return spark.read.schema(LINEAR_MODELS).parquet(os.path.join(path, "tensors"))
