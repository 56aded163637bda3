"""Stored convolutional networks: loading, scoring, packages.

A stored network is a set of tensor rows with one ``checkpoint_id``. One network is small (about
100,000 values), so it is broadcast after a check of its size. When every network of a table is
scored, weights and images meet in a shuffle instead: nothing grows on the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.functions import scores as S
from inkwell.operators import nets as N
from inkwell.operators.models import MAX_MODEL_VALUES
from inkwell.operators.runs import run_parameter_table
from inkwell.operators.training import params_from_rows, score_rows
from inkwell.session import ensure_importable

# Images scored together by one task, so the size of a task does not depend on the size of a run.
BLOCK_IMAGES = 2048

SCORED = "checkpoint_id long, drawing_id long, label_id int, logits array<float>"


def load_network(checkpoints: DataFrame, checkpoint_id: int | None = None) -> tuple[list[str], dict[str, np.ndarray]]:
    """(class names, tensors) of one network, by default the one with the smallest id."""
    if checkpoint_id is None:
        checkpoint_id = checkpoints.agg(F.min("checkpoint_id")).first()[0]
    rows = checkpoints.where(F.col("checkpoint_id") == checkpoint_id).dropDuplicates(["tensor"])
    size = rows.agg(F.sum(F.size("values"))).first()[0]
    if not size:
        raise ValueError(f"no stored network {checkpoint_id}")
    if size > MAX_MODEL_VALUES:
        raise ValueError(f"network {checkpoint_id} holds {size} values, above the broadcast bound {MAX_MODEL_VALUES}")
    tensors = rows.select("class_names", "tensor", "shape", "values").collect()
    return list(tensors[0]["class_names"]), params_from_rows(tensors)


def _score_block(images: pd.DataFrame, tensors: pd.DataFrame) -> pd.DataFrame:
    """Logits of one block of a run's images under each of its networks."""
    scored = [pd.DataFrame(columns=["checkpoint_id", "drawing_id", "label_id", "logits"])]
    if len(images) and len(tensors):
        x = (np.stack(images["pixels"].to_numpy()) / 255.0).astype(np.float32)
        scored = []
        for checkpoint_id, rows in tensors.groupby("checkpoint_id"):
            params = params_from_rows(rows.to_dict("records"))
            logits = N.infer(N.CnnSpec(len(params["linear.bias"])), params, x)
            scored.append(images[["drawing_id", "label_id"]].assign(checkpoint_id=checkpoint_id, logits=list(logits)))
    return pd.concat(scored)[["checkpoint_id", "drawing_id", "label_id", "logits"]]


def score_checkpoints(keys: DataFrame, drawings: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Logits of every network for the drawings of its run.

    ``keys`` holds ``run_id, drawing_id, label_id``; ``drawings`` valid bitmaps, copies allowed.
    The drawings of a run are cut into blocks by a hash of their id, and the run's networks are
    sent to each block, so an image is sent once however many networks score it.
    """
    ensure_importable(keys.sparkSession)
    # Scoring costs far more than the bitmaps' bytes suggest, so partitions must not be merged by size.
    parts = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = (keys.groupBy("run_id").agg(F.ceil(F.count(F.lit(1)) / BLOCK_IMAGES).cast("int").alias("blocks"))
              .join(checkpoints.select("run_id").distinct(), "run_id"))
    images = (drawings.select("drawing_id", "pixels").join(keys, "drawing_id").dropDuplicates(["run_id", "drawing_id"])
              .join(blocks, "run_id")
              .select("run_id", F.pmod(F.xxhash64("drawing_id"), F.col("blocks")).cast("int").alias("block"),
                      "drawing_id", "label_id", "pixels")
              .repartition(parts, "run_id", "block"))
    tensors = (checkpoints.join(blocks, "run_id")
               .select(F.col("run_id").alias("run"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("part"),
                       "checkpoint_id", "tensor", "shape", "values")
               .repartition(parts, "run", "part"))
    return images.groupBy("run_id", "block").cogroup(tensors.groupBy("run", "part")).applyInPandas(_score_block, SCORED)


def checkpoint_accuracy(scored: DataFrame) -> DataFrame:
    """Per network: scored rows, right ones, accuracy and mean cross-entropy."""
    z = S.with_softmax_parts(scored.withColumn("z", S.as_double(F.col("logits"))), "z")
    loss = S.logsumexp_from_parts() - F.element_at("z", F.col("label_id") + 1)
    return (z.groupBy("checkpoint_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(S.argmax(F.col("z")) == F.col("label_id")).alias("n_correct"), F.avg(loss).alias("val_loss"))
            .withColumn("val_accuracy", F.col("n_correct") / F.col("n_rows")))


def exact_text(values: Column) -> Column:
    """Text that differs whenever two float arrays differ, also in the sign of a zero."""
    return F.to_json(values)


def write_packages(checkpoints: DataFrame, accuracy: DataFrame, runs: DataFrame, path: str) -> DataFrame:
    """Write networks ready for serving, and return them as read back.

    Each tensor row carries the network's classes, epoch, validation accuracy and its run's
    parameters. ``accuracy`` (``checkpoint_id, accuracy``) names the networks to package. They lie
    in one table in the order of their ids, so loading one skips the others. A tensor that comes
    back changed is an error.
    """
    parameters = run_parameter_table(runs).groupBy("run_id").agg(
        F.map_from_entries(F.collect_list(F.struct("parameter", "value"))).alias("parameters"))
    chosen = checkpoints.join(accuracy, "checkpoint_id")
    (chosen.join(parameters, "run_id", "left")
     .select("checkpoint_id", "run_id", "epoch", "accuracy", "parameters", "class_names", "tensor", "shape", "values")
     .repartitionByRange("checkpoint_id").sortWithinPartitions("checkpoint_id", "tensor")
     .write.mode("overwrite").parquet(path))
    packages = checkpoints.sparkSession.read.parquet(path)
    facts = ["checkpoint_id", "class_names", "tensor", "shape", exact_text(F.col("values")).alias("text")]
    changed = chosen.select(*facts).join(packages.select(*facts), ["checkpoint_id", "class_names", "tensor", "shape", "text"],
                                         "left_anti").select("checkpoint_id", "tensor").first()
    if changed:
        raise ValueError(f"tensor {changed['tensor']} of network {changed['checkpoint_id']} changed in its package")
    return packages


def score_images(spark: SparkSession, rows: DataFrame, params: dict[str, np.ndarray], keep: list[str]) -> DataFrame:
    """``keep`` and the network's ``logits`` for rows with ``features`` (784 values from 0 to 1)."""
    return score_rows(spark, rows, "cnn", len(params["linear.bias"]), {"params": params, "m": {}, "v": {}, "t": 0}, tuple(keep))
