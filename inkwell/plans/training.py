"""Training jobs: a run's classifier trained on its split, with checkpoints.

Everything a run produces lives below its output folder on shared storage:

* ``data``: the run's gathered split (features, labels), written once, by shard;
* ``state/epoch=<e>``: weights, optimiser moments and history after each
  epoch, so a stopped run resumes from its last finished epoch;
* ``checkpoint``: the best weights so far (strict improvement of
  validation accuracy, so the earliest of tied epochs wins);
* ``val_logits``: validation logits of the best weights, in the same layout
  as stored validation scores, ready for the evaluation jobs;
* ``history``: one row per epoch.
"""

from __future__ import annotations

import json
import math
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.operators import nets as N
from inkwell.operators import training as TR
from inkwell.plans.split import gather_pixels, resolve_run, run_drawings, sample_bound, split_for_run
from inkwell.session import job_dir

# Parts of the train split that are trained side by side, and their size from which on there are more of them.
SHARDS = 4
SHARD_ROWS = 20_000

DATA_SCHEMA = "drawing_id bigint, label_id int, features array<float>, split string, shard int"

HISTORY_SCHEMA = ("run_id string, epoch int, train_loss double, train_accuracy double, val_loss double, "
                  "val_accuracy double, learning_rate double, elapsed_sec double, is_checkpoint boolean")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def shard_count(n_train: int, batch_size: int, shards: int | None = None) -> int:
    """``shards``; by default ``SHARDS``, or more if these would hold over ``SHARD_ROWS`` rows each.

    So an epoch of a large run takes no longer while there are cores for its shards. A run too small
    to give every shard a full batch has fewer.
    """
    shards = shards or max(SHARDS, math.ceil(n_train / SHARD_ROWS))
    return max(1, min(shards, math.ceil(n_train / batch_size)))


def run_data(spark: SparkSession, root: str, run_id: str | None, out_dir: str, shards: int | None = None) -> DataFrame:
    """The run's split with features, written once below ``out_dir``, a folder for each split and shard.

    See :func:`shard_count` for the number of shards.
    """
    path = os.path.join(out_dir, "data")
    if not _exists(spark, os.path.join(path, "_SUCCESS")):
        opts, keys, _ = split_for_run(spark, root, run_id)
        keys = keys.checkpoint()
        shards = shard_count(keys.where("split = 'train'").count(), opts.batch_size, shards)
        rows = gather_pixels(run_drawings(spark, root, opts), keys, sample_bound(opts)).drop("pixels")
        (rows.withColumn("shard", F.pmod(F.xxhash64("drawing_id"), F.lit(shards)).cast("int"))
         .repartition("split", "shard").write.mode("overwrite").partitionBy("split", "shard").parquet(path))
    return spark.read.schema(DATA_SCHEMA).parquet(path)


def shard_numbers(rows: DataFrame) -> list[int]:
    return [r["shard"] for r in rows.select("shard").distinct().orderBy("shard").collect()]


def _latest_state(spark: SparkSession, out_dir: str):
    path = os.path.join(out_dir, "state")
    if not _exists(spark, path):
        return None
    row = spark.read.parquet(path).orderBy(F.desc("epoch")).limit(1).collect()
    return row[0] if row else None


def _save_state(spark: SparkSession, out_dir: str, epoch: int, state: dict, history: list, best: tuple) -> None:
    spark.createDataFrame(
        [(TR.state_to_bytes(state), json.dumps(history), float(best[0]),
          best[1] if best[1] is None else int(best[1]))],
        "state binary, history string, best_accuracy double, best_epoch int") \
        .write.mode("overwrite").parquet(os.path.join(out_dir, "state", f"epoch={epoch}"))


def train_run(spark: SparkSession, root: str, spec_name: str, out_dir: str | None = None,
              run_id: str | None = None, shards: int | None = None,
              stop_after_epoch: int | None = None) -> DataFrame:
    """Train (or resume) a run's classifier; returns its epoch history.

    The learning rate follows a cosine decay per epoch; the history logs the
    rate after the scheduler step (the next epoch's rate, 0 at the end).
    Train rows are dealt to ``shards`` once (see :func:`shard_count`); these train side by side and are
    averaged after each epoch, so the result depends on their number, never on the cluster.
    ``stop_after_epoch`` ends the job early, as a stopped run would; calling
    again with the same ``out_dir`` resumes after the last saved epoch.
    """
    opts = resolve_run(spark, root, run_id)
    out_dir = out_dir or job_dir(spark, f"train_{spec_name}/{opts.run_id}", root, shards)
    n_classes = len(opts.classes)
    spec = N.make_spec(spec_name, n_classes)
    data = run_data(spark, root, opts.run_id, out_dir, shards)
    train = data.where(F.col("split") == "train")
    numbers = shard_numbers(train)
    val = data.where(F.col("split") == "validation")

    saved = _latest_state(spark, out_dir)
    if saved is None:
        state, start, history, best = TR.initial_state(spec, opts.seed), 1, [], (-1.0, None)
    else:
        state = TR.state_from_bytes(saved["state"])
        start, history = saved["epoch"] + 1, json.loads(saved["history"])
        best = (saved["best_accuracy"], saved["best_epoch"])

    E, r = opts.epochs, opts.learning_rate
    for epoch in range(start, E + 1):
        if stop_after_epoch is not None and epoch > stop_after_epoch:
            break
        began = time.time()
        lr = r * (1 + math.cos(math.pi * (epoch - 1) / E)) / 2
        state, _, train_loss, train_acc = TR.train_epoch(
            spark, train, numbers, spec_name, n_classes, state, lr, opts.seed, epoch, opts.batch_size)
        scored = TR.score_rows(spark, val, spec_name, n_classes, state).checkpoint()
        val_loss, val_acc = TR.loss_accuracy(scored)
        improved = val_acc is not None and val_acc > best[0]
        if improved:
            best = (val_acc, epoch)
            TR.tensor_rows(spark, state["params"], opts.run_id, opts.classes) \
                .write.mode("overwrite").parquet(os.path.join(out_dir, "checkpoint"))
            scored.select(F.lit(opts.run_id).alias("run_id"), "drawing_id", "label_id", "logits") \
                .write.mode("overwrite").parquet(os.path.join(out_dir, "val_logits"))
        history.append({
            "run_id": opts.run_id, "epoch": epoch, "train_loss": train_loss, "train_accuracy": train_acc,
            "val_loss": val_loss, "val_accuracy": val_acc,
            "learning_rate": r * (1 + math.cos(math.pi * epoch / E)) / 2,
            "elapsed_sec": time.time() - began, "is_checkpoint": bool(improved)})
        _save_state(spark, out_dir, epoch, state, history, best)

    frame = spark.createDataFrame([tuple(h[k] for k in (
        "run_id", "epoch", "train_loss", "train_accuracy", "val_loss", "val_accuracy", "learning_rate",
        "elapsed_sec", "is_checkpoint")) for h in history], HISTORY_SCHEMA)
    frame.write.mode("overwrite").parquet(os.path.join(out_dir, "history"))
    return spark.read.parquet(os.path.join(out_dir, "history"))


def train_linear_softmax(spark: SparkSession, root: str, out_dir: str | None = None,
                         run_id: str | None = None) -> DataFrame:
    """Linear softmax classifier on a run's train split (checkable stand-in)."""
    return train_run(spark, root, "linear", out_dir, run_id)


def train_classifier_run(spark: SparkSession, root: str, out_dir: str | None = None,
                         run_id: str | None = None) -> DataFrame:
    """The three-stage convolutional classifier on a run's train split."""
    return train_run(spark, root, "cnn", out_dir, run_id)


def resume_training(spark: SparkSession, root: str, out_dir: str, spec_name: str = "cnn",
                    run_id: str | None = None) -> DataFrame:
    """Finish a stopped run from its last saved epoch; history continues."""
    return train_run(spark, root, spec_name, out_dir, run_id)


def checkpoint_model(spark: SparkSession, out_dir: str) -> DataFrame:
    """The best weights a training job saved (tensor rows)."""
    return spark.read.parquet(os.path.join(out_dir, "checkpoint"))
