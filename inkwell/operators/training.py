"""Data-parallel training of a classifier spec on Spark.

One epoch is one Spark job. Train rows belong to fixed shards, each stored in files of its own and read
by one task, so no image is shuffled after the data was written. Every epoch a shard puts its rows in a
new seeded order, cuts them into batches and runs these with mini-batch AdamW inside ``mapInPandas``,
starting from the broadcast weights. The shards' weights and moments are averaged by row count,
tensor by tensor on the executors (local training with model averaging), so the driver receives
one model however many shards there are. With one shard this is plain sequential mini-batch training.

Rows stream through a task one mini-batch at a time, so a shard never holds
more than one batch of images in memory besides the sort, which spills to disk.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkwell.functions import scores as S
from inkwell.operators import nets as N
from inkwell.session import ensure_importable

# One row for each shard and tensor; the shard's statistics come with each of them.
SHARD_SCHEMA = "tensor string, shard int, rows long, loss_sum double, correct long, steps int, state binary"


def initial_state(spec, seed: int) -> dict:
    params = spec.init(seed)
    skip = spec.buffers()
    return {"params": params, "m": N.zeros_like(params, skip), "v": N.zeros_like(params, skip), "t": 0}


def state_to_bytes(state: dict) -> bytes:
    arrays = {f"p/{k}": a for k, a in state["params"].items()}
    arrays.update({f"m/{k}": a for k, a in state["m"].items()})
    arrays.update({f"v/{k}": a for k, a in state["v"].items()})
    arrays["t"] = np.asarray(state["t"], dtype=np.int64)
    return N.pack(arrays)


def state_from_bytes(blob: bytes) -> dict:
    arrays = N.unpack(blob)
    out = {"params": {}, "m": {}, "v": {}, "t": int(arrays.pop("t"))}
    for key, a in arrays.items():
        kind, name = key.split("/", 1)
        out[{"p": "params", "m": "m", "v": "v"}[kind]][name] = a
    return out


def _shard_trainer(spec_name: str, n_classes: int, state_bc, lr: float, seed: int, epoch: int, batch_size: int):
    """Train on the rows of one shard, in the order they come."""
    def train(frames):
        spec = N.make_spec(spec_name, n_classes)
        state, rows, loss_sum, correct, steps, shard = None, 0, 0.0, 0, 0, None
        for shard, images, labels in fixed_batches(frames, batch_size):
            state = state or state_from_bytes(state_bc.value)
            rng = np.random.default_rng([seed, epoch, shard, steps])
            z, cache = spec.forward(state["params"], images, train=True, rng=rng)
            loss, _, dz = N.softmax_cross_entropy(z, labels)
            grads = spec.backward(state["params"], cache, dz)
            state["t"] += 1
            N.adamw_step(state["params"], grads, state["m"], state["v"], state["t"], lr)
            rows, steps = rows + len(labels), steps + 1
            loss_sum += float(loss.sum())
            correct += int((z.argmax(axis=1) == labels).sum())
        if state:
            yield pd.DataFrame([(f"{part}/{name}", shard, rows, loss_sum, correct, steps, N.pack({"a": array}))
                                for part in ("params", "m", "v") for name, array in state[part].items()],
                               columns=["tensor", "shard", "rows", "loss_sum", "correct", "steps", "state"])
    return train


def fixed_batches(frames, size: int):
    """``(shard, images, labels)`` of ``size`` rows each, the last one perhaps shorter."""
    shard, images, labels = None, [], []
    for frame in frames:
        for shard, image, label in zip(frame["shard"], frame["features"], frame["label_id"]):
            images.append(image)
            labels.append(label)
            if len(labels) == size:
                yield int(shard), np.stack(images).astype(np.float32), np.asarray(labels, np.int64)
                images, labels = [], []
    if labels:
        yield int(shard), np.stack(images).astype(np.float32), np.asarray(labels, np.int64)


def average_tensor(shards: pd.DataFrame) -> pd.DataFrame:
    """One tensor's row-weighted average over all shards, with their summed statistics."""
    shards = shards.sort_values("shard")
    total = shards["rows"].sum()
    mean = sum(N.unpack(blob)["a"].astype(np.float64) * (rows / total) for blob, rows in zip(shards["state"], shards["rows"]))
    return pd.DataFrame([(shards["tensor"].iloc[0], 0, total, shards["loss_sum"].sum(), shards["correct"].sum(),
                          shards["steps"].max(), N.pack({"a": np.asarray(mean, np.float32)}))], columns=shards.columns)


def shard_orders(train: DataFrame, shards: list[int], seed: int, epoch: int) -> DataFrame:
    """All shards' rows, each shard in one partition and in the epoch's own order; nothing is shuffled.

    ``train`` is stored in folders by ``shard``, so each part reads its own files only.
    """
    order = [F.xxhash64(F.lit(seed), F.lit(epoch), F.col("drawing_id")), "drawing_id"]
    parts = [train.where(F.col("shard") == s).coalesce(1).sortWithinPartitions(*order) for s in shards]
    # A union of single partitions alone would put all of them into one; a scan without files keeps them apart.
    parts.append(train.where("shard < 0"))
    return reduce(DataFrame.union, parts).select("shard", "features", "label_id")


def train_epoch(spark: SparkSession, train: DataFrame, shards: list[int], spec_name: str, n_classes: int, state: dict,
                lr: float, seed: int, epoch: int, batch_size: int):
    """Run one epoch; returns (new state, rows, mean loss, accuracy)."""
    if not shards:
        return state, 0, float("nan"), float("nan")
    ensure_importable(spark)
    bc = spark.sparkContext.broadcast(state_to_bytes(state))
    rows = shard_orders(train, shards, seed, epoch)
    trained = rows.mapInPandas(_shard_trainer(spec_name, n_classes, bc, lr, seed, epoch, batch_size), SHARD_SCHEMA)
    results = trained.groupBy("tensor").applyInPandas(average_tensor, SHARD_SCHEMA).collect()
    bc.unpersist()
    new_state = {"params": {}, "m": {}, "v": {}, "t": state["t"] + results[0]["steps"]}
    for r in results:
        part, name = r["tensor"].split("/", 1)
        new_state[part][name] = N.unpack(r["state"])["a"]
    n = results[0]["rows"]
    return new_state, n, results[0]["loss_sum"] / n, results[0]["correct"] / n


def _scorer(spec_name: str, n_classes: int, state_bc):
    def score(batches):
        spec = N.make_spec(spec_name, n_classes)
        params = state_from_bytes(state_bc.value)["params"]
        for batch in batches:
            if batch.num_rows == 0:
                continue
            *kept, features = batch.columns
            # A view of the batch: images are not copied.
            x = features.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            z = N.infer(spec, params, x.astype(np.float32, copy=False))
            ends = pa.array(np.arange(0, z.size + 1, z.shape[1], dtype=np.int32))
            logits = pa.ListArray.from_arrays(ends, pa.array(z.reshape(-1)))
            yield pa.RecordBatch.from_arrays([*kept, logits], names=[*batch.schema.names[:-1], "logits"])
    return score


def score_rows(spark: SparkSession, rows: DataFrame, spec_name: str, n_classes: int, params_state: dict,
               keep: tuple[str, ...] = ("drawing_id", "label_id")) -> DataFrame:
    """Inference-mode logits (array<float>) for rows with ``features``."""
    ensure_importable(spark)
    bc = spark.sparkContext.broadcast(state_to_bytes(params_state))
    schema = T.StructType(list(rows.select(*keep).schema.fields) + [T.StructField("logits", T.ArrayType(T.FloatType()))])
    return rows.select(*keep, "features").mapInArrow(_scorer(spec_name, n_classes, bc), schema)


def loss_accuracy(logits: DataFrame) -> tuple[float, float]:
    """Mean cross-entropy and accuracy of scored rows (label_id, logits)."""
    z = logits.withColumn("z", S.as_double(F.col("logits")))
    z = S.with_softmax_parts(z, "z")
    loss = S.logsumexp_from_parts() - F.element_at("z", F.col("label_id") + 1)
    r = z.agg(F.avg(loss).alias("loss"),
              F.avg((S.argmax(F.col("z")) == F.col("label_id")).cast("double")).alias("acc")).first()
    return r["loss"], r["acc"]


def tensor_rows(spark: SparkSession, params: dict, run_id: str, class_names: list[str]) -> DataFrame:
    """Model weights as ``run_id, class_names, tensor, shape, values`` rows."""
    rows = [(run_id, class_names, k, list(a.shape), a.astype(np.float32).reshape(-1).tolist())
            for k, a in params.items()]
    return spark.createDataFrame(
        rows, "run_id string, class_names array<string>, tensor string, shape array<int>, values array<float>")


def params_from_rows(rows) -> dict[str, np.ndarray]:
    return {r["tensor"]: np.asarray(r["values"], dtype=np.float32).reshape(r["shape"]) for r in rows}
