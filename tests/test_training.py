"""Kernels against finite differences and by-hand updates; training end to end."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from inkwell.operators import nets as N
from inkwell.operators import training as TR
from inkwell.plans import split as SP
from inkwell.plans import training as T
from tests.conftest import data_root


@pytest.mark.parametrize("spec", [N.LinearSpec(4), N.CnnSpec(4)])
def test_gradients_match_finite_differences(spec):
    rng = np.random.default_rng(0)
    params = {k: v.astype(np.float64) for k, v in spec.init(1).items()}
    x = rng.random((5, 784))
    y = rng.integers(0, 4, 5)

    def loss(p):
        z, _ = spec.forward({k: v.copy() for k, v in p.items()}, x, train=True, rng=np.random.default_rng(3))
        return N.softmax_cross_entropy(z, y)[0].mean()

    z, cache = spec.forward({k: v.copy() for k, v in params.items()}, x, train=True, rng=np.random.default_rng(3))
    grads = spec.backward(params, cache, N.softmax_cross_entropy(z, y)[2].astype(np.float64))
    for name, g in grads.items():
        flat = params[name].reshape(-1)
        for i in rng.choice(flat.size, min(4, flat.size), replace=False):
            old = flat[i]
            flat[i] = old + 1e-6
            up = loss(params)
            flat[i] = old - 1e-6
            down = loss(params)
            flat[i] = old
            num = (up - down) / 2e-6
            # ReLU and max-pool kinks make central differences slightly off near ties.
            assert abs(num - g.reshape(-1)[i]) <= 1e-6 + 1e-3 * abs(num), name


BUFFERS = N.CnnSpec(10).buffers()


def test_cnn_parameter_count():
    params = N.CnnSpec(10).init(0)
    trainable = sum(a.size for k, a in params.items() if k not in BUFFERS)
    assert trainable == 94_410
    assert sum(a.size for k, a in N.CnnSpec(50).init(0).items() if k not in BUFFERS) == 99_570


def test_training_step_keeps_no_patches():
    spec = N.CnnSpec(3)
    params, labels = spec.init(1), np.arange(64) % 3
    x = np.random.default_rng(2).random((64, 784), dtype=np.float32)
    tracemalloc.start()
    z, cache = spec.forward(params, x, train=True, rng=np.random.default_rng(3))
    spec.backward(params, cache, N.softmax_cross_entropy(z, labels)[2])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40e6


def test_adamw_step_by_hand():
    p = {"w": np.array([1.0, -2.0], dtype=np.float32)}
    g = {"w": np.array([0.5, 0.25], dtype=np.float32)}
    m, v = {"w": np.zeros(2, np.float32)}, {"w": np.zeros(2, np.float32)}
    N.adamw_step(p, g, m, v, t=1, lr=0.1, weight_decay=0.01)
    decayed = np.array([1.0, -2.0]) * (1 - 0.1 * 0.01)
    mhat = (0.1 * np.array([0.5, 0.25])) / (1 - 0.9)
    vhat = (0.001 * np.array([0.5, 0.25]) ** 2) / (1 - 0.999)
    expected = decayed - 0.1 * mhat / (np.sqrt(vhat) + 1e-8)
    assert np.allclose(p["w"], expected, atol=1e-6)


def test_shard_tensors_average_by_rows():
    rows = [("params/w", 0, 1, 1.0, 1, 2, N.pack({"a": np.array([1.0], np.float32)})),
            ("params/w", 1, 2, 3.0, 1, 3, N.pack({"a": np.array([4.0], np.float32)}))]
    mean = TR.average_tensor(pd.DataFrame(rows, columns=["tensor", "shard", "rows", "loss_sum", "correct", "steps", "state"]))
    assert N.unpack(mean["state"][0])["a"][0] == pytest.approx(3.0)
    assert (mean["rows"][0], mean["loss_sum"][0], mean["steps"][0]) == (3, 4.0, 3)


def test_nearest_centroid_matches_numpy(spark):
    root = f"{data_root()}/sf0.01"
    _, keys, _ = SP.split_for_run(spark, root)
    rows = (spark.read.parquet(f"{root}/drawings.parquet").where(F.size("pixels") == 784)
            .dropDuplicates(["drawing_id"]).join(keys.select("drawing_id", "label_id", "split"), "drawing_id")
            .collect())
    train = [r for r in rows if r["split"] == "train"]
    labels = sorted({r["label_id"] for r in train})
    cents = np.stack([np.mean([np.asarray(r["pixels"]) / 255.0 for r in train if r["label_id"] == k], axis=0)
                      for k in labels])
    expected = {}
    for r in rows:
        if r["split"] == "validation":
            d = ((np.asarray(r["pixels"]) / 255.0 - cents) ** 2).sum(axis=1)
            expected[r["drawing_id"]] = labels[int(np.argmin(d))]
    got = {r["drawing_id"]: r["predicted_label_id"] for r in SP.nearest_centroid_classifier(spark, root).collect()}
    assert got == expected
    accuracy = np.mean([got[d] == r["label_id"] for r in rows if r["split"] == "validation" for d in [r["drawing_id"]]])
    assert accuracy > 0.3


def test_linear_training_learns_and_resumes(spark, scratch):
    root = f"{data_root()}/sf0.01"
    stopped = T.train_run(spark, root, "linear", scratch, shards=1, stop_after_epoch=1).collect()
    assert [r["epoch"] for r in stopped] == [1]
    full = sorted(T.train_run(spark, root, "linear", scratch, shards=1).collect(), key=lambda r: r["epoch"])
    assert [r["epoch"] for r in full] == [1, 2, 3]
    assert full[0]["train_loss"] == stopped[0]["train_loss"]
    assert full[-1]["train_loss"] < full[0]["train_loss"]
    assert full[-1]["val_accuracy"] > 1.5 / 20
    assert full[-1]["learning_rate"] == 0.0
    best = max(full, key=lambda r: (r["val_accuracy"], -r["epoch"]))
    assert best["is_checkpoint"]
    ckpt = T.checkpoint_model(spark, scratch)
    assert {r["tensor"] for r in ckpt.collect()} == {"weight", "bias"}
    assert spark.read.parquet(f"{scratch}/val_logits").count() > 0


def test_epochs_shuffle_no_images_and_use_every_row_once(spark, scratch):
    data = T.run_data(spark, f"{data_root()}/sf0.01", None, scratch, shards=3)
    train = data.where("split = 'train'")
    assert T.shard_numbers(train) == [0, 1, 2]
    orders = []
    for epoch in (1, 2):
        rows = TR.shard_orders(train, [0, 1, 2], 42, epoch)
        assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
        assert rows.rdd.getNumPartitions() == 3
        orders.append([(r.shard, r.label_id, tuple(r.features)) for r in rows.collect()])
        assert [r[0] for r in orders[-1]] == sorted(r[0] for r in orders[-1])
    assert sorted(orders[0]) == sorted(orders[1]) and orders[0] != orders[1]
    assert len(orders[0]) == train.count()


def test_large_runs_have_more_shards():
    assert [T.shard_count(n, 512) for n in (0, 600, 13_326, 80_000, 150_000)] == [1, 2, 4, 4, 8]
    assert [T.shard_count(n, 512, 1) for n in (600, 150_000)] == [1, 1]


def test_batches_have_a_fixed_size():
    frames = [pd.DataFrame({"shard": 1, "features": [[float(k)] for k in part], "label_id": list(part)}) for part in (range(5), range(0), range(5, 8))]
    got = [(shard, x.ravel().tolist(), y.tolist()) for shard, x, y in TR.fixed_batches(frames, 3)]
    assert got == [(1, [0.0, 1.0, 2.0], [0, 1, 2]), (1, [3.0, 4.0, 5.0], [3, 4, 5]), (1, [6.0, 7.0], [6, 7])]


def test_cnn_learns_separable_patterns(spark, scratch):
    from datetime import datetime
    rng = np.random.default_rng(5)
    rows = []
    # Made-up drawings for the test: a horizontal bar, a vertical bar or a
    # diagonal, at random offsets, with speckle noise.
    for k, name in enumerate(["bar", "pole", "slash"]):
        for i in range(160):
            img = np.zeros((28, 28), dtype=np.int16)
            off = rng.integers(4, 24)
            if k == 0:
                img[off, 3:25] = 255
            elif k == 1:
                img[3:25, off] = 255
            else:
                idx = np.arange(3, 25)
                img[idx, np.clip(idx + off - 14, 0, 27)] = 255
            img[rng.random((28, 28)) < 0.03] = 128
            rows.append((k * 1000 + i, name, i, img.reshape(-1).tolist()))
    spark.createDataFrame(rows, "drawing_id long, class_name string, row_idx long, pixels array<smallint>") \
        .write.parquet(f"{scratch}/tables/drawings.parquet")
    spark.createDataFrame(
        [("run", "r", "u@example.invalid", datetime(2026, 3, 1), None, "FINISHED", "bar, pole, slash", "1000",
          "0.25", "6", "16", "0.003", "42", "t", "cpu")],
        "run_id string, run_name string, user_name string, started_at timestamp, ended_at timestamp, "
        "status string, classes_csv string, samples_per_class string, val_ratio string, epochs string, "
        "batch_size string, learning_rate string, seed string, table_prefix string, use_gpu string") \
        .write.parquet(f"{scratch}/tables/training_runs.parquet")
    hist = sorted(T.train_run(spark, f"{scratch}/tables", "cnn", f"{scratch}/out", shards=2).collect(),
                  key=lambda r: r["epoch"])
    assert hist[-1]["train_loss"] < hist[0]["train_loss"]
    assert max(r["val_accuracy"] for r in hist) >= 0.9
