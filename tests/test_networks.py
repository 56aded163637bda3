"""Stored networks: a naive forward pass, packages, and splits of many runs at once."""

import math
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from inkwell.operators import models as M
from inkwell.operators import nets as N
from inkwell.operators import networks as NW
from inkwell.operators import runs as R
from inkwell.operators import sampling as S
from inkwell.operators import training as TR
from inkwell.plans import networks as J
from inkwell.plans import serving as V
from inkwell.plans import split as SP
from inkwell.sources.tables import read_table
from tests.conftest import data_root


def naive_logits(tensors, pixels):
    """The network written out value by value with plain loops over the kernel."""
    h = (np.asarray(pixels, np.float64) / 255).reshape(1, 28, 28)
    for s in (1, 2, 3):
        padded = np.pad(h, ((0, 0), (1, 1), (1, 1)))
        weight = tensors[f"conv{s}.weight"].astype(np.float64)
        out = np.zeros((len(weight), *h.shape[1:])) + tensors[f"conv{s}.bias"][:, None, None]
        for i in range(3):
            for j in range(3):
                out += np.einsum("oc,chw->ohw", weight[:, :, i, j], padded[:, i:i + h.shape[1], j:j + h.shape[2]])
        mean, var, gain, shift = (tensors[f"norm{s}.{k}"][:, None, None] for k in ("mean", "var", "weight", "bias"))
        h = np.maximum((out - mean) / np.sqrt(var + 1e-5) * gain + shift, 0)
        if s < 3:
            h = np.maximum.reduce([h[:, i::2, j::2] for i in (0, 1) for j in (0, 1)])
    return tensors["linear.weight"] @ h.mean(axis=(1, 2)) + tensors["linear.bias"]


def test_logits_of_stored_network_equal_naive_convolution(spark):
    root = f"{data_root()}/sf0.001"
    _, tensors = NW.load_network(read_table(spark, root, "network_checkpoints"))
    pixels = {r["drawing_id"]: r["pixels"] for r in read_table(spark, root, "drawings").where(F.size("pixels") == 784).collect()}
    got = {r["drawing_id"]: r["logits"] for r in J.cnn_logits(spark, root).collect()}
    assert got.keys() == pixels.keys()
    for drawing_id in sorted(pixels)[:40]:
        assert np.allclose(got[drawing_id], naive_logits(tensors, pixels[drawing_id]), atol=1e-3)


def test_splits_of_many_runs_equal_each_runs_own(spark):
    root = f"{data_root()}/odd"
    runs = R.valid_runs(read_table(spark, root, "training_runs")).orderBy("run_id").limit(4).checkpoint()
    together = S.splits_of_runs(S.candidates(read_table(spark, root, "drawings")), runs).collect()
    for run in runs.collect():
        _, keys, _ = SP.split_for_run(spark, root, run["run_id"])
        own = {(r["drawing_id"], r["label_id"], r["split"]) for r in keys.collect()}
        assert own == {(r["drawing_id"], r["label_id"], r["split"]) for r in together if r["run_id"] == run["run_id"]}


def test_best_checkpoint_is_scored_and_packaged(spark, scratch):
    root = f"{data_root()}/sf0.001"
    checkpoints = read_table(spark, root, "network_checkpoints")
    scores = J.publish_best_checkpoint(spark, root, scratch).collect()
    assert {r["checkpoint_id"] for r in scores} <= {r["checkpoint_id"] for r in checkpoints.collect()} and scores
    pixels = {r["drawing_id"]: r["pixels"] for r in read_table(spark, root, "drawings").where(F.size("pixels") == 784).collect()}
    row = min(scores, key=lambda r: r["checkpoint_id"])
    _, tensors = NW.load_network(checkpoints, row["checkpoint_id"])
    _, keys, _ = SP.split_for_run(spark, root, row["run_id"])
    right, losses = 0, []
    for r in keys.where("split = 'validation'").collect():
        z = naive_logits(tensors, pixels[r["drawing_id"]])
        right += int(np.argmax(z)) == r["label_id"]
        losses.append(math.log(np.exp(z - z.max()).sum()) + z.max() - z[r["label_id"]])
    assert (row["n_rows"], row["n_correct"]) == (len(losses), right)
    assert row["val_loss"] == pytest.approx(np.mean(losses), abs=1e-3)
    for run_id in {r["run_id"] for r in scores}:
        own = [r for r in scores if r["run_id"] == run_id and r["val_accuracy"] is not None]
        best = [r["checkpoint_id"] for r in own if r["best"]]
        assert best == [min(own, key=lambda r: (-r["val_accuracy"], r["epoch"], r["checkpoint_id"]))["checkpoint_id"]]
    packages = spark.read.parquet(f"{scratch}/packages")
    assert packages.select("checkpoint_id").distinct().count() == sum(r["best"] for r in scores)
    assert packages.first()["parameters"]["epochs"]


def test_block_of_images_is_scored_by_each_network_of_its_run():
    images = pd.DataFrame({"drawing_id": [1, 2, 3], "label_id": [0, 1, 0], "pixels": list(np.arange(3 * 784).reshape(3, 784) % 256)})
    networks = {k: N.CnnSpec(2).init(k) for k in (5, 6)}
    tensors = pd.DataFrame([(k, name, a.shape, a.reshape(-1)) for k, params in networks.items() for name, a in params.items()],
                           columns=["checkpoint_id", "tensor", "shape", "values"])
    scored = NW._score_block(images, tensors)
    assert sorted(zip(scored["checkpoint_id"], scored["drawing_id"])) == [(k, i) for k in (5, 6) for i in (1, 2, 3)]
    for k, own in scored.groupby("checkpoint_id"):
        for i, logits in zip(own["drawing_id"], own["logits"]):
            assert np.allclose(logits, naive_logits(networks[k], images["pixels"][i - 1]), atol=1e-3)


def test_replay_keeps_linear_predictions_and_marks_agreement(spark, scratch):
    root = f"{data_root()}/odd"
    linear = {(r["request_id"], r["image_idx"]): r["predicted_class"]
              for r in V.predict_request_batch(spark, root, f"{scratch}/linear").collect()}
    replayed = J.replay_requests_on_network(spark, root, f"{scratch}/replay").collect()
    names, _ = NW.load_network(read_table(spark, root, "network_checkpoints"))
    assert {(r["request_id"], r["image_idx"]): r["linear_class"] for r in replayed} == linear
    assert all(r["known"] == (r["linear_class"] in names) for r in replayed)
    assert all(r["agree"] == (r["linear_class"] == r["network_class"]) for r in replayed)
    unclear = [r for r in replayed if math.isnan(r["network_confidence"])]
    assert all(r["network_class"] == names[0] for r in unclear)


def test_column_layouts_predict_alike(spark):
    root = f"{data_root()}/sf0.001"
    models = read_table(spark, root, "linear_models")
    images = read_table(spark, root, "drawings").where(F.size("pixels") == 784).dropDuplicates(["drawing_id"]).limit(50).checkpoint()
    expected = {r["drawing_id"]: (r["predicted_class"], r["confidence"])
                for r in V.predict_images(spark, images.select("drawing_id", "pixels"), models).collect()}
    named = images.select("drawing_id", F.lit("x").alias("note"), *[F.col("pixels")[i].alias(f"pixel_{i}") for i in reversed(range(784))])
    scaled = images.select("drawing_id", *[(F.col("pixels")[i] / 255).alias(f"v{i}") for i in range(784)])
    for table in (named, scaled):
        for r in V.predict_images(spark, table, models).collect():
            name, confidence = expected[r["drawing_id"]]
            assert r["predicted_class"] == name and r["confidence"] == pytest.approx(confidence, abs=1e-5)


def test_linear_scoring_takes_images_as_views_of_their_batch():
    x = np.random.default_rng(2).random((4000, 784), dtype=np.float32)
    x[5, 7] = np.nan
    images = pa.ListArray.from_arrays(np.arange(0, x.size + 1, 784, dtype=np.int32), x.reshape(-1))
    weights = {1: (np.ones((2, 784)), np.array([0.5, 1.5])), 2: (np.full((3, 784), 2.0), np.zeros(3))}
    models = M.LinearModels.__new__(M.LinearModels)
    models._bc = SimpleNamespace(value=weights)
    tracemalloc.start()
    one = models.logits_udf(2.0).func(pa.array([1] * 4000), images)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < x.nbytes / 2
    assert np.allclose(np.stack(one.to_pylist())[:, 1], x.astype(float).sum(axis=1) / 2 + 1.5, equal_nan=True)
    mixed = models.logits_udf().func(pa.array([2, 1, 9, None]), images[:4]).to_pylist()
    assert [z and len(z) for z in mixed] == [3, 2, None, None] and mixed[0][0] == pytest.approx(2 * x[0].astype(float).sum())
    assert M.largest_value.func(images).to_pylist() == np.nanmax(x, axis=1).tolist()
    with pytest.raises(ValueError, match="784 values"):
        M.image_rows(pa.array([[1.0]]), 784)


def test_scoring_does_not_copy_a_batch_of_images():
    spec = N.CnnSpec(3)
    state = {"params": spec.init(1), "m": {}, "v": {}, "t": 0}
    x = np.random.default_rng(2).random((4000, 784), dtype=np.float32)
    images = pa.ListArray.from_arrays(np.arange(0, x.size + 1, 784, dtype=np.int32), x.reshape(-1))
    batch = pa.RecordBatch.from_arrays([pa.array(range(4000)), images], names=["drawing_id", "features"])
    score = TR._scorer("cnn", 3, SimpleNamespace(value=TR.state_to_bytes(state)))
    tracemalloc.start()
    scored = next(score(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < x.nbytes
    assert np.allclose(np.stack(scored["logits"].to_pandas()), N.infer(spec, state["params"], x), atol=1e-5)
    assert scored["drawing_id"].to_pylist() == list(range(4000))
