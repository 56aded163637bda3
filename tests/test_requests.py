"""Request jobs against the brute-force version in request_bruteforce."""

import json
import math

import pytest

from inkwell.plans import serving as SV
from inkwell.plans import streams as ST
from tests.conftest import data_root
from tests.request_bruteforce import decode_body, first_deliveries, load_models, predict
from tests.support import assert_same_rows, spark_rows

SETS = ["sf0.01", "odd"]


def _decoded(root):
    out = []
    for r in first_deliveries(root):
        status, images = decode_body(r["body"])
        out.append(dict(r, status=status, images=images))
    return out


@pytest.mark.parametrize("table_set", SETS)
def test_decode_matches_brute_force(spark, table_set):
    root = f"{data_root()}/{table_set}"
    expected = [dict(request_id=r["request_id"], image_idx=i, model_id=r["model_id"], pixels=im)
                for r in _decoded(root) if r["status"] is None for i, im in enumerate(r["images"])]
    assert_same_rows(spark_rows(SV.decode_score_requests(spark, root)), expected)


@pytest.mark.parametrize("table_set", SETS)
def test_validation_report_matches_brute_force(spark, table_set):
    root = f"{data_root()}/{table_set}"
    per: dict = {}
    for r in _decoded(root):
        m = per.setdefault(r["model_id"], dict(model_id=r["model_id"], n_requests=0, n_accepted=0, n_bad_json=0,
                                               n_bad_shape=0, n_images=0, n_with_nan=0))
        m["n_requests"] += 1
        if r["status"] is None:
            m["n_accepted"] += 1
            m["n_images"] += len(r["images"])
            m["n_with_nan"] += any(math.isnan(v) for im in r["images"] for v in im)
        else:
            m["n_" + r["status"]] += 1
    assert_same_rows(spark_rows(SV.request_validation_report(spark, root)), list(per.values()))


@pytest.mark.parametrize("table_set", SETS)
def test_auto_scale_matches_brute_force(spark, table_set):
    root = f"{data_root()}/{table_set}"
    expected = []
    for r in _decoded(root):
        if r["status"] is None:
            vals = [v for im in r["images"] for v in im if not math.isnan(v)]
            mx = max(vals) if vals else None
            expected.append(dict(request_id=r["request_id"], max_value=mx, scaled=bool(mx is not None and mx > 1)))
    assert_same_rows(spark_rows(SV.request_auto_scale(spark, root)), expected)


@pytest.mark.parametrize("table_set", SETS)
def test_coerce_wide_pixels_matches_brute_force(spark, table_set):
    root = f"{data_root()}/{table_set}"
    expected = []
    for r in first_deliveries(root):
        try:
            j = json.loads(r["body"])
        except ValueError:
            continue
        split = j.get("dataframe_split") if isinstance(j, dict) else None
        if not isinstance(split, dict) or not isinstance(split.get("data"), list):
            continue
        body = json.dumps({"dataframe_split": {"columns": split.get("columns") or [], "data": []}})
        for i, row in enumerate(split["data"]):
            one = json.loads(body)
            one["dataframe_split"]["data"] = [row]
            status, images = decode_body(json.dumps(one))
            if status is None:
                expected.append(dict(request_id=r["request_id"], image_idx=i, pixels=images[0]))
    assert_same_rows(spark_rows(SV.coerce_wide_pixels(spark, root)), expected)


@pytest.mark.parametrize("table_set", SETS)
def test_predict_request_batch_matches_brute_force(spark, scratch, table_set):
    root = f"{data_root()}/{table_set}"
    models = load_models(root)
    expected = []
    for r in _decoded(root):
        if r["status"] is None and r["model_id"] in models:
            for i, (label, name, conf, probs) in enumerate(predict(r["images"], models[r["model_id"]])):
                expected.append(dict(request_id=r["request_id"], image_idx=i, model_id=r["model_id"],
                                     predicted_label_id=label, predicted_class=name, confidence=conf,
                                     probabilities=probs))
    actual = spark_rows(SV.predict_request_batch(spark, root, scratch))
    assert_same_rows(actual, expected, rel=1e-7, abs_tol=1e-9)


@pytest.mark.parametrize("table_set", SETS)
def test_stream_equals_batch(spark, scratch, table_set):
    root = f"{data_root()}/{table_set}"
    batch = spark_rows(SV.predict_request_batch(spark, root, scratch + "/batch"))
    stream = spark_rows(ST.predict_request_stream(spark, root, scratch + "/stream"))
    assert_same_rows(stream, batch, rel=0, abs_tol=0)
    again = spark_rows(ST.predict_request_stream(spark, root, scratch + "/stream"))
    assert_same_rows(again, batch, rel=0, abs_tol=0)


def test_encode_round_trip(spark):
    root = f"{data_root()}/sf0.01"
    rows = SV.encode_score_requests(spark, root).collect()
    stored: dict = {}
    for r in spark.read.parquet(f"{root}/drawings.parquet").collect():
        if r["pixels"] is not None and len(r["pixels"]) == 784:
            stored.setdefault((r["class_name"], r["row_idx"] // 4), {})[r["row_idx"], r["drawing_id"]] = r["pixels"]
    assert sorted((r["class_name"], r["group_idx"]) for r in rows) == sorted(stored)
    for r in rows:
        status, images = decode_body(r["body"])
        group = stored[r["class_name"], r["group_idx"]]
        assert status is None and len(images) == r["n_images"] <= 4
        assert images == [group[key] for key in sorted(group)]
        assert " " not in r["body"] and "." not in r["body"]


@pytest.mark.parametrize("table_set", SETS)
def test_ink_drift_matches_brute_force(spark, table_set):
    import duckdb
    root = f"{data_root()}/{table_set}"
    con = duckdb.connect()
    drawn = {r[0]: len([v for v in r[2] if v > 0]) for r in con.execute(
        f"""SELECT DISTINCT ON (drawing_id) drawing_id, class_name, pixels FROM read_parquet('{root}/drawings.parquet')
            WHERE pixels IS NOT NULL AND len(pixels) = 784""").fetchall()}
    classes = {r[0]: r[1] for r in con.execute(
        f"""SELECT DISTINCT ON (drawing_id) drawing_id, class_name FROM read_parquet('{root}/drawings.parquet')
            WHERE pixels IS NOT NULL AND len(pixels) = 784""").fetchall()}
    models = {m: set(names) for m, names in con.execute(
        f"SELECT model_id, any_value(class_names) FROM read_parquet('{root}/linear_models.parquet') GROUP BY model_id").fetchall()}
    per_model: dict = {}
    for r in _decoded(root):
        if r["status"] is None:
            inks = per_model.setdefault(r["model_id"], [])
            inks.extend(sum(1 for v in im if v > 0) for im in r["images"])
    expected = []
    for m, inks in per_model.items():
        d = [drawn[i] for i, c in classes.items() if c in models.get(m, set())]
        mean_d = sum(d) / len(d) if d else None
        mean_r = sum(inks) / len(inks)
        expected.append(dict(model_id=m, n_images=len(inks), mean_ink_requests=mean_r, n_drawings=len(d),
                             mean_ink_drawings=mean_d, ink_ratio=mean_r / mean_d if mean_d else None))
    assert_same_rows(spark_rows(SV.request_ink_drift(spark, root)), expected)
