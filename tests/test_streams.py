"""Streaming monitors: final results, and restarts that neither lose nor repeat."""

import os

import pytest

from inkwell.plans import streams as ST
from inkwell.sources.tables import read_table
from inkwell.streaming import requests as SR
from tests.conftest import data_root
from tests.request_bruteforce import decode_body, first_deliveries, load_models, predict
from tests.support import assert_same_rows, duckdb_rows, oracle_sql, spark_rows

SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("table_set", SETS)
def test_traffic_windows_match_oracle(spark, scratch, table_set):
    root = f"{data_root()}/{table_set}"
    expected = duckdb_rows(root, oracle_sql("request_traffic_windows"))
    assert_same_rows(spark_rows(ST.request_traffic_windows(spark, root, scratch)), expected)


@pytest.mark.parametrize("table_set", SETS)
def test_predicted_class_counts_match_brute_force(spark, scratch, table_set):
    import math
    root = f"{data_root()}/{table_set}"
    models = load_models(root)
    counts: dict = {}
    for r in first_deliveries(root):
        status, images = decode_body(r["body"])
        if status is not None or r["model_id"] not in models:
            continue
        hour = r["sent_at"].replace(minute=0, second=0, microsecond=0)
        for im, (label, name, conf, _) in zip(images, predict(images, models[r["model_id"]])):
            if any(math.isnan(v) for v in im):
                continue
            key = (r["model_id"], hour, name)
            counts[key] = counts.get(key, 0) + 1
    expected = [dict(model_id=m, window_start=h, predicted_class=c, n_images=n) for (m, h, c), n in counts.items()]
    assert_same_rows(spark_rows(ST.predicted_class_counts_stream(spark, root, scratch)), expected)


def test_restart_neither_loses_nor_repeats(spark, scratch):
    root = f"{data_root()}/sf0.01"
    rows = read_table(spark, root, "score_requests").orderBy("received_at")
    n = rows.count()
    first = rows.limit(n // 2)
    second = rows.subtract(first)
    src = os.path.join(scratch, "source")
    first.coalesce(1).write.parquet(os.path.join(src, "part=1"))
    models = read_table(spark, root, "linear_models")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    t_out, t_ck = os.path.join(scratch, "t_out"), os.path.join(scratch, "t_ck")
    SR.predict_request_stream(spark, src, models, out, ck)
    SR.request_traffic_windows(spark, src, t_out, t_ck)
    second.coalesce(1).write.parquet(os.path.join(src, "part=2"))
    resumed = spark_rows(SR.predict_request_stream(spark, src, models, out, ck))
    traffic = spark_rows(SR.request_traffic_windows(spark, src, t_out, t_ck))
    whole = spark_rows(ST.predict_request_stream(spark, root, os.path.join(scratch, "whole")))
    assert_same_rows(resumed, whole, rel=0, abs_tol=0)
    assert_same_rows(traffic, duckdb_rows(root, oracle_sql("request_traffic_windows")))


def test_files_in_any_order_give_the_batch_result(spark, scratch):
    root = f"{data_root()}/odd"
    source = os.path.join(scratch, "source")
    requests = read_table(spark, root, "score_requests").coalesce(1).collect()
    schema = read_table(spark, root, "score_requests").schema
    for k in range(6):  # as stored, which is not the order of arrival
        part = requests[k * len(requests) // 6:(k + 1) * len(requests) // 6]
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(os.path.join(source, f"part={k}"))
    traffic = SR.request_traffic_windows(spark, source, f"{scratch}/t", f"{scratch}/tc", max_files_per_trigger=1)
    assert_same_rows(spark_rows(traffic), duckdb_rows(root, oracle_sql("request_traffic_windows")))
    firsts = SR.earliest_delivery_stream(spark, SR.read_request_stream(spark, source, 1))
    SR._run(firsts.select("request_id"), f"{scratch}/fc", SR._batch_writer(f"{scratch}/f", lambda batch: {"ids": batch}))
    ids = [r[0] for r in spark.read.parquet(f"{scratch}/f/ids").select("request_id").collect()]
    assert sorted(ids) == sorted({r["request_id"] for r in requests})


def test_empty_request_table_gives_no_rows(spark, scratch):
    root = f"{data_root()}/odd"
    source = os.path.join(scratch, "source")
    read_table(spark, root, "score_requests").limit(0).write.parquet(source)
    models = read_table(spark, root, "linear_models")
    assert SR.predict_request_stream(spark, source, models, f"{scratch}/p", f"{scratch}/pc").collect() == []
    assert SR.request_traffic_windows(spark, source, f"{scratch}/t", f"{scratch}/tc").collect() == []
    assert SR.predicted_class_counts_stream(spark, source, models, f"{scratch}/c", f"{scratch}/cc").collect() == []
