"""Real .npy files, staging, model packages and approximate sketches."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from inkwell.operators import files as FL
from inkwell.operators import models as M
from inkwell.plans import drawings as DJ
from inkwell.plans import files as FJ
from inkwell.plans import serving as SV
from inkwell.sources import npy
from tests.conftest import data_root
from tests.support import duckdb_rows


def _write_npy(path, arr):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    np.save(path, arr)


def test_file_verdicts_on_real_files(scratch):
    good = os.path.join(scratch, "good.npy")
    _write_npy(good, np.arange(3 * 784, dtype=np.uint8).reshape(3, 784))
    floats = os.path.join(scratch, "floats.npy")
    _write_npy(floats, np.ones((3, 784), dtype=np.float32))
    narrow = os.path.join(scratch, "narrow.npy")
    _write_npy(narrow, np.zeros((3, 783), dtype=np.uint8))
    cube = os.path.join(scratch, "cube.npy")
    _write_npy(cube, np.zeros((3, 28, 28), dtype=np.uint8))
    truncated = os.path.join(scratch, "truncated.npy")
    with open(good, "rb") as src, open(truncated, "wb") as dst:
        dst.write(src.read()[:-10])
    empty = os.path.join(scratch, "empty.npy")
    open(empty, "wb").close()
    assert npy.file_verdict(good) == (True, 3, None)
    assert npy.file_verdict(floats) == (True, 3, None)
    for bad in (narrow, cube, truncated, empty, os.path.join(scratch, "missing.npy")):
        assert npy.file_verdict(bad)[0] is False
    rows = npy.read_rows(good, 1, 3)
    assert rows.shape == (2, 784) and rows[0, 0] == 784 % 256
    fortran = os.path.join(scratch, "fortran.npy")
    _write_npy(fortran, np.asfortranarray(np.arange(2 * 784).reshape(2, 784) % 256).astype(np.uint8))
    assert np.array_equal(npy.read_rows(fortran, 0, 2), (np.arange(2 * 784).reshape(2, 784) % 256))


def test_header_verdict_expression(spark):
    rows = [
        ("{'descr': '|u1', 'fortran_order': False, 'shape': (10, 784), }", 128 + 7840, True, 10),
        ("{'descr': '<f4', 'fortran_order': False, 'shape': (10, 784), }", 128 + 7840, False, None),
        ("{'descr': '<f4', 'fortran_order': False, 'shape': (10, 784), }", 128 + 4 * 7840, True, 10),
        ("{'descr': '|u1', 'fortran_order': False, 'shape': (7840,), }", 10000, False, None),
        ("{'descr': '|u1', 'fortran_order': False, 'shape': (10, 28, 28), }", 10000, False, None),
        ("{'descr': '<M8[ns]', 'fortran_order': False, 'shape': (10, 784), }", 128 + 8 * 7840, True, 10),
        ("{'descr': '<M8[ns]', 'fortran_order': False, 'shape': (10, 784), }", 127 + 8 * 7840, False, None),
        ("{'descr': '|O', 'fortran_order': False, 'shape': (10, 784), }", 128 + 8 * 7840, False, None),
        ("\x93NUMPY garbage", 10000, False, None),
        (None, 10000, False, None),
        ("{'descr': '|u1', 'fortran_order': False, 'shape': (10, 784), }", 0, False, None),
    ]
    df = spark.createDataFrame([(h, s) for h, s, _, _ in rows], "h string, s long")
    got = df.select(npy.header_verdict(F.col("h"), F.col("s")).alias("v")).collect()
    assert [(r["v"]["valid"], r["v"]["rows"]) for r in got] == [(v, n) for _, _, v, n in rows]


def test_second_staging_finds_copies_in_cache(spark):
    listing = spark.read.parquet(f"{data_root()}/sf0.01/bitmap_listing.parquet")
    plan = FL.staging_plan(listing)
    copied = {(r["file_name"], r["shard"]) for r in plan.where(f"source = '{FL.SOURCE_STORE}'").collect()}
    after = FL.listing_after_staging(listing, plan)
    again = {(r["file_name"], r["shard"]): r["source"] for r in FL.staging_plan(after).collect()}
    assert copied and all(again[k] == FL.SOURCE_CACHE for k in copied)
    assert after.select("copy_id").distinct().count() == after.count()


def test_catalog_places_files_on_executors(spark, scratch):
    import shutil
    root = f"{data_root()}/sf0.01"
    cache, store, remote = (os.path.join(scratch, d) for d in ("cache", "store", "remote"))
    tables = os.path.join(scratch, "tables")
    listing = spark.read.parquet(f"{root}/bitmap_listing.parquet").withColumn(
        "path", F.replace(F.replace("path", F.lit(FL.STORE_ROOT), F.lit(store)), F.lit(FL.CACHE_ROOT), F.lit(cache)))
    listing.write.parquet(os.path.join(tables, "bitmap_listing.parquet"))
    shutil.copy(f"{root}/training_runs.parquet", os.path.join(tables, "training_runs.parquet"))
    for r in FL.staging_plan(listing, cache, store).where(f"source = '{FL.SOURCE_STORE}'").collect():
        _write_npy(r["source_path"], np.zeros((2, 784), dtype=np.uint8))
    _, classes = FJ.run_class_list(spark, tables)
    for c in classes:
        _write_npy(os.path.join(remote, c.replace("/", "_").replace(" ", "_") + ".npy"), np.zeros((3, 784), dtype=np.uint8))
    out = os.path.join(scratch, "out")
    catalog = FJ.catalog_bitmap_files(spark, tables, out, base_url=remote, cache_root=cache, store_root=store).collect()
    missing = [r for r in catalog if r["source"] != FL.SOURCE_CACHE]
    assert {r["source"] for r in missing} == {FL.SOURCE_STORE, FL.SOURCE_DOWNLOAD}
    paths = {r["label_id"]: os.path.join(cache, r["shard"] or "", r["file_name"]) for r in missing}
    assert all(npy.file_verdict(p)[0] for p in paths.values())
    # Over the new listing nothing is left to copy: copied files stay as they are.
    shutil.rmtree(store)
    times = {p: os.stat(p).st_mtime_ns for p in paths.values()}
    again = FJ.catalog_bitmap_files(spark, tables, out + "2", base_url=remote, cache_root=cache, store_root=store,
                                    listing=spark.read.parquet(f"{out}/listing")).collect()
    copied = {r["label_id"] for r in missing if r["source"] == FL.SOURCE_STORE}
    assert {r["source"] for r in again if r["label_id"] in copied} == {FL.SOURCE_CACHE}
    assert all(os.stat(paths[k]).st_mtime_ns == times[paths[k]] for k in copied)


def test_invalid_fetch_is_an_error(spark, scratch):
    import shutil
    root = f"{data_root()}/sf0.01"
    tables, remote = os.path.join(scratch, "tables"), os.path.join(scratch, "remote")
    spark.read.parquet(f"{root}/bitmap_listing.parquet").where("false").write.parquet(
        os.path.join(tables, "bitmap_listing.parquet"))
    shutil.copy(f"{root}/training_runs.parquet", os.path.join(tables, "training_runs.parquet"))
    _, classes = FJ.run_class_list(spark, tables)
    for c in classes:
        _write_npy(os.path.join(remote, c.replace("/", "_").replace(" ", "_") + ".npy"), np.zeros((3, 783), dtype=np.uint8))
    cache = os.path.join(scratch, "cache")
    with pytest.raises(ValueError, match=r"npy: shape is not \(N, 784\)"):
        FJ.catalog_bitmap_files(spark, tables, os.path.join(scratch, "out"), base_url=remote, cache_root=cache,
                                store_root=os.path.join(scratch, "store"))
    assert os.listdir(cache) == []


def test_catalog_rejects_shared_file_names(spark, scratch):
    from datetime import datetime
    cols = ("run_id string, run_name string, user_name string, started_at timestamp, ended_at timestamp, "
            "status string, classes_csv string, samples_per_class string, val_ratio string, epochs string, "
            "batch_size string, learning_rate string, seed string, table_prefix string, use_gpu string")
    runs = spark.createDataFrame([("r", "n", "u", datetime(2026, 3, 1), None, None, "sun hat,sun_hat", "1000",
                                   "0.2", "5", "256", "0.001", "42", "t", "cpu")], cols)
    runs.write.parquet(os.path.join(scratch, "training_runs.parquet"))
    with pytest.raises(ValueError):
        FJ.run_class_list(spark, scratch, "r")


def test_model_package_round_trip(spark, scratch):
    root = f"{data_root()}/sf0.01"
    back = SV.export_model_package(spark, root, scratch, model_id=12)
    original = duckdb_rows(root, "SELECT DISTINCT model_id, tensor, shape, values FROM linear_models WHERE model_id = 12")
    got = {r["tensor"]: r for r in back.collect()}
    for r in original:
        assert got[r["tensor"]]["shape"] == list(r["shape"])
        assert np.array_equal(np.asarray(got[r["tensor"]]["values"], np.float32), np.asarray(r["values"], np.float32))
    mapping = spark.read.json(os.path.join(scratch, "model_12", "class_mapping")).first()
    assert mapping["label_to_id"]["paper lantern"] == 0
    reloaded = M.LinearModels.load(spark, M.read_package(spark, os.path.join(scratch, "model_12")))
    stored = M.LinearModels.load(spark, spark.read.parquet(f"{root}/linear_models.parquet"), [12])
    x = spark.read.parquet(f"{root}/drawings.parquet").where(F.size("pixels") == 784).limit(50) \
        .select(M.features_float(F.col("pixels")).alias("x"))
    a = x.select(reloaded.logits_udf()(F.lit(12).cast("long"), "x").alias("z")).collect()
    b = x.select(stored.logits_udf()(F.lit(12).cast("long"), "x").alias("z")).collect()
    assert a == b


def test_approximate_sketches_stay_within_bounds(spark):
    root = f"{data_root()}/sf0.1"
    exact = {r["class_name"]: r for r in duckdb_rows(root, """
        WITH v AS (SELECT DISTINCT ON (drawing_id) * FROM drawings WHERE pixels IS NOT NULL AND len(pixels) = 784)
        SELECT class_name, count(*) AS n, count(DISTINCT pixels) AS d,
               list(len(list_filter(pixels, lambda x: x > 0)) ORDER BY len(list_filter(pixels, lambda x: x > 0))) AS inks
        FROM v GROUP BY class_name""")}
    for r in DJ.approx_distinct_drawings(spark, root).collect():
        e = exact[r["class_name"]]
        assert r["n_drawings"] == e["n"] and r["approx_distinct"] <= e["n"]
        assert abs(r["approx_distinct"] - e["d"]) <= 0.05 * e["d"]
    for r in DJ.approx_ink_quantiles(spark, root).collect():
        e = exact[r["class_name"]]
        n, inks = e["n"], e["inks"]
        for q, col in ((0.5, "ink_p50"), (0.9, "ink_p90"), (0.99, "ink_p99")):
            target = int(np.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(inks) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
