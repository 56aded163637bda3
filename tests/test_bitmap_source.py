"""The .npy data source: exact round trip of drawings through class files."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from inkwell.sources.bitmap_files import read_bitmap_files, validate_files, write_class_files
from tests.conftest import data_root


def test_round_trip_through_class_files(spark, scratch):
    rows = (spark.read.parquet(f"{data_root()}/sf0.001/drawings.parquet")
            .where(F.size("pixels") == 784).dropDuplicates(["drawing_id"])
            .select("class_name", "pixels").collect())
    per_class: dict = {}
    for r in rows:
        per_class.setdefault(r["class_name"], []).append(r["pixels"])
    files = {}
    for i, (name, images) in enumerate(sorted(per_class.items())):
        path = os.path.join(scratch, f"c{i}.npy")
        arr = np.asarray(images, dtype=np.uint8)
        if i % 3 == 1:
            arr = arr.astype(np.float32)
        if i % 3 == 2:
            arr = np.asfortranarray(arr)
        np.save(path, arr)
        files[name] = path
    df = read_bitmap_files(spark, files, rows_per_partition=7)
    assert df.rdd.getNumPartitions() >= len(files)
    got = {(r["class_name"], r["row_idx"]): list(r["pixels"]) for r in df.collect()}
    expected = {(name, i): list(im) for name, images in per_class.items() for i, im in enumerate(images)}
    assert got == expected


def test_validate_real_files_in_parallel(spark, scratch):
    good = os.path.join(scratch, "good.npy")
    np.save(good, np.zeros((4, 784), dtype=np.uint8))
    bad = os.path.join(scratch, "bad.npy")
    np.save(bad, np.zeros((4, 783), dtype=np.uint8))
    df = spark.createDataFrame([(good,), (bad,), (os.path.join(scratch, "none.npy"),)], "path string")
    got = {os.path.basename(r["path"]): (r["valid"], r["rows"]) for r in validate_files(df).collect()}
    assert got == {"good.npy": (True, 4), "bad.npy": (False, None), "none.npy": (False, None)}


@pytest.mark.parametrize("dtype, column_major", [("|u1", False), ("|u1", True), ("<f4", False), ("<f4", True)])
def test_written_class_files_give_back_the_drawings(spark, scratch, dtype, column_major):
    drawings = spark.read.parquet(f"{data_root()}/odd/drawings.parquet")
    files = write_class_files(drawings, scratch, dtype, column_major)
    got = {(r["class_name"], r["row_idx"]): r["pixels"] for r in read_bitmap_files(spark, files, 50).collect()}
    stored: dict = {}
    for r in drawings.collect():
        if r["pixels"] is not None and len(r["pixels"]) == 784 and all(p is not None and 0 <= p <= 255 for p in r["pixels"]):
            stored.setdefault(r["class_name"], {})[(r["row_idx"], r["drawing_id"])] = r["pixels"]
    assert got == {(name, i): images[key] for name, images in stored.items() for i, key in enumerate(sorted(images))}


def test_unusable_class_file_is_named(spark, scratch):
    path = os.path.join(scratch, "cut.npy")
    np.save(path, np.zeros((4, 784), dtype=np.uint8))
    os.truncate(path, 1000)
    with pytest.raises(ValueError, match="cut.npy: truncated file"):
        read_bitmap_files(spark, {"cut": path})
