"""Whole files on a store that Python cannot open, and the data job that starts from class files."""

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from inkwell.operators import files as FL
from inkwell.plans import files as FJ
from inkwell.plans.split import resolve_run
from inkwell.sources import shared_files
from inkwell.sources.bitmap_files import read_bitmap_files
from inkwell.sources.shared_files import file_contents, file_heads, place_files
from tests.conftest import data_root


@pytest.fixture()
def store(spark, scratch):
    """A path that only Spark can open, and the folder behind it."""
    name = f"store{abs(hash(scratch))}"
    spark.sparkContext._jsc.hadoopConfiguration().set(f"fs.viewfs.mounttable.{name}.link./in", f"file://{scratch}")
    return f"viewfs://{name}/in", scratch


def names_in(folder):
    """Without the checksum files that Hadoop keeps beside local files."""
    return sorted(name for name in os.listdir(folder) if not name.endswith(".crc"))


def test_copies_are_exact_whatever_the_bytes(spark, store):
    url, folder = store
    os.makedirs(f"{folder}/from")
    rng = np.random.default_rng(1)
    contents = {f"é [{k}] {{x}}*.npy": rng.bytes(2000) + bytes([last]) for k, last in enumerate((0, 10, 13, 200, 0, 255))}
    for name, content in contents.items():
        with open(f"{folder}/from/{name}", "wb") as fh:
            fh.write(content)
    place_files(spark, {f"a/{name}": f"{url}/from/{name}" for name in contents} | {"twice": f"{url}/from/{next(iter(contents))}"}, f"{url}/to")
    for name, content in contents.items():
        with open(f"{folder}/to/a/{name}", "rb") as fh:
            assert fh.read() == content
    assert names_in(f"{folder}/to") == ["a", "twice"]
    heads = file_heads(spark, [f"{url}/to/twice", f"{url}/to/none", f"{url}/to/a"])
    assert heads == {f"{url}/to/twice": (2001, next(iter(contents.values()))[:1024])}
    read = {r.path: hashlib.md5(r.content).digest() for r in file_contents(spark, [f"{url}/to/twice"]).collect()}
    assert read == {f"{url}/to/twice": hashlib.md5(next(iter(contents.values()))).digest()}


def test_files_in_mounted_folders_are_copied_in_ranges(spark, scratch, monkeypatch):
    def whole(*_):
        raise AssertionError("read as whole files")
    monkeypatch.setattr(shared_files, "file_contents", whole)
    monkeypatch.setattr(shared_files, "RANGE_BYTES", 700)
    os.makedirs(f"{scratch}/from")
    contents = {f"é [{k}] {{x}}*.npy": np.random.default_rng(k).bytes(size) for k, size in enumerate((1, 699, 700, 701, 5000))}
    for name, content in contents.items():
        with open(f"{scratch}/from/{name}", "wb") as fh:
            fh.write(content)
    for folder in (scratch, f"file://{scratch}"):
        place_files(spark, {f"a/{name}": f"{folder}/from/{name}" for name in contents}, f"{folder}/to")
        for name, content in contents.items():
            with open(f"{scratch}/to/a/{name}", "rb") as fh:
                assert fh.read() == content
    assert names_in(f"{scratch}/to") == ["a"]
    with pytest.raises(ValueError, match="bad: too short; none: missing or empty file"):
        place_files(spark, {"good": f"{scratch}/from/{name}", "bad": f"{scratch}/from/{next(iter(contents))}", "none": f"{scratch}/none"},
                    f"{scratch}/new", lambda size, head: None if size > 1 else "too short")
    assert names_in(f"{scratch}/new") == []


def test_unusable_file_stops_the_whole_call(spark, store):
    url, folder = store
    for name, content in (("good", b"1234"), ("bad", b"12"), ("empty", b"")):
        with open(f"{folder}/{name}", "wb") as fh:
            fh.write(content)
    with pytest.raises(ValueError, match="bad: too short; empty: missing or empty file"):
        place_files(spark, {n: f"{url}/{n}" for n in ("good", "bad", "empty")}, f"{url}/to", lambda size, head: None if size > 3 else "too short")
    assert names_in(f"{folder}/to") == []


def test_class_files_read_alike_from_any_store(spark, store):
    url, folder = store
    images = np.random.default_rng(2).integers(0, 256, (4, 30, 784)).astype(np.uint8)
    forms = [images[0], np.asfortranarray(images[1]), images[2].astype("<f4"), np.asfortranarray(images[3].astype("<f4"))]
    for k, form in enumerate(forms):
        np.save(f"{folder}/c{k}.npy", form)
    want = {(f"c{k}", i): images[k, i].tolist() for k in range(4) for i in range(30)}
    for place in (url, folder, f"file://{folder}"):
        rows = read_bitmap_files(spark, {f"c{k}": f"{place}/c{k}.npy" for k in range(4)}, 7).collect()
        assert {(r.class_name, r.row_idx): r.pixels for r in rows} == want and len(rows) == len(want)
    with pytest.raises(ValueError, match="none.npy: missing file"):
        read_bitmap_files(spark, {"c": f"{url}/none.npy"})


def test_run_is_prepared_from_class_files(spark, store):
    url, folder = store
    root = f"{data_root()}/sf0.01"
    opts = FJ.run_with_own_files(spark, root)
    rng = np.random.default_rng(3)
    images = {}
    for part in ("cache", "store", "origin"):
        os.makedirs(f"{folder}/{part}")
    for k, name in enumerate(opts.classes):
        file_name = name.replace("/", "_").replace(" ", "_") + ".npy"
        images[name] = rng.integers(0, 256, (k % 5 * 3, 784)).astype(np.uint8)
        np.save(f"{folder}/origin/{file_name}", images[name])
        for part in [["cache", "store"], ["store"], [], []][k % 4]:
            np.save(f"{folder}/{part}/{file_name}", images[name])
        if k % 4 == 3:
            # A copy that was cut off.
            with open(f"{folder}/cache/{file_name}", "wb") as fh:
                fh.write(b"\x93NUMPY")
    folders = [f"{url}/{part}" for part in ("cache", "store", "origin")]
    rows = FJ.prepare_run_from_class_files(spark, root, *folders, out_dir=f"{url}/out").collect()
    n_class = {c: sorted((r for r in rows if r.class_name == c), key=lambda r: r.row_idx) for c in opts.classes}
    for k, (name, own) in enumerate(n_class.items()):
        key = {i: hashlib.md5(f"{opts.seed}:{name}:{i}".encode()).hexdigest() for i in range(len(images[name]))}
        order = sorted(key, key=key.get)[:opts.samples_per_class]
        n_val = max(1, round(len(order) * opts.val_ratio)) if order else 0
        assert {r.row_idx: r.split for r in own} == {i: "validation" if at < n_val else "train" for at, i in enumerate(order)}
        assert all(r.pixels == images[name][r.row_idx].tolist() and r.label_id == k for r in own)
        assert {r.source for r in own} <= {[FL.SOURCE_CACHE, FL.SOURCE_STORE, FL.SOURCE_DOWNLOAD, FL.SOURCE_DOWNLOAD][k % 4]}
    written = spark.read.parquet(f"{url}/out/class_metadata")
    assert {r.class_name: r.rows_available for r in written.collect()} == {c: len(i) for c, i in images.items()}
    assert spark.read.parquet(f"{url}/out/split_summary").agg(F.sum("used_total")).first()[0] == len(rows)

    # All files are in place now, so a second run needs neither store nor origin.
    again = FJ.prepare_run_from_class_files(spark, root, folders[0], f"{url}/no-store", f"{url}/no-origin", out_dir=f"{url}/out2").collect()
    plain = [{(r.class_name, r.row_idx, r.split, tuple(r.pixels)) for r in found} for found in (rows, again)]
    assert plain[0] == plain[1] and {r.source for r in again} == {FL.SOURCE_CACHE}
    assert resolve_run(spark, root, opts.run_id) == opts
