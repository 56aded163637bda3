"""Whole files on any store that Spark can read: contents, heads, and placing files under final names.

Python on executors can open mounted folders only. Files between such folders are copied there in ranges,
many tasks to a file, so no task holds a whole one. For all other stores Spark's own readers and writers
carry the bytes, so a folder may lie in an object store or a distributed file system; each file is then one
row. The driver never holds contents.
"""

from __future__ import annotations

import os
import re
import urllib.request
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.session import ensure_importable
from inkwell.sources.npy import HEAD_BYTES

# Files asked about at the same time.
THREADS = 16

# Bytes of a file that a task copies at a time.
RANGE_BYTES = 16 << 20

Check = Callable[[int, bytes], str | None]


def _opened(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as that system names it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system, system.makeQualified(place)


def mounted_paths(spark: SparkSession, paths: Iterable[str]) -> dict[str, str] | None:
    """How Python on executors opens each path, or None unless all of them lie in mounted folders."""
    plain = _opened(spark, "/")[1].toUri().getScheme() == "file"
    found = {}
    for path in paths:
        if path.startswith("file:/"):
            found[path] = re.sub("^file:(//)?", "", path)
        elif plain and not re.match(r"[A-Za-z][\w+.-]*:/", path):
            found[path] = os.path.abspath(path)
        else:
            return None
    return found


def file_heads(spark: SparkSession, paths: Iterable[str]) -> dict[str, tuple[int, bytes]]:
    """Size and first bytes of each file that exists."""
    def head(path: str):
        system, place = _opened(spark, path)
        if not system.exists(place) or not system.getFileStatus(place).isFile():
            return None
        stream = system.open(place)
        try:
            return system.getFileStatus(place).getLen(), bytes(stream.readNBytes(HEAD_BYTES))
        finally:
            stream.close()

    paths = list(dict.fromkeys(paths))
    with ThreadPoolExecutor(THREADS) as pool:
        return {p: h for p, h in zip(paths, pool.map(head, paths)) if h is not None}


def file_contents(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """``path, content`` of whole files, of up to 2 GB each; ``path`` is spelled as given."""
    paths = list(dict.fromkeys(paths))
    web = [p for p in paths if re.match("https?://", p)]
    stored = {_opened(spark, p)[1].toString(): p for p in paths if p not in web}
    parts = []
    if stored:
        # The reader takes patterns, so their special characters are escaped.
        files = spark.read.format("binaryFile").load([re.sub(r"([*?\[\]{}\\])", r"\\\1", p) for p in stored])
        names = spark.createDataFrame(list(stored.items()), "place string, path string")
        parts.append(files.select(F.col("path").alias("place"), "content").join(F.broadcast(names), "place").select("path", "content"))
    if web:
        def fetch(batches):
            for pdf in batches:
                for path in pdf["path"]:
                    with urllib.request.urlopen(path) as response:
                        yield pd.DataFrame({"path": [path], "content": [response.read()]})
        urls = spark.createDataFrame([(p,) for p in web], "path string").repartition(len(web))
        parts.append(urls.mapInPandas(fetch, "path string, content binary"))
    if not parts:
        return spark.createDataFrame([], "path string, content binary")
    return parts[0] if len(parts) == 1 else parts[0].union(parts[1])


def write_files(files: DataFrame, names: list[str], folder: str, check: Check | None = None) -> None:
    """Write each ``content`` of ``files`` below ``folder`` under its ``name``; ``names`` lists all of these.

    Executors write under temporary names of their own, and each finished file is renamed in one step, so
    no reader ever meets half a file. ``check`` gets a new file's size and first bytes and returns what is
    wrong with it, if anything: then an error says so, and no file of this call is put in place.
    """
    if not names:
        return
    spark, folder = files.sparkSession, folder.rstrip("/")
    incoming = f"{folder}/_incoming-{uuid.uuid4().hex}"
    slots = spark.createDataFrame([(name, f"{k:08d}") for k, name in enumerate(names)], "name string, slot string")
    mounted = mounted_paths(spark, [folder])
    if mounted:
        def write(batches):
            for batch in batches:
                for slot, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                    os.makedirs(part_folder, exist_ok=True)
                    own = f"{part_folder}/{slot}-{uuid.uuid4().hex}"
                    with open(own, "wb") as fh:
                        fh.write(content.as_buffer())
                    os.replace(own, f"{part_folder}/{slot}")
                yield pa.RecordBatch.from_pydict({"slot": batch.column(0)})

        ensure_importable(spark)
        part_folder = mounted_paths(spark, [incoming])[incoming]
        with _temporary(spark, incoming):
            _run(files.join(F.broadcast(slots), "name").select("slot", "content").mapInArrow(write, "slot string"))
            _finish(slots, part_folder, mounted[folder], check)
        return
    # The text writer puts out a column's bytes as they are, and a separator behind each row: the file's last byte.
    rows = files.where(F.octet_length("content") > 0).join(F.broadcast(slots), "name").select(
        "slot", F.expr("substring(content, octet_length(content), 1)").alias("last"),
        F.expr("cast(substring(content, 1, octet_length(content) - 1) as string)").alias("rest"))
    system, made = _opened(spark, incoming)
    try:
        for last in [bytes(r["last"]) for r in rows.select("last").distinct().collect()]:
            (rows.where(F.col("last") == F.lit(last)).select("slot", "rest").write.mode("append").partitionBy("slot")
             .option("encoding", "ISO-8859-1").option("lineSep", last.decode("latin-1")).option("compression", "none").text(incoming))
        found, faults = {}, []
        for k, name in enumerate(names):
            parts = system.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{incoming}/slot={k:08d}/part-*"))
            if parts:
                found[name] = parts[0].getPath().toString()
            else:
                faults.append(f"{name}: missing or empty file")
        if check:
            heads = file_heads(spark, found.values())
            faults += [f"{name}: {fault}" for name, part in found.items() if (fault := check(*heads[part]))]
        if faults:
            raise ValueError(f"unusable files for {folder}: " + "; ".join(sorted(faults)))
        for name, part in found.items():
            _rename(spark, part, f"{folder}/{name}")
    finally:
        system.delete(made, True)


def place_files(spark: SparkSession, sources: dict[str, str], folder: str,
                check: Check | None = None) -> None:
    """Copy files into ``folder`` as :func:`write_files` does; ``sources`` gives the path to copy from for each name."""
    if not sources:
        return
    folder = folder.rstrip("/")
    mounted = mounted_paths(spark, [folder, *sources.values()])
    if mounted:
        _copy_ranges(spark, {name: mounted[path] for name, path in sources.items()}, mounted[folder], check)
    else:
        wanted = spark.createDataFrame(list(sources.items()), "name string, path string")
        write_files(file_contents(spark, sources.values()).join(F.broadcast(wanted), "path"), list(sources), folder, check)


@contextmanager
def _temporary(spark: SparkSession, folder: str):
    """Delete ``folder``, which the caller made, in the end."""
    system, made = _opened(spark, folder)
    try:
        yield
    finally:
        system.delete(made, True)


def _run(rows: DataFrame) -> None:
    rows.agg(F.count(F.lit(1))).collect()


def _spread(rows: DataFrame) -> DataFrame:
    """Rows that stand for files or ranges are few bytes but much work, so they must not be merged by size."""
    return rows.repartition(4 * rows.sparkSession.sparkContext.defaultParallelism)


def _copy_ranges(spark: SparkSession, sources: dict[str, str], folder: str, check: Check | None) -> None:
    """Copy files between mounted folders, each by as many tasks as it has ranges."""
    ensure_importable(spark)
    incoming = f"{folder}/_incoming-{uuid.uuid4().hex}"

    def create(frames):
        for pdf in frames:
            os.makedirs(incoming, exist_ok=True)
            sizes = [os.path.getsize(path) if os.path.isfile(path) else 0 for path in pdf["path"]]
            for slot, size in zip(pdf["slot"], sizes):
                if size:
                    with open(f"{incoming}/{slot}", "ab") as fh:
                        fh.truncate(size)
            yield pdf.assign(size=sizes)

    def copy(frames):
        for pdf in frames:
            for path, slot, start in zip(pdf["path"], pdf["slot"], pdf["start"]):
                with open(path, "rb") as old, open(f"{incoming}/{slot}", "r+b") as new:
                    old.seek(start)
                    new.seek(start)
                    new.write(old.read(RANGE_BYTES))
            yield pdf[["slot"]]

    files = spark.createDataFrame([(name, f"{k:08d}", path) for k, (name, path) in enumerate(sources.items())],
                                  "name string, slot string, path string")
    with _temporary(spark, incoming):
        sized = _spread(files).mapInPandas(create, "name string, slot string, path string, size long").checkpoint()
        ranges = sized.where("size > 0").select("slot", "path", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(RANGE_BYTES))).alias("start"))
        _run(_spread(ranges).mapInPandas(copy, "slot string"))
        _finish(files.select("name", "slot"), incoming, folder, check)


def _finish(slots: DataFrame, incoming: str, folder: str, check: Check | None) -> None:
    """Check all files that ``incoming`` holds by their slot, then rename each to its name below ``folder``."""
    def judge(frames):
        for pdf in frames:
            faults = []
            for slot in pdf["slot"]:
                path = f"{incoming}/{slot}"
                size = os.path.getsize(path) if os.path.exists(path) else 0
                if size:
                    with open(path, "rb") as fh:
                        faults.append(check(size, fh.read(HEAD_BYTES)) if check else None)
                else:
                    faults.append("missing or empty file")
            yield pdf.assign(fault=faults)[["name", "fault"]]

    def rename(frames):
        for pdf in frames:
            for name, slot in zip(pdf["name"], pdf["slot"]):
                os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
                # A task that runs again finds its first files renamed.
                if os.path.exists(f"{incoming}/{slot}"):
                    os.replace(f"{incoming}/{slot}", f"{folder}/{name}")
            yield pdf[["slot"]]

    slots = _spread(slots)
    faults = slots.mapInPandas(judge, "name string, fault string").where("fault is not null").collect()
    if faults:
        raise ValueError(f"unusable files for {folder}: " + "; ".join(sorted(f"{r['name']}: {r['fault']}" for r in faults)))
    _run(slots.mapInPandas(rename, "slot string"))


def _rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename in one step, replacing a file that stands there."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    system, place = _opened(spark, target)
    system.mkdirs(place.getParent())
    replace = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    replace[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(place.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(_opened(spark, source)[1], place, replace)
