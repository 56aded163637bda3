"""Per-class ``.npy`` bitmap files as a Spark data source.

``spark.read.format("bitmap_npy")`` scans class files as
``class_name, row_idx, pixels`` rows. Executors first check each file's
header, then every file is cut into row ranges, one input partition each; executors then read just their rows from disk, honouring
the header's dtype and memory order, and hand them to Spark as Arrow
batches. No file is ever loaded whole, and a large class spreads over as
many tasks as it has ranges. Writing goes the same way: many tasks fill the
ranges of one file.

Real files are also validated by an executor-side operator, so a listing
of any size is checked in parallel.
"""

from __future__ import annotations

import json
import mmap

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from inkwell.functions.text import file_name_for_class
from inkwell.operators.drawings import shape_reason
from inkwell.session import ensure_importable
from inkwell.sources import npy
from inkwell.sources.shared_files import file_contents, file_heads, mounted_paths

SCHEMA = "class_name string, row_idx bigint, pixels array<smallint>"


def drawing_batch(class_name: str, row_idx: np.ndarray, images: np.ndarray) -> pa.RecordBatch:
    n, width = images.shape
    offsets = pa.array(np.arange(0, (n + 1) * width, width, dtype=np.int32))
    pixels = pa.ListArray.from_arrays(offsets, pa.array(images.reshape(-1), type=pa.int16()))
    return pa.RecordBatch.from_arrays(
        [pa.array([class_name] * n, type=pa.string()), pa.array(row_idx, type=pa.int64()), pixels],
        names=["class_name", "row_idx", "pixels"])


class RowRange(InputPartition):
    def __init__(self, class_name: str, path: str, start: int, stop: int):
        self.class_name = class_name
        self.path = path
        self.start = start
        self.stop = stop


class BitmapFileReader(DataSourceReader):
    def __init__(self, options):
        self.files = json.loads(options["files"])
        self.rows_per_partition = int(options.get("rows_per_partition", 4096))

    def partitions(self):
        parts = []
        for class_name, path, rows in self.files:
            for start in range(0, rows, self.rows_per_partition):
                parts.append(RowRange(class_name, path, start, min(rows, start + self.rows_per_partition)))
        return parts

    def read(self, partition: RowRange):
        block = npy.read_rows(partition.path, partition.start, partition.stop)
        yield drawing_batch(partition.class_name, np.arange(partition.start, partition.stop), block)


class BitmapFileSource(DataSource):
    @classmethod
    def name(cls):
        return "bitmap_npy"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return BitmapFileReader(self.options)


def in_mounted_folder(path: str) -> bool:
    return "://" not in path or path.startswith("file://")


def read_stored_files(spark: SparkSession, files: list[tuple[str, str]], chosen: DataFrame | None = None,
                      rows_per_batch: int = 4096) -> DataFrame:
    """Scan class files ``(class name, path)`` on any store that Spark can read, each by one task.

    With ``chosen`` (``class_name, rows``: positions in the file), only these images are decoded. Files in
    mounted folders are mapped, so only the images' own bytes are read; those on other stores are read whole.
    """
    ensure_importable(spark)
    mounted = mounted_paths(spark, [path for _, path in files])
    names = spark.createDataFrame([(name, mounted[path] if mounted else path) for name, path in files], "class_name string, path string")
    if chosen is not None:
        names = names.join(chosen, "class_name")
    columns = ["class_name", "path" if mounted else "content"] + (["rows"] if chosen is not None else [])
    if mounted:
        contents = names.repartition(4 * spark.sparkContext.defaultParallelism)
    else:
        contents = file_contents(spark, [path for _, path in files]).join(F.broadcast(names), "path")

    def decode(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                class_name, content = batch.column(0)[k].as_py(), batch.column(1)[k].as_py()
                if mounted:
                    with open(content, "rb") as fh:
                        content = mmap.mmap(fh.fileno(), 0, access=mmap.ACCESS_READ)
                rows = np.sort(batch.column(2)[k].values.to_numpy()) if "rows" in columns else np.arange(npy.row_count(content))
                for at in range(0, len(rows), rows_per_batch):
                    part = rows[at:at + rows_per_batch]
                    yield drawing_batch(class_name, part, npy.image_rows(content, part))

    return contents.select(columns).mapInArrow(decode, SCHEMA)


def read_bitmap_files(spark: SparkSession, files: dict[str, str] | list[tuple[str, str]],
                      rows_per_partition: int = 4096) -> DataFrame:
    """Scan class files (class name -> path) as drawing rows.

    Files in mounted folders are read in ranges of ``rows_per_partition`` rows, files on other stores
    whole. Class names come from the mapping, never from file names, since the
    file naming is lossy ('a b' and 'a_b' share a file name). A file that is
    missing, cut off or not of shape (N, 784) is an error that names it.
    """
    ensure_importable(spark)
    spark.dataSource.register(BitmapFileSource)
    pairs = list(files.items()) if isinstance(files, dict) else list(files)
    if not all(in_mounted_folder(path) for _, path in pairs):
        heads = file_heads(spark, [path for _, path in pairs])
        faults = {path: npy.verdict(*heads[path])[2] if path in heads else "missing file" for _, path in pairs}
        refuse_unusable({path: fault for path, fault in faults.items() if fault})
        return read_stored_files(spark, pairs, rows_per_batch=rows_per_partition)
    pairs = [(name, path.removeprefix("file://")) for name, path in pairs]
    checked = validate_files(spark.createDataFrame(pairs, "class_name string, path string")).collect()
    refuse_unusable({r["path"]: r["reason"] for r in checked if not r["valid"]})
    return (spark.read.format("bitmap_npy")
            .option("files", json.dumps([(r["class_name"], r["path"], r["rows"]) for r in checked]))
            .option("rows_per_partition", rows_per_partition)
            .load())


def refuse_unusable(faults: dict[str, str]) -> None:
    if faults:
        raise ValueError("unusable bitmap files: " + "; ".join(f"{path}: {fault}" for path, fault in sorted(faults.items())))


def validate_files(paths: DataFrame, path_col: str = "path", width: int = npy.IMAGE_WIDTH) -> DataFrame:
    """Add ``valid``, ``rows`` and ``reason`` for the real file at each path.

    Each executor opens only the headers of its files; any error makes the
    file invalid with a reason.
    """
    ensure_importable(paths.sparkSession)
    schema = T.StructType(list(paths.schema.fields) + [
        T.StructField("valid", T.BooleanType()), T.StructField("rows", T.LongType()),
        T.StructField("reason", T.StringType())])

    def check(batches):
        for pdf in batches:
            verdicts = [npy.file_verdict(p, width) if isinstance(p, str) else (False, None, "no path")
                        for p in pdf[path_col]]
            out = pdf.copy()
            out["valid"] = [v[0] for v in verdicts]
            out["rows"] = pd.array([v[1] for v in verdicts], dtype="Int64")
            out["reason"] = [v[2] for v in verdicts]
            yield out
    return paths.mapInPandas(check, schema)


# Stored positions ranked together when a class is written; larger classes have more such buckets.
BUCKET_POSITIONS = 4096


def write_class_files(drawings: DataFrame, folder: str, dtype: Column | str = "|u1",
                      column_major: Column | bool = False) -> dict[str, str]:
    """Write each class's images, in stored order, to one ``.npy`` file and return their paths by class.

    ``folder`` must be visible to all executors. Each class has a folder of its own, as file names
    of different classes may be equal. Drawings without a proper image and copies are left out.
    ``dtype`` and ``column_major`` may depend on ``class_name``. Positions follow from the counts of narrow
    keys, so images are shuffled once.
    """
    spark = drawings.sparkSession
    ensure_importable(spark)
    usable = drawings.where(shape_reason(F.col("pixels")).isNull()).withColumn("bucket", F.floor(F.col("row_idx") / BUCKET_POSITIONS))
    path = F.concat_ws("/", F.lit(folder.rstrip("/")), F.md5("class_name"), file_name_for_class(F.col("class_name")))
    counts = (usable.select("class_name", "bucket", "row_idx", "drawing_id").distinct()
              .groupBy("class_name", "bucket").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    files = counts.groupBy("class_name").agg(F.sum("n").alias("rows")).select(
        "class_name", path.alias("path"), "rows", (F.lit(dtype) if isinstance(dtype, str) else dtype).alias("dtype"),
        (F.lit(column_major) if isinstance(column_major, bool) else column_major).alias("column_major"))

    def create(batches):
        for pdf in batches:
            for row in pdf.itertuples():
                npy.create_file(row.path, row.rows, row.dtype, row.column_major)
            yield pdf[["class_name", "path"]]
    made = files.mapInPandas(create, "class_name string, path string").checkpoint()

    before = Window.partitionBy("class_name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("class_name", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")).join(made, "class_name")
    # Copies share a rank, and are written over each other.
    rank = F.dense_rank().over(Window.partitionBy("class_name", "bucket").orderBy("row_idx", "drawing_id"))
    ranked = usable.select("class_name", "bucket", "row_idx", "drawing_id", F.col("pixels").cast("array<smallint>").alias("pixels")).withColumn("rank", rank)

    def fill(batches):
        for batch in batches:
            images = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(-1, npy.IMAGE_WIDTH)
            paths, places = batch.column(0).to_pandas().to_numpy(), batch.column(1).to_numpy()
            cuts = np.flatnonzero((paths[1:] != paths[:-1]) | (places[1:] != places[:-1] + 1)) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(places)]):
                if start < stop:
                    npy.write_rows(paths[start], int(places[start]), images[start:stop])
            yield pa.RecordBatch.from_pydict({"rows": pa.array([len(places)], pa.int64())})
    # One row for each class and some thousand drawings.
    (ranked.join(F.broadcast(starts), ["class_name", "bucket"]).select("path", (F.col("start") + F.col("rank") - 1).alias("place"), "pixels")
     .mapInArrow(fill, "rows long").agg(F.sum("rows")).collect())
    return {r["class_name"]: r["path"] for r in made.collect()}
