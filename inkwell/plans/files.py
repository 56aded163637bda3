"""Bitmap file jobs: validate listed copies, plan staging, catalogue a run's classes."""

from __future__ import annotations

import os
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from inkwell.functions.text import class_entries, file_name_for_class, has_repeats
from inkwell.operators import files as FL
from inkwell.operators.runs import valid_runs
from inkwell.operators.sampling import run_split
from inkwell.plans.split import RunOptions, resolve_run, run_labels
from inkwell.session import job_dir
from inkwell.sources import npy
from inkwell.sources.bitmap_files import read_stored_files
from inkwell.sources.shared_files import file_heads, place_files
from inkwell.sources.tables import read_table

CATALOG_COLUMNS = ["label_id", "class_name", "shard", "file_name", "source", "rows_available",
                   "npy_shape", "file_size_mb"]


def _listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bitmap_listing")


def validate_store_files(spark: SparkSession, root: str) -> DataFrame:
    return FL.validate_store_files(_listing(spark, root))


def plan_file_staging(spark: SparkSession, root: str) -> DataFrame:
    return FL.plan_file_staging(_listing(spark, root))


def stale_cache_copies(spark: SparkSession, root: str) -> DataFrame:
    return FL.stale_cache_copies(_listing(spark, root))


def source_file_names(spark: SparkSession, root: str, base_url: str = FL.DEFAULT_BASE_URL) -> DataFrame:
    runs = read_table(spark, root, "training_runs")
    entries = runs.select("run_id", F.posexplode(class_entries(F.col("classes_csv"))).alias("label_id", "class_name"))
    entries = entries.withColumn("label_id", F.col("label_id").cast("int"))
    return FL.source_file_names(entries, base_url)


def run_class_list(spark: SparkSession, root: str, run_id: str | None = None) -> tuple[str, list[str]]:
    """(run_id, class names) of one run; default: the first run by id whose
    class list repeats neither a name nor a file name. Raises on repeated names or file-name
    collisions, which would make two classes share one file."""
    runs = (read_table(spark, root, "training_runs").select("run_id", class_entries(F.col("classes_csv")).alias("c"))
            .withColumn("files", F.transform("c", file_name_for_class)))
    if run_id is None:
        rows = (runs.where((F.size("c") > 0) & ~has_repeats(F.col("c")) & ~has_repeats(F.col("files")))
                .orderBy("run_id").limit(1).collect())
    else:
        rows = runs.where(F.col("run_id") == run_id).collect()
    if not rows:
        raise ValueError(f"no class list for run {run_id!r}")
    rid, classes = rows[0]["run_id"], list(rows[0]["c"])
    if len(set(classes)) != len(classes):
        raise ValueError(f"run {rid} repeats a class name")
    files: dict[str, str] = {}
    for c, f in zip(classes, rows[0]["files"]):
        if f in files:
            raise ValueError(f"classes {files[f]!r} and {c!r} share file {f}")
        files[f] = c
    return rid, classes


def _labels(spark: SparkSession, classes: list[str]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(classes)), "label_id int, class_name string")


def class_file_metadata(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    _, classes = run_class_list(spark, root, run_id)
    return FL.class_file_metadata(_labels(spark, classes), _listing(spark, root))


def _fault(size: int, head: bytes) -> str | None:
    return npy.verdict(size, head)[2]


def origin_path(origin: str, class_name: str, file_name: str) -> str:
    """Web addresses hold the class name, percent-encoded; folders hold the class's file name."""
    web = origin.startswith(("http://", "https://"))
    return f"{origin.rstrip('/')}/{quote(class_name, safe='') + '.npy' if web else file_name}"


def place_class_files(spark: SparkSession, files: list[Row], cache_root: str, store_root: str, origin: str) -> None:
    """Bring class files into the cache: copies of the store's, and new ones from ``origin``, also put in the store.

    ``files`` have ``class_name, shard, file_name, source, source_path``. A file that turns out
    to be invalid is an error.
    """
    def below(f: Row) -> str:
        return f"{f['shard']}/{f['file_name']}" if f["shard"] else f["file_name"]

    place_files(spark, {below(f): f["source_path"] for f in files if f["source"] == FL.SOURCE_STORE}, cache_root, _fault)
    fetched = {below(f): origin_path(origin, f["class_name"], f["file_name"]) for f in files if f["source"] == FL.SOURCE_DOWNLOAD}
    place_files(spark, fetched, cache_root, _fault)
    place_files(spark, {name: f"{cache_root.rstrip('/')}/{name}" for name in fetched}, store_root, _fault)


def catalog_bitmap_files(spark: SparkSession, root: str, out_dir: str | None = None,
                         run_id: str | None = None, base_url: str = FL.DEFAULT_BASE_URL,
                         place: bool = True, cache_root: str = FL.CACHE_ROOT,
                         store_root: str = FL.STORE_ROOT, listing: DataFrame | None = None) -> DataFrame:
    """Whole ingest catalogue for one run's classes.

    Rejects repeated names and shared file names, decides per class and
    shard where the file comes from, brings it into the cache, and replaces
    ``out_dir/class_metadata``; see :func:`place_class_files`. ``out_dir/listing``
    then lists the copies that exist, so a run over it copies nothing. The
    roots may lie on any store that Spark can read. ``listing`` defaults to the
    table in ``root``; without ``place`` the job only plans.
    """
    out_dir = out_dir or job_dir(spark, "catalog_bitmap_files", root, run_id)
    _, classes = run_class_list(spark, root, run_id)
    listing = _listing(spark, root) if listing is None else listing
    catalog = FL.catalog_class_files(_labels(spark, classes), listing, cache_root, store_root).checkpoint()
    if place:
        missing = catalog.where(F.col("source") != FL.SOURCE_CACHE)
        place_class_files(spark, missing.select("class_name", "shard", "file_name", "source", "source_path").collect(),
                          cache_root, store_root, base_url)
        plan = FL.staging_plan(listing, cache_root, store_root).join(catalog.select("file_name"), "file_name", "left_semi")
        FL.listing_after_staging(listing, plan, cache_root).write.mode("overwrite").parquet(
            os.path.join(out_dir, "listing"))
    result = catalog.select(*CATALOG_COLUMNS)
    result.write.mode("overwrite").parquet(os.path.join(out_dir, "class_metadata"))
    return spark.read.parquet(os.path.join(out_dir, "class_metadata"))


def run_with_own_files(spark: SparkSession, root: str, run_id: str | None = None) -> RunOptions:
    """Options of a valid run whose classes share no file name; by default the first by id."""
    if run_id is None:
        runs = valid_runs(read_table(spark, root, "training_runs"))
        first = runs.where(~has_repeats(F.transform("classes", file_name_for_class))).agg(F.min("run_id")).first()[0]
        if first is None:
            raise ValueError("no valid run has a file of its own for every class")
        run_id = first
    run_class_list(spark, root, run_id)
    return resolve_run(spark, root, run_id)


def prepare_run_from_class_files(spark: SparkSession, root: str, cache_root: str, store_root: str, origin: str,
                                 run_id: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Whole data job from a run's class list to its training data, read from class files.

    Each class's file is used from the cache if it is valid there, else copied from the store, else fetched
    from ``origin`` into both. The run's sample is drawn from the numbers of rows in the files' headers, so
    only sampled images are decoded. The folders may lie on any store that Spark can read. Writes
    ``class_metadata`` and ``split_summary`` below ``out_dir`` and returns ``label_id, class_name,
    row_idx, split, source, pixels``; a second run places nothing.
    """
    opts = run_with_own_files(spark, root, run_id)
    out_dir = out_dir or job_dir(spark, "prepare_run_from_class_files", root, run_id, cache_root, store_root, origin)
    labels = run_labels(spark, opts)
    files = FL.class_files(labels).orderBy("label_id").collect()
    cached = {f["file_name"]: f"{cache_root.rstrip('/')}/{f['file_name']}" for f in files}
    stored = {name: f"{store_root.rstrip('/')}/{name}" for name in cached}
    heads = file_heads(spark, [*cached.values(), *stored.values()])

    def usable(path: str) -> bool:
        return path in heads and _fault(*heads[path]) is None

    sources = {name: FL.SOURCE_CACHE if usable(cached[name]) else FL.SOURCE_STORE if usable(stored[name]) else FL.SOURCE_DOWNLOAD
               for name in cached}
    place_class_files(spark, [Row(class_name=f["class_name"], shard=None, file_name=f["file_name"], source=sources[f["file_name"]],
                                  source_path=stored[f["file_name"]]) for f in files], cache_root, store_root, origin)

    heads = file_heads(spark, cached.values())
    found = [(f["label_id"], f["class_name"], f["file_name"], sources[f["file_name"]], npy.verdict(*heads[cached[f["file_name"]]])[1],
              heads[cached[f["file_name"]]][0]) for f in files]
    metadata = spark.createDataFrame(found, "label_id int, class_name string, file_name string, source string, rows_available bigint, size bigint")
    metadata.withColumns({"npy_shape": F.format_string("(%d, 784)", "rows_available"), "file_size_mb": F.bround(F.col("size") / 1048576.0, 2)}).drop(
        "size").write.mode("overwrite").parquet(os.path.join(out_dir, "class_metadata"))

    positions = metadata.where("rows_available > 0").select("class_name", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("rows_available") - 1)).alias("row_idx"))
    keys, summary = run_split(positions.withColumn("drawing_id", F.col("row_idx")), labels, opts.samples_per_class, opts.seed, opts.val_ratio)
    summary.write.mode("overwrite").parquet(os.path.join(out_dir, "split_summary"))
    keys = keys.select("label_id", "class_name", "row_idx", "split").checkpoint()
    # At most the run's sample size for each class.
    chosen = keys.groupBy("class_name").agg(F.collect_list("row_idx").alias("rows"))
    images = read_stored_files(spark, [(f["class_name"], cached[f["file_name"]]) for f in files], chosen)
    return images.join(keys, ["class_name", "row_idx"]).join(F.broadcast(metadata.select("class_name", "source")), "class_name").select(
        "label_id", "class_name", "row_idx", "split", "source", "pixels")
