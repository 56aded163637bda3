"""Bitmap file catalogue: listed copies, their verdicts and staging decisions.

Each class's drawings live in ``.npy`` files, one per class in each shard
directory, with copies in a local cache tier and a shared store tier. The
listing (one row per copy) is validated by a projection over the header
text; staging picks, per (file name, shard), the cache copy when it is
valid, else the store copy (to be copied into the cache), else a download.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkwell.functions.text import download_url, file_name_for_class
from inkwell.operators.sampling import hash_rank
from inkwell.sources.npy import header_verdict

# Public download location of the per-class bitmap files.
DEFAULT_BASE_URL = "https://storage.googleapis.com/quickdraw_dataset/full/numpy_bitmap"

CACHE_ROOT = "/local_disk/doodles"
STORE_ROOT = "/mnt/doodle_store"

SOURCE_CACHE = "driver_cache"
SOURCE_STORE = "persistent_cache_copied_to_driver"
SOURCE_DOWNLOAD = "downloaded"


def _relative(path, root: str):
    prefix = root.rstrip("/") + "/"
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30))


def listed_copies(listing: DataFrame, cache_root: str = CACHE_ROOT, store_root: str = STORE_ROOT) -> DataFrame:
    """Listing rows with ``file_name``, ``shard`` and the header verdict."""
    path = F.col("path")
    rel = F.coalesce(_relative(path, cache_root), _relative(path, store_root), path)
    shard = F.when(rel.contains("/"), F.regexp_extract(rel, r"^(.*)/[^/]*$", 1)).otherwise(F.lit(""))
    return listing.select(
        "copy_id", "path", "tier", "size_bytes", "npy_header", "modified_at",
        F.substring_index(path, "/", -1).alias("file_name"),
        shard.alias("shard"),
        header_verdict(F.col("npy_header"), F.col("size_bytes")).alias("v"))


def validate_store_files(listing: DataFrame) -> DataFrame:
    return listed_copies(listing).select(
        "copy_id", "file_name", "tier", F.col("v.valid").alias("valid"),
        F.col("v.rows").alias("rows"), F.col("v.reason").alias("reason"))


def _best(tier: str):
    """Smallest-id valid copy of a tier: struct<copy_id, rows, size_bytes, header>."""
    cond = (F.col("tier") == tier) & F.col("v.valid")
    return F.min(F.when(cond, F.struct(F.col("copy_id"), F.col("v.rows").alias("rows"),
                                       F.col("size_bytes"), F.col("npy_header"), F.col("path"))))


def staging_plan(listing: DataFrame, cache_root: str = CACHE_ROOT, store_root: str = STORE_ROOT) -> DataFrame:
    """Per (file_name, shard) of non-temporary copies: source and chosen copy."""
    copies = listed_copies(listing, cache_root, store_root).where(~F.col("path").endswith(".tmp"))
    per_file = copies.groupBy("file_name", "shard").agg(
        _best("cache").alias("cache"), _best("store").alias("store"))
    source = (F.when(F.col("cache").isNotNull(), F.lit(SOURCE_CACHE))
               .when(F.col("store").isNotNull(), F.lit(SOURCE_STORE))
               .otherwise(F.lit(SOURCE_DOWNLOAD)))
    chosen = F.coalesce(F.col("cache"), F.col("store"))
    return per_file.select("file_name", "shard", source.alias("source"),
                           chosen["copy_id"].alias("copy_id"), chosen["rows"].alias("rows"),
                           chosen["size_bytes"].alias("size_bytes"), chosen["npy_header"].alias("npy_header"),
                           chosen["path"].alias("source_path"))


def plan_file_staging(listing: DataFrame) -> DataFrame:
    return staging_plan(listing).select("file_name", "shard", "source", "copy_id")


def listing_after_staging(listing: DataFrame, plan: DataFrame, cache_root: str = CACHE_ROOT,
                          copied_at=None) -> DataFrame:
    """The listing once store copies are placed in the cache.

    Every 'persistent_cache_copied_to_driver' file gets a cache copy with
    the store copy's size and header, replacing any invalid cache copy at
    that path. New copy ids follow the largest listed id, ranked by path.
    """
    copies = (plan.where(F.col("source") == SOURCE_STORE)
              .select(F.concat_ws("/", F.lit(cache_root.rstrip("/")),
                                  F.when(F.col("shard") != "", F.col("shard")), F.col("file_name")).alias("path"),
                      "size_bytes", "npy_header"))
    max_id = listing.agg(F.max("copy_id")).first()[0] or 0
    ranked = hash_rank(copies.withColumn("_g", F.lit(0)).withColumn("_h", F.xxhash64("path")),
                       ["_g"], "_h", "path")
    stamp = F.current_timestamp() if copied_at is None else F.lit(copied_at).cast("timestamp")
    new_rows = ranked.select(
        (F.lit(max_id) + F.col("rank")).alias("copy_id"), "path", F.lit("cache").alias("tier"),
        "size_bytes", "npy_header", stamp.alias("modified_at"))
    kept = listing.join(new_rows.select("path"), "path", "left_anti")
    return kept.select(*listing.columns).unionByName(new_rows)


def class_files(labels: DataFrame) -> DataFrame:
    """``label_id, class_name, file_name`` for a label dictionary."""
    return labels.select("label_id", "class_name", file_name_for_class(F.col("class_name")).alias("file_name"))


def catalog_class_files(labels: DataFrame, listing: DataFrame, cache_root: str = CACHE_ROOT,
                        store_root: str = STORE_ROOT) -> DataFrame:
    """One row per class and shard listing its file; classes with no listed
    copy get one row with null shard to be downloaded."""
    plan = staging_plan(listing, cache_root, store_root)
    rows = class_files(labels).join(plan, "file_name", "left")
    downloaded = F.col("source").isNull() | (F.col("source") == SOURCE_DOWNLOAD)
    return rows.select(
        F.col("label_id").cast("int"), "class_name", "shard", "file_name",
        F.coalesce(F.col("source"), F.lit(SOURCE_DOWNLOAD)).alias("source"),
        F.when(~downloaded, F.col("rows")).cast("long").alias("rows_available"),
        F.when(~downloaded, F.format_string("(%d, 784)", F.col("rows"))).alias("npy_shape"),
        F.when(~downloaded, F.bround(F.col("size_bytes") / 1048576.0, 2)).alias("file_size_mb"),
        "copy_id", "source_path")


def class_file_metadata(labels: DataFrame, listing: DataFrame, cache_root: str = CACHE_ROOT,
                        store_root: str = STORE_ROOT) -> DataFrame:
    """Per class: rows and size over the chosen valid copies, missing shards."""
    plan = staging_plan(listing, cache_root, store_root)
    rows = class_files(labels).join(plan, "file_name", "left")
    valid = F.col("source").isNotNull() & (F.col("source") != SOURCE_DOWNLOAD)
    return (rows.groupBy("label_id", "class_name")
            .agg(F.coalesce(F.sum(F.when(valid, F.col("rows"))), F.lit(0)).cast("long").alias("rows_available"),
                 F.bround(F.coalesce(F.sum(F.when(valid, F.col("size_bytes"))), F.lit(0)) / 1048576.0, 2)
                  .alias("file_size_mb"),
                 F.count_if(F.col("source") == SOURCE_DOWNLOAD).cast("long").alias("files_missing"))
            .select(F.col("label_id").cast("int"), "class_name", "rows_available", "file_size_mb",
                    "files_missing"))


def source_file_names(labels_with_repeats: DataFrame, base_url: str) -> DataFrame:
    """File name and download address of every list entry, with collisions.

    ``collides`` is true when another entry of the same run with a different
    class name maps to the same file name.
    """
    names = labels_with_repeats.select(
        "run_id", "label_id", "class_name",
        file_name_for_class(F.col("class_name")).alias("file_name"),
        download_url(base_url, F.col("class_name")).alias("url"))
    distinct_names = F.size(F.collect_set("class_name").over(Window.partitionBy("run_id", "file_name")))
    return names.withColumn("collides", distinct_names > 1)


def stale_cache_copies(listing: DataFrame, cache_root: str = CACHE_ROOT, store_root: str = STORE_ROOT) -> DataFrame:
    """Cache copies older than the store copy of the same (file, shard)
    whose size or header differs: the plan would keep using the cached
    file although the store holds a newer one.

    One cache row meets one store row per (file, shard) key, so the join
    emits at most one pair per copy.
    """
    copies = listed_copies(listing, cache_root, store_root).where(~F.col("path").endswith(".tmp"))
    cache = copies.where(F.col("tier") == "cache").select(
        "file_name", "shard", F.col("copy_id").alias("cache_copy_id"),
        F.col("modified_at").alias("cache_modified_at"), F.col("size_bytes").alias("cache_size"),
        F.col("npy_header").alias("cache_header"))
    store = copies.where(F.col("tier") == "store").groupBy("file_name", "shard").agg(
        F.max(F.struct("modified_at", "copy_id", "size_bytes", "npy_header")).alias("s"))
    pairs = cache.join(store, ["file_name", "shard"])
    differs = ((F.col("cache_size") != F.col("s.size_bytes"))
               | ~F.col("cache_header").eqNullSafe(F.col("s.npy_header")))
    return (pairs.where((F.col("cache_modified_at") < F.col("s.modified_at")) & differs)
            .select("file_name", "shard", "cache_copy_id", F.col("s.copy_id").alias("store_copy_id"),
                    "cache_modified_at", F.col("s.modified_at").alias("store_modified_at"),
                    "cache_size", F.col("s.size_bytes").alias("store_size")))
