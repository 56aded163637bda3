"""Jobs over the raw ``drawings`` table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from inkwell.operators import drawings as D
from inkwell.session import job_dir
from inkwell.sources.tables import DRAWINGS, read_table


def _drawings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "drawings")


def validate_pixel_shape(spark: SparkSession, root: str, strict: bool = False,
                         quarantine_out: str | None = None) -> DataFrame:
    """Verdict per drawing; invalid rows are written with their reason to
    ``quarantine_out`` (default: below the work folder). ``strict`` fails
    on the first invalid row instead."""
    raw = _drawings(spark, root)
    verdicts = D.validate_pixel_shape(raw, strict)
    if not strict:
        D.quarantine(raw).write.mode("overwrite").parquet(
            quarantine_out or job_dir(spark, "validate_pixel_shape", root) + "/quarantine")
    return verdicts


def normalize_pixels(spark: SparkSession, root: str) -> DataFrame:
    return D.normalize_pixels(_drawings(spark, root))


def denormalize_pixels(spark: SparkSession, root: str) -> DataFrame:
    return D.denormalize_pixels(_drawings(spark, root))


def reshape_to_grid(spark: SparkSession, root: str) -> DataFrame:
    return D.reshape_to_grid(_drawings(spark, root))


def mean_class_image(spark: SparkSession, root: str) -> DataFrame:
    return D.mean_class_image(_drawings(spark, root))


def ink_statistics_per_class(spark: SparkSession, root: str) -> DataFrame:
    return D.ink_statistics_per_class(_drawings(spark, root))


def pixel_intensity_histogram(spark: SparkSession, root: str) -> DataFrame:
    return D.pixel_intensity_histogram(_drawings(spark, root))


def approx_ink_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return D.approx_ink_quantiles(_drawings(spark, root))


def approx_distinct_drawings(spark: SparkSession, root: str) -> DataFrame:
    return D.approx_distinct_drawings(_drawings(spark, root))


def class_balance_report(spark: SparkSession, root: str) -> DataFrame:
    return D.class_balance_report(_drawings(spark, root))


def class_example_images(spark: SparkSession, root: str) -> DataFrame:
    return D.class_example_images(_drawings(spark, root))


def conflicting_label_drawings(spark: SparkSession, root: str) -> DataFrame:
    return D.conflicting_label_drawings(_drawings(spark, root))


def ingest_drawings(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Read raw rows with the declared schema, quarantine invalid bitmaps,
    drop repeats and write the clean table partitioned by class.

    Writes ``out_dir/drawings`` (Parquet, partitioned by ``class_name``) and
    ``out_dir/quarantine`` (invalid rows with a reason); returns the clean
    table as read back with the declared schema.
    """
    out_dir = out_dir or job_dir(spark, "ingest_drawings", root)
    return ingest(spark, _drawings(spark, root), out_dir)


def ingest(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Quarantine, deduplicate and write ``raw`` drawing rows below ``out_dir``."""
    clean_path = os.path.join(out_dir, "drawings")
    D.quarantine(raw).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    D.clean_drawings(raw).write.mode("overwrite").partitionBy("class_name").parquet(clean_path)
    return read_clean_drawings(spark, clean_path)


def read_clean_drawings(spark: SparkSession, path: str) -> DataFrame:
    """Read a clean drawing table; the declared schema keeps class names text."""
    return spark.read.schema(DRAWINGS).parquet(path).select("drawing_id", "class_name", "row_idx", "pixels")
