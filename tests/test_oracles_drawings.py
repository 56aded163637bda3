"""Drawing and sampling jobs compared with independent DuckDB statements."""

import pytest

from inkwell.plans import drawings as D
from inkwell.plans import split as SP
from tests.conftest import data_root
from tests.support import assert_same_rows, duckdb_rows, oracle_sql, spark_rows

JOBS = {
    "validate_pixel_shape": D.validate_pixel_shape,
    "normalize_pixels": D.normalize_pixels,
    "denormalize_pixels": D.denormalize_pixels,
    "reshape_to_grid": D.reshape_to_grid,
    "mean_class_image": D.mean_class_image,
    "ink_statistics_per_class": D.ink_statistics_per_class,
    "pixel_intensity_histogram": D.pixel_intensity_histogram,
    "class_balance_report": D.class_balance_report,
    "class_example_images": D.class_example_images,
    "conflicting_label_drawings": D.conflicting_label_drawings,
    "stratified_sample": SP.stratified_sample,
    "train_validation_split": SP.train_validation_split,
    "split_summary": SP.split_summary,
    "class_coverage_per_run": SP.class_coverage_per_run,
    "gather_split_pixels": SP.gather_split_pixels,
}
SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("table_set", SETS)
def test_build_split_dataset_matches_oracle(spark, scratch, table_set):
    root = f"{data_root()}/{table_set}"
    expected = duckdb_rows(root, oracle_sql("build_split_dataset"))
    assert_same_rows(spark_rows(SP.build_split_dataset(spark, root, scratch)), expected)


@pytest.mark.parametrize("table_set", SETS)
def test_ingest_drawings_keeps_valid_distinct_rows(spark, scratch, table_set):
    root = f"{data_root()}/{table_set}"
    expected = duckdb_rows(root, """SELECT DISTINCT ON (drawing_id) drawing_id, class_name, row_idx, pixels FROM drawings
        WHERE pixels IS NOT NULL AND len(pixels) = 784 AND NOT list_bool_or(list_transform(pixels, lambda x: x IS NULL OR x < 0 OR x > 255))""")
    out = D.ingest_drawings(spark, root, scratch)
    first = spark_rows(out)
    assert_same_rows(first, expected)
    again = D.ingest(spark, out, scratch + "/again")
    assert_same_rows(spark_rows(again), first)
    quarantined = spark.read.parquet(scratch + "/quarantine")
    assert quarantined.count() == quarantined.select("drawing_id").distinct().count()
