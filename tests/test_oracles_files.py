"""File catalogue, model and request-delivery jobs against DuckDB statements."""

import pytest

from inkwell.plans import files as FJ
from inkwell.plans import serving as SV
from tests.conftest import data_root
from tests.support import assert_same_rows, duckdb_rows, oracle_sql, spark_rows

JOBS = {
    "validate_store_files": (FJ.validate_store_files, None),
    "plan_file_staging": (FJ.plan_file_staging, None),
    "stale_cache_copies": (FJ.stale_cache_copies, None),
    "class_file_metadata": (FJ.class_file_metadata, None),
    "source_file_names": (FJ.source_file_names, None),
    "dedupe_request_retries": (SV.dedupe_request_retries, None),
    "class_mapping_json": (SV.class_mapping_json, None),
    "linear_logits": (SV.linear_logits, None),
    "predict_drawings": (SV.predict_drawings, None),
}
SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("table_set", SETS)
def test_catalog_matches_oracle(spark, scratch, table_set):
    root = f"{data_root()}/{table_set}"
    expected = duckdb_rows(root, oracle_sql("catalog_bitmap_files"))
    assert_same_rows(spark_rows(FJ.catalog_bitmap_files(spark, root, scratch, place=False)), expected)


def test_invalid_copies_carry_a_reason(spark):
    rows = spark_rows(FJ.validate_store_files(spark, f"{data_root()}/sf0.01"))
    assert all((r["reason"] is None) == r["valid"] for r in rows)
    assert all(r["reason"] for r in rows if not r["valid"])
