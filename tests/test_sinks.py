"""Table sinks: managed tables with safe names, CSV exports, partition upserts."""

import os

from inkwell.plans import evaluation as EV
from tests.conftest import data_root


def test_report_exports_csv_with_header(spark, scratch):
    root = f"{data_root()}/sf0.01"
    EV.evaluate_run_report(spark, root, scratch)
    csv = spark.read.option("header", True).csv(os.path.join(scratch, "class_metrics_csv"))
    metrics = spark.read.parquet(os.path.join(scratch, "class_metrics"))
    assert csv.columns == metrics.columns and csv.count() == metrics.count()
    assert spark.read.parquet(os.path.join(scratch, "prediction_preview")).count() > 0
