"""Physical-plan properties that keep the jobs scalable."""

import pytest
from pyspark.sql import functions as F

from inkwell.operators import drawings as DO
from inkwell.plans import drawings as D
from inkwell.plans import evaluation as EV
from inkwell.plans import serving as SV
from inkwell.plans import split as SP
from inkwell.sources.tables import read_table
from tests.conftest import data_root


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _scan_lines(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line and table in line]


def test_predictions_are_deduplicated_without_their_images(spark):
    # Rows with arrays can only be deduplicated by sorting them.
    assert "SortAggregate" not in executed_plan(SV.predict_drawings(spark, f"{data_root()}/sf0.01"))


def test_filtered_predictions_score_each_image_once(spark):
    root = f"{data_root()}/sf0.001"
    predictions, _ = SV.scored_images(spark, read_table(spark, root, "score_requests"), read_table(spark, root, "linear_models"))
    certain = predictions.where(~F.isnan("confidence")).select("request_id", "predicted_class")
    assert certain._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_confusion_metrics_read_the_logits_once(spark):
    plan = executed_plan(EV.class_metrics(spark, f"{data_root()}/sf0.01"))
    assert len([l for l in plan.splitlines() if "FileScan" in l and "val_logits" in l]) == 1


def test_window_limits_apply_before_the_shuffle(spark):
    plan = executed_plan(EV.prediction_preview(spark, f"{data_root()}/sf0.01"))
    assert "WindowGroupLimit" in plan


def test_ingest_range_partitions_by_class_and_drawing(spark):
    raw = read_table(spark, f"{data_root()}/sf0.01", "drawings")
    plan = DO.clean_drawings(raw)._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning(class_name" in plan
    assert plan.count("Exchange") == 1


def test_split_from_the_clean_table_reads_no_pixels(spark, scratch):
    from inkwell.operators import sampling as S
    from tests.support import assert_same_rows, spark_rows
    root = f"{data_root()}/sf0.01"
    clean = D.ingest_drawings(spark, root, scratch)
    from_raw = spark_rows(SP.build_split_dataset(spark, root, scratch + "/raw"))
    from_clean = spark_rows(SP.build_split_dataset(spark, root, scratch + "/clean", clean_drawings=clean))
    assert_same_rows(from_clean, from_raw)
    scan = [line for line in executed_plan(S.candidates(clean, clean=True)).splitlines() if "FileScan" in line]
    assert scan and all("pixels" not in line for line in scan)
