"""Streaming jobs over the stored request table, run to completion.

Each call reads ``score_requests`` as a stream with a checkpoint in the
session's shared folder and returns the job's final output. Calling again
over the same input (or with the same ``out_dir``) resumes: committed
batches are not read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from inkwell.session import job_dir
from inkwell.sources.tables import read_table, table_path
from inkwell.streaming import requests as SR


def _dirs(spark: SparkSession, name: str, root: str, out_dir: str | None) -> tuple[str, str]:
    base = out_dir or job_dir(spark, name, root)
    return os.path.join(base, "output"), os.path.join(base, "checkpoint")


def predict_request_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out, ck = _dirs(spark, "predict_request_stream", root, out_dir)
    return SR.predict_request_stream(spark, table_path(root, "score_requests"),
                                     read_table(spark, root, "linear_models"), out, ck)


def request_traffic_windows(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out, ck = _dirs(spark, "request_traffic_windows", root, out_dir)
    return SR.request_traffic_windows(spark, table_path(root, "score_requests"), out, ck)


def predicted_class_counts_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out, ck = _dirs(spark, "predicted_class_counts_stream", root, out_dir)
    return SR.predicted_class_counts_stream(spark, table_path(root, "score_requests"),
                                            read_table(spark, root, "linear_models"), out, ck)
