"""Evaluation jobs over stored validation logits.

Each function takes a session and the folder holding the input tables and
returns a DataFrame; ``evaluate_run_report`` also publishes its tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from inkwell.operators import evaluation as E
from inkwell.operators.runs import accepted_class_lists, label_dictionary
from inkwell.sources.sinks import export_csv
from inkwell.session import job_dir
from inkwell.sources.tables import read_table


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return E.scored_rows(read_table(spark, root, "training_runs"), read_table(spark, root, "val_logits"))


def _lists(spark: SparkSession, root: str) -> DataFrame:
    return accepted_class_lists(read_table(spark, root, "training_runs"))


def _names(spark: SparkSession, root: str) -> DataFrame:
    return label_dictionary(read_table(spark, root, "training_runs"))


def class_probabilities(spark: SparkSession, root: str) -> DataFrame:
    return E.class_probabilities(_scored(spark, root))


def predicted_class_confidence(spark: SparkSession, root: str) -> DataFrame:
    return E.predicted_class_confidence(_scored(spark, root), _names(spark, root))


def row_cross_entropy(spark: SparkSession, root: str) -> DataFrame:
    return E.row_cross_entropy(_scored(spark, root))


def evaluate_loss_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return E.evaluate_loss_accuracy(_scored(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return E.confusion_matrix(_scored(spark, root), _lists(spark, root))


def normalized_confusion(spark: SparkSession, root: str) -> DataFrame:
    return E.normalized_confusion(E.confusion_matrix(_scored(spark, root), _lists(spark, root)))


def class_metrics(spark: SparkSession, root: str) -> DataFrame:
    lists = _lists(spark, root)
    return E.class_metrics(E.confusion_matrix(_scored(spark, root), lists), lists)


def most_confused_pairs(spark: SparkSession, root: str) -> DataFrame:
    return E.most_confused_pairs(E.confusion_counts(_scored(spark, root)), _lists(spark, root))


def top_k_classes(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return E.top_k_classes(_scored(spark, root), _names(spark, root), k)


def topk_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return E.topk_accuracy(_scored(spark, root))


def prediction_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return E.prediction_preview(_scored(spark, root), _names(spark, root), n)


def misclassified_examples(spark: SparkSession, root: str) -> DataFrame:
    return E.misclassified_examples(_scored(spark, root), _names(spark, root))


def calibration_bins(spark: SparkSession, root: str) -> DataFrame:
    return E.calibration_bins(_scored(spark, root))


def compare_runs_per_class(spark: SparkSession, root: str) -> DataFrame:
    return E.compare_runs_per_class(E.confusion_counts(_scored(spark, root)), _lists(spark, root))


def confusion_across_runs(spark: SparkSession, root: str) -> DataFrame:
    """How often one class is taken for another over all runs that trained both."""
    return E.confusion_across_runs(E.confusion_counts(_scored(spark, root)), _lists(spark, root))


def hard_drawings_across_runs(spark: SparkSession, root: str) -> DataFrame:
    """For each validation drawing, how many of the runs that scored it got it wrong."""
    return E.hard_drawings(_scored(spark, root), _names(spark, root), read_table(spark, root, "drawings"))


def map_label_names(spark: SparkSession, root: str) -> DataFrame:
    return E.map_label_names(read_table(spark, root, "training_runs"), read_table(spark, root, "val_logits"))


def evaluate_run_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Score every run's validation rows and publish the evaluation tables.

    The scored rows are checkpointed once to the shared folder, so the five
    published tables and the summary reuse them instead of re-reading and
    re-joining the logits. Written below ``out_dir``: ``confusion_matrix``,
    ``class_metrics``, ``normalized_confusion``, ``prediction_preview``
    (Parquet) and ``class_metrics_csv`` (CSV with header).
    """
    out_dir = out_dir or job_dir(spark, "evaluate_run_report", root)
    runs = read_table(spark, root, "training_runs")
    logits = read_table(spark, root, "val_logits")
    scored = E.scored_rows(runs, logits).checkpoint()
    lists = accepted_class_lists(runs)
    confusion = E.confusion_matrix(scored, lists).checkpoint()
    metrics = E.class_metrics(confusion, lists)
    confusion.write.mode("overwrite").parquet(os.path.join(out_dir, "confusion_matrix"))
    metrics.write.mode("overwrite").parquet(os.path.join(out_dir, "class_metrics"))
    E.normalized_confusion(confusion).write.mode("overwrite").parquet(os.path.join(out_dir, "normalized_confusion"))
    names = label_dictionary(runs)
    E.prediction_preview(scored, names, 20).write.mode("overwrite").parquet(os.path.join(out_dir, "prediction_preview"))
    names.write.mode("overwrite").parquet(os.path.join(out_dir, "label_dictionary"))
    export_csv(metrics, os.path.join(out_dir, "class_metrics_csv"))
    return E.run_summary(scored, E.excluded_counts(runs, logits))
