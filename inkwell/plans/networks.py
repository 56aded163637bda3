"""Jobs on stored convolutional networks: logits, releases and the replay of requests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkwell.operators import drawings as D
from inkwell.operators import evaluation as E
from inkwell.operators import models as M
from inkwell.operators import networks as NW
from inkwell.operators import requests as Q
from inkwell.operators import runs as R
from inkwell.operators import sampling as S
from inkwell.plans import training as T
from inkwell.plans.serving import scored_images
from inkwell.plans.split import resolve_run
from inkwell.session import job_dir
from inkwell.sources.tables import read_table


def cnn_logits(spark: SparkSession, root: str, checkpoint_id: int | None = None) -> DataFrame:
    """Logits of one stored network, by default that with the smallest id, for every valid drawing."""
    _, params = NW.load_network(read_table(spark, root, "network_checkpoints"), checkpoint_id)
    # Scoring costs far more than the bitmaps' bytes suggest, so partitions must not be merged by size.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = D.distinct_valid_drawings(read_table(spark, root, "drawings").repartition(parts, "drawing_id"))
    return NW.score_images(spark, rows.select("drawing_id", D.normalize(F.col("pixels")).alias("features")), params, ["drawing_id"])


def publish_best_checkpoint(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Score every stored network on its run's validation drawings and package each run's best.

    The best has the highest accuracy, the earliest epoch on ties. Writes ``scores`` and
    ``packages`` below ``out_dir`` and returns the scores, one row per network.
    """
    out_dir = out_dir or job_dir(spark, "publish_best_checkpoint", root)
    runs = read_table(spark, root, "training_runs")
    valid = R.valid_runs(runs)
    checkpoints = read_table(spark, root, "network_checkpoints").join(valid.select("run_id"), "run_id", "left_semi")
    stored = valid.join(checkpoints.select("run_id").distinct(), "run_id", "left_semi").checkpoint()
    classes = stored.select(F.explode("classes").alias("class_name")).distinct()
    drawings = read_table(spark, root, "drawings").join(classes, "class_name", "left_semi")
    keys = S.splits_of_runs(S.candidates(drawings).checkpoint(), stored).where("split = 'validation'").drop("split").checkpoint()
    scored = NW.score_checkpoints(keys, D.valid_drawings(drawings), checkpoints)
    order = Window.partitionBy("run_id").orderBy(F.desc_nulls_last("val_accuracy"), "epoch", "checkpoint_id")
    result = (checkpoints.select("checkpoint_id", "run_id", "epoch").distinct()
              .join(NW.checkpoint_accuracy(scored), "checkpoint_id", "left")
              .withColumn("best", (F.row_number().over(order) == 1) & F.col("val_accuracy").isNotNull()))
    result.select("checkpoint_id", "run_id", "epoch", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                  F.coalesce("n_correct", F.lit(0)).cast("long").alias("n_correct"), "val_accuracy", "val_loss", "best") \
        .write.mode("overwrite").parquet(os.path.join(out_dir, "scores"))
    scores = spark.read.parquet(os.path.join(out_dir, "scores"))
    NW.write_packages(checkpoints, scores.where("best").select("checkpoint_id", F.col("val_accuracy").alias("accuracy")),
                      runs, os.path.join(out_dir, "packages"))
    return scores


def replay_requests_on_network(spark: SparkSession, root: str, out_dir: str | None = None,
                               checkpoint_id: int | None = None) -> DataFrame:
    """Score stored requests with a network and compare it with the linear model they were sent to.

    Writes ``quarantine`` (rejected requests with a reason), ``images`` and ``agreement`` (for each
    class of the linear models that the network knows) below ``out_dir`` and returns the images.
    """
    out_dir = out_dir or job_dir(spark, "replay_requests_on_network", root, checkpoint_id)
    names, params = NW.load_network(read_table(spark, root, "network_checkpoints"), checkpoint_id)
    firsts = Q.first_deliveries(read_table(spark, root, "score_requests")).checkpoint()
    linear, rejected = scored_images(spark, firsts, read_table(spark, root, "linear_models"), with_pixels=True)
    rejected.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    images = linear.select("request_id", "image_idx", F.col("predicted_class").alias("linear_class"),
                           F.exists("pixels", lambda v: F.isnan(v)).alias("has_nan"),
                           F.col("pixels").cast("array<float>").alias("features"))
    scored = NW.score_images(spark, images, params, ["request_id", "image_idx", "linear_class", "has_nan"])
    nan = F.lit(float("nan")).cast("float")
    scored = M.with_predictions(scored.withColumn(
        "logits", F.when(F.col("has_nan"), F.transform("logits", lambda _: nan)).otherwise(F.col("logits"))))
    classes = F.array(*[F.lit(name) for name in names])
    result = (scored.withColumn("network_class", F.element_at(classes, F.col("pred_id") + 1))
              .select("request_id", "image_idx", "linear_class", "network_class", F.col("confidence").alias("network_confidence"),
                      F.array_contains(classes, F.col("linear_class")).alias("known"),
                      (F.col("linear_class") == F.col("network_class")).alias("agree")))
    result.write.mode("overwrite").parquet(os.path.join(out_dir, "images"))
    replayed = spark.read.parquet(os.path.join(out_dir, "images"))
    (replayed.where("known").groupBy("linear_class")
     .agg(F.count(F.lit(1)).alias("n_images"), F.count_if("agree").alias("n_agree"), F.avg(F.col("agree").cast("int")).alias("agreement"))
     .write.mode("overwrite").parquet(os.path.join(out_dir, "agreement")))
    return replayed


def train_and_publish_network(spark: SparkSession, root: str, out_dir: str | None = None,
                              run_id: str | None = None) -> DataFrame:
    """Train a run's network, package its best epoch and predict the validation drawings with the package.

    Training writes its history, states and best weights below ``out_dir``; this job adds
    ``packages`` (the network's id there is its epoch), ``predictions``, ``confusion_matrix`` and
    ``class_metrics`` and returns the predictions.
    """
    run_id = resolve_run(spark, root, run_id).run_id
    out_dir = out_dir or job_dir(spark, "train_and_publish_network", root, run_id)
    history = T.train_run(spark, root, "cnn", out_dir, run_id)
    best = history.where("is_checkpoint").orderBy(F.desc("epoch")).first()
    if best is None:
        raise ValueError(f"run {run_id} has no validation drawings to choose an epoch by")
    runs = read_table(spark, root, "training_runs").where(F.col("run_id") == run_id)
    trained = T.checkpoint_model(spark, out_dir).select(
        F.lit(best["epoch"]).cast("long").alias("checkpoint_id"), "run_id", F.lit(best["epoch"]).alias("epoch"),
        "class_names", "tensor", "shape", "values")
    accuracy = spark.createDataFrame([(best["epoch"], best["val_accuracy"])], "checkpoint_id long, accuracy double")
    names, params = NW.load_network(NW.write_packages(trained, accuracy, runs, os.path.join(out_dir, "packages")))

    drawings = T.run_data(spark, root, run_id, out_dir).where("split = 'validation'")
    logits = NW.score_images(spark, drawings, params, ["drawing_id", "label_id"]).withColumn("run_id", F.lit(run_id)).checkpoint()
    classes = F.array(*[F.lit(name) for name in names])
    M.with_predictions(logits).select(
        "drawing_id", "label_id", F.col("pred_id").alias("predicted_label_id"),
        F.element_at(classes, F.col("pred_id") + 1).alias("predicted_class"), "confidence") \
        .write.mode("overwrite").parquet(os.path.join(out_dir, "predictions"))
    lists = R.accepted_class_lists(runs)
    confusion = E.confusion_matrix(E.scored_rows(runs, logits), lists).checkpoint()
    confusion.write.mode("overwrite").parquet(os.path.join(out_dir, "confusion_matrix"))
    E.class_metrics(confusion, lists).write.mode("overwrite").parquet(os.path.join(out_dir, "class_metrics"))
    return spark.read.parquet(os.path.join(out_dir, "predictions"))
