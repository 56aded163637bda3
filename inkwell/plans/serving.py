"""Model and serving jobs: linear scoring of drawings, packages, requests.

Request jobs first keep each request's earliest delivery, so a retried or
repeated delivery is never decoded or scored twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.operators import drawings as D
from inkwell.operators import models as M
from inkwell.operators import pixels as P
from inkwell.operators import requests as Q
from inkwell.operators.common import computed_once
from inkwell.session import job_dir
from inkwell.sources.tables import read_table

PREDICTION_COLUMNS = ["request_id", "image_idx", "model_id", "predicted_label_id", "predicted_class",
                      "confidence", "probabilities"]


def default_model_id(spark: SparkSession, root: str) -> int:
    """The smallest stored model id."""
    return read_table(spark, root, "linear_models").agg(F.min("model_id")).first()[0]


# ------------------------------------------------------------------ models

def linear_logits(spark: SparkSession, root: str, model_id: int | None = None) -> DataFrame:
    """Logits of one stored linear model for every valid drawing."""
    model_id = default_model_id(spark, root) if model_id is None else model_id
    models = M.LinearModels.load(spark, read_table(spark, root, "linear_models"), [model_id])
    rows = D.distinct_valid_drawings(read_table(spark, root, "drawings")).select("drawing_id", "pixels")
    udf = models.logits_udf()
    return rows.select("drawing_id", udf(F.lit(model_id).cast("long"), M.features_float(F.col("pixels")))
                       .alias("logits"))


def predict_drawings(spark: SparkSession, root: str, model_id: int | None = None) -> DataFrame:
    """Score stored drawings of a model's classes and compare with their class.

    Images are scored where they are read; copies are dropped from the narrow predictions.
    """
    model_id = default_model_id(spark, root) if model_id is None else model_id
    models = M.LinearModels.load(spark, read_table(spark, root, "linear_models"), [model_id])
    names = models.names_frame(spark).where(F.col("model_id") == model_id)
    drawings = read_table(spark, root, "drawings").where(F.col("class_name").isin(models.class_names[model_id]))
    rows = (D.valid_drawings(drawings)
            .join(F.broadcast(names.select("class_name", F.col("label_id").alias("true_label_id"))), "class_name"))
    udf = models.logits_udf()
    scored = M.with_predictions(rows.select(
        "drawing_id", "true_label_id",
        udf(F.lit(model_id).cast("long"), M.features_float(F.col("pixels"))).alias("logits")))
    scored = scored.select("drawing_id", "true_label_id", F.col("pred_id").alias("predicted_label_id"), "confidence").dropDuplicates(["drawing_id"])
    classes = F.array(*[F.lit(c) for c in models.class_names[model_id]])
    return scored.select("drawing_id", "true_label_id", "predicted_label_id",
                         F.element_at(classes, F.col("predicted_label_id") + 1).alias("predicted_class"), "confidence")


def predict_images(spark: SparkSession, images: DataFrame, models: DataFrame, model_id: int | None = None,
                   key: str = "drawing_id") -> DataFrame:
    """Predictions of a linear model for a table of images in any column layout (see ``coerce_pixels``).

    All values are divided by 255 if the table's largest exceeds 1.
    """
    if model_id is None:
        model_id = models.agg(F.min("model_id")).first()[0]
    linear = M.LinearModels.load(spark, models, [model_id])
    rows = P.coerce_pixels(images, (key,)).select(key, "pixels")
    largest = rows.agg(F.max(M.largest_value("pixels"))).first()[0]
    udf = linear.logits_udf(255.0 if largest is not None and largest > 1 else 1.0)
    scored = M.with_predictions(rows.select(key, udf(F.lit(model_id).cast("long"), "pixels").alias("logits")))
    classes = F.array(*[F.lit(c) for c in linear.class_names[model_id]])
    return scored.select(key, F.col("pred_id").alias("predicted_label_id"),
                         F.element_at(classes, F.col("pred_id") + 1).alias("predicted_class"), "confidence")


def class_mapping_json(spark: SparkSession, root: str) -> DataFrame:
    return M.class_mapping_json(read_table(spark, root, "linear_models"))


def export_model_package(spark: SparkSession, root: str, out_dir: str | None = None,
                         model_id: int | None = None) -> DataFrame:
    """Write a model package and return its tensors as read back."""
    model_id = default_model_id(spark, root) if model_id is None else model_id
    out_dir = out_dir or job_dir(spark, "export_model_package", root, model_id)
    path = M.export_package(spark, read_table(spark, root, "linear_models"), model_id,
                            os.path.join(out_dir, f"model_{model_id}"))
    return M.read_package(spark, path).select("model_id", "tensor", "shape", "values")


# ---------------------------------------------------------------- requests

def _decoded(spark: SparkSession, root: str) -> DataFrame:
    return Q.decode(Q.first_deliveries(read_table(spark, root, "score_requests")))


def dedupe_request_retries(spark: SparkSession, root: str) -> DataFrame:
    return Q.delivery_summary(read_table(spark, root, "score_requests")).select(
        "request_id", "model_id", "sent_at", "first_received_at", "last_received_at", "deliveries", "delay_sec")


def decode_score_requests(spark: SparkSession, root: str, quarantine_out: str | None = None) -> DataFrame:
    """One row per image of each accepted request, raw values as double.

    Rejected requests are written with their reason to ``quarantine_out``
    (default: below the session's work folder).
    """
    decoded = _decoded(spark, root)
    quarantine_out = quarantine_out or job_dir(spark, "decode_score_requests", root) + "/quarantine"
    decoded.where(F.col("status").isNotNull()).select(
        "request_id", "model_id", "received_at", F.col("status").alias("reason"), "body") \
        .write.mode("overwrite").parquet(quarantine_out)
    images = Q.explode_images(decoded.where(F.col("status").isNull()))
    return images.select("request_id", "image_idx", "model_id", "pixels")


def coerce_wide_pixels(spark: SparkSession, root: str) -> DataFrame:
    firsts = Q.first_deliveries(read_table(spark, root, "score_requests"))
    return Q.wide_rows(firsts)


def request_auto_scale(spark: SparkSession, root: str) -> DataFrame:
    accepted = _decoded(spark, root).where(F.col("status").isNull())
    m = Q.request_max(F.col("images"))
    return accepted.select("request_id", m.alias("max_value"),
                           F.coalesce(m > 1, F.lit(False)).alias("scaled"))


def request_validation_report(spark: SparkSession, root: str) -> DataFrame:
    d = _decoded(spark, root)
    ok = F.col("status").isNull()
    nan = F.exists("images", lambda im: F.exists(im, lambda v: F.isnan(v)))
    return d.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(ok).alias("n_accepted"),
        F.count_if(F.col("status") == Q.BAD_JSON).alias("n_bad_json"),
        F.count_if(F.col("status") == Q.BAD_SHAPE).alias("n_bad_shape"),
        F.coalesce(F.sum(F.when(ok, F.size("images"))), F.lit(0)).cast("long").alias("n_images"),
        F.count_if(ok & nan).alias("n_with_nan"))


def encode_score_requests(spark: SparkSession, root: str, group_size: int = 4) -> DataFrame:
    """Stored drawings packaged as JSON requests of ``group_size`` images."""
    rows = D.distinct_valid_drawings(read_table(spark, root, "drawings")).withColumn(
        "group_idx", F.floor(F.col("row_idx") / group_size).cast("long"))
    grouped = rows.groupBy("class_name", "group_idx").agg(
        F.array_sort(F.collect_list(F.struct("row_idx", "drawing_id", "pixels"))).alias("g"))
    body = F.to_json(F.struct(F.transform("g", lambda r: F.struct(r["pixels"].alias("pixels")))
                              .alias("dataframe_records")))
    return grouped.select("class_name", "group_idx", F.size("g").cast("int").alias("n_images"),
                          body.alias("body"))


def scored_images(spark: SparkSession, requests: DataFrame, models_df: DataFrame | M.LinearModels,
                  keep: tuple[str, ...] = (), with_pixels: bool = False) -> tuple[DataFrame, DataFrame]:
    """(predictions, rejected) for first deliveries of requests.

    Accepted requests are scaled per request, exploded into images and
    scored with their model; requests naming no stored model are rejected
    with reason 'unknown_model'. An image holding NaN gets NaN logits, so
    label 0 and NaN probabilities. ``keep`` names request columns carried
    into the predictions, ``with_pixels`` adds the scaled images. ``models_df`` may be the stored model table or
    models already loaded (a stream loads them once, not per batch).
    """
    models = models_df if isinstance(models_df, M.LinearModels) else M.LinearModels.load(spark, models_df)
    known = F.col("model_id").isin(list(models.class_names))
    decoded = Q.decode(requests).withColumn(
        "status", F.when(F.col("status").isNull() & ~known, F.lit("unknown_model")).otherwise(F.col("status")))
    rejected = decoded.where(F.col("status").isNotNull()).select(
        "request_id", "model_id", "received_at", F.col("status").alias("reason"), "body")
    accepted = computed_once(decoded.where(F.col("status").isNull()).select(
        "request_id", "model_id", *keep, Q.auto_scaled(F.col("images")).alias("images")))
    images = Q.explode_images(accepted)
    udf = models.logits_udf()
    raw = images.withColumn("logits", udf(F.col("model_id"), F.col("pixels")))
    nan = F.lit(float("nan")).cast("double")
    logits = F.when(F.exists("pixels", lambda v: F.isnan(v)), F.transform("logits", lambda _: nan)) \
        .otherwise(F.col("logits"))
    raw = raw.withColumn("logits", logits)
    scored = M.with_predictions(raw if with_pixels else raw.drop("pixels"))
    names = models.names_frame(spark)
    preds = (scored.join(names, (scored.model_id == names.model_id) & (scored.pred_id == names.label_id), "left")
             .select("request_id", "image_idx", scored.model_id, F.col("pred_id").alias("predicted_label_id"),
                     F.col("class_name").alias("predicted_class"), "confidence", "probabilities", *keep,
                     *(["pixels"] if with_pixels else [])))
    return preds, rejected


def predict_request_batch(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Whole serving job on stored requests; writes predictions and quarantine.

    The first deliveries are persisted while both outputs are written, so
    the retry deduplication shuffle runs once.
    """
    out_dir = out_dir or job_dir(spark, "predict_request_batch", root)
    firsts = Q.first_deliveries(read_table(spark, root, "score_requests")).persist()
    try:
        preds, rejected = scored_images(spark, firsts, read_table(spark, root, "linear_models"))
        rejected.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
        preds.write.mode("overwrite").parquet(os.path.join(out_dir, "predictions"))
    finally:
        firsts.unpersist()
    return spark.read.parquet(os.path.join(out_dir, "predictions")).select(*PREDICTION_COLUMNS)


def request_ink_drift(spark: SparkSession, root: str) -> DataFrame:
    """Ink of served images against stored drawings of each model's classes."""
    images = Q.explode_images(_decoded(spark, root).where(F.col("status").isNull()))
    req = images.groupBy("model_id").agg(F.count(F.lit(1)).alias("n_images"),
                                         F.avg(Q.ink(F.col("pixels"))).alias("mean_ink_requests"))
    per_class = (D.drawing_stats(read_table(spark, root, "drawings"))
                 .groupBy("class_name").agg(F.count(F.lit(1)).alias("n"), F.sum("ink").alias("ink")))
    model_classes = (read_table(spark, root, "linear_models").select("model_id", "class_names")
                     .dropDuplicates(["model_id"])
                     .select("model_id", F.explode(F.array_distinct("class_names")).alias("class_name")))
    drawn = (model_classes.join(per_class, "class_name")
             .groupBy("model_id").agg(F.sum("n").alias("n_drawings"), F.sum("ink").alias("ink")))
    return (req.join(drawn, "model_id", "left")
            .select("model_id", "n_images", "mean_ink_requests",
                    F.coalesce("n_drawings", F.lit(0)).cast("long").alias("n_drawings"),
                    (F.col("ink") / F.col("n_drawings")).alias("mean_ink_drawings"))
            .withColumn("ink_ratio", F.col("mean_ink_requests") / F.col("mean_ink_drawings")))


def request_latency_percentiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per model and UTC day of sending: first deliveries, approximate p50,
    p95 and p99 of the receive delay in seconds, and the exact maximum.

    The quantile sketch is mergeable, so skewed days or models aggregate
    map-side like any sum; rank error is at most n / ``accuracy``.
    """
    first = Q.delivery_summary(read_table(spark, root, "score_requests"))
    q = F.percentile_approx("delay_sec", [0.5, 0.95, 0.99], accuracy)
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("sent_at") / 86400).cast("int"))
    return (first.groupBy("model_id", utc_day.alias("day"))
            .agg(F.count(F.lit(1)).alias("n_requests"), q.alias("q"), F.max("delay_sec").alias("max_delay_sec"))
            .select("model_id", "day", "n_requests", F.col("q")[0].alias("p50_delay_sec"),
                    F.col("q")[1].alias("p95_delay_sec"), F.col("q")[2].alias("p99_delay_sec"), "max_delay_sec"))
