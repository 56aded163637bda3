"""Sampling and split jobs: per-class samples, a run's split dataset and batches.

A run's options are read as one typed row on the driver: they are the job's
parameters (sample size, seed, ratio, epochs, batch size), never data.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.operators import centroids as C
from inkwell.operators import drawings as D
from inkwell.operators import runs as R
from inkwell.operators import sampling as S
from inkwell.session import job_dir
from inkwell.sources.tables import read_table


@dataclass(frozen=True)
class RunOptions:
    run_id: str
    classes: list[str]
    samples_per_class: int
    val_ratio: float
    epochs: int
    batch_size: int
    learning_rate: float
    seed: int


def resolve_run(spark: SparkSession, root: str, run_id: str | None = None) -> RunOptions:
    """Typed options of ``run_id``; by default the first valid run by id.

    Raises when the run does not exist or its options are invalid.
    """
    typed = R.typed_options(read_table(spark, root, "training_runs"))
    if run_id is None:
        rows = typed.where("valid").orderBy("run_id").limit(1).collect()
        if not rows:
            raise ValueError("no run with valid options")
    else:
        rows = typed.where(F.col("run_id") == run_id).collect()
        if not rows:
            raise ValueError(f"unknown run {run_id!r}")
        if not rows[0]["valid"]:
            raise ValueError(f"run {run_id!r} has invalid options")
    r = rows[0]
    return RunOptions(r["run_id"], list(r["classes"]), r["samples_per_class"], r["val_ratio"],
                      r["epochs"], r["batch_size"], r["learning_rate"], r["seed"])


def run_labels(spark: SparkSession, opts: RunOptions) -> DataFrame:
    """The run's label dictionary ``label_id, class_name`` (one row per class)."""
    return spark.createDataFrame([(i, c) for i, c in enumerate(opts.classes)],
                                 "label_id int, class_name string")


def run_drawings(spark: SparkSession, root: str, opts: RunOptions) -> DataFrame:
    """Drawings of the run's classes; Parquet skips row groups that hold none."""
    return read_table(spark, root, "drawings").where(F.col("class_name").isin(opts.classes))


def split_for_run(spark: SparkSession, root: str, run_id: str | None = None,
                  clean_drawings: DataFrame | None = None):
    """(options, split keys, split summary) of one run.

    The candidate keys need the pixel column for the validity check; they
    are computed once and checkpointed, so the counts and the ranking do not
    each scan the bitmaps again. With ``clean_drawings`` (the ingest job's
    table) no pixel is read at all; that table has also dropped bitmaps with
    values outside 0..255, which the raw table's candidates still include.
    """
    opts = resolve_run(spark, root, run_id)
    labels = run_labels(spark, opts)
    if clean_drawings is not None:
        cands = S.run_candidates(clean_drawings, labels, clean=True).checkpoint()
    else:
        cands = S.run_candidates(run_drawings(spark, root, opts), labels).checkpoint()
    keys, summary = S.run_split(cands, labels, opts.samples_per_class, opts.seed, opts.val_ratio)
    return opts, keys, summary


def _candidates(spark: SparkSession, root: str) -> DataFrame:
    return S.candidates(read_table(spark, root, "drawings")).checkpoint()


def class_coverage_per_run(spark: SparkSession, root: str) -> DataFrame:
    """For every valid run and class of its list: candidate drawings against
    samples_per_class, and whether the class can fill its sample."""
    valid = R.valid_runs(read_table(spark, root, "training_runs"))
    labels = valid.select("run_id", "samples_per_class",
                          F.posexplode("classes").alias("label_id", "class_name"))
    return S.class_coverage(_candidates(spark, root), labels)


def stratified_sample(spark: SparkSession, root: str, n: int = 4000, seed: int = 42) -> DataFrame:
    return S.ranked_sample(_candidates(spark, root), n, seed)


def train_validation_split(spark: SparkSession, root: str, n: int = 4000, seed: int = 42,
                           val_ratio: float = 0.20) -> DataFrame:
    return (S.split_candidates(_candidates(spark, root), n, seed, val_ratio)
            .select("class_name", "drawing_id", "split"))


def split_summary(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    return split_for_run(spark, root, run_id)[2]


def build_split_dataset(spark: SparkSession, root: str, out_dir: str | None = None,
                        run_id: str | None = None, clean_drawings: DataFrame | None = None) -> DataFrame:
    """Label dictionary, exact seeded sample and split for one run.

    The split keys, split summary and label dictionary are written below
    ``out_dir`` (default: the session's shared work folder); the keys are
    returned as read back.
    """
    opts, keys, summary = split_for_run(spark, root, run_id, clean_drawings)
    out_dir = out_dir or job_dir(spark, "build_split_dataset", root, run_id)
    keys_path = os.path.join(out_dir, "split_keys")
    keys.write.mode("overwrite").parquet(keys_path)
    summary.write.mode("overwrite").parquet(os.path.join(out_dir, "split_summary"))
    run_labels(spark, opts).write.mode("overwrite").parquet(os.path.join(out_dir, "label_dictionary"))
    return spark.read.parquet(keys_path)


# Largest key count broadcast to every executor (about 16 bytes per key).
MAX_BROADCAST_KEYS = 5_000_000


def gather_pixels(drawings: DataFrame, keys: DataFrame, key_bound: int | None = None) -> DataFrame:
    """Pixels, features, label and split of every selected drawing.

    ``key_bound`` is a proven upper bound on the number of keys (a run's
    sample holds at most samples_per_class x classes rows). Under
    ``MAX_BROADCAST_KEYS`` the keys are broadcast, so the bitmaps are read
    and filtered in place and never shuffled; otherwise the join is left to
    the planner. Copies of a drawing are dropped after the join.
    """
    selected = keys.select("drawing_id", "label_id", "split")
    if key_bound is not None and key_bound <= MAX_BROADCAST_KEYS:
        selected = F.broadcast(selected)
    rows = (D.valid_drawings(drawings).select("drawing_id", "pixels")
            .join(selected, "drawing_id")
            .dropDuplicates(["drawing_id"]))
    return rows.select("drawing_id", "label_id", "split", "pixels", D.normalize(F.col("pixels")).alias("features"))


def sample_bound(opts: RunOptions) -> int:
    """Upper bound on a run's sampled rows, from its options alone."""
    return opts.samples_per_class * len(opts.classes)


def gather_split_pixels(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    opts, keys, _ = split_for_run(spark, root, run_id)
    return gather_pixels(run_drawings(spark, root, opts), keys, sample_bound(opts))


def epoch_minibatches(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    opts, keys, _ = split_for_run(spark, root, run_id)
    train = keys.where(F.col("split") == "train")
    return S.epoch_minibatches(train, opts.epochs, opts.batch_size, opts.seed)


def nearest_centroid_classifier(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Fit class centroids on a run's train split and classify its
    validation drawings by the nearest one."""
    opts, keys, _ = split_for_run(spark, root, run_id)
    selected = keys.select("drawing_id", "label_id", "split")
    if sample_bound(opts) <= MAX_BROADCAST_KEYS:
        selected = F.broadcast(selected)
    rows = (D.valid_drawings(run_drawings(spark, root, opts)).select("drawing_id", "pixels")
            .join(selected, "drawing_id")
            .dropDuplicates(["drawing_id"])
            .withColumn("x", F.transform("pixels", lambda p: p.cast("double") / 255.0))
            .drop("pixels")
            .checkpoint())
    cents = C.centroids(rows.where(F.col("split") == "train"))
    val = rows.where(F.col("split") == "validation")
    out = C.classify(spark, val, cents)
    return out.select("drawing_id", "label_id", "predicted_label_id",
                      (F.col("predicted_label_id") == F.col("label_id")).alias("correct"))


def split_leakage(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Validation drawings of a run whose exact bitmap also appears in its
    train split: such copies inflate validation accuracy.

    Train rows are first aggregated per exact bitmap (copies and their
    labels), so each validation row meets one row per bitmap and a bitmap
    repeated many times never produces pairs; the 64-bit hash only speeds
    up the equality join.
    """
    opts, keys, _ = split_for_run(spark, root, run_id)
    rows = (gather_pixels(run_drawings(spark, root, opts), keys, sample_bound(opts))
            .select("drawing_id", "label_id", "split", "pixels", F.xxhash64("pixels").alias("h"))
            .checkpoint())
    train = (rows.where(F.col("split") == "train")
             .groupBy("h", "pixels")
             .agg(F.count(F.lit(1)).alias("n_train_copies"),
                  F.array_sort(F.collect_set("label_id")).alias("train_labels")))
    val = rows.where(F.col("split") == "validation").select("drawing_id", "label_id", "h", "pixels")
    return (val.join(train, ["h", "pixels"])
            .select("drawing_id", "label_id", "n_train_copies", "train_labels",
                    F.array_contains("train_labels", F.col("label_id")).alias("same_label")))
