"""Exact seeded per-class sampling, train/validation splits and mini-batches.

Sampling order: within a class, candidates are ordered by the lower-case hex
MD5 of ``seed:class_name:row_idx``, then ``row_idx`` (then ``drawing_id``).
The result never depends on partitioning.

Scale: the MD5 text is cut into ordered buckets by its first hex digits.
Distinct-candidate counts per (class, bucket) are a small partial
aggregation; their running sums give every bucket's exact rank offset, so
only buckets that can hold one of the first ``n`` rows are ranked, each in
its own window partition. A class holding a third of all rows is therefore
spread over thousands of small windows instead of one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkwell.operators.drawings import has_image_shape


def order_key(seed: Column, class_name: Column, row_idx: Column) -> Column:
    return F.md5(F.concat_ws(":", seed.cast("string"), class_name, row_idx.cast("string")))


def candidates(drawings: DataFrame, clean: bool = False) -> DataFrame:
    """Narrow keys of valid drawings (copies not yet removed).

    ``clean`` marks a table written by the ingest job (valid bitmaps only,
    one row per drawing): then the pixel column is never read, and the scan
    touches only the three key columns.
    """
    rows = drawings if clean else drawings.where(has_image_shape(F.col("pixels")))
    return rows.select("class_name", "drawing_id", "row_idx")


def candidate_counts(cands: DataFrame) -> DataFrame:
    """Distinct valid drawings per class: ``class_name, rows_available``."""
    return (cands.select("class_name", "drawing_id").distinct()
            .groupBy("class_name").agg(F.count(F.lit(1)).alias("rows_available")))


def ranked_sample(cands: DataFrame, n: Column | int, seed: Column | int,
                  bucket_chars: int = 3, by: tuple[str, ...] = ("class_name",)) -> DataFrame:
    """First ``n`` distinct candidates per class in seeded order.

    ``n`` and ``seed`` may be columns of ``cands`` (one value for each group of
    ``by``) or constants. Returns ``by``, ``drawing_id, row_idx, draw_rank``.
    """
    n_col = n if isinstance(n, Column) else F.lit(n)
    seed_col = seed if isinstance(seed, Column) else F.lit(seed)
    keyed = (cands.withColumn("_n", n_col)
             .withColumn("_k", order_key(seed_col, F.col("class_name"), F.col("row_idx")))
             .withColumn("_b", F.substring("_k", 1, bucket_chars)))
    counts = (keyed.select(*by, "_b", "_n", "drawing_id").distinct()
              .groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_c"), F.first("_n").alias("_n")))
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0)))
               .where(F.col("_off") < F.col("_n")).select(*by, "_b", "_off"))
    kept = keyed.join(offsets, [*by, "_b"])
    local = F.dense_rank().over(Window.partitionBy(*by, "_b").orderBy("_k", "row_idx", "drawing_id"))
    ranked = (kept.withColumn("draw_rank", (F.col("_off") + local).cast("int"))
              .where(F.col("draw_rank") <= F.col("_n")))
    return (ranked.dropDuplicates([*by, "_b", "drawing_id"])
            .select(*by, "drawing_id", "row_idx", "draw_rank"))


def validation_size(used: Column, val_ratio: Column) -> Column:
    """max(1, round-half-even(used * ratio)) when used > 0, else 0."""
    return F.when(used > 0, F.greatest(F.lit(1), F.rint(used * val_ratio).cast("long"))).otherwise(F.lit(0).cast("long"))


def stratified_sample(drawings: DataFrame, n: int = 4000, seed: int = 42) -> DataFrame:
    return ranked_sample(candidates(drawings), n, seed)


def train_validation_split(drawings: DataFrame, n: int = 4000, seed: int = 42,
                           val_ratio: float = 0.20) -> DataFrame:
    return split_candidates(candidates(drawings), n, seed, val_ratio)


def split_candidates(cands: DataFrame, n: int = 4000, seed: int = 42, val_ratio: float = 0.20) -> DataFrame:
    """Each class's sample: the first n_val drawn rows are validation."""
    sample = ranked_sample(cands, n, seed)
    sizes = (candidate_counts(cands)
             .withColumn("used", F.least(F.col("rows_available"), F.lit(n)))
             .withColumn("n_val", validation_size(F.col("used"), F.lit(val_ratio))))
    return (sample.join(sizes, "class_name")
            .withColumn("split", F.when(F.col("draw_rank") <= F.col("n_val"), F.lit("validation"))
                        .otherwise(F.lit("train"))))


def run_candidates(drawings: DataFrame, labels: DataFrame, clean: bool = False) -> DataFrame:
    """Candidate keys of the classes in one run's label dictionary."""
    return candidates(drawings, clean).join(labels.select("class_name"), "class_name", "left_semi")


def run_split(cands: DataFrame, labels: DataFrame, samples_per_class: int, seed: int,
              val_ratio: float) -> tuple[DataFrame, DataFrame]:
    """Split keys and per-class summary for one run's label dictionary.

    ``cands`` are the run's candidate keys (``run_candidates``); ``labels``
    is ``label_id, class_name``, small, bounded by the run's class list.
    Returns (keys, summary).
    """
    sample = ranked_sample(cands, samples_per_class, seed)
    sizes = (labels.join(candidate_counts(cands), "class_name", "left")
             .withColumn("rows_available", F.coalesce("rows_available", F.lit(0)).cast("long"))
             .withColumn("used_total", F.least(F.col("rows_available"), F.lit(samples_per_class)).cast("long"))
             .withColumn("validation_rows", validation_size(F.col("used_total"), F.lit(val_ratio)))
             .withColumn("train_rows", F.col("used_total") - F.col("validation_rows")))
    summary = sizes.select(F.col("label_id").cast("int"), "class_name", "rows_available", "used_total",
                           "train_rows", "validation_rows")
    keys = (sample.join(sizes.select("class_name", "label_id", "validation_rows"), "class_name")
            .select("drawing_id", F.col("label_id").cast("int"), "class_name", "row_idx",
                    F.when(F.col("draw_rank") <= F.col("validation_rows"), F.lit("validation"))
                     .otherwise(F.lit("train")).alias("split"),
                    "draw_rank"))
    return keys, summary


def splits_of_runs(cands: DataFrame, runs: DataFrame) -> DataFrame:
    """Split keys of many runs at once: ``run_id, drawing_id, label_id, split``.

    ``runs`` are typed options of valid runs. Runs with the same seed draw a
    class in the same order, so each (class, seed) is ranked once, as far as
    the largest sample needs, and every run takes its share of that order.
    """
    entries = runs.select("run_id", "seed", "samples_per_class", "val_ratio",
                          F.posexplode("classes").alias("label_id", "class_name"))
    orders = entries.groupBy("class_name", "seed").agg(F.max("samples_per_class").alias("largest"))
    sample = ranked_sample(cands.join(orders, "class_name"), F.col("largest"), F.col("seed"), by=("class_name", "seed"))
    used = F.least(F.col("rows_available"), F.col("samples_per_class"))
    sizes = (entries.join(candidate_counts(cands), "class_name")
             .withColumn("n_val", validation_size(used, F.col("val_ratio"))).drop("rows_available", "val_ratio"))
    return (sample.join(sizes, ["class_name", "seed"]).where(F.col("draw_rank") <= F.col("samples_per_class"))
            .select("run_id", "drawing_id", F.col("label_id").cast("int"),
                    F.when(F.col("draw_rank") <= F.col("n_val"), F.lit("validation")).otherwise(F.lit("train")).alias("split")))


def hash_rank(df: DataFrame, group_cols: list[str], hash_col: str, tie_col: str,
              bucket_bits: int = 8) -> DataFrame:
    """Exact 1-based rank by (hash, tie) within ``group_cols``, skew-free.

    The hash's top bits are order-preserving buckets: counts per bucket give
    each bucket's offset, and rows are ranked inside their bucket only.
    """
    return bucketed_rank(df, group_cols, F.shiftright(F.col(hash_col), 64 - bucket_bits), [hash_col, tie_col])


def bucketed_rank(df: DataFrame, group_cols: list[str], bucket: Column, order_cols: list[str]) -> DataFrame:
    """Exact 1-based rank by ``order_cols`` within ``group_cols``, for a bucket that never falls in that order."""
    keyed = df.withColumn("_hb", bucket)
    counts = keyed.groupBy(*group_cols, "_hb").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*group_cols).orderBy("_hb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0))).drop("_c")
    local = F.row_number().over(Window.partitionBy(*group_cols, "_hb").orderBy(*order_cols))
    return (keyed.join(offsets, [*group_cols, "_hb"])
            .withColumn("rank", F.col("_off") + local).drop("_hb", "_off"))


def epoch_minibatches(train_keys: DataFrame, epochs: int, batch_size: int, seed: int) -> DataFrame:
    """Reshuffle the train rows every epoch and cut them into batches.

    The order is a hash of (seed, epoch, drawing_id), so batches depend only
    on those and never on partitioning; the short batch, if any, is last.
    """
    per_epoch = (train_keys.select("drawing_id")
                 .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
                 .withColumn("_h", F.xxhash64(F.lit(seed), F.col("epoch"), F.col("drawing_id"))))
    ranked = hash_rank(per_epoch, ["epoch"], "_h", "drawing_id")
    return ranked.select(F.col("epoch").cast("int"), "drawing_id",
                         F.floor((F.col("rank") - 1) / batch_size).cast("int").alias("batch_id"))


def with_totals(summary: DataFrame) -> DataFrame:
    """A split summary plus one totals row (label_id null, class 'total')."""
    counts = ["rows_available", "used_total", "train_rows", "validation_rows"]
    totals = summary.agg(*[F.sum(c).cast("long").alias(c) for c in counts]).select(
        F.lit(None).cast("int").alias("label_id"), F.lit("total").alias("class_name"), *counts)
    return summary.select("label_id", "class_name", *counts).unionByName(totals)


def class_coverage(cands: DataFrame, run_labels: DataFrame) -> DataFrame:
    """Per run and class: distinct candidates against the run's sample size.

    ``run_labels`` holds ``run_id, label_id, class_name, samples_per_class``
    for the runs to check. Candidate counts are one partial aggregation per
    class, then joined with the (small) run dictionaries.
    """
    counts = candidate_counts(cands)
    return (run_labels.join(counts, "class_name", "left")
            .select("run_id", F.col("label_id").cast("int"), "class_name",
                    F.coalesce("rows_available", F.lit(0)).cast("long").alias("candidates"),
                    F.col("samples_per_class").cast("long").alias("samples_per_class"))
            .withColumn("can_fill", F.col("candidates") >= F.col("samples_per_class")))
