"""Drawing tables: validity, repeats, pixel transforms and per-class statistics.

Rows with the same ``drawing_id`` are exact copies, so per-drawing values
(ink, intensity, pixel hash) are computed first on the raw rows and only the
narrow result is deduplicated. Wide pixel arrays are shuffled only where an
operator needs them on the other side of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

IMAGE_SIDE = 28
IMAGE_SIZE = IMAGE_SIDE * IMAGE_SIDE


def has_image_shape(pixels: Column, size: int = IMAGE_SIZE) -> Column:
    """Non-null array holding exactly ``size`` values."""
    return F.coalesce(pixels.isNotNull() & (F.size(pixels) == size), F.lit(False))


def shape_reason(pixels: Column, size: int = IMAGE_SIZE) -> Column:
    """'null', 'length', 'range' or null (a usable image)."""
    out_of_range = F.exists(pixels, lambda x: x.isNull() | (x < 0) | (x > 255))
    return (F.when(pixels.isNull(), F.lit("null"))
             .when(F.size(pixels) != size, F.lit("length"))
             .when(out_of_range, F.lit("range")))


def valid_drawings(drawings: DataFrame) -> DataFrame:
    """Rows with a 784-value bitmap (repeats not yet removed)."""
    return drawings.where(has_image_shape(F.col("pixels")))


def distinct_valid_drawings(drawings: DataFrame) -> DataFrame:
    """One row per valid drawing_id, all columns."""
    return valid_drawings(drawings).dropDuplicates(["drawing_id"])


def ink(pixels: Column) -> Column:
    """Number of drawn (non-zero) pixels."""
    return F.size(F.filter(pixels, lambda x: x > 0)).cast("int")


def intensity(pixels: Column) -> Column:
    return F.aggregate(pixels, F.lit(0).cast("long"), lambda acc, x: acc + x.cast("long"))


def normalize(pixels: Column) -> Column:
    """0..255 pixels -> float features pixel / 255, rounded to float32."""
    return F.transform(pixels, lambda x: (x.cast("double") / 255.0).cast("float"))


def denormalize(features: Column) -> Column:
    """Features -> pixel values: x * 255 clipped to [0, 255], NaN kept."""
    def scale(x):
        v = x.cast("double") * 255.0
        return F.when(F.isnan(v), v).otherwise(F.least(F.greatest(v, F.lit(0.0)), F.lit(255.0)))
    return F.transform(features, scale)


def to_grid(pixels: Column, side: int = IMAGE_SIDE) -> Column:
    """Flat row-major image -> ``side`` rows of ``side`` values."""
    return F.transform(F.sequence(F.lit(0), F.lit(side - 1)),
                       lambda r: F.slice(pixels, r * side + 1, side))


def from_grid(grid: Column) -> Column:
    return F.flatten(grid)


def validate_pixel_shape(drawings: DataFrame, strict: bool = False) -> DataFrame:
    """Verdict per distinct drawing_id; ``strict`` fails on the first bad row."""
    verdict = (drawings.select("drawing_id", shape_reason(F.col("pixels")).alias("reason"))
               .dropDuplicates(["drawing_id"]))
    if strict:
        verdict = verdict.withColumn("reason", F.when(
            F.col("reason").isNotNull(),
            F.raise_error(F.concat(F.lit("invalid bitmap for drawing "), F.col("drawing_id").cast("string"),
                                   F.lit(": "), F.col("reason")))).otherwise(F.col("reason")))
    return verdict.select("drawing_id", F.col("reason").isNull().alias("valid"), "reason")


def normalize_pixels(drawings: DataFrame) -> DataFrame:
    """Features in 0..1 for every valid drawing.

    Repeats are dropped on the 2-byte pixels before the transform, so the
    shuffle carries half the bytes of the float features.
    """
    return distinct_valid_drawings(drawings).select(
        "drawing_id", "class_name", normalize(F.col("pixels")).alias("features"))


def denormalize_pixels(drawings: DataFrame) -> DataFrame:
    """0..255 values from each valid drawing's float features (deduplicated first)."""
    feats = distinct_valid_drawings(drawings).select("drawing_id", normalize(F.col("pixels")).alias("features"))
    return feats.select("drawing_id", denormalize(F.col("features")).alias("values"))


def reshape_to_grid(drawings: DataFrame) -> DataFrame:
    return distinct_valid_drawings(drawings).select("drawing_id", to_grid(F.col("pixels")).alias("grid"))


def drawing_stats(drawings: DataFrame) -> DataFrame:
    """Narrow per-drawing values, one row per drawing: class, ink, intensity.

    Copies of a drawing are exact, so their derived values are equal and a
    hash ``distinct`` over the narrow columns removes them.
    """
    return (valid_drawings(drawings)
            .select("drawing_id", "class_name", ink(F.col("pixels")).alias("ink"),
                    intensity(F.col("pixels")).alias("intensity"))
            .distinct())


def ink_statistics_per_class(drawings: DataFrame) -> DataFrame:
    return (drawing_stats(drawings).groupBy("class_name")
            .agg(F.count(F.lit(1)).alias("n_drawings"),
                 F.min("ink").alias("min_ink"), F.max("ink").alias("max_ink"),
                 F.avg("ink").alias("mean_ink"),
                 F.sum("intensity").cast("long").alias("total_intensity")))


def approx_ink_quantiles(drawings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, p90 and p99 of ink per class from a mergeable quantile sketch.

    With ``accuracy`` 10000 the rank error is at most n / 10000.
    """
    q = F.percentile_approx("ink", [0.5, 0.9, 0.99], accuracy)
    return (drawing_stats(drawings).groupBy("class_name")
            .agg(F.count(F.lit(1)).alias("n_drawings"), q.alias("q"))
            .select("class_name", "n_drawings",
                    F.col("q")[0].cast("int").alias("ink_p50"),
                    F.col("q")[1].cast("int").alias("ink_p90"),
                    F.col("q")[2].cast("int").alias("ink_p99")))


def approx_distinct_drawings(drawings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct bitmaps per class.

    Copies of one drawing share their bitmap, so the sketch runs on the raw
    rows; only the exact drawing count needs the deduplicated keys.
    """
    rows = valid_drawings(drawings).select(
        "class_name", "drawing_id", F.xxhash64("pixels").alias("h"))
    sketch = rows.groupBy("class_name").agg(F.approx_count_distinct("h", rsd).alias("approx"))
    exact = rows.select("class_name", "drawing_id").distinct().groupBy("class_name").agg(
        F.count(F.lit(1)).alias("n_drawings"))
    return (exact.join(sketch, "class_name")
            .select("class_name", "n_drawings",
                    F.least(F.col("approx"), F.col("n_drawings")).cast("long").alias("approx_distinct")))


def class_balance_report(drawings: DataFrame) -> DataFrame:
    """Valid drawings per class, share of all, and rank (ties by name).

    The ranking window runs over the per-class table, one row per class.
    """
    counts = (valid_drawings(drawings).select("class_name", "drawing_id").distinct()
              .groupBy("class_name").agg(F.count(F.lit(1)).alias("n_drawings")))
    total = F.sum("n_drawings").over(Window.partitionBy())
    rank = F.row_number().over(Window.orderBy(F.desc("n_drawings"), "class_name"))
    return counts.select("class_name", "n_drawings",
                         (F.col("n_drawings") / total).alias("share"),
                         rank.cast("int").alias("rank"))


def mean_class_image(drawings: DataFrame) -> DataFrame:
    """Position-wise mean image per class.

    Pixels are exploded into (class, position) cells and summed with
    map-side partial aggregation, so a class's rows never meet in one task;
    the 784 means are then folded back into an array per class.
    """
    rows = distinct_valid_drawings(drawings).select("class_name", "pixels")
    cells = (rows.select("class_name", F.posexplode("pixels").alias("pos", "v"))
             .groupBy("class_name", "pos").agg(F.sum(F.col("v").cast("long")).alias("s"),
                                               F.count(F.lit(1)).alias("n")))
    images = cells.groupBy("class_name").agg(
        F.max("n").alias("n_drawings"),
        F.array_sort(F.collect_list(F.struct("pos", "s"))).alias("cells"))
    return images.select("class_name", "n_drawings",
                         F.transform("cells", lambda c: c["s"] / F.col("n_drawings")).alias("mean_pixels"))


def pixel_intensity_histogram(drawings: DataFrame) -> DataFrame:
    rows = distinct_valid_drawings(drawings).select("class_name", "pixels")
    return (rows.select("class_name", F.explode("pixels").alias("value"))
            .groupBy("class_name", "value").agg(F.count(F.lit(1)).alias("n_pixels"))
            .select("class_name", F.col("value").cast("int").alias("value"), "n_pixels"))


def class_example_images(drawings: DataFrame) -> DataFrame:
    """Per class the valid drawing with the smallest row_idx (then drawing_id).

    The smallest keys are found first, without the bitmaps, of which one for each class is then read.
    """
    keys = valid_drawings(drawings).groupBy("class_name").agg(F.min(F.struct("row_idx", "drawing_id")).alias("first"))
    keys = keys.select("class_name", "first.*")
    found = valid_drawings(drawings).select("class_name", "row_idx", "drawing_id", "pixels").join(keys, ["class_name", "row_idx", "drawing_id"])
    return found.distinct().select("class_name", "drawing_id", "row_idx", to_grid(F.col("pixels")).alias("grid"))


def conflicting_label_drawings(drawings: DataFrame) -> DataFrame:
    """Identical bitmaps filed under two or more classes.

    A 64-bit hash of the bitmap finds candidate groups from narrow rows;
    only rows of candidate hashes are then grouped by the exact array, so
    equal hashes of different bitmaps never merge.
    """
    valid = valid_drawings(drawings).select("drawing_id", "class_name", "pixels",
                                            F.xxhash64("pixels").alias("h"))
    candidates = (valid.select("h", "class_name").distinct()
                  .groupBy("h").agg(F.count(F.lit(1)).alias("n_classes"))
                  .where(F.col("n_classes") >= 2).select("h"))
    rows = valid.join(candidates, "h", "left_semi").dropDuplicates(["drawing_id"])
    groups = rows.groupBy("h", "pixels").agg(
        F.count(F.lit(1)).alias("n_drawings"),
        F.array_sort(F.collect_set("class_name")).alias("class_names"),
        F.min("drawing_id").alias("first_drawing_id"))
    return (groups.where(F.size("class_names") >= 2)
            .select("first_drawing_id", "n_drawings", "class_names"))


def quarantine(drawings: DataFrame) -> DataFrame:
    """Invalid rows, once per drawing_id, with their reason."""
    return (drawings.withColumn("reason", shape_reason(F.col("pixels")))
            .where(F.col("reason").isNotNull())
            .dropDuplicates(["drawing_id"]))


def clean_drawings(drawings: DataFrame, partitions: int | None = None) -> DataFrame:
    """Valid (784 values in 0..255), deduplicated drawings.

    Rows are range-partitioned on (class_name, drawing_id): a large class is
    split across many tasks, small classes share one, and the repeat removal
    then needs no second shuffle.
    """
    ok = drawings.where(shape_reason(F.col("pixels")).isNull() & F.col("pixels").isNotNull())
    parted = (ok.repartitionByRange(partitions, "class_name", "drawing_id") if partitions
              else ok.repartitionByRange("class_name", "drawing_id"))
    return (parted.dropDuplicates(["class_name", "drawing_id"])
            .select("drawing_id", "class_name", "row_idx", "pixels"))
