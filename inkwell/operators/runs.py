"""Training-run options: label dictionaries, typed options and run records.

A run's ``classes_csv`` fixes its label ids: entries are split on commas,
stripped of Unicode white space, blanks dropped, and numbered from 0. A list
that repeats a name cannot define labels and is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.functions import options as O
from inkwell.operators.common import computed_once
from inkwell.functions.text import class_entries, has_repeats, safe_identifier, shortest_decimal, strip_unicode


def run_class_lists(runs: DataFrame) -> DataFrame:
    """One row per run: ``classes`` (kept entries), ``n_classes``, ``accepted``."""
    lists = computed_once(runs.select("run_id", class_entries(F.col("classes_csv")).alias("classes")))
    return (lists.withColumn("n_classes", F.size("classes").cast("int"))
                 .withColumn("accepted", ~has_repeats(F.col("classes"))))


def accepted_class_lists(runs: DataFrame) -> DataFrame:
    """Runs whose class list repeats no name: ``run_id, classes, n_classes``."""
    return run_class_lists(runs).where("accepted").drop("accepted")


def label_dictionary(runs: DataFrame) -> DataFrame:
    """``run_id, label_id, class_name`` for every accepted run."""
    return (accepted_class_lists(runs)
            .select("run_id", F.posexplode("classes").alias("label_id", "class_name"))
            .withColumn("label_id", F.col("label_id").cast("int")))


def rejected_class_lists(runs: DataFrame) -> DataFrame:
    """Runs rejected for repeating a class name, with the repeated names."""
    lists = run_class_lists(runs).where(~F.col("accepted"))
    repeated = F.array_distinct(F.filter(
        F.col("classes"),
        lambda x: F.size(F.filter(F.col("classes"), lambda y: y == x)) > 1))
    return lists.select("run_id", repeated.alias("repeated_names"))


def typed_options(runs: DataFrame, expected_classes: int | None = None) -> DataFrame:
    """Parse the text options and decide whether each run may start."""
    lists = class_entries(F.col("classes_csv"))
    typed = runs.select(
        "run_id",
        lists.alias("classes"),
        F.size(lists).cast("int").alias("n_classes"),
        O.parse_int(F.col("samples_per_class")).alias("samples_per_class"),
        O.parse_decimal(F.col("val_ratio")).alias("val_ratio"),
        O.parse_int(F.col("epochs")).alias("epochs"),
        O.parse_int(F.col("batch_size")).alias("batch_size"),
        O.parse_decimal(F.col("learning_rate")).alias("learning_rate"),
        O.parse_int(F.col("seed")).alias("seed"),
    )
    ok = ((F.col("n_classes") >= 1) & ~has_repeats(F.col("classes"))
          & (F.col("samples_per_class") >= O.MIN_SAMPLES_PER_CLASS)
          & (F.col("val_ratio") >= O.MIN_VAL_RATIO) & (F.col("val_ratio") <= O.MAX_VAL_RATIO)
          & (F.col("epochs") >= O.MIN_EPOCHS)
          & (F.col("batch_size") >= O.MIN_BATCH_SIZE)
          & (F.col("learning_rate") > 0)
          & F.col("seed").isNotNull())
    if expected_classes is not None:
        ok = ok & (F.col("n_classes") == expected_classes)
    return computed_once(typed).withColumn("valid", F.coalesce(ok, F.lit(False)))


def validate_run_options(runs: DataFrame, expected_classes: int | None = None) -> DataFrame:
    return typed_options(runs, expected_classes).select(
        "run_id", "valid", "n_classes", "samples_per_class", "val_ratio", "epochs",
        "batch_size", "learning_rate", "seed")


def valid_runs(runs: DataFrame) -> DataFrame:
    """Typed options of the runs that may start."""
    return typed_options(runs).where("valid").drop("valid")


def run_parameter_table(runs: DataFrame) -> DataFrame:
    """One text row per parameter of each valid run."""
    typed = typed_options(runs).where("valid").join(
        runs.select("run_id", "use_gpu"), "run_id")
    def pair(name, value):
        return F.struct(F.lit(name).alias("parameter"), value.alias("value"))
    pairs = F.array(
        pair("classes", F.array_join("classes", ", ")),
        pair("samples_per_class", F.col("samples_per_class").cast("string")),
        pair("val_ratio", shortest_decimal(F.col("val_ratio"))),
        pair("epochs", F.col("epochs").cast("string")),
        pair("batch_size", F.col("batch_size").cast("string")),
        pair("learning_rate", shortest_decimal(F.col("learning_rate"))),
        pair("seed", F.col("seed").cast("string")),
        pair("use_gpu", strip_unicode(F.col("use_gpu"))),
    )
    return (typed.select("run_id", F.inline(pairs))
                 .toDF("run_id", "parameter", "value"))


def sanitize_table_names(runs: DataFrame, default: str = "table",
                         catalog: str = "spark_catalog", schema: str = "default") -> DataFrame:
    safe = safe_identifier(F.col("table_prefix"), default)
    return runs.select(
        "run_id",
        safe.alias("safe_prefix"),
        F.concat(F.lit(f"{catalog}.{schema}."), safe, F.lit("_training_history")).alias("history_table"))


def learning_rate_schedule(runs: DataFrame) -> DataFrame:
    """Per valid run and epoch: the cosine rate used and the rate logged.

    The logged rate is read after the scheduler has stepped, so epoch e logs
    the rate of epoch e + 1 and the last epoch logs 0.
    """
    v = valid_runs(runs)
    e = F.col("epoch")
    return (v.select("run_id", "learning_rate", "epochs",
                     F.explode(F.sequence(F.lit(1), F.col("epochs"))).alias("epoch"))
             .select("run_id", e.cast("int").alias("epoch"),
                     O.cosine_rate(F.col("learning_rate"), e - 1, F.col("epochs")).alias("rate_used"),
                     O.cosine_rate(F.col("learning_rate"), e, F.col("epochs")).alias("rate_logged")))
