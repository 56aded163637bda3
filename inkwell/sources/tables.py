"""Declared schemas of the input tables and a reader that enforces them.

Reading with a declared schema keeps column types stable across files and
lets Parquet prune columns and push filters without schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DRAWINGS = T.StructType([
    T.StructField("drawing_id", T.LongType()),
    T.StructField("class_name", T.StringType()),
    T.StructField("row_idx", T.LongType()),
    T.StructField("pixels", T.ArrayType(T.ShortType())),
])

BITMAP_LISTING = T.StructType([
    T.StructField("copy_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("tier", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("npy_header", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
])

TRAINING_RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("classes_csv", T.StringType()),
    T.StructField("samples_per_class", T.StringType()),
    T.StructField("val_ratio", T.StringType()),
    T.StructField("epochs", T.StringType()),
    T.StructField("batch_size", T.StringType()),
    T.StructField("learning_rate", T.StringType()),
    T.StructField("seed", T.StringType()),
    T.StructField("table_prefix", T.StringType()),
    T.StructField("use_gpu", T.StringType()),
])

BATCH_LOG = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("phase", T.StringType()),
    T.StructField("batch_idx", T.IntegerType()),
    T.StructField("batch_rows", T.IntegerType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("correct", T.IntegerType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("logged_at", T.TimestampType()),
])

VAL_LOGITS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("drawing_id", T.LongType()),
    T.StructField("label_id", T.IntegerType()),
    T.StructField("logits", T.ArrayType(T.FloatType())),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("model_id", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

LINEAR_MODELS = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("class_names", T.ArrayType(T.StringType())),
    T.StructField("tensor", T.StringType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("values", T.ArrayType(T.FloatType())),
])

NETWORK_CHECKPOINTS = T.StructType([
    T.StructField("checkpoint_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("class_names", T.ArrayType(T.StringType())),
    T.StructField("tensor", T.StringType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("values", T.ArrayType(T.FloatType())),
])

SCHEMAS = {
    "drawings": DRAWINGS,
    "bitmap_listing": BITMAP_LISTING,
    "training_runs": TRAINING_RUNS,
    "batch_log": BATCH_LOG,
    "val_logits": VAL_LOGITS,
    "score_requests": SCORE_REQUESTS,
    "linear_models": LINEAR_MODELS,
    "network_checkpoints": NETWORK_CHECKPOINTS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
