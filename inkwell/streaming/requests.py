"""Structured Streaming jobs over arriving scoring requests.

Each request counts once, from its earliest delivery. A stateful step keyed
by ``request_id`` (``applyInPandasWithState``) emits the earliest delivery
of the micro-batch in which the id first appears and remembers the id from
then on. The ids live in the RocksDB state store, on disk, so their number
is not bound by memory.

Counts are written per micro-batch as partial sums and added up when read,
so no aggregation state is kept and hours that receive deliveries late are
still updated. Every sink writes one folder per batch id and replaces it,
so a batch replayed after a failure overwrites its own output instead of
adding to it; the checkpoint makes a restart continue after the last
committed batch.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from inkwell.operators.models import LinearModels
from inkwell.plans.serving import PREDICTION_COLUMNS, scored_images
from inkwell.session import ensure_importable
from inkwell.sources.tables import SCORE_REQUESTS

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
PREDICTIONS = ("request_id bigint, image_idx int, model_id bigint, predicted_label_id int, predicted_class string, "
               "confidence double, probabilities array<double>")
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A stream source path for ``path``: folders as they are, a single
    file as a one-file glob (file sources watch folders)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_request_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCORE_REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


def earliest_delivery_stream(spark: SparkSession, stream: DataFrame) -> DataFrame:
    """Each request once, as its earliest delivery in the micro-batch that first holds it.

    Ties are broken by content. The state is one flag for each request id ever seen, with no time
    limit, so a delivery counts neither twice nor not at all however late it comes. Times pass through
    Python as microseconds, and single deliveries, which most are, as they come: both save most of a request's time.
    """
    ensure_importable(spark)
    order = ["received_at", "model_id", "sent_at", "body"]
    times = ["sent_at", "received_at"]

    def keep_first(key, frames, state):
        frames = list(frames)
        if not state.exists:
            state.update((True,))
            rows = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
            yield rows if len(rows) == 1 else rows.sort_values(order, kind="mergesort").head(1)

    numbers = stream.withColumns({c: F.unix_micros(c) for c in times})
    firsts = numbers.groupBy("request_id").applyInPandasWithState(
        keep_first, numbers.schema, "seen boolean", "append", GroupStateTimeout.NoTimeout)
    return firsts.withColumns({c: F.timestamp_micros(c) for c in times})


def _batch_writer(out_dir: str, build):
    """foreachBatch body writing ``build(batch)``'s frames per batch id.

    The batch is persisted while it is written, so the several outputs and
    the emptiness check do not each re-run the stream's stateful step.
    Batches without rows write nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if batch.isEmpty():
                return
            for name, frame in build(batch).items():
                frame.write.mode("overwrite").parquet(os.path.join(out_dir, name, f"batch_id={batch_id}"))
        finally:
            batch.unpersist()
    return write


def _run(query_df: DataFrame, checkpoint: str, writer, timeout_s: int | None = None) -> None:
    conf = query_df.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        q = (query_df.writeStream.outputMode("append")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(writer)
             .trigger(availableNow=True)
             .start())
        q.awaitTermination(timeout_s)
    finally:
        conf.set(STATE_STORE, before)
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def _written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows that the stream has written to ``path``; none if no batch held any."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(place)
    return spark.read.schema(schema).parquet(path)


def _summed(spark: SparkSession, path: str, keys: str, counts: list[str]) -> DataFrame:
    """Totals of per-batch partial counts, by ``keys``, given with their types."""
    rows = _written(spark, path, ", ".join([keys, *(f"{c} bigint" for c in counts)]))
    return rows.groupBy(*(k.split()[0] for k in keys.split(", "))).agg(*[F.sum(c).cast("long").alias(c) for c in counts])


def predict_request_stream(spark: SparkSession, source: str, models: DataFrame, out_dir: str,
                           checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Score requests as they arrive; returns all predictions written so far.

    Predictions go to ``out_dir/predictions`` and rejected requests (with a
    reason) to ``out_dir/quarantine``, both keyed by micro-batch.
    """
    loaded = LinearModels.load(spark, models)
    firsts = earliest_delivery_stream(
        spark, read_request_stream(spark, source, max_files_per_trigger))

    def build(batch: DataFrame):
        preds, rejected = scored_images(spark, batch, loaded)
        return {"predictions": preds, "quarantine": rejected}

    _run(firsts, checkpoint, _batch_writer(out_dir, build))
    return read_predictions(spark, out_dir)


def read_predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    return _written(spark, os.path.join(out_dir, "predictions"), PREDICTIONS).select(*PREDICTION_COLUMNS)


def request_traffic_windows(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                            late_after: str = "10 minutes",
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly distinct requests, deliveries and late deliveries per model.

    A request counts once per (model, hour of send time): those three keys
    are deduplicated for good, and the deduplicated rows and the raw
    deliveries feed one set of per-batch partial counts.
    """
    raw = (read_request_stream(spark, source, max_files_per_trigger)
           .select("request_id", "model_id", "sent_at", "received_at")
           .withColumn("window_start", F.window("sent_at", "1 hour")["start"]))
    late = (F.col("received_at") > F.col("sent_at") + F.expr(f"INTERVAL {late_after}")).cast("long")
    firsts = (raw.dropDuplicates(["request_id", "model_id", "window_start"])
              .select("model_id", "window_start", F.lit(1).cast("long").alias("n_requests"),
                      F.lit(0).cast("long").alias("n_deliveries"), F.lit(0).cast("long").alias("n_late")))
    deliveries = raw.select("model_id", "window_start", F.lit(0).cast("long").alias("n_requests"),
                            F.lit(1).cast("long").alias("n_deliveries"), late.alias("n_late"))

    def build(batch: DataFrame):
        return {"counts": batch.groupBy("model_id", "window_start").agg(
            F.sum("n_requests").alias("n_requests"), F.sum("n_deliveries").alias("n_deliveries"),
            F.sum("n_late").alias("n_late"))}

    _run(firsts.unionByName(deliveries), checkpoint, _batch_writer(out_dir, build))
    return _summed(spark, os.path.join(out_dir, "counts"), "model_id bigint, window_start timestamp",
                   ["n_requests", "n_deliveries", "n_late"])


def predicted_class_counts_stream(spark: SparkSession, source: str, models: DataFrame, out_dir: str,
                                  checkpoint: str,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly counts of predicted classes per model by send time.

    Images holding NaN are not counted.
    """
    loaded = LinearModels.load(spark, models)
    firsts = earliest_delivery_stream(
        spark, read_request_stream(spark, source, max_files_per_trigger))

    def build(batch: DataFrame):
        preds, _ = scored_images(spark, batch, loaded, keep=("sent_at",))
        counted = preds.where(~F.isnan("confidence"))
        return {"counts": counted.groupBy(
            "model_id", F.window("sent_at", "1 hour")["start"].alias("window_start"), "predicted_class")
            .agg(F.count(F.lit(1)).alias("n_images"))}

    _run(firsts, checkpoint, _batch_writer(out_dir, build))
    return _summed(spark, os.path.join(out_dir, "counts"), "model_id bigint, window_start timestamp, predicted_class string",
                   ["n_images"])
