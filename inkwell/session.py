"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every inkwell job relies on: UTC time, adaptive execution with
# skew handling, and a window top-n limit high enough for per-class samples.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000000",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "inkwell", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with inkwell's settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is set."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        os.makedirs(fallback, exist_ok=True)
        spark.conf.set("spark.checkpoint.dir", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        path = fallback
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def code_version() -> str:
    """Short hash of the package's source files."""
    import hashlib
    global _CODE_VERSION
    if _CODE_VERSION is None:
        digest = hashlib.sha1()
        package = os.path.dirname(os.path.abspath(__file__))
        for folder, _, files in sorted(os.walk(package)):
            for name in sorted(files):
                if name.endswith(".py") or name.endswith(".sql"):
                    with open(os.path.join(folder, name), "rb") as fh:
                        digest.update(name.encode())
                        digest.update(fh.read())
        _CODE_VERSION = digest.hexdigest()[:12]
    return _CODE_VERSION


_CODE_VERSION = None


def input_state(spark: SparkSession, root: str) -> list[str]:
    """Name, size and time of change of every table in ``root``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    return sorted(f"{s.getPath().getName()} {s.getLen()} {s.getModificationTime()}" for s in fs.listStatus(folder))


def job_dir(spark: SparkSession, name: str, root: str, *options) -> str:
    """Default output folder of job ``name`` over the tables in ``root``.

    Keyed by the input folder and its tables' state, the job's ``options`` and
    the code version: rerunning the same job on the same input finds (and
    resumes from) its earlier output, while refreshed tables, other options
    or a changed job never read or replace another's.
    """
    import hashlib
    parts = [os.path.abspath(root) if "://" not in root else root, code_version(), *input_state(spark, root),
             *map(repr, options)]
    key = hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]
    return work_dir(spark, f"{name}/{key}")


def work_dir(spark: SparkSession, name: str) -> str:
    """Output folder ``name`` below the session's shared folder.

    The shared folder is ``spark.checkpoint.dir`` when set, else the SQL
    warehouse folder. When the session has no checkpoint folder yet, one is
    set below the same root so ``DataFrame.checkpoint`` works.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = warehouse.rstrip("/") + "/inkwell"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base.rstrip("/") + "/_checkpoints")
    return base.rstrip("/") + "/" + name


# Bytes of rows that Spark hands to a Python worker at a time. By number alone, ten thousand long texts are one
# batch, which the executor and its worker each hold, and twice while it grows.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 8 << 20


def ensure_importable(spark: SparkSession) -> None:
    """Ship the inkwell package to the executors' Python workers, once, and bound the batches that they get.

    A session's own bound of ``BATCH_SETTING`` is kept.

    Jobs that run Python on executors (pandas UDFs, ``mapInPandas``, the
    ``.npy`` data source, stateful stream steps) call this first, so they
    work whether or not the package is installed on the cluster. The code
    archive is written below the session's work folder through the Hadoop
    file system API, so the folder may be on any shared store.
    """
    import hashlib
    import io
    import zipfile

    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    sc = spark.sparkContext
    if getattr(sc, "_inkwell_shipped", False):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in sorted(os.walk(package)):
            for name in sorted(files):
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package)))
    data = buf.getvalue()
    path = work_dir(spark, "code") + f"/inkwell-{hashlib.sha1(data).hexdigest()[:12]}.zip"
    jvm = sc._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(target):
        out = fs.create(target, True)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
    sc.addPyFile(path)
    sc._inkwell_shipped = True
