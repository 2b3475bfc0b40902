"""Session construction and the shared folders this library writes to.

Tables that jobs write (failures, postings, rejects, merged postings, exports)
go under the *store* folder, and lineage cuts and streaming checkpoints go
under the cluster's checkpoint folder.  Both are read from the session so a
cluster names shared storage once, in its Spark configuration.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession

STORE_CONF = "jobsift.store.dir"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app_name: str = "jobsift", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs assume.

    Adaptive execution re-plans joins and coalesces shuffle partitions at
    run time, and skew-join splitting protects the hot run and the hot
    employer the data is known to carry.  Streams keep their state on disk
    (RocksDB), so it may outgrow executor memory.  Times are UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the session names none (a bare local session), the folder defaults
    to ``_checkpoints`` under the session's warehouse folder, and the
    SparkContext is pointed at it so ``DataFrame.checkpoint`` works.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    sc_dir = spark.sparkContext.getCheckpointDir()
    if not path:
        path = sc_dir or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not sc_dir:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def store_dir(spark: SparkSession) -> str:
    """Root folder for the tables jobs write (``jobsift.store.dir``).

    Defaults to the session's warehouse folder, which a cluster places on
    shared storage.
    """
    path = spark.conf.get(STORE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return path.rstrip("/")


def dataset_tag(data_dir: str) -> str:
    """A folder-safe tag naming the input tables a job read.

    Output tables of different input sets live apart, so re-running a job on
    the same input updates its own tables and nothing else.
    """
    path = data_dir.rstrip("/")
    name = re.sub(r"[^A-Za-z0-9._-]+", "_", path.rpartition("/")[2])
    # The digest keeps folders apart that share their last name.
    return f"{name}-{hashlib.sha256(path.encode()).hexdigest()[:16]}"


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Location of output table ``name`` for the input tables in ``data_dir``."""
    return f"{store_dir(spark)}/jobsift/{dataset_tag(data_dir)}/{name}"


def stream_checkpoint_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Checkpoint location of streaming job ``name`` over ``data_dir``."""
    return f"{checkpoint_dir(spark)}/jobsift/{dataset_tag(data_dir)}/{name}"


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used where a result feeds several later steps: the plan then refers to
    the checkpointed data instead of repeating (and re-planning) its whole
    derivation, and a lost executor does not force recomputing it.  The
    data lands in the shared checkpoint folder, never on local disk.  Nothing
    reads its shuffles after that, so their files go at once and not when
    the driver happens to collect garbage.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        # A frame keeps the setting that held when it was made.
        return df.select("*").checkpoint(eager=True)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
