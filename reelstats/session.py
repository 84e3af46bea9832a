"""Session settings and shared work folders.

Every query calls :func:`prepare` first: click times and window bounds are
UTC text, so the session time zone must be UTC whatever the host zone is.

Jobs that write tables or stream checkpoints put them under the folder the
cluster names in ``spark.checkpoint.dir``. Only a local-mode session without
that setting (a laptop, the tests) gets a fresh local folder; on a cluster
the setting is required, since a machine-local folder is not shared.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_WORK_SUBDIR = "reelstats"
_STATE = "spark.sql.streaming.stateStore"
_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Rows go to Python workers in batches of this size, so that long texts don't fill their memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # Streaming state grows with the log, so it is kept on disk; batches checkpoint its changes only.
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the stored rows would look every key up once more.
    f"{_STATE}.rocksdb.trackTotalNumberOfRows": "false",
}
# Rows that differ are held in memory until a task has counted them. By default a task gets up to
# eight times as much, more than it can hold. A session may set its own sizes.
_TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}
# Spark joins small parts of a shuffle up to that size but cuts no large ones, so it starts with many.
_FIRST_PARTS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_LEAST_PARTS = 200


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session settings the queries rely on."""
    for name, value in _SETTINGS.items():
        spark.conf.set(name, value)
    for name, value in _TASK_SIZES.items():
        spark.conf.set(name, spark.conf.get(name, value))
    if spark.conf.get(_FIRST_PARTS, None) is None:
        spark.conf.set(_FIRST_PARTS, str(max(_LEAST_PARTS, int(spark.conf.get("spark.sql.shuffle.partitions")))))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, registering a local one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="reelstats-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{_WORK_SUBDIR}/{name}-{uuid.uuid4().hex[:12]}"


def build_session(
    master: str = "local[*]",
    app_name: str = "reelstats",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A session configured for these jobs (used by the command line and tests)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    return prepare(spark)
