"""Spark session configuration, the shared scratch directory and checkpointing."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

HOT_GROUP_ROWS = "spark.stratafill.hotGroupRows"
BROADCAST_BYTES = "spark.stratafill.broadcastBytes"
INLINE_ROWS = "spark.stratafill.inlineRows"
SAMPLE_ROWS = "spark.stratafill.sampleRows"
PARTITION_BYTES = "spark.stratafill.partitionBytes"
TASK_ROWS = "spark.stratafill.taskRows"
SUMMARY_ROWS = "spark.stratafill.summaryRows"

# SUMMARY_ROWS is a hard limit: a model whose summary exceeds it fails. The others select between two exact plans.
_DEFAULT_LIMITS = {
    HOT_GROUP_ROWS: 65_536,
    BROADCAST_BYTES: 64 * 1024 * 1024,
    INLINE_ROWS: 1_000,
    SAMPLE_ROWS: 262_144,
    PARTITION_BYTES: 128 * 1024 * 1024,
    TASK_ROWS: 500_000,
    SUMMARY_ROWS: 1_000_000,
}

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative models and streams reuse the same generated code; the default cache holds only 100 classes.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Capturing the call site adds about 20 JVM calls to every Column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_materialized: WeakSet[DataFrame] = WeakSet()


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the CLI. The library itself works with any session."""
    builder = SparkSession.builder.appName("stratafill").config(
        map={**_SESSION_SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(
    spark: SparkSession, values: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Override session configuration within a ``with`` block and restore it on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit(df: DataFrame, config_key: str) -> int:
    """Return a limit from the session configuration of ``df``, falling back to its default."""
    return int(df.sparkSession.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="stratafill-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/stratafill/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so it survives executor loss, unless already materialized."""
    if df in _materialized:
        return df
    get_shared_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    _materialized.add(checkpointed_df)
    return checkpointed_df
