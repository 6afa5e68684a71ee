"""File stream source and the base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stratafill.session import settings
from stratafill.sources import folders
from stratafill.sources.catalog import SCHEMAS

_BATCH_BYTES = 256 * 1024**3


def file_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path`` using the declared schema of ``table``."""
    if folders.is_file(spark, path):
        # The file source requires a directory or glob, so pass a single file as a glob that matches only that file.
        parent_dir, file_name = folders.escape_glob(
            folders.qualify_path(spark, path)
        ).rsplit("/", 1)
        path = f"{parent_dir}/{{{file_name}}}"
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": _BATCH_BYTES}
    )
    return spark.readStream.schema(SCHEMAS[table]).options(**rate_limit).parquet(path)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``folder``. Restart with the same folder to resume.

    Spark replays the last batch after a restart, so ``absorb`` must be idempotent.
    Jobs use no watermark because late data must always be processed.
    """

    # Source tables of the streams passed to ``prepare``, in argument order.
    inputs: tuple[str, ...] = ("sensor_readings",)
    output_mode = "append"
    query_settings: Mapping[str, int] = {}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``absorb``."""

    @abstractmethod
    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every ``interval`` (e.g. '1 minute'), or if omitted, process all available input and stop."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.absorb)
        )
        triggered_writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        # A streaming query captures the session config when it starts.
        with settings(self.spark, self.query_settings):
            return triggered_writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()
