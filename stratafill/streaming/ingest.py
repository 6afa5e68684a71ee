"""Exactly-once ingestion of sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratafill.functions.clock import hour_start
from stratafill.functions.expressions import with_sql_columns
from stratafill.operators.joins import prefilter
from stratafill.operators.missing import missing_to_null
from stratafill.session import materialize
from stratafill.sources.catalog import READING_KEY, SCHEMAS
from stratafill.sources.keyed_table import KeyedTable
from stratafill.streaming.job import StreamJob

_KEY_SCHEMA = "uuid string, eventid bigint"
_UPLOAD_HOUR = f"coalesce({hour_start('uploaded_at')}, TIMESTAMP_NTZ '1970-01-01')"


class ReadingLedger:
    """Deduplication store of the readings seen so far, organized by upload hour.

    Duplicates can arrive arbitrarily late, so Spark's state store would have to retain every key on the
    executors indefinitely. A duplicate has the same upload time as its original, so each batch is instead compared
    only with stored rows from the same upload hours. Batch directories are compacted as they accumulate.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str = _KEY_SCHEMA
    ) -> None:
        table_schema = f"{schema}, upload_hour timestamp_ntz, batch bigint"
        self.table = KeyedTable(
            spark, path, ["upload_hour", *READING_KEY], table_schema, append_only=True
        )

    def read(self) -> DataFrame:
        """Return all stored readings."""
        return self.table.read().drop("upload_hour", "batch")

    def unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate readings within the batch and against earlier batches."""
        return self._without_earlier(batch.dropDuplicates(READING_KEY), batch, batch_id)

    def record(self, readings: DataFrame, batch_id: int) -> None:
        """Store a batch's new readings. Replaying a batch is a no-op."""
        labeled_df = self._labelled(readings, batch_id)
        self.table.upsert(labeled_df, version=batch_id, like=labeled_df)

    def take_in(self, batch: DataFrame, batch_id: int) -> None:
        """Store new readings without returning them, which allows deduplication during the write."""
        labeled_df = self._labelled(
            self._without_earlier(batch, batch, batch_id), batch_id
        )
        self.table.upsert(
            labeled_df,
            version=batch_id,
            like=self._labelled(batch, batch_id),
            drop_copies=True,
        )

    def admit(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the batch's new readings."""
        new_readings = materialize(self.unseen(batch, batch_id))
        self.record(new_readings, batch_id)
        return new_readings

    def _without_earlier(
        self, df: DataFrame, batch: DataFrame, batch_id: int
    ) -> DataFrame:
        """Drop readings seen in earlier batches from ``df``, a subset of ``batch``."""
        if self.table.version() < 0:
            return df
        upload_hours = batch.selectExpr(f"{_UPLOAD_HOUR} AS upload_hour")
        seen_readings = self.table.read(matching=upload_hours).filter(
            f"batch < {batch_id}"
        )
        return df.join(
            prefilter(seen_readings, batch.select(*READING_KEY)),
            READING_KEY,
            "left_anti",
        )

    @staticmethod
    def _labelled(readings: DataFrame, batch_id: int) -> DataFrame:
        return with_sql_columns(readings, upload_hour=_UPLOAD_HOUR, batch=str(batch_id))


class SensorIngest(StreamJob):
    """Append each incoming reading to the ``readings`` table exactly once, converting NaN to NULL."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.ledger = ReadingLedger(
            spark, f"{folder}/readings", SCHEMAS["sensor_readings"]
        )

    def prepare(self, readings: DataFrame) -> DataFrame:
        return missing_to_null(readings)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self.ledger.take_in(batch, batch_id)

    def result(self) -> DataFrame:
        return self.ledger.read()
