"""Persistent sensor tables that support upserts of resent and corrected readings.

Each update is a single ``KeyedTable`` commit containing only the changed rows. A revision never supersedes
itself, so updates are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratafill.functions.expressions import aggregate, with_sql_columns
from stratafill.operators.gaps import interpolate_linear
from stratafill.operators.joins import sparse_lookup_join
from stratafill.operators.missing import missing_to_null
from stratafill.operators.versions import get_superseding_versions
from stratafill.session import materialize
from stratafill.sources.catalog import READING_KEY, SCHEMAS, read_validated_parquet
from stratafill.sources.keyed_table import KeyedTable


class RevisedReadings:
    """Table of the latest version of each reading, with its ``revision_id`` and ``outcome``.

    The outcome is 'kept' for an original reading, 'updated' if a revision superseded the original, and 'inserted'
    for a reading that appears only in revisions.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{SCHEMAS['sensor_readings']}, revision_id bigint, outcome string"
        self.table = KeyedTable(spark, path, READING_KEY, schema)

    def load(self, readings: DataFrame) -> None:
        """Initialize the table from the original readings."""
        rows = with_sql_columns(
            missing_to_null(readings), revision_id="NULL", outcome="'kept'"
        )
        self.table.replace(rows, like=readings, drop_copies=True)

    def merge(self, revisions: DataFrame) -> None:
        """Upsert revisions that are newer than the stored versions."""
        updates = get_superseding_versions(
            missing_to_null(revisions), self.table.read(matching=revisions), READING_KEY
        )
        self.table.upsert(
            with_sql_columns(
                updates,
                outcome="if(replaced.outcome <> 'inserted', 'updated', 'inserted')",
            )
        )


class InterpolatedLatitudes:
    """Linearly interpolated latitude per reading, before (``fill_before``) and after (``fill_after``) all revisions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "uuid string, eventid bigint, uploaded_at timestamp_ntz, revision_id bigint, raw_latitude double, "
            "is_new boolean, fill_before double, fill_after double"
        )
        self.table = KeyedTable(spark, path, READING_KEY, schema)

    def load(self, readings: DataFrame) -> None:
        """Initialize the table from the original readings."""
        rows = with_sql_columns(missing_to_null(readings), fill_after="raw_latitude")
        latitudes = rows.select(
            *READING_KEY, "uploaded_at", "raw_latitude", "fill_after"
        )
        filled = interpolate_linear(
            latitudes,
            "fill_after",
            "uuid",
            "eventid",
            drop_copies=True,
            store_blocks=True,
        )
        self.table.replace(
            with_sql_columns(
                filled, revision_id="NULL", is_new="false", fill_before="fill_after"
            ),
            like=readings,
        )

    def refill(self, revisions: DataFrame) -> None:
        """Re-interpolate between the observations surrounding each subject's revisions, and upsert the changed rows."""
        incoming = missing_to_null(revisions).select(
            *READING_KEY, "uploaded_at", "revision_id", "raw_latitude"
        )
        updates = get_superseding_versions(
            incoming, self.table.read(matching=incoming), READING_KEY
        )
        revised = materialize(
            updates.selectExpr(
                *incoming.columns,
                "coalesce(replaced.is_new, true) AS is_new",
                "replaced.fill_before",
                "true AS is_revised",
            )
        )
        event_ranges = aggregate(
            revised, "uuid", _from="min(eventid)", _to="max(eventid)"
        )
        affected = self.table.read_around(
            event_ranges, is_anchor="raw_latitude IS NOT NULL"
        )
        unrevised = sparse_lookup_join(
            affected,
            revised.select(*READING_KEY),
            READING_KEY,
            "left_anti",
            hot_keys=False,
        )
        series = with_sql_columns(
            unrevised.unionByName(revised, allowMissingColumns=True),
            stored="fill_after",
            fill_after="raw_latitude",
        )
        filled = interpolate_linear(
            materialize(series), "fill_after", "uuid", "eventid", store_blocks=True
        )
        self.table.upsert(filled.filter("is_revised OR NOT stored <=> fill_after"))


def run_merge(
    spark: SparkSession, readings_path: str, revisions_path: str, table: str
) -> DataFrame:
    """Merge revisions into the readings table and return it. The first run initializes it from ``readings_path``."""
    target = RevisedReadings(spark, table)
    if target.table.version() < 0:
        target.load(read_validated_parquet(spark, readings_path, "sensor_readings"))
    target.merge(read_validated_parquet(spark, revisions_path, "sensor_revisions"))
    return target.table.read()


def run_refill(
    spark: SparkSession, readings_path: str, revisions_path: str, table: str
) -> DataFrame:
    """Apply revisions to the latitudes table and return it. The first run initializes it from ``readings_path``."""
    target = InterpolatedLatitudes(spark, table)
    if target.table.version() < 0:
        target.load(read_validated_parquet(spark, readings_path, "sensor_readings"))
    target.refill(read_validated_parquet(spark, revisions_path, "sensor_revisions"))
    return target.table.read().select(
        *READING_KEY, "is_new", "fill_before", "fill_after"
    )
