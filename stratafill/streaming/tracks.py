"""Streaming location jobs that handle late and revised readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratafill.functions.expressions import aggregate, with_sql_columns
from stratafill.operators.gaps import fill_forward
from stratafill.operators.joins import lookup_join
from stratafill.operators.missing import missing_to_null
from stratafill.operators.versions import get_superseding_versions
from stratafill.session import materialize
from stratafill.sources.catalog import READING_KEY
from stratafill.sources.keyed_table import KeyedTable
from stratafill.streaming.job import StreamJob

_HAS_LOCATION = "raw_latitude IS NOT NULL AND raw_longitude IS NOT NULL"


class ForwardFill(StreamJob):
    """Forward-fill ``latitude`` for every reading, recording the source eventid in ``latitude_source``.

    Each batch is filled together with the stored rows it can affect, and only new or changed rows are written.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "uuid string, eventid bigint, latitude double, latitude_source bigint"
        self.table = KeyedTable(spark, f"{folder}/filled", READING_KEY, schema)

    def prepare(self, readings: DataFrame) -> DataFrame:
        return readings.selectExpr(*READING_KEY, "raw_latitude AS latitude")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        df = with_sql_columns(batch, is_stored="false", stored_source="bigint(NULL)")
        if self.table.version() >= 0:
            context_df = materialize(self._context(batch))
            df = df.join(context_df, READING_KEY, "left_anti").unionByName(context_df)
        filled_df = fill_forward(
            df, "latitude", "uuid", "eventid", drop_copies=True, trace=True
        )
        changed_df = filled_df.filter(
            "NOT is_stored OR NOT latitude_source <=> stored_source"
        )
        self.table.upsert(changed_df, version=batch_id, like=batch)

    def result(self) -> DataFrame:
        return self.table.read()

    def _context(self, batch: DataFrame) -> DataFrame:
        """Read the stored rows from the last observation before a subject's new readings to the first one after."""
        event_ranges = aggregate(
            batch, "uuid", _from="min(eventid)", _to="max(eventid)"
        )
        return self.table.read_around(
            event_ranges, is_anchor="latitude_source = eventid"
        ).selectExpr(
            *READING_KEY,
            "if(latitude_source = eventid, latitude, NULL) AS latitude",
            "latitude_source AS stored_source",
            "true AS is_stored",
        )


class LastKnownLocation(StreamJob):
    """Track each subject's latest reading, last known location, and number of readings since that location.

    A revision can retract a location, making an older one current again, so the latest version of every reading
    is also stored. Each subject changed by a batch is recomputed from its latest reading guaranteed to have a
    location: either one the batch wrote with a location, or the last known one if that reading was not revised.
    """

    inputs = ("sensor_readings", "sensor_revisions")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.winners = KeyedTable(
            spark,
            f"{folder}/winners",
            READING_KEY,
            "uuid string, eventid bigint, uploaded_at timestamp_ntz, revision_id bigint, "
            "raw_latitude double, raw_longitude double",
        )
        self.table = KeyedTable(
            spark,
            f"{folder}/locations",
            ["uuid"],
            "uuid string, last_eventid bigint, located_eventid bigint, "
            "latitude double, longitude double, n_since bigint",
        )

    def prepare(self, readings: DataFrame, revisions: DataFrame) -> DataFrame:
        versions = readings.unionByName(revisions, allowMissingColumns=True)
        return missing_to_null(versions.select(*self.winners.schema.names))

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        newer_versions = get_superseding_versions(
            batch, self.winners.read(matching=batch), READING_KEY
        )
        self.winners.upsert(newer_versions, version=batch_id, like=batch)
        changed_df = self.winners.read_written(batch_id)
        stored_locations = self.table.read(matching=changed_df).select(
            "uuid", "located_eventid"
        )
        unrevised_eventid_expr = (
            "if(any(eventid <=> located_eventid), NULL, max(located_eventid))"
        )
        range_start_expr = f"greatest({unrevised_eventid_expr}, max(eventid) FILTER (WHERE {_HAS_LOCATION}))"
        event_ranges = aggregate(
            lookup_join(changed_df, stored_locations, "uuid"),
            "uuid",
            _from=range_start_expr,
            _to="NULL",
        )
        readings = materialize(
            self.winners.read_between(event_ranges).select(
                *READING_KEY, "raw_latitude", "raw_longitude"
            )
        )
        latest_locations = aggregate(
            readings.filter(_HAS_LOCATION), "uuid", located_eventid="max(eventid)"
        )
        trailing_readings = lookup_join(readings, latest_locations, "uuid").filter(
            "coalesce(eventid >= located_eventid, true)"
        )
        subject_summaries = aggregate(
            trailing_readings,
            ["uuid", "located_eventid"],
            last_eventid="max(eventid)",
            latitude="max(raw_latitude) FILTER (WHERE eventid = located_eventid)",
            longitude="max(raw_longitude) FILTER (WHERE eventid = located_eventid)",
            n_since="count_if(NOT eventid <=> located_eventid)",
        )
        self.table.upsert(subject_summaries, version=batch_id)

    def result(self) -> DataFrame:
        return self.table.read()
