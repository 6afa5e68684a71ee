"""Incremental reports on streaming readings. Each merges a batch's new readings into the affected report rows."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession

from stratafill.functions.clock import hour_start
from stratafill.functions.expressions import aggregate, with_sql_columns
from stratafill.functions.missing import is_missing
from stratafill.operators.completeness import channel_gap_counts
from stratafill.operators.joins import lookup_join
from stratafill.operators.missing import filter_missing_below
from stratafill.operators.timelines import merge_spans
from stratafill.session import materialize
from stratafill.sources.catalog import LOW_BATTERY_THRESHOLD, READING_KEY
from stratafill.sources.keyed_table import KeyedTable
from stratafill.streaming.ingest import ReadingLedger
from stratafill.streaming.job import StreamJob


class _Monitor(StreamJob):
    keys: tuple[str, ...]
    schema: str

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.ledger = ReadingLedger(spark, f"{folder}/seen")
        self.table = KeyedTable(spark, f"{folder}/report", self.keys, self.schema)

    @abstractmethod
    def fold_in(self, new_readings: DataFrame, batch_id: int) -> None:
        """Update the stored report with readings that have not been counted yet."""

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.version() < batch_id:
            self.fold_in(self.ledger.admit(batch, batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()

    def _add(self, increments: DataFrame, batch_id: int, **agg_funcs: str) -> None:
        """Merge ``increments`` into the stored rows. Columns are summed unless overridden in ``agg_funcs``."""
        agg_exprs = {
            name: f"{agg_funcs.get(name, 'sum')}({name})"
            for name in increments.columns
            if name not in self.keys
        }
        combined_df = increments.unionByName(self.table.read(matching=increments))
        self.table.upsert(
            aggregate(combined_df, self.keys, **agg_exprs), version=batch_id
        )


class LowBatteryGaps(_Monitor):
    """Count each subject's low-battery readings with missing latitude, and track their first and last eventid."""

    keys = ("uuid",)
    schema = "uuid string, n_readings bigint, first_eventid bigint, last_eventid bigint"

    def prepare(self, readings: DataFrame) -> DataFrame:
        return filter_missing_below(
            readings, "raw_latitude", "battery_level", LOW_BATTERY_THRESHOLD
        ).select(*READING_KEY, "uploaded_at")

    def fold_in(self, new_readings: DataFrame, batch_id: int) -> None:
        counts = aggregate(
            new_readings,
            "uuid",
            n_readings="count(*)",
            first_eventid="min(eventid)",
            last_eventid="max(eventid)",
        )
        self._add(counts, batch_id, first_eventid="min", last_eventid="max")


class HourlyMissingness(_Monitor):
    """For each recording hour, count missing values per channel and readings uploaded over an hour late."""

    keys = ("hour_start",)
    schema = (
        "hour_start timestamp_ntz, n_readings bigint, no_latitude bigint, no_longitude bigint, "
        "no_battery bigint, no_app_state bigint, n_late bigint"
    )

    def prepare(self, readings: DataFrame) -> DataFrame:
        return readings.filter("recorded_at IS NOT NULL")

    def fold_in(self, new_readings: DataFrame, batch_id: int) -> None:
        counts = aggregate(
            with_sql_columns(new_readings, hour_start=hour_start("recorded_at")),
            "hour_start",
            n_readings="count(*)",
            **channel_gap_counts(new_readings),
            n_late="count_if(uploaded_at - recorded_at > INTERVAL 1 HOUR)",
        )
        self._add(counts, batch_id)


class OutageSessions(_Monitor):
    """Sessionize each subject's readings with missing latitude into outages, with a session gap of ``gap_minutes``."""

    keys = ("uuid", "started_at")
    schema = "uuid string, started_at timestamp_ntz, ended_at timestamp_ntz, n_readings bigint, n_low_battery bigint"

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 5) -> None:
        super().__init__(spark, folder)
        self.gap_minutes = gap_minutes

    def prepare(self, readings: DataFrame) -> DataFrame:
        outage_readings = readings.filter(
            f"recorded_at IS NOT NULL AND {is_missing(readings, 'raw_latitude')}"
        )
        return outage_readings.select(
            *READING_KEY, "uploaded_at", "recorded_at", "battery_level"
        )

    def fold_in(self, new_readings: DataFrame, batch_id: int) -> None:
        new_spans = new_readings.selectExpr(
            "uuid",
            "recorded_at AS started_at",
            "recorded_at AS ended_at",
            "1L AS n_readings",
            f"if(battery_level < {LOW_BATTERY_THRESHOLD}D, 1L, 0L) AS n_low_battery",
        )
        nearby_outages = self._outages_near(new_readings)
        merged_outages = merge_spans(
            new_spans.unionByName(nearby_outages),
            "uuid",
            self.gap_minutes,
            ["n_readings", "n_low_battery"],
        )
        # A late reading can merge two outages or change a start time, so the old keys must be deleted.
        self.table.upsert(merged_outages, removed=nearby_outages, version=batch_id)

    def _outages_near(self, new_readings: DataFrame) -> DataFrame:
        if self.table.version() < 0:
            return self.table.read()
        gap = f"INTERVAL {self.gap_minutes} MINUTE"
        time_ranges = aggregate(
            new_readings,
            "uuid",
            _from=f"min(recorded_at) - {gap}",
            _to=f"max(recorded_at) + {gap}",
        )
        stored_outages = lookup_join(
            self.table.read(matching=time_ranges), time_ranges, "uuid", "inner"
        )
        return materialize(
            stored_outages.filter("ended_at >= _from AND started_at <= _to").drop(
                "_from", "_to"
            )
        )
