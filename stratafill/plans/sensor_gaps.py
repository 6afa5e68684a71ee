"""Gap filling for each subject's sensor time series. All queries deduplicate readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratafill.functions.missing import DEFAULT_SENTINELS
from stratafill.jobs.revisions import run_merge, run_refill
from stratafill.jobs.studies import run_gap_fills
from stratafill.models.movement import smooth_tracks
from stratafill.operators import gaps
from stratafill.operators.impute import impute_median
from stratafill.operators.missing import missing_to_null
from stratafill.operators.series import row_position
from stratafill.operators.subjects import busiest_subject, select_subject
from stratafill.operators.timelines import interpolate_in_time, resample_minutes
from stratafill.plans._inputs import load_readings
from stratafill.session import materialize, make_scratch_path
from stratafill.sources.catalog import (
    CHANNELS,
    LOW_BATTERY_THRESHOLD,
    READING_KEY,
    get_table_path,
)


def gap_fill_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw latitude with forward fill, forward-then-backward fill and linear interpolation."""
    filled = run_gap_fills(
        spark,
        get_table_path(data_dir, "sensor_readings"),
        "raw_latitude",
        "uuid",
        "eventid",
    )
    return filled.toDF(
        *READING_KEY,
        "row_position",
        "raw_latitude",
        "forward_fill",
        "forward_backward_fill",
        "linear_fill",
    )


def select_subject_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time series of the subject with the most rows, numbered in event order."""
    readings = load_readings(spark, data_dir)
    series = select_subject(readings, "uuid", busiest_subject(readings, "uuid"))
    return row_position(missing_to_null(series), "uuid", "eventid", drop_copies=True)


def fill_forward_all_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill every channel and report the number of readings since the last observed latitude."""
    readings = missing_to_null(
        load_readings(spark, data_dir), "battery_level", DEFAULT_SENTINELS
    )
    filled = gaps.fill_forward(
        readings, CHANNELS, "uuid", "eventid", drop_copies=True, trace=True
    )
    return filled.selectExpr(
        *READING_KEY, *CHANNELS, "raw_latitude_distance AS latitude_age"
    )


def fill_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill both coordinates and report the source reading of each latitude."""
    coordinates = _load_coordinates(spark, data_dir)
    filled = gaps.fill_backward(
        coordinates,
        ["latitude", "longitude"],
        "uuid",
        "eventid",
        drop_copies=True,
        trace=True,
    )
    return filled.select(*coordinates.columns, "latitude_source")


def interpolate_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate latitude by timestamp, since recording pauses make the sampling interval irregular."""
    latitudes = load_readings(spark, data_dir).selectExpr(
        *READING_KEY, "recorded_at", "raw_latitude AS latitude"
    )
    return interpolate_in_time(
        latitudes, "latitude", "uuid", "recorded_at", "eventid"
    ).drop("recorded_at")


def interpolate_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate battery level across gaps of up to five readings, leaving longer gaps unfilled."""
    battery_levels = load_readings(spark, data_dir).select(
        *READING_KEY, "battery_level"
    )
    return gaps.bridge_short_gaps(
        battery_levels,
        "battery_level",
        "uuid",
        "eventid",
        max_gap=5,
        sentinels=DEFAULT_SENTINELS,
        drop_copies=True,
    )


def resample_minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample latitude to a one-minute grid to expose and fill skipped readings."""
    grid = resample_minutes(
        load_readings(spark, data_dir).dropDuplicates(READING_KEY),
        "raw_latitude",
        "uuid",
        "recorded_at",
    )
    return grid.withColumnsRenamed(
        {"mean": "mean_latitude", "filled": "filled_latitude"}
    )


def impute_subject_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing coordinates with each subject's exact median latitude and longitude."""
    coordinates = materialize(
        _load_coordinates(spark, data_dir).dropDuplicates(READING_KEY)
    )
    flagged = coordinates.selectExpr(
        "*", "latitude IS NULL OR longitude IS NULL AS was_missing"
    )
    return impute_median(flagged, ["latitude", "longitude"], by="uuid")


def smooth_location_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each reading's position and error with a per-subject movement model, replacing outliers."""
    return smooth_tracks(load_readings(spark, data_dir))


def location_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run of consecutive missing locations, with its position in the series and battery statistics."""
    battery_aggs = {
        "first_battery": "min_by(battery_level, eventid)",
        "n_low_battery": f"count_if(battery_level < {LOW_BATTERY_THRESHOLD}D)",
    }
    readings = missing_to_null(load_readings(spark, data_dir))
    return gaps.find_gap_runs(
        readings, "raw_latitude", "uuid", "eventid", battery_aggs, drop_copies=True
    )


def gap_fill_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leave-one-out error of each fill method on the observed latitudes."""
    return gaps.evaluate_gap_fills(
        load_readings(spark, data_dir),
        "raw_latitude",
        "uuid",
        "eventid",
        drop_copies=True,
    )


def merge_sensor_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the readings, upsert the revisions and return the latest version of each reading."""
    readings_path = get_table_path(data_dir, "sensor_readings")
    revisions_path = get_table_path(data_dir, "sensor_revisions")
    return run_merge(
        spark, readings_path, revisions_path, make_scratch_path(spark, "readings")
    )


def refill_after_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store interpolated latitudes, apply the revisions and return the values before and after."""
    readings_path = get_table_path(data_dir, "sensor_readings")
    revisions_path = get_table_path(data_dir, "sensor_revisions")
    return run_refill(
        spark, readings_path, revisions_path, make_scratch_path(spark, "latitudes")
    )


def _load_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = missing_to_null(load_readings(spark, data_dir))
    return readings.selectExpr(
        *READING_KEY, "raw_latitude AS latitude", "raw_longitude AS longitude"
    )
