"""Data quality reports on sensor completeness and the factors associated with gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratafill.functions.expressions import with_sql_columns, literal
from stratafill.functions.missing import DEFAULT_SENTINELS, is_missing
from stratafill.jobs.studies import run_gap_report
from stratafill.models.gap_forecast import forecast_gaps
from stratafill.models.kmeans import cluster
from stratafill.operators import completeness, missing
from stratafill.operators.coverage import coverage_map
from stratafill.operators.histograms import histogram
from stratafill.operators.quantiles import approx_quantiles, exact_median
from stratafill.operators.reshape import union_keyed, add_missing_labels
from stratafill.operators.significance import adjust_p_values, two_by_two_tests
from stratafill.operators.subjects import approx_subjects_by_day
from stratafill.plans._inputs import SEED, load_individuals, load_readings
from stratafill.sources.catalog import (
    CHANNELS,
    LOW_BATTERY_THRESHOLD,
    load_table,
    get_table_path,
)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in every column of the subject and sensor tables."""
    tables = ["individuals", "sensor_readings"]
    return union_keyed(
        {
            name: missing.null_profile(load_table(spark, data_dir, name))
            for name in tables
        },
        "table_name",
    )


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor rows with no missing channels."""
    return missing.drop_incomplete(load_readings(spark, data_dir), CHANNELS)


def low_battery_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count low-battery rows with a missing location per subject, and the total subjects affected."""
    return run_gap_report(
        spark,
        get_table_path(data_dir, "sensor_readings"),
        "raw_latitude",
        "battery_level",
        LOW_BATTERY_THRESHOLD,
    )


def location_coverage_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reading counts, subject counts and the location gap start rate per 0.01-degree grid cell."""
    return coverage_map(load_readings(spark, data_dir), cells_per_degree=100)


def approx_affected_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of subjects with low-battery location gaps, per day and trailing week."""
    gaps = missing.filter_missing_below(
        load_readings(spark, data_dir),
        "raw_latitude",
        "battery_level",
        LOW_BATTERY_THRESHOLD,
    )
    daily_counts = approx_subjects_by_day(
        with_sql_columns(gaps, reading_date="date(recorded_at)"),
        "uuid",
        "reading_date",
        trailing_days=7,
    )
    return daily_counts.withColumnRenamed("subjects_trailing", "subjects_week")


def sensor_exact_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of every channel. Only the battery level has a sentinel value."""
    readings = missing.missing_to_null(
        load_readings(spark, data_dir), "battery_level", DEFAULT_SENTINELS
    )
    return add_missing_labels(
        exact_median(readings, CHANNELS), "column_name", CHANNELS, n=0
    )


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate seven quantiles of each continuous channel, with a relative rank error of at most 0.001."""
    channels = ["raw_latitude", "raw_longitude", "battery_level"]
    return approx_quantiles(
        load_readings(spark, data_dir),
        channels,
        [1, 5, 25, 50, 75, 95, 99],
        rank_error=0.001,
    )


def sensor_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bin histogram of every channel."""
    return histogram(load_readings(spark, data_dir), CHANNELS, bins=10)


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and subject count of each missingness pattern across the channels."""
    return completeness.pattern_report(load_readings(spark, data_dir))


def subject_daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each channel by subject and day."""
    return completeness.daily_completeness(load_readings(spark, data_dir))


def subject_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile enrolment with sensor data, reporting unmatched subjects on either side and hours with a location."""
    return completeness.enrolment_coverage(
        load_individuals(spark, data_dir), load_readings(spark, data_dir)
    )


def gap_rate_by_battery_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing location rate by platform and battery band."""
    return completeness.gap_rates_by_battery(
        load_readings(spark, data_dir), load_individuals(spark, data_dir)
    )


def subject_battery_gap_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the association between missing location and low battery per subject, adjusting for multiple testing."""
    readings = missing.drop_incomplete(load_readings(spark, data_dir), "battery_level")
    counts = completeness.count_readings(
        readings,
        is_low=f"battery_level < {literal(LOW_BATTERY_THRESHOLD)}",
        is_gap=is_missing(readings, "raw_latitude"),
    )
    tests = adjust_p_values(
        two_by_two_tests(counts, "is_low", "is_gap", by="uuid", weight="n"), "uuid"
    )
    return tests.withColumnsRenamed(
        {"n_a": "n_low", "n_b": "n_gap", "n_both": "n_low_gap"}
    )


def cluster_subjects_by_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group subjects into four k-means clusters by their per-channel missing rates."""
    channels = {
        "location_share": "raw_latitude",
        "battery_share": "battery_level",
        "app_share": "app_is_active",
    }
    return cluster(
        completeness.missing_shares(load_readings(spark, data_dir), **channels),
        list(channels),
        k=4,
        seed=SEED,
    )


def predict_location_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the gap probability of each reading in the last two weeks, training on earlier uploads."""
    return forecast_gaps(load_readings(spark, data_dir), days=14)
