"""Streaming queries that run until all available input files have been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratafill.jobs.streams import STREAM_JOBS, run_stream
from stratafill.operators.linkage import with_long_counts
from stratafill.session import make_scratch_path
from stratafill.sources.catalog import get_table_path


def stream_sensor_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest sensor readings, storing each exactly once."""
    return _run_stream_job("sensor_ingest", spark, data_dir)


def stream_low_battery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running summary of low-battery readings with a missing location."""
    return _run_stream_job("low_battery_gaps", spark, data_dir)


def stream_hourly_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts of missing channel values and late uploads."""
    return _run_stream_job("hourly_missingness", spark, data_dir)


def stream_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill latitude on arrival, correcting filled values when a late reading falls within a gap."""
    return _run_stream_job("forward_fill", spark, data_dir)


def stream_outage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize readings with a missing location into outages by event time."""
    return _run_stream_job("outage_sessions", spark, data_dir)


def stream_linked_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update linked prevalence as records arrive from both surveys."""
    return with_long_counts(_run_stream_job("linked_prevalence", spark, data_dir))


def stream_last_known_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each subject's last known location, handling revisions that retract a location."""
    return _run_stream_job("last_known_location", spark, data_dir)


def _run_stream_job(job: str, spark: SparkSession, data_dir: str) -> DataFrame:
    source_paths = [
        get_table_path(data_dir, table) for table in STREAM_JOBS[job].inputs
    ]
    return run_stream(spark, job, make_scratch_path(spark, job), source_paths)
