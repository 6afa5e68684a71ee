"""Launch streaming jobs by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratafill.streaming.ingest import SensorIngest
from stratafill.streaming.job import file_stream
from stratafill.streaming.monitors import (
    HourlyMissingness,
    LowBatteryGaps,
    OutageSessions,
)
from stratafill.streaming.prevalence import LinkedPrevalence
from stratafill.streaming.tracks import ForwardFill, LastKnownLocation

STREAM_JOBS = {
    "sensor_ingest": SensorIngest,
    "low_battery_gaps": LowBatteryGaps,
    "hourly_missingness": HourlyMissingness,
    "outage_sessions": OutageSessions,
    "forward_fill": ForwardFill,
    "last_known_location": LastKnownLocation,
    "linked_prevalence": LinkedPrevalence,
}


def run_stream(
    spark: SparkSession,
    job: str,
    folder: str,
    sources: list[str],
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Start or resume a streaming job in ``folder``, and return its stored result when it terminates.

    Args:
        sources: Parquet source directories, one for each of the job's ``inputs``.
        interval: Micro-batch trigger interval. If omitted, the job processes all available data and stops.
    """
    if job not in STREAM_JOBS:
        raise ValueError(f"job must be one of {list(STREAM_JOBS)}.")
    runner = STREAM_JOBS[job](spark, folder)
    if len(sources) != len(runner.inputs):
        raise ValueError(f"{job} needs one source for each of {list(runner.inputs)}.")
    streams = [
        file_stream(spark, path, table, files_per_batch)
        for path, table in zip(sources, runner.inputs)
    ]
    runner.start(*streams, interval=interval).awaitTermination()
    return runner.result()
