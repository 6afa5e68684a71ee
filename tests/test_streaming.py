"""Check that streaming jobs match the batch result regardless of arrival order, batch boundaries and restarts."""

import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stratafill.jobs.streams import STREAM_JOBS, run_stream
from stratafill.operators.gaps import fill_forward
from stratafill.operators.linkage import with_long_counts
from stratafill.plans import streams_sql
from stratafill.session import PARTITION_BYTES, TASK_ROWS, settings
from stratafill.sources.catalog import load_table, get_table_path
from tests.support import (
    NAN,
    assert_matches_sql,
    assert_same_rows,
    make_readings_with_duplicates,
    saved,
    capture_scanned_rows,
    capture_shuffled_rows,
)

NUM_PARTS = 3


def shuffled_parts(data_dir, table_name):
    table = pq.read_table(get_table_path(data_dir, table_name))
    indices = random.Random(table_name).sample(range(len(table)), len(table))
    return [table.take(indices[part::NUM_PARTS]) for part in range(NUM_PARTS)]


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_out_of_order_stream_recovers_from_failure_before_commit(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    job_cls = STREAM_JOBS[name]
    sources = [tmp_path / table for table in job_cls.inputs]

    def write_parts(*parts):
        for source in sources:
            source.mkdir(exist_ok=True)
            for part in parts:
                pq.write_table(
                    shuffled_parts(awkward_dir, source.name)[part],
                    source / f"{part}.parquet",
                )

    def run_job():
        return run_stream(
            spark,
            name,
            str(tmp_path / "job"),
            [str(source) for source in sources],
            files_per_batch=1,
        )

    def process_batch_then_fail(self, batch, batch_id, original=job_cls.absorb):
        original(self, batch, batch_id)
        if batch_id == 1:
            raise InterruptedError("stopped on purpose")

    write_parts(0, 1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(job_cls, "absorb", process_batch_then_fail)
        run_job()
    write_parts(2)
    assert_matches_sql(
        with_long_counts(run_job()),
        getattr(streams_sql, f"STREAM_{name.upper()}"),
        awkward_dir,
    )


def test_failure_between_ledger_and_report_writes_loses_no_data(
    spark, awkward_dir, tmp_path
):
    job = STREAM_JOBS["low_battery_gaps"](spark, str(tmp_path))
    parts = shuffled_parts(awkward_dir, "sensor_readings")
    for batch_id, part in enumerate([*parts, parts[0][:0]]):
        pq.write_table(part, tmp_path / f"{batch_id}.parquet")
        batch_df = job.prepare(
            spark.read.parquet(str(tmp_path / f"{batch_id}.parquet"))
        )
        job.ledger.admit(batch_df, batch_id)
        job.absorb(batch_df, batch_id)
    assert_matches_sql(job.result(), streams_sql.STREAM_LOW_BATTERY_GAPS, awkward_dir)


def test_ledger_deduplicates_after_compaction(spark, awkward_dir, tmp_path):
    job = STREAM_JOBS["sensor_ingest"](spark, str(tmp_path))
    job.ledger.table.max_folders = 2
    readings_df = job.prepare(load_table(spark, awkward_dir, "sensor_readings"))
    with settings(spark, {PARTITION_BYTES: 6000}):
        for batch_id in range(4):
            job.absorb(
                readings_df.filter(f"pmod(hash(eventid), 4) <= {batch_id}"), batch_id
            )
    assert (
        len(
            {
                path.split("/versions-")[1].split("/")[0]
                for path in job.result().inputFiles()
            }
        )
        <= 2
    )
    assert_matches_sql(job.result(), streams_sql.STREAM_SENSOR_INGEST, awkward_dir)


def test_large_batch_is_shuffled_and_written_once(spark, tmp_path):
    make_readings_with_duplicates(spark).write.parquet(str(tmp_path / "arrived"))
    job = STREAM_JOBS["sensor_ingest"](spark, str(tmp_path))
    readings_df = spark.read.parquet(str(tmp_path / "arrived"))
    with settings(
        spark, {PARTITION_BYTES: 100_000, TASK_ROWS: 2000}
    ), capture_shuffled_rows(spark) as counts:
        job.absorb(readings_df, 0)
    (folder,) = (tmp_path / "readings").glob("versions-*")
    assert (
        sum(counts) < 1.1 * readings_df.count()
        and len(list(folder.rglob("part-*"))) >= 10
    )
    assert_same_rows(job.result(), readings_df.distinct())


def test_last_known_location_scans_batch_and_latest_versions_twice_each(
    spark, tmp_path
):
    readings_df = saved(make_readings_with_duplicates(spark), tmp_path / "arrived")
    job = STREAM_JOBS["last_known_location"](spark, str(tmp_path))
    with capture_scanned_rows(spark) as counts:
        job.absorb(
            job.prepare(
                readings_df, readings_df.selectExpr("*", "1L AS revision_id").limit(0)
            ),
            0,
        )
    assert sum(counts) <= 4 * readings_df.count()
    assert_same_rows(
        job.result().select("uuid", "located_eventid"),
        readings_df.groupBy("uuid").max("eventid"),
    )


def test_last_known_location_handles_revision_edge_cases_across_retries_and_compaction(
    spark, tmp_path, monkeypatch
):
    # Synthetic rows: (subject, eventid, upload day, revision ID, value used for both coordinates).
    batches = [
        [
            *(
                (uuid, eventid, 2, None, float(eventid))
                for uuid in ("withdrawn", "moved", "stale", "late")
                for eventid in (1, 3, 5)
            ),
            *[("never", 1, 2, None, NAN)] * 2,
            ("never", None, 2, None, 1.0),
            (None, 1, 2, None, 1.0),
            (None, 2, 2, None, None),
        ],
        [
            ("withdrawn", 5, 3, 1, None),
            ("withdrawn", 2, 3, 2, 2.0),
            ("moved", 5, 2, 3, 9.0),
            ("stale", 5, 1, 4, None),
        ],
        [
            ("late", 4, 3, None, 4.0),
            ("late", 7, 3, None, 7.0),
            ("late", 7, 3, 5, NAN),
            ("never", 1, 1, 6, 1.0),
        ],
        [],
    ]
    job = STREAM_JOBS["last_known_location"](spark, str(tmp_path))
    job.winners.max_folders = 2
    for batch_id, rows in enumerate(batches):
        records = [
            (uuid, eventid, datetime(2024, 3, day), revision, x, x)
            for uuid, eventid, day, revision, x in rows
        ]
        versions_df = saved(
            spark.createDataFrame(records, job.winners.schema),
            tmp_path / f"arrived-{batch_id}",
        )
        batch_df = job.prepare(
            versions_df.filter("revision_id IS NULL"),
            versions_df.filter("revision_id IS NOT NULL"),
        )
        with monkeypatch.context() as skip_location_upsert:
            skip_location_upsert.setattr(
                job.table, "upsert", lambda rows, version: None
            )
            job.absorb(batch_df, batch_id)
        job.absorb(batch_df, batch_id)
    expected = [
        ("withdrawn", 5, 3, 3.0, 3.0, 1),
        ("moved", 5, 5, 9.0, 9.0, 0),
        ("stale", 5, 5, 5.0, 5.0, 0),
        ("late", 7, 5, 5.0, 5.0, 1),
        ("never", 1, None, None, None, 1),
        (None, 2, 1, 1.0, 1.0, 1),
    ]
    assert_same_rows(job.result(), expected)


def test_fill_forward_bounds_rows_per_task(spark):
    df = spark.range(400_000).selectExpr(
        "id DIV 100 AS uuid", "id AS eventid", "if(id % 2 = 0, 1D, NULL) AS x"
    )
    with settings(spark, {TASK_ROWS: 10_000}):
        filled_df = fill_forward(df, "x", "uuid", "eventid").selectExpr(
            "spark_partition_id() AS task", "x"
        )
        rows_per_task = [
            n_rows for _, n_rows in filled_df.groupBy("task").sum("x").collect()
        ]
    assert sum(rows_per_task) == 400_000 and max(rows_per_task) < 20_000
