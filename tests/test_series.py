"""Tests for window functions over series of any length and the gap-filling operators built on them."""

from datetime import datetime, timedelta

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from stratafill.jobs.revisions import InterpolatedLatitudes, RevisedReadings
from stratafill.operators import gaps, series
from stratafill.operators.joins import fits_broadcast, lookup_join
from stratafill.operators.skew import find_hot_group_boundaries
from stratafill.operators.timelines import merge_spans, resample_minutes
from stratafill.plans import sensor_gaps_sql
from stratafill.session import (
    BROADCAST_BYTES,
    HOT_GROUP_ROWS,
    PARTITION_BYTES,
    SAMPLE_ROWS,
    settings,
)
from stratafill.sources.catalog import load_table
from tests.support import (
    NAN,
    assert_matches_sql,
    assert_same_rows,
    make_readings_with_duplicates,
    saved,
    capture_scanned_rows,
)

COLUMN = "location:raw.latitude"


@pytest.mark.parametrize(
    ("fill", "expected"),
    [
        (gaps.fill_forward, [None, 10, 10, 10, 16, 16]),
        (gaps.fill_backward, [10, 10, 16, 16, 16, None]),
        (gaps.fill_forward_backward, [10, 10, 10, 10, 16, 16]),
        (gaps.interpolate_linear, [None, 10, 12, 14, 16, 16]),
    ],
)
def test_fills_return_expected_values_and_are_idempotent(spark, fill, expected):
    rows = [
        (None, i * i, value)
        for i, value in enumerate([None, 10.0, -1.0, NAN, 16.0, None])
    ]
    filled_df = fill(
        spark.createDataFrame(rows, f"key string, at int, `{COLUMN}` double"),
        COLUMN,
        "key",
        "at",
        [-1.0],
    )
    for result_df in (filled_df, fill(filled_df, COLUMN, "key", "at")):
        assert [row[COLUMN] for row in result_df.orderBy("at").collect()] == expected


@hypothesis_settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(1, 40), st.none() | st.floats(-90, 90)),
        min_size=4,
        max_size=12,
    )
)
def test_fills_on_split_series_match_pandas(spark, runs):
    values = [
        value
        for length, value in runs
        for _ in range(length if value is None else 1 + length % 3)
    ] * 3
    raw = pd.Series(values, dtype=float)
    expected = pd.DataFrame(
        {
            "raw": raw,
            "forward": raw.ffill(),
            "backward": raw.bfill(),
            "linear": raw.interpolate(),
        }
    )
    df = spark.createDataFrame(list(enumerate(values)), "at int, x double")
    with settings(spark, {HOT_GROUP_ROWS: 64}):
        filled = (
            gaps.compare_gap_fills(df, "x", (), "at", compat=False)
            .orderBy("position")
            .toPandas()
        )
    pd.testing.assert_frame_equal(filled[expected.columns].astype(float), expected)


@pytest.mark.parametrize(
    "limits",
    [
        {HOT_GROUP_ROWS: 10**9},
        {HOT_GROUP_ROWS: 2_000},
        {HOT_GROUP_ROWS: 500, SAMPLE_ROWS: 100},
    ],
    ids=["whole", "sampled", "counted"],
)
def test_window_functions_match_pandas_when_window_buffer_spills(spark, limits):
    df = spark.range(30_000).selectExpr(
        "CASE WHEN id < 15000 THEN 'hot' WHEN id < 24000 THEN NULL ELSE string(id % 50) END AS key",
        "md5(string(id)) AS at",
        "if(md5(string(id)) LIKE '7%' OR hash(id) % 3 = 0, NULL, hash(id, 1) % 1000) AS x",
    )
    first_pass = {
        "before": series.previous_value("x"),
        "after": series.next_value("x"),
        "before_at": series.previous_position("x IS NOT NULL"),
        "after_at": series.next_position("x IS NOT NULL"),
        "total": series.sum_before("x"),
    }
    second_pass = {
        "peak": series.max_before("total"),
        "trough": series.min_before("total - row_position"),
    }
    with settings(spark, limits):
        scanned = series.scan_series(
            df.union(df), "key", "at", first_pass, second_pass, drop_copies=True
        ).toPandas()
    assert len(scanned) == 30_000
    for _, rows in scanned.groupby("key", dropna=False):
        rows = rows.sort_values("at", ignore_index=True)
        non_null_positions = rows.index.to_series().where(rows.x.notna())
        expected = {
            "row_position": rows.index.to_series(),
            "before": rows.x.ffill().shift(),
            "after": rows.x.bfill().shift(-1),
            "before_at": non_null_positions.ffill().shift(),
            "after_at": non_null_positions.bfill().shift(-1),
            "total": rows.x.fillna(0).cumsum().shift(fill_value=0),
            "peak": rows.total.cummax().shift(),
            "trough": (rows.total - rows.index).cummin().shift(),
        }
        pd.testing.assert_frame_equal(
            rows[list(expected)], pd.DataFrame(expected), check_dtype=False
        )


def test_skewed_series_is_split_across_partitions(spark):
    df = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "id * id AS at"
    )
    assert (
        find_hot_group_boundaries(df, ["key"], ["at"])
        .selectExpr("cut.group_hash")
        .distinct()
        .count()
        == 1
    )
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        numbered_df = series.row_position(df, "key", "at").selectExpr(
            "spark_partition_id() AS task", "row_position"
        )
        partition_stats = (
            numbered_df.groupBy("task")
            .agg({"row_position": "max", "*": "count"})
            .toPandas()
        )
    assert (
        partition_stats["max(row_position)"].max() == 199_999
        and partition_stats["count(1)"].max() < 600_000 / 8
    )


@pytest.mark.parametrize("n_rows", [10_000, 40_000])
def test_block_size_stays_bounded_when_table_exceeds_sample_size(
    spark, monkeypatch, n_rows
):
    sizes = []
    original_scan_blocks = series._scan_blocks

    def record_block_sizes(df, *args, **kwargs):
        sizes.extend(n for _, n in df.groupBy("_block").count().collect())
        return original_scan_blocks(df, *args, **kwargs)

    monkeypatch.setattr(series, "_scan_blocks", record_block_sizes)
    with settings(spark, {HOT_GROUP_ROWS: 128, SAMPLE_ROWS: 32}):
        numbered_df = series.row_position(
            spark.range(n_rows).selectExpr("id % 2 AS key", "id"), "key", "id"
        )
        assert (
            numbered_df.where("row_position = id DIV 2").count() == sum(sizes) == n_rows
            and max(sizes) < 3000
        )


@pytest.mark.usefixtures("either_plan")
def test_lookup_join_matches_null_keys_and_keeps_unmatched_rows(spark):
    df = spark.range(600).selectExpr(
        "id", "CASE WHEN id < 200 THEN NULL WHEN id < 500 THEN 1 ELSE id END AS key"
    )
    tags_df = spark.createDataFrame(
        [(None, "none"), (1, "one"), (599, "last"), (-5, "unused")],
        "key long, tag string",
    )
    counts_df = lookup_join(df, tags_df, "key").groupBy("tag").count()
    assert_same_rows(counts_df, [("none", 200), ("one", 300), ("last", 1), (None, 99)])


def test_broadcast_check_accounts_for_string_size(spark):
    with settings(spark, {BROADCAST_BYTES: 10_000}):
        assert fits_broadcast(spark.range(10).selectExpr("repeat('x', 10) AS text"))
        assert not fits_broadcast(
            spark.range(10).selectExpr("array(repeat('x', 2000)) AS texts")
        )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert not fits_broadcast(spark.range(1))


def test_minute_resampling_is_continuous_across_weekly_blocks(spark):
    thursday = datetime(2024, 3, 7)
    rows = [
        ("a", thursday + timedelta(minutes=offset), value)
        for offset, value in [(-20, 1.0), (10, None), (12, None)]
    ]
    grid_df = resample_minutes(
        spark.createDataFrame(rows, "key string, at timestamp_ntz, x double"),
        "x",
        "key",
        "at",
    )
    expected = [
        (thursday + timedelta(minutes=offset), 1.0 if offset <= 10 else None)
        for offset in range(-20, 13)
    ]
    assert_same_rows(grid_df.select("minute_start", "filled"), expected)


def test_spans_merge_at_exact_gap_threshold_and_when_nested(spark):
    def to_ts(seconds):
        return datetime(2024, 3, 10, 2) + timedelta(seconds=seconds)

    spans = [
        (to_ts(start), to_ts(end), 1)
        for start, end in [
            (0, 2000),
            (700, 700),
            (1500, 1500),
            (2300, 2300),
            (2600.000001, 2700),
        ]
    ]
    df = spark.createDataFrame(
        spans, "started_at timestamp_ntz, ended_at timestamp_ntz, n long"
    )
    assert_same_rows(
        merge_spans(df, (), 5, ["n"]),
        [(to_ts(0), to_ts(2300), 4), (to_ts(2600.000001), to_ts(2700), 1)],
    )


@pytest.mark.parametrize(
    ("kind", "update", "sql"),
    [
        (
            RevisedReadings,
            RevisedReadings.merge,
            sensor_gaps_sql.MERGE_SENSOR_REVISIONS,
        ),
        (
            InterpolatedLatitudes,
            InterpolatedLatitudes.refill,
            sensor_gaps_sql.REFILL_AFTER_REVISIONS,
        ),
    ],
    ids=["merge", "refill"],
)
@pytest.mark.usefixtures("either_layout")
def test_revision_upserts_are_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path, kind, update, sql
):
    revisions_df = load_table(spark, awkward_dir, "sensor_revisions")
    store = kind(spark, str(tmp_path))
    store.load(load_table(spark, awkward_dir, "sensor_readings"))
    for batch in (1, 0):
        update(store, revisions_df.where(f"pmod(hash(revision_id), 2) = {batch}"))
    update(store, revisions_df)
    assert spark.read.parquet(str(max(tmp_path.iterdir()))).isEmpty()
    internal_columns = (
        ["uploaded_at", "revision_id", "raw_latitude"]
        if kind is InterpolatedLatitudes
        else []
    )
    assert_matches_sql(store.table.read().drop(*internal_columns), sql, awkward_dir)


def test_loading_latitudes_scans_long_series_once(spark, tmp_path):
    readings_df = saved(make_readings_with_duplicates(spark), tmp_path / "readings")
    store = InterpolatedLatitudes(spark, str(tmp_path / "latitudes"))
    with settings(spark, {HOT_GROUP_ROWS: 2000}), capture_scanned_rows(
        spark
    ) as scanned_row_counts:
        store.load(readings_df)
    # Four scans: two of the keys (block boundaries and table size) and two of the rows (short and long series).
    assert sum(scanned_row_counts) <= 4 * readings_df.count()
    expected_df = readings_df.select("uuid", "eventid", "raw_latitude").distinct()
    assert_same_rows(
        store.table.read().select("uuid", "eventid", "fill_after"), expected_df
    )


def test_large_revision_batch_skips_hot_key_detection(spark, tmp_path):
    df = make_readings_with_duplicates(spark)
    store = InterpolatedLatitudes(spark, str(tmp_path / "latitudes"))
    revisions_df = saved(
        df.where("eventid % 25 = 0").selectExpr("*", "1L AS revision_id"),
        tmp_path / "revisions",
    )
    with settings(spark, {PARTITION_BYTES: 800_000, BROADCAST_BYTES: 9000}):
        store.load(df)
        with capture_scanned_rows(spark) as scanned_row_counts:
            store.refill(revisions_df)
            assert store.table.read().selectExpr(
                "count(*)", "count(revision_id)"
            ).first() == (20_000, 800)
    # One scan finds the replaced rows, one finds the interpolation anchors, and each of the two anti joins takes two.
    assert sum(scanned_row_counts) < 7 * 20_000


@pytest.mark.parametrize("n_rows", [0, 900])
@pytest.mark.usefixtures("as_if_huge")
def test_materializing_blocks_preserves_fills_with_null_keys_and_duplicates(
    spark, n_rows
):
    df = spark.range(n_rows).selectExpr(
        "CASE WHEN id < 400 THEN NULL WHEN id < 890 THEN 'long' ELSE '' END AS key",
        "nullif(id, 400) AS at",
        "CASE id % 7 WHEN 3 THEN double(id * id) WHEN 4 THEN double('NaN') END AS x",
        "string(id) AS note",
    )
    filled_df = gaps.interpolate_linear(
        df.union(df), "x", "key", "at", drop_copies=True, store_blocks=True
    )
    assert_same_rows(
        filled_df, gaps.interpolate_linear(df, "x", "key", "at"), tolerance=0
    )
