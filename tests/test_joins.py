"""Tests that lookup joins return the same rows whether the lookup table is broadcast or hot keys are salted."""

import pytest

from stratafill.operators.joins import lookup_join, sparse_lookup_join
from stratafill.session import BROADCAST_BYTES, settings
from tests.support import assert_same_rows

NO_COALESCING = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    ("left", "right"),
    [
        ("1D", "1"),
        ("1", "1D"),
        ("1", "1L"),
        ("1.0BD", "1S"),
        ("-0.0D", "0"),
        ("double(NULL)", "int(NULL)"),
    ],
)
def test_salting_preserves_rows_when_join_key_types_differ(spark, left, right):
    df = spark.range(0, 4000, 1, 4).selectExpr(
        f"if(id >= 0, {left}, NULL) AS key", "map(1, id) AS _salt"
    )
    joined_df = lookup_join(
        df,
        spark.range(1).selectExpr(f"{right} AS key", "'found' AS tag"),
        "key",
        "inner",
    )
    assert joined_df.count() == 4000 and joined_df.dtypes[:2] == df.dtypes


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    ("partitions", "payload"),
    [(1, "id"), (16, "0")],
    ids=["one partition", "equal rows"],
)
def test_salting_spreads_hot_key_across_partitions(spark, partitions, payload):
    df = spark.range(0, 4000, 1, partitions).selectExpr(
        "id DIV 4000 AS key", f"{payload} AS payload"
    )
    with settings(spark, NO_COALESCING):
        joined_df = lookup_join(
            df, spark.range(1).selectExpr("id AS key"), "key", "inner"
        )
        partition_sizes = [
            n
            for _, n in joined_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 2000


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
@pytest.mark.parametrize(
    "broadcast_bytes", [1 << 20, 10_000, 0], ids=["table", "Bloom filter", "neither"]
)
def test_sparse_lookup_returns_same_rows_for_any_broadcast_threshold(
    spark, how, broadcast_bytes
):
    rows = [(float(n) if n % 3 else -0.0, n) for n in range(-600, 600)] + [
        (None, 1),
        (None, 1),
        (0.5, 2),
    ]
    lookup_rows = [(n, "first") for n in range(-10_500, 10_500, 7)] + [
        (7, "second"),
        (None, "null"),
    ]
    expected = []
    for row in rows:
        matches = [(*row, tag) for key, tag in lookup_rows if key == row[0]]
        expected += {
            "left": matches or [(*row, None)],
            "inner": matches,
            "left_semi": [row] * bool(matches),
        }[how]
    input_dfs = spark.createDataFrame(
        rows, "word double, _hash int"
    ), spark.createDataFrame(lookup_rows, "word int, bits string")
    with settings(spark, {BROADCAST_BYTES: broadcast_bytes}):
        assert_same_rows(sparse_lookup_join(*input_dfs, "word", how), expected)


def test_sparse_lookup_avoids_shuffling_unmatched_rows(spark):
    df = spark.range(0, 40_000, 1, 4)
    lookup_df = spark.range(0, 40_000, 20).selectExpr("id", "true AS found")
    with settings(spark, NO_COALESCING):
        partition_ids_df = sparse_lookup_join(df, lookup_df, "id").selectExpr(
            "id DIV 10000 AS origin", "spark_partition_id() AS task"
        )
        task_stats = (
            partition_ids_df.toPandas().groupby("task").origin.agg(["size", "nunique"])
        )
    assert (
        task_stats["size"].sum() == 40_000
        and task_stats["size"][task_stats["nunique"] == 1].sum() > 0.98 * 38_000
    )


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
@pytest.mark.parametrize(
    "broadcast_bytes", [10_000, 0], ids=["Bloom filter", "neither"]
)
def test_sparse_lookup_matches_null_and_duplicate_keys_without_hot_key_detection(
    spark, how, broadcast_bytes
):
    df = spark.range(1200).selectExpr("nullif(id % 600, 7) AS key", "id")
    lookup_df = spark.range(0, 7000, 7).selectExpr("int(nullif(id, 7)) AS key")
    expected_df = df.where(f"(id % 600 % 7 = 0) = {how == 'left_semi'}")
    with settings(spark, {BROADCAST_BYTES: broadcast_bytes}):
        assert_same_rows(
            sparse_lookup_join(df, lookup_df, "key", how, hot_keys=False), expected_df
        )
