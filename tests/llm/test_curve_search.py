"""Tests for Hilbert curves and curve-based nearest-neighbor search, using brute force as the baseline."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from stratafill.llm import queries
from stratafill.llm.curve_search import CurveIndex
from stratafill.llm.hilbert import hilbert_keys
from stratafill.session import settings
from tests.support import NAN, assert_same_rows, collect_rows


def embeddings(spark, rows):
    columns = {
        "vec_id": pa.array([vec_id for vec_id, _ in rows], pa.int64()),
        "embedding": pa.array([vector for _, vector in rows], pa.list_(pa.float64())),
    }
    df = spark.createDataFrame(pa.table(columns)).coalesce(3)
    return df.selectExpr("*", "0 AS vector", "0 AS tile", "0 AS score")


def brute_force_knn(rows, k):
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows])
    norms = np.linalg.norm(vectors, axis=1)
    results = []
    for query_idx in np.flatnonzero(ids % 50 == 0):
        scores = (vectors * vectors[query_idx]).sum(axis=1) / (norms * norms[query_idx])
        top_k = [idx for idx in np.lexsort((ids, -scores)) if idx != query_idx][:k]
        results += [
            (int(ids[query_idx]), rank, int(ids[idx]), float(scores[idx]))
            for rank, idx in enumerate(top_k, 1)
        ]
    return results


def search(spark, rows, k=5):
    df = embeddings(spark, rows)
    return CurveIndex.fit(df).search(df.filter("vec_id % 50 = 0"), k)


def assert_recall(results, rows):
    exact_scores = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force_knn(rows, len(rows))
    }
    ground_truth = {
        (query_id, vec_id) for query_id, _, vec_id, _ in brute_force_knn(rows, 5)
    }
    assert len(results) == len(ground_truth)
    assert len(
        ground_truth & {(query_id, vec_id) for query_id, _, vec_id, _ in results}
    ) >= 0.9 * len(ground_truth)
    assert all(
        score == pytest.approx(exact_scores[query_id, vec_id], abs=1e-14)
        for query_id, _, vec_id, score in results
    )
    assert sorted(results) == sorted(results, key=lambda row: (row[0], -row[3], row[2]))


@pytest.mark.parametrize(("axes", "bits"), [(1, 3), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_nearby_tiles_meet_recall_on_clustered_vectors_including_non_probe_queries(
    spark,
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(150, 32))[
        rng.integers(150, size=4000)
    ] + 0.15 * rng.normal(size=(4000, 32))
    rows = list(enumerate(vectors.tolist()))
    df = embeddings(spark, rows)
    index = CurveIndex.fit(df, tile_rows=50)
    assert (
        index.tiling.n_tiles == 80
        and index.measure_reach(index.vectors.limit(30).toArrow(), 5, 0.97) <= 2
    )
    assert_recall(
        collect_rows(index.search(df.filter("vec_id % 50 = 0"), 5, n_probes=10)), rows
    )


@pytest.mark.parametrize("band_rows", [12, 60], ids=["half a tile", "three tiles"])
def test_results_are_independent_of_band_and_batch_size(spark, band_rows):
    df = embeddings(
        spark, list(enumerate(np.random.default_rng(2).normal(size=(640, 12)).tolist()))
    )
    index = CurveIndex.fit(df, n_curves=2)
    query_df = df.filter("vec_id % 10 = 0")
    expected = collect_rows(index.search(query_df, 5, recall=0.6))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert_same_rows(
            index.search(query_df, 5, recall=0.6, band_rows=band_rows),
            expected,
            tolerance=0,
        )


def test_duplicate_vectors_spread_across_tiles_and_ties_break_by_id(spark):
    vectors = np.random.default_rng(1).normal(size=(900, 8))
    vectors[::2] = vectors[0]
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    index = CurveIndex.fit(df)
    assert np.bincount(index.tiling.homes(vectors, np.arange(900))[0]).max() < 100
    assert_same_rows(
        index.search(df.filter("vec_id % 50 = 0"), 5),
        brute_force_knn(list(enumerate(vectors)), 5),
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [3.0, 4.0]), (50, [0.0, -1.0])]
    invalid_rows = [
        (100, None),
        (150, [0.0, -0.0]),
        (3, [NAN, 1.0]),
        (4, [None, 1.0]),
        (5, [1.0, -np.inf]),
        (6, []),
        (7, [1.0]),
    ]
    rows = [
        *valid_rows[:3],
        valid_rows[0],
        valid_rows[2],
        (50, [0.0, -1e300]),
        (None, [1.0, 0.0]),
        *invalid_rows,
    ]
    assert_same_rows(search(spark, rows), brute_force_knn(valid_rows, 5))


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_empty_result_without_candidates_or_queries(spark, rows):
    result = search(spark, rows)
    assert result.collect() == [] and [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]


def test_recall_on_sample_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = collect_rows(
        queries.read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    )
    assert_recall(collect_rows(queries.curve_neighbours(spark, data_dir)), rows)
