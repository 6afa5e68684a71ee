"""Approximate nearest-neighbour cosine search using shifted Hilbert curves (Liao, Lopez and Leutenegger, 2001).

Each curve projects the vectors onto a few random directions, shifts the grid, and orders them by Hilbert key. Sampled
key boundaries range-partition each curve into tiles, and Spark partitions the vectors by bands of consecutive tiles.
On every curve, a query searches a window of its own tile and the nearby tiles, and is replicated once to each band
that the window overlaps. The top candidates from all windows are merged and ranked by exact cosine similarity.

The required window size depends on the data, so it is calibrated against a brute-force search. Clustered embeddings
need few tiles. Unstructured vectors need about as many comparisons as a full scan, as they do with any index.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafill.functions.expressions import with_sql_columns, quote_identifier
from stratafill.llm.arrays import column_to_matrix, concat_ranges, matrix_to_column
from stratafill.llm.hilbert import hilbert_keys
from stratafill.llm.tasks import Batches, repartition_by_group_id, map_batches
from stratafill.operators.joins import lookup_join
from stratafill.session import materialize

_PROJECTION_DIMS = 20
_BITS_PER_AXIS = 3
_MAX_SHIFT = 0.1
_FIT_ROWS = 2048
_SAMPLES_PER_TILE = 32
_MAX_TILES = 1 << 15
_COSINE_BATCH_SIZE = 1 << 21
# Rounding error in a matrix product varies by position, so all near ties are rescored individually.
_ROUNDING_TOLERANCE = 1e-12
_NEIGHBOURS_SCHEMA = "query_key long, vec_id long, score double"


class CurveProjections(NamedTuple):
    """Per-curve projection directions, with the mean and standard deviation of the projected data."""

    directions: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_curves: int, seed: int) -> CurveProjections:
        """Generate random orthogonal projections and fit the grid scaling to the sample."""
        gaussian = np.random.default_rng(seed).normal(
            size=(n_curves, sample.shape[1], min(_PROJECTION_DIMS, sample.shape[1]))
        )
        directions = np.linalg.qr(gaussian).Q
        projected = _l2_normalize(sample) @ directions
        return cls(
            directions,
            projected.mean(axis=1, keepdims=True),
            projected.std(axis=1, keepdims=True) + 1e-6,
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert keys as an array of shape ``(n_curves, n_vectors)``."""
        standardized = (
            _l2_normalize(vectors) @ self.directions - self.centres
        ) / self.spreads
        # Approximate the normal CDF so that the cells along each axis are evenly populated.
        uniform = (1 + np.tanh(0.85 * standardized)) / 2
        shifts = np.linspace(0, _MAX_SHIFT, len(uniform))[:, None, None]
        cells = np.minimum(
            (uniform + shifts) / (1 + _MAX_SHIFT) * 2**_BITS_PER_AXIS,
            2**_BITS_PER_AXIS - 1,
        )
        return np.array([hilbert_keys(grid, _BITS_PER_AXIS) for grid in cells])


class Tiling(NamedTuple):
    """Curve projections and the sorted boundary keys that split each curve into tiles."""

    curves: CurveProjections
    bounds: np.ndarray

    @property
    def n_tiles(self) -> int:
        """The number of tiles on each curve."""
        return self.bounds.shape[1] + 1

    def spans(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last tile for each vector's key. They differ when a key spans multiple tiles."""
        pairs = list(zip(self.bounds, self.curves.keys(vectors), strict=True))
        first, last = (
            np.array([np.searchsorted(*pair, side=side) for pair in pairs])
            for side in ("left", "right")
        )
        return first, last

    def homes(self, vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Assign each vector to one tile per curve. Vectors sharing a key are spread over its tiles by id hash."""
        first, last = self.spans(vectors)
        return first + (ids * 0x2545F4914F6CDD1D >> 32) % (last - first + 1)


@dataclass(frozen=True)
class CurveIndex:
    """An approximate nearest-neighbour index consisting of vectors and their tiling.

    Vectors that are NULL, all zero, or contain a NULL or non-finite value are excluded from candidates and queries,
    as are those with a NULL id or a dimension other than the most common one. Other columns are ignored.
    """

    vectors: DataFrame
    n_vectors: int
    dimensions: int
    tiling: Tiling | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        n_curves: int = 5,
        tile_rows: int = 1024,
        seed: int = 0,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> CurveIndex:
        """Fit the projections on 2,048 sampled vectors and split each curve into tiles of about ``tile_rows`` rows.

        Boundaries use 32 sampled keys per tile. Each curve has 32 to 32,768 tiles; past that cap, tiles get larger.
        """
        valid_df = _filter_valid_vectors(df, id_col, vector_col)
        most_common_size = (
            valid_df.groupBy(F.size("vector").alias("size"))
            .count()
            .orderBy(F.desc("count"), "size")
            .first()
        )
        if most_common_size is None:
            return cls(valid_df, 0, 0, None)
        dimensions, n_vectors = most_common_size
        vectors = valid_df.filter(F.size("vector") == dimensions)
        sample = _sample_vectors(vectors, _FIT_ROWS).toArrow()
        curves = CurveProjections.fit(
            column_to_matrix(sample["vector"], dimensions), n_curves, seed
        )

        def compute_keys(batches: Batches) -> Batches:
            for batch in batches:
                keys_by_curve = curves.keys(
                    column_to_matrix(batch["vector"], dimensions)
                )
                yield pa.record_batch({"keys": matrix_to_column(keys_by_curve.T)})

        n_tiles = min(max(math.ceil(n_vectors / tile_rows), 32), _MAX_TILES)
        bounds_sample = vectors.sample(
            min(1.0, _SAMPLES_PER_TILE * n_tiles / n_vectors), seed
        )
        keys = np.sort(
            column_to_matrix(
                map_batches(bounds_sample, compute_keys, "keys array<long>").toArrow()[
                    "keys"
                ],
                n_curves,
            ).T
        )
        bounds = keys[:, np.arange(1, n_tiles) * keys.shape[1] // n_tiles]
        return cls(vectors, n_vectors, dimensions, Tiling(curves, bounds))

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.97,
        n_probes: int = 256,
        band_rows: int = 32_768,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query, excluding vectors with the query's id.

        The window size is calibrated to reach the target ``recall`` on ``n_probes`` sampled queries. Queries with
        too few candidates in their windows fall back to a full scan. Ties are broken by smallest id. Duplicate query
        or candidate ids are deduplicated, keeping the highest cosine similarity. If either input is empty, so is the
        result. Each task holds about ``band_rows`` vectors and one query batch in memory, regardless of how many
        queries it processes; ``band_rows`` never affects the result.

        Returns:
            ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, the double-precision cosine similarity.
        """
        valid_queries = _filter_valid_vectors(queries, id_col, vector_col).filter(
            F.size("vector") == self.dimensions
        )
        if self.tiling is None:
            return valid_queries.selectExpr(
                "vec_id AS query_id", "1 AS rank", "vec_id", "0D AS score"
            )
        # Search each distinct vector once. Fetch k + 1 neighbours, since one may be the query itself.
        distinct_queries = materialize(
            with_sql_columns(
                valid_queries.select("vector").distinct(),
                query_key="monotonically_increasing_id()",
            )
        )
        radius = self.measure_reach(
            _sample_vectors(valid_queries, n_probes).toArrow(), k, recall
        )
        neighbours = materialize(
            self._scan_windows(distinct_queries, k + 1, radius, band_rows)
        )
        incomplete_queries = distinct_queries.join(
            neighbours.filter(F.col("rank") > k), "query_key", "left_anti"
        )
        if not incomplete_queries.isEmpty():
            neighbours = neighbours.unionByName(
                self._scan_windows(
                    incomplete_queries, k + 1, self.tiling.n_tiles, band_rows
                )
            )
        query_ids = valid_queries.join(distinct_queries, "vector").selectExpr(
            "vec_id AS query_id", "query_key"
        )
        matches = lookup_join(
            query_ids, neighbours.drop("rank"), "query_key", "inner"
        ).filter("vec_id <> query_id")
        return _deduplicate_and_rank(matches, "query_id", k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def measure_reach(self, probes: pa.Table, k: int, recall: float) -> int:
        """Return the smallest window radius, in tiles, that achieves the target ``recall`` on the probe queries."""
        dimensions, tiling = self.dimensions, self.tiling
        probe_ids = probes["vec_id"].to_numpy()
        probe_vectors = column_to_matrix(probes["vector"], dimensions)
        first, last = tiling.spans(probe_vectors)

        def search_brute_force(batches: Batches) -> Batches:
            for batch in batches:
                ids = batch["vec_id"].to_numpy()
                vectors = column_to_matrix(batch["vector"], dimensions)
                for probe, row, score in _exact_knn(probe_vectors, vectors, ids, k + 1):
                    tiles = tiling.homes(vectors[row], ids[row])
                    gap = np.maximum(
                        np.maximum(first[:, probe] - tiles, tiles - last[:, probe]), 0
                    ).min(axis=0)
                    pairs = pa.record_batch(
                        {
                            "query_key": probe,
                            "vec_id": ids[row],
                            "score": score,
                            "gap": gap,
                        }
                    )
                    yield pairs.filter(ids[row] != probe_ids[probe])

        ground_truth = _top_k_per_query(
            map_batches(
                self.vectors, search_brute_force, f"{_NEIGHBOURS_SCHEMA}, gap long"
            ),
            "query_key",
            k,
        )
        gaps = [row.gap for row in ground_truth.collect()]
        return max(1, int(np.quantile(gaps or [0], recall, method="higher")))

    def _scan_windows(
        self, queries: DataFrame, k: int, radius: int, band_rows: int
    ) -> DataFrame:
        dimensions, tiling = self.dimensions, self.tiling

        def assign_tiles(batches: Batches) -> Batches:
            for batch in batches:
                tiles_by_curve = tiling.homes(
                    column_to_matrix(batch["vector"], dimensions),
                    batch["vec_id"].to_numpy(),
                )
                for curve, tiles in enumerate(tiles_by_curve):
                    yield batch.append_column(
                        "tile", pa.array(curve * tiling.n_tiles + tiles)
                    )

        def assign_windows(batches: Batches) -> Batches:
            for batch in batches:
                spans = zip(
                    *tiling.spans(column_to_matrix(batch["vector"], dimensions)),
                    strict=True,
                )
                for curve, (first, last) in enumerate(spans):
                    window = curve * tiling.n_tiles + np.clip(
                        (first - radius, last + radius), 0, tiling.n_tiles - 1
                    )
                    yield batch.append_column(
                        "tile", pa.array(window[0])
                    ).append_column("last_tile", pa.array(window[1]))

        def search_bands(batches: Batches) -> Batches:
            for candidate_batch, query_batch in _iter_band_batches(batches):
                yield _search_band(candidate_batch, query_batch, dimensions, k)

        candidates = map_batches(
            self.vectors, assign_tiles, f"{self.vectors.schema.toDDL()}, tile long"
        )
        windows = map_batches(
            queries,
            assign_windows,
            f"{queries.schema.toDDL()}, tile long, last_tile long",
        )
        neighbours = map_batches(
            self._deal_bands(candidates, windows, band_rows),
            search_bands,
            _NEIGHBOURS_SCHEMA,
        )
        # A vector matches at most once per curve, so tasks can prune to the top candidates before the shuffle.
        return _deduplicate_and_rank(
            _top_k_per_query(neighbours, "query_key", k, "dense_rank"), "query_key", k
        )

    def _deal_bands(
        self, candidates: DataFrame, windows: DataFrame, band_rows: int
    ) -> DataFrame:
        """Partition by bands of consecutive tiles, sorting each band's vectors before the queries that overlap it.

        Tiles larger than ``band_rows`` are salted across multiple bands by id hash.
        """
        total_tiles = self.tiling.n_tiles * len(self.tiling.bounds)
        tile_rows = math.ceil(self.n_vectors / self.tiling.n_tiles)
        n_cores = candidates.sparkSession.sparkContext.defaultParallelism
        tiles_per_band = max(1, min(band_rows // tile_rows, total_tiles // n_cores))
        n_salts = math.ceil(tile_rows / band_rows)
        first_band = f"(tile DIV {tiles_per_band}) * {n_salts}"
        last_band = f"(last_tile DIV {tiles_per_band} + 1) * {n_salts} - 1"
        banded_candidates = with_sql_columns(
            candidates,
            band=f"int({first_band} + pmod(xxhash64(vec_id), {n_salts}))",
            is_query="false",
        )
        banded_queries = with_sql_columns(
            windows,
            band=f"explode(sequence(int({first_band}), int({last_band})))",
            is_query="true",
        )
        combined = banded_candidates.unionByName(
            banded_queries, allowMissingColumns=True
        )
        n_bands = math.ceil(total_tiles / tiles_per_band) * n_salts
        return repartition_by_group_id(combined, "band", n_bands).sortWithinPartitions(
            "band", "is_query", "tile"
        )


def _equal_key_slices(keys: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal keys."""
    boundaries = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
    return [slice(start, end) for start, end in pairwise(boundaries) if start < end]


def _iter_band_batches(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield each band's candidate vectors paired with each of its query batches. Queries are streamed, not buffered."""
    current_band, candidate_batches = None, []
    for batch in batches:
        bands = batch["band"].to_numpy()
        is_query = batch["is_query"].to_numpy(zero_copy_only=False)
        for rows in _equal_key_slices(2 * bands + is_query):
            if bands[rows.start] != current_band:
                current_band = bands[rows.start]
                candidate_batches = []
            if not is_query[rows.start]:
                candidate_batches.append(batch[rows])
            elif candidate_batches:
                yield pa.concat_batches(candidate_batches), batch[rows]


def _search_band(
    candidates: pa.RecordBatch, queries: pa.RecordBatch, dimensions: int, k: int
) -> pa.RecordBatch:
    """Return each query's ``k`` nearest distinct ids from the band's tiles that fall within its window."""
    ids = candidates["vec_id"].to_numpy()
    tiles = candidates["tile"].to_numpy()
    keys, first, last = (
        queries[name].to_numpy() for name in ("query_key", "tile", "last_tile")
    )
    vectors, query_vectors = (
        column_to_matrix(batch["vector"], dimensions) for batch in (candidates, queries)
    )
    matches = [(keys[:0], ids[:0], np.empty(0))]
    for rows in _equal_key_slices(tiles):
        tile_queries = np.flatnonzero(
            (first <= tiles[rows.start]) & (tiles[rows.start] <= last)
        )
        nearest = _exact_knn(query_vectors[tile_queries], vectors[rows], ids[rows], k)
        matches += [
            (tile_queries[query], ids[rows][row], score)
            for query, row, score in nearest
        ]
    query, vec_id, score = map(np.concatenate, zip(*matches, strict=True))
    top_k = _top_k_indices(query, vec_id, score, k)
    return pa.record_batch(
        {
            "query_key": keys[query[top_k]],
            "vec_id": vec_id[top_k],
            "score": score[top_k],
        }
    )


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    is_float32 = df.schema[vector_col].dataType.elementType.typeName() == "float"
    vector = F.col(quote_identifier(vector_col)).cast(
        "array<float>" if is_float32 else "array<double>"
    )
    rows = df.select(
        F.col(quote_identifier(id_col)).cast("long").alias("vec_id"),
        vector.alias("vector"),
    )
    # NaN sorts above infinity. With no match, array_contains returns NULL if and only if the array contains a NULL.
    max_abs = "greatest(array_max(vector), -array_min(vector))"
    no_nan_or_null = "NOT array_contains(vector, float('NaN'))"
    return rows.filter(
        f"vec_id IS NOT NULL AND {no_nan_or_null} AND {max_abs} > 0 AND {max_abs} < double('Infinity')"
    )


def _sample_vectors(vectors: DataFrame, n_rows: int) -> DataFrame:
    return vectors.orderBy(F.xxhash64("vec_id"), F.xxhash64("vector")).limit(n_rows)


def _top_k_per_query(
    pairs: DataFrame, query_col: str, k: int, rank_function: str = "row_number"
) -> DataFrame:
    ranked = with_sql_columns(
        pairs,
        rank=f"{rank_function}() OVER (PARTITION BY {query_col} ORDER BY score DESC, vec_id)",
    )
    return ranked.filter(f"rank <= {k}")


def _deduplicate_and_rank(pairs: DataFrame, query_col: str, k: int) -> DataFrame:
    return _top_k_per_query(
        pairs.groupBy(query_col, "vec_id").agg(F.max("score").alias("score")),
        query_col,
        k,
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, keeping squares in range without changing cosine similarity."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _exact_knn(
    queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (query indices, row indices, exact cosines) for each query's ``k`` nearest distinct ids."""
    if not len(ids) or not len(queries):
        return
    id_order = np.argsort(ids, kind="stable")
    ids, queries, vectors = (
        ids[id_order],
        _rescale_vectors(queries),
        _rescale_vectors(vectors[id_order]),
    )
    id_starts = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1])))
    query_norms = np.linalg.norm(queries, axis=1)
    norms = np.linalg.norm(vectors, axis=1)
    n_neighbours = min(k, len(id_starts))
    batch_size = max(1, _COSINE_BATCH_SIZE // len(ids))
    for start in range(0, len(queries), batch_size):
        approx_scores = (
            queries[start : start + batch_size]
            @ vectors.T
            / norms
            / query_norms[start : start + batch_size, None]
        )
        scores_by_id = (
            approx_scores
            if len(id_starts) == len(ids)
            else np.maximum.reduceat(approx_scores, id_starts, axis=1)
        )
        cutoff = np.partition(scores_by_id, -n_neighbours, axis=1)[
            :, -n_neighbours, None
        ]
        query, row = np.nonzero(approx_scores >= cutoff - _ROUNDING_TOLERANCE)
        query += start
        chunks = np.array_split(
            np.arange(len(row)), 1 + len(row) * vectors.shape[1] // _COSINE_BATCH_SIZE
        )
        dot_products = np.concatenate(
            [
                (queries[query[chunk]] * vectors[row[chunk]]).sum(axis=1)
                for chunk in chunks
            ]
        )
        score = dot_products / (query_norms[query] * norms[row])
        top_k = _top_k_indices(query, ids[row], score, k)
        yield query[top_k], id_order[row[top_k]], score[top_k]


def _top_k_indices(
    query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top ``k`` scores, deduplicated by id. Ties are broken by smallest id."""
    order = np.lexsort((ids, -scores, query_indices))
    dense_ids = np.unique(ids[order], return_inverse=True)[1]
    order = order[
        np.sort(np.unique(query_indices[order] << 32 | dense_ids, return_index=True)[1])
    ]
    return order[concat_ranges(np.bincount(query_indices[order])) < k]
