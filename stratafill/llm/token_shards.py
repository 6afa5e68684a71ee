"""Store a tokenized corpus as wavelet matrix shards that support reads, counts and search without a separate index.

A store is a directory with two tables. ``shards`` has one zstd-compressed Parquet file per shard, whose single row
holds the bit planes, document IDs and document end offsets. ``ranges`` records the token offsets of each document ID
range; it is written last and so acts as the completion marker. Spark writes both tables, so a store can use any file
system that Spark supports, and task retries leave no partial output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratafill.functions.expressions import literal
from stratafill.llm.arrays import to_binary_column, lengths_to_offsets
from stratafill.llm.tasks import MAX_TASKS, Batches, map_batches
from stratafill.llm.texts import (
    SLICE_BYTES,
    estimate_group_count,
    split_batches,
    text_hash,
    select_text_rows,
)
from stratafill.llm.tokenizing import (
    ID_TYPE,
    ChunkEncoder,
    SharedEncoder,
    library_encoder,
)
from stratafill.llm.wavelet import WaveletMatrix
from stratafill.operators.joins import lookup_join

_SHARDS_SCHEMA = "id_range int, start_in_range long, n_tokens long, doc_ids array<long>, doc_ends array<long>, planes binary"
_RANGES_SCHEMA = "id_range int, range_start long, range_end long"


class _EncodedDocuments(NamedTuple):
    doc_ids: pa.Array
    doc_tokens: np.ndarray
    ids: np.ndarray


class _Shard(NamedTuple):
    start: int
    doc_ids: pa.Array
    doc_offsets: np.ndarray
    matrix: WaveletMatrix

    def describe(self, positions: np.ndarray) -> dict[str, object]:
        """Map shard-local positions to corpus positions, document IDs and offsets within each document."""
        doc_indices = np.searchsorted(self.doc_offsets, positions, side="right") - 1
        return {
            "position": self.start + positions,
            "doc_id": self.doc_ids.take(doc_indices),
            "offset": positions - self.doc_offsets[doc_indices],
        }


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 4 << 20,
    range_bytes: int = 32 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> TokenStore:
    """Tokenize documents and write their token IDs to a new store at ``path``, in ascending document ID order.

    Documents are range-partitioned by ID, with about ``range_bytes`` of text per task. A task starts a new shard at a
    document boundary shortly after reaching ``shard_tokens`` tokens, so a long document produces a larger shard.

    ``end_id`` is appended to every document, and is the only token for NULL or empty text. Every row is written: NULL
    IDs sort first, and rows with duplicate IDs are ordered by text hash. Other columns are ignored, and empty input
    produces an empty store. An existing store is never overwritten.
    """
    spark = docs.sparkSession
    tokenizer = SharedEncoder.of(spark, tokenizer_path, library_encoder)

    def build_shards(batches: Batches) -> Batches:
        start = 0
        for parts in _encode_into_shards(
            batches, tokenizer.load(), end_id, shard_tokens
        ):
            matrix = WaveletMatrix.of(np.concatenate([part.ids for part in parts]))
            doc_ids = pa.concat_arrays([part.doc_ids for part in parts])
            yield pa.record_batch(
                {
                    "id_range": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "start_in_range": [start],
                    "n_tokens": [matrix.length],
                    "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                    "doc_ends": [
                        lengths_to_offsets(
                            np.concatenate([part.doc_tokens for part in parts])
                        )[1:]
                    ],
                    "planes": [matrix.data],
                }
            )
            start += matrix.length

    text_df = select_text_rows(docs, id_col, text_col, tie=text_hash(text_col))
    partitioned_df = text_df.repartitionByRange(
        min(estimate_group_count(text_df, range_bytes), MAX_TASKS), "doc_id", "tie"
    )
    shards_df = map_batches(
        partitioned_df.sortWithinPartitions("doc_id", "tie"),
        build_shards,
        _SHARDS_SCHEMA,
    )
    options = {
        "maxRecordsPerFile": 1,
        "compression": "zstd",
        "parquet.enable.dictionary": False,
    }
    shards_df.write.options(**options).parquet(f"{path}/shards")

    written_df = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")
    # The unpartitioned window runs in a single task, but it only processes one row per write task.
    totals_df = written_df.groupBy("id_range").agg(F.sum("n_tokens").alias("n_tokens"))
    cumulative_df = totals_df.withColumn(
        "range_end", F.sum("n_tokens").over(Window.orderBy("id_range"))
    )
    cumulative_df.selectExpr(
        "id_range", "range_end - n_tokens AS range_start", "range_end"
    ).write.parquet(f"{path}/ranges")
    return TokenStore(spark, path)


def _encode_into_shards(
    batches: Batches, encoder: ChunkEncoder, end_id: int, shard_tokens: int
) -> Iterator[list[_EncodedDocuments]]:
    parts, n_tokens = [], 0
    for batch in split_batches(batches, min(SLICE_BYTES, shard_tokens)):
        token_ids, offsets = encoder.encode(batch["text"], end_id)
        parts.append(_EncodedDocuments(batch["doc_id"], np.diff(offsets), token_ids))
        n_tokens += len(token_ids)
        if n_tokens >= shard_tokens:
            yield parts
            parts, n_tokens = [], 0
    if parts:
        yield parts


class TokenStore:
    """Query interface for an existing token store. Each query runs one Spark job over the shard files."""

    def __init__(self, spark: SparkSession, path: str):
        self._ranges = spark.read.schema(_RANGES_SCHEMA).parquet(f"{path}/ranges")
        shards_df = lookup_join(
            spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards"),
            self._ranges,
            "id_range",
        )
        self._shards = shards_df.withColumn(
            "start", F.col("range_start") + F.col("start_in_range")
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (corpus token offset), ``n_tokens`` and ``ids`` as little-endian uint32."""

        def decode_documents(shard: _Shard) -> dict[str, object]:
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.doc_offsets[:-1],
                "n_tokens": np.diff(shard.doc_offsets),
                "ids": to_binary_column(
                    shard.matrix.decode().astype(ID_TYPE), shard.doc_offsets
                ),
            }

        return _query_shards(
            self._shards,
            decode_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def count(self, token_ids: Sequence[int]) -> DataFrame:
        """Return each ``token_id`` and its count ``n``, using two rank queries per bit plane in each shard."""
        unique_ids = sorted(set(token_ids))

        def count_tokens(shard: _Shard) -> dict[str, object]:
            counts = [shard.matrix.count(token_id) for token_id in unique_ids]
            return {
                "token_id": np.array(unique_ids, np.int64),
                "n": np.array(counts, np.int64),
            }

        return (
            _query_shards(self._shards, count_tokens, "token_id long, n long")
            .groupBy("token_id")
            .agg(F.sum("n").alias("n"))
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return the corpus ``position``, ``doc_id`` and in-document ``offset`` of every occurrence of a token."""
        schema = "position long, doc_id long, offset long"
        return _query_shards(
            self._shards,
            lambda shard: shard.describe(shard.matrix.locate(token_id)),
            schema,
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return ``position``, ``doc_id``, ``offset`` and ``token_id`` for each requested position that is in bounds.

        Only shards in ranges that contain a requested position are read.
        """
        unique_positions = np.unique(np.array(positions, np.int64))
        matching_ranges_df = self._ranges.filter(
            f"exists({literal(unique_positions)}, at -> at >= range_start AND at < range_end)"
        )
        shards_df = self._shards.filter(
            F.col("id_range").isin(
                [row.id_range for row in matching_ranges_df.collect()]
            )
        )

        def read_tokens(shard: _Shard) -> dict[str, object]:
            start, end = np.searchsorted(
                unique_positions, [shard.start, shard.start + shard.matrix.length]
            )
            local_positions = unique_positions[start:end] - shard.start
            return {
                **shard.describe(local_positions),
                "token_id": shard.matrix.access(local_positions),
            }

        return _query_shards(
            shards_df,
            read_tokens,
            "position long, doc_id long, offset long, token_id long",
        )


def _query_shards(
    shards_df: DataFrame, query_fn: Callable[[_Shard], dict[str, object]], schema: str
) -> DataFrame:
    def query_partition(batches: Batches) -> Batches:
        for batch in batches:
            for start, n_tokens, doc_ids, doc_ends, planes in zip(
                *batch.columns, strict=True
            ):
                offsets = np.concatenate(([0], doc_ends.values.to_numpy()))
                matrix = WaveletMatrix(planes.as_py(), n_tokens.as_py())
                yield pa.record_batch(
                    query_fn(_Shard(start.as_py(), doc_ids.values, offsets, matrix))
                )

    return map_batches(
        shards_df.select("start", "n_tokens", "doc_ids", "doc_ends", "planes"),
        query_partition,
        schema,
    )
