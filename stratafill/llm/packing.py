"""Pack tokenized documents into training sequences using first-fit decreasing bin packing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafill.llm.arrays import to_binary_column, concat_ranges, lengths_to_offsets
from stratafill.llm.tasks import repartition_by_group_id, map_groups
from stratafill.llm.texts import estimate_group_count, split_batches, select_text_rows
from stratafill.llm.tokenizing import SharedEncoder, library_encoder

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class CapacityTree:
    """Tournament tree over bins, where each node stores the maximum remaining capacity in its subtree."""

    def __init__(self, n_bins: int, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << max(n_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to the first bin it fits in O(log n) time, and return the bin index and offset within it."""
        remaining = self._room
        if size > remaining[1]:
            raise ValueError(f"No bin has room for {size}.")
        node = 1
        while node < self._leaves:
            node = 2 * node + (remaining[2 * node] < size)
        placement = node - self._leaves, self._capacity - remaining[node]
        remaining[node] -= size
        while node := node >> 1:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def first_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin index and offset of each item. Items of equal size are placed in input order."""
    tree = CapacityTree(len(sizes), capacity)
    placements = np.zeros((2, len(sizes)), np.int64)
    order = np.argsort(-sizes, kind="stable")
    for item_idx, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        placements[:, item_idx] = tree.place(size)
    return placements[0], placements[1]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 1024,
    group_bytes: int = 8 << 20,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Documents are partitioned by a seeded hash into groups of about ``group_bytes`` of text, which mixes sources and
    spreads duplicates. Each group is tokenized and packed independently, so text is shuffled once and token ids are
    never shuffled. Only documents longer than ``capacity`` are split, into full sequences plus a remainder.

    NULL or empty text is encoded as just ``end_id``. Every row is packed, including duplicates and rows with a NULL
    id. Pieces of equal length are ordered by id, then text, so the result does not depend on input partitioning.
    Other columns are ignored, and empty input produces empty output.

    Returns:
        One row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
        ``sequence_id`` (unique, not consecutive), ``offset`` in the sequence, and ``ids`` as little-endian uint32.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1.")
    tokenizer = SharedEncoder.of(docs.sparkSession, tokenizer_path, library_encoder)

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        encoded = [
            tokenizer.load().encode(batch["text"], end_id)
            for batch in split_batches(group.to_batches())
        ]
        doc_tokens = np.concatenate([np.diff(offsets) for _, offsets in encoded])
        n_pieces = -(-doc_tokens // capacity)
        doc_idx = np.repeat(np.arange(len(group)), n_pieces)
        start = concat_ranges(n_pieces) * capacity
        length = np.minimum(doc_tokens[doc_idx] - start, capacity)
        sequence_idx, offset = first_fit_decreasing(length, capacity)
        return pa.table(
            {
                "doc_id": group["doc_id"].take(doc_idx),
                "start": start,
                "length": length,
                "doc_tokens": doc_tokens[doc_idx],
                "sequence_id": (group["group"][0].as_py() << 32) + sequence_idx,
                "offset": offset,
                "ids": to_binary_column(
                    np.concatenate([ids for ids, _ in encoded]),
                    lengths_to_offsets(length),
                ),
            }
        )

    text_df = select_text_rows(docs, id_col, text_col)
    n_groups = estimate_group_count(text_df, group_bytes)
    grouped_df = text_df.withColumn(
        "group", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), n_groups).cast("int")
    )
    return map_groups(
        repartition_by_group_id(grouped_df, "group", n_groups),
        "group",
        pack_group,
        _PIECES_SCHEMA,
    )


def assemble_sequences(pieces_df: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Concatenate pieces into sequences with ``sequence_id``, ``n_tokens``, piece ``offsets`` and padded ``ids``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    padding = F.unhex(
        F.repeat(
            F.lit(pad_id.to_bytes(4, "little").hex()),
            (capacity - F.col("n_tokens")).cast("int"),
        )
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.concat(ids, padding).alias("ids"),
    )
