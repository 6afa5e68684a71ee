"""Near-duplicate detection using SimHash, with an inverted index on fingerprint bytes by position.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. The search counts the matching bytes
of each pair in a posting list, keeps the pairs that meet this threshold, and verifies their Hamming distance.

A posting list for a single byte would hold 1/256 of the corpus. The index therefore stores intersections of
several such lists, chosen so that every pair meeting the threshold appears together in at least one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stratafill.functions.expressions import aggregate, with_sql_columns
from stratafill.llm.components import connected_components, local_connected_components
from stratafill.llm.tasks import Batches, map_batches
from stratafill.llm.texts import split_batches, text_hash, select_text_rows
from stratafill.operators.joins import lookup_join
from stratafill.session import materialize

_FINGERPRINT_BYTES = 8
_HASH_BATCH_SIZE = 65_535
_MAX_BUFFERED_EDGES = 1 << 19


def fingerprint(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes, counting duplicates.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms
    a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(seed))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while (hash_batch := np.fromiter(islice(hashes, _HASH_BATCH_SIZE), "<u8")).size:
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hash_batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    seed: int = 42,
    tile_size: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    The search is exact. Fingerprints are deduplicated first, so duplicates add no index entries. A posting list
    longer than ``tile_size`` is split into chunks, and each pair of chunks (a tile) is compared independently. Tasks
    emit a spanning forest of the edges they find rather than all matching pairs.

    Each input row produces one output row. NULL, empty and blank texts have fingerprint 0 and are matched like any
    other text. Rows with the same id are grouped by text only, and NULL ids sort last. Other columns are
    ignored, and empty input produces empty output.

    Returns:
        ``doc_id``, ``text_hash``, ``fingerprint`` (a signed long), ``component_id`` (the group's smallest id) and
        ``is_first``, which is true for one document per group and for any rows with the same id and text.
    """
    if shingle_words < 1 or not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            "shingle_words must be positive, and max_distance from 0 to 7."
        )

    def compute_fingerprints(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            fingerprints = [
                fingerprint(text, shingle_words, seed)
                for text in batch["text"].to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    text_df = select_text_rows(docs, id_col, text_col, text_hash=text_hash(text_col))
    fingerprints_df = materialize(
        map_batches(
            text_df,
            compute_fingerprints,
            "doc_id long, text_hash long, fingerprint long",
        )
    )
    components_df = connected_components(
        find_near_duplicate_edges(
            fingerprints_df.select("fingerprint").distinct(), max_distance, tile_size
        )
    )
    with_root_df = lookup_join(
        fingerprints_df,
        components_df.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
    ).withColumns(
        {
            "root": F.coalesce("root", "fingerprint"),
            "place": F.expr("struct(doc_id IS NULL, doc_id, text_hash)"),
        }
    )
    canonical_df = aggregate(
        with_root_df, "root", first="min(place)", size="count(*)"
    ).filter("size > 1")
    return with_sql_columns(
        lookup_join(with_root_df, canonical_df, "root"), first="coalesce(first, place)"
    ).selectExpr(
        "doc_id",
        "text_hash",
        "fingerprint",
        "first.doc_id AS component_id",
        "place = first AS is_first",
    )


def index_masks(max_distance: int) -> list[int]:
    """Return bitmasks of the byte positions to index, such that any 8 - ``max_distance`` positions contain a full mask."""
    min_matches = _FINGERPRINT_BYTES - max_distance
    uncovered = [
        set(positions)
        for positions in combinations(range(_FINGERPRINT_BYTES), min_matches)
    ]
    candidates = [
        set(positions)
        for positions in combinations(
            range(_FINGERPRINT_BYTES), max(min(min_matches, 4), min_matches - 1)
        )
    ]
    masks = []
    while uncovered:
        best = max(
            candidates,
            key=lambda candidate: sum(
                candidate <= positions for positions in uncovered
            ),
        )
        uncovered = [positions for positions in uncovered if not best <= positions]
        masks.append(
            int.from_bytes(
                bytes(0xFF * (i in best) for i in range(_FINGERPRINT_BYTES)),
                "little",
                signed=True,
            )
        )
    return masks


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Return edges (``node``, ``root``) with the same connectivity as all distinct fingerprint pairs within ``max_distance``."""
    masks = F.array(*(F.lit(mask).cast("long") for mask in index_masks(max_distance)))
    postings_df = fingerprints_df.select(
        "fingerprint", F.explode(masks).alias("mask")
    ).selectExpr("xxhash64(mask, fingerprint & mask) AS term", "fingerprint")
    term_counts_df = postings_df.groupBy("term").count().filter("count > 1")
    chunks_df = with_sql_columns(
        lookup_join(postings_df, term_counts_df, "term", "inner"),
        n_parts=f"ceil(count / {tile_size})",
    ).selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), n_parts) AS part",
        "explode(sequence(0, n_parts - 1)) AS other",
    )
    tiles_df = chunks_df.selectExpr(
        "xxhash64(term, least(part, other), greatest(part, other)) AS tile",
        "fingerprint",
    )

    def find_edges(batches: Batches) -> Batches:
        buffer, n_buffered = [], 0
        for tile_ids, fingerprints in _rebatch_by_tile(batches):
            for pairs in _verify_candidate_pairs(tile_ids, fingerprints, max_distance):
                buffer.append(pairs)
                n_buffered += pairs.shape[1]
                if n_buffered >= _MAX_BUFFERED_EDGES:
                    yield pa.record_batch(
                        list(local_connected_components(*np.hstack(buffer))),
                        ["node", "root"],
                    )
                    buffer, n_buffered = [], 0
        if buffer:
            yield pa.record_batch(
                list(local_connected_components(*np.hstack(buffer))), ["node", "root"]
            )

    return map_batches(
        tiles_df.repartition("tile").sortWithinPartitions("tile"),
        find_edges,
        "node long, root long",
    )


def _rebatch_by_tile(batches: Batches) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by tile so that no tile is split across batches."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            (buffer, [batch["tile"].to_numpy(), batch["fingerprint"].to_numpy()])
        )
        last_tile_start = np.searchsorted(buffer[0], buffer[0, -1])
        yield buffer[:, :last_tile_start]
        buffer = buffer[:, last_tile_start:]
    yield buffer


def _verify_candidate_pairs(
    tile_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the pairs within each tile that pass the matching-byte count filter and the Hamming distance check.

    Comparisons are vectorized across all tiles: first entries 1 apart, then 2 apart, and so on.
    """
    indices, offset = np.arange(len(tile_ids)), 0
    while indices.size:
        offset += 1
        indices = indices[indices + offset < len(tile_ids)]
        indices = indices[tile_ids[indices] == tile_ids[indices + offset]]
        diff_bits = (fingerprints[indices] ^ fingerprints[indices + offset]).view(
            np.uint64
        )
        n_matching_bytes = np.bitwise_count(
            (diff_bits.view(np.uint8) == 0).view(np.uint64)
        )
        candidates = np.flatnonzero(
            n_matching_bytes >= _FINGERPRINT_BYTES - max_distance
        )
        matches = indices[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        if matches.size:
            yield np.stack((fingerprints[matches], fingerprints[matches + offset]))
