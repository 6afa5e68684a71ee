"""Byte-level byte-pair encoding (BPE), implemented as a tree reduction over a monoid.

Encodings form a monoid under ``join(encode(a), encode(b)) = encode(a + b)``, so a string is encoded by encoding its
halves and joining them. The join relies on a result from Berglund and van der Merwe (2023): a token sequence is the
BPE encoding of its bytes if and only if the same is true of every adjacent token pair. This holds because the first
merge across a token boundary would also occur if those two tokens were encoded on their own.
"""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache, partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafill.functions.expressions import quote_identifier
from stratafill.llm.arrays import flatten_binary, to_list_column
from stratafill.llm.tasks import Batches, map_batches
from stratafill.llm.texts import split_batches, select_text_rows
from stratafill.llm.tokenizing import ChunkEncoder, SharedEncoder

# Pre-tokenization regex used by common byte-level vocabularies: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Tokens = tuple[bytes, ...]

_SHORT_CACHE_SIZE = 1 << 17
_SHORT_BYTES = 12
_LONG_CACHE_SIZE = 64
_DECODE_LEAF_IDS = 4096


@lru_cache(1)
def read_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file with one base64-encoded token and its rank per line."""
    pairs = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class MergeMonoid:
    """Monoid of BPE encodings for a rank table. The lowest-ranked pair merges first, leftmost on ties."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._encode_short = lru_cache(_SHORT_CACHE_SIZE)(self.encode)
        # Cache long inputs too: a run of one repeated character splits into the same halves at every level.
        self._encode_long = lru_cache(_LONG_CACHE_SIZE)(self.encode)
        self._merge_short = lru_cache(_SHORT_CACHE_SIZE)(self._merge)

    def encode(self, data: bytes) -> Tokens:
        """Recursively encode both halves of ``data`` and join the results."""
        if len(data) <= 1:
            return (data,) if data else ()
        middle = len(data) // 2
        encode = self._encode_short if middle < _SHORT_BYTES else self._encode_long
        return self.join(encode(data[:middle]), encode(data[middle:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of their concatenated bytes.

        Re-encodes a window of tokens around the boundary, doubling it on each side whose outermost token changes.
        Once both ends are stable, every adjacent pair is a valid encoding, so no token outside the window can change.
        """
        if not left or not right:
            return left + right
        n_left = n_right = 1
        while True:
            window = left[-n_left:] + right[:n_right]
            data = b"".join(window)
            merged = (
                self._merge_short(data)
                if len(data) <= _SHORT_BYTES
                else self._merge(data)
            )
            left_stable = n_left >= len(left) or merged[0] == window[0]
            right_stable = n_right >= len(right) or merged[-1] == window[-1]
            if left_stable and right_stable:
                return left[:-n_left] + merged + right[n_right:]
            n_left *= 1 if left_stable else 2
            n_right *= 1 if right_stable else 2

    def _merge(self, data: bytes) -> Tokens:
        """Encode a window starting from individual bytes, using a min-heap of candidate merges."""
        size, get_rank = len(data), self._ranks.get
        next_boundary = list(range(1, size + 2))
        prev_boundary = list(range(-1, size))
        candidates = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(data[i : i + 2])) is not None
        ]
        heapq.heapify(candidates)
        while candidates:
            _, start, end = heapq.heappop(candidates)
            middle = next_boundary[start]
            if middle is None or next_boundary[middle] != end:
                continue
            next_boundary[start], next_boundary[middle], prev_boundary[end] = (
                end,
                None,
                start,
            )
            for pair_start, pair_end in (
                (prev_boundary[start], end),
                (start, next_boundary[end]),
            ):
                if (
                    pair_start >= 0
                    and pair_end <= size
                    and (rank := get_rank(data[pair_start:pair_end])) is not None
                ):
                    heapq.heappush(candidates, (rank, pair_start, pair_end))
        return tuple(
            data[start:end]
            for start, end in enumerate(next_boundary[:size])
            if end is not None
        )


class Decoder:
    """Decodes token ids to bytes by recursively halving the ids, looking up each chunk and concatenating."""

    def __init__(self, ranks: dict[bytes, int]):
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
            pa.large_binary(),
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes. Return NULL for a list that is NULL or contains a NULL or unknown id."""
        return pa.array(
            [
                self._concatenate(ids.values) if ids.is_valid else None
                for ids in id_lists
            ],
            pa.binary(),
        )

    def _concatenate(self, ids: pa.Array) -> bytes | None:
        if len(ids) > _DECODE_LEAF_IDS:
            left = self._concatenate(ids[: len(ids) // 2])
            right = self._concatenate(ids[len(ids) // 2 :])
            return None if left is None or right is None else left + right
        try:
            tokens = self._tokens.take(ids)
        except pa.ArrowIndexError:
            return None
        return None if tokens.null_count else flatten_binary(tokens)[0].tobytes()


def monoid_encoder(content: bytes, pattern: str = SPLIT_PATTERN) -> ChunkEncoder:
    """Build an encoder from a rank file. A ``pattern`` match that is in the vocabulary is emitted as one token."""
    ranks = read_ranks(content)
    monoid = MergeMonoid(ranks)
    pretokenize = regex.compile(pattern).findall

    def encode_chunk(chunk: bytes) -> list[int]:
        ids = []
        for piece in map(str.encode, pretokenize(chunk.decode(errors="replace"))):
            ids += map(
                ranks.__getitem__, (piece,) if piece in ranks else monoid.encode(piece)
            )
        return ids

    return ChunkEncoder(encode_chunk, may_cut=pattern == SPLIT_PATTERN)


class BytePairCodec:
    """Encodes and decodes document DataFrames using a rank file, with no special tokens and no shuffle.

    Each input row produces one output row, so duplicates and NULL ids are preserved and empty input gives empty
    output. NULL text is encoded as an empty string, and invalid UTF-8 as replacement characters. There is no length
    limit on texts or individual words. Other columns are ignored.
    """

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
    ):
        self._shared = SharedEncoder.of(
            spark, ranks_path, partial(monoid_encoder, pattern=pattern), pattern
        )

    def encode(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Tokenize each document, returning ``doc_id`` and the token ``ids``."""
        shared_encoder = self._shared

        def encode_batches(batches: Batches) -> Batches:
            for batch in split_batches(batches):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "ids": _encode_to_id_lists(
                            shared_encoder.load(), batch["text"]
                        ),
                    }
                )

        return map_batches(
            select_text_rows(docs, id_col, text_col),
            encode_batches,
            "doc_id long, ids array<int>",
        )

    def decode(
        self, encoded: DataFrame, id_col: str = "doc_id", ids_col: str = "ids"
    ) -> DataFrame:
        """Return ``doc_id`` and the ``decoded`` bytes (NULL if the ids are NULL or contain a NULL or unknown id)."""
        shared_encoder = self._shared

        def decode_batches(batches: Batches) -> Batches:
            decoder = Decoder(read_ranks(shared_encoder.content.value))
            for batch in batches:
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "decoded": decoder.decode(batch["ids"])}
                )

        rows = encoded.select(
            F.col(quote_identifier(id_col)).cast("long").alias("doc_id"),
            F.col(quote_identifier(ids_col)).alias("ids"),
        )
        return map_batches(rows, decode_batches, "doc_id long, decoded binary")

    def round_trip(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Encode and decode in the same task, to validate a vocabulary on a corpus without transferring token ids.

        Returns:
            ``doc_id``, ``n_tokens``, ``ids_sha256`` (hash of the space-separated decimal ids) and ``decoded_sha256``.
        """
        shared_encoder = self._shared

        def round_trip_batches(batches: Batches) -> Batches:
            ranks = read_ranks(shared_encoder.content.value)
            decoder = Decoder(ranks)
            id_formatter = Decoder({b"%d " % rank: rank for rank in ranks.values()})
            for batch in split_batches(batches):
                ids = _encode_to_id_lists(shared_encoder.load(), batch["text"])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": ids.value_lengths().cast(pa.int64()),
                        "ids_sha256": [
                            sha256(line[:-1]).hexdigest()
                            for line in id_formatter.decode(ids).to_pylist()
                        ],
                        "decoded_sha256": [
                            sha256(text).hexdigest()
                            for text in decoder.decode(ids).to_pylist()
                        ],
                    }
                )

        schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
        return map_batches(
            select_text_rows(docs, id_col, text_col), round_trip_batches, schema
        )


def _encode_to_id_lists(encoder: ChunkEncoder, texts: pa.Array) -> pa.ListArray:
    ids, offsets = encoder.encode(texts)
    return to_list_column(ids.view(np.int32), offsets)
