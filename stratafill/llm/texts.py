"""Input normalization, batching and tokenization for the document operators."""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratafill.functions.expressions import quote_identifier
from stratafill.llm.arrays import distinct, lengths_to_offsets, parent_indices
from stratafill.llm.tasks import Batches

SLICE_BYTES = 4 << 20


def text_bytes(text_col: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating NULL as empty."""
    return F.coalesce(F.col(quote_identifier(text_col)).cast("binary"), F.lit(b""))


def text_hash(text_col: str = "text") -> Column:
    """Return a 64-bit hash of the text, used to distinguish different texts that share an id."""
    return F.xxhash64(text_bytes(text_col))


def select_text_rows(
    docs: DataFrame, id_col: str, text_col: str, **extra_cols: Column
) -> DataFrame:
    """Select ``doc_id``, ``text`` as bytes and ``extra_cols``. Other columns are dropped to avoid name collisions."""
    return docs.select(
        F.col(quote_identifier(id_col)).cast("long").alias("doc_id"),
        text_bytes(text_col).alias("text"),
        *(column.alias(name) for name, column in extra_cols.items()),
    )


def estimate_group_count(df: DataFrame, group_bytes: int) -> int:
    """Estimate how many groups of ``group_bytes`` the texts need, adding 32 bytes of overhead per row."""
    (total_bytes,) = df.select(F.sum(F.octet_length("text").cast("long") + 32)).first()
    return max(1, math.ceil((total_bytes or 0) / group_bytes))


def split_batches(batches: Batches, target_bytes: int = SLICE_BYTES) -> Batches:
    """Split batches at row boundaries so that each slice exceeds ``target_bytes`` by at most one text."""
    for batch in batches:
        if batch.num_rows:
            byte_offsets = lengths_to_offsets(
                pc.binary_length(batch["text"]).to_numpy()
            )[:-1]
            split_points = np.flatnonzero(np.diff(byte_offsets // target_bytes)) + 1
            for start, end in pairwise([0, *split_points.tolist(), batch.num_rows]):
                yield batch.slice(start, end - start)


def rebatch_by_size(batches: Batches, target_bytes: int) -> Batches:
    """Like ``split_batches``, but also coalesce small batches so that only the last can be under ``target_bytes``."""
    buffered, n_bytes = [], 0
    for batch in split_batches(batches, max(1, target_bytes // 8)):
        buffered.append(batch)
        n_bytes += batch["text"].nbytes
        if n_bytes >= target_bytes:
            yield pa.concat_batches(buffered)
            buffered, n_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts, delimited by ASCII whitespace.

    Attributes:
        vocabulary: The distinct words.
        codes: The ``vocabulary`` index of each word, concatenated across all texts.
        offsets: The start offset of each text in ``codes``, followed by the end offset of the last text.
    """

    vocabulary: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    def occurrences(self, word_to_term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, term id) pairs, given the term id of each vocabulary word."""
        pairs = distinct(parent_indices(self.offsets) << 32 | word_to_term[self.codes])
        return pairs >> 32, pairs & 0xFFFFFFFF


def as_strings(texts: pa.Array) -> pa.StringArray:
    """Decode binary texts as UTF-8. Invalid bytes become replacement characters."""
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def split_words(texts: pa.StringArray) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )
