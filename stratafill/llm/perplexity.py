"""Filter documents by perplexity under a Kneser-Ney model trained on trusted text.

Joining every n-gram in the corpus to the model would shuffle many times the input size. Instead, documents are
compressed and hash-partitioned into blocks. Each block looks up its distinct n-grams once and is scored from the results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafill.functions.expressions import (
    aggregate,
    with_sql_columns,
    literal,
    quote_identifier,
)
from stratafill.llm.arrays import distinct, flatten_binary, lengths_to_offsets
from stratafill.llm.kneser_ney import KneserNey
from stratafill.llm.tasks import (
    Batches,
    repartition_by_group_id,
    map_batches,
    map_cogroups,
    map_groups,
)
from stratafill.llm.texts import (
    estimate_group_count,
    split_batches,
    text_hash,
    select_text_rows,
)
from stratafill.operators.joins import lookup_join, sparse_lookup_join, with_scalars
from stratafill.session import materialize

# Special model symbols, using byte values that never occur in UTF-8.
START, END, STUTTER = 0xFF, 0xFE, 0xFD

_SYMBOL_BATCH_SIZE = 1 << 20
_MAX_BUFFERED_COUNTS = 2 << 20
_CALIBRATION_FOLDS = 5
_DOCUMENT_SCHEMA = "doc_id long, text_hash long, lang string"


def to_symbols(texts: pa.Array) -> list[bytes]:
    """Encode each text as its bytes plus ``END``, replacing the space between two identical words with ``STUTTER``.

    A context of a few bytes is too short to detect a repeated word, so repetition gets its own symbol.
    """
    data, offsets = flatten_binary(texts)
    word_lists = pc.split_pattern(texts, b" ")
    words = word_lists.flatten()
    first_word_idx = word_lists.offsets.to_numpy()[:-1]
    lengths = pc.binary_length(words).to_numpy()
    is_repeat = np.concatenate(
        ([False], pc.equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False))
    )
    is_repeat[first_word_idx] = False
    symbols = np.insert(data, offsets[1:], END)
    symbols[lengths_to_offsets(lengths + 1)[:-1][is_repeat & (lengths > 0)] - 1] = (
        STUTTER
    )
    return [
        part.tobytes()
        for part in np.split(symbols, (offsets + np.arange(len(offsets)))[1:-1])
    ]


def to_ngrams(documents: list[bytes], order: int) -> np.ndarray:
    """Return the n-gram ending at each symbol, in document order. Documents are left-padded with ``START``."""
    mask = (1 << 8 * order) - 1
    padded = (bytes([START] * 7) + symbols for symbols in documents)
    return np.concatenate(
        [
            np.ndarray(len(symbols) - 7, ">i8", symbols, strides=1) & mask
            for symbols in padded
        ]
    )


def perplexity_filter(
    docs: DataFrame,
    trusted_ids: DataFrame,
    order: int = 5,
    quantile: float = 0.95,
    tolerance: float = 1.25,
    slack_bits: float = 256,
    min_calibration_docs: int = 20,
    block_bytes: int = 32 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Score all documents with a model trained on those in ``trusted_ids``, and flag high-perplexity outliers.

    The model is trained on 80% of the trusted texts. The held-out 20% calibrate a threshold for each language:
    ``tolerance`` times the ``quantile`` of their perplexities. A language with fewer than ``min_calibration_docs``
    held-out texts uses the quantile pooled over all languages if that is higher. A document is kept if it is within
    its threshold after subtracting ``slack_bits`` (roughly the cost of one address or key) from its total surprisal,
    so that one unusual string does not disqualify a short text. Each task scores about ``block_bytes`` of text.

    Each input row produces one output row, and training rows are not deduplicated. NULL text is treated as empty and
    is kept, and NULL is treated as a separate language. The threshold is inclusive. Without calibration data, the
    threshold is NULL and all documents are kept. Other columns are ignored, and empty input produces empty output.

    Returns:
        ``doc_id``, ``text_hash``, ``lang``, ``n_symbols``, ``perplexity`` per symbol, ``limit`` (threshold) and ``kept``.
    """
    text_df = select_text_rows(
        docs,
        id_col,
        text_col,
        text_hash=text_hash(text_col),
        lang=F.col(quote_identifier(lang_col)).cast("string"),
    )
    trusted_df = materialize(
        trusted_ids.select(F.col(quote_identifier(id_col)).cast("long").alias("doc_id"))
        .dropna()
        .distinct()
    )
    is_calibration = F.pmod("text_hash", _CALIBRATION_FOLDS) == 0
    training_df = sparse_lookup_join(text_df, trusted_df, "doc_id", "left_semi").where(
        ~is_calibration
    )
    model = KneserNey.train(count_ngrams(training_df, order), order)

    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_small_blocks = estimate_group_count(text_df, max(1, block_bytes // 16))
    scored_df = materialize(
        _score_documents(
            text_df, model, max(-(-n_small_blocks // 16), min(n_small_blocks, n_cores))
        )
    )

    calibration_df = lookup_join(
        scored_df.where(is_calibration), trusted_df, "doc_id", "left_semi"
    )
    quantile_expr = f"percentile_approx(perplexity, {literal(quantile)}, 10000)"
    lang_stats_df = aggregate(
        calibration_df, "lang", own=quantile_expr, n_calibrating="count(*)"
    )
    joined_df = with_scalars(
        lookup_join(scored_df, lang_stats_df, "lang"),
        materialize(aggregate(calibration_df, [], pooled=quantile_expr)),
    )
    reference_expr = f"if(n_calibrating >= {literal(min_calibration_docs)}, own, greatest(own, pooled))"
    adjusted_perplexity_expr = f"perplexity / pow(2, {literal(slack_bits)} / n_symbols)"
    with_limit_df = with_sql_columns(
        joined_df, limit=f"{literal(tolerance)} * {reference_expr}"
    )
    kept_expr = f"coalesce({adjusted_perplexity_expr} <= limit, true) AS kept"
    return with_limit_df.selectExpr(
        "doc_id", "text_hash", "lang", "n_symbols", "perplexity", "limit", kept_expr
    )


def count_ngrams(text_df: DataFrame, order: int) -> DataFrame:
    """Return partial counts ``n`` of each ``gram`` in the binary ``text`` column, pre-aggregated within tasks."""

    def count_partition(batches: Batches) -> Batches:
        buffer = []
        for batch in split_batches(batches, 2 * _SYMBOL_BATCH_SIZE):
            ngrams, counts = np.unique(
                to_ngrams(to_symbols(batch["text"]), order), return_counts=True
            )
            buffer.append(pa.record_batch({"gram": ngrams, "n": counts}))
            if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
                yield from _sum_counts(buffer)
                buffer = []
        if buffer:
            yield from _sum_counts(buffer)

    return map_batches(text_df.select("text"), count_partition, "gram long, n long")


def _sum_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    totals = (
        pa.Table.from_batches(counts)
        .group_by("gram", use_threads=False)
        .aggregate([("n", "sum")])
    )
    return totals.rename_columns({"n_sum": "n"}).to_batches()


def _score_documents(text_df: DataFrame, model: KneserNey, n_blocks: int) -> DataFrame:
    order = model.order

    def compress_documents(batches: Batches) -> Batches:
        compressor = zstandard.ZstdCompressor(level=1)
        for batch in split_batches(batches):
            compressed = pa.array(
                map(compressor.compress, to_symbols(batch["text"])), pa.binary()
            )
            yield batch.drop_columns("text").append_column("symbols", compressed)

    def extract_distinct_ngrams(block: pa.Table) -> pa.Table:
        buffer = [np.empty(0, np.int64)]
        for documents in _unpack_documents(block):
            buffer.append(distinct(to_ngrams(documents, order)))
            if sum(map(len, buffer[1:])) >= _MAX_BUFFERED_COUNTS:
                buffer = [distinct(np.concatenate(buffer))]
        ngrams = distinct(np.concatenate(buffer))
        return pa.table(
            {"asker": pa.repeat(block["block"][0], len(ngrams)), "gram": ngrams}
        )

    def score_block(block: pa.Table, ngram_scores: pa.Table) -> pa.Table:
        ngram_index = pd.Index(ngram_scores["gram"].to_numpy())
        bits = ngram_scores["bits"].to_numpy().astype(np.float64)
        total_bits, lengths = [], []
        for documents in _unpack_documents(block):
            lengths.append(np.array([len(symbols) for symbols in documents]))
            symbol_bits = bits[ngram_index.get_indexer(to_ngrams(documents, order))]
            total_bits.append(
                np.add.reduceat(symbol_bits, lengths_to_offsets(lengths[-1])[:-1])
            )
        n_symbols = np.concatenate(lengths)
        doc_stats = block.drop_columns(["block", "symbols"]).append_column(
            "n_symbols", [n_symbols]
        )
        return doc_stats.append_column(
            "perplexity", [np.exp2(np.concatenate(total_bits) / n_symbols)]
        )

    with_block_id_df = text_df.selectExpr(
        "doc_id",
        "text_hash",
        "lang",
        f"int(pmod(xxhash64(doc_id, text_hash), {n_blocks})) AS block",
        "text",
    )
    # N-gram extraction and scoring reuse the same shuffle output.
    blocks_df = repartition_by_group_id(
        map_batches(
            with_block_id_df,
            compress_documents,
            f"{_DOCUMENT_SCHEMA}, block int, symbols binary",
        ),
        "block",
        n_blocks,
    )
    ngrams_df = map_groups(
        blocks_df, "block", extract_distinct_ngrams, "asker int, gram long"
    )
    # Deduplicate lookups: each row holds a bitmask of up to 64 blocks that need the same n-gram.
    lookups_df = aggregate(
        with_sql_columns(ngrams_df, bundle="asker >> 6"),
        ["gram", "bundle"],
        askers="bit_or(shiftleft(1L, asker))",
    )
    surprisal_df = with_sql_columns(
        model.with_probability(lookups_df), bits="float(-log2(probability))"
    )
    exploded_df = with_sql_columns(
        surprisal_df, bit=f"explode(sequence(0, {min(n_blocks, 64) - 1}))"
    ).where("getbit(askers, bit) = 1")
    ngram_scores_df = exploded_df.selectExpr(
        "64 * bundle + bit AS block", "gram", "bits"
    )
    schema = f"{_DOCUMENT_SCHEMA}, n_symbols long, perplexity double"
    return map_cogroups(
        blocks_df,
        repartition_by_group_id(ngram_scores_df, "block", n_blocks),
        "block",
        score_block,
        schema,
    )


def _unpack_documents(block: pa.Table) -> Iterator[list[bytes]]:
    decompressor = zstandard.ZstdDecompressor()
    documents = []
    n_bytes = 0
    for compressed in block["symbols"]:
        documents.append(decompressor.decompress(compressed.as_py()))
        n_bytes += len(documents[-1])
        if n_bytes >= _SYMBOL_BATCH_SIZE:
            yield documents
            documents, n_bytes = [], 0
    if documents:
        yield documents
