"""Exact substring deduplication using a distributed merge sort of suffixes.

Each task sorts the suffixes of its texts and range-partitions them by sampled splitters into front-coded runs. Spark
shuffles the runs, and each bucket's runs are merged with a loser tree. The longest common prefixes (LCPs) from the
merge identify the duplicates. See ``suffix_runs`` for why sorting about one suffix in forty finds all of them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratafill.functions.expressions import quote_identifier, quote_identifiers
from stratafill.llm.suffix_runs import (
    DEALT_SPANS,
    LONGEST_WINDOW,
    RUNS,
    SPANS,
    ShuffleStage,
    Routing,
    TextBlock,
    core_bytes,
    partition_spans,
    gather_spans,
    merge_bucket,
    repartition_runs,
    build_sorted_runs,
)
from stratafill.llm.tasks import (
    Batches,
    repartition_by_group_id,
    map_batches,
    map_groups,
)
from stratafill.llm.texts import (
    rebatch_by_size,
    estimate_group_count,
    text_hash,
    select_text_rows,
)
from stratafill.operators.joins import sparse_lookup_join
from stratafill.session import materialize

_MAX_ID = 2**63 - 1
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
_CELLS_PER_BUCKET = 32
_BUCKETS_PER_ARRAY = 512
_BYTES_PER_ENTRY = 32
_BUCKETS_PER_REDUCER = 4


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    block_bytes: int = 8 << 20,
    fan_out: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier in the corpus.

    An occurrence is earlier if its document has a smaller id, or if it starts at a lower offset in the same document.
    Substrings never cross document boundaries, may overlap, and are matched against the original input. Tasks sort,
    and later merge, the suffixes of about ``block_bytes`` of text at a time, using roughly 15 times that much memory.
    Short runs are inefficient, so a block is split into at most ``fan_out`` runs. A corpus with more blocks than that
    is shuffled in multiple passes: with the defaults, one pass handles up to 34 GB and two handle up to 140 TB.
    Neither setting affects the result.

    Each input row produces one output row, and NULL text is treated as empty. Rows with the same id and text count as
    one document and get the same result. Different texts that share an id are separate documents ordered by text
    hash, and a NULL id is treated as the largest id. Empty input produces empty output.

    Returns:
        ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed byte ranges, as ``start`` and ``end``),
        ``kept`` (the remaining bytes), and ``other``, a struct of all other input columns, regardless of name.
    """
    if not 2 <= min_bytes <= LONGEST_WINDOW or fan_out < 2:
        raise ValueError(
            f"min_bytes must be from 2 to {LONGEST_WINDOW}, and fan_out at least 2."
        )
    other_cols = F.struct(
        *quote_identifiers(name for name in docs.columns if name != text_col)
    )
    order = F.coalesce(F.col(quote_identifier(id_col)).cast("long"), F.lit(_MAX_ID))
    text_rows = select_text_rows(docs, id_col, text_col, other=other_cols, order=order)
    duplicate_ids = text_rows.groupBy("order").count().filter("count > 1")
    version = F.when(F.col("count").isNull(), F.lit(0).cast("long")).otherwise(
        text_hash()
    )
    keyed_docs = sparse_lookup_join(text_rows, duplicate_ids, "order").withColumn(
        "version", version
    )

    spans = _find_repeated_spans(
        keyed_docs.select("order", "version", "text"), min_bytes, block_bytes, fan_out
    )
    joined = sparse_lookup_join(keyed_docs, spans, ["order", "version"])
    # Pass NULL for texts without duplicates to avoid serializing them to Python.
    deduped_text = F.arrow_udf(_remove_spans, "binary")(
        F.when(F.col("spans").isNotNull(), F.col("text")), "spans"
    )
    return joined.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.expr(
            "coalesce(aggregate(spans, 0L, (n, span) -> n + span.end - span.start), 0L) AS n_removed"
        ),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce(deduped_text, "text").alias("kept"),
        "other",
    )


def decode_remaining_text(remaining_bytes: Column) -> Column:
    """Decode the remaining bytes as UTF-8, dropping partial characters left at span boundaries."""
    # Spark converts invalid bytes to replacement characters, so temporarily escape any already in the text.
    escapes = [("\\", "\\b"), (_REPLACEMENT_CHAR, "\\r")]
    text = repaired = remaining_bytes.cast("string")
    for plain, escaped in escapes:
        repaired = F.replace(repaired, F.lit(plain), F.lit(escaped))
    repaired = F.replace(F.make_valid_utf8(repaired), F.lit(_REPLACEMENT_CHAR))
    for plain, escaped in reversed(escapes):
        repaired = F.replace(repaired, F.lit(escaped), F.lit(plain))
    return F.when(F.is_valid_utf8(text), text).otherwise(repaired)


def _find_repeated_spans(
    texts: DataFrame, window: int, block_bytes: int, fan_out: int
) -> DataFrame:
    routing = plan_routing(texts, window, block_bytes)
    entries_per_sort = block_bytes // _BYTES_PER_ENTRY + 1
    n_passes = max(1, math.ceil(math.log(routing.n_buckets, fan_out)))
    pass_fan_out = math.ceil(routing.n_buckets ** (1 / n_passes))
    first_span, *later_spans = (
        pass_fan_out**passes_left for passes_left in reversed(range(n_passes))
    )
    n_reducers = math.ceil(routing.n_buckets / _BUCKETS_PER_REDUCER)

    def sort_partition(batches: Batches) -> Batches:
        stage = ShuffleStage(
            routing.n_buckets, first_span, TaskContext.get().partitionId()
        )
        for batch in rebatch_by_size(batches, block_bytes):
            doc_keys = np.stack(
                (batch["order"].to_numpy(), batch["version"].to_numpy())
            )
            yield from build_sorted_runs(
                TextBlock(batch["text"], window),
                doc_keys,
                routing,
                entries_per_sort,
                stage,
            )

    def merge_group(runs: pa.Table) -> pa.Table:
        return partition_spans(merge_bucket(runs, window), n_reducers)

    # A retried task must sort the same rows together, or it would deduplicate different entries than the first attempt.
    runs = repartition_by_group_id(
        map_batches(
            texts.sortWithinPartitions("order", "version"), sort_partition, RUNS
        ),
        "task",
        routing.n_buckets,
    )
    for bucket_span in later_spans:
        runs = _reshuffle_runs(runs, window, routing.n_buckets, bucket_span)
    packed_spans = repartition_by_group_id(
        map_groups(runs, "task", merge_group, DEALT_SPANS), "task", n_reducers
    )
    return map_groups(packed_spans, "task", gather_spans, SPANS)


def _reshuffle_runs(
    runs: DataFrame, window: int, n_tasks: int, bucket_span: int
) -> DataFrame:
    rerouted_runs = map_groups(
        runs,
        "task",
        lambda group: repartition_runs(group, window, n_tasks, bucket_span),
        RUNS,
    )
    return repartition_by_group_id(rerouted_runs, "task", n_tasks)


def plan_routing(texts: DataFrame, window: int, block_bytes: int) -> Routing:
    """Choose hot cores and range splitters from a sample. This only affects bucket balance, not the result."""
    total_bytes = estimate_group_count(texts, 1)
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(
        math.ceil(total_bytes / block_bytes),
        min(n_partitions, math.ceil(32 * total_bytes / block_bytes)),
    )
    sample = _sample_entries(
        texts, window, max(1, total_bytes // (window * _CELLS_PER_BUCKET * n_buckets))
    )

    # At most n_buckets cores can each overflow a bucket, which bounds the size of the collect.
    hot_cores_df = (
        sample.groupBy("core")
        .count()
        .filter(F.col("count") > max(1, sample.count() / n_buckets))
    )
    hot_cores = np.sort(
        np.array(
            [bytes(row.core) for row in hot_cores_df.collect()],
            f"S{core_bytes(window)}",
        )
    )

    n_arrays = math.ceil(n_buckets / _BUCKETS_PER_ARRAY)
    subsample = (
        sample.filter(F.pmod(F.xxhash64("text"), n_arrays) == 0)
        .select("text")
        .toArrow()
    )
    block = TextBlock(subsample["text"], window)
    routing = Routing(hot_cores, hot_cores[:0])
    keys = np.sort(
        np.concatenate(
            [
                hot_cores[:0],
                *(routing.keys(block, entries)[1] for entries in block.entries()),
            ]
        )
    )
    step = max(1, math.ceil(len(subsample) * n_arrays / n_buckets))
    return Routing(hot_cores, np.unique(keys[step::step]), n_arrays)


def _sample_entries(texts: DataFrame, window: int, stride: int) -> DataFrame:
    """Return distinct entries (``text`` and ``core``) starting in every ``stride``-th cell of ``window`` bytes."""
    cell_ranges = texts.selectExpr(
        "text",
        f"pmod(xxhash64(order, version), {stride}) AS first_cell",
        f"octet_length(text) DIV {window} - 1 AS last_cell",
    ).filter("first_cell <= last_cell")
    # Include one cell before and two after to cover all windows of the entries that start in the sampled cell.
    excerpt = (
        f"named_struct('skip', least(cell, 1) * {window},"
        f" 'text', substring(text, int(greatest(cell - 1, 0) * {window} + 1), {4 * window}))"
    )
    excerpts = cell_ranges.selectExpr(
        f"inline(transform(sequence(first_cell, last_cell, {stride}), cell -> {excerpt}))"
    )

    def extract_entries(batches: Batches) -> Batches:
        for batch in batches:
            block = TextBlock(batch["text"], window)
            cell_starts = block.offsets[:-1] + batch["skip"].to_numpy()
            for candidates in block.entries():
                entries = candidates.take(
                    (candidates.first - cell_starts[candidates.text]) // window == 0
                )
                spans = zip(
                    block.read(entries.first, 2 * window),
                    entries.last + window - entries.first,
                    strict=True,
                )
                yield pa.record_batch(
                    {
                        "text": pa.array(
                            [row[:length].tobytes() for row, length in spans],
                            pa.binary(),
                        ),
                        "core": pa.array(
                            map(bytes, block.read(entries.anchor, block.core)),
                            pa.binary(),
                        ),
                    }
                )

    return materialize(
        map_batches(excerpts, extract_entries, "text binary, core binary").distinct()
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, doc_spans: list[dict[str, int]]) -> bytes:
        starts = [0, *(span["end"] for span in doc_spans)]
        ends = [*(span["start"] for span in doc_spans), len(text)]
        return b"".join(
            text[start:end] for start, end in zip(starts, ends, strict=True)
        )

    pairs = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
    return pa.array(
        [
            remove_from_text(text, doc_spans) if doc_spans else None
            for text, doc_spans in pairs
        ],
        pa.binary(),
    )
