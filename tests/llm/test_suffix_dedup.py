"""Test substring deduplication against a brute-force sliding-window reference."""

import os
import random
from collections import Counter
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stratafill.llm import queries, suffix_runs
from stratafill.llm.arrays import lengths_to_offsets
from stratafill.llm.string_merge import merge_runs
from stratafill.llm.suffix_dedup import (
    decode_remaining_text,
    plan_routing,
    remove_repeats,
)
from stratafill.llm.suffix_runs import (
    SuffixEntries,
    ShuffleStage,
    Routing,
    TextBlock,
    merge_bucket,
    repartition_runs,
    build_sorted_runs,
)
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import collect_rows


def duplicate_byte_masks(texts, window):
    """Scan the texts in order and return a mask for each, marking the bytes in previously seen windows."""
    seen, masks = set(), []
    for text in texts:
        masks.append(np.zeros(len(text), bool))
        for start in range(len(text) - window + 1):
            if text[start : start + window] in seen:
                masks[-1][start : start + window] = True
            seen.add(text[start : start + window])
    return masks


def brute_force_dedup(rows, window):
    def sort_key(row):
        return row[0] is None, row[0], xxh64_intdigest(row[1], 42) ^ 2**63

    rows, results = [(doc_id, (text or "").encode()) for doc_id, text in rows], {}
    sorted_rows = sorted(set(rows), key=sort_key)
    for (doc_id, text), mask in zip(
        sorted_rows, duplicate_byte_masks([text for _, text in sorted_rows], window)
    ):
        boundaries = np.flatnonzero(np.diff(np.concatenate(([0], mask, [0])))).tolist()
        retained_bytes = np.frombuffer(text, np.uint8)[~mask].tobytes()
        results[doc_id, text] = (
            doc_id,
            len(text),
            int(mask.sum()),
            tuple(zip(boundaries[::2], boundaries[1::2])),
            retained_bytes,
        )
    return [results[row] for row in rows]


def prefixes_of(strings):
    return [len(os.path.commonprefix(pair)) for pair in pairwise([b"", *strings])]


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.lists(st.integers(0, 2), max_size=5).map(bytes)).map(sorted),
        min_size=1,
        max_size=9,
    )
)
def test_loser_tree_sorts_and_returns_common_prefix_lengths(runs):
    strings = sum(runs, [])
    order, prefix_lengths = merge_runs(
        strings,
        sum(map(prefixes_of, runs), []),
        lengths_to_offsets(list(map(len, runs))).tolist(),
    )
    assert sorted(order) == list(range(len(strings))) and [
        strings[index] for index in order
    ] == sorted(strings)
    assert prefix_lengths == prefixes_of(sorted(strings))


def test_loser_tree_reads_shared_prefix_once_per_run():
    reads = []

    class ReadTrackingBytes(bytes):
        def __getitem__(self, index):
            reads.append(index)
            return super().__getitem__(index)

    runs = [
        [b"p" * 50 + bytes([8 * step + run]) for step in range(30)] for run in range(8)
    ]
    merge_runs(
        list(map(ReadTrackingBytes, sum(runs, []))),
        sum(map(prefixes_of, runs), []),
        range(0, 241, 30),
    )
    assert sum(index < 50 for index in reads) == 2 * 50 * 7


@pytest.mark.parametrize("seed", range(24))
def test_sort_merge_matches_brute_force_under_any_routing(seed):
    rng = random.Random(seed)
    window = rng.choice([2, 7, 24, 40, 100])
    phrases = [
        bytes(rng.choices(b"\0ab\xff", k=rng.randint(1, 2 * window))) for _ in range(6)
    ]
    texts = [b"".join(rng.choices(phrases, k=rng.randint(0, 12))) for _ in range(12)]
    corpus_block = TextBlock(pa.array(texts), window)
    cores = np.unique(
        Routing(np.array([], "S1"), np.array([], "S1")).keys(
            corpus_block, SuffixEntries.join([*corpus_block.entries()])
        )[1]
    )
    routing = Routing(
        cores[seed % 2 :: 3][: seed % 3 * 9],
        cores[:: len(cores) // 3 + 1],
        n_arrays=1 + seed % 2,
    )

    def partition_by_task(runs):
        return [
            runs.filter(runs["task"].to_numpy() == task)
            for task in np.unique(runs["task"])
        ]

    batches, (first_span, *later_spans) = [], rng.choice([[1], [3, 1], [4, 2, 1]])
    for doc_ids in ([7, 2, 9, 0], [1, 11, 4], [3, 5, 6, 8, 10]):
        block = TextBlock(pa.array([texts[doc_id] for doc_id in doc_ids]), window)
        shuffle_stage = ShuffleStage(routing.n_buckets, first_span, doc_ids[0])
        batches += build_sorted_runs(
            block, np.array([doc_ids, [0] * len(doc_ids)]), routing, 1000, shuffle_stage
        )
    runs, masks = pa.Table.from_batches(batches), [
        np.zeros(len(text), bool) for text in texts
    ]
    for span in later_spans:
        runs = pa.concat_tables(
            repartition_runs(partition, window, routing.n_buckets, span)
            for partition in partition_by_task(runs)
        )
    for partition in partition_by_task(runs):
        for doc_id, _, start, end in merge_bucket(partition, window).T:
            masks[doc_id][start:end] = True
    assert all(map(np.array_equal, masks, duplicate_byte_masks(texts, window)))


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("fan_out", [3, 4096])
def test_dedup_matches_brute_force_on_edge_cases_and_shared_passages(spark, fan_out):
    passage = generate_text(50, 60)
    rows = edge_case_rows()
    rows += [
        (
            100 + n,
            f"{generate_text(100 + n, n % 9)} {passage[: 90 + n]} {generate_text(200 + n, 4)}",
        )
        for n in range(60)
    ]
    result = remove_repeats(
        documents(spark, rows), block_bytes=40_000, fan_out=fan_out
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, row.n_removed, tuple(map(tuple, row.spans)), row.kept)
        for row in result
    )
    assert actual == Counter(brute_force_dedup(rows, 100))
    assert {(row.other.kept, row.other.order) for row in result} == {("clash", "clash")}


def test_boilerplate_in_every_document_does_not_skew_buckets(spark):
    rng = random.Random(0)
    boilerplate = generate_text(7, 30)[:95]
    texts = [
        f"{rng.getrandbits(64):016x}{boilerplate}{rng.getrandbits(64):016x}".encode()
        for _ in range(3000)
    ]
    texts_df = spark.createDataFrame(
        pa.table({"order": range(3000), "version": [0] * 3000, "text": texts})
    )
    routing = plan_routing(texts_df, 100, 12_000)
    block = TextBlock(pa.array(texts), 100)
    bucket_sizes = np.bincount(
        np.concatenate(
            [
                routing.buckets(routing.keys(block, entries)[1])
                for entries in block.entries()
            ]
        )
    )
    assert (
        len(routing.hot_cores)
        and len(bucket_sizes) >= 30
        and bucket_sizes.max() < 0.1 * bucket_sizes.sum()
    )


def test_duplicate_windows_are_combined_per_block_and_distributed_across_tasks():
    routing = Routing(np.array([], "S1"), np.array([], "S1"), n_arrays=50)
    target_tasks = set()
    for start in range(0, 200, 10):
        block = TextBlock(pa.array([b"x" * 500] * 10), 100)
        doc_keys = np.array([range(start, start + 10), [0] * 10])
        runs = pa.Table.from_batches(
            build_sorted_runs(block, doc_keys, routing, 10_000, ShuffleStage(50, 1, 0))
        )
        assert len(runs) == 2 and merge_bucket(runs, 100).shape == (4, 10)
        target_tasks.add(runs["task"][1].as_py())
    assert len(target_tasks) > 10


def test_block_is_sorted_once_regardless_of_bucket_count(monkeypatch):
    block = TextBlock(pa.array([random.Random(0).randbytes(100_000)]), 100)
    doc_keys = np.zeros((2, 1), np.int64)
    sort_calls = []
    original_common_prefixes = suffix_runs.common_prefixes
    monkeypatch.setattr(
        suffix_runs,
        "common_prefixes",
        lambda *args: sort_calls.append(1) or original_common_prefixes(*args),
    )
    routing = Routing(np.array([], "S1"), np.array([], "S1"), n_arrays=1000)
    (runs,) = build_sorted_runs(
        block, doc_keys, routing, 10_000, ShuffleStage(1000, 1, 0)
    )
    assert len(runs) > 800 and len(sort_calls) == 1


def test_exact_duplicates_and_unique_suffixes_are_resolved_before_merge(monkeypatch):
    rng = random.Random(0)
    routing = Routing(np.array([], "S1"), np.array([], "S1"))
    passage = rng.randbytes(20_000)
    merge_inputs = []
    batches = []
    for doc_id in range(3):
        block = TextBlock(
            pa.array([passage + bytes([doc_id]) + rng.randbytes(10_000)]), 100
        )
        batches += build_sorted_runs(
            block, np.array([[doc_id], [0]]), routing, 10_000, ShuffleStage(1, 1, 0)
        )
    monkeypatch.setattr(
        suffix_runs,
        "merge_runs",
        lambda *args: merge_inputs.extend(args[0]) or merge_runs(*args),
    )
    spans = merge_bucket(pa.Table.from_batches(batches), 100)
    assert 0 < len(merge_inputs) < 30
    partitioned_spans = suffix_runs.partition_spans(spans, 5)
    assert len(partitioned_spans) <= 2
    assert collect_rows(suffix_runs.gather_spans(partitioned_spans)) == [
        (n, 0, [{"start": 0, "end": 20_000}]) for n in (1, 2)
    ]


def test_span_boundary_inside_multibyte_character_leaves_valid_utf8(spark):
    shared = generate_text(8, 40)
    unshared = "\ufffd\\r\\b\\!"
    deduped_df = remove_repeats(
        documents(
            spark,
            [
                (1, f"Ω{shared}é"),
                (2, f"{unshared}é{shared}"),
                (3, f"{shared}è{unshared}"),
            ],
        )
    )
    retained_texts = dict(
        deduped_df.select("doc_id", decode_remaining_text(F.col("kept"))).collect()
    )
    assert retained_texts == {1: f"Ω{shared}é", 2: unshared, 3: unshared}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short"), (3, "short")]])
def test_removes_nothing_from_empty_input_or_texts_shorter_than_window(spark, rows):
    assert [
        row.n_removed for row in remove_repeats(documents(spark, rows)).collect()
    ] == [0] * len(rows)


def test_query_matches_brute_force_on_sample_documents(spark, small_dir):
    rows = collect_rows(
        queries.read_table(spark, small_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (*fields, len(spans), sha256(retained_bytes).hexdigest())
        for *fields, spans, retained_bytes in brute_force_dedup(rows, 100)
    ]
    assert sorted(collect_rows(queries.repeated_passages(spark, small_dir))) == sorted(
        expected
    )
