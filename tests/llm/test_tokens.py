"""Test tokenization, packing, token stores and byte-pair encoding against reference libraries and brute force."""

import json
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from stratafill.llm import queries
from stratafill.llm.bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    MergeMonoid,
    monoid_encoder,
    read_ranks,
)
from stratafill.llm.packing import (
    assemble_sequences,
    first_fit_decreasing,
    pack_documents,
)
from stratafill.llm.token_shards import write_token_shards
from stratafill.llm.tokenizing import library_encoder, vocabulary_file
from stratafill.llm.wavelet import WaveletMatrix
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    edge_case_rows,
    generate_text,
)
from tests.support import collect_rows

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
RANKS = "byte_bpe_50k.tiktoken"
EDGE_CASE_CHARS = (
    "  \n\t'sSteEl.,!<=19éßΣ\u00a0\u0085\u2003\u3000\u0301\u0338\x00\x1c漢🙂"
)


@cache
def encoder(name):
    return (monoid_encoder if name == RANKS else library_encoder)(
        Path(vocabulary_file(name)).read_bytes()
    )


@cache
def rank_encoding():
    ranks = read_ranks(Path(vocabulary_file(RANKS)).read_bytes())
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [BYTES, WORDS, RANKS])
@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(st.text(st.sampled_from(EDGE_CASE_CHARS), max_size=40), max_size=4))
def test_chunking_preserves_token_ids(name, texts):
    ids, offsets = encoder(name).encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    expected = [
        (
            rank_encoding().encode_ordinary(text)
            if name == RANKS
            else reference_token_ids(name, text)
        )
        for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets)[1:-1]] == expected


@pytest.mark.parametrize("name", [BYTES, WORDS, RANKS])
def test_encoder_matches_reference_on_european_letters_and_symbols_within_words(
    name, monkeypatch
):
    monkeypatch.setattr("stratafill.llm.tokenizing._CACHED_CHUNKS", 100)
    chars = map(chr, [*range(0x500), *range(0x2000, 0x2070)])
    text = "".join(f" {char}a{char}{char}. B{char}\n{char}" for char in chars)
    expected = (
        rank_encoding().encode_ordinary(text)
        if name == RANKS
        else reference_token_ids(name, text)
    )
    assert all(
        encoder(name).encode(pa.array([text.encode()]))[0].tolist() == expected
        for _ in range(2)
    )


def test_unrecognized_tokenizer_config_disables_chunking():
    config = json.loads(Path(vocabulary_file(BYTES)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    ids, _ = library_encoder(json.dumps(config).encode()).encode(
        pa.array([b"one, two.\nthree"])
    )
    assert ids.tolist() == reference_token_ids(BYTES, " one, two.\nthree")


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_first_fit_decreasing_matches_linear_scan(sizes):
    bin_loads, expected = [0] * len(sizes), {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        bin_index = next(
            i for i, load in enumerate(bin_loads) if load + sizes[item] <= 20
        )
        expected[item] = bin_index, bin_loads[bin_index]
        bin_loads[bin_index] += sizes[item]
    assert (
        dict(enumerate(zip(*first_fit_decreasing(np.array(sizes, np.int64), 20))))
        == expected
    )


def test_packing_includes_each_token_once_regardless_of_partitioning(spark):
    rows = edge_case_rows() + [(100 + n, generate_text(n, 5 + n)) for n in range(120)]

    def pack(n_partitions):
        return pack_documents(
            documents(spark, rows, n_partitions),
            vocabulary_file(BYTES),
            0,
            64,
            group_bytes=60_000,
        )

    segments, expected = pack(3).collect(), Counter()
    for doc_id, text in rows:
        ids = [*reference_token_ids(BYTES, text), 0]
        expected.update(
            (doc_id, start, len(ids), pack_token_ids(ids[start : start + 64]))
            for start in range(0, len(ids), 64)
        )
    assert (
        Counter(
            (segment.doc_id, segment.start, segment.doc_tokens, segment.ids)
            for segment in segments
        )
        == expected
    )
    assert Counter(pack(1).collect()) == Counter(segments)

    sequences = defaultdict(bytes)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert 4 * segment.offset == len(
            sequences[segment.sequence_id]
        ) and 4 * segment.length == len(segment.ids)
        sequences[segment.sequence_id] += segment.ids
    assert len({sequence_id >> 32 for sequence_id in sequences}) > 1
    assert max(map(len, sequences.values())) == 256 and sum(
        map(len, sequences.values())
    ) > 0.99 * 256 * len(sequences)
    padded = {
        key: ids + pack_token_ids([7] * (64 - len(ids) // 4))
        for key, ids in sequences.items()
    }
    assert {
        row.sequence_id: row.ids
        for row in assemble_sequences(pack(3), 64, pad_id=7).collect()
    } == padded


@pytest.mark.parametrize(
    ("length", "alphabet"), [(0, 5), (1, 1), (512, 2), (5000, 300), (140_000, 200_000)]
)
def test_wavelet_matrix_matches_numpy_array(length, alphabet):
    values = np.random.default_rng(length).zipf(1.2, length) % alphabet
    matrix = WaveletMatrix(WaveletMatrix.of(values).data, length)
    assert np.array_equal(matrix.decode(), values)
    assert np.array_equal(matrix.access(np.arange(0, length, 7)), values[::7])
    for value in {0, 1, -1, alphabet, 2**40, *values[:10].tolist()}:
        assert np.array_equal(matrix.locate(value), np.flatnonzero(values == value))
        assert (
            matrix.count(value, length // 3, length // 2)
            == (values[length // 3 : length // 2] == value).sum()
        )


def test_token_store_round_trips_and_supports_counts_and_lookups(spark, tmp_path):
    rows = edge_case_rows()
    path = str(tmp_path / "store")
    docs = documents(spark, rows)
    store = write_token_shards(
        docs, path, vocabulary_file(WORDS), 1, shard_tokens=300, range_bytes=50_000
    )
    stored_rows = sorted(store.documents().collect(), key=lambda row: row.start)
    assert [row.doc_id for row in stored_rows] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    expected = Counter(
        (doc_id, pack_token_ids([*reference_token_ids(WORDS, text), 1]))
        for doc_id, text in rows
    )
    assert Counter((row.doc_id, row.ids) for row in stored_rows) == expected
    assert [row.start for row in stored_rows] == np.cumsum(
        [0] + [row.n_tokens for row in stored_rows]
    )[:-1].tolist()
    assert (
        len(list(Path(path, "shards").glob("*.parquet")))
        == spark.read.parquet(f"{path}/shards").count()
        > 3
    )

    tokens = [
        (row.start + offset, row.doc_id, offset, token)
        for row in stored_rows
        for offset, token in enumerate(np.frombuffer(row.ids, "<u4").tolist())
    ]
    (common_id,), counts = reference_token_ids(WORDS, "the"), Counter(
        token[3] for token in tokens
    )
    assert dict(store.count([1, common_id, 60_000]).collect()) == {
        1: counts[1],
        common_id: counts[common_id],
        60_000: 0,
    }
    assert sorted(collect_rows(store.occurrences(common_id))) == [
        token[:3] for token in tokens if token[3] == common_id
    ]
    assert (
        sorted(collect_rows(store.tokens_at([-1, *range(0, len(tokens) + 200, 97)])))
        == tokens[::97]
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_shards(docs, path, vocabulary_file(WORDS), 1)


@pytest.mark.parametrize("seed", range(20))
def test_joined_encodings_match_naive_bpe_for_random_ranks(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)
    )
    ranks = {token: rank for rank, token in enumerate([b"a", b"b", *tokens])}
    monoid = MergeMonoid(ranks)
    for _ in range(60):
        data = bytes(rng.choices(b"aab", k=rng.randint(0, 60)))
        parts = [bytes([byte]) for byte in data]
        while merge_candidates := [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(zip(parts, parts[1:]))
            if a + b in ranks
        ]:
            _, i = min(merge_candidates)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        split_index = rng.randint(0, len(data))
        assert (
            monoid.encode(data)
            == monoid.join(
                monoid.encode(data[:split_index]), monoid.encode(data[split_index:])
            )
            == tuple(parts)
        )


def test_byte_pair_codec_matches_tiktoken_and_round_trips(spark):
    rows = edge_case_rows()
    codec = BytePairCodec(spark, vocabulary_file(RANKS))
    encoded_df = codec.encode(documents(spark, rows))
    expected = Counter(
        (doc_id, *rank_encoding().encode_ordinary(text or "")) for doc_id, text in rows
    )
    assert Counter((row.doc_id, *row.ids) for row in encoded_df.collect()) == expected
    assert Counter(collect_rows(codec.decode(encoded_df))) == Counter(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    )
    invalid_df = spark.createDataFrame(
        [(1, None), (2, [None]), (3, [99_999]), (4, [-1])],
        "doc_id long, ids array<int>",
    )
    assert [row.decoded for row in codec.decode(invalid_df).collect()] == [None] * 4


def test_empty_input_returns_no_rows(spark, tmp_path):
    empty_df = documents(spark, [])
    assert pack_documents(empty_df, vocabulary_file(BYTES), 0).collect() == []
    assert (
        write_token_shards(empty_df, str(tmp_path / "store"), vocabulary_file(WORDS), 1)
        .documents()
        .collect()
        == []
    )
    assert (
        BytePairCodec(spark, vocabulary_file(RANKS)).round_trip(empty_df).collect()
        == []
    )


def test_query_checksums_match_reference_on_sample_documents(spark, small_dir):
    expected_packed = []
    expected_stored = []
    expected_round_trip = []
    start = 0
    for doc_id, text, *_ in sorted(
        queries.read_table(spark, small_dir, "documents").collect()
    ):
        ids = [*reference_token_ids(BYTES, text), 0]
        expected_packed += [
            (doc_id, offset, zlib.crc32(pack_token_ids(ids[offset : offset + 1024])))
            for offset in range(0, len(ids), 1024)
        ]
        ids = [*reference_token_ids(WORDS, text), 1]
        expected_stored.append(
            (doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids)))
        )
        start += len(ids)
        ids = rank_encoding().encode_ordinary(text)
        digests = [
            sha256(line.encode()).hexdigest()
            for line in (" ".join(map(str, ids)), text)
        ]
        expected_round_trip.append((doc_id, len(ids), *digests))
    assert (
        sorted(
            collect_rows(
                queries.packed_sequences(spark, small_dir).select(
                    "doc_id", "start", "ids_crc32"
                )
            )
        )
        == expected_packed
    )
    assert (
        sorted(collect_rows(queries.wavelet_token_shards(spark, small_dir)))
        == expected_stored
    )
    assert (
        sorted(collect_rows(queries.bpe_round_trip(spark, small_dir)))
        == expected_round_trip
    )
