"""Executor-side steps of the suffix sort: select suffixes, sort them into runs, and detect duplicates.

A *window* is a substring of the minimum duplicate length. Its *anchor* is its minimizer: among the positions that
leave room for a 20-byte *core*, the one where the following bytes have the smallest hash. The anchor depends only on
the window's content, so equal windows have equal anchors and cores, and about 40 overlapping windows share one anchor.
Only suffixes that start at anchors are sorted. Each entry extends to the end of its last window and stores its *lead*,
the bytes from the start of its first window up to the anchor. Every window is therefore fully contained in exactly one
entry, and equal windows belong to entries with equal cores, which sort together. Hashes are only used to select
anchors; duplicates are confirmed by comparing bytes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from stratafill.llm.arrays import concat_ranges, flatten_binary, lengths_to_offsets
from stratafill.llm.string_merge import (
    common_prefixes,
    front_decode,
    front_encode,
    merge_runs,
)

RUNS = "task int, numbers binary, tails binary, leads binary, settled binary"
DEALT_SPANS = "task int, packed array<long>"
SPANS = "order long, version long, spans array<struct<start: long, end: long>>"

_CORE_BYTES = 20
_WINDOWS_AT_ONCE = 1 << 15
_ENTRIES_AT_ONCE = 1 << 12
LONGEST_WINDOW = (1 << 15) - 1
# 2^64 divided by the golden ratio, the standard multiplier for multiplicative hashing.
_MIXER = np.uint64(0x9E3779B97F4A7C15)


def core_bytes(window: int) -> int:
    """Return the core length: the minimum common prefix of the entries of two equal windows."""
    return min(_CORE_BYTES, window - 1)


class SuffixEntries(NamedTuple):
    """Selected suffixes, each with its text index and the block offsets of its first window, last window and anchor."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray

    def take(self, indexer: np.ndarray) -> SuffixEntries:
        """Select entries by index array or boolean mask."""
        return SuffixEntries(*(field[indexer] for field in self))

    @classmethod
    def join(cls, parts: Sequence[SuffixEntries]) -> SuffixEntries:
        """Concatenate several sets of entries."""
        return cls(*map(np.concatenate, zip(*parts, strict=True)))


class TextBlock:
    """A buffer of concatenated texts, padded so that a window can be read at any position."""

    def __init__(self, texts: pa.Array, window: int):
        data, offsets = flatten_binary(texts)
        self.window = window
        self.core = core_bytes(window)
        self.offsets = offsets + window
        self._data = np.pad(data, (window, 2 * window + 8))
        self._eight_bytes = np.ndarray(
            len(self._data) - 7, "<u8", self._data, strides=1
        )

    def read(self, positions: np.ndarray, width: int) -> np.ndarray:
        """Read ``width`` bytes at each position into a matrix with one row per position."""
        return sliding_window_view(self._data, width)[positions]

    def entries(self) -> Iterator[SuffixEntries]:
        """Yield the suffixes at all anchors, processing a bounded number of windows at a time."""
        n_candidates = self.window - self.core + 1
        multiplier = _MIXER << np.uint64(8 * max(0, 8 - self.core))
        for start in range(
            self.offsets[0], self.offsets[-1] - self.window + 1, _WINDOWS_AT_ONCE
        ):
            n_windows = min(
                _WINDOWS_AT_ONCE, self.offsets[-1] - self.window + 1 - start
            )
            hashes = (
                self._eight_bytes[start : start + n_windows + n_candidates - 1]
                * multiplier
            )
            # Pack the position into the low 16 bits so the minimum also gives the argmin, leftmost on ties.
            packed_hashes = hashes.view("<u4")[1::2] & 0xFFFF0000 | np.arange(
                len(hashes), dtype=np.uint32
            )
            minimizers = _sliding_minimum(packed_hashes, n_candidates)
            first = np.flatnonzero(
                np.concatenate(([True], minimizers[1:] != minimizers[:-1]))
            )
            last = np.append(first[1:], n_windows) - 1
            anchor = start + (minimizers[first] & 0xFFFF).astype(np.int64)
            text_index = np.searchsorted(self.offsets, anchor, side="right") - 1
            first = np.maximum(start + first, self.offsets[text_index])
            last = np.minimum(start + last, self.offsets[text_index + 1] - self.window)
            yield SuffixEntries(text_index, first, last, anchor).take(first <= last)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


@dataclass(frozen=True)
class Routing:
    """Partitioning scheme that assigns each suffix to a bucket, and therefore to a merge task.

    Attributes:
        hot_cores: Sorted cores shared by too many distinct entries to fit in one bucket.
        splitters: Sorted range boundaries. Each key starts a new bucket.
        n_arrays: The number of independent suffix arrays that keys are hash-partitioned across. Greater than 1 when
            the corpus needs more buckets than a single list of splitters provides.
    """

    hot_cores: np.ndarray
    splitters: np.ndarray
    n_arrays: int = 1

    def keys(
        self, block: TextBlock, entries: SuffixEntries
    ) -> tuple[SuffixEntries, np.ndarray]:
        """Return the entries to sort and their partition keys, which are normally their cores.

        To reduce skew, an entry with a hot core is expanded into one entry per window, keyed by the whole window.
        Equal windows still share a bucket, while different ones can spread across buckets.
        """
        keys = _as_strings(block.read(entries.anchor, block.core))
        is_hot = np.searchsorted(self.hot_cores, keys, side="right") > np.searchsorted(
            self.hot_cores, keys
        )
        if not is_hot.any():
            return entries, keys
        hot_entries = entries.take(is_hot)
        n_windows = hot_entries.last - hot_entries.first + 1
        starts = np.repeat(hot_entries.first, n_windows) + concat_ranges(n_windows)
        window_entries = SuffixEntries(
            np.repeat(hot_entries.text, n_windows), starts, starts, starts
        )
        window_keys = _as_strings(block.read(starts, block.window))
        return SuffixEntries.join(
            [entries.take(~is_hot), window_entries]
        ), np.concatenate((keys[~is_hot], window_keys))

    def buckets(self, keys: np.ndarray) -> np.ndarray:
        """Return the bucket id for each key."""
        array_ids = (
            np.fromiter(map(zlib.crc32, keys.tolist()), np.int64, len(keys))
            % self.n_arrays
        )
        return array_ids * (len(self.splitters) + 1) + np.searchsorted(
            self.splitters, keys, side="right"
        )

    @property
    def n_buckets(self) -> int:
        """The total number of buckets. Bucket ids start at 0."""
        return self.n_arrays * (len(self.splitters) + 1)


class ShuffleStage(NamedTuple):
    """One shuffle pass: each range of ``span`` adjacent buckets maps to ``span`` tasks, and ``sender`` selects one.

    The final pass has a span of 1, so each bucket ends up in its own task.
    """

    n_tasks: int
    span: int
    sender: int

    def tasks(self, buckets: np.ndarray) -> np.ndarray:
        """Return the target task for this sender's entries in each bucket."""
        return buckets // self.span * self.span + self.sender % self.span


def build_sorted_runs(
    block: TextBlock,
    doc_keys: np.ndarray,
    routing: Routing,
    entries_per_sort: int,
    stage: ShuffleStage,
) -> Iterator[pa.RecordBatch]:
    """Sort a block's suffixes, about ``entries_per_sort`` at a time, into one front-coded run per target task.

    ``doc_keys`` has one ``(order, version)`` column per text, which identifies the document and defines its ordering.
    """
    origins = np.vstack((doc_keys, np.zeros_like(doc_keys[0])))
    known_spans = np.empty((4, 0), np.int64)
    buffered, buckets, n_buffered = [], [], 0
    for chunk in block.entries():
        entries, keys = routing.keys(block, chunk)
        buffered.append(entries)
        buckets.append(routing.buckets(keys))
        n_buffered += len(keys)
        if n_buffered >= entries_per_sort:
            yield _encode_runs(
                block,
                origins,
                SuffixEntries.join(buffered),
                np.concatenate(buckets),
                known_spans,
                stage,
            )
            buffered, buckets, n_buffered = [], [], 0
    if n_buffered:
        yield _encode_runs(
            block,
            origins,
            SuffixEntries.join(buffered),
            np.concatenate(buckets),
            known_spans,
            stage,
        )


def repartition_runs(
    runs: pa.Table, window: int, n_tasks: int, bucket_span: int
) -> pa.Table:
    """Combine a task's input runs and repartition them for a shuffle pass with a smaller ``bucket_span``."""
    decoded = _DecodedRuns.of(runs)
    leads = _split_at_offsets(decoded.leads, lengths_to_offsets(decoded.lead_lengths))
    block = TextBlock(
        pa.array(map(bytes.__add__, leads, decoded.suffixes), pa.binary()), window
    )
    first = block.offsets[:-1]
    entries = SuffixEntries(
        np.arange(len(first)),
        first,
        block.offsets[1:] - window,
        first + decoded.lead_lengths,
    )
    origins = np.vstack((decoded.places[:2], decoded.places[2] - decoded.lead_lengths))
    stage = ShuffleStage(n_tasks, bucket_span, runs["task"][0].as_py())
    return pa.Table.from_batches(
        [_encode_runs(block, origins, entries, decoded.buckets, decoded.settled, stage)]
    )


def merge_bucket(runs: pa.Table, window: int) -> np.ndarray:
    """Merge a bucket's runs and return one ``(order, version, start, end)`` column per duplicate span."""
    decoded = _DecodedRuns.of(runs)
    core = core_bytes(window)
    unique_indices, duplicate_spans = _deduplicate_entries(
        decoded, _filter_shared_core(decoded, np.arange(len(decoded.suffixes)), core)
    )
    spans = [decoded.settled, duplicate_spans]
    candidates = _filter_shared_core(decoded, unique_indices, core)
    if len(candidates):
        order, lcp = map(np.array, merge_runs(*decoded.thinned(candidates)))
        sorted_indices = candidates[order]
        leads = sliding_window_view(
            np.frombuffer(bytes(window - core) + decoded.leads, np.uint8), window - core
        )
        matches = _CoreMatches(
            decoded.places[:, sorted_indices],
            decoded.lengths[sorted_indices],
            lcp,
            leads[np.cumsum(decoded.lead_lengths)[sorted_indices], ::-1],
            decoded.lead_lengths[sorted_indices],
        )
        spans.append(_find_repeated_windows(matches, window))
    return np.hstack(spans)


def partition_spans(spans: np.ndarray, n_tasks: int) -> pa.Table:
    """Hash-partition the spans from ``merge_bucket`` by document key, packing them into one row per target task."""
    doc_hashes = (spans[0] ^ spans[1]).view(np.uint64) * _MIXER >> np.uint64(32)
    tasks = (doc_hashes % np.uint64(n_tasks)).astype(np.int32)
    target_tasks, counts = np.unique(tasks, return_counts=True)
    packed = pa.ListArray.from_arrays(
        lengths_to_offsets(4 * counts), spans[:, np.argsort(tasks)].T.ravel()
    )
    return pa.table([target_tasks, packed], ["task", "packed"])


def gather_spans(dealt: pa.Table) -> pa.Table:
    """Aggregate the output of ``partition_spans`` into one row per document, merging overlapping or adjacent spans."""
    spans = _merge_overlapping_spans(
        pc.list_flatten(dealt["packed"]).to_numpy().reshape(-1, 4).T
    )
    doc_starts = np.flatnonzero(
        np.append(True, (spans[:2, 1:] != spans[:2, :-1]).any(axis=0))
    )
    span_structs = pa.StructArray.from_arrays(
        [pa.array(bounds) for bounds in spans[2:]], ["start", "end"]
    )
    span_lists = pa.ListArray.from_arrays(
        np.append(doc_starts, len(span_structs)), span_structs
    )
    return pa.table([*spans[:2, doc_starts], span_lists], ["order", "version", "spans"])


def _filter_shared_core(
    decoded: _DecodedRuns, indices: np.ndarray, core: int
) -> np.ndarray:
    """Filter ``indices`` to entries that share a core. The rest cannot contain duplicates, so they skip the merge."""
    cores = pa.py_buffer(
        np.array(
            [decoded.suffixes[index] for index in indices.tolist()], f"S{core}"
        ).tobytes()
    )
    codes = (
        pa.Array.from_buffers(pa.binary(core), len(indices), [None, cores])
        .dictionary_encode()
        .indices.to_numpy()
    )
    return indices[np.bincount(codes)[codes] > 1]


def _deduplicate_entries(
    decoded: _DecodedRuns, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate identical entries across runs. Return the indices of the earliest and the spans of later copies."""
    ends = np.cumsum(decoded.lead_lengths)[indices]
    lead_lengths = decoded.lead_lengths[indices]
    bounds = zip(
        indices.tolist(), (ends - lead_lengths).tolist(), ends.tolist(), strict=True
    )
    texts = pa.array(
        [
            decoded.leads[start:end] + decoded.suffixes[index]
            for index, start, end in bounds
        ],
        pa.binary(),
    )
    codes = texts.dictionary_encode().indices.to_numpy()
    locations = decoded.places[:, indices]
    spans = np.vstack(
        (
            locations[:2],
            locations[2] - lead_lengths,
            locations[2] + decoded.lengths[indices],
        )
    )
    by_location = np.lexsort(spans[2::-1])
    earliest = by_location[np.unique(codes[by_location], return_index=True)[1]]
    return (
        indices[np.sort(earliest)],
        spans[:, (spans != spans[:, earliest[codes]]).any(axis=0)],
    )


def _encode_runs(
    block: TextBlock,
    origins: np.ndarray,
    entries: SuffixEntries,
    buckets: np.ndarray,
    known_spans: np.ndarray,
    stage: ShuffleStage,
) -> pa.RecordBatch:
    """Encode entries as one sorted, compressed run per target task.

    ``origins`` holds each text's document key and its start offset in that document. ``known_spans`` has the same
    layout as ``_DecodedRuns.settled``.

    Known duplicate spans are sent in a separate run with no entries, routed by their hash. Routing them with their
    entries would send every copy of a common passage to the same task.
    """
    tasks = stage.tasks(buckets)
    text_rank = np.argsort(np.lexsort(origins[::-1]))
    order = np.argsort(tasks << 32 | text_rank[entries.text], kind="stable")
    starts = np.unique(tasks[order], return_index=True)[1]
    # More buckets mean shorter runs. Batch short runs so that encoding them costs the same as one long run.
    split_points = starts[np.unique(starts // _ENTRIES_AT_ONCE, return_index=True)[1]]
    compress = zstandard.ZstdCompressor(level=1).compress
    runs = []
    spans = [known_spans]
    empty_frame = compress(b"")
    for chunk in np.split(order, split_points)[1:]:
        encoded, duplicates = _sort_and_front_encode(
            block, origins, entries.take(chunk), buckets[chunk], tasks[chunk]
        )
        runs += [(task, *map(compress, parts), empty_frame) for task, *parts in encoded]
        spans.append(duplicates)
    packed = _pack_numbers(_merge_overlapping_spans(np.hstack(spans)))
    runs.append(
        (
            zlib.crc32(packed) % stage.n_tasks,
            empty_frame,
            empty_frame,
            empty_frame,
            compress(packed),
        )
    )
    target_tasks, *parts = zip(*runs, strict=True)
    columns = [
        pa.array(target_tasks, pa.int32()),
        *(pa.array(part, pa.binary()) for part in parts),
    ]
    return pa.record_batch(columns, ["task", "numbers", "tails", "leads", "settled"])


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge each document's overlapping or adjacent spans by sorting starts and ends independently."""
    ends = spans[3, np.lexsort(spans[[3, 1, 0]])]
    spans = spans[:3, np.lexsort(spans[2::-1])]
    is_new_span = np.ones(len(ends), bool)
    is_new_span[1:] = (spans[:2, 1:] != spans[:2, :-1]).any(axis=0) | (
        spans[2, 1:] > ends[:-1]
    )
    return np.vstack((spans[:, is_new_span], ends[np.roll(is_new_span, -1)]))


def _sort_and_front_encode(
    block: TextBlock,
    origins: np.ndarray,
    entries: SuffixEntries,
    buckets: np.ndarray,
    tasks: np.ndarray,
) -> tuple[list[tuple[int, bytes, bytes, bytes]], np.ndarray]:
    """Sort and front-code entries into one run per task. Each task's entries must be ordered earliest first.

    Exact duplicates of an earlier entry are dropped from the run and returned as spans, so a passage costs one entry
    per run no matter how often it occurs.
    """
    lengths = np.stack(
        (entries.last + block.window - entries.anchor, entries.anchor - entries.first)
    )
    suffixes = _sort_key(block.read(entries.anchor, block.window), lengths[0])
    leads = _sort_key(block.read(entries.first, block.window - block.core), lengths[1])
    keys = _as_strings(np.hstack((_big_endian(tasks, 4), suffixes, leads)))
    unique_indices, codes = _factorize_keys(keys)

    locations = origins[:, entries.text]
    locations[2] += entries.anchor - block.offsets[entries.text]
    spans = np.vstack(
        (locations[:2], locations[2] - lengths[1], locations[2] + lengths[0])
    )
    is_duplicate = (locations != locations[:, unique_indices[codes]]).any(axis=0)
    suffixes = suffixes[unique_indices]
    leads = leads[unique_indices]
    lengths = lengths[:, unique_indices]
    target_tasks, starts = np.unique(tasks[unique_indices], return_index=True)
    lcp = common_prefixes(suffixes, lengths[0])
    lcp[starts] = 0

    metadata = np.vstack(
        (locations[:, unique_indices], buckets[unique_indices], lengths, lcp)
    )
    bounds = np.append(starts, len(unique_indices))
    runs = zip(
        target_tasks.tolist(),
        (
            _pack_numbers(metadata[:, start:end])
            for start, end in pairwise(bounds.tolist())
        ),
        _split_at_offsets(
            front_encode(suffixes, lengths[0], lcp),
            lengths_to_offsets(lengths[0] - lcp)[bounds],
        ),
        _split_at_offsets(
            front_encode(leads, lengths[1], np.zeros_like(lcp)),
            lengths_to_offsets(lengths[1])[bounds],
        ),
        strict=True,
    )
    return list(runs), spans[:, is_duplicate]


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct key, in sorted key order, and the dense rank of every key."""
    strings = pa.Array.from_buffers(
        pa.binary(keys.itemsize), len(keys), [None, pa.py_buffer(keys.view(np.uint8))]
    )
    order = pc.sort_indices(strings)
    sorted_keys = strings.take(order)
    order = order.to_numpy().astype(np.int64)
    is_first = np.append(
        True,
        pc.not_equal(sorted_keys[1:], sorted_keys[:-1]).to_numpy(zero_copy_only=False),
    )
    codes = np.empty_like(order)
    codes[order] = np.cumsum(is_first) - 1
    return order[is_first], codes


def _split_at_offsets(data: bytes, offsets: np.ndarray) -> list[bytes]:
    return [data[start:end] for start, end in pairwise(offsets.tolist())]


class _DecodedRuns(NamedTuple):
    """A task's input runs, decoded and concatenated.

    Attributes:
        places: One ``(order, version, anchor offset)`` column per entry, locating it in its document.
        settled: One ``(order, version, start, end)`` column per duplicate span found in an earlier stage.
    """

    places: np.ndarray
    buckets: np.ndarray
    lengths: np.ndarray
    lead_lengths: np.ndarray
    shared: np.ndarray
    suffixes: list[bytes]
    leads: bytes
    run_offsets: np.ndarray
    settled: np.ndarray

    @classmethod
    def of(cls, runs: pa.Table) -> _DecodedRuns:
        def decompress_column(name: str) -> Iterator[bytes]:
            return map(zstandard.ZstdDecompressor().decompress, runs[name].to_pylist())

        metadata = [_unpack_numbers(part, 7) for part in decompress_column("numbers")]
        known_spans = np.hstack(
            [
                _unpack_numbers(part, 4)
                for part in (b"", *filter(None, decompress_column("settled")))
            ]
        )
        stacked = np.hstack(metadata)
        offsets = lengths_to_offsets([part.shape[1] for part in metadata])
        # The first entry of each run has a longest common prefix (LCP) of 0, so all runs can be decoded in one call.
        *_, lengths, _, lcp = stacked
        suffixes = front_decode(b"".join(decompress_column("tails")), lengths, lcp)
        return cls(
            stacked[:3],
            *stacked[3:],
            suffixes,
            b"".join(decompress_column("leads")),
            offsets,
            known_spans,
        )

    def thinned(self, kept: np.ndarray) -> tuple[list[bytes], list[int], list[int]]:
        """Return the suffixes, LCP lengths and run offsets after filtering to the entry indices in ``kept``."""
        # The LCP of two entries is the minimum of the LCPs between them, which is 0 across a run boundary.
        lcp = np.minimum.reduceat(
            self.shared[: kept[-1] + 1], np.append(0, kept[:-1] + 1)
        )
        offsets = np.unique(np.searchsorted(kept, self.run_offsets))
        return (
            [self.suffixes[index] for index in kept.tolist()],
            lcp.tolist(),
            offsets.tolist(),
        )


class _CoreMatches(NamedTuple):
    """Entries that share a core with another entry, sorted by suffix, with their leads reversed."""

    places: np.ndarray
    lengths: np.ndarray
    shared: np.ndarray
    leads: np.ndarray
    lead_lengths: np.ndarray


def _find_repeated_windows(matches: _CoreMatches, window: int) -> np.ndarray:
    """Return the span covering each entry's windows that also occur earlier in the corpus.

    Two windows that start ``shift`` bytes before their anchors are equal if and only if the leads match on that many
    bytes and the suffixes match on the rest. An entry's windows all overlap in its core, so its duplicate windows
    form a single span.
    """
    n_entries = len(matches.shared)
    core = core_bytes(window)
    leads = _sort_key(matches.leads, matches.lead_lengths)
    by_lead = np.argsort(_as_strings(leads))
    lead_lcp = common_prefixes(leads[by_lead], matches.lead_lengths[by_lead])

    by_location = np.lexsort(matches.places[::-1])
    locations = matches.places[:, by_location]
    location_rank = lengths_to_offsets(
        (locations[:, 1:] != locations[:, :-1]).any(axis=0)
    )
    lead_rank = np.argsort(by_lead)[by_location]
    # A suffix or lead always has its maximum LCP with one of its two neighbours in sorted order.
    min_shift = (
        window
        - np.maximum(matches.shared, np.append(matches.shared[1:], 0))[by_location]
    )
    max_shift = np.maximum(lead_lcp, np.append(lead_lcp[1:], 0))[lead_rank]
    nearest = np.full(n_entries, window)
    farthest = np.full(n_entries, -1)
    for shift in range(window - core + 1):
        candidates = np.flatnonzero((min_shift <= shift) & (shift <= max_shift))
        if not len(candidates):
            continue
        suffix_codes = np.cumsum(matches.shared < window - shift)[
            by_location[candidates]
        ]
        lead_codes = np.cumsum(lead_lcp < shift)[lead_rank[candidates]]
        _, earliest, codes = np.unique(
            suffix_codes << 32 | lead_codes, return_index=True, return_inverse=True
        )
        duplicates = candidates[
            location_rank[candidates] > location_rank[candidates[earliest]][codes]
        ]
        nearest[duplicates], farthest[duplicates] = (
            np.minimum(nearest[duplicates], shift),
            shift,
        )
    return np.vstack(
        (locations[:2], locations[2] - farthest, locations[2] - nearest + window)
    )[:, farthest >= 0]


def _sort_key(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Zero-pad each string and append its length, preserving sort order even for strings containing zero bytes."""
    in_bounds = (
        np.arange(rows.shape[1], dtype=np.int16) < lengths.astype(np.int16)[:, None]
    )
    return np.hstack((rows * in_bounds.view(np.uint8), _big_endian(lengths, 2)))


def _big_endian(numbers: np.ndarray, width: int) -> np.ndarray:
    return numbers.astype(f">u{width}").view(np.uint8).reshape(-1, width)


def _as_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def _pack_numbers(numbers: np.ndarray) -> bytes:
    """Serialize an integer matrix with byte stream split encoding so that unused high bytes compress well."""
    return (
        np.ascontiguousarray(numbers, "<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
    )


def _unpack_numbers(packed: bytes, n_rows: int) -> np.ndarray:
    size = len(packed) // 8
    return (
        np.frombuffer(packed, np.uint8)
        .reshape(8, size)
        .T.copy()
        .view("<i8")
        .reshape(n_rows, size // n_rows)
    )
