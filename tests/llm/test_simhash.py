"""Test SimHash clustering and connected components against brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from stratafill.llm import queries
from stratafill.llm.components import connected_components
from stratafill.llm.simhash import (
    index_masks,
    find_near_duplicate_edges,
    group_by_simhash,
)
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import collect_rows


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(fingerprints, max_distance):
    """Map each fingerprint to its connected component, linking pairs within the given Hamming distance."""
    components = {fp: {fp} for fp in fingerprints}
    for left, right in combinations(list(components), 2):
        if (
            (left ^ right) % 2**64
        ).bit_count() <= max_distance and right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_clusters(rows):
    hashed_rows = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = find_connected_components([fp for _, fp in hashed_rows], 3)
    rows_with_id = [(doc_id, fp) for doc_id, fp in hashed_rows if doc_id is not None]
    return [
        (doc_id, doc_fp, min(i for i, fp in rows_with_id if fp in components[doc_fp]))
        for doc_id, doc_fp in hashed_rows
    ]


@pytest.mark.parametrize("distance", range(8))
def test_at_least_one_index_mask_excludes_all_changed_bytes(distance):
    masks = index_masks(distance)
    for changed_bytes in combinations(range(8), distance):
        assert any(
            mask & sum(0xFF << 8 * i for i in changed_bytes) == 0 for mask in masks
        )


@pytest.mark.parametrize(("distance", "tile_size"), [(3, 4), (5, 512)])
def test_index_preserves_connectivity_in_chains_and_dense_clusters(
    spark, distance, tile_size
):
    rng, fingerprints = random.Random(distance), []
    for _ in range(12):
        cluster = [rng.getrandbits(64) - 2**63]
        for _ in range(35):
            cluster.append(
                rng.choice(cluster[-3:])
                ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 6)))
            )
        fingerprints += cluster
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": sorted(set(fingerprints))})
    )
    expected = {
        fp: min(component)
        for fp, component in find_connected_components(fingerprints, distance).items()
        if fp != min(component)
    }
    assert sorted(
        connected_components(
            find_near_duplicate_edges(fingerprints_df, distance, tile_size)
        ).collect()
    ) == sorted(expected.items())


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(1).sample(range(64), 64)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (999, leaf) for leaf in range(100, 200)
    ]
    roots = connected_components(spark.createDataFrame(edges, "node long, root long"))
    assert dict(roots.collect()) == dict.fromkeys(range(1, 64), 0) | dict.fromkeys(
        [*range(101, 200), 999], 100
    )


def test_clusters_match_brute_force_on_edge_cases_and_near_duplicates(spark):
    base_text = generate_text(9, 600)
    rows = (
        edge_case_rows()
        + [(200 - n, f"{base_text} {generate_text(n, n % 4)}") for n in range(30)]
        + [(300, base_text.upper())]
    )
    result = group_by_simhash(documents(spark, rows)).collect()
    actual = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result
    )
    assert actual == Counter(brute_force_clusters(rows))
    assert {row.doc_id for row in result if row.is_first} == {
        row.component_id for row in result
    }


def test_empty_input_returns_no_rows(spark):
    assert group_by_simhash(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_documents(spark, small_dir):
    rows = collect_rows(
        queries.read_table(spark, small_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in brute_force_clusters(rows)
    ]
    assert sorted(
        collect_rows(queries.simhash_near_duplicates(spark, small_dir))
    ) == sorted(expected)
