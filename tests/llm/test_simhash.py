"""Tests for SimHash fingerprints and connected components, checked against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from siltbed.llm import hamming_trie, simhash
from siltbed.llm.hamming_trie import TrieForest, find_spanning_edges, top_masks
from siltbed.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    blank_separated,
    make_documents_df,
    generate_text,
    make_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df


def signed(bits):
    return (bits + 2**63) % 2**64 - 2**63


def reference_fingerprint(text, shingle_size=4):
    words = blank_separated(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return signed(
        int(
            "0"
            + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
            2,
        )
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def components_by_hand(fingerprints, max_distance):
    edges = (
        pair
        for pair in combinations(set(fingerprints), 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    )
    return reference_components(fingerprints, edges)


def generate_clustered_fingerprints(seed, count):
    """Generate fingerprints that form chains and dense clusters, mostly by flipping a few bits of an earlier one."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flipped_bits = rng.sample(
            rng.choice([range(64), range(52, 64)]), rng.randint(1, 7)
        )
        fingerprints.append(
            rng.choice([*fingerprints, rng.getrandbits(64)])
            ^ sum(1 << bit for bit in flipped_bits)
        )
    return sorted(set(map(signed, fingerprints)))


@pytest.mark.parametrize("distance", [0, 1, 4, 9])
@pytest.mark.parametrize("pairs_at_once", [50, 10**6])
def test_traversal_matches_brute_force_components_without_cross_trie_edges(
    monkeypatch, distance, pairs_at_once
):
    monkeypatch.setattr(hamming_trie, "_PAIRS_AT_ONCE", pairs_at_once)
    fingerprint_lists = [
        generate_clustered_fingerprints(seed, count)
        for seed, count in enumerate([500, 3, 60])
    ] + [[5]]
    forest_edges = set(zip(*TrieForest(pa.array(fingerprint_lists)).links(distance)))
    edges_per_trie = [
        set(zip(*TrieForest(pa.array([fingerprints])).links(distance)))
        for fingerprints in fingerprint_lists
    ]
    assert forest_edges == set().union(*edges_per_trie)
    for fingerprints, edges in zip(fingerprint_lists, edges_per_trie):
        assert len(edges) < len(fingerprints) and reference_components(
            fingerprints, edges
        ) == components_by_hand(fingerprints, distance)


@pytest.mark.parametrize("count", [10, 10**6, 10**9, 10**11])
def test_four_bit_flips_leave_at_least_one_trie_prefix_unchanged(count):
    masks = np.array(top_masks(count, 4)).view(np.uint64)
    bit_flips = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(0, 64, 3), 4)],
        np.uint64,
    )
    assert ((bit_flips[:, None] & masks) == 0).any(axis=1).all()


@pytest.mark.parametrize("slice_leaves", [2, 10_000])
def test_slicing_large_subtries_preserves_connected_components(spark, slice_leaves):
    fingerprints = generate_clustered_fingerprints(7, 700)
    edges = find_spanning_edges(
        create_df("fingerprint BIGINT", zip(fingerprints)), 4, slice_leaves
    ).collect()
    assert reference_components(fingerprints, edges) == components_by_hand(
        fingerprints, 4
    )


def test_fingerprints_and_components_match_reference(spark, monkeypatch):
    near_duplicates = [
        f"{generate_text(cluster, 900)} {generate_text(variant, variant)}"
        for cluster in range(4)
        for variant in range(12)
    ]
    rows = EDGE_CASE_ROWS + [
        (100 + doc_id, *row)
        for doc_id, *row in make_rows(near_duplicates + [generate_text("hot")] * 30)
    ]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    components = components_by_hand(fingerprints, 4)
    assert any(len(component) > 3 for component in components.values())

    expected = []
    for row, fingerprint in zip(rows, fingerprints):
        member_ids = [
            other_row[0]
            for other_row, other_fingerprint in zip(rows, fingerprints)
            if other_fingerprint in components[fingerprint]
        ]
        expected.append(
            (
                row[0],
                fingerprint,
                min(set(member_ids) - {None}, default=None),
                len(member_ids),
            )
        )
    docs = with_conflicting_columns(make_documents_df(rows))
    assert to_multiset(
        find_near_duplicates(docs).drop("text_hash", "kept")
    ) == to_multiset(expected)

    for bitmap_capacity in (0, 1000):
        monkeypatch.setattr(simhash, "USEFUL_KEYS", bitmap_capacity)
        deduplicated_df = drop_near_duplicates(docs)
        assert deduplicated_df.columns == docs.columns
        assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
            {components[row[1]]: (row[2],) for row in expected}.values()
        )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df([])).collect() == []
