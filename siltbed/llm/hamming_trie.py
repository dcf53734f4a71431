"""A self-join of 64-bit fingerprints on Hamming distance, by traversing pairs of binary trie nodes.

The traversal descends two nodes together, counts their differing bits, and prunes the pair once the count exceeds
the maximum distance. A single trie over all fingerprints would prune nothing near the root, where few bits have been
compared, and could not be distributed. Instead, the bits are split into more blocks than the maximum distance, so a
close pair must match exactly on some blocks. One trie is built per combination of such blocks, using them as its
prefix. Prefixes must match exactly, so the subtries below them are independent and Spark distributes them across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from siltbed.functions.literals import array_literal
from siltbed.llm.batches import split_by_size
from siltbed.operators.skew import join_totals
from siltbed.runtime import stored

SLICE_LEAVES, MAX_SLICE_LEAVES = 2048, 500_000

# The trie prefix is widened, up to this many blocks, until unrelated fingerprints yield subtries this small.
_MAX_TOP_BLOCKS, _TYPICAL_LEAVES = 4, 128
_LEAVES_AT_ONCE, _PAIRS_AT_ONCE = 1 << 14, 1 << 17


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, slice_leaves: int = SLICE_LEAVES
) -> DataFrame:
    """Return edges (`node`, `other`) with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` must have distinct values in the BIGINT column `fingerprint`, and is read several times. Each
    subtrie emits fewer edges than it has leaves, rather than every close pair. A skewed subtrie with more than
    `slice_leaves` leaves, such as a large cluster of near-duplicates, is split into slices. Each pair of slices is
    traversed as one trie, so no connection is lost. Slice count and size both grow with the square root of the
    subtrie size, with the slice size capped at `MAX_SLICE_LEAVES`.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be between 0 and 63 bits")
    masks = array_literal(top_masks(fingerprints.count(), max_distance), LongType())
    leaves = fingerprints.selectExpr(
        "fingerprint", f"posexplode({masks}) AS (trie, mask)"
    ).selectExpr("trie", "fingerprint & mask AS top", "fingerprint")
    skewed_keys = stored(
        leaves.groupBy("trie", "top").count().filter(F.col("count") > slice_leaves)
    )
    num_slices_sql = f"greatest(ceil(sqrt(count / {slice_leaves})), ceil(count / {MAX_SLICE_LEAVES}), 1)"
    subtries = (
        join_totals(leaves, skewed_keys, ["trie", "top"], "count", "left")
        .withColumn("slices", F.expr(num_slices_sql))
        .withColumn("own", F.expr("pmod(xxhash64(fingerprint), slices)"))
        .withColumn("partner", F.expr("explode(sequence(0, slices - 1))"))
        .filter("partner <> own OR slices = 1")
        .groupBy("trie", "top", F.least("own", "partner"), F.greatest("own", "partner"))
        .agg(F.collect_list("fingerprint").alias("leaves"))
        .filter("size(leaves) > 1")
        .select("leaves")
    )

    def traverse_subtries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_by_size(
                pc.list_value_length(batch["leaves"]).to_numpy(), _LEAVES_AT_ONCE
            ):
                yield pa.record_batch(
                    list(TrieForest(batch["leaves"][chunk]).links(max_distance)),
                    ["node", "other"],
                )

    return subtries.mapInArrow(traverse_subtries, "node BIGINT, other BIGINT")


def top_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return each trie's prefix as a signed bitmask. Any `max_distance` bits are disjoint from at least one mask."""
    prefix_blocks = 1
    while (
        prefix_blocks < _MAX_TOP_BLOCKS
        and num_fingerprints >> (64 * prefix_blocks // (prefix_blocks + max_distance))
        > _TYPICAL_LEAVES
    ):
        prefix_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(first_bit, 64, prefix_blocks + max_distance))
        for first_bit in range(prefix_blocks + max_distance)
    ]
    return (
        np.array(
            [sum(masks) for masks in combinations(block_masks, prefix_blocks)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


class TrieForest:
    """One path-compressed binary trie per list of fingerprints, stored in shared arrays.

    Leaves come first, in sorted order. Node `len(leaves) + i` is the internal node between leaves i and i + 1. Each
    node stores its `first` and `last` leaf, and `open`, a mask of the bits that vary among its leaves.
    """

    def __init__(self, fingerprint_lists: pa.ListArray):
        values = fingerprint_lists.flatten().to_numpy().view(np.uint64)
        trie_ids = np.repeat(
            np.arange(len(fingerprint_lists)),
            pc.list_value_length(fingerprint_lists).to_numpy(),
        )
        self.leaves = values[np.lexsort((values, trie_ids))]
        num_leaves = len(values)
        self.first = np.tile(np.arange(num_leaves), 2)
        self.last = np.tile(np.arange(num_leaves), 2)
        self.open = np.zeros(2 * num_leaves, np.uint64)
        self.children = np.zeros((2, 2 * num_leaves), np.int64)

        adjacent_xor = np.where(
            trie_ids[1:] == trie_ids[:-1], self.leaves[1:] ^ self.leaves[:-1], 0
        )
        self.forks = num_leaves + np.flatnonzero(adjacent_xor)
        node_by_first_leaf = np.arange(num_leaves)
        node_by_last_leaf = np.arange(num_leaves)
        for bit in range(64):
            split_idx = np.flatnonzero(adjacent_xor >> bit == 1)
            parent = num_leaves + split_idx
            left = node_by_last_leaf[split_idx]
            right = node_by_first_leaf[split_idx + 1]
            self.children[:, parent] = left, right
            self.open[parent] = (
                self.open[left] | self.open[right] | adjacent_xor[split_idx]
            )
            self.first[parent], self.last[parent] = self.first[left], self.last[right]
            node_by_first_leaf[self.first[parent]] = node_by_last_leaf[
                self.last[parent]
            ] = parent

    def links(self, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Connect leaves within `max_distance`, and return edges to each component's first leaf from its other leaves.

        The traversal starts from the two children of every internal node, lowest nodes first, and runs depth-first
        to bound memory. It skips node pairs whose leaves are already connected, so a dense cluster costs far less
        than enumerating its close pairs.
        """
        # Each leaf's union-find root, and an id for each run of consecutive leaves with the same root.
        roots = np.arange(len(self.leaves))
        run_ids = np.arange(len(self.leaves))
        stack = [self.children[:, self.forks[np.argsort(self.open[self.forks])[::-1]]]]
        while stack:
            pairs = stack.pop()
            if pairs.shape[1] > _PAIRS_AT_ONCE:
                stack += np.array_split(pairs, 2, axis=1)
                continue
            first_leaf = self.first[pairs]
            varying_bits = self.open[pairs]
            unresolved_bits = varying_bits[0] | varying_bits[1]
            min_distance = np.bitwise_count(
                (self.leaves[first_leaf[0]] ^ self.leaves[first_leaf[1]])
                & ~unresolved_bits
            )
            all_close = min_distance + np.bitwise_count(unresolved_bits) <= max_distance
            roots_differ = roots[first_leaf[0]] != roots[first_leaf[1]]
            may_link = roots_differ | (
                run_ids[first_leaf] != run_ids[self.last[pairs]]
            ).any(axis=0)
            if (all_close & roots_differ).any():
                roots = _union_sets(roots, *first_leaf[:, all_close & roots_differ])
                run_ids = np.cumsum(np.diff(roots, prepend=0) != 0)

            should_descend = (min_distance <= max_distance) & ~all_close & may_link
            higher_nodes, lower_nodes = np.where(
                varying_bits[0] >= varying_bits[1], pairs, pairs[::-1]
            )[:, should_descend]
            if len(higher_nodes):
                stack.append(
                    np.stack(
                        [
                            self.children[:, higher_nodes].T.ravel(),
                            np.repeat(lower_nodes, 2),
                        ]
                    )
                )
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        return self.leaves[non_roots].view(np.int64), self.leaves[
            roots[non_roots]
        ].view(np.int64)


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each (`left`, `right`) pair and return each element's root, the smallest member of its set."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
