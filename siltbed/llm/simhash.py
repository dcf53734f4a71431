"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) of word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltbed.llm.batches import (
    WHITE_SPACE,
    TokenizedTexts,
    segment_offsets,
    enumerate_segments,
    apply_text_kernel,
    segment_sums,
    utf8_bytes,
)
from siltbed.llm.frames import document_key, pack_row, unpack_row
from siltbed.llm.hamming_trie import find_spanning_edges
from siltbed.operators.dedupe import first_per_key
from siltbed.operators.key_filter import USEFUL_KEYS, KeyFilter
from siltbed.operators.linking import find_connected_components
from siltbed.operators.skew import join_totals
from siltbed.runtime import stored

SEED = 42


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `fingerprint`, `component_id`, `component_size` and `kept` for each input row.

    Documents whose fingerprints are within Hamming distance `max_distance` are linked into connected components.
    `component_id` is the smallest id in the component, and `kept` marks that document. Fingerprints are
    deduplicated before the search, so exact duplicates add no search cost.

    Null texts and texts with no words have fingerprint 0, which is matched like any other. Null ids sort last, and
    ties on id go to the smallest `text_hash`. Duplicate rows get identical results. Other columns are ignored.
    """
    fingerprinted = stored(
        docs.select(
            document_key().alias("key"), fingerprint(shingle_words).alias("fingerprint")
        )
    )
    fingerprint_groups = stored(
        fingerprinted.groupBy("fingerprint").agg(
            F.expr("min(struct(key.doc_id IS NULL AS unnamed, key)) AS first"),
            F.count("*").alias("copies"),
        )
    )
    root_edges = find_connected_components(
        find_spanning_edges(fingerprint_groups, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = stored(
        fingerprint_groups.join(root_edges, "fingerprint", "left")
        .withColumn("root", F.coalesce("other", "fingerprint"))
        .drop("other")
    )
    # Most documents form singleton components, which are excluded from the next two steps.
    components = stored(
        with_roots.groupBy("root")
        .agg(F.expr("min(first).key AS keeper"), F.sum("copies").alias("size"))
        .filter("size > 1")
    )
    fingerprint_components = stored(
        join_totals(with_roots.drop("first"), components, ["root"], "size")
    )
    return join_totals(
        fingerprinted, fingerprint_components, ["fingerprint"], "copies", "left"
    ).selectExpr(
        "key.*",
        "fingerprint",
        "coalesce(keeper, key).doc_id AS component_id",
        "coalesce(size, 1) AS component_size",
        "coalesce(keeper, key) = key AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate `docs` to exactly one `kept` row per `find_near_duplicates` component, preserving all columns.

    Most texts have no duplicate. A bounded-size bitmap filter lets them skip the shuffle, unless there are too
    many duplicate keys to fit in it.
    """
    duplicates = find_near_duplicates(docs, shingle_words, max_distance).filter(
        "component_size > 1"
    )
    duplicate_keys = stored(
        duplicates.select(
            F.struct("doc_id", "text_hash").alias("key"), "kept"
        ).distinct()
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        unique_rows = first_per_key(df, ["key"], ["xxhash64(CAST(row AS STRING))"])
        return unpack_row(
            unique_rows.join(duplicate_keys, "key", "left").filter("kept IS NOT FALSE")
        )

    packed = pack_row(docs, key=document_key())
    if duplicate_keys.count() > USEFUL_KEYS:
        return deduplicate(packed)
    duplicate_filter = KeyFilter.of(duplicate_keys, ["key"])
    return unpack_row(duplicate_filter.stopped(packed)).union(
        deduplicate(duplicate_filter.passing(packed))
    )


def fingerprint(shingle_words: int = 4) -> Column:
    """Return the SimHash of `text` as a BIGINT. A bit is set if it is set in over half of the shingle hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle is `shingle_words` words joined by spaces, or
    all the words if there are fewer, and is hashed with XXH64. Repeated shingles count each time.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return apply_text_kernel(
        lambda texts: [_majority_bits(*_shingle_hashes(texts, shingle_words))],
        "bits BIGINT",
    )["bits"]


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles and the shingle count of each text."""
    words = TokenizedTexts.of(pc.ascii_lower(texts), WHITE_SPACE)
    word_bytes, word_bounds = utf8_bytes(words.values)
    joined_bytes = np.insert(word_bytes, word_bounds[1:], ord(" ")).tobytes()
    word_starts = word_bounds + np.arange(len(word_bounds))

    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_indices, positions = enumerate_segments(shingle_counts)
    shingle_starts = words.bounds[text_indices] + positions
    shingle_ends = np.minimum(
        shingle_starts + shingle_words, words.bounds[text_indices + 1]
    )
    spans = zip(
        word_starts[shingle_starts].tolist(), (word_starts[shingle_ends] - 1).tolist()
    )
    digest = xxhash.xxh64_intdigest
    return (
        np.array(
            [digest(joined_bytes[start:end], SEED) for start, end in spans], np.uint64
        ).view(np.int64),
        shingle_counts,
    )


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    bounds = segment_offsets(counts)
    bits = np.zeros(len(counts), np.int64)
    for bit in range(64):
        bits |= (2 * segment_sums(hashes >> bit & 1, bounds) > counts).astype(
            np.int64
        ) << bit
    return bits
