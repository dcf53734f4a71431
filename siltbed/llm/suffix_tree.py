"""Language-model scoring with a probabilistic suffix tree over words.

The tree follows Ron, Singer and Tishby, "The Power of Amnesia" (1996). It is grown a word at a time from the
contexts that are frequent enough, and retains those whose next-word distribution diverges from that of their
suffix. Each token is then predicted by the longest retained suffix of the words before it.

The tree is built, pruned and stored as DataFrames. Each sequence has a `lift`, defined so that a text's score is its
root (unigram) score plus the lifts of all sequences in the text. Sequences with a relative frequency of at least
`min_frequency` (at most 1 / `min_frequency` per length) would be hot join keys, so they are broadcast with the
tasks. The rest are packed into shuffle blocks and joined. Scores are the same either way.

Text is split on ASCII whitespace, with A-Z lowercased, and one end token is appended to each text. The end token
is the empty string, and also serves as the context of a text's first word. A sequence is represented as its tokens
joined by single spaces.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltbed.llm.batches import (
    TokenizedTexts,
    segment_offsets,
    index_in,
    apply_text_kernel,
    pieces,
    segment_sums,
)
from siltbed.llm.coded_words import ENCODED_COLUMNS, END, EncodedWords, to_binary
from siltbed.llm.sequences import (
    SequenceBloomFilter,
    find_frequent_sequences,
    join_and_sum_sequences,
)
from siltbed.runtime import Workspace, release_shuffle_files, stored

# Additive smoothing for counts at the root, and absolute discounting for counts in all other states.
PSEUDO_COUNT, DISCOUNT = 0.1, 0.75
# Sequences containing a longer word are joined regardless of frequency, which bounds the broadcast size in bytes.
MAX_SYMBOL_BYTES = 64
# Maximum 64-bit blocks per Bloom filter. A fuller filter passes more false positives to the exact count or join.
MAX_FILTER_BLOCKS = 1 << 22

_CHUNKS_PER_AGGREGATION = 16
# The alphabet is indexed once per chunk, so use larger chunks than usual to amortize the cost.
_ENCODING_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class TreeLevel:
    """One broadcast level: `retained` flags for the contexts of one length, and the sequences one word longer.

    A sequence's key is its context id times the alphabet size, plus its last symbol. Its index in `keys` is its
    context id at the next level.
    """

    keys: np.ndarray
    lifts: np.ndarray
    retained: np.ndarray


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted model. `alphabet` and `levels` are broadcast; `joined` holds the rest (`key`, `length`, `n`, `lift`)."""

    joined: DataFrame
    joined_filter: SequenceBloomFilter
    depth: int
    train_tokens: int
    distinct_tokens: int
    alphabet: pa.Array
    symbol_counts: np.ndarray
    symbol_lifts: np.ndarray
    levels: Sequence[TreeLevel]

    @staticmethod
    def fit(
        docs: DataFrame,
        max_depth: int = 3,
        min_frequency: float = 1e-6,
        min_count: int = 5,
        min_divergence: float = 0.01,
    ) -> SuffixTreeModel:
        """Fit on the `text` column of `docs`: one pass to count words, one to encode them and one per length.

        A sequence is frequent if it occurs at least `min_count` times, regardless of corpus size. It is counted
        only if both its prefix and its suffix may be frequent, which never misses a frequent sequence. A context is
        retained if its KL divergence from its suffix is at least `min_divergence` nats and outweighs its Bayesian
        information criterion penalty, or if it is a suffix of a retained context. `min_frequency` does not affect
        scores.

        Null texts are treated as empty, and duplicate rows count each time. If `docs` is empty, the model gives
        every text probability 1.
        """
        spark = docs.sparkSession
        texts = docs.select(F.col("text").cast("string"))
        with Workspace(spark) as workspace:
            vocabulary = workspace.keep(_build_vocabulary(texts))
            num_tokens, vocab_size = vocabulary.selectExpr(
                "coalesce(sum(n), 0)", "count(*)"
            ).first()
            unigrams = vocabulary.withColumn(
                "probability",
                (F.col("n") + PSEUDO_COUNT) / _root_mass(num_tokens, vocab_size),
            )

            all_words_short = F.expr(
                f"forall(split(key, ' '), word -> octet_length(word) <= {MAX_SYMBOL_BYTES})"
            )
            is_hot_key = F.col("n") >= max(
                min_count, math.ceil(min_frequency * num_tokens)
            )
            is_broadcast = (F.col("key") == "") | is_hot_key & all_words_short
            alphabet = _build_alphabet(vocabulary.filter(is_broadcast).toArrow())
            encoded_col = apply_text_kernel(
                partial(_encode_texts, alphabet=alphabet),
                ENCODED_COLUMNS,
                _ENCODING_CHUNK_BYTES,
            )
            encoded_texts = workspace.keep(
                texts.select(encoded_col.alias("coded")).select("coded.*")
            )

            frontier, sequences_by_length = unigrams.filter(F.col("n") >= min_count), []
            for length in range(2, max_depth + 2):
                frontier_filter = SequenceBloomFilter.of(
                    frontier, alphabet, MAX_FILTER_BLOCKS
                )
                release_shuffle_files(spark)
                frequent = find_frequent_sequences(
                    encoded_texts,
                    num_tokens,
                    alphabet,
                    length,
                    frontier_filter,
                    min_count,
                )
                frontier = workspace.keep(
                    _compute_smoothed_probabilities(frequent, frontier, length)
                )
                if frontier.isEmpty():
                    break
                sequences_by_length.append(frontier)

            release_shuffle_files(spark)
            tree = stored(
                _build_tree(
                    vocabulary,
                    sequences_by_length,
                    min_count,
                    min_divergence,
                    workspace,
                ).withColumn("travels", is_broadcast)
            )
        joined = tree.filter("NOT travels AND (length = 1 OR lift <> 0)").select(
            "key", "length", "n", "lift"
        )
        joined_filter = SequenceBloomFilter.of(
            joined.filter("length > 1"), alphabet, MAX_FILTER_BLOCKS
        )
        broadcast_fields = _build_broadcast_levels(
            tree.filter("travels").toArrow(), alphabet
        )
        release_shuffle_files(spark)
        return SuffixTreeModel(
            joined,
            joined_filter,
            len(sequences_by_length),
            num_tokens,
            vocab_size,
            alphabet,
            *broadcast_fields,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` for each input row.

        `score` is the text's log10 probability under the tree, and `base_score` under its root alone. `n_known`
        counts the tokens seen in training. A null or empty text is just an end token. Duplicate rows and null ids
        are scored like any other, and other columns are ignored.
        """
        kernel = partial(
            _score_and_encode,
            alphabet=self.alphabet,
            counts=self.symbol_counts,
            lifts=self.symbol_lifts,
            levels=self.levels,
            depth=self.depth,
            mass=_root_mass(self.train_tokens, self.distinct_tokens),
        )
        schema = f"n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, lift DOUBLE, settled BINARY, {ENCODED_COLUMNS}"
        scored_col = apply_text_kernel(kernel, schema, _ENCODING_CHUNK_BYTES)
        partial_scores = stored(
            docs.select("doc_id", scored_col.alias("walked")).select(
                F.monotonically_increasing_id().alias("row"), "doc_id", "walked.*"
            )
        )
        # Words outside the alphabet were scored as unseen. Their true counts adjust both scores equally.
        is_unigram = F.col("length") == 1
        correction_cols = {
            "rare_known": is_unigram.cast("int"),
            "gain": F.when(
                is_unigram, F.log10(F.col("n") / PSEUDO_COUNT + 1)
            ).otherwise(0.0),
            "rare_lift": F.col("lift"),
        }
        num_tokens = partial_scores.selectExpr("coalesce(sum(n_tokens), 0)").first()[0]
        lookup_df = self.joined.withColumns(correction_cols)
        corrections = join_and_sum_sequences(
            partial_scores,
            num_tokens,
            self.alphabet,
            self.depth + 1,
            lookup_df,
            self.joined_filter,
            [*correction_cols],
        )
        base_score = F.col("base_score") + F.coalesce("gain", F.lit(0.0))
        score = base_score + F.col("lift") + F.coalesce("rare_lift", F.lit(0.0))
        return partial_scores.join(corrections, "row", "left").select(
            "doc_id",
            "n_tokens",
            F.expr("n_known + CAST(coalesce(rare_known, 0) AS BIGINT) AS n_known"),
            base_score.alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
        )


def _root_mass(num_tokens: int, vocab_size: int) -> float:
    """Return the sum of the root's smoothed counts, including one extra entry shared by all unseen words."""
    return num_tokens + PSEUDO_COUNT * (vocab_size + 1)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    # Append a space so that the split yields a trailing empty string, which is the end token.
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " "
    )
    tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
    return TokenizedTexts(
        tokens.flatten(), segment_offsets(tokens.value_lengths().to_numpy())
    )


def _build_vocabulary(texts: DataFrame) -> DataFrame:
    """Return each distinct token as `key` with its count `n`. Tasks pre-aggregate before the shuffle."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_chunks = (
            _tokenize(chunk).values
            for batch in batches
            for chunk in pieces(batch["text"])
        )
        for group in batched(token_chunks, _CHUNKS_PER_AGGREGATION):
            yield pa.record_batch(
                pc.value_counts(pa.chunked_array(group)).flatten(), ["key", "n"]
            )

    return (
        texts.mapInArrow(count_tokens, "key STRING, n BIGINT")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )


def _build_alphabet(words: pa.Table) -> pa.Array:
    """Return the end token, then the other `words` by descending frequency, since only the first ones get a code."""
    ranked = words.filter(pc.field("key") != "").sort_by(
        [("n", "descending"), ("key", "ascending")]
    )
    return pa.concat_arrays([pa.array([""]), *ranked["key"].cast(pa.string()).chunks])


def _encode_texts(texts: pa.Array, alphabet: pa.Array) -> tuple[pa.Array, pa.Array]:
    tokens = _tokenize(texts)
    return EncodedWords.of(tokens.values, index_in(tokens.values, alphabet)).columns(
        tokens.bounds
    )


def _compute_smoothed_probabilities(
    sequences: DataFrame, previous_level: DataFrame, length: int
) -> DataFrame:
    """Add the `probability` of each sequence's last word given its `context`, and given that context's suffix."""
    context, suffix = (
        F.substring_index("key", " ", num_words)
        for num_words in (length - 1, 1 - length)
    )
    return (
        sequences.withColumns(
            {"length": F.lit(length), "context": context, "suffix": suffix}
        )
        .join(previous_level.selectExpr("key AS context", "n AS seen"), "context")
        .join(
            previous_level.selectExpr("key AS suffix", "probability AS inherited"),
            "suffix",
        )
        .withColumn("probability", (F.col("n") - DISCOUNT) / F.col("seen"))
        .drop("suffix")
    )


def _prune_contexts(
    sequences: DataFrame, min_divergence: float, workspace: Workspace
) -> DataFrame:
    """Compare each context's distribution with its suffix's, and return the retained contexts with their `backoff`.

    Frequent continuations get their discounted probability. The remaining mass goes to all other words, in
    proportion to their probability given the suffix, so that every state's distribution sums to 1.
    """
    divergence = F.expr("own_divergence + left_over * ln(backoff)")
    context_count = F.col("seen")
    contexts = workspace.keep(
        sequences.groupBy("context", (F.col("length") - 1).alias("depth"), "seen")
        .agg(
            (1 - F.sum(F.col("n") - DISCOUNT) / context_count).alias("left_over"),
            F.expr("1 - sum(inherited) AS left_by_suffix"),
            F.expr("sum(probability * ln(probability / inherited)) AS own_divergence"),
            F.expr("count(*) * ln(seen) / 2 AS cost"),
        )
        .withColumn("backoff", F.expr("left_over / left_by_suffix"))
        .withColumn(
            "diverges",
            (divergence >= min_divergence)
            & (context_count * divergence > F.col("cost")),
        )
        .select("context", "depth", "seen", "backoff", "diverges")
    )
    suffixes = "explode(transform(sequence(1, depth), words -> substring_index(context, ' ', -words))) AS context"
    return contexts.join(
        contexts.filter("diverges").selectExpr(suffixes).distinct(), "context"
    )


def _build_tree(
    vocabulary: DataFrame,
    sequences_by_length: Sequence[DataFrame],
    min_count: int,
    min_divergence: float,
    workspace: Workspace,
) -> DataFrame:
    """Return `key`, `length`, `n`, `lift` and a `retained` context flag for every word and frequent sequence.

    Suffixes of a retained context are also retained, so a token's probability is its root probability times one
    factor per retained context before it. A context's lift holds its backoff weight, which applies to any word. The
    lift of a frequent continuation replaces that weight with the continuation's own factor.
    """
    unigrams = vocabulary.selectExpr(
        "key", "1 AS length", "n", "0D AS lift", "false AS retained"
    )
    if not sequences_by_length:
        return unigrams
    sequences = reduce(DataFrame.unionByName, sequences_by_length)
    states = workspace.keep(_prune_contexts(sequences, min_divergence, workspace))
    continuations = sequences.join(
        states.select("context", "backoff"), "context", "left"
    ).selectExpr(
        "key",
        "length",
        "n",
        "coalesce(log10(probability / inherited / backoff), 0D)",
        "false",
    )
    # Most words are too rare to be a context, so they can skip the shuffle that merges in the states.
    is_rare = F.col("n") < min_count
    return (
        unigrams.filter(~is_rare)
        .union(continuations)
        .union(states.selectExpr("context", "depth", "seen", "log10(backoff)", "true"))
        .groupBy("key", "length", "n")
        .agg(F.sum("lift").alias("lift"), F.bool_or("retained").alias("retained"))
        .union(unigrams.filter(is_rare))
    )


def _build_broadcast_levels(
    tree: pa.Table, alphabet: pa.Array
) -> tuple[np.ndarray, np.ndarray, list[TreeLevel]]:
    """Return the alphabet's counts and lifts, and the levels of a prefix-closed subset of the tree."""
    if not tree.num_rows:
        return np.zeros(1, np.int64), np.zeros(1), []
    unigrams = tree.filter(pc.field("length") == 1)
    levels = []
    symbols = contexts = unigrams.take(np.argsort(index_in(unigrams["key"], alphabet)))
    for length in range(2, pc.max(tree["length"]).as_py() + 1):
        sequences = tree.filter(pc.field("length") == length)
        symbol_ids = (
            index_in(pc.list_flatten(pc.split_pattern(sequences["key"], " ")), alphabet)
            .reshape(-1, length)
            .T
        )
        keys = symbol_ids[0] * len(alphabet) + symbol_ids[1]
        for level, symbol in zip(levels, symbol_ids[2:], strict=True):
            keys = np.searchsorted(level.keys, keys) * len(alphabet) + symbol
        order = np.argsort(keys)
        levels.append(
            TreeLevel(
                keys[order],
                sequences["lift"].to_numpy()[order],
                contexts["retained"].to_numpy(),
            )
        )
        contexts = sequences.take(order)
    return symbols["n"].to_numpy(), symbols["lift"].to_numpy(), levels


def _score_and_encode(
    texts: pa.Array,
    alphabet: pa.Array,
    counts: np.ndarray,
    lifts: np.ndarray,
    levels: Sequence[TreeLevel],
    depth: int,
    mass: float,
) -> tuple:
    """Score the texts using only the broadcast sequences, and encode them for the join with the remaining ones."""
    tokens = _tokenize(texts)
    bounds = tokens.bounds
    symbols = index_in(tokens.values, alphabet)
    counts = np.append(counts, 0)
    token_lifts = np.append(lifts, 0)[symbols]

    # For each token, track the id of the broadcast sequence ending there (or -1) and the longest match length.
    sequence_ids = symbols
    match_lengths = (symbols >= 0).astype(np.min_scalar_type(depth + 1))
    for length, level in enumerate(levels, 2):
        context_ids = np.roll(sequence_ids, 1)
        context_ids[bounds[:-1]] = END if length == 2 else -1
        ends = np.flatnonzero((context_ids >= 0) & (sequence_ids >= 0))
        sequence_ids = np.full(len(symbols), -1)
        sequence_ids[ends] = index_in(
            context_ids[ends] * len(alphabet) + symbols[ends], level.keys
        )
        token_lifts += np.append(level.lifts, 0)[sequence_ids]
        match_lengths += sequence_ids >= 0

    return (
        tokens.counts,
        segment_sums((counts > 0)[symbols], bounds),
        segment_sums(np.log10((counts + PSEUDO_COUNT) / mass)[symbols], bounds),
        segment_sums(token_lifts, bounds),
        to_binary(match_lengths, bounds),
        *EncodedWords.of(tokens.values, symbols).columns(bounds),
    )
