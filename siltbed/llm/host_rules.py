"""Rule-based quality filtering of documents and their hosts.

When most of a host's pages fail the rules, its remaining pages are rejected too. Raw failure rates would block a
small host for a single bad page, so each rate is shrunk towards a beta prior fitted across all hosts.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltbed.functions.expressions import quote_identifier
from siltbed.llm.batches import (
    WHITE_SPACE,
    TokenizedTexts,
    is_one_of,
    apply_text_kernel,
    segment_sums,
    utf8_bytes,
)
from siltbed.operators.skew import join_totals
from siltbed.runtime import stored

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 3
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Each rule is a SQL predicate over the quality metrics that is true when a document fails.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
}

# Lower and upper bounds on the prior strength, as a pseudo-count of documents.
_WEAKEST, _STRONGEST = 2.0, 1000.0


def evaluate_documents(
    docs: DataFrame,
    host_col: str = "source",
    rules: Mapping[str, str] = RULES,
    max_host_rate: float = 0.5,
) -> DataFrame:
    """Return `doc_id`, `host`, the `QUALITY_METRICS`, `failed_rules`, host statistics and `kept` for each input row.

    Words are split on ASCII whitespace and compared exactly. `word_chars` counts their code points, `n_lines` the
    non-blank lines, `n_dup_lines` those that duplicate an earlier line, and `n_repeat_words` the words covered by
    three-word windows that occur more than once in the text. A document is kept if it passes every rule and its
    host is not blocked; see `evaluate_hosts`.

    Null text is treated as empty, with all metrics 0. Rows with a null host are grouped but never blocked. Duplicate
    rows all count, null ids pass through, and other columns are ignored. The text is read once and never shuffled.
    """
    metrics = apply_text_kernel(
        _compute_quality_metrics,
        ", ".join(f"{name} BIGINT" for name in QUALITY_METRICS),
    )
    failures = F.array(
        *(F.when(F.expr(predicate), name) for name, predicate in rules.items())
    ).cast("array<string>")
    evaluated_df = stored(
        docs.select(
            "doc_id",
            F.col(quote_identifier(host_col)).alias("host"),
            metrics.alias("measures"),
        )
        .select("doc_id", "host", "measures.*")
        .withColumn("failed_rules", F.array_compact(failures))
    )
    # Wrap the host in a struct to make the join null-safe.
    join_key = F.struct("host")
    host_stats_df = (
        evaluate_hosts(evaluated_df, max_host_rate)
        .withColumn("site", join_key)
        .drop("host")
    )
    return (
        join_totals(
            evaluated_df.withColumn("site", join_key),
            host_stats_df,
            ["site"],
            "host_documents",
        )
        .drop("site")
        .withColumn("kept", F.expr("size(failed_rules) = 0 AND NOT host_blocked"))
    )


def evaluate_hosts(evaluated_df: DataFrame, max_rate: float) -> DataFrame:
    """Aggregate `failed_rules` by `host` into `host_documents`, `host_failures`, `host_rate` and `host_blocked`.

    `host_rate` is the posterior mean of the host's document failure rate. A host is blocked if both the posterior
    and observed rates exceed `max_rate`, so neither sampling noise nor a high prior alone can block it.
    """
    counts = stored(
        evaluated_df.groupBy("host").agg(
            F.expr("count(*) AS host_documents"),
            F.expr("count_if(size(failed_rules) > 0) AS host_failures"),
        )
    )
    prior = BetaPrior.fit(counts)
    doc_count = F.col("host_documents")
    failure_count = F.col("host_failures")
    posterior_rate = (failure_count + prior.mean * prior.strength) / (
        doc_count + prior.strength
    )
    is_blocked = F.col("host").isNotNull() & (
        F.least(posterior_rate, failure_count / doc_count) > max_rate
    )
    return counts.withColumns({"host_rate": posterior_rate, "host_blocked": is_blocked})


@dataclass(frozen=True)
class BetaPrior:
    """The distribution of failure rates over hosts: Beta(mean * strength, (1 - mean) * strength)."""

    mean: float
    strength: float

    @staticmethod
    def fit(counts: DataFrame) -> BetaPrior:
        """Fit the prior to host failure rates by the method of moments, correcting for sampling variance.

        Hosts are weighted equally, so a very large host cannot dominate the prior.
        """
        rate = F.col("host_failures") / F.col("host_documents")
        mean, variance, mean_inverse_count = counts.agg(
            F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("host_documents"))
        ).first()
        if not variance or mean_inverse_count == 1:
            return BetaPrior(mean or 0.0, _STRONGEST)
        correlation = (variance / (mean * (1 - mean)) - mean_inverse_count) / (
            1 - mean_inverse_count
        )
        return BetaPrior(
            mean, max(1 / max(correlation, 1 / (_STRONGEST + 1)) - 1, _WEAKEST)
        )


def _compute_quality_metrics(texts: pa.Array) -> tuple[np.ndarray, ...]:
    words = TokenizedTexts.of(texts, WHITE_SPACE)
    data, bounds = utf8_bytes(texts)
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.large_binary()).tolist()
    ]
    return (
        words.counts,
        segment_sums(pc.utf8_length(words.values).to_numpy(), words.bounds),
        segment_sums(is_one_of(data, SYMBOLS), bounds),
        np.array([len(lines) for lines in lines_per_text]),
        np.array([len(lines) - len(set(lines)) for lines in lines_per_text]),
        segment_sums(_in_repeated_window(words), words.bounds),
    )


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words covered by a window that repeats within its text.

    Windows are extended one word at a time and pruned as soon as their prefix is unique in the text.
    """
    word_ids = pc.dictionary_encode(words.values).indices.to_numpy()
    starts = words.window_starts(REPEAT_WORDS)
    group_ids = words.owners[starts]
    for offset in range(REPEAT_WORDS):
        prefix_keys = (
            group_ids.astype(np.int64) * len(word_ids) + word_ids[starts + offset]
        )
        group_ids = pc.dictionary_encode(prefix_keys).indices.to_numpy()
        is_repeated = np.bincount(group_ids)[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_WORDS)] = True
    return is_covered
