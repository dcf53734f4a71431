"""Tests for the suffix tree model, checked against a dictionary-based n-gram reference implementation."""

import math
import random
from collections import Counter, defaultdict

import pytest

from siltbed.llm import suffix_tree
from siltbed.llm.coded_words import SPELLED
from siltbed.llm.suffix_tree import DISCOUNT, SuffixTreeModel
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    blank_separated,
    make_documents_df,
    make_rows,
    with_conflicting_columns,
)


def tokenize(text):
    return [*blank_separated(ascii_lower(text)), ""]


def generate_markov_text(seed, length=40):
    """Generate text in which some words depend on the previous one, two or three words."""
    rng, words = random.Random(seed), []
    while len(words) < length:
        words += rng.choice(
            ["a b c d", "e b c f", "g c h", "a", "i", "J", f"rare{rng.randint(0, 900)}"]
        ).split()
    return " ".join(words)


class ReferenceSuffixTree:
    def __init__(self, texts, depth=3, min_count=5, min_divergence=0.01):
        self.depth = depth
        self.counts = Counter()
        self.following = defaultdict(dict)
        for text in texts:
            tokens = ("", *tokenize(text))
            for end in range(2, len(tokens) + 1):
                self.counts.update(
                    tokens[start:end] for start in range(max(0, end - depth - 1), end)
                )
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.mass = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
        for ngram, count in self.counts.items():
            if len(ngram) > 1 and count >= min_count:
                self.following[ngram[:-1]][ngram[-1]] = (
                    count - DISCOUNT
                ) / self.counts[ngram[:-1]]

        self.backoff, self.states = {}, {()}
        for context in sorted(self.following, key=len):
            probs, context_count = self.following[context], self.counts[context]
            parent_probs = {word: self.probability(context[1:], word) for word in probs}
            self.backoff[context] = (1 - sum(probs.values())) / (
                1 - sum(parent_probs.values())
            )
            divergence = sum(
                probs[word] * math.log(probs[word] / parent_probs[word])
                for word in probs
            )
            divergence += (1 - sum(probs.values())) * math.log(self.backoff[context])
            if (
                divergence >= min_divergence
                and context_count * divergence
                > len(probs) * math.log(context_count) / 2
            ):
                self.states |= {context[start:] for start in range(len(context))}

    def probability(self, context, word):
        if not context:
            return (self.counts[word,] + 0.1) / self.mass
        return self.following[context].get(word) or self.backoff[
            context
        ] * self.probability(context[1:], word)

    def score(self, text):
        history, n_known, base_score, score = ("",), 0, 0.0, 0.0
        for word in tokenize(text):
            state = next(
                history[start:]
                for start in range(len(history) + 1)
                if history[start:] in self.states
            )
            n_known += self.counts[word,] > 0
            base_score += math.log10(self.probability((), word))
            score += math.log10(self.probability(state, word))
            history = (*history, word)[-self.depth :]
        return len(tokenize(text)), n_known, base_score, score


TRAINING_TEXTS = [generate_markov_text(seed) for seed in range(300)] + [None, ""] * 3


@pytest.fixture(scope="module")
def model(spark):
    return SuffixTreeModel.fit(
        with_conflicting_columns(make_documents_df(make_rows(TRAINING_TEXTS)))
    )


def assert_scores_equal(model, reference, rows):
    actual = (
        model.score(with_conflicting_columns(make_documents_df(rows)))
        .drop("perplexity")
        .collect()
    )
    expected = [(row[0], *reference.score(row[1])) for row in rows]
    for actual_row, expected_row in zip(
        *(
            sorted(results, key=lambda row: (str(row[0]), row[1:]))
            for results in (actual, expected)
        )
    ):
        assert actual_row[0] == expected_row[0] and actual_row[1:] == pytest.approx(
            expected_row[1:], rel=1e-9
        )
    assert len(actual) == len(rows)


def test_scores_match_reference(model):
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    assert {len(state) for state in reference.states} == {0, 1, 2, 3} and set(
        reference.following
    ) - reference.states
    assert [level.retained.sum() for level in model.levels] == [
        sum(len(state) == length for state in reference.states) for length in (1, 2, 3)
    ]
    assert_scores_equal(
        model,
        reference,
        EDGE_CASE_ROWS
        + make_rows(generate_markov_text(seed) for seed in range(280, 330)),
    )


def test_fit_handles_edge_case_rows(spark):
    assert_scores_equal(
        SuffixTreeModel.fit(make_documents_df(EDGE_CASE_ROWS)),
        ReferenceSuffixTree(row[1] for row in EDGE_CASE_ROWS),
        EDGE_CASE_ROWS,
    )


def test_state_probabilities_sum_to_one_over_vocabulary_and_unknown_token():
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    words = [ngram[0] for ngram in reference.counts if len(ngram) == 1] + ["unseen"]
    for state in reference.states:
        assert sum(
            reference.probability(state, word) for word in words
        ) == pytest.approx(1)


def test_context_improves_score_on_unseen_text_but_not_on_shuffled_text(model):
    words = generate_markov_text("new", 2000).split()
    shuffled_words = random.Random(1).sample(words, len(words))
    original_row, shuffled_row = sorted(
        model.score(
            make_documents_df(make_rows(map(" ".join, (words, shuffled_words))))
        ).collect()
    )
    assert (
        shuffled_row.score
        < shuffled_row.base_score
        == pytest.approx(original_row.base_score)
    )
    assert original_row.score > 0.7 * original_row.base_score


def test_base_scores_do_not_depend_on_broadcast_vocabulary(spark, model):
    docs = make_documents_df(make_rows(TRAINING_TEXTS))
    join_model = SuffixTreeModel.fit(docs, min_frequency=0.9)
    assert len(join_model.alphabet) == 1 and not join_model.levels
    for actual_row, expected_row in zip(
        sorted(join_model.score(docs).collect()),
        sorted(model.score(docs).collect()),
        strict=True,
    ):
        assert actual_row[:4] == pytest.approx(expected_row[:4])


@pytest.mark.parametrize(
    ("min_frequency", "filter_blocks"),
    [(0.01, 1000), (0.9, 1)],
    ids=["some", "all, unfiltered"],
)
def test_ngrams_too_rare_or_long_to_broadcast_are_joined(
    spark, monkeypatch, min_frequency, filter_blocks
):
    monkeypatch.setattr(suffix_tree, "MAX_FILTER_BLOCKS", filter_blocks, raising=False)
    texts = (
        TRAINING_TEXTS
        + ["a passage that few texts share"] * 8
        + [f"a {'long' * 20} word"] * 200
    )
    model = SuffixTreeModel.fit(
        make_documents_df(make_rows(texts)), min_frequency=min_frequency
    )
    assert "passage" not in model.alphabet.tolist()
    assert_scores_equal(
        model,
        ReferenceSuffixTree(texts),
        make_rows(
            [*texts[280:320], generate_markov_text("new"), "passage that differs"]
        ),
    )


def max_output_rows(plan):
    """Return the maximum output row count of any node in an executed plan."""
    node_type = plan.getClass().getSimpleName()
    row_metric = plan.metrics().get("numOutputRows")
    children = plan.children()
    if node_type == "AdaptiveSparkPlanExec":
        return max_output_rows(plan.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return max_output_rows(plan.plan())
    row_metric = (
        row_metric
        if row_metric.isDefined()
        else plan.metrics().get("pythonNumRowsReceived")
    )
    child_max_rows = [
        max_output_rows(children.apply(i)) for i in range(children.size())
    ]
    return max(
        [row_metric.get().value() if row_metric.isDefined() else 0, *child_max_rows]
    )


def test_join_does_not_produce_a_row_per_rare_ngram_occurrence(model):
    texts = [
        " ".join(f"rare{(doc_id + word_index) % 900}" for word_index in range(2000))
        for doc_id in range(20)
    ]
    scored_df = model.score(make_documents_df(make_rows(texts)))
    total_tokens = sum(row.n_tokens for row in scored_df.collect())
    assert (
        len(texts)
        <= max_output_rows(scored_df._jdf.queryExecution().executedPlan())
        < total_tokens / 10
    )


def test_handles_vocabulary_larger_than_code_space_and_many_texts_per_partition(spark):
    texts = [
        " \t".join(f"W{doc_id}.{word_index}" for word_index in range(14)) + " \r\n"
        for doc_id in range(5000)
    ]
    texts = [f"{'long' * 20}{doc_id // 2} {text}" for doc_id, text in enumerate(texts)]
    docs = make_documents_df(make_rows(texts)).coalesce(1)
    model = SuffixTreeModel.fit(
        docs.selectExpr("explode(array_repeat(text, 5)) AS text"), max_depth=2
    )
    assert len(model.alphabet) > SPELLED
    reference = ReferenceSuffixTree(texts * 5, depth=2)
    for row, text in zip(sorted(model.score(docs).collect()), texts, strict=True):
        assert row[1:5] == pytest.approx(reference.score(text), rel=1e-9)


def test_fit_and_score_handle_empty_input(spark):
    empty_model = SuffixTreeModel.fit(make_documents_df([]))
    assert empty_model.score(make_documents_df(make_rows(["a b"]))).collect() == [
        (0, 3, 0, 0.0, 0.0, 1.0)
    ]
    assert empty_model.score(make_documents_df([])).collect() == []
