"""Tests for rank-order n-gram language identification against a Counter-based reference implementation."""

import unicodedata
from collections import Counter

import pytest

from siltbed.llm import language_id
from siltbed.llm.language_id import LanguageProfiles
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents_df,
    generate_text,
    make_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset

TRAINING_ROWS = [
    row
    for lang in SYLLABLES
    for row in make_rows((generate_text(seed, 60, lang) for seed in range(20)), lang)
]


def reference_profile(texts, size):
    lowercase_text = " ".join((text or "").lower() for text in texts)
    separators = {
        ord(char): " "
        for char in set(lowercase_text)
        if unicodedata.category(char)[0] not in "LM"
    }
    ngram_counts = Counter()
    for word, frequency in Counter(
        lowercase_text.translate(separators).split()
    ).items():
        for length in (1, 2, 3):
            for start in range(len(word) + 3 - length):
                ngram_counts[f" {word} "[start : start + length]] += frequency
    del ngram_counts[" "]
    return sorted(
        ngram_counts, key=lambda ngram: (-ngram_counts[ngram], len(ngram), ngram)
    )[:size]


def reference_prediction(text, profiles, size):
    if not any(char.isalpha() for char in text or ""):
        return "und", 0
    doc_profile = reference_profile([text], size)
    distance, lang = min(
        (
            sum(
                abs(lang_profile.index(ngram) - rank) if ngram in lang_profile else size
                for rank, ngram in enumerate(doc_profile)
            ),
            lang,
        )
        for lang, lang_profile in profiles.items()
    )
    return lang, round(1 - distance / (size * len(doc_profile)), 9)


def test_predictions_match_reference_out_of_place_distances(spark):
    size, rows = 60, TRAINING_ROWS + EDGE_CASE_ROWS
    profiles = {
        lang: reference_profile([row[1] for row in rows if row[2] == lang], size)
        for lang in SYLLABLES
    }
    docs_df = with_conflicting_columns(make_documents_df(rows))
    result_df = (
        LanguageProfiles.fit(docs_df, size)
        .identify(docs_df)
        .selectExpr("doc_id", "lang_pred", "round(score, 9)")
    )
    assert to_multiset(result_df) == to_multiset(
        (row[0], *reference_prediction(row[1], profiles, size)) for row in rows
    )


def test_identifies_short_held_out_texts_and_scores_unknown_script_zero(spark):
    expected = [lang for lang in SYLLABLES for _ in range(30)]
    texts = [
        generate_text(("new", i), 5, lang).upper() for i, lang in enumerate(expected)
    ]
    held_out_df = make_documents_df(make_rows([*texts, "日本語"], lang="misleading"))
    *known, unknown = sorted(
        LanguageProfiles.fit(make_documents_df(TRAINING_ROWS))
        .identify(held_out_df)
        .collect()
    )
    assert [row.lang_pred for row in known] == expected and min(
        row.score for row in known
    ) > 0.5
    assert (unknown.lang_pred, unknown.score) == ("xa", 0)


def test_predicts_undetermined_without_training_labels(spark):
    profiles = LanguageProfiles.fit(
        make_documents_df(make_rows(["some text"], lang=None))
    )
    assert profiles.identify(make_documents_df(make_rows(["some text"]))).first()[
        -2:
    ] == ("und", 0)
    assert (
        LanguageProfiles.fit(make_documents_df([]))
        .identify(make_documents_df([]))
        .collect()
        == []
    )


def test_fit_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        LanguageProfiles.fit(make_documents_df(TRAINING_ROWS), size=10)
