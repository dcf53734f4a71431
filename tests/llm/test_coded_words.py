"""Tests for n-gram ID assignment and hashing of encoded words, using synthetic data."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from siltbed.llm.coded_words import EncodedWords, dense_ranks

ALPHABET = pa.array(["", "a", "b"])
WORDS = random.Random(1).choices(
    ["a", "b", "rare", "rarer", "żółć", "long" * 9], k=3000
)


def encode_words(words):
    return EncodedWords.of_keys(pa.array(words, pa.string()), ALPHABET)


@pytest.mark.parametrize("length", [1, 2, 3, 6])
def test_ngram_ids_map_one_to_one_to_distinct_ngrams(length):
    end_indices = np.arange(length - 1, len(WORDS), 2)
    ngrams = [tuple(WORDS[end + 1 - length : end + 1]) for end in end_indices]
    ngram_ids = encode_words(WORDS).numbers(end_indices, length).tolist()
    assert (
        len(set(zip(ngrams, ngram_ids, strict=True)))
        == len(set(ngrams))
        == len(set(ngram_ids))
    )
    assert encode_words(WORDS).numbers(end_indices[:0], length).tolist() == []


def test_ngram_ids_dictionary_encode_only_out_of_vocabulary_words_once(monkeypatch):
    input_sizes = []
    original_encode = pc.dictionary_encode
    words = encode_words(WORDS)
    monkeypatch.setattr(
        pc,
        "dictionary_encode",
        lambda values: input_sizes.append(len(values)) or original_encode(values),
    )
    words.numbers(np.arange(3, len(WORDS)), 4)
    assert sum(input_sizes) == len(words.spelled)


@pytest.mark.parametrize("largest", [9, 2**60 - 1, 2**60, 2**63 - 1])
def test_dense_ranks_are_exact_up_to_int64_max(largest):
    assert dense_ranks(np.array([largest, 0, largest - 1, largest, 1])).tolist() == [
        3,
        0,
        2,
        3,
        1,
    ]


def test_word_hash_uses_every_byte_and_ignores_adjacent_words():
    words = [
        "x" * position + "y" + "x" * (size - position)
        for size in range(34)
        for position in range(size + 1)
    ]
    (hashes,), (reversed_hashes,) = encode_words(words).hashes(1), encode_words(
        words[::-1]
    ).hashes(1)
    assert hashes.tolist() == reversed_hashes[::-1].tolist() and len(
        set(hashes.tolist())
    ) == len(words)
