"""License detection using an exact set-similarity join between text blocks and license templates, in pure Spark SQL.

A block matches a template if it contains at least a `threshold` fraction of the template's distinct words. The join
follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). Words are ordered by ascending
block frequency across the corpus, and a candidate pair is verified only if it passes three filters, none of which
produces false negatives:

- prefix: the rarest shared word occurs early enough in the template to reach the required overlap;
- length: the block contains enough words from the template vocabulary;
- position: the rarest shared word also occurs early enough in the block to reach the required overlap.

Templates are passed as an argument rather than a DataFrame, so their index is bounded in size and can be broadcast.
Document text is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from siltbed.functions.expressions import literal
from siltbed.functions.literals import array_literal, create_literal_df
from siltbed.llm.frames import ascii_lower
from siltbed.llm.license_templates import (
    PHRASES,
    TEMPLATES,
    WORD_PATTERN,
    LicenseTemplate,
    tokenize,
)
from siltbed.runtime import stored

# Matches one or more lines with no words, such as blank lines or bare comment markers.
_PARAGRAPH_BREAK = r"\n[\x00-\x2F\x3A-\x60\x7B-\x7F]*\n"
# A hard-wrapped notice may contain one extra word per this many template words.
_WORDS_PER_INSERTION = 6
_INDEX_SCHEMA = """token BIGINT, template INT, label STRING, family STRING, needed INT, template_tokens ARRAY<BIGINT>,
    template_words ARRAY<STRING>, span INT"""
_OVERLAP_WITHIN_SPAN = """
    array_max(transform(running, (word, i) -> if(
        array_contains(template_words, word), size(array_intersect(slice(running, i + 1, span), template_words)), 0
    )))
"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
    block_separator: str = r"\n",
    paragraphs: bool = False,
) -> DataFrame:
    """Detect the licenses mentioned or quoted in each document, returning one row per input row.

    - `doc_id`, `n_words`
    - `n_phrases`, `first_word`, `last_word`: the number of occurrences of `phrases`, and the zero-based word
      offsets of the first and last occurrence; the offsets are null if there are none
    - `phrase_labels`: the sorted labels of the matched phrases
    - `labels`: the phrase labels, plus the label of the best-matching template per block and template family
    - `score`: the highest containment of any matching template, or 0
    - `n_matches`: the number of matching (block, template) pairs

    Set `paragraphs` to detect hard-wrapped notices. Each run of blocks delimited by lines with no words is then also
    treated as a block, in which a template's words must fall within a window at most one sixth longer than the
    template. To avoid double counting, a paragraph only counts for template families that none of its blocks match.

    Containment ties are broken by the longer template, then the greater label. Null text is treated as empty.
    Duplicate rows and rows with null ids each produce their own output row. Other columns are ignored.
    """
    scanned = _scan_documents(docs, templates, phrases, block_separator, paragraphs)
    template_matches = (
        _containment_join(scanned, templates, threshold)
        .groupBy("row", "paragraph", "whole", "block", "family")
        .agg(
            F.expr("max(struct(containment, overlap, label)) AS best"),
            F.count("*").alias("matches"),
        )
        .withColumn(
            "only_whole",
            F.expr("bool_and(whole) OVER (PARTITION BY row, paragraph, family)"),
        )
        .filter("only_whole OR NOT whole")
        .groupBy("row")
        .agg(
            *map(
                F.expr,
                [
                    "collect_set(best.label) AS quoted",
                    "max(best.containment) AS score",
                    "sum(matches) AS n",
                ],
            )
        )
    )
    return scanned.join(template_matches, "row", "left").selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(places) AS BIGINT) AS n_phrases",
        "array_min(places.start) AS first_word",
        "array_max(places.start) AS last_word",
        "array_sort(array_distinct(places.label)) AS phrase_labels",
        "array_sort(array_union(places.label, coalesce(quoted, array()))) AS labels",
        "coalesce(score, 0D) AS score",
        "coalesce(n, 0) AS n_matches",
    )


def find_matching_blocks(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.9,
    block_separator: str = r"\n",
) -> DataFrame:
    """Return one row per match: `doc_id`, `block` and `template` (both zero-based), `label`, `overlap`, `containment`.

    Text is split into blocks on the regular expression `block_separator`. For hard-wrapped text, pass a pattern that
    matches blank lines. Nulls and duplicate rows are handled as in `scan_licenses`.
    """
    matches = _containment_join(
        _scan_documents(docs, templates, {}, block_separator), templates, threshold
    )
    return matches.selectExpr(
        "doc_id", "paragraph AS block", "template", "label", "overlap", "containment"
    )


def _build_vocabulary(templates: Sequence[LicenseTemplate]) -> list[str]:
    if not templates or not all(template.tokens for template in templates):
        raise ValueError("a license scan needs templates, each with at least one word")
    return sorted(frozenset().union(*(template.tokens for template in templates)))


def _scan_documents(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate],
    phrases: Mapping[str, str],
    separator: str,
    paragraphs: bool = False,
) -> DataFrame:
    """Tokenize the text in one pass and materialize phrase positions (`places`) and block words (`paragraphs`).

    Words outside the template vocabulary become null. Unless `paragraphs` is set, each block is its own paragraph.
    """
    vocabulary_sql = ", ".join(map(literal, _build_vocabulary(templates)))
    text = ascii_lower(F.coalesce(F.col("text").cast("string"), F.lit("")))
    if paragraphs:
        parts = F.transform(
            F.split(text, _PARAGRAPH_BREAK),
            lambda paragraph: F.split(paragraph, separator),
        )
    else:
        parts = F.transform(F.split(text, separator), lambda block: F.array(block))
    words = F.transform(
        parts,
        lambda part: F.transform(
            part, lambda block: F.regexp_extract_all(block, F.lit(WORD_PATTERN), 0)
        ),
    )
    template_words = f"transform(blocks, block -> transform(block, word -> if(word IN ({vocabulary_sql}), word, NULL)))"
    return stored(
        docs.select("doc_id", words.alias("paragraphs"))
        .withColumn("words", F.flatten(F.flatten("paragraphs")))
        .select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            _find_phrase_positions(phrases).alias("places"),
            F.expr(f"transform(paragraphs, blocks -> {template_words}) AS paragraphs"),
        )
    )


def _find_phrase_positions(phrases: Mapping[str, str]) -> Column:
    """Return the `start` offset in `words` and the `label` of every phrase occurrence.

    Few documents contain all the words of a phrase, so that is checked before scanning for positions.
    """
    position_exprs = ["CAST(array() AS ARRAY<STRUCT<start: BIGINT, label: STRING>>)"]
    for phrase, label in phrases.items():
        word_literals = [literal(word) for word in tokenize(phrase)]
        has_all_words = " AND ".join(
            f"array_contains(words, {word})" for word in reversed(word_literals)
        )
        is_phrase_start = " AND ".join(
            f"get(words, i + {offset}) = {word}"
            for offset, word in enumerate(word_literals)
        )
        starts = f"if({has_all_words}, filter(sequence(0, size(words) - 1), i -> {is_phrase_start}), array())"
        position_exprs.append(
            f"transform({starts}, i -> struct(CAST(i AS BIGINT) AS start, {literal(label)} AS label))"
        )
    return F.concat(*map(F.expr, position_exprs))


def _containment_join(
    scanned: DataFrame, templates: Sequence[LicenseTemplate], threshold: float
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("the containment threshold must be above 0 and at most 1")
    blocks_with_paragraph = "if(size(own) > 1, concat(own, array(flatten(own))), own)"
    blocks = (
        scanned.select(
            "row", "doc_id", F.posexplode("paragraphs").alias("paragraph", "own")
        )
        .selectExpr(
            "row",
            "doc_id",
            "paragraph",
            "size(own) AS parts",
            f"{blocks_with_paragraph} AS blocks",
        )
        .selectExpr(
            "row",
            "doc_id",
            "paragraph",
            "parts",
            "posexplode(blocks) AS (block, running)",
        )
        .selectExpr(
            "*",
            "block = parts AS whole",
            "array_compact(array_distinct(running)) AS words",
        )
    )
    frequency = dict(
        blocks.select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    # A word's token id is its position in this list. Rare words get high ids, and lookups of common words exit early.
    words_by_frequency = sorted(
        _build_vocabulary(templates), key=lambda word: -frequency.get(word, 0)
    )
    index = _build_prefix_index(templates, words_by_frequency, threshold)
    min_overlap = min(entry["needed"] for entry in index)

    token_sql = (
        f"array_position({array_literal(words_by_frequency, StringType())}, word)"
    )
    probes = (
        blocks.filter(F.size("words") >= min_overlap)
        .withColumn(
            "tokens",
            F.expr(f"sort_array(transform(words, word -> {token_sql}), false)"),
        )
        .drop("words")
        .selectExpr(
            "*",
            f"posexplode(slice(tokens, 1, size(tokens) - {min_overlap} + 1)) AS (position, token)",
        )
    )
    return (
        probes.join(
            F.broadcast(create_literal_df(scanned.sparkSession, index, _INDEX_SCHEMA)),
            "token",
        )
        .filter("size(tokens) >= needed AND size(tokens) - position >= needed")
        .withColumn("shared", F.array_intersect("tokens", "template_tokens"))
        # A pair joins once per shared prefix token. Keeping only the rarest token's row deduplicates without a shuffle.
        .filter("size(shared) >= needed AND array_max(shared) = token")
        .withColumn(
            "overlap", F.expr(f"if(whole, {_OVERLAP_WITHIN_SPAN}, size(shared))")
        )
        .filter("overlap >= needed")
        .withColumn("containment", F.col("overlap") / F.size("template_tokens"))
    )


def _build_prefix_index(
    templates: Sequence[LicenseTemplate],
    words_by_frequency: Sequence[str],
    threshold: float,
) -> list[dict]:
    """Index each template by its rarest words, using a prefix long enough that any matching block must contain one."""
    token_ids = {
        word: token_id for token_id, word in enumerate(words_by_frequency, start=1)
    }
    index = []
    for template_id, template in enumerate(templates):
        tokens = sorted((token_ids[word] for word in template.tokens), reverse=True)
        min_overlap = math.ceil(Fraction(str(threshold)) * len(tokens))
        entry = {
            "template": template_id,
            "label": template.label,
            "family": template.family,
            "needed": min_overlap,
        }
        words = tokenize(template.text)
        entry |= {
            "template_words": words,
            "span": len(words) + len(words) // _WORDS_PER_INSERTION,
        }
        index += [
            {**entry, "token": token, "template_tokens": tokens}
            for token in tokens[: len(tokens) - min_overlap + 1]
        ]
    return index
