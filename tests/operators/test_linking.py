"""Tests for finding connected components of keys linked by shared values."""

import random

from siltbed.operators.linking import find_linked_groups
from tests.support import to_multiset, create_df


def reference_groups(rows):
    groups = {key: {key} for key, _ in rows if key is not None}
    first_key_by_link = {}
    for key, link in rows:
        if key is not None and link is not None:
            merged_group = groups[key] | groups[first_key_by_link.setdefault(link, key)]
            groups.update(dict.fromkeys(merged_group, merged_group))
    return [(key, min(group), len(group)) for key, group in groups.items()]


def test_groups_match_reference_with_skewed_links_and_keys(spark, either_way):
    rng = random.Random(1)
    rows = [(rng.randrange(300), rng.randrange(400)) for _ in range(250)]
    rows += [(key, -1) for key in range(200, 280)] + [(150, link) for link in range(60)]
    rows += [(None, 1), (None, 399), (900, None), (901, None)]
    assert to_multiset(
        find_linked_groups(create_df("id INT, link INT", rows), "id", "link")
    ) == to_multiset(reference_groups(rows))


def test_long_chain_forms_single_group(spark):
    keys = random.Random(2).sample(range(-100, 400), 500)
    rows = [
        (key, position + offset)
        for position, key in enumerate(keys)
        for offset in (0, 1)
    ]
    assert to_multiset(
        find_linked_groups(create_df("id INT, link INT", rows), "id", "link")
    ) == to_multiset((key, -100, 500) for key in keys)
