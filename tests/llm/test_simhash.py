"""Tests for SimHash fingerprints, covering masks and groups against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from lapsewise.llm.components import connected_components
from lapsewise.llm.queries import near_duplicates
from lapsewise.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_duplicate_links,
)
from lapsewise.sources.literals import literal_table
from tests.helpers import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, read_rows


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def expected_groups(fingerprints, radius=3):
    pairs = combinations(fingerprints, 2)
    edges = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    )
    return reference_components(fingerprints, edges)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_every_bit_difference_within_radius_has_a_disjoint_mask(radius):
    for fixed_bits in (0, covering_masks(3)[5]):
        masks = covering_masks(radius, fixed_bits)
        free_bits = [1 << bit for bit in range(64) if not (fixed_bits >> bit) & 1]
        assert all(mask & fixed_bits == fixed_bits != mask for mask in masks)
        for difference in map(sum, combinations(free_bits, radius)):
            assert any(not mask & difference for mask in masks)


@pytest.mark.parametrize(("radius", "max_bucket"), [(3, 10_000), (3, 12), (1, 1)])
def test_links_preserve_components_for_densely_clustered_fingerprints(
    spark, radius, max_bucket
):
    rng, centre = random.Random(3), 0xF123456789ABCDEF
    bit_flips = (rng.sample(range(40, 64), rng.randrange(9)) for _ in range(300))
    fingerprints = dict(
        enumerate({centre ^ sum(1 << bit for bit in bits) for bits in bit_flips})
    )
    rows = [
        (node, to_signed_int64(fingerprint))
        for node, fingerprint in fingerprints.items()
    ]
    df = literal_table(spark, rows, "node long, fingerprint long").coalesce(2)
    expected = expected_groups(fingerprints, radius)
    assert 20 < len(set(expected.values())) < len(fingerprints) - 20
    assert_rows(
        connected_components(find_near_duplicate_links(df, radius, max_bucket)),
        [(node, root) for node, root in expected.items() if node != root],
    )


def test_finds_connected_components_across_partitions(spark):
    nodes = random.Random(1).sample(range(-200, 200), 160)
    path = list(zip(nodes[:40], nodes[1:41], strict=True))
    edges = [*path, *path[:5], (7000, 7000), *((node, 9000) for node in nodes[60:])]
    expected = reference_components([*nodes, 7000, 9000], edges)
    actual = connected_components(
        literal_table(spark, edges, "a long, b long"), links_per_task=40
    )
    assert_rows(
        actual, [(node, root) for node, root in expected.items() if node != root]
    )


def test_edge_case_texts_are_deduplicated_to_one_row_per_group(spark):
    long_text = random_text(1, 70_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "Two\twords",
        "two  WORDS",
        "a b c d",
        long_text,
        f"{long_text} more",
    ]
    df = documents(spark, [*enumerate(texts), (3, "x"), (None, "no id")])
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in enumerate(texts)
    }
    roots = expected_groups(fingerprints)
    assert (roots[2], roots[7], roots[10]) == (0, 6, 9)
    assert_rows(
        near_duplicate_groups(df),
        [(n, to_signed_int64(fingerprints[n]), roots[n]) for n in fingerprints],
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert_rows(
        deduplicated_df, documents(spark, [(n, texts[n]) for n in set(roots.values())])
    )
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_groups_match_brute_force_reference(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    expected = [
        (n, f"{fingerprints[n]:016x}", root)
        for n, root in expected_groups(fingerprints).items()
    ]
    assert_rows(near_duplicates(spark, sample_dir), expected)
