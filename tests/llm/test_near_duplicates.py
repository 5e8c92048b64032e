"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from punctual.llm import set_links
from punctual.llm.minmax import Similarity, signatures
from punctual.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from punctual.llm.set_links import similar_components
from punctual.llm.words import mix64
from tests.compare import assert_rows
from tests.llm.samples import (
    generate_words,
    reference_components,
    generate_prose,
    table,
    with_clashing_columns,
    words_of,
)


def shingles(text: str | None) -> set[tuple]:
    words = [word.encode().lower() for word in words_of(text)]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} - {()}


def similar_pairs(
    shingle_sets: dict[int, set], threshold_pct: int
) -> list[tuple[int, int]]:
    return [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2)
        if 100 * min(len(left), len(right))
        >= threshold_pct * max(len(left), len(right), 1)
        and 100 * len(left & right) >= threshold_pct * len(left | right)
    ]


def groups(rows, threshold_pct: int) -> list[tuple]:
    shingle_sets = {doc_id: set(map(hash, shingles(text))) for doc_id, text in rows}
    component_ids = reference_components(
        shingle_sets, similar_pairs(shingle_sets, threshold_pct)
    )
    return [
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n in shingle_sets
    ]


def apply_random_edits(words: list[str], num_edits: int, rng: random.Random) -> str:
    positions = rng.sample(range(len(words)), num_edits)
    return " ".join(
        f"x{rng.random()}" if i in positions else word for i, word in enumerate(words)
    )


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    hashes = mix64(np.arange(1, 1001))
    left, right = signatures(
        np.r_[hashes[:800], hashes[200:]], np.array([0, 800, 1600]), 3000
    )
    assert (left == right).reshape(2, -1).mean(axis=1) == pytest.approx(
        [0.6, 0.6], abs=0.03
    )


def test_groups_match_brute_force_for_transitive_dense_and_partial_overlaps(spark):
    rng = random.Random(0)
    words = [f"w{n}" for n in range(400)]
    texts = [" ".join(words[start : start + 100]) for start in range(0, 200, 6)]
    texts += [
        apply_random_edits(generate_words(150, 1), rng.randrange(5), rng)
        for _ in range(120)
    ]
    texts += [
        f"{generate_prose(100, 2)} {generate_prose(rng.randrange(1, 60), n)}"
        for n in range(10, 130)
    ]
    # Sharing 17 of 20 shingles exactly meets the 85% threshold; 16 falls below it.
    texts += [" ".join(f"v{n}" for n in range(size)) for size in (24, 21)]
    texts += [" ".join(f"u{n}" for n in range(size)) for size in (24, 20)]
    texts += [
        "A b",
        "a\tB",
        "É",
        "é",
        None,
        "",
        " ",
        generate_prose(60_000, 3),
        generate_prose(59_000, 3),
    ]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts, strict=True))
    docs_df = with_clashing_columns(table(spark, rows))
    assert_rows(
        near_duplicate_groups(docs_df, Similarity(percent=85)), groups(rows, 85)
    )


def test_components_of_large_candidate_set_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(set_links, "_TILE_SHINGLES", 5000)
    rng = random.Random(1)
    shingle_sets = {
        node: set(rng.sample(range(18), rng.randint(5, 9))) for node in range(300)
    }
    rows = [
        (node, len(hashes), sorted(hashes)) for node, hashes in shingle_sets.items()
    ]
    nodes_df = table(spark, rows, "node long, size long, shingles array<long>")
    edges_df = similar_components(
        nodes_df, table(spark, [], "source long, target long"), nodes_df, 70
    )
    expected = reference_components(shingle_sets, similar_pairs(shingle_sets, 70))
    assert 20 < len(set(expected.values())) < 280
    assert reference_components(shingle_sets, edges_df.collect()) == expected


def test_handles_null_and_duplicate_ids(spark):
    text_a = generate_prose(60, 1)
    text_b = generate_prose(60, 2)
    text_c = generate_prose(60, 3)
    rows = [
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (2, f"{text_a} x"),
        (None, text_b),
        (None, text_c),
    ]
    rows += [(None, text_c), (7, ""), (7, "")]
    docs_df = with_clashing_columns(table(spark, rows))
    expected = [
        (5, 2, False),
        (5, 2, False),
        (5, 5, True),
        (2, 2, True),
        (None, 5, False),
    ]
    expected += 2 * [(None, None, True), (7, 7, True)]
    assert_rows(near_duplicate_groups(docs_df).drop("n_shingles"), expected)
    deduplicated = [(2, f"{text_a} x"), (5, text_b), (None, text_c), (7, ""), (7, "")]
    assert_rows(
        drop_near_duplicates(docs_df), with_clashing_columns(table(spark, deduplicated))
    )
