"""Test cover trees and embedding groups against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from punctual.llm.cover_tree import CoverTree
from punctual.llm.similar_vectors import VectorForest
from tests.compare import assert_rows
from tests.llm.samples import (
    VECTOR_SCHEMA,
    reference_components,
    table,
    with_clashing_columns,
)


def generate_clustered_vectors(count: int, dim: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(dim).normal(size=(12, dim))
    noise_scales = rng.choice([0, 1e-8, 0.02, 0.25, 1], size=(count, 1))
    vectors = centres[rng.integers(12, size=count)] + noise_scales * rng.normal(
        size=(count, dim)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("width", [1, 3, 32])
@pytest.mark.parametrize("cosine", [-0.2, 0.93, 0.9999])
def test_traversal_finds_each_pair_once(width, cosine):
    left = generate_clustered_vectors(500, width, 1)
    right = generate_clustered_vectors(400, width, 2)
    pair_counts = np.zeros((500, 400), int)
    for pairs in CoverTree.over(left).pairs(CoverTree.over(right), cosine):
        np.add.at(pair_counts, pairs, 1)
    assert np.array_equal(pair_counts, left @ right.T >= cosine)


def test_levels_are_nested_with_decreasing_radii():
    tree = CoverTree.over(generate_clustered_vectors(900, 3, 0))
    for node in np.flatnonzero(tree.children > 1):
        children = tree.first_child[node] + np.arange(tree.children[node])
        assert tree.centre[node] in tree.centre[children]
        assert (
            tree.radius[children].max()
            <= 2 ** np.ceil(np.log2(tree.radius[node] + 1e-9)) / 2
        )
    assert sorted(tree.centre[tree.children == 1]) == list(range(900))


def test_groups_match_reference_across_blocks(spark):
    vectors = generate_clustered_vectors(700, 8, 3).astype("f4").astype(float)
    labels = np.arange(700) % 5 // 4
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(700, dtype=bool)
    )
    component_ids = reference_components(range(700), np.argwhere(adjacency).tolist())
    vectors_df = table(
        spark,
        zip(range(700), vectors.tolist(), labels.tolist(), strict=True),
        VECTOR_SCHEMA,
    )
    forest = VectorForest.build(vectors_df, block_components=1000)
    expected = [
        (n, int(adjacency[n].sum()), component_ids[n], component_ids[n] == n)
        for n in range(700)
    ]
    assert_rows(forest.groups(0.93), expected)

    id_by_node = dict(forest.nodes.select("node", "least_id").collect())
    pairs = [
        sorted((id_by_node[left], id_by_node[right]))
        for left, right in forest.pairs(0.93).collect()
    ]
    distinct_ids = set(id_by_node.values())
    assert sorted(pairs) == [
        p for p in np.argwhere(np.triu(adjacency)).tolist() if {*p} <= distinct_ids
    ]


def test_tile_reuses_one_copy_of_each_tree_across_tree_pairs(spark):
    vectors = np.random.default_rng(0).normal(size=(1200, 32)).tolist()
    vectors_df = table(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors)], VECTOR_SCHEMA
    )
    forest = VectorForest.build(vectors_df, block_components=30 * 32)
    tile_stats = (
        forest._tiles(0.93).agg(F.count("*"), F.sum(F.size("partners"))).collect()
    )
    _, tree_counts, pair_counts = zip(*tile_stats, strict=True)
    assert sum(pair_counts) == math.comb(forest.trees.count() + 1, 2)
    assert sum(tree_counts) < sum(pair_counts) / 4 and max(tree_counts) <= 32


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [math.nan, 1], [math.inf, 1]]
    isolated_rows = [
        *((n, vector, 0) for n, vector in enumerate(2 * invalid_vectors, 10)),
        (30, [1, 0, 0], 0),
    ]
    isolated_rows += [(31, [1, 0], None), (32, [1, 0], None), (33, [1, 0], 1)]
    connected_rows = [
        (2, [1, 0], 0),
        (2, [1, 0], 0),
        (1, [3e38, 1], 0),
        (None, [1e-40, -0.0], 0),
    ]
    vectors_df = with_clashing_columns(
        table(spark, connected_rows + isolated_rows, VECTOR_SCHEMA)
    )
    expected = [(vec_id, 3, 1, vec_id == 1) for vec_id, *_ in connected_rows]
    expected += [(vec_id, 0, vec_id, True) for vec_id, *_ in isolated_rows]
    assert_rows(VectorForest.build(vectors_df).groups(0.93), expected)
    assert VectorForest.build(vectors_df.limit(0)).groups(0.93).collect() == []
