"""Graph algorithms on a (source, target) edge list, implemented with joins and aggregations.

Each algorithm chains a few iterations into one query, checkpoints the result, and repeats until
convergence. There is no limit on the iteration count or path length.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement, cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.operators.joins import (
    join_lookup,
    aggregate_by_key,
    estimate_size_bytes,
    union_all,
)
from punctual.session import checkpoint_df

_RANK_STEPS_PER_ROUND = 8
_PATH_STEPS_PER_ROUND = 4


def _get_nodes(links: DataFrame) -> DataFrame:
    return links.selectExpr("explode(array(source, target)) AS node").distinct()


def page_rank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute PageRank as (node, rank), given one edge with a `weight` per node pair.

    Iterates x = 1 + damping * (weighted incoming scores) until no relative change exceeds
    `tolerance`. Ranks are normalized to sum to 1, which gives the PageRank in which dangling nodes
    always teleport. Power iteration converges slowly on disconnected graphs, so each query's
    iterates are extrapolated to the next starting point, which takes about a third of the steps.
    """
    out_weights = aggregate_by_key(links, ["source"], F.sum("weight").alias("total"))
    share = (damping * F.col("weight") / F.col("total")).alias("share")
    edges = links.join(out_weights, "source").select(
        F.col("source").alias("node"), "target", share
    )
    # Self-loops with a null share carry each node's previous iterates through the join.
    self_loops = _get_nodes(links).withColumn("target", F.col("node"))
    transitions = checkpoint_df(union_all([edges, self_loops]))
    transitions_size = estimate_size_bytes(transitions)
    scores = transitions.filter("share IS NULL").select(
        "node", F.lit(1 / (1 - damping)).alias("score")
    )
    while transitions_size:
        iterates = checkpoint_df(
            _run_power_iterations(scores, transitions, transitions_size)
        )
        max_delta, weights = _compute_extrapolation(iterates)
        weighted_sum = " + ".join(
            f"{weight!r}D * x[{step + 1}]" for step, weight in enumerate(weights)
        )
        scores = iterates.selectExpr("node", f"greatest({weighted_sum}, 1D) AS score")
        if max_delta <= tolerance:
            break
    (total,) = scores.agg(F.sum("score")).first()
    return scores.select("node", (F.col("score") / F.lit(total)).alias("rank"))


def _run_power_iterations(
    scores: DataFrame, transitions: DataFrame, transitions_size: int
) -> DataFrame:
    """Return an array `x` per node with its initial score and its score after each iteration."""
    iterates = scores.selectExpr("node", "array(score) AS x")
    append_score = F.expr(
        "array_append(first(x) FILTER (WHERE share IS NULL),"
        " 1 + coalesce(sum(share * element_at(x, -1)), 0)) AS x"
    )
    node = F.col("target").alias("node")
    for _ in range(_RANK_STEPS_PER_ROUND):
        contributions = join_lookup(
            iterates, transitions, ["node"], lookup_size=transitions_size
        )
        iterates = contributions.groupBy(node).agg(append_score)
    return iterates


def _compute_extrapolation(iterates: DataFrame) -> tuple[float, list[float]]:
    """Return the last iteration's maximum relative change and the extrapolation weights.

    Uses reduced rank extrapolation to find the combination of iterates with the smallest residual.
    Spark computes the Gram matrix of the deltas; only that small system is solved on the driver.
    """
    steps = range(_RANK_STEPS_PER_ROUND)
    pairs = list(combinations_with_replacement(steps, 2))
    max_delta, *products = (
        iterates.selectExpr(
            *[f"(x[{i + 1}] - x[{i}]) / element_at(x, -1) AS c{i}" for i in steps]
        )
        .selectExpr(f"max(abs(c{steps[-1]}))", *[f"sum(c{i} * c{j})" for i, j in pairs])
        .first()
    )
    gram = np.zeros((_RANK_STEPS_PER_ROUND, _RANK_STEPS_PER_ROUND))
    for (i, j), product in zip(pairs, products, strict=True):
        gram[i, j] = gram[j, i] = product
    norms = np.sqrt(gram.diagonal())
    if not norms.all():
        return max_delta, [0.0] * (_RANK_STEPS_PER_ROUND - 1) + [1.0]
    correlations = gram / np.outer(norms, norms) + 1e-13 * np.eye(_RANK_STEPS_PER_ROUND)
    weights = np.linalg.solve(correlations, 1 / norms) / norms
    return max_delta, (weights / weights.sum()).tolist()


def connected_components(links: DataFrame, graph: Sequence[str] = ()) -> DataFrame:
    """Label each (graph, node) with its `component`, the smallest node ID in that component.

    Edges are undirected and must not be self-loops. The `graph` columns identify independent
    graphs. Alternates large-star and small-star steps (Kiveris et al., 2014) until each component
    is a star rooted at its smallest node, which converges quickly even on a path graph.
    """
    canonical_edge = [
        "greatest(source, target) AS node",
        "least(source, target) AS other",
    ]
    edges = checkpoint_df(links.selectExpr(*graph, *canonical_edge).distinct())
    steps = cycle([_small_star, _large_star])
    while not _is_star_forest(edges, graph):
        edges = checkpoint_df(next(steps)(edges, graph).distinct())
    roots = edges.selectExpr(*graph, "other AS node", "other").distinct()
    return edges.union(roots).withColumnRenamed("other", "component")


def _symmetrize_edges(links: DataFrame, graph: Sequence[str]) -> DataFrame:
    return links.selectExpr(
        *graph,
        "inline(array(struct(node, other), struct(other AS node, node AS other)))",
    )


def _min_neighbours(links: DataFrame, graph: Sequence[str]) -> DataFrame:
    return aggregate_by_key(links, [*graph, "node"], F.min("other").alias("least"))


def _large_star(links: DataFrame, graph: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(links, graph).withColumnRenamed("node", "other")
    return links.join(min_neighbours, [*graph, "other"], "left").selectExpr(
        *graph, "node", "coalesce(least, other) AS other"
    )


def _small_star(links: DataFrame, graph: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return links.join(_min_neighbours(links, graph), [*graph, "node"]).selectExpr(
        *graph, "if(other = least, node, other) AS node", "least AS other"
    )


def _is_star_forest(links: DataFrame, graph: Sequence[str]) -> bool:
    """Check that every node with a smaller neighbour has degree 1."""
    is_unconverged = F.expr("count(*) > 1 AND min(other) < node AS unsettled")
    nodes = _symmetrize_edges(links, graph).groupBy(*graph, "node").agg(is_unconverged)
    return nodes.filter("unsettled").isEmpty()


def find_best_paths(links: DataFrame) -> DataFrame:
    """Compute path metrics for every reachable (source, target) pair of distinct nodes.

    Each edge must have a probability `chance` < 1. `fewest_links` is the shortest path length, and
    `best_chance` is the maximum product of probabilities along any path. Each iteration extends
    only the pairs that improved in the previous one.
    """
    edges = links.selectExpr(
        "source AS node", "true AS improved", "target", "1 AS step", "chance"
    )
    # Zero-length self-loops keep each pair's current best values among the candidates.
    self_loops = _get_nodes(links).selectExpr(
        "node", "explode(array(true, false))", "node", "0", "1D"
    )
    transitions = checkpoint_df(edges.union(self_loops))
    transitions_size = estimate_size_bytes(transitions)
    agg_exprs = [
        F.expr("min(fewest_links + step) AS fewest_links"),
        F.expr("max(best_chance * chance) AS best_chance"),
        F.expr(
            "max(best_chance * chance) > max(if(step = 0, best_chance, -1)) AS improved"
        ),
    ]
    pairs = links.selectExpr(
        "source",
        "target AS node",
        "1 AS fewest_links",
        "chance AS best_chance",
        "true AS improved",
    )
    while not pairs.filter("improved").isEmpty():
        # Sources are independent, so the iterations need no shuffle if transitions are broadcast.
        pairs = pairs.repartition(
            links.sparkSession.sparkContext.defaultParallelism, "source"
        )
        for _ in range(_PATH_STEPS_PER_ROUND):
            pairs = (
                join_lookup(
                    pairs,
                    transitions,
                    ["node", "improved"],
                    lookup_size=transitions_size,
                )
                .filter("source != target")
                .groupBy("source", F.col("target").alias("node"))
                .agg(*agg_exprs)
            )
        pairs = checkpoint_df(pairs)
    return pairs.selectExpr("source", "node AS target", "fewest_links", "best_chance")
