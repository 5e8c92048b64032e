"""Exact Jaccard similarity links between sets, with or without precomputed candidate pairs.

Sets are rows of `node`, `size` and `shingles`. Pairs and links are rows of `source` and `target`.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from punctual.llm.arrays import (
    lengths_of,
    group_indices,
    concat_ranges,
    union_components,
)
from punctual.operators.graphs import connected_components
from punctual.operators.joins import (
    find_hot_keys,
    join_lookup,
    join_salted,
    aggregate_by_key,
    estimate_size_bytes,
)
from punctual.session import materialize_parquet

# Target shingles per tile, and a minimum load per set that bounds the number of sets in a tile.
_TILE_SHINGLES, _LEAST_LOAD = 2**18, 2**8


def _meets_jaccard_threshold[N: (Column, np.ndarray)](
    overlap: N, size: N | int, other_size: N, percent: int
) -> N:
    """Check that the overlap is at least `percent` of the union (size + other_size - overlap)."""
    return (100 + percent) * overlap >= percent * (size + other_size)


def _verify_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard similarity is at least `percent`."""
    canonical_pair = [
        "greatest(source, target) AS source",
        "least(source, target) AS target",
    ]
    pairs = materialize_parquet(pairs.selectExpr(*canonical_pair).distinct(), "pairs")
    pairs_bytes = estimate_size_bytes(pairs)
    if not pairs_bytes:
        return pairs
    joined = pairs
    hot_keys = find_hot_keys(
        pairs.selectExpr("explode(array(source, target)) AS node"), "node"
    )
    for side in ("source", "target"):
        side_sets = sets.select(
            F.col("node").alias(side), F.col("shingles").alias(f"{side}_set")
        )
        candidate_sets = join_lookup(
            side_sets, pairs.select(side), [side], "left_semi", pairs_bytes
        )
        salt = F.xxhash64("source", "target")
        joined = join_salted(
            joined, candidate_sets, side, hot_keys.withColumnRenamed("node", side), salt
        )
    overlap = F.size(F.array_intersect("source_set", "target_set")).cast("long")
    sizes = [F.size(column).cast("long") for column in ("source_set", "target_set")]
    links = joined.filter(_meets_jaccard_threshold(overlap, *sizes, percent))
    return materialize_parquet(links.select("source", "target"), "links")


def similar_components(
    sets: DataFrame, pairs: DataFrame, self_join_sets: DataFrame, percent: int
) -> DataFrame:
    """Return (node, component) rows for the links among `pairs` and within `self_join_sets`.

    `self_join_sets` holds the sets with too many candidate pairs to enumerate. Similar sets share
    one of their rarest shingles (the prefix filter of Xiao et al., 2008), which prunes those that
    share only a common passage. The sets in each such shingle's posting list are then compared with
    one pivot, which connects a cluster of near-duplicates with one link each. Only sets that remain
    in different components are compared pairwise.
    """
    postings = materialize_parquet(
        _build_prefix_index(self_join_sets, percent), "holders"
    )
    pivot_pairs = postings.filter("node != pivot").selectExpr(
        "node AS source", "pivot AS target"
    )
    links = _verify_pairs(pairs.union(pivot_pairs), sets, percent)
    components = materialize_parquet(connected_components(links), "components")
    unresolved = materialize_parquet(
        _unresolved_postings(postings, components), "unsettled"
    )
    if unresolved.isEmpty():
        return components
    cross_links = materialize_parquet(
        _cross_component_links(unresolved, self_join_sets, percent), "links"
    )
    if cross_links.isEmpty():
        return components
    return connected_components(
        cross_links.union(components.filter("node != component"))
    )


def _build_prefix_index(sets: DataFrame, percent: int) -> DataFrame:
    """Index each set by the shingles that could be the rarest it shares with a similar set.

    `reach` counts a set's shingles from this one to its most frequent. It bounds the overlap with
    any set that shares no rarer one. A shingle's pivot is its set with the fewest rarer shingles.
    """
    postings = sets.select("node", "size", F.explode("shingles").alias("shingle"))
    shared_shingles = aggregate_by_key(
        postings, ["shingle"], F.count("*").alias("count")
    ).filter("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    reach = F.row_number().over(frequency_window).cast("long").alias("reach")
    ranked = postings.join(shared_shingles, "shingle").select(
        "shingle", "node", "size", reach
    )
    prefixes = materialize_parquet(
        ranked.filter(100 * F.col("reach") >= percent * F.col("size")), "prefixes"
    )
    shingle_stats = aggregate_by_key(
        prefixes,
        ["shingle"],
        F.count("*").alias("members"),
        F.min("size").alias("least_size"),
        F.expr("min(struct(size - reach, size, node)).node AS pivot"),
    )
    can_link = _meets_jaccard_threshold(
        F.col("reach"), F.col("size"), F.col("least_size"), percent
    )
    return (
        prefixes.join(shingle_stats.filter("members > 1"), "shingle")
        .filter(can_link)
        .drop("least_size")
    )


def _unresolved_postings(postings: DataFrame, components: DataFrame) -> DataFrame:
    """Return the postings of shingles that still span multiple components, keyed by `pivot`."""
    labelled = postings.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    shingles = aggregate_by_key(
        labelled, ["shingle"], F.expr("min(component) < max(component) AS divided")
    )
    unresolved = labelled.join(shingles.filter("divided"), "shingle")
    return unresolved.select("pivot", "node", "size", "component").distinct()


def _cross_component_links(
    members: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return enough links to connect all components that have similar sets under the same pivot.

    Every such pair has an endpoint outside the pivot's largest component, so tiles of those sets
    are cogrouped with tiles of all members. Each tile pair emits at most one link per component.
    """
    load = F.sum(F.greatest("size", F.lit(_LEAST_LOAD)) / _TILE_SHINGLES).alias("load")
    pivot_stats = aggregate_by_key(
        members.groupBy("pivot", "component").agg(load),
        ["pivot"],
        F.expr("max(struct(load, component)).component AS largest"),
        F.expr("ceil(sum(load) - max(load)) AS our_tiles"),
        F.expr("ceil(sum(load)) AS their_tiles"),
    )
    enriched = materialize_parquet(members.join(pivot_stats, "pivot"), "tiles")
    lookup_bytes = estimate_size_bytes(enriched)

    def group_by_tile_pair(nodes: DataFrame, side: str, other_side: str) -> GroupedData:
        tiles = join_lookup(
            sets.select("node", "shingles"), nodes, ["node"], lookup_size=lookup_bytes
        )
        # Re-alias the columns to avoid ambiguous references between the two sides of the cogroup.
        return tiles.selectExpr(
            "pivot AS pivot",
            "component AS component",
            "shingles AS shingles",
            f"pmod(xxhash64(node), {side}_tiles) AS {side}_tile",
            f"explode(sequence(0, {other_side}_tiles - 1)) AS {other_side}_tile",
        ).groupBy("pivot", "our_tile", "their_tile")

    outside_largest = enriched.filter("component != largest")
    tile_pairs = group_by_tile_pair(outside_largest, "our", "their").cogroup(
        group_by_tile_pair(enriched, "their", "our")
    )
    return tile_pairs.applyInArrow(
        lambda left, right: _spanning_links(left, right, percent),
        "source long, target long",
    )


def _spanning_links(left: pa.Table, right: pa.Table, percent: int) -> pa.Table:
    """Probe an inverted index of `right` with each `left` set, and link the matching components."""
    all_components = np.append(
        left["component"].to_numpy(), right["component"].to_numpy()
    )
    components, component_indices = np.unique(all_components, return_inverse=True)
    roots = np.arange(len(components))
    sizes, shingles = (
        lengths_of(right["shingles"]),
        pc.list_flatten(right["shingles"]).to_numpy(),
    )
    order = np.argsort(shingles)
    shingles, postings = shingles[order], group_indices(sizes)[order]
    for component_index, probe_set in zip(
        component_indices, left["shingles"], strict=False
    ):
        starts, ends = (
            np.searchsorted(shingles, probe_set.values, side)
            for side in ("left", "right")
        )
        overlaps = np.bincount(
            postings[concat_ranges(starts, ends - starts)], minlength=len(right)
        )
        matches = component_indices[len(left) :][
            _meets_jaccard_threshold(overlaps, len(probe_set), sizes, percent)
        ]
        roots = union_components(roots, np.full(len(matches), component_index), matches)
    is_merged = roots != np.arange(len(components))
    return pa.table(
        {"source": components[is_merged], "target": components[roots[is_merged]]}
    )
