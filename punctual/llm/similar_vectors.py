"""Exact cosine similarity self-join of embeddings, and the connected components of its pairs.

1. Identical vectors are deduplicated into one node, so duplicates are never compared.
2. Each label's nodes are ordered by a random hyperplane hash and partitioned into blocks of bounded
   size. Each block is indexed with a cover tree.
3. A block pair is pruned if the bounding balls of its tree roots are too far apart. Neighbouring
   block pairs form a tile, whose task receives each tree once and runs a dual-tree search per pair.

Pruning needs clustered vectors. On uniform high-dimensional data no exact method can prune much,
and the work is quadratic in a label's size, though still distributed over tasks of bounded size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from punctual.llm.arrays import (
    lengths_of,
    lists_to_matrix,
    apply_in_chunks,
    matrix_to_lists,
    union_components,
)
from punctual.llm.cover_tree import TOLERANCE, CoverTree, chord_distance
from punctual.llm.rows import with_component_ids
from punctual.llm.vectors import normalise_rows, is_usable_vector
from punctual.operators.graphs import connected_components
from punctual.operators.joins import find_hot_keys, join_salted
from punctual.session import materialize_parquet

# Vectors are only compared within a space, i.e. with the same label and dimensionality.
_VECTOR_SPACE_KEY = ["label", "width"]
_PLANES = 12
# Maximum number of blocks on each side of a tile.
_TILE_SIDE = 16
# Limits how many roots one task joins to their whole space, and how often it replicates a tree.
_ROWS_PER_SALT = 16
_TREE_STRUCTURE_COLUMNS = ["centre", "radius", "first_child", "children"]
_TREE_SCHEMA = (
    "block long, part long, nodes array<long>, copies array<long>, points array<double>,"
    " centre array<long>, radius array<double>, first_child array<long>, children array<long>"
)


@dataclass(frozen=True)
class _Block:
    """A block's node ids, their row counts, and the cover tree over their unit vectors."""

    nodes: np.ndarray
    copies: np.ndarray
    tree: CoverTree

    @classmethod
    def read(cls, row: pa.StructScalar) -> Self:
        nodes, copies, points, *structure = (
            row[name].values.to_numpy()
            for name in ["nodes", "copies", "points", *_TREE_STRUCTURE_COLUMNS]
        )
        return cls(nodes, copies, CoverTree(points.reshape(len(nodes), -1), *structure))

    def pairs(
        self, other: "_Block", cosine: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of linked nodes. A self-join yields each unordered pair once."""
        for left_indices, right_indices in self.tree.pairs(other.tree, cosine):
            is_canonical = (left_indices < right_indices) | (
                self.nodes[0] != other.nodes[0]
            )
            yield left_indices[is_canonical], right_indices[is_canonical]


def _build_block_tree(rows: pa.Table) -> pa.Table:
    """Build a block's cover tree and return it as one row, keyed by its minimum node id."""
    rows = rows.sort_by("node")
    vectors = rows["embedding"].combine_chunks()
    tree = CoverTree.over(normalise_rows(lists_to_matrix(vectors, len(vectors[0])))[0])
    arrays = {
        "nodes": rows["node"].to_numpy(),
        "copies": rows["copies"].to_numpy(),
        **vars(tree),
    }
    list_columns = {
        name: matrix_to_lists(values.reshape(1, -1)) for name, values in arrays.items()
    }
    return pa.table(
        {"block": rows["node"][:1], "part": rows["part"][:1], **list_columns}
    )


def _hyperplane_hashes(vectors: pa.ListArray) -> pa.Array:
    """Hash each vector to one bit per random hyperplane, set if it lies on the positive side."""
    width = lengths_of(vectors).max()
    planes = np.random.default_rng(0).standard_normal((width, _PLANES))
    bits = normalise_rows(lists_to_matrix(vectors, width))[0] @ planes > 0
    return pa.array(bits @ 2 ** np.arange(_PLANES))


def _iter_block_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[_Block, _Block]]:
    """Load a tile's blocks and pair each with its `partners` in that tile."""
    blocks, partners = {}, {}
    for batch in batches:
        block_ids = batch["block"].to_pylist()
        blocks |= zip(block_ids, map(_Block.read, batch["tree"]), strict=True)
        partners |= zip(block_ids, batch["partners"].to_pylist(), strict=True)
    return (
        (blocks[left_id], blocks[right_id])
        for left_id in partners
        for right_id in partners[left_id]
    )


def _summarise_matches(left: _Block, right: _Block, cosine: float) -> pa.RecordBatch:
    """Aggregate two blocks' matches to a row per linked node, with its root and link count."""
    nodes = np.append(left.nodes, right.nodes)
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for left_indices, right_indices in left.pairs(right, cosine):
        np.add.at(link_counts, left_indices, right.copies[right_indices])
        np.add.at(
            link_counts, len(left.nodes) + right_indices, left.copies[left_indices]
        )
        roots = union_components(roots, left_indices, len(left.nodes) + right_indices)
    is_linked = link_counts > 0
    columns = [nodes[is_linked], nodes[roots[is_linked]], link_counts[is_linked]]
    return pa.record_batch(columns, ["source", "target", "links"])


@dataclass(frozen=True)
class VectorForest:
    """An embedding index: the input `rows`, their distinct vectors as `nodes`, and cover trees."""

    rows: DataFrame
    nodes: DataFrame
    trees: DataFrame

    @classmethod
    def build(cls, vectors: DataFrame, block_components: int = 2**18) -> Self:
        """Build the index from `vec_id`, `embedding` and `label`. Other columns are ignored.

        Rows are compared only if they have the same non-null label and the same dimensionality.
        A vector that is null, zero, or has a null or non-finite component is never linked.
        Each block holds about `block_components` vector components in total.
        """
        rows = vectors.select("vec_id", "label", "embedding")
        distinct_vectors = (
            rows.filter(F.col("label").isNotNull() & is_usable_vector("embedding"))
            .groupBy("label", "embedding")
            .agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"))
        )
        node_columns = {
            "node": F.monotonically_increasing_id(),
            "width": F.size("embedding"),
            "cell": apply_in_chunks(_hyperplane_hashes, "long", F.col("embedding")),
        }
        nodes = materialize_parquet(
            distinct_vectors.withColumns(node_columns), "vectors"
        )
        # A space has at most 2 ** _PLANES hash cells. A large cell spans multiple blocks.
        cell_offset = F.sum("count").over(
            Window.partitionBy(_VECTOR_SPACE_KEY).orderBy("cell")
        ) - F.col("count")
        cells = (
            nodes.groupBy(*_VECTOR_SPACE_KEY, "cell")
            .count()
            .withColumn("before", cell_offset)
        )
        position = F.col("before") + F.pmod(F.xxhash64("embedding"), "count")
        # The tree overhead per node is roughly the size of 16 vector components.
        part = F.floor(
            position * F.greatest("width", F.lit(16)) / block_components
        ).alias("part")
        blocks = nodes.join(cells, [*_VECTOR_SPACE_KEY, "cell"]).select(
            *_VECTOR_SPACE_KEY, part, "node", "copies", "embedding"
        )
        trees = blocks.groupBy(*_VECTOR_SPACE_KEY, "part").applyInArrow(
            _build_block_tree, _TREE_SCHEMA
        )
        return cls(rows, nodes, materialize_parquet(trees, "trees"))

    def _near_blocks(self, cosine: float) -> DataFrame:
        """Return each `space`'s block pairs (`ours`, `theirs`) not pruned by root distance."""
        spaces = self.nodes.select("node", F.to_json(F.struct(_VECTOR_SPACE_KEY))).toDF(
            "block", "space"
        )
        centre = "slice(points, 1, size(points) DIV size(nodes)) AS centre"
        bounding_balls = self.trees.selectExpr(
            "block", "part", centre, "radius[0] AS radius"
        )
        roots = materialize_parquet(bounding_balls.join(spaces, "block"), "roots")
        left, right = (
            roots.select(
                "space", F.struct("block", "part", "centre", "radius").alias(side)
            )
            for side in ("ours", "theirs")
        )
        hot_keys = find_hot_keys(roots, "space", _ROWS_PER_SALT)
        squared_diffs = F.zip_with(
            "ours.centre", "theirs.centre", lambda a, b: (a - b) * (a - b)
        )
        distance = F.sqrt(
            F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        )
        max_distance = (
            F.col("ours.radius")
            + F.col("theirs.radius")
            + chord_distance(cosine)
            + TOLERANCE
        )
        block_pairs = join_salted(
            left, right, "space", hot_keys, F.xxhash64("ours.block")
        ).filter(
            (F.col("ours.part") <= F.col("theirs.part")) & (distance <= max_distance)
        )
        side_exprs = [
            f"struct({side}.block, {side}.part) AS {side}"
            for side in ("ours", "theirs")
        ]
        return materialize_parquet(
            block_pairs.selectExpr("space", *side_exprs), "meetings"
        )

    def _tiles(self, cosine: float) -> GroupedData:
        """Group blocks by tile, each `block` with its `tree` and the `partners` to compare it with.

        A tile with n blocks per side shuffles 2n trees for n * n block pairs. So tiles are as large
        as memory allows while leaving a few per core. Tile size does not affect the results.
        """
        block_pairs = self._near_blocks(cosine)
        parallelism = block_pairs.sparkSession.sparkContext.defaultParallelism
        tile_side = min(
            max(1, isqrt(block_pairs.count() // (2 * parallelism))), _TILE_SIDE
        )
        endpoints = block_pairs.selectExpr(
            f"xxhash64(space, ours.part DIV {tile_side}, theirs.part DIV {tile_side}) AS tile",
            "stack(2, ours.block, theirs.block, theirs.block, NULL) AS (block, partner)",
        )
        partner_lists = endpoints.groupBy("tile", "block").agg(
            F.collect_list("partner").alias("partners")
        )
        tile_blocks = materialize_parquet(partner_lists, "tiles")
        trees = self.trees.select("block", F.struct("*").alias("tree"))
        hot_keys = find_hot_keys(tile_blocks, "block", _ROWS_PER_SALT)
        return join_salted(
            tile_blocks, trees, "block", hot_keys, F.col("tile")
        ).groupBy("tile")

    def pairs(self, cosine: float) -> DataFrame:
        """Return each linked pair of distinct vectors once, as `source` and `target` node ids."""

        def find_tile_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for left, right in _iter_block_pairs(batches):
                for left_indices, right_indices in left.pairs(right, cosine):
                    endpoints = [left.nodes[left_indices], right.nodes[right_indices]]
                    yield pa.record_batch(endpoints, ["source", "target"])

        return self._tiles(cosine).applyInArrow(
            find_tile_pairs, "source long, target long"
        )

    def groups(self, cosine: float) -> DataFrame:
        """Return `vec_id`, `n_links`, `component_id` and `kept` for each input row.

        `n_links` counts the other rows with similarity of at least `cosine`, including duplicates.
        `component_id` is the minimum vec_id in the row's connected component, and `kept` is true if
        that is the row's own id. `component_id` is null only if all ids in the component are null.
        """

        def summarise_tile(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _summarise_matches(left, right, cosine)
                for left, right in _iter_block_pairs(batches)
            )

        schema = "source long, target long, links long"
        matches = materialize_parquet(
            self._tiles(cosine).applyInArrow(summarise_tile, schema), "links"
        )
        link_counts = matches.groupBy(F.col("source").alias("node")).agg(
            F.sum("links").alias("links")
        )
        node_components = connected_components(matches.filter("source != target"))
        components = with_component_ids(self.nodes, node_components)
        nodes = self.nodes.join(link_counts.join(components, "node"), "node", "left")
        component_id = F.coalesce("component_id", "least_id", "vec_id")
        return self.rows.join(nodes, ["label", "embedding"], "left").select(
            "vec_id",
            F.expr("coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
