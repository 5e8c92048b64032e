"""Inner-product nearest neighbour search using one-bit quantisation (Gao and Long, 2024).

Each vector's residual from the mean is randomly rotated and quantised to its sign bits. Those bits
and two scalars give an unbiased estimate of its inner product with any query, plus an error bound.
The top few candidates are scored exactly, and their k-th best score becomes the pruning threshold.
Any other vector is reranked only if its upper bound reaches that threshold.

Both the queries and the index are partitioned into blocks, so task memory is independent of their
total size.
"""

from dataclasses import dataclass
from math import ceil, sqrt
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctual.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lists_to_matrix,
    apply_in_chunks,
    to_struct_array,
)
from punctual.llm.vectors import normalise_rows, is_usable_vector
from punctual.session import materialize_parquet

# Number of estimates, or components of reranked vectors, that a task holds in memory at once.
_WORKING_CELLS = 2**21
# Tolerance for rounding error in the single-precision estimates.
_ROUNDING = 1e-4
# Fewer queries don't justify replicating the index again, even if cores stay idle.
_MIN_QUERIES = 1024
_TILES_PER_CORE = 3
# Top candidates by upper bound, per requested neighbour, used to set the pruning threshold.
_PROBES = 4


def _filter_usable_vectors(vectors: DataFrame) -> DataFrame:
    usable = vectors.filter(F.col("vec_id").isNotNull() & is_usable_vector("embedding"))
    by_id = usable.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min("embedding").alias("embedding"))


@dataclass(frozen=True)
class Quantiser:
    """A binary quantiser: the mean vector and a rotation into one dimension per code bit."""

    mean: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, mean: np.ndarray, least_bits: int, seed: int) -> Self:
        bits = 8 * ceil(max(len(mean), least_bits) / 8)
        basis, _ = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((bits, len(mean)))
        )
        return cls(mean, basis.T.astype(np.float32))

    @property
    def bits(self) -> int:
        return self.rotation.shape[1]

    def encode(self, vectors: pa.ListArray) -> pa.StructArray:
        """Return each residual's packed `code`, its `length`, and its cosine with the code."""
        unit_residuals, norms = normalise_rows(
            lists_to_matrix(vectors, len(self.mean)) - self.mean
        )
        rotated = unit_residuals @ self.rotation
        codes = np.packbits(rotated > 0, axis=1)
        alignments = np.where(
            norms > 0, np.abs(rotated).sum(axis=1) / sqrt(self.bits), 1.0
        )
        packed = to_binary_array(
            codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
        )
        return to_struct_array(code=packed, length=norms, alignment=alignments)

    def estimators(
        self, block: pa.RecordBatch, confidence: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimator matrix and the error bounds for an index block.

        Multiplying a row by a rotated unit query estimates the query's inner product with that
        residual. Both outputs are relative to the block's largest residual norm, which does not
        affect any query's ranking.
        """
        codes, _ = flatten_bytes(block["code"])
        signs = np.unpackbits(codes).reshape(-1, self.bits).astype(np.float32)
        signs -= 0.5
        norms = block["length"].to_numpy()
        alignments = block["alignment"].to_numpy()
        scales = norms / (norms.max() or 1) / alignments
        signs *= (2 * scales / sqrt(self.bits))[:, None]
        deviations = np.sqrt((1 - alignments**2).clip(0) / (self.bits - 1))
        return signs, (scales * confidence * deviations + _ROUNDING).astype(np.float32)


@dataclass(frozen=True)
class BitIndex:
    """An index of all usable vectors and their binary codes, materialised in shared storage."""

    quantiser: Quantiser
    entries: DataFrame

    @classmethod
    def build(cls, vectors: DataFrame, least_bits: int = 256, seed: int = 0) -> Self:
        """Build an index from the `vec_id` and `embedding` columns. Other columns are ignored.

        A row is skipped if its id is null, or its vector is null, zero, or has a null or non-finite
        component. Rows that share an id are deduplicated to the lexicographically smallest vector.
        Shorter vectors are zero-padded. Codes have one bit per dimension, with a minimum of
        `least_bits`; the error decreases with the square root of the number of bits.
        """
        usable = materialize_parquet(_filter_usable_vectors(vectors), "vectors")
        dim_means = (
            usable.select(F.posexplode("embedding")).groupBy("pos").agg(F.avg("col"))
        )
        mean = np.array([value for _, value in sorted(dim_means.collect())])
        quantiser = Quantiser.around(mean, least_bits, seed)
        return_type = "code binary, length double, alignment double"
        entry = apply_in_chunks(
            quantiser.encode, return_type, F.col("embedding")
        ).alias("entry")
        entries = usable.select("*", entry).select("vec_id", "embedding", "entry.*")
        return cls(quantiser, materialize_parquet(entries, "index"))

    def search(
        self,
        queries: DataFrame,
        k: int,
        confidence: float = 3.0,
        index_block: int = 2**21,
        query_block: int | None = None,
    ) -> DataFrame:
        """Return the `k` nearest neighbours per query as `query_id`, `rank`, `vec_id` and `score`.

        Queries follow the same schema and rules as the input to `build`. An entry with the query's
        own id is excluded. The score is the exact inner product in double precision, and ties go to
        the smaller vec_id. The error bounds span `confidence` standard deviations. Each task gets
        entries totalling about `index_block` components, and up to about `query_block` queries. By
        default, the queries and their results use about as much memory as the index block.
        """
        queries = materialize_parquet(_filter_usable_vectors(queries), "queries")
        dim = len(self.quantiser.mean)
        block_counts = self._blocks(queries.count(), k, index_block, query_block)
        # Components beyond the index dimension would only be multiplied by zero.
        queries = queries.withColumn("embedding", F.slice("embedding", 1, dim))

        def assign_tiles(df: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
            bucketed = df.withColumn(
                hash_col,
                F.pmod(F.xxhash64("vec_id"), block_counts[hash_col]).cast("int"),
            )
            return bucketed.withColumn(
                replica_col,
                F.explode(F.expr(f"sequence(0, {block_counts[replica_col] - 1})")),
            )

        searcher = _BlockSearch(self.quantiser, k, confidence)
        candidates = (
            assign_tiles(queries, "query_block", "index_block")
            .groupBy(*block_counts)
            .cogroup(
                assign_tiles(self.entries, "index_block", "query_block").groupBy(
                    *block_counts
                )
            )
            .applyInArrow(
                lambda query_table, index_table: searcher.nearest(
                    query_table, index_table
                ),
                "query_id long, vec_id long, score double",
            )
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
        return ranked.filter(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _blocks(
        self, num_queries: int, k: int, index_block: int, query_block: int | None
    ) -> dict[str, int]:
        """Return the number of index blocks and query blocks.

        Each side is shuffled once per block of the other, so square tiles minimise shuffle volume.
        Query partitioning does not affect the results.
        """
        dim = len(self.quantiser.mean)
        # Codes unpack to one float per bit; four bits are budgeted as about one vector component.
        entry_cost = max(dim, self.quantiser.bits / 4)
        index_blocks = max(1, ceil(self.entries.count() * entry_cost / index_block))
        blocks_for_memory = num_queries / (query_block or index_block / (dim + 3 * k))
        cores = self.entries.sparkSession.sparkContext.defaultParallelism
        blocks_for_cores = min(
            _TILES_PER_CORE * cores / index_blocks, num_queries / _MIN_QUERIES
        )
        return {
            "index_block": index_blocks,
            "query_block": ceil(max(1, blocks_for_memory, blocks_for_cores)),
        }


@dataclass(frozen=True)
class _BlockSearch:
    """Top-k search of one index block for one block of queries."""

    quantiser: Quantiser
    k: int
    confidence: float

    def nearest(self, queries: pa.Table, entries: pa.Table) -> pa.Table:
        schema = pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        )
        if not len(queries) or not len(entries):
            return schema.empty_table()
        (block,) = entries.combine_chunks().to_batches()
        dim = len(self.quantiser.mean)
        entry_ids = block["vec_id"].to_numpy()
        vectors = lists_to_matrix(block["embedding"], dim)
        estimators, error_bounds = self.quantiser.estimators(block, self.confidence)
        residuals = (vectors - self.quantiser.mean) / (
            block["length"].to_numpy().max() or 1
        )
        results = []
        for batch in queries.to_batches(max(1, _WORKING_CELLS // len(block))):
            query_vectors = lists_to_matrix(batch["embedding"], dim)
            query_ids = batch["vec_id"].to_numpy()
            unit_queries, _ = normalise_rows(query_vectors)
            estimates = (
                unit_queries.astype(np.float32) @ self.quantiser.rotation @ estimators.T
            )
            query_idx, entry_idx = self._contenders(
                unit_queries, residuals, estimates + error_bounds
            )
            is_not_self = query_ids[query_idx] != entry_ids[entry_idx]
            query_idx = query_idx[is_not_self]
            entry_idx = entry_idx[is_not_self]
            scores = _inner_products(query_vectors, query_idx, vectors, entry_idx)
            order = np.lexsort((entry_ids[entry_idx], -scores, query_idx))
            top_k = order[
                np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < self.k
            ]
            columns = [
                query_ids[query_idx[top_k]],
                entry_ids[entry_idx[top_k]],
                scores[top_k],
            ]
            results.append(pa.table(columns, schema=schema))
        return pa.concat_tables(results)

    def _contenders(
        self, unit_queries: np.ndarray, residuals: np.ndarray, upper_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, entry) index pairs whose upper bounds reach the pruning threshold.

        Each query's threshold is set by k + 1 entries, since one may be a self-match. These entries
        are always retained, even if an error bound is violated.
        """
        num_entries = len(residuals)
        num_probes = min(num_entries, _PROBES * (self.k + 1))
        entry_idx = np.argpartition(upper_bounds, -num_probes, axis=1)[
            :, -num_probes:
        ].ravel()
        query_idx = np.arange(len(entry_idx)) // num_probes
        lower_bounds = np.minimum(
            _inner_products(unit_queries, query_idx, residuals, entry_idx),
            upper_bounds[query_idx, entry_idx],
        )
        thresholds = np.sort(lower_bounds.reshape(-1, num_probes))[
            :, [max(0, num_probes - self.k - 1)]
        ]
        return np.divmod(
            np.flatnonzero(upper_bounds >= thresholds.astype(np.float32)), num_entries
        )


def _inner_products(
    queries: np.ndarray,
    query_idx: np.ndarray,
    vectors: np.ndarray,
    entry_idx: np.ndarray,
) -> np.ndarray:
    """Compute each pair's inner product, summing in a fixed order so equal vectors tie exactly."""
    scores = np.empty(len(query_idx))
    chunk_size = max(1, _WORKING_CELLS // 16 // vectors.shape[1])
    for start in range(0, len(query_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores[chunk] = (queries[query_idx[chunk]] * vectors[entry_idx[chunk]]).sum(
            axis=1
        )
    return scores
