"""Mix sources by target weight into shards that each hold an unbiased sample of the mix.

Each source's documents are shuffled, and that order is repeated for as many epochs as its target
requires. The resulting word stream is split into blocks, and each document is assigned to the block
containing its midpoint. Documents are therefore never split, and a source misses its target by at
most half a document. A splitting tree allocates each source's blocks across the shards, each shard
takes its own slice of the block permutation, and documents are shuffled within each shard.

Planning uses document sizes only. Text is not shuffled until shards have been assigned.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from punctual.functions.text import quoted
from punctual.llm.arrays import group_indices, prepare_workers, concat_ranges
from punctual.llm.quotas import block_permutations, capped_targets, shard_quotas
from punctual.llm.rows import DOCUMENT_KEY, document_key
from punctual.llm.words import WORD_PATTERN
from punctual.operators.joins import join_lookup
from punctual.session import create_local_df, materialize_parquet

MAX_SOURCES = 100_000

_ROW_KEY = [*DOCUMENT_KEY, "rest_hash"]
# Target number of documents per window partition when computing cumulative offsets.
_RUN_DOCUMENTS = 4096
# NumPy's sampler requires a population of fewer than a billion items.
_MAX_BLOCKS = 5 * 10**8
_SOURCES_SCHEMA = (
    "source string, number long, source_size long, target double, runs long"
)


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Pack each row into a `row` struct and add a key shared only by exact duplicates."""
    metadata = F.struct(*[quoted(name) for name in docs.columns if name != "text"])
    metadata_hash = F.xxhash64(F.to_json(metadata)).alias("rest_hash")
    return docs.select(*document_key(), metadata_hash, F.struct("*").alias("row"))


@dataclass(frozen=True)
class Corpus:
    """Documents with their word counts, plus word and row totals per source."""

    docs: DataFrame
    sizes: DataFrame
    words: dict[str | None, int]
    rows: dict[str | None, int]

    @classmethod
    def measure(cls, docs: DataFrame) -> Self:
        """Count the words in rows with `doc_id`, `text` and `source`. Null text counts as 0 words.

        Sources are sorted by code point, with null as its own source, sorted last. Duplicate rows
        count as separate documents. Raises `ValueError` for more than `MAX_SOURCES` sources.
        """
        size = F.coalesce(
            F.regexp_count("row.text", F.lit(WORD_PATTERN)), F.lit(0)
        ).cast("long")
        source = F.col("row.source").cast("string").alias("source")
        word_counts = _with_row_key(docs).select(
            *_ROW_KEY, "row.doc_id", source, size.alias("size")
        )
        sizes = materialize_parquet(_number_duplicates(word_counts), "sizes")
        totals = sizes.groupBy("source").agg(F.sum("size"), F.count("*"))
        sources = totals.orderBy(F.asc_nulls_last("source")).take(MAX_SOURCES + 1)
        if len(sources) > MAX_SOURCES:
            raise ValueError(
                f"a mix has {MAX_SOURCES} sources at most; group them first"
            )
        words_by_source = {source: words for source, words, _ in sources}
        return cls(
            docs, sizes, words_by_source, {source: rows for source, _, rows in sources}
        )

    def mix(
        self,
        weights: Mapping[str | None, float],
        fraction: float = 1.0,
        max_epochs: int = 3,
        shard_words: int = 2**22,
        block_words: int = 2**11,
        seed: int = 0,
    ) -> "Mix":
        """Sample `fraction` of the corpus's words, allocated across the sources by `weights`.

        No document is sampled more than `max_epochs` times. Sources without a weight and documents
        without words are excluded. The sample is deterministic for the given rows and arguments,
        regardless of partitioning.
        """
        spark = self.docs.sparkSession
        word_counts = list(self.words.values())
        source_weights = [weights.get(source, 0) for source in self.words]
        targets = capped_targets(word_counts, source_weights, fraction, max_epochs)
        run_counts = [ceil(rows / _RUN_DOCUMENTS) for rows in self.rows.values()]
        source_rows = zip(
            self.words,
            range(len(word_counts)),
            word_counts,
            targets,
            run_counts,
            strict=True,
        )
        sources = create_local_df(
            spark, source_rows, StructType.fromDDL(_SOURCES_SCHEMA)
        )
        # Serialise the source to JSON to get a null-safe join key.
        join_key = F.to_json(F.struct("source"))
        lookup = sources.withColumn("key", join_key).drop("source")
        documents = join_lookup(self.sizes.withColumn("key", join_key), lookup, ["key"])

        block_words = max(block_words, ceil(sum(targets) / _MAX_BLOCKS))
        quotas = np.array([ceil(target / block_words) for target in targets], np.int64)
        num_shards = max(1, ceil(sum(targets) / shard_words))
        samples = _sample_epochs(documents, max_epochs, block_words, seed).join(
            _assign_blocks_to_shards(spark, quotas, num_shards, seed),
            ["number", "block"],
        )
        sort_key = F.xxhash64(*_ROW_KEY, "repeat", "epoch", F.lit(seed)).alias("order")
        samples = samples.select(*_ROW_KEY, "repeat", "epoch", "shard", sort_key)
        return Mix(self.docs, documents, samples, num_shards)


@dataclass(frozen=True)
class Mix:
    """A sampling plan: which documents are sampled, how many times, and into which shards."""

    docs: DataFrame
    sizes: DataFrame
    draws: DataFrame
    shards: int

    def ledger(self) -> DataFrame:
        """Return each corpus row's sampled word count (`taken`) and assigned `shards`.

        `doc_id`, `size`, `source_size`, `target` and `source` record the sampling inputs.
        """
        join_keys = [*_ROW_KEY, "repeat"]
        sorted_shards = F.sort_array(F.collect_list("shard")).alias("shards")
        shards = F.coalesce("shards", F.array())
        return self.sizes.join(
            self.draws.groupBy(join_keys).agg(sorted_shards), join_keys, "left"
        ).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.size(shards)).alias("taken"),
            "source",
            shards.alias("shards"),
        )

    def documents(self, shard_column: str | None = None) -> DataFrame:
        """Return the sampled documents with all their columns, one row per sample.

        Each shard is contained in one partition, in shuffled order. If `shard_column` is given, the
        shard number is added under that name, replacing any existing column.
        """
        sampled = (
            _with_row_key(self.docs).dropDuplicates(_ROW_KEY).join(self.draws, _ROW_KEY)
        )
        shuffled = sampled.repartitionById(self.shards, "shard").sortWithinPartitions(
            "shard", "order"
        )
        if shard_column is None:
            return shuffled.select("row.*")
        columns = [
            F.col("row")[name].alias(name)
            for name in self.docs.drop(shard_column).columns
        ]
        return shuffled.select(*columns, F.col("shard").alias(shard_column))


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Add a `repeat` index that distinguishes duplicate rows.

    Duplicates are counted and then re-expanded in bounded runs, so they never pile up in one task.
    """
    run_starts = F.explode(F.expr(f"sequence(0, count - 1, {_RUN_DOCUMENTS})"))
    repeat_index = F.explode(
        F.expr(f"sequence(run, least(run + {_RUN_DOCUMENTS}, count) - 1)")
    )
    counts = df.groupBy(df.columns).count().withColumn("run", run_starts)
    return counts.repartition(*_ROW_KEY, "run").select(
        *df.columns, repeat_index.alias("repeat")
    )


def _sample_epochs(
    documents: DataFrame, max_epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Return a row for each `epoch` in which a document's midpoint is below its source's target."""
    shuffle_key = F.xxhash64(*_ROW_KEY, "repeat", F.lit(seed))
    bucketed = documents.filter("size > 0").withColumns(
        {"lot": shuffle_key, "run": F.pmod(shuffle_key, "runs")}
    )
    run_totals = bucketed.groupBy("number", "run").agg(F.sum("size").alias("words"))
    run_offset = F.sum("words").over(
        Window.partitionBy("number").orderBy("run")
    ) - F.col("words")
    run_window = Window.partitionBy("number", "run").orderBy("lot", *_ROW_KEY, "repeat")
    midpoint = F.col("earlier") + F.sum("size").over(run_window) - F.col("size") / 2
    position = F.col("epoch") * F.col("source_size") + F.col("middle")
    return (
        bucketed.join(
            run_totals.select("number", "run", run_offset.alias("earlier")),
            ["number", "run"],
        )
        .withColumn("middle", midpoint)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .filter(position < F.col("target"))
        .withColumn("block", F.floor(position / block_words))
    )


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, num_shards: int, seed: int
) -> DataFrame:
    """Return exactly one row per source `number` and `block`, with its assigned `shard`."""
    steps, shifts = (
        np.array(list(block_permutations(quotas, seed)), np.int64).reshape(-1, 2).T
    )

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                starts, counts = shard_quotas(quotas, num_shards, shard, seed)
                source = group_indices(counts)
                blocks = (
                    steps[source] * concat_ranges(starts, counts) + shifts[source]
                ) % quotas[source]
                columns = [source, blocks, np.full(len(blocks), shard, np.int32)]
                yield pa.record_batch(columns, ["number", "block", "shard"])

    prepare_workers()
    # Materialise for accurate size statistics. Spark would otherwise estimate from the shard range.
    assignments = spark.range(num_shards).mapInArrow(
        assign_blocks, "number long, block long, shard int"
    )
    return materialize_parquet(assignments, "blocks")
