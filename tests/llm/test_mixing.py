"""Tests for data mixing: source targets, shard quota allocation and the resulting mix."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from punctual.llm.mixing import Corpus
from punctual.llm.quotas import block_permutations, capped_targets, shard_quotas
from tests.compare import assert_rows
from tests.llm.samples import generate_prose, table, with_clashing_columns

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def test_excess_from_capped_sources_is_redistributed_by_weight():
    assert capped_targets([10, 80, 410, 500], [5, 2, 1, 2], 1, 3) == pytest.approx(
        [30, 240, 730 / 3, 1460 / 3]
    )
    assert capped_targets([0, 10, 90], [1, 1, 0], 1, 3) == [0, 30, 0]


def test_shards_cover_all_quotas_and_are_balanced():
    quotas = np.array([5000, 0, 3, 2000])
    starts, counts = np.transpose(
        [shard_quotas(quotas, 37, shard, 1) for shard in range(37)], (1, 0, 2)
    )
    assert np.array_equal(counts.sum(axis=0), quotas)
    assert np.array_equal(starts, counts.cumsum(axis=0) - counts)
    assert np.ptp(counts.sum(axis=1)) <= 1


def test_shard_counts_follow_hypergeometric_distribution():
    counts = [
        shard_quotas(np.array([300, 700]), 10, 4, seed)[1][0] for seed in range(2000)
    ]
    assert np.mean(counts) == pytest.approx(30, rel=0.02)
    assert np.var(counts) == pytest.approx(100 * 0.3 * 0.7 * 900 / 999, rel=0.1)


def test_block_permutations_are_bijective():
    quotas = np.array([1, 2, 12, 360])
    for quota, (step, shift) in zip(quotas, block_permutations(quotas, 0), strict=True):
        assert sorted((step * np.arange(quota) + shift) % quota) == list(range(quota))


def test_mix_meets_targets_in_every_shard(spark):
    sources = ["hot"] * 9000 + ["b"] * 2000 + [None] * 100
    rows = [(n, "w " * (1 + n % 20), source) for n, source in enumerate(sources)]
    docs_df = table(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    weights = {"hot": 1, "b": 1, None: 5}
    mix = Corpus.measure(docs_df).mix(weights, shard_words=25_000, block_words=50)
    ledger_rows = mix.ledger().collect()
    for source, target in {None: 3150, "b": 56_700, "hot": 56_700}.items():
        source_rows = [row for row in ledger_rows if row.source == source]
        assert {row.target for row in source_rows} == {target}
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=10)
        assert np.ptp([row.taken / row.size for row in source_rows]) <= 1

    sampled_rows = (
        mix.documents("shard").withColumn("partition", F.spark_partition_id()).collect()
    )
    expected_assignments = [
        (row.doc_id, shard) for row in ledger_rows for shard in row.shards
    ]
    assert_rows(
        [(row.doc_id, row.partition) for row in sampled_rows], expected_assignments
    )
    for shard in range(5):
        shard_sources = [row.source for row in sampled_rows if row.shard == shard]
        assert Counter(shard_sources[:1000])["hot"] == pytest.approx(486, abs=100)
    repartitioned_mix = Corpus.measure(docs_df.repartition(7)).mix(
        weights, shard_words=25_000, block_words=50
    )
    assert_rows(repartitioned_mix.ledger(), ledger_rows)


def test_mix_handles_edge_case_rows(spark):
    rows = [(None, "a b", "é")] * 5000 + [
        (1, None, "Z"),
        (2, "", None),
        (3, generate_prose(90_000, 1), "a"),
    ]
    docs_df = with_clashing_columns(table(spark, rows, SOURCE_DOCUMENT_SCHEMA))
    corpus = Corpus.measure(docs_df)
    assert list(corpus.words.items()) == [
        ("Z", 0),
        ("a", 90_000),
        ("é", 10_000),
        (None, 0),
    ]
    mix = corpus.mix(dict.fromkeys(corpus.words, 1))
    expected = [(None, 6)] * 5000 + [(1, 0), (2, 0), (3, 90_000)]
    assert_rows(mix.ledger().select("doc_id", "taken"), expected)
    assert mix.documents().columns == docs_df.columns
    assert_rows(
        mix.documents("shard").groupBy("doc_id").count(), [(None, 15_000), (3, 1)]
    )
    assert Corpus.measure(docs_df.limit(0)).mix({}).ledger().collect() == []
