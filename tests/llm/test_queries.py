"""Test the corpus queries on the sample tables against SQL or plain Python references."""

import zlib
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from punctual.expected import expected_sql
from punctual.llm import queries
from tests.compare import assert_matches_sql, assert_rows, get_query_plan
from tests.llm.samples import VECTOR_SCHEMA, table, with_clashing_columns, words_of
from tests.llm.test_neighbours import recall
from tests.llm.test_pii import plain_spans


@pytest.fixture(scope="module")
def corpus_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


def read(table_dir: str, table_name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{table_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


@pytest.fixture(scope="module")
def docs(corpus_dir) -> list[tuple]:
    return read(corpus_dir, "documents", "doc_id", "text")


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "column", "accuracy"),
    [
        (queries.quality_scores, "quality", 0.99),
        (queries.toxicity_scores, "toxic", 0.98),
    ],
)
def test_held_out_accuracy(spark, data_dir, query, column, accuracy):
    table_dir = str(data_dir / "sf0.1")
    labels = dict(read(table_dir, "labels", "doc_id", column))
    scored_rows = query(spark, table_dir).collect()
    assert_rows(
        [(row.doc_id,) for row in scored_rows], read(table_dir, "documents", "doc_id")
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scored_rows
    )
    eval_rows = [row for row in scored_rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) >= accuracy
    )


def test_section_token_counts(spark, corpus_dir, docs, encoding):
    counts_df = queries.section_token_counts(spark, corpus_dir)
    totals_df = counts_df.selectExpr(
        "doc_id", "n_tokens", "head_tokens + body_tokens + foot_tokens"
    )
    assert_rows(
        totals_df, [(n, *[len(encoding.encode_ordinary(text))] * 2) for n, text in docs]
    )
    assert "Exchange" not in get_query_plan(counts_df)


def test_personal_data_spans(spark, corpus_dir, docs):
    expected = []
    for doc_id, text in docs:
        spans = plain_spans(text)
        counts = map(
            [span[0] for span in spans].count, ["email", "ip", "card", "phone"]
        )
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end, _ in spans
        )
        expected.append(
            (doc_id, *counts, sha256_hex(serialized_spans), serialized_spans, 0)
        )
    assert_rows(queries.personal_data_spans(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.near_duplicate_documents,
        queries.near_duplicate_embeddings,
    ],
)
def test_exact_queries_match_reference_sql(spark, corpus_dir, query):
    assert_matches_sql(query(spark, corpus_dir), expected_sql(query), corpus_dir)


def test_token_round_trip(spark, corpus_dir, docs, encoding):
    token_ids = {n: encoding.encode_ordinary(text) for n, text in docs}
    expected = [
        (
            n,
            len(token_ids[n]),
            sha256_hex(",".join(map(str, token_ids[n]))),
            sha256_hex(t),
        )
        for n, t in docs
    ]
    assert_rows(queries.token_round_trip(spark, corpus_dir), expected)


def test_nearest_neighbours(spark, corpus_dir):
    rows = sorted(read(corpus_dir, "embeddings", "vec_id", "embedding"))
    actual = queries.nearest_neighbours(spark, corpus_dir).collect()
    assert (
        recall(actual, np.array([row[1] for row in rows]), range(0, len(rows), 20), 20)
        >= 0.99
    )


def test_source_mix(spark, corpus_dir, docs):
    mix_rows = queries.source_mix(spark, corpus_dir).collect()
    sizes = [(doc_id, len(words_of(text))) for doc_id, text in docs]
    assert_rows([(row.doc_id, row.size) for row in mix_rows], sizes)
    assert all(row.taken <= 3 * row.size for row in mix_rows)
    targets = dict(sorted((row.source, row.target) for row in mix_rows))
    assert sum(targets.values()) == pytest.approx(sum(size for _, size in sizes))
    first, second, third, *_ = targets.values()
    assert [first / third, second / third] == pytest.approx([5, 2])
    for source, target in targets.items():
        source_rows = [row for row in mix_rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


@pytest.mark.parametrize("rows", [0, 2])
def test_handles_empty_and_all_null_tables(spark, rank_file, tmp_path, rows):
    schemas = {
        "documents": "doc_id long, text string, source string",
        "labels": "doc_id long, quality int, toxic int",
        "embeddings": VECTOR_SCHEMA,
    }
    for name, schema in schemas.items():
        nulls_df = with_clashing_columns(
            table(spark, [(None, None, None)] * rows, schema)
        )
        nulls_df.write.parquet(f"{tmp_path}/{name}.parquet")
    row_preserving_queries = [
        queries.quality_scores,
        queries.section_token_counts,
        queries.personal_data_spans,
        queries.repeated_passages,
        queries.token_round_trip,
        queries.near_duplicate_documents,
        queries.toxicity_scores,
        queries.near_duplicate_embeddings,
        queries.source_mix,
    ]
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda query: query(spark, str(tmp_path)).collect(), row_preserving_queries
        )
    assert list(map(len, results)) == [rows] * len(row_preserving_queries)
    assert queries.nearest_neighbours(spark, str(tmp_path)).collect() == []
