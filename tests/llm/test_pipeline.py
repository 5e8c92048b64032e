"""End-to-end tests for the corpus pipeline. The documents and email address are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from punctual.llm import recipe
from tests.compare import assert_rows
from tests.llm.samples import (
    generate_junk_text,
    generate_prose,
    table,
    with_clashing_columns,
)


def write_corpus(spark, corpus_dir, docs, labels) -> str:
    rows = [(doc_id, text, None, source, None) for doc_id, text, source in docs]
    docs_df = table(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    with_clashing_columns(docs_df).write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, tmp_path, encoding):
    good_docs = [(n, generate_prose(50 + n, n), "large") for n in range(100)]
    junk_docs = [(n, generate_junk_text(n - 50, n), "large") for n in range(100, 140)]
    duplicates = [
        (140, good_docs[90][1], "large"),
        (141, f"{good_docs[91][1]} More.", "large"),
        good_docs[92],
    ]
    pii_doc = (150, f"{generate_prose(150, 150)} jane@example.com", "few")
    edge_cases = [
        (None, generate_prose(70, 151), None),
        (152, None, None),
        (153, "", "few"),
    ]
    labels = [(n, int(n < 100)) for n in range(140)]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [*good_docs, *junk_docs, *duplicates, pii_doc, *edge_cases],
        labels,
    )

    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    doc_counts = Counter(row.doc_id for row in rows)
    assert (doc_counts.pop(150), doc_counts.pop(None)) == (3, 3)
    assert (
        set(doc_counts) <= set(range(100))
        and set(doc_counts.values()) == {1}
        and len(doc_counts) > 90
    )
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in rows)
    redacted_text = f"{generate_prose(150, 150)} <EMAIL>"
    pii_doc_outputs = {
        (encoding.decode(row.token_ids), row.n_chars)
        for row in rows
        if row.doc_id == 150
    }
    assert pii_doc_outputs == {(redacted_text, len(redacted_text))}
    assert {row["a.b"] for row in rows} == {"a.b"}


@pytest.mark.usefixtures("rank_file")
def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )


def test_training_labels_exclude_conflicts_nulls_and_holdout_split(spark, tmp_path):
    # The checksum of "5" is 2 modulo 4, which puts it in the 25% holdout split.
    labels = [(0, 1), (0, 1), (1, 0), (1, 1), (2, None), (None, 1), (3, 0), (5, 1)]
    corpus_dir = write_corpus(spark, tmp_path, [], labels)
    assert_rows(recipe.training_labels(spark, corpus_dir, "quality"), [(0, 1), (3, 0)])
