"""Queries that apply each corpus operator to a directory's full `documents` or `embeddings` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.llm import recipe
from punctual.llm.minmax import Similarity
from punctual.llm.near_duplicates import near_duplicate_groups
from punctual.llm.neighbours import BitIndex
from punctual.llm.pii import DETECTORS, detect_pii
from punctual.llm.recipe import is_held_out, read_parquet_table
from punctual.llm.similar_vectors import VectorForest
from punctual.llm.statistics import text_statistics
from punctual.llm.substrings import remove_repeated_passages
from punctual.llm.token_counts import count_tokens, page_sections
from punctual.llm.toxicity import fit_toxicity
from punctual.session import materialize_parquet


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_parquet_table(spark, sf_dir, "documents").select("doc_id", "text")


def _predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is good prose, fitting on the training split."""
    statistics = text_statistics().alias("statistics")
    features = materialize_parquet(
        _read_texts(spark, sf_dir).select("doc_id", statistics), "statistics"
    )
    model = recipe.train_quality_model(spark, sf_dir, features)
    return _predictions(
        features, model.score(F.col("statistics")), recipe.QUALITY_THRESHOLD
    )


def section_token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens in total and in its first line, body and last line."""
    tokenizer = recipe.load_tokenizer(spark, tokenizer_dir)
    token_counts = count_tokens(_read_texts(spark, sf_dir), tokenizer, page_sections())
    section_cols = [
        F.col("section_tokens")[index].cast("long").alias(f"{name}_tokens")
        for index, name in enumerate(["head", "body", "foot"])
    ]
    return token_counts.select("doc_id", "n_tokens", *section_cols, "n_crossing")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the unobfuscated ones."""

    def format_spans(spans_col: str) -> Column:
        formatter = "span -> concat_ws(':', span.kind, span.start, span.end)"
        return F.expr(f"array_join(transform({spans_col}, {formatter}), ',')")

    detections = _read_texts(spark, sf_dir).select(
        "doc_id", detect_pii().alias("found")
    )
    count_cols = [
        F.expr(f"bigint(size(filter(plain, span -> span.kind = '{kind}'))) AS n_{kind}")
        for kind in DETECTORS
    ]
    return detections.withColumn(
        "plain", F.filter("found", lambda span: ~span.disguised)
    ).select(
        "doc_id",
        *count_cols,
        F.sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
        (F.size("found") - F.size("plain")).cast("long").alias("n_disguised"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen 20-word sequences; return word counts and a digest of the result."""
    return remove_repeated_passages(_read_texts(spark, sf_dir), window=20).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def token_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and their decoded bytes."""
    tokenizer = recipe.load_tokenizer(spark, tokenizer_dir)
    encoded = _read_texts(spark, sf_dir).select(
        "doc_id", tokenizer.encode().alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents at an 85% similarity threshold on five-word shingles."""
    return near_duplicate_groups(_read_texts(spark, sf_dir), Similarity(percent=85))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, fitting on the training split."""
    docs = _read_texts(spark, sf_dir)
    labels = recipe.training_labels(spark, sf_dir, "toxic")
    model = fit_toxicity(docs.filter(~is_held_out()), labels)
    return _predictions(docs, model.score(), recipe.TOXICITY_THRESHOLD)


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_parquet_table(spark, sf_dir, "embeddings")
    return BitIndex.build(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's edges and group within its label, at cosine similarity >= 0.93."""
    return VectorForest.build(read_parquet_table(spark, sf_dir, "embeddings")).groups(
        cosine=0.93
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document with source weights 5, 2 and 1."""
    docs = read_parquet_table(spark, sf_dir, "documents").select(
        "doc_id", "text", "source"
    )
    return recipe.weighted_mix(docs).ledger()
