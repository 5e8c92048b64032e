"""Five-stage pipeline that turns raw documents into a tokenized training data mix.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Each result is materialized as Parquet, so executor loss recomputes at most part of one stage.
Every stage handles empty input, nulls in any column, duplicate rows and extra columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.llm import recipe
from punctual.llm.near_duplicates import drop_near_duplicates
from punctual.llm.pii import redact
from punctual.llm.statistics import text_statistics
from punctual.session import materialize_parquet


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out rows rejected by the quality classifier, including all texts with no words.

    The classifier is trained on `documents` and `labels` in `sf_dir`, excluding the held-out set.
    """
    train_df = recipe.read_parquet_table(spark, sf_dir, "documents").filter(
        ~recipe.is_held_out()
    )
    features_df = train_df.select("doc_id", text_statistics().alias("statistics"))
    return recipe.train_quality_model(spark, sf_dir, features_df).accepted(
        docs, recipe.QUALITY_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row per exact or near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No rows are dropped."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight to the input word count. Each row appears at most three times."""
    return recipe.weighted_mix(docs).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, replacing `text` with `token_ids`, `n_tokens` and a round-trip flag.

    Null text produces no tokens.
    """
    encoded = recipe.load_tokenizer(spark).encode_checked()
    columns = {
        "token_ids": encoded.ids,
        "n_tokens": F.size(encoded.ids).cast("long"),
        "round_trips": encoded.round_trips,
    }
    return docs.withColumns(columns).drop("text")


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = recipe.read_parquet_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir), name)
    return docs
