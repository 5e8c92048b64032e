"""Table readers and settings shared by the corpus queries and the corpus pipeline."""

import os
from itertools import cycle
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.llm.bpe import Tokenizer
from punctual.llm.mixing import Corpus, Mix
from punctual.llm.quality import QualityModel, fit_quality
from punctual.sources.folders import literal_path

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_parquet_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{data_dir.rstrip('/')}/{name}.parquet"))


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout split. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Return one `label` per `doc_id` in the training split, dropping ids with conflicting labels."""
    labels = read_parquet_table(spark, data_dir, "labels").filter(
        ~is_held_out() & F.col(label_col).isin(0, 1)
    )
    label_ranges = labels.groupBy("doc_id").agg(
        F.min(label_col).alias("label"), F.max(label_col).alias("most")
    )
    return label_ranges.filter("doc_id IS NOT NULL AND label = most").drop("most")


def train_quality_model(
    spark: SparkSession, data_dir: str, features: DataFrame
) -> QualityModel:
    """Fit the classifier on rows with `doc_id` and `statistics`, joined to their training labels."""
    return fit_quality(
        features.join(training_labels(spark, data_dir, "quality"), "doc_id")
    )


def load_tokenizer(spark: SparkSession, tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the multilingual BPE ranks from `tokenizer_dir`, falling back to $TOKENIZER_DIR."""
    return Tokenizer.load(
        spark, Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / RANK_FILE
    )


def weighted_mix(docs: DataFrame) -> Mix:
    """Build a mix the size of the corpus, assigning `SOURCE_WEIGHTS` to sources round-robin."""
    corpus = Corpus.measure(docs)
    return corpus.mix(dict(zip(corpus.words, cycle(SOURCE_WEIGHTS))))
