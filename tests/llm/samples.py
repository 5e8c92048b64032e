"""Synthetic documents and vectors, and pure Python reference implementations shared by tests."""

import random
import re
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from punctual.session import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string"
VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"

_SYLLABLES = "ka lo mi ne su ta ri po an el ur os ché ña".split()
_STOP_WORDS = "the of and a to in is at".split()


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    return create_local_df(spark, rows, StructType.fromDDL(schema))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate and output columns."""
    names = """row node count size doc_order text_hash rest_hash key spans result score component_id
        kept n_tokens token_ids shard order statistics terms weight bands block repeat"""
    return df.withColumns({name: F.lit(name) for name in [*names.split(), "a.b"]})


def generate_words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    ]


def generate_prose(num_words: int, seed: int) -> str:
    """Generate synthetic prose with nine words per sentence and three sentences per line."""
    words = generate_words(num_words, seed)
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def generate_junk_text(num_words: int, seed: int) -> str:
    """Generate low-quality text: symbol-heavy, uppercase or repetitive, depending on the seed."""
    words = generate_words(num_words, seed)
    variants = [
        "### ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:1] * num_words),
    ]
    return variants[seed % len(variants)]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_components[Node: Hashable](
    nodes: Iterable[Node], edges: Iterable[tuple[Node, Node]]
) -> dict[Node, Node]:
    components = {node: {node} for node in nodes}
    for source, target in edges:
        if components[source] is not components[target]:
            components[source] |= components[target]
            components |= dict.fromkeys(components[target], components[source])
    return {node: min(component) for node, component in components.items()}
