"""Near-duplicate document detection based on word shingle similarity.

1. Sketch every text in one pass. Documents with identical shingle sets collapse into one node, so
   exact duplicates add no cost to later steps.
2. Bucket nodes by the LSH bands of their min-max signatures. Small buckets yield candidate pairs.
   Nodes in larger buckets go through an exact similarity join that avoids enumerating their pairs.
3. Build full shingle sets for the candidate nodes only, and verify each edge against them.
4. Compute the connected components of the edges to get the duplicate groups.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.llm.minmax import Similarity
from punctual.llm.rows import (
    DOCUMENT_KEY,
    with_component_ids,
    document_key,
    with_document_key,
)
from punctual.llm.set_links import similar_components
from punctual.operators.joins import join_lookup, aggregate_by_key
from punctual.session import materialize_parquet

# Largest bucket whose pairs are enumerated: 8 nodes produce 28 pairs.
_SMALL_BUCKET = 8
_DEFAULT = Similarity()


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = _DEFAULT
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the smallest doc_id in the row's connected component, and `kept` is true when
    that is the row's own id. Null texts and texts without words match nothing. Rows that share an
    id are grouped independently by their text. A component id is null only if the component has no
    non-null id. Other columns are ignored.
    """
    return _assign_groups(docs, similarity).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = _DEFAULT
) -> DataFrame:
    """Deduplicate each group to the row with the smallest doc_id, preserving all columns.

    Exactly one row is kept even with duplicate rows or ids. Texts without words are always kept.
    """
    groups = materialize_parquet(
        _assign_groups(docs, similarity).filter("n_shingles > 0"), "groups"
    )
    key_counts = groups.groupBy("component", *DOCUMENT_KEY).count()
    key = F.struct(*DOCUMENT_KEY)
    with_min_key = key_counts.join(
        aggregate_by_key(groups, ["component"], F.min(key).alias("least")), "component"
    )
    flagged_keys = with_min_key.select(
        *DOCUMENT_KEY, "count", (key == F.col("least")).alias("wins")
    )
    duplicate_keys = materialize_parquet(
        flagged_keys.filter("NOT wins OR count > 1"), "surplus"
    )

    keyed_docs = with_document_key(docs)
    unique_rows = join_lookup(
        keyed_docs, duplicate_keys.select(DOCUMENT_KEY), DOCUMENT_KEY, "left_anti"
    )
    tied_rows = join_lookup(
        keyed_docs,
        duplicate_keys.filter("wins").select(DOCUMENT_KEY),
        DOCUMENT_KEY,
        "left_semi",
    )
    # Tied rows can differ only in other columns. Their JSON is a deterministic tie-breaker.
    deduplicated = tied_rows.groupBy(DOCUMENT_KEY).agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return unique_rows.union(deduplicated).select("row.*")


def _assign_groups(docs: DataFrame, similarity: Similarity) -> DataFrame:
    sketched = docs.select(
        "doc_id", *document_key(), similarity.sketch().alias("sketch")
    )
    sketches = materialize_parquet(
        sketched.select("doc_id", *DOCUMENT_KEY, "sketch.*"), "sketches"
    )
    nodes = materialize_parquet(_distinct_sets(sketches), "nodes")
    components = with_component_ids(nodes, _components(docs, nodes, similarity))
    groups = nodes.select("fingerprint", "node", "least_id").join(
        components, "node", "left"
    )
    component_id = F.coalesce("component_id", "least_id", "doc_id")
    return sketches.join(groups, "fingerprint", "left").select(
        "doc_id",
        *DOCUMENT_KEY,
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "node").alias("component"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _distinct_sets(sketches: DataFrame) -> DataFrame:
    """Return one node per distinct non-empty shingle set, with its smallest document key."""
    first_doc = F.min(F.struct(*DOCUMENT_KEY, "size", "bands")).alias("first")
    return (
        sketches.filter("size > 0")
        .groupBy("fingerprint")
        .agg(first_doc, F.min("doc_id").alias("least_id"))
        .select(
            F.monotonically_increasing_id().alias("node"),
            "fingerprint",
            "least_id",
            "first.*",
        )
    )


def _components(docs: DataFrame, nodes: DataFrame, similarity: Similarity) -> DataFrame:
    node_bands = nodes.select("node", F.explode("bands").alias("band"))
    buckets = aggregate_by_key(
        node_bands, ["band"], F.count("*").alias("members")
    ).filter("members > 1")
    members = materialize_parquet(node_bands.join(buckets, "band"), "buckets")
    is_large_bucket = F.col("members") > _SMALL_BUCKET
    candidates = members.groupBy("node").agg(F.max(is_large_bucket).alias("crowded"))
    shingle_sets = materialize_parquet(
        _build_shingle_sets(docs, nodes.join(candidates, "node"), similarity), "sets"
    )

    small_bucket_members = members.filter(~is_large_bucket).join(candidates, "node")
    pairs = (
        small_bucket_members.alias("ours")
        .join(small_bucket_members.alias("theirs"), "band")
        .filter("ours.node > theirs.node AND NOT (ours.crowded AND theirs.crowded)")
        .selectExpr("ours.node AS source", "theirs.node AS target")
    )
    return similar_components(
        shingle_sets, pairs, shingle_sets.filter("crowded"), similarity.percent
    )


def _build_shingle_sets(
    docs: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    candidates = materialize_parquet(
        nodes.select(*DOCUMENT_KEY, "node", "size", "crowded"), "candidates"
    )
    texts = join_lookup(docs.select(*document_key(), "text"), candidates, DOCUMENT_KEY)
    shingles = similarity.shingle_set().alias("shingles")
    return texts.dropDuplicates(["node"]).select("node", "size", "crowded", shingles)
