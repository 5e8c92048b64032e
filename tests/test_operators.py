"""Tests for joins, ranking, gold models and quality checks, above and below each size threshold."""

import pytest
from pyspark.sql import functions as F

from punctual.operators import joins
from punctual.operators.aggregates import CARRIERS, ROUTES
from punctual.operators.ranking import add_row_numbers, top_per_group
from punctual.schemas import SchemaError
from tests.compare import assert_rows, get_query_plan
from tests.samples import make_flight, silver


@pytest.fixture
def skewed(spark):
    """Generate 3,000 rows where a third share one hot key and a few have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 != 1 THEN id % 50 END AS key"
    return spark.range(0, 3000, 1, 6).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "size", [None, joins.BROADCAST_BYTES + 1], ids=["broadcast", "shuffled"]
)
def test_lookup_join_matches_standard_join(spark, skewed, how, size):
    lookup_df = spark.range(0, 60, 2).selectExpr("id AS key", "id * 10 AS value")
    joined_df = joins.join_lookup(skewed, lookup_df, ["key"], how, size)
    assert joined_df.columns[:2] == skewed.columns
    assert_rows(joined_df, skewed.join(lookup_df, "key", how).select(joined_df.columns))


def test_lookup_with_few_large_rows_is_not_broadcast(spark, skewed):
    small_df = spark.range(100).selectExpr("id AS key", "string(id) AS text")
    large_df = small_df.withColumn("text", F.repeat("text", 2**20))
    assert "strategy=broadcast" in get_query_plan(
        joins.join_lookup(skewed, small_df, ["key"]), "extended"
    )
    shuffle_plan = get_query_plan(
        joins.join_lookup(skewed, large_df, ["key"]), "extended"
    )
    assert "strategy=broadcast" not in shuffle_plan and "Generate" not in shuffle_plan


def test_only_hot_keys_are_salted(spark, skewed):
    lookup_df = spark.range(60).selectExpr("id AS key", "id * 10 AS value")
    hot_keys_df = joins.find_hot_keys(skewed, "key", rows_per_salt=100)
    assert_rows(hot_keys_df, [(0, 11)])
    joined_df = joins.join_salted(
        skewed, lookup_df, "key", hot_keys_df, F.xxhash64("id")
    )
    assert_rows(joined_df, skewed.join(lookup_df, "key"))


def test_per_key_aggregates_are_reshuffled_for_join(skewed):
    counts_df = joins.aggregate_by_key(skewed, ["key"], F.count("*").alias("count"))
    assert_rows(counts_df, skewed.groupBy("key").count())
    plan = get_query_plan(skewed.join(counts_df.hint("merge"), "key"))
    assert plan.count("Exchange hashpartitioning(key") == 2


@pytest.mark.parametrize("limit", [3, 1100])
def test_top_rows_per_group(spark, limit):
    df = spark.range(0, 3000, 1, 5).selectExpr("id", "id < 2 AS small")
    top_df = top_per_group(df, ["small"], [F.desc("id")], limit)
    large_group = [(3000 - rank, False, rank) for rank in range(1, limit + 1)]
    assert_rows(top_df, [(1, True, 1), (0, True, 2), *large_group])


def test_top_per_group_applies_limit_before_shuffle(skewed):
    pre_shuffle_plan = get_query_plan(
        top_per_group(skewed, ["key"], ["id"], 3)
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_bucketed_row_numbers_match_single_window_numbering(spark):
    df = spark.range(0, 600, 3).selectExpr(
        "id", "id % 2 AS parity", "id DIV 70 AS section"
    )
    numbered_df = add_row_numbers(df, ["parity"], "section", ["id"], "number")
    assert_rows(
        numbered_df.select("id", "number"), [(i, i // 6 + 1) for i in range(0, 600, 3)]
    )


def test_null_keys_are_dropped_from_gold_but_kept_in_per_file_aggregates(spark):
    flights_df = silver(
        spark, [make_flight(), make_flight(op_carrier=None), make_flight(fl_date=None)]
    )
    assert CARRIERS.aggregate(flights_df).count() == 1
    assert CARRIERS.aggregate_per_file(flights_df).count() == 3


def test_invalid_source_schema_raises_with_all_differences(spark):
    flights_df = silver(spark, []).drop("dest").withColumn("arr_delay", F.lit("5"))
    with pytest.raises(SchemaError) as exc_info:
        ROUTES.aggregate(flights_df)
    assert exc_info.value.differences == [
        "column dest is missing",
        "column arr_delay is string, not double",
    ]
