"""Test that results are unchanged when shuffle output is lost, as on executor failure."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from punctual.llm import queries
from tests.compare import assert_rows


@contextmanager
def losing_shuffles(spark: SparkSession, losses: int = 40) -> Iterator[None]:
    """Repeatedly unregister all shuffle map output at exponentially increasing intervals."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def remove_map_outputs() -> None:
        for iteration in range(losses):
            if not stop_event.wait(0.1 * 1.2**iteration):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    with ThreadPoolExecutor() as pool:
        future = pool.submit(remove_map_outputs)
        try:
            yield
        finally:
            stop_event.set()
            future.result()


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.near_duplicate_documents,
        queries.near_duplicate_embeddings,
        queries.source_mix,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, data_dir, query):
    table_dir = str(data_dir / "sf0.001")
    expected = query(spark, table_dir).collect()
    with losing_shuffles(spark):
        actual = query(spark, table_dir).collect()
    assert_rows(actual, expected)
