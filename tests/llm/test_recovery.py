"""Verify that retrying tasks that fail after producing output does not change query results.

The shared Spark session does not retry tasks, so this runs in a separate process and session.
"""

from collections import Counter
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from unittest.mock import patch

from pyspark import TaskContext
from pyspark.sql import SparkSession

from holdfast.llm import queries
from holdfast.sources.tables import table_path
from tests.llm.samples import row_multiset, make_corpus_df, generate_text

# These queries assign row numbers or write files inside tasks, so retries could corrupt results.
QUERIES = (queries.packed_sequences, queries.stored_tokens)


def results_after_failures(data_dir: str) -> list[tuple[Counter, int]]:
    """Return each query's rows and retry count, failing every ``mapInArrow`` task's first attempt."""
    spark = (
        SparkSession.builder.master("local[3,2]")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "false")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow
    retry_count = spark.sparkContext.accumulator(0)

    def map_in_arrow_with_failure(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if not TaskContext.get().attemptNumber():
                raise ConnectionError("the executor is gone")
            retry_count.add(1)

        return original_map_in_arrow(df, fail_first_attempt, schema)

    results = []
    with spark, patch.object(df_class, "mapInArrow", map_in_arrow_with_failure):
        for query in QUERIES:
            retry_count.value = 0
            results.append(
                (row_multiset(query(spark, data_dir), "*"), retry_count.value)
            )
    return results


def test_task_retries_are_idempotent(spark, tmp_path):
    data_dir = str(tmp_path)
    documents = [(doc_id, generate_text(doc_id, 7 * doc_id)) for doc_id in range(60)]
    make_corpus_df(spark, documents).coalesce(1).write.parquet(
        table_path(data_dir, "documents")
    )

    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        future = pool.submit(results_after_failures, data_dir)
        expected = [row_multiset(query(spark, data_dir), "*") for query in QUERIES]
        actual, retry_counts = zip(*future.result())
    assert list(actual) == expected
    assert all(retry_counts)
