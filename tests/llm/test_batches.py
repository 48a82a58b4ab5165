"""Tests for the memory usage of Python batch transforms."""

import pyarrow as pa

from holdfast.llm.batches import SLICE_BYTES, map_batches
from holdfast.llm.shuffles import store
from tests.support import column_values


def test_materialized_map_batches_limits_input_batch_size(spark):
    def measure_batches(batches):
        for batch in batches:
            yield {"n_rows": [len(batch)], "n_bytes": [batch.nbytes]}

    texts_df = spark.range(1000, numPartitions=1).selectExpr(
        "rpad(string(id), 10000, 'x') AS text"
    )
    sizes_df = store(
        map_batches(texts_df, measure_batches, "n_rows long, n_bytes long")
    )
    assert sum(column_values(sizes_df, "n_rows")) == 1000
    assert max(column_values(sizes_df, "n_bytes")) <= SLICE_BYTES + 20_000


def test_map_batches_uses_system_memory_pool(spark):
    def get_pool_name(batches):
        for _ in batches:
            yield {"pool": [pa.default_memory_pool().backend_name]}

    pools_df = map_batches(
        spark.range(1, numPartitions=1), get_pool_name, "pool string"
    )
    assert column_values(pools_df, "pool") == ["system"]
