"""Enrich rows from a lookup table using a literal map, broadcast join or salted join, by size."""

import json
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    from_json,
    lit,
    map_from_entries,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from holdfast.sources.storage import materialize

# A feature's entries are inlined into the query plan only if they fit within both limits.
MAX_INLINE_CATEGORIES = 256
MAX_INLINE_BYTES = 2**18

MAX_BROADCAST_BYTES = 2**25

# Keys with at least this fraction of the rows get as many salts as there are shuffle partitions.
_HOT_KEY_FRACTION = 0.001
_STREAM_SALTS = 8


def _json_bytes(*columns: str) -> Column:
    """Build an aggregate that estimates the size of columns of any type from their JSON length."""
    return zeroifnull(F.sum(octet_length(to_json(struct(*columns)))))


def _is_hot_key(rows: DataFrame, key: str) -> Column:
    """Build a predicate that matches every hot key, using one pass over the data.

    False positives are possible, but at most ``1 / _HOT_KEY_FRACTION`` keys match in total.
    """
    key_hash = xxhash64(col(key).cast("string"))
    frequent_df = rows.select(key_hash.alias("hash")).freqItems(
        ["hash"], _HOT_KEY_FRACTION
    )
    return key_hash.isin(frequent_df.first()[0])


def _broadcast_or_salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, lookup_bytes: int
) -> DataFrame:
    """Left-join the lookup table, broadcasting it if small enough and otherwise salting hot keys.

    The salt comes from the source partition ID, so it spreads identical rows and is stable across
    task retries. Adaptive query execution splits any remaining skewed partitions.
    """
    if lookup_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup_df), key, "left")
    if rows.isStreaming:
        # A stream's hot keys aren't known in advance, so replicate every entry across a few salts.
        n_salts = lit(_STREAM_SALTS)
    else:
        n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_salts = when(_is_hot_key(rows, key), n_partitions).otherwise(1)
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    salted_df = rows.withColumn("_salt", spark_partition_id() % n_salts)
    return salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt")


def join_side_table(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join a table with unique keys, using a broadcast or salted join depending on size."""
    lookup_df = materialize(lookup_df)
    return _broadcast_or_salted_join(
        rows, lookup_df, key, lookup_df.agg(_json_bytes(*lookup_df.columns)).first()[0]
    )


class FeatureLookup:
    """Looks up values in a materialized table of ``feature, category, value``.

    Low-cardinality features use a literal map. High-cardinality features, such as free-text
    columns, stay distributed and are joined. An entry with a null category holds a constant for
    its feature.
    """

    def __init__(self, entries_df: DataFrame) -> None:
        self._entries = entries_df
        value_type = entries_df.schema["value"].dataType.simpleString()
        self._pairs_type = f"array<struct<key:string,value:{value_type}>>"
        size_aggs = count("category"), _json_bytes("category", "value")
        sizes = entries_df.groupBy("feature").agg(*size_aggs).collect()
        self._n_categories = {
            feature: n_categories for feature, n_categories, _ in sizes
        }
        self._joined_bytes = {
            feature: n_bytes
            for feature, n_categories, n_bytes in sizes
            if n_categories > MAX_INLINE_CATEGORIES or n_bytes > MAX_INLINE_BYTES
        }
        self._inlined = defaultdict(list)
        for entry in entries_df.filter(
            ~col("feature").isin(list(self._joined_bytes))
        ).collect():
            pair = {"key": entry.category or "", "value": entry.asDict(True)["value"]}
            self._inlined[entry.feature].append(pair)

    def n_categories(self, feature: str) -> int:
        return self._n_categories.get(feature, 0)

    def constant(self, feature: str) -> Column:
        return self._literal_map(feature)[""]

    def attach(self, rows: DataFrame, output_cols: Mapping[str, str]) -> DataFrame:
        """Add the lookup value for each ``feature: output_col``, or null for unknown categories."""
        joined_df, inline_cols = rows, {}
        for feature, output_col in output_cols.items():
            if feature in self._joined_bytes:
                entries_df = self._entries.filter(col("feature") == feature)
                lookup_df = entries_df.select("category", "value").toDF(
                    feature, output_col
                )
                joined_df = _broadcast_or_salted_join(
                    joined_df, lookup_df, feature, self._joined_bytes[feature]
                )
            else:
                inline_cols[output_col] = try_element_at(
                    self._literal_map(feature), feature
                )
        return joined_df.withColumns(inline_cols).select(
            *rows.columns, *output_cols.values()
        )

    def _literal_map(self, feature: str) -> Column:
        """Build a map literal from JSON, which reaches the JVM in one call for constant folding."""
        pairs = lit(json.dumps(self._inlined[feature]))
        return map_from_entries(
            from_json(pairs, self._pairs_type, {"mode": "FAILFAST"})
        )
