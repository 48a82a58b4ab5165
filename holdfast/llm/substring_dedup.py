"""Cross-document substring deduplication using sharded Aho-Corasick automata.

The duplicate passages of a large corpus do not fit in one automaton, and scanning every document
against every shard would take quadratic time. Passages and text are therefore sharded by content:

1. Compute a minimizer (``anchor``) for each window from its words alone, and count minimizers
   across the corpus.
2. Split documents into runs of windows with the same minimizer. Runs whose minimizer appears in no
   other document cannot be duplicates; route the rest to their minimizer's shard.
3. In each shard, verify which passages are duplicates, compile them into an automaton, and scan the
   runs to locate every occurrence.
4. Remove the occurrences outside each passage's first document.

To avoid skew, the windows of a hot minimizer are individually salted across shards. Each of those
shards also receives the window's first occurrence, so it can identify duplicates locally.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from holdfast.llm.batches import (
    Batches,
    Columns,
    lengths_to_offsets,
    map_batches,
    slice_by_size,
    concat_ranges,
    find_run_offsets,
    split_batches,
    rebatch_by_key,
)
from holdfast.llm.corpus import KEY, KEY_FIELD, doc_id_from_key, row_key, text_or_empty
from holdfast.llm.passages import (
    TokenizedBatch,
    compute_minimizers,
    find_duplicate_occurrences,
)
from holdfast.llm.shuffles import (
    broadcast_if_small,
    interim_tables,
    get_shuffle_partitions,
    store,
)

# A minimizer is hot if its windows exceed an eighth of a task's load or _MAX_SHARD_WINDOWS. It must
# also cover over 1 / _MAX_HOT_MINIMIZERS of all shared windows, which bounds the number of hot keys.
_MAX_SHARD_WINDOWS = 2**16
_MAX_HOT_MINIMIZERS = 2**19

_SHARD_BYTES = 2**17
_MAX_ID_SENTINEL = 2**63 - 1


def _count_minimizers(batches: Batches, width: int) -> Iterator[Columns]:
    for batch in split_batches(batches, "text"):
        runs = compute_minimizers(TokenizedBatch(batch["text"]), width)
        counts = pa.table(
            {"row": runs.rows, "anchor": runs.anchors, "n": runs.n_windows}
        )
        counts = counts.group_by(["row", "anchor"], use_threads=False).aggregate(
            [("n", "sum")]
        )
        yield {
            "address": batch["address"].to_numpy()[counts["row"].to_numpy()],
            "anchor": counts["anchor"].to_numpy(),
            "n_windows": counts["n_sum"].to_numpy(),
        }


def _find_shared_minimizers(
    texts_df: DataFrame,
    width: int,
    hot_windows: int,
    store_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the ``cold`` and ``hot`` minimizers each ``address`` shares with other documents."""
    with interim_tables(texts_df.sparkSession) as store_temp:
        count_fn = partial(_count_minimizers, width=width)
        schema = "address long, anchor long, n_windows int"
        counts_df = store_temp(
            map_batches(texts_df.select("address", "text"), count_fn, schema)
        )
        shared_df = store_temp(
            counts_df.groupBy("anchor")
            .agg(count("*").alias("n_docs"), F.sum("n_windows").alias("total"))
            .filter(col("n_docs") > 1)
        )
        n_windows = shared_df.agg(zeroifnull(F.sum("total"))).first()[0]
        skew_limit = min(
            n_windows // (8 * get_shuffle_partitions(texts_df)), _MAX_SHARD_WINDOWS
        )
        is_hot = col("total") > max(
            hot_windows, skew_limit, n_windows // _MAX_HOT_MINIMIZERS
        )
        hot_keys_df = broadcast(shared_df.filter(is_hot).select("anchor"))
        hot_df = counts_df.join(hot_keys_df, "anchor", "left_semi").withColumnRenamed(
            "anchor", "hot"
        )
        cold_df = (
            counts_df.join(hot_keys_df, "anchor", "left_anti")
            .join(shared_df, "anchor", "left_semi")
            .withColumnRenamed("anchor", "cold")
        )
        return store_fn(
            cold_df.unionByName(hot_df, allowMissingColumns=True)
            .groupBy("address")
            .agg(collect_list("cold").alias("cold"), collect_list("hot").alias("hot"))
        )


def _extract_minimizer_runs(batches: Batches, width: int) -> Iterator[Columns]:
    """Yield whole runs for cold minimizers, and single windows with a null route for hot ones."""
    for batch in split_batches(batches, "text"):
        words = TokenizedBatch(batch["text"])
        runs = compute_minimizers(words, width)
        is_cold, is_hot = (
            pc.is_in(runs.anchors, batch[column].flatten()).to_numpy(
                zero_copy_only=False
            )
            for column in ("cold", "hot")
        )
        hot_starts = concat_ranges(runs.firsts[is_hot], runs.n_windows[is_hot])
        starts = np.concatenate([runs.firsts[is_cold], hot_starts])
        n_windows = np.concatenate([runs.n_windows[is_cold], np.ones_like(hot_starts)])
        rows = np.searchsorted(words.bounds, starts, "right") - 1
        routing_keys = [
            pa.array(runs.anchors[is_cold]),
            pa.nulls(len(hot_starts), pa.int64()),
        ]
        yield {
            KEY: batch[KEY].take(rows),
            "first_word": starts - words.bounds[rows],
            "route": pa.concat_arrays(routing_keys),
            "text": words.phrases(starts, n_windows + width - 1),
        }


def _assign_routing_keys(runs_df: DataFrame) -> DataFrame:
    """Assign salted ``route`` keys to hot windows and copy their first occurrence to each route."""
    ranked_df = runs_df.withColumn(
        "rank", coalesce(doc_id_from_key(), lit(_MAX_ID_SENTINEL))
    )
    salt = pmod(xxhash64(KEY, "first_word"), lit(get_shuffle_partitions(runs_df)))
    hot_df = ranked_df.filter(col("route").isNull()).withColumn(
        "route", xxhash64("text", salt)
    )
    first_occurrences_df = hot_df.groupBy("text", "route").agg(
        F.min(F.min("rank")).over(Window.partitionBy("text")).alias("rank")
    )
    return (
        ranked_df.filter(col("route").isNotNull())
        .union(hot_df)
        .unionByName(first_occurrences_df, allowMissingColumns=True)
    )


def _search_shards(batches: Batches, width: int) -> Iterator[Columns]:
    """Find duplicates in shards of whole routes, sized so each automaton fits in the CPU cache."""
    for batch in rebatch_by_key(batches, "route"):
        bounds = find_run_offsets(batch["route"].to_numpy())
        sizes = np.diff(
            lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[bounds]
        )
        for route_slice in slice_by_size(sizes, _SHARD_BYTES):
            shard = batch[bounds[route_slice.start] : bounds[route_slice.stop]]
            ranks = shard["rank"].to_numpy()
            offsets = shard["first_word"].fill_null(0).to_numpy()
            for rows, starts, ends in find_duplicate_occurrences(
                shard["text"], ranks, width
            ):
                keys = shard[KEY].take(rows)
                yield {
                    KEY: keys,
                    "first": offsets[rows] + starts,
                    "end": offsets[rows] + ends,
                }


def _merge_spans(occurrences_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent word ranges into sorted ``spans`` for each key."""
    # Sorting on a leading numeric column is much faster than sorting on a leading struct.
    window = Window.partitionBy("address", KEY).orderBy("first", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        occurrences_df.withColumn("address", F.hash(KEY))
        .withColumn("opens", when(prev_max_end >= col("first"), 0).otherwise(1))
        .withColumn(
            "span",
            F.sum("opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy("address", KEY, "span")
        .agg(F.min("first").alias("first"), F.max("end").alias("end"))
        .groupBy("address", KEY)
        .agg(sort_array(collect_list(struct("first", "end"))).alias("spans"))
        .drop("address")
    )


def _remove_spans(batches: Batches) -> Iterator[Columns]:
    for batch in split_batches(batches, "text"):
        words = TokenizedBatch(batch["text"])
        spans = batch["spans"].flatten()
        starts = spans.field("first").to_numpy()
        ends = spans.field("end").to_numpy()
        rows = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["spans"]).to_numpy()
        )
        is_removed = np.zeros(len(words.starts), bool)
        is_removed[concat_ranges(words.bounds[rows] + starts, ends - starts)] = True
        yield {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(words.bounds),
            "n_removed": np.diff(lengths_to_offsets(is_removed)[words.bounds]),
            "spans": batch["spans"],
            "text": words.without(is_removed).view(pa.string()),
        }


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 13, hot_windows: int = 1024
) -> DataFrame:
    """Remove passages that also appear in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` and the remaining ``text``
    for each row.

    A word is removed if it falls in a window of ``window_words`` words that appears in the original
    text of a document with a smaller id. Spans are zero-based word offsets with an exclusive
    ``end``. The remaining text keeps its whitespace. Minimizers with at most ``hot_windows``
    windows are never salted across shards; this affects performance, not results.

    Null text is treated as empty, text shorter than a window is unchanged, and long text is not
    truncated. Repetition within a document is kept, and rows with the same id are not deduplicated
    against each other. Null ids sort last. Empty input returns an empty DataFrame.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    texts_df = docs.select(row_key(), text_or_empty())
    # Hash collisions are harmless: the colliding keys just receive each other's minimizers.
    hashed_df = texts_df.withColumn("address", xxhash64(KEY))
    with interim_tables(docs.sparkSession) as store_temp:
        minimizers_df = _find_shared_minimizers(
            hashed_df, window_words, hot_windows, store_temp
        )
        runs_df = map_batches(
            hashed_df.join(minimizers_df, "address"),
            partial(_extract_minimizer_runs, width=window_words),
            f"{KEY_FIELD}, first_word int, route long, text binary",
        )
        shards_df = (
            _assign_routing_keys(store_temp(runs_df))
            .repartition("route")
            .sortWithinPartitions("route")
        )
        search_fn = partial(_search_shards, width=window_words)
        spans_df = store(
            _merge_spans(
                map_batches(shards_df, search_fn, f"{KEY_FIELD}, first int, end int")
            )
        )

    joined_df = texts_df.join(
        broadcast_if_small(spans_df, 32 * size("spans")), KEY, "left"
    ).select(doc_id_from_key(), "text", coalesce("spans", array()).alias("spans"))
    fields = "n_words long, n_removed long, spans array<struct<first: int, end: int>>, text string"
    return map_batches(joined_df, _remove_spans, f"doc_id long, {fields}")
