"""Near-duplicate detection using SimHash with pivot-based candidate pruning.

Each distinct fingerprint gets a vector of Hamming distances to a set of pivots. By the triangle
inequality, the largest element-wise difference between two vectors is a lower bound on the distance
between their fingerprints. Only pairs that this bound does not prune are compared bit by bit.

Pivot distances concentrate around 32, so they make poor partition keys. Instead, the bits are split
into blocks: near duplicates match in all but a few blocks, and share a bucket keyed on the rest.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, combinations, islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from holdfast.llm.batches import (
    Batches,
    Columns,
    map_batches,
    split_batches,
    rebatch_by_key,
)
from holdfast.llm.components import connected_components, local_components
from holdfast.llm.corpus import (
    KEY,
    KEY_FIELD,
    doc_id_from_key,
    filter_by_decisions,
    expand_duplicate_rows,
    row_key,
    text_or_empty,
)
from holdfast.llm.shuffles import join_lookup, store, with_group_totals

BITS = 64
HASH_SEED = 42

_MAX_BLOCK_CHOICES = 64


@dataclass(frozen=True)
class SimHashConfig:
    """Near-duplicate settings. ``n_pivots`` and ``max_bucket`` affect performance, not results."""

    shingle_words: int = 3
    max_distance: int = 3
    n_pivots: int = 16
    max_bucket: int = 512

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.n_pivots) < 1 or self.max_distance < 0:
            raise ValueError(
                "a shingle needs a word, a table a pivot, and no distance is negative"
            )
        if self.max_bucket < 2**self.max_distance:
            raise ValueError(f"max_bucket must be at least {2**self.max_distance}")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of ASCII-lowercased text: bits set in over half its shingle hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    bit_votes = np.zeros(BITS, np.int64)
    for hashes in batched(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), 2**15):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8)).reshape(-1, BITS)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
            hashes
        )
    return int(np.packbits(bit_votes > 0).view("<i8")[0])


def fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's key and its 64-bit ``fingerprint`` as a signed long."""

    def fingerprint_batches(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches, "text"):
            fingerprints = [
                fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
            ]
            yield {KEY: batch[KEY], "fingerprint": fingerprints}

    texts_df = docs.select(row_key(), text_or_empty().cast("binary").alias("text"))
    return map_batches(texts_df, fingerprint_batches, f"{KEY_FIELD}, fingerprint long")


def _signed_long_literal(bits: int) -> Column:
    return lit(bits - 2**BITS if bits >> BITS - 1 else bits).cast("long")


def _pivot_table(n_pivots: int) -> Column:
    pivots = [
        _signed_long_literal(xxh64_intdigest(b"pivot", seed))
        for seed in range(n_pivots)
    ]
    distances = [bit_count(col("fingerprint").bitwiseXOR(pivot)) for pivot in pivots]
    return array(*distances).cast("array<tinyint>")


def block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that fingerprints within ``max_distance`` match under at least one.

    Larger inputs use more blocks, which widens the masks and keeps the buckets small.
    """
    n_blocks = max_distance + 2
    while (
        2 ** (BITS * (1 - max_distance / n_blocks)) < n_fingerprints
        and math.comb(n_blocks + 1, max_distance) <= _MAX_BLOCK_CHOICES
    ):
        n_blocks += 1
    blocks = [
        sum(1 << bit for bit in range(start, BITS, n_blocks))
        for start in range(n_blocks)
    ]
    return [sum(subset) for subset in combinations(blocks, n_blocks - max_distance)]


def _distribute_bits(bits: Column, n_masks: int) -> Column:
    """Distribute the set bits of a long round-robin across ``n_masks`` masks."""
    all_bits = array(*[_signed_long_literal(1 << bit) for bit in range(BITS)])
    set_bits = F.filter(all_bits, lambda bit: bits.bitwiseAND(bit) != 0)

    def build_mask(mask_index: Column) -> Column:
        mask_bits = F.filter(set_bits, lambda _, i: i % n_masks == mask_index)
        return aggregate(
            mask_bits, _signed_long_literal(0), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(n_masks - 1)), build_mask)


def _assign_buckets(entries_df: DataFrame, masks: Column) -> DataFrame:
    """Replicate each entry per mask into a sub-bucket keyed on its masked fingerprint."""
    masked_bits = col("fingerprint").bitwiseAND(col("mask"))
    return entries_df.withColumn("mask", explode(masks)).select(
        xxhash64("bucket", "mask", masked_bits).alias("bucket"),
        "fingerprint",
        "pivot_table",
    )


def _build_bounded_buckets(
    fingerprints_df: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Build buckets of at most ``max_bucket`` entries so that every near-duplicate pair shares one.

    Large clusters of near duplicates produce oversized buckets. These are split again by spreading
    their varying bits over ``max_distance + 1`` masks, so each pair matches under at least one.
    """
    masks = block_masks(fingerprints_df.count(), config.max_distance)
    entries_df = fingerprints_df.withColumn(
        "pivot_table", _pivot_table(config.n_pivots)
    )
    entries_df = _assign_buckets(
        entries_df.withColumn("bucket", lit(0)),
        array(*map(_signed_long_literal, masks)),
    )
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    split_masks = _distribute_bits(col("varying"), config.max_distance + 1)
    bounded_dfs = []
    while True:
        oversized_df = store(
            entries_df.groupBy("bucket")
            .agg(count("*").alias("size"), varying_bits.alias("varying"))
            .filter(col("size") > config.max_bucket)
            .select("bucket", split_masks.alias("masks"))
        )
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, bounded_dfs, entries_df)
        joined_df = join_lookup(
            entries_df, oversized_df, "bucket", spread_by="fingerprint"
        )
        bounded_dfs.append(joined_df.filter(col("masks").isNull()).drop("masks"))
        entries_df = store(_assign_buckets(joined_df, col("masks")))


def _find_near_pairs(
    buckets: np.ndarray,
    fingerprints: np.ndarray,
    pivot_dists: np.ndarray,
    max_distance: int,
) -> Iterator[np.ndarray]:
    """Yield pairs of fingerprints that share a bucket and are within ``max_distance``.

    Entries must be sorted by bucket and first pivot distance, as both bound the forward scan.
    """
    active, offset = np.arange(len(fingerprints)), 0
    while len(active):
        offset += 1
        active = active[active + offset < len(fingerprints)]
        active = active[buckets[active + offset] == buckets[active]]
        active = active[
            pivot_dists[active + offset, 0] - pivot_dists[active, 0] <= max_distance
        ]
        lower_bounds = np.abs(pivot_dists[active + offset] - pivot_dists[active]).max(
            axis=1
        )
        candidates = active[lower_bounds <= max_distance]
        pairs = np.stack([fingerprints[candidates], fingerprints[candidates + offset]])
        yield pairs[
            :, np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= max_distance
        ]


def _build_bucket_edges(batches: Batches, max_distance: int) -> Iterator[Columns]:
    for batch in rebatch_by_key(batches, "bucket"):
        buckets = batch["bucket"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        pivot_dists = batch["pivot_table"].flatten().to_numpy().reshape(len(batch), -1)
        pairs = np.hstack(
            list(_find_near_pairs(buckets, fingerprints, pivot_dists, max_distance))
        )
        # One edge per fingerprint preserves the connectivity of the full set of pairs.
        nodes, roots = local_components(*pairs)
        yield {"left": roots, "right": nodes}


def build_similarity_edges(
    fingerprints_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges (``left``, ``right``) with the same connectivity as all near-duplicate pairs.

    The input fingerprints must be distinct and materialized.
    """
    entries_df = (
        _build_bounded_buckets(fingerprints_df.select("fingerprint"), config)
        .repartition("bucket")
        .sortWithinPartitions("bucket", col("pivot_table")[0])
    )
    build_edges = partial(_build_bucket_edges, max_distance=config.max_distance)
    return map_batches(entries_df, build_edges, "left long, right long").distinct()


def _compute_dedup_decisions(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    fingerprints_df = store(fingerprint_documents(docs, config.shingle_words))
    edges_df = build_similarity_edges(
        store(fingerprints_df.select("fingerprint").distinct()), config
    )
    components_df = connected_components(edges_df).toDF("fingerprint", "component")
    key_counts_df = fingerprints_df.groupBy(KEY, "fingerprint").agg(
        count("*").alias("n_rows")
    )
    members_df = join_lookup(
        key_counts_df, components_df, "fingerprint", KEY
    ).withColumn("component", coalesce("component", "fingerprint"))
    sort_key = struct(doc_id_from_key().isNull().alias("nameless"), KEY)
    aggregations = {"first": (F.min, sort_key), "group_size": (F.sum, "n_rows")}
    groups_df = with_group_totals(members_df, "component", KEY, aggregations)
    return expand_duplicate_rows(groups_df, stays=col(KEY) == col("first")[KEY])


def find_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``group_size`` and ``kept`` per row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Each
    connected component is a group, identified by its smallest id. The row with that id is kept.

    Text shorter than a shingle is treated as one shingle, and long text is not truncated. Null or
    blank text has fingerprint 0 and is matched normally. Null ids sort last, and a group with only
    null ids has a null ``component_id``. Duplicate rows all count toward ``group_size``, but at
    most one is kept. Empty input returns an empty DataFrame.
    """
    component_id = col("first")[KEY]["doc_id"].alias("component_id")
    decisions_df = _compute_dedup_decisions(docs, config)
    return decisions_df.select(
        doc_id_from_key(), "fingerprint", component_id, "group_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, with all their original columns."""
    return filter_by_decisions(docs, _compute_dedup_decisions(docs, config))
