"""Exact deduplication using composable polynomial fingerprints and byte-level verification.

A text's fingerprint is its length and, modulo a few primes, the sum of ``byte * base ** position``
over its UTF-8 bytes. A chunk contributes its local sum multiplied by ``base ** offset``, so the
chunks of a very large document can be hashed in separate tasks and then summed.

Documents that share a fingerprint are compared chunk by chunk with the group's canonical document
(``leader``). Mismatches are regrouped in another pass, so hash collisions affect run time but not
correctness.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    desc,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from holdfast.llm.batches import Batches, Columns, map_batches, split_batches
from holdfast.llm.corpus import (
    KEY,
    KEY_FIELD,
    bind,
    doc_id_from_key,
    filter_by_decisions,
    expand_duplicate_rows,
    row_key,
    text_or_empty,
)
from holdfast.llm.shuffles import (
    broadcast_if_small,
    interim_tables,
    get_shuffle_partitions,
    store,
    with_group_totals,
)

# Large groups are salted into buckets of about this size, each with a copy of the canonical text.
_LANE_MEMBERS = 16


@dataclass(frozen=True)
class PolynomialHashConfig:
    """Fingerprint parameters. Use a secret ``base`` if collision attacks are a concern."""

    chunk_bytes: int = 2**16
    base: int = 1_234_567_891
    # The three largest primes below 2 ** 31.
    moduli: tuple[int, ...] = (2_147_483_647, 2_147_483_629, 2_147_483_587)

    def __post_init__(self) -> None:
        if not (1 <= self.chunk_bytes <= 2**24 and max(self.moduli) < 2**31):
            raise ValueError("a chunk's sum must fit into 63 bits")

    def powers(self) -> np.ndarray:
        """Return ``base ** position`` for each modulus and each byte position in a chunk."""
        moduli = np.array(self.moduli)[:, None]
        powers = np.ones_like(moduli)
        while powers.shape[1] < self.chunk_bytes:
            powers = np.hstack(
                [powers, powers * self.shift(powers.shape[1])[:, None] % moduli]
            )
        return powers

    def shift(self, offset: int) -> np.ndarray:
        return np.array([pow(self.base, offset, modulus) for modulus in self.moduli])


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode ``text`` into one row per ``chunk`` and ``offset``. An empty text has one chunk."""

    def build_chunks(content: Column) -> Column:
        last_index = greatest(length(content) - 1, lit(0))
        return transform(
            sequence(lit(0), last_index, lit(chunk_bytes)),
            lambda offset: struct(
                offset.alias("offset"),
                substring(content, offset + 1, chunk_bytes).alias("chunk"),
            ),
        )

    return texts.select(
        "*", inline(bind(col("text").cast("binary"), build_chunks))
    ).drop("text")


def _hash_chunks(
    batches: Batches, polynomial: PolynomialHashConfig, defer: bool
) -> Iterator[Columns]:
    """Compute each chunk's polynomial sums, shifted by its offset.

    With ``defer``, only the first chunk of each text is hashed and the rest are passed through.
    """
    powers = polynomial.powers()
    moduli = np.array(polynomial.moduli)

    def hash_chunk(offset: int, chunk: bytes) -> np.ndarray:
        local_sums = (
            powers[:, : len(chunk)]
            @ np.frombuffer(chunk, np.uint8).astype(np.int64)
            % moduli
        )
        return local_sums * polynomial.shift(offset) % moduli if offset else local_sums

    for batch in split_batches(batches, "chunk"):
        chunks = list(zip(batch["offset"].to_pylist(), batch["chunk"].to_pylist()))
        yield {
            KEY: batch[KEY],
            "offset": batch["offset"],
            "n_bytes": [len(chunk) for _, chunk in chunks],
            "sums": [
                None if defer and offset else hash_chunk(offset, chunk)
                for offset, chunk in chunks
            ],
            "chunk": [chunk if defer and offset else None for offset, chunk in chunks],
        }


def fingerprint_texts(
    texts: DataFrame,
    polynomial: PolynomialHashConfig,
    materialize: Callable[[DataFrame], DataFrame] = store,
) -> DataFrame:
    """Compute the ``fingerprint`` and input row count (``n_rows``) for each key.

    Most documents fit in one chunk, so first chunks are hashed without a shuffle. Only the
    remaining chunks of long documents are repartitioned across the cluster.
    """
    schema = f"{KEY_FIELD}, offset int, n_bytes long, sums array<long>, chunk binary"
    hash_batches = partial(_hash_chunks, polynomial=polynomial)
    chunks = _split_into_chunks(texts, polynomial.chunk_bytes)
    first_pass = materialize(
        map_batches(chunks, partial(hash_batches, defer=True), schema)
    )
    deferred_chunks = first_pass.filter(col("offset") > 0).repartition(KEY, "offset")
    hashed = first_pass.filter(col("offset") == 0).union(
        map_batches(deferred_chunks, partial(hash_batches, defer=False), schema)
    )
    residues = [
        F.sum(col("sums")[i]) % modulus for i, modulus in enumerate(polynomial.moduli)
    ]
    return (
        hashed.groupBy(KEY, "offset", "n_bytes", "sums")
        .count()
        .groupBy(KEY)
        .agg(
            struct(F.sum("n_bytes"), *residues).alias("fingerprint"),
            F.max("count").alias("n_rows"),
        )
    )


def _group_by_fingerprint(fingerprints: DataFrame) -> DataFrame:
    """Add the ``leader``, ``n_members`` and ``group_size`` of each key's fingerprint group."""
    aggregations = {
        "leader": (F.max, KEY),
        "n_members": (F.sum, lit(1)),
        "group_size": (F.sum, "n_rows"),
    }
    members = fingerprints.select(KEY, "fingerprint", "n_rows")
    return with_group_totals(members, "fingerprint", KEY, aggregations)


def _compare_with_canonical(batches: Batches) -> Iterator[Columns]:
    """Yield the keys of chunks that differ from their canonical chunk.

    Input must be sorted so that each canonical chunk directly precedes the chunks compared with
    it. Only the current canonical chunk is retained in memory.
    """
    expected = None
    for batch in split_batches(batches, "chunk"):
        mismatch_mask = []
        for is_canonical, chunk in zip(
            batch["leads"].to_pylist(), batch["chunk"].to_pylist()
        ):
            expected = chunk if is_canonical else expected
            mismatch_mask.append(chunk != expected)
        yield {KEY: batch[KEY].filter(mismatch_mask)}


def _find_hash_collisions(
    texts: DataFrame, groups: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return the keys whose text differs from the canonical text, once per mismatched chunk."""
    n_salts = least(
        ceil(col("n_members") / _LANE_MEMBERS), lit(get_shuffle_partitions(texts))
    )
    members = groups.filter(col("n_members") > 1).select(
        KEY, "leader", n_salts.alias("n_lanes")
    )
    is_canonical = col(KEY) == col("leader")
    salts = when(is_canonical, sequence(lit(0), col("n_lanes") - 1)).otherwise(
        array(pmod(xxhash64(KEY), col("n_lanes")))
    )
    chunks = (
        _split_into_chunks(texts.join(broadcast_if_small(members), KEY), chunk_bytes)
        .withColumns({"leads": is_canonical, "lane": explode(salts)})
        .repartition("leader", "offset", "lane")
        .sortWithinPartitions("leader", "offset", desc("leads"))
    )
    return map_batches(
        chunks.select(KEY, "leads", "chunk"), _compare_with_canonical, KEY_FIELD
    )


def _compute_dedup_decisions(
    docs: DataFrame, polynomial: PolynomialHashConfig
) -> DataFrame:
    texts = docs.select(row_key(), text_or_empty())
    verified_groups = []
    with interim_tables(docs.sparkSession) as materialize:
        groups = store(
            _group_by_fingerprint(
                materialize(fingerprint_texts(texts, polynomial, materialize))
            )
        )
        while not (
            collisions := materialize(
                _find_hash_collisions(texts, groups, polynomial.chunk_bytes)
            )
        ).isEmpty():
            verified_groups.append(
                store(_group_by_fingerprint(groups.join(collisions, KEY, "left_anti")))
            )
            groups = store(
                _group_by_fingerprint(groups.join(collisions, KEY, "left_semi"))
            )
    all_groups = reduce(DataFrame.unionByName, verified_groups, groups)
    return expand_duplicate_rows(all_groups, stays=col(KEY) == col("leader"))


def find_exact_duplicates(
    docs: DataFrame, polynomial: PolynomialHashConfig = PolynomialHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and join key ``row_key`` per row.

    Texts of any length are compared byte for byte, with null treated as empty. Each group keeps
    the row with the largest id; null ids rank lowest. Rows with the same id and text all count
    towards the group size, but at most one is kept. Empty input returns an empty DataFrame.
    """
    keep_id = col("leader.doc_id").alias("keep_id")
    return _compute_dedup_decisions(docs, polynomial).select(
        doc_id_from_key(), keep_id, "group_size", "kept", KEY
    )


def drop_exact_duplicates(
    docs: DataFrame, polynomial: PolynomialHashConfig = PolynomialHashConfig()
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all input columns."""
    return filter_by_decisions(docs, _compute_dedup_decisions(docs, polynomial))
