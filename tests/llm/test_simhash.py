import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from holdfast.llm import shuffles
from holdfast.llm.components import connected_components
from holdfast.llm.queries import near_duplicates
from holdfast.llm.simhash import (
    SimHashConfig,
    block_masks,
    drop_near_duplicates,
    find_near_duplicates,
    build_similarity_edges,
)
from holdfast.sources.tables import create_small_df
from tests.llm.samples import (
    row_multiset,
    make_corpus_df,
    edge_case_documents,
    generate_text,
    read_sample_documents,
)


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        words[start : start + 3] for start in range(max(1, len(words) - 2)) if words
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = [
        int(np.sum(np.array(hashes, np.uint64) >> bit & 1)) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def groups_of(edges):
    component_by_node = {}
    for edge in edges:
        left, right = (component_by_node.setdefault(node, {node}) for node in edge)
        if left is not right:
            left |= right
            component_by_node.update(dict.fromkeys(right, left))
    return {frozenset(component) for component in component_by_node.values()}


def find_near_duplicate_pairs(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    ).tolist()


def reference_simhash_dedup(documents):
    fingerprints = [reference_simhash(text) for _, text in documents]
    for component in groups_of(find_near_duplicate_pairs(fingerprints, 3)):
        canonical = min(
            component, key=lambda i: (documents[i][0] is None, documents[i][0] or 0)
        )
        for i in component:
            yield documents[i][0], fingerprints[i], documents[canonical][0], len(
                component
            ), i == canonical


def near_duplicate_documents():
    text = generate_text(20, 1500)
    variants = [f"{text} {generate_text(seed, seed)}" for seed in range(0, 200, 8)]
    return [
        *edge_case_documents(),
        *enumerate([*variants, "Two  WORDS", "two words", "É", "é"], 20),
    ]


@pytest.mark.parametrize("n_fingerprints", [0, 10**9, 10**11])
@pytest.mark.parametrize("max_distance", [0, 3, 6])
def test_fingerprints_within_max_distance_share_a_blocking_key(
    n_fingerprints, max_distance
):
    masks = block_masks(n_fingerprints, max_distance)
    rng = random.Random(0)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), max_distance))
        assert any(not flipped_bits & mask for mask in masks)


def test_oversized_buckets_preserve_connectivity(spark):
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(20)]
    hot_bucket = [2**63 ^ rng.getrandbits(18) for _ in range(300)]
    perturbed = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for centre in centres * 15
    ]
    fingerprints = sorted({*hot_bucket, *perturbed})
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_small_df(spark, zip(signed), "fingerprint long")
    edges = build_similarity_edges(
        fingerprints_df, SimHashConfig(max_bucket=8)
    ).collect()
    expected = [
        (signed[a], signed[b])
        for a, b in find_near_duplicate_pairs(fingerprints, 3)
        if a != b
    ]
    assert groups_of(edges) == groups_of(expected)


def test_connected_components_merges_chains_and_stars_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(shuffles, "MAX_BROADCAST_BYTES", 0)
    star_edges = [(-1, leaf) for leaf in range(100, 300)]
    edges = [*pairwise(range(60)), *star_edges, (400, 401), (401, 400)]
    edges_df = create_small_df(spark, edges, "left long, right long")
    labels = connected_components(edges_df, max_task_links=20).collect()
    assert groups_of(labels) == groups_of(edges)
    assert len(labels) == 263 and len({row.component for row in labels}) == 3


def test_edge_case_clusters_match_brute_force(spark):
    rows = find_near_duplicates(
        make_corpus_df(spark, near_duplicate_documents())
    ).collect()
    actual = Counter(
        (doc_id, fingerprint % 2**64, *rest) for doc_id, fingerprint, *rest in rows
    )
    assert actual == Counter(reference_simhash_dedup(near_duplicate_documents()))
    assert len({row.fingerprint for row in rows if row.component_id == 20}) > 1


def test_deduplication_keeps_one_original_row_per_cluster(spark):
    docs_df = make_corpus_df(spark, near_duplicate_documents())
    rows = row_multiset(drop_near_duplicates(docs_df), "*")
    assert rows <= row_multiset(docs_df, "*")
    assert Counter(row[0] for row in rows.elements()) == Counter(
        doc_id
        for doc_id, *_, is_canonical in reference_simhash_dedup(
            near_duplicate_documents()
        )
        if is_canonical
    )


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(make_corpus_df(spark, [])).isEmpty()


def test_sample_corpus_clusters_match_brute_force(spark, data_dir):
    assert row_multiset(near_duplicates(spark, data_dir), "*") == Counter(
        (doc_id, f"{fingerprint:016x}", *rest)
        for doc_id, fingerprint, *rest in reference_simhash_dedup(
            read_sample_documents(data_dir)
        )
    )
