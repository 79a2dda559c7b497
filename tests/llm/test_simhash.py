"""Tests for SimHash fingerprints, the byte index and near-duplicate groups against brute force."""

import random
import re
from collections import Counter

import pytest
import xxhash

from lotline.llm import queries, simhash
from lotline.llm.byte_index import find_spanning_edges
from lotline.session import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, read_sample_rows
from tests.llm.graphs import label_connected_components, min_component_ids
from tests.support.helpers import collect_row_counts, collect_sorted_values


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def within_hamming_distance(max_distance):
    return lambda left, right: ((left ^ right) % 2**64).bit_count() <= max_distance


def reference_groups(rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    return zip(
        ids,
        fingerprints,
        min_component_ids(
            ids, label_connected_components(fingerprints, within_hamming_distance(4))
        ),
    )


def generate_fingerprint_chains(seed):
    """Generate chains that flip 1-6 bits per step, covering both sides of the Hamming threshold."""
    rng, fingerprints = random.Random(seed), [0, -1]
    for _ in range(400):
        base = rng.choice(fingerprints) if rng.random() < 0.9 else rng.getrandbits(64)
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(((base ^ flip_mask) + 2**63) % 2**64 - 2**63)
    return sorted(set(fingerprints))


@pytest.mark.parametrize(
    "corpus_size, distance, block_rows",
    [
        (400, 4, 64),
        (10**5, 4, 4096),
        (10**7, 4, 16),
        (10**10, 4, 4096),
        (10**9, 6, 64),
        (9, 1, 9),
    ],
)
def test_spanning_edge_components_match_brute_force(
    spark, scratch, corpus_size, distance, block_rows
):
    fingerprints = generate_fingerprint_chains(corpus_size)
    fingerprints_df = create_small_df(spark, zip(fingerprints), "fingerprint long")
    edges = find_spanning_edges(
        fingerprints_df, corpus_size, distance, scratch, block_rows
    ).collect()
    undirected_edges = set(map(frozenset, edges))
    components = label_connected_components(
        fingerprints, lambda *pair: frozenset(pair) in undirected_edges
    )
    assert components == label_connected_components(
        fingerprints, within_hamming_distance(distance)
    )


def test_edge_case_groups_match_brute_force(odd_documents, scratch):
    result = simhash.find_near_duplicate_groups(odd_documents, scratch).collect()
    unsigned = [
        (doc_id, signed % 2**64, component) for doc_id, signed, component in result
    ]
    assert Counter(unsigned) == Counter(reference_groups(EDGE_CASE_ROWS))


def test_deduplication_keeps_one_row_per_group(odd_documents, scratch):
    deduplicated_df = simhash.drop_near_duplicates(odd_documents, scratch)
    assert deduplicated_df.columns == odd_documents.columns
    assert collect_sorted_values(deduplicated_df, "doc_id") == [
        None,
        -(2**62),
        1,
        4,
        5,
        6,
        7,
        8,
        10,
    ]


def test_empty_input_returns_no_groups(no_documents, scratch):
    assert simhash.find_near_duplicate_groups(no_documents, scratch).count() == 0


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in reference_groups(rows)
    ]
    assert collect_row_counts(queries.simhash_groups(spark, sample_dir)) == Counter(
        expected
    )
