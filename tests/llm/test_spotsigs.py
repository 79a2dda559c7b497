"""Tests for SpotSigs signatures and pruned matching against word-tuple sets and brute force."""

import random
import re
from collections import Counter

import pytest
import regex
from pyspark.sql.functions import lit, size

from lotline.llm.spotsigs import SpotSigs, find_matching_groups, pruned_jaccard
from lotline.session import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.llm.graphs import label_connected_components, min_component_ids
from tests.support.helpers import get_physical_plan, collect_row_counts


def reference_signatures(text, method=SpotSigs()):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    signatures = set()
    next_words, step = [], method.spot_distance
    for word in reversed(words):
        if word in method.anchors:
            signatures.add((word, *next_words[step - 1 :: step]))
        elif word not in method.stop_words:
            next_words = [word, *next_words][: step * method.chain_length]
    return signatures or {"".join(words) or text or ""}


def jaccard(left, right):
    return len(left & right) / len(left | right)


def generate_near_duplicates(n_texts):
    """Generate near-duplicates by replacing a few words at a time and sometimes truncating."""
    rng = random.Random(0)
    texts = [generate_text(seed, 150).split() for seed in range(4)]
    while len(texts) < n_texts:
        words = rng.choice(texts)[: rng.choice([110, 130, 150, 150])]
        for _ in range(rng.randint(0, 12)):
            words[rng.randrange(len(words))] = rng.choice(["the", "is", "new", "other"])
        texts.append(words)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    "method", [SpotSigs(), SpotSigs(chain_length=2, spot_distance=2)]
)
def test_jaccard_similarity_matches_reference(spark, method):
    texts = [
        *generate_near_duplicates(40),
        *(text for _, text in EDGE_CASE_ROWS),
        "The cat, of course!",
        "the cat",
    ]
    pairs = list(zip(texts, texts[1:]))
    left = method.signatures("left")
    right = method.signatures("right")
    result = create_small_df(spark, pairs, "left string, right string").select(
        size(left), pruned_jaccard(left, right, 1e-6)
    )
    signature_sets = [
        [reference_signatures(text, method) for text in pair] for pair in pairs
    ]
    assert list(map(tuple, result.collect())) == [
        (len(a), jaccard(a, b)) for a, b in signature_sets
    ]


def test_prunes_pairs_with_size_ratio_below_threshold(spark):
    signature_sets = lit([1, 2, 3, 4]), lit([1, 2, 3, 4, 5])
    result = spark.range(1).select(
        *(pruned_jaccard(*signature_sets, threshold) for threshold in (0.8, 0.81, 1))
    )
    assert tuple(result.first()) == (0.8, 0.0, 0.0)


@pytest.mark.parametrize("threshold", [0.7, 0.8])
def test_groups_match_brute_force(spark, scratch, threshold):
    rows = [*enumerate(generate_near_duplicates(120), start=100), *EDGE_CASE_ROWS]
    ids = [doc_id for doc_id, _ in rows]
    signature_sets = [reference_signatures(text) for _, text in rows]
    labels = label_connected_components(
        signature_sets, lambda *pair: jaccard(*pair) >= threshold
    )
    result = find_matching_groups(documents(spark, rows), scratch, threshold)
    assert collect_row_counts(result) == Counter(
        zip(ids, min_component_ids(ids, labels))
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_physical_plan(result))


def test_empty_input_returns_no_groups(no_documents, scratch):
    assert find_matching_groups(no_documents, scratch).count() == 0
