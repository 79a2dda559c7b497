"""Tests for domain classification on held-out labels and sampling rates against token targets."""

import json

import numpy as np
import pytest

from lotline.llm import queries
from lotline.llm.domains import fit_domain_classifier
from lotline.llm.mixing import fit_mixture
from lotline.session import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, with_conflicting_columns
from tests.support.helpers import collect_row_counts

DOMAINS = ("a", "b", "c")
MEMBERSHIP_SCHEMA = "doc_id long, n_tokens long, posteriors array<double>"


@pytest.fixture(scope="module")
def members(spark):
    rng = np.random.default_rng(0)
    posteriors = rng.dirichlet([0.6, 0.25, 0.15], 3000).tolist()
    rows = zip(range(3000), rng.integers(0, 900, 3000).tolist(), posteriors)
    return with_conflicting_columns(
        create_small_df(spark, rows, MEMBERSHIP_SCHEMA)
    ).coalesce(2)


def token_totals(rows, weight_col):
    return sum(
        row[weight_col] * row.n_tokens * np.array(row.posteriors) for row in rows
    )


def test_expected_and_sampled_token_counts_match_targets(members):
    mixture = fit_mixture(members, DOMAINS, {"a": 1, "b": 2, "c": 2}, total_tokens=1e6)
    rate_rows = mixture.with_rates(members).collect()
    assert (
        min(row.rate for row in rate_rows) == 0
        and max(row.rate for row in rate_rows) <= 4
    )
    assert token_totals(rate_rows, "rate") == pytest.approx([2e5, 4e5, 4e5], abs=1e3)
    assert token_totals(rate_rows, "rate") == pytest.approx(
        list(mixture.expected_tokens.values())
    )
    assert token_totals(rate_rows, "copies") == pytest.approx([2e5, 4e5, 4e5], rel=0.06)
    expected_counts = {
        (row.doc_id, "extra"): row.copies for row in rate_rows if row.copies
    }
    assert (
        collect_row_counts(mixture.sample(members), "doc_id", "copy") == expected_counts
    )


def test_infeasible_target_returns_least_squares_solution(spark):
    membership_df = create_small_df(
        spark, [(1, 100, [0.8, 0.2]), (2, 100, [0.2, 0.8])], MEMBERSHIP_SCHEMA
    ).coalesce(1)
    mixture = fit_mixture(
        membership_df, "ab", {"a": 1, "b": 0}, total_tokens=100, tolerance=1e-6
    )
    rates = [row.rate for row in mixture.with_rates(membership_df).collect()]
    assert rates == pytest.approx([80 * 100 / (80**2 + 20**2), 0], abs=1e-2)


def test_handles_nulls_duplicates_and_unweighted_domains(spark):
    one_hot_rows = [(1, 100, [1.0, 0, 0])] * 3 + [
        (2, 100, [0, 1.0, 0]),
        (3, 100, [0, 0, 1.0]),
    ]
    membership_df = create_small_df(
        spark,
        [*one_hot_rows, (None, None, [1.0, 0, 0]), (5, 70, None)],
        MEMBERSHIP_SCHEMA,
    )
    mixture = fit_mixture(membership_df, DOMAINS, {"a": 1, "b": 1, "absent": 9})
    rates = [row.rate for row in mixture.with_rates(membership_df).collect()]
    assert rates == pytest.approx([2 / 3] * 3 + [2, 1, 2 / 3, 1])


def test_downsamples_to_target_weights_when_upsampling_is_disabled(members):
    mixture = fit_mixture(members, DOMAINS, {"a": 2, "b": 1, "c": 1}, max_rate=1)
    rate_rows = mixture.with_rates(members).collect()
    totals = token_totals(rate_rows, "rate")
    assert max(row.copies for row in rate_rows) == 1
    assert totals / totals.sum() == pytest.approx([0.5, 0.25, 0.25], abs=0.01)


def test_classifier_accuracy_on_held_out_labels(spark, sample_dir, tokenizer):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    labels_df = queries.domain_labels(
        docs_df, queries.read_table(spark, sample_dir, "labels")
    )
    classifier = fit_domain_classifier(
        docs_df, labels_df.filter("doc_id % 4 > 0"), tokenizer
    )
    held_out_df = classifier.classify(
        docs_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id")
    )
    correct = [
        classifier.domains[np.argmax(r.posteriors)] == r.domain
        for r in held_out_df.collect()
    ]
    assert np.mean(correct) >= 0.85


def test_computes_posteriors_for_edge_case_documents(
    spark, odd_documents, tokenizer, plain_ids
):
    label_rows = [(1, "blank"), (2, "blank"), (7, "prose"), (8, "prose"), (8, "x")]
    labels_df = create_small_df(
        spark, [*label_rows, (9, None), (None, "y")], "doc_id long, domain string"
    )
    classifier = fit_domain_classifier(odd_documents, labels_df, tokenizer)
    result = classifier.classify(odd_documents).collect()
    assert classifier.domains == ("blank", "prose")
    assert [row.n_tokens for row in result] == [
        len(plain_ids(text)) for _, text in EDGE_CASE_ROWS
    ]
    assert [sum(row.posteriors) for row in result] == pytest.approx(
        [1] * len(EDGE_CASE_ROWS)
    )


@pytest.mark.parametrize("corpus", ["odd_documents", "no_documents"])
def test_samples_each_document_once_without_labels(spark, request, corpus, tokenizer):
    docs_df = request.getfixturevalue(corpus)
    labels_df = create_small_df(spark, [], "doc_id long, domain string")
    classifier = fit_domain_classifier(docs_df, labels_df, tokenizer)
    classified_df = classifier.classify(docs_df)
    sampled_df = fit_mixture(classified_df, classifier.domains, {"a": 1}).sample(
        classified_df
    )
    assert collect_row_counts(sampled_df, "doc_id") == collect_row_counts(
        docs_df, "doc_id"
    )


def test_sample_corpus_mixture_matches_domain_weights(spark, sample_dir):
    totals = dict.fromkeys(queries.DOMAIN_WEIGHTS, 0.0)
    for row in queries.mixing_rates(spark, sample_dir).collect():
        for domain, posterior in json.loads(row.posteriors).items():
            totals[domain] += row.rate * row.n_tokens * posterior
    shares = {domain: total / sum(totals.values()) for domain, total in totals.items()}
    assert shares == pytest.approx(queries.DOMAIN_WEIGHTS, abs=0.005)
