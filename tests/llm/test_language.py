"""Tests for language identification: held-out accuracy and texts with no detectable language."""

import zlib

import pytest

from lotline.llm import language, queries
from lotline.session import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_sample_rows

OTHER_SYLLABLES = "zu sch pf ei ach ung keit ü"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [("one", generate_text(seed, 300)) for seed in range(100, 120)]
    rows += [
        ("two", generate_text(seed, 300, OTHER_SYLLABLES)) for seed in range(100, 120)
    ]
    rows += [(None, "without a label"), ("three", None), ("three", "")]
    return create_small_df(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def dictionaries(labelled):
    return language.fit_dictionaries(labelled)


def test_accuracy_on_held_out_documents(spark, sample_dir):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir, "documents")
    }
    high_quality_ids = {
        row["doc_id"]
        for row in read_sample_rows(sample_dir, "labels")
        if row["quality"]
    }
    result = queries.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(true_langs)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in result
    )
    correct = [
        row.lang_pred == true_langs[row.doc_id] for row in result if row.held_out
    ]
    assert sum(correct) >= 0.96 * len(correct)
    assert sum(
        row.rejected for row in result if row.doc_id in high_quality_ids
    ) <= 0.02 * len(high_quality_ids)


def test_accuracy_on_short_held_out_phrases(spark, sample_dir):
    train_df = queries.read_table(spark, sample_dir, "documents").filter(
        "doc_id % 2 = 0"
    )
    high_quality_ids = {
        row["doc_id"]
        for row in read_sample_rows(sample_dir, "labels")
        if row["quality"]
    }
    phrases = [
        (row["lang"], " ".join(row["text"].split()[:6]))
        for row in read_sample_rows(sample_dir, "documents")
        if row["doc_id"] % 2 and row["doc_id"] in high_quality_ids
    ]
    held_out_df = create_small_df(spark, phrases, "lang string, text string")
    result = language.identify_languages(
        held_out_df, language.fit_dictionaries(train_df)
    ).collect()
    accepted = [row.lang_pred == row.lang and not row.rejected for row in result]
    assert sum(accepted) >= 0.8 * len(accepted)


def test_training_sample_is_bounded_and_ignores_order_and_duplicates(
    labelled, dictionaries
):
    assert set(dictionaries) == {"one", "two"}
    assert (
        language.fit_dictionaries(labelled.union(labelled).repartition(5))
        == dictionaries
    )
    assert (
        len(language.fit_dictionaries(labelled, excerpts_per_language=10)["one"]) <= 640
    )
    with pytest.raises(ValueError):
        language.fit_dictionaries(labelled, max_languages=1)


def test_texts_without_letters_are_undetermined(odd_documents, dictionaries):
    result = language.identify_languages(odd_documents, dictionaries).collect()
    assert len(result) == len(EDGE_CASE_ROWS)
    assert {row.doc_id for row in result if row.lang_pred == "und"} == {1, 2, 3, 4}
    assert {(r.lang_pred, r.rejected) for r in result if r.doc_id in (7, 8, 9)} == {
        ("one", False)
    }
    assert all(0 <= row.score <= 1 and row["fields"] == "extra" for row in result)


def test_prediction_is_not_limited_to_text_prefix(spark, dictionaries):
    text = f"{generate_text(1, 2_000)} {generate_text(2, 20_000, OTHER_SYLLABLES)}"
    prediction = language.identify_languages(
        documents(spark, [(1, text)]), dictionaries
    ).first()
    assert (prediction.lang_pred, prediction.rejected) == ("two", False)


def test_tie_resolves_to_more_frequent_language_and_is_rejected(spark):
    rows = [("a", "same 1"), ("b", "same 1"), ("b", "1")]
    tied_dictionaries = language.fit_dictionaries(
        create_small_df(spark, rows, "lang string, text string")
    )
    prediction = language.identify_languages(
        documents(spark, [(1, generate_text(1, 99))]), tied_dictionaries
    ).first()
    assert (prediction.lang_pred, prediction.score, prediction.rejected) == (
        "b",
        0.0,
        True,
    )


def test_handles_single_language_and_empty_inputs(
    spark, labelled, dictionaries, no_documents
):
    docs_df = documents(spark, [(1, generate_text(1, 99))])
    prediction = language.identify_languages(
        docs_df, {"one": dictionaries["one"]}
    ).first()
    assert (prediction.lang_pred, prediction.rejected) == ("one", False)
    empty_dictionaries = language.fit_dictionaries(labelled.limit(0))
    assert (
        language.identify_languages(docs_df, empty_dictionaries).first().lang_pred
        == "und"
    )
    assert language.identify_languages(no_documents, dictionaries).count() == 0
