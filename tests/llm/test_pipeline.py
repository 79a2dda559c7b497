"""Tests for each stage of the corpus pipeline."""

import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from lotline.llm import queries
from lotline.llm.__main__ import main
from tests.llm.corpus import read_sample_rows


def test_each_stage_transforms_previous_stage_output(
    spark, sample_dir, scratch, plain_ids
):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    input_dtypes = docs_df.dtypes
    texts_by_stage = [dict(docs_df.select("doc_id", "text").collect())]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = scratch.save(stage(spark, docs_df, sample_dir))
        rows = docs_df.collect()
        texts_by_stage.append({row.doc_id: row.text for row in rows})
        assert docs_df.dtypes == input_dtypes and len(rows) == len(texts_by_stage[-1])
        assert all(row.n_chars == len(row.text) for row in rows)
    raw, language_filtered, deduplicated, redacted, sampled = texts_by_stage

    high_quality_ids = {
        row["doc_id"]
        for row in read_sample_rows(sample_dir, "labels")
        if row["quality"]
    }
    assert language_filtered.items() < raw.items()
    assert len(high_quality_ids - language_filtered.keys()) <= 0.02 * len(
        high_quality_ids
    )
    assert deduplicated.items() < language_filtered.items()
    assert len(set(deduplicated.values())) == len(deduplicated)
    assert redacted.keys() == deduplicated.keys()
    assert "@" in "".join(deduplicated.values()) and "@" not in "".join(
        redacted.values()
    )
    assert sampled.items() < redacted.items()

    token_counts_df = (
        corpus_pipeline.run(spark, sample_dir).groupBy("doc_id").sum("length")
    )
    assert dict(token_counts_df.collect()) == {
        doc_id: len(plain_ids(text)) + 1 for doc_id, text in sampled.items()
    }


@pytest.mark.parametrize("corpus", ["odd_documents", "no_documents"])
@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_and_empty_input(
    spark, request, sample_dir, corpus, name, stage
):
    metadata_cols = {
        "lang": when(col("doc_id") > 4, "en"),
        "n_chars": lit(None).cast("long"),
    }
    docs_df = request.getfixturevalue(corpus).withColumns(metadata_cols)
    result = stage(spark, docs_df, sample_dir)
    rows = result.collect()
    assert bool(rows) == (corpus == "odd_documents")
    if stage is not corpus_pipeline.pack:
        assert result.dtypes == docs_df.dtypes
        assert all(row.score == row.rate == row["odd.name"] == "extra" for row in rows)


def test_job_runs_from_cli(spark, sample_dir, tmp_path):
    main(["personal_data", sample_dir, str(tmp_path / "found")])
    assert spark.read.parquet(str(tmp_path / "found")).filter("n_email > 0").count() > 0
