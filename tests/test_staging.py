"""Tests for staging options and source column handling. The invalid values are synthetic."""

import pytest
from pyspark.errors import PySparkException

from lotline.operators.columns import MissingColumnsError
from lotline.plans.staging import ListingSource, quarantine_invalid_rows, stage_listings
from lotline.sources.inputs import read_landing, read_rules, read_rules_file
from lotline.sources.table import Table
from tests.support.helpers import collect_sorted_values, write_csv
from tests.support.tables import at, make_df


def make_raw_df(spark, **values):
    row = {
        "row_id": 1,
        "ingested_time": at("2025-01-01T00:00"),
        "source_file": "a",
        **values,
    }
    return make_df(spark, "raw_listings", [row])


@pytest.fixture
def rules(spark, tmp_path):
    path = write_csv(
        tmp_path / "rules.csv",
        "keyword,district,priority",
        "strip,The Strip,2",
        "elm,Elmwood,1",
    )
    return read_rules_file(spark, path)


@pytest.mark.parametrize(
    "field, text",
    [
        ("price", "$5"),
        ("bedrooms", "3.5"),
        ("snapshot_date", "20250230"),
        ("extracted_at", ""),
    ],
)
def test_invalid_value_raises_in_strict_mode_and_is_null_in_lenient_mode(
    spark, rules, field, text
):
    raw_df = make_raw_df(spark, **{field: text})
    assert stage_listings(ListingSource(raw_df), rules).first()[field] is None
    with pytest.raises(PySparkException, match=f"unreadable {field}"):
        stage_listings(ListingSource(raw_df, strict=True), rules).collect()


def test_every_row_is_quarantined_or_passes_strict_staging(
    spark, awkward_dir, tmp_path
):
    raw_df = read_landing(spark, awkward_dir).unionByName(
        make_raw_df(spark, price="1,000", latitude="")
    )
    accepted, quarantine = (
        Table(spark, str(tmp_path / name)) for name in ("good", "bad")
    )
    quarantine_invalid_rows(ListingSource(raw_df), accepted, quarantine)

    staged_df = stage_listings(
        ListingSource(accepted.read(), strict=True), read_rules(spark, awkward_dir)
    )
    valid_ids = [row.row_id for row in staged_df.collect()]
    assert 1 in valid_ids
    assert sorted(
        valid_ids + collect_sorted_values(quarantine.read(), "row_id")
    ) == collect_sorted_values(raw_df, "row_id")


def test_missing_columns_raise_only_when_required(spark, rules):
    raw_df = make_raw_df(
        spark, city="Ignored", address="3 Pinstripe Ct, Oakby, ZK 00272"
    )
    with pytest.raises(MissingColumnsError, match="price"):
        ListingSource(raw_df.withColumnRenamed("price", "Price"))

    renamed_df = raw_df.drop("state").withColumnsRenamed(
        {"city": "City", "price": "askingPrice"}
    )
    staged_row = stage_listings(
        ListingSource(renamed_df, renames={"askingPrice": "price"}), rules
    ).first()
    assert (staged_row.city, staged_row.state, staged_row.district) == (
        "Oakby",
        "ZK",
        "The Strip",
    )


def test_default_district_is_configurable(spark, rules):
    assert (
        stage_listings(ListingSource(make_raw_df(spark)), rules, "Unknown")
        .first()
        .district
        == "Unknown"
    )
