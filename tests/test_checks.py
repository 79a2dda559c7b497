"""Tests that data quality checks detect injected errors."""

from collections import Counter
from datetime import timedelta

import pytest

from lotline.quality import checks, queries
from lotline.quality.suite import Suite, run_declared_checks
from lotline.session import create_small_df
from tests.support.helpers import (
    get_physical_plan,
    collect_row_counts,
    collect_sorted_values,
    write_csv,
)
from tests.support.tables import at


@pytest.fixture
def models(spark):
    child_rows = [
        ("a", "x"),
        ("a", "x"),
        ("b", "X"),
        ("c", ""),
        ("c", "X"),
        *[(None, None)] * 3,
    ]
    return {
        "child": create_small_df(spark, child_rows, "id string, kind string"),
        "parent": create_small_df(
            spark, [("a", 1), ("a", 2), (None, 3)], "id string, n int"
        ),
    }


def test_suite_counts_failures_per_check(models):
    suite = [
        checks.NotNull("child", "gone"),
        checks.NotNull("child", "id"),
        checks.Unique("child", "id"),
        checks.UniqueCombination("child", "id", "kind"),
        checks.AcceptedValues("child", "kind", ["x"]),
        checks.Relationship("child", "id", "parent", "id"),
        checks.NotNull("parent", "n"),
    ]
    report = checks.QualityReport.of(checks.check_results(suite, models))
    assert collect_row_counts(report.results) == Counter(
        [
            ("child", "not_null", "gone", None, None, "invalid"),
            ("child", "not_null", "id", 3, 3, "fail"),
            ("child", "unique", "id", 2, 4, "fail"),
            ("child", "unique_combination", "id,kind", 2, 5, "fail"),
            ("child", "accepted_values", "kind", 2, 3, "fail"),
            ("child", "relationships", "id", 3, 3, "fail"),
            ("parent", "not_null", "n", 0, 0, "pass"),
        ]
    )
    assert not report.passed
    with pytest.raises(checks.DataQualityError, match=r"unique of child\(id\)"):
        report.raise_if_failed()


def test_warehouse_checks_scan_each_model_once(spark, sample_dir, monkeypatch):
    captured_dfs = []
    original_check_results = checks.check_results
    monkeypatch.setattr(
        checks,
        "check_results",
        lambda *args: captured_dfs.append(original_check_results(*args))
        or captured_dfs[0],
    )
    assert queries.quality_report(spark, sample_dir).count() == 23
    assert get_physical_plan(captured_dfs[0]).count("FileScan") == 7


def test_declared_checks_store_failing_rows(spark, models, tmp_path):
    config_path = write_csv(
        tmp_path / "checks.toml",
        "[child]",
        'unique_combination = [["id", "kind"]]',
        'accepted_values.kind = ["x", "X", ""]',
        'relationships.id = { table = "parent", column = "id" }',
        "[nowhere]",
        "freshness.loaded = {}",
    )
    report = run_declared_checks(
        config_path, models, at("2025-08-01"), str(tmp_path / "bad")
    )
    assert collect_sorted_values(report.results, "status") == [
        "fail",
        "fail",
        "invalid",
        "pass",
    ]
    failures_by_check = {
        path.parent.name: spark.read.parquet(str(path))
        for path in tmp_path.glob("bad/*/*/*")
    }
    assert {
        name: collect_sorted_values(df, "id") for name, df in failures_by_check.items()
    } == {
        "unique_combination": [None, None, None, "a", "a"],
        "relationships": ["b", "c", "c"],
    }


@pytest.mark.parametrize(
    "line", ['not_nul = ["a"]', 'unique = "a"', "freshness.a.warn_after = 2"]
)
def test_rejects_invalid_check_declaration(spark, tmp_path, line):
    with pytest.raises(ValueError, match="declares child wrongly"):
        Suite.read(spark, write_csv(tmp_path / "checks.toml", "[child]", line))


def test_suite_passes_on_valid_data(models):
    report = checks.QualityReport.of(
        checks.check_results([checks.Unique("parent", "n")], models)
    )
    assert report.passed
    report.raise_if_failed()


@pytest.mark.parametrize(
    "age, seconds, status",
    [
        (timedelta(microseconds=-1), -1, "pass"),
        (timedelta(days=2), 172_800, "pass"),
        (timedelta(days=2, microseconds=1), 172_800, "warn"),
        (timedelta(days=4), 345_600, "warn"),
        (timedelta(days=4, microseconds=1), 345_600, "error"),
    ],
)
def test_freshness_status_uses_exact_age(spark, age, seconds, status):
    now = at("2025-08-01")
    df = create_small_df(spark, [(now - age,), (None,)], "loaded timestamp")
    assert tuple(checks.freshness(df, "loaded", now).first())[1:] == (seconds, status)
