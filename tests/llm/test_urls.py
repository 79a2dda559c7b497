"""Tests for Bloom filter cascades against exact sets, and for URL rules against brute force."""

import random
import re

import pytest
from pyspark.sql.functions import col, lit

from lotline.llm import queries
from lotline.llm.bloom import build_cascade
from lotline.llm.urls import apply_url_rules
from lotline.session import create_small_df
from lotline.specs import load_sql_specs
from tests.llm.corpus import with_conflicting_columns
from tests.support.compare import assert_matches_sql
from tests.support.helpers import get_physical_plan, collect_sorted_values


def collect_url_verdicts(spark, urls, rules, **options):
    pages_df = with_conflicting_columns(
        create_small_df(spark, enumerate(urls), "page_id long, url string")
    )
    rules_df = create_small_df(spark, rules, "host string, path string, verdict string")
    result = apply_url_rules(
        pages_df.withColumn("host", lit(1)), rules_df, **options
    ).orderBy("page_id")
    return [
        tuple(row) for row in result.select("host", "path", "rule", "verdict").collect()
    ]


def test_cascade_is_compact_and_exact_over_its_universe(spark):
    universe_df = spark.range(200_000).select(col("id").alias("key"))
    members_df = universe_df.filter("key % 40 = 7")
    cascade = build_cascade(members_df.union(members_df), universe_df)
    matched_df = universe_df.filter(cascade.contains(col("key")))
    assert collect_sorted_values(matched_df, "key") == list(range(7, 200_000, 40))
    assert len(cascade.levels) > 2
    assert sum(8 * len(level.words) for level in cascade.levels) < 3 * 5_000
    with pytest.raises(ValueError):
        build_cascade(members_df, universe_df, max_bytes=100)


def test_handles_edge_case_urls(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "x://A.Example.COM/en/?u=y://z/": (
            "a.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "x://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "x://example.com/EN/#/en/": ("example.com", "/EN/", "com/", "allow"),
        "x://example.com?/en/": ("example.com", "", None, "allow"),
        "x://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "://net/fr/\n": ("net", "/fr/\n", "net/fr/", "block"),
        f"x://{'a.' * 50_000}net/es/": (
            f"{'a.' * 50_000}net",
            "/es/",
            "net/es/",
            "block",
        ),
    }
    assert (
        collect_url_verdicts(spark, [*cases] * 2, queries.URL_RULES)
        == [*cases.values()] * 2
    )


def test_overlapping_rule_verdicts_match_brute_force(spark):
    rng = random.Random(0)

    def generate_host_and_path(max_parts):
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(2, max_parts)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_parts)))

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    host_path_pairs = [generate_host_and_path(5) for _ in range(2000)]
    expected = []
    for host, path in host_path_pairs:
        matching_rules = [
            (len(h + p), len(h), h + p, verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        expected.append(
            (host, path, *max(matching_rules, default=(0, 0, None, "block"))[2:])
        )
    invalid_rules = [(None, "/", "allow"), ("a", "/", None), ("a.", "b/", "allow")]
    urls = [f"https://{host}{path}" for host, path in host_path_pairs]
    assert (
        collect_url_verdicts(spark, urls, rules + invalid_rules, default="block")
        == expected
    )


def test_handles_empty_rules_or_pages(spark):
    assert collect_url_verdicts(spark, ["x://a/b"], []) == [("a", "/b", None, "allow")]
    assert collect_url_verdicts(spark, [], queries.URL_RULES) == []


def test_sample_verdicts_match_sql_without_python_udfs_or_joins(spark, sample_dir):
    result = queries.url_verdicts(spark, sample_dir)
    assert_matches_sql(result, load_sql_specs()["url_verdicts"], sample_dir)
    assert not re.search("Python|Arrow|Exchange|Join|html", get_physical_plan(result))
