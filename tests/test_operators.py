"""Tests comparing generic operators with brute force on small, skewed inputs with edge cases."""

import math
import random
import re
from collections import Counter
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, spark_partition_id

from lotline.functions.geo import EARTH_RADIUS_M, to_cartesian
from lotline.operators import joins
from lotline.operators.asof import asof_join
from lotline.operators.columns import MissingColumnsError, conform_columns
from lotline.operators.components import connected_components
from lotline.operators.joins import lookup_join, null_safe_join
from lotline.operators.keywords import with_best_label
from lotline.operators.neighbours import find_nearest_neighbours
from lotline.operators.quantiles import Quantile, aggregate_with_quantiles
from lotline.operators.sessions import merge_sessions, build_partial_sessions
from lotline.session import setting, create_small_df
from tests.support.helpers import collect_row_counts
from tests.support.tables import at


@pytest.fixture(autouse=True)
def every_input_counts_as_large(monkeypatch):
    monkeypatch.setattr(joins, "SMALL_INPUT_BYTES", 0)


def test_conform_columns_is_case_sensitive_and_adds_optional_columns(spark):
    source_df = spark.sql("SELECT 1 AS key, 'x' AS City, 'a' AS state, 'b' AS STATE")
    conformed_df = conform_columns(
        source_df, ["id"], ["city", "state"], renames={"key": "id"}
    )
    assert conformed_df.first().asDict() == {"id": 1, "city": None, "state": "a"}
    with pytest.raises(MissingColumnsError, match="city"):
        conform_columns(source_df, ["city"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_lookup_join_matches_unsalted_join(spark, how, nulls_match):
    keys = [7] * 300 + [None] * 200 + [8] * 200 + list(range(100, 300))
    left = create_small_df(spark, enumerate(keys), "id bigint, key int")
    right = create_small_df(
        spark,
        [(7, "a"), (7, "b"), (None, "c"), (150, "d"), (2**40, "e")],
        "key bigint, v string",
    )
    reference_join = null_safe_join if nulls_match else DataFrame.join
    expected_df = reference_join(left, right, ["key"], how)
    joined_df = lookup_join(left, right, ["key"], how, nulls_match=nulls_match)
    assert collect_row_counts(joined_df) == collect_row_counts(
        expected_df, *joined_df.columns
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark):
    left = spark.range(40_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    right = spark.range(40_000).toDF("key")
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        joined_df = lookup_join(left, right, ["key"], "inner")
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 10_000


@pytest.mark.parametrize("max_inline_rules", [0, 200])
def test_keyword_labels_match_for_inlined_and_joined_rules(spark, max_inline_rules):
    rng = random.Random(3)

    def make_random_string(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

    rules = [
        (make_random_string("abÉ.\\_%", 6), rng.choice(["x", "y", None]), None)
        for _ in range(60)
    ]
    rules = [(keyword, label, -len(keyword) or None) for keyword, label, _ in rules]
    texts = [make_random_string("aAbé.\\\n𝒳", 12) for _ in range(200)] + [
        None,
        "",
        "ab",
        "ab",
    ]

    def get_expected_label(text):
        def matches(keyword):
            parts = (
                {"%": ".*", "_": "."}.get(char, re.escape(char)) for char in keyword
            )
            return text is not None and re.search(
                "".join(parts), text.lower(), re.DOTALL
            )

        matched_rules = [
            (p or 0, k.lower(), label is None, label)
            for k, label, p in rules
            if matches(k.lower())
        ]
        return min(matched_rules)[-1] if matched_rules else None

    labelled_df = with_best_label(
        create_small_df(spark, zip(texts), "text string"),
        col("text"),
        create_small_df(
            spark,
            [*rules, (None, "z", -99)],
            "keyword string, label string, priority int",
        ),
        "label",
        max_inline_rules,
    )
    assert collect_row_counts(labelled_df) == Counter(
        (text, get_expected_label(text)) for text in texts
    )


def test_quantiles_are_exact(spark):
    rng = random.Random(5)
    groups = {
        "spread": [rng.lognormvariate(0, 6) * rng.choice([-1, 1]) for _ in range(900)],
        "narrow": [1 + rng.random() * 1e-7 for _ in range(500)],
        "repeats": [0.0] * 300 + [2.0] * 300,
        "one": [4.0],
        None: [1.0, 1e9],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    fractions = {"least": 0.0, "low": 0.1, "middle": 0.5, "high": 0.75, "most": 1.0}
    result_df = aggregate_with_quantiles(
        create_small_df(
            spark, [*rows, ("no values", None)], "key string, value double"
        ),
        ["key"],
        [F.count("value").alias("n")],
        {name: Quantile("value", fraction) for name, fraction in fractions.items()},
    )
    actual = {key: values for key, *values in result_df.collect()}
    assert actual.pop("no values") == [0, *[None] * 5]
    assert actual == {
        key: pytest.approx(
            [len(values), *np.quantile(values, list(fractions.values()))], rel=1e-13
        )
        for key, values in groups.items()
    }


def test_decimal_quantiles_preserve_precision(spark):
    values = [Decimal("9999999999999999.98"), Decimal("9999999999999999.99")]
    df = create_small_df(
        spark, [(1, value) for value in values], "key int, value decimal(18,2)"
    )
    result_df = aggregate_with_quantiles(
        df, ["key"], [F.count("*").alias("n")], {"q": Quantile("value", 0.25)}
    )
    assert result_df.first().q == Decimal("9999999999999999.9825")


def test_asof_join_matches_latest_observation_within_tolerance(spark):
    rng = random.Random(7)
    start = at("1969-12-31T23:30")
    tolerance = timedelta(seconds=140)

    def make_rows(count):
        return [
            (
                rng.choice(["a", "a", "b", None]),
                start + timedelta(seconds=rng.randrange(0, 3600, 20)),
                n,
            )
            for n in range(count)
        ]

    events = make_rows(300)
    observations = make_rows(120)

    def get_expected_match(key, event_time):
        key_observations = [
            (time, n)
            for observation_key, time, n in observations
            if key and observation_key == key
        ]
        candidates = [
            (time, n)
            for time, n in key_observations
            if event_time - tolerance <= time <= event_time
        ]
        return max(candidates)[1] if candidates else None

    schema = "key string, time timestamp, n int"
    joined_df = asof_join(
        create_small_df(spark, [*events, ("a", None, -1)], schema),
        create_small_df(spark, [*observations, ("a", None, -1)], schema),
        "key",
        "time",
        tolerance=tolerance,
        tie_break=["n"],
        output="seen",
    )
    expected = [
        (n, get_expected_match(key, event_time)) for key, event_time, n in events
    ] + [(-1, None)]
    assert collect_row_counts(joined_df, "n", "seen.n") == Counter(expected)


def test_late_event_merges_two_existing_sessions(spark):
    gap = timedelta(hours=1)
    start = at("2025-01-01T00:30")

    def make_partial_sessions(*offsets):
        events_df = create_small_df(
            spark,
            [("a", start + offset) for offset in offsets],
            "key string, t timestamp",
        )
        return build_partial_sessions(events_df, "key", "t", gap)

    existing_df = merge_sessions(
        make_partial_sessions(
            0 * gap, 0 * gap, 2 * gap, 3 * gap + timedelta(microseconds=1)
        ),
        "key",
        gap,
    )
    assert collect_row_counts(existing_df, "n_rows") == Counter([(2,), (1,), (1,)])
    merged_df = merge_sessions(
        existing_df.union(make_partial_sessions(gap)), "key", gap
    )
    assert collect_row_counts(merged_df, "n_rows") == Counter([(4,), (1,)])


def test_connected_components_handles_long_chains_and_large_star_graphs(spark, scratch):
    chain_edges = [(n, n + 1) for n in range(400)]
    star_edges = [(1999, leaf) for leaf in range(1000, 1500)]
    other_edges = [(3000, 3001), (3001, 3000), (4000, 4000), (5000, None)]
    edges_df = create_small_df(
        spark, chain_edges + star_edges + other_edges, "source int, target int"
    )

    labels_df = connected_components(edges_df, scratch)
    components = labels_df.groupBy("component").agg(collect_list("node")).collect()
    expected = [list(range(401)), [*range(1000, 1500), 1999], [3000, 3001]]
    assert sorted(sorted(nodes) for _, nodes in components) == expected


def test_nearest_neighbours_in_dense_clusters_at_pole_and_across_antimeridian(
    spark, scratch
):
    rng = random.Random(11)
    # Each cluster is (latitude, longitude, latitude spread, longitude spread, point count).
    clusters = [
        (40, -105, 0, 0, 150),
        (40.004, -105, 1e-6, 1e-6, 150),
        (40, -105, 0.003, 0.003, 400),
        (40, -105, 0.05, 0.05, 100),
        (89.99, 0, 0.01, 180, 60),
        (0, 180, 0.005, 0.005, 60),
    ]

    def make_points():
        coordinates = [
            (
                lat + rng.uniform(-lat_spread, lat_spread),
                lon + rng.uniform(-lon_spread, lon_spread),
            )
            for lat, lon, lat_spread, lon_spread, count in clusters
            for _ in range(count)
        ]
        rng.shuffle(coordinates)
        return [
            (n, rng.choice("aab"), *lat_lon) for n, lat_lon in enumerate(coordinates)
        ]

    def haversine_distance_m(point1, point2):
        lat1, lon1, lat2, lon2 = map(math.radians, (*point1[2:], *point2[2:]))
        lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
        return round(
            2
            * EARTH_RADIUS_M
            * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))
        )

    def make_points_df(rows):
        df = create_small_df(spark, rows, "id int, kind string, lat double, lon double")
        return df.withColumn("position", to_cartesian(col("lat"), col("lon")))

    subjects = make_points()
    candidates = make_points()
    expected = Counter()
    for subject in subjects:
        nearest = sorted(
            (haversine_distance_m(subject, c), c[0])
            for c in candidates
            if c[1] == subject[1]
        )[:5]
        expected.update(
            (subject[0], *neighbour, rank)
            for rank, neighbour in enumerate(nearest, 1)
            if neighbour[0] <= 1000
        )

    neighbours_df = find_nearest_neighbours(
        make_points_df(subjects), make_points_df(candidates), 5, 1000, scratch
    )
    assert (
        collect_row_counts(
            neighbours_df, "subject.id", "distance_m", "neighbour.id", "rank"
        )
        == expected
    )
