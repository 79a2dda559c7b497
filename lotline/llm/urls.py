"""URL allowlist and blocklist rules, matched using Bloom filter cascades instead of a join."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    concat,
    explode,
    from_json,
    get,
    left,
    length,
    lit,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    translate,
    when,
)

from lotline.llm.bloom import build_cascade
from lotline.llm.frames import let, text_or_empty, with_struct_fields

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matching ``rule`` and the ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at the first ``?`` or
    ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest rule takes precedence, with
    ties broken by host length. A rule listed with both verdicts blocks. Null rule paths are treated
    as empty, and rules with no host or an unknown verdict are ignored. If no rule matches, ``rule``
    is null and the verdict is ``default``.

    The cascades are built over every lookup key in ``pages``, so there are no false positives. The
    pages are scanned three times but never shuffled, so host skew adds no cost. No rows are dropped.
    """
    rules = _filter_valid_rules(rules)
    shapes = _get_rule_shapes(rules)
    lookup_keys = pages.select(
        explode(let(_parsed(), lambda url: _build_lookup_keys(url, shapes))).alias(
            "key"
        )
    )
    rule_cascade = build_cascade(rules, lookup_keys)
    blocklist_cascade = build_cascade(rules.filter(col("verdict") == BLOCK), rules)

    def with_verdict(url: Column, rule: Column) -> Column:
        verdict = when(rule.isNull(), default).when(
            blocklist_cascade.contains(rule), BLOCK
        )
        return url.withField("rule", rule).withField(
            "verdict", verdict.otherwise(ALLOW)
        )

    def apply_best_rule(url: Column) -> Column:
        matching_keys = F.filter(_build_lookup_keys(url, shapes), rule_cascade.contains)
        return let(get(matching_keys, 0), lambda rule: with_verdict(url, rule))

    return with_struct_fields(pages, let(_parsed(), apply_best_rule))


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _parsed() -> Column:
    host, path = (
        regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return struct(_lower_ascii(host).alias("host"), path.alias("path"))


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    """Keep rules that can match a URL and add a ``key`` whose first slash starts the path."""
    host = _lower_ascii("host").alias("host")
    path = text_or_empty("path").alias("path")
    return (
        rules.select(host, path, "verdict")
        .filter(col("verdict").isin(ALLOW, BLOCK))
        .filter(col("host").rlike(r"\A[^/]+\z") & col("path").rlike(r"\A(/|\z)"))
        .withColumn("key", concat("host", "path"))
    )


def _get_rule_shapes(rules: DataFrame) -> Column:
    """Collect distinct (host label count, path length) pairs, a small set even with many rules."""
    label_count = size(split("host", r"\.")).alias("labels")
    shapes = collect_set(struct(label_count, length("path").alias("chars")))
    shapes_json = rules.agg(to_json(shapes)).first()[0]
    return from_json(lit(shapes_json), "array<struct<labels: int, chars: int>>")


def _build_lookup_keys(url: Column, shapes: Column) -> Column:
    """Build the candidate rule keys for a URL, highest precedence first."""

    def build_candidate(shape: Column) -> Column:
        host = call_function("substring_index", url["host"], lit("."), -shape["labels"])
        key = concat(host, left(url["path"], shape["chars"]))
        return struct(length(key), length(host), key.alias("key"))

    return sort_array(transform(shapes, build_candidate), asc=False)["key"]
