"""Label text using keyword rules.

Rules are rows of ``keyword``, ``label`` and ``priority``. Keywords match case-insensitively anywhere
in the text, even inside a word. As in SQL ``LIKE``, ``%`` matches any text and ``_`` one character.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    asc_nulls_last,
    col,
    collect_set,
    concat,
    explode,
    left,
    length,
    like,
    lit,
    lower,
    regexp_extract_all,
    replace,
    split,
    struct,
    transform,
    when,
)

from lotline.operators.joins import lookup_join
from lotline.operators.ranking import first_per_key

# Up to this many rules are compiled into one expression; larger rule sets use a join.
MAX_INLINE_RULES = 200

_ANCHOR_LENGTH = 4


def deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Lowercase the keywords and drop duplicate rules."""
    return rules.select(
        lower("keyword").alias("keyword"), "label", "priority"
    ).distinct()


def rule_precedence_order() -> list[Column]:
    """Return the rule sort order: ascending priority, then keyword, then label, nulls last."""
    return [asc_nulls_last(name) for name in ("priority", "keyword", "label")]


def with_best_label(
    df: DataFrame,
    text: Column,
    rules: DataFrame,
    output_col: str,
    max_inline_rules: int = MAX_INLINE_RULES,
) -> DataFrame:
    """Add ``output_col`` with the label of the highest-precedence rule matching ``text``, or null.

    The row count is preserved. Small rule sets are compiled into a ``CASE`` expression to avoid a
    shuffle. Larger ones are joined against the distinct texts.
    """
    df = df.withColumn("_text", lower(text))
    valid_rules = rules.withColumn("keyword", lower("keyword")).dropna(
        subset=["keyword"]
    )
    sorted_rules = valid_rules.orderBy(*rule_precedence_order()).select(
        _build_like_pattern(), "label"
    )
    top_rules = sorted_rules.take(max_inline_rules + 1)
    if len(top_rules) <= max_inline_rules:
        lower_text = col("_text")
        label = when(
            lower_text.isNull(), lit(None).cast(rules.schema["label"].dataType)
        )
        for pattern, value in top_rules:
            label = label.when(lower_text.like(pattern), value)
        return df.withColumn(output_col, label).drop("_text")

    matches = match_rules(
        df.select("_text").distinct(), "_text", deduplicate_rules(rules)
    )
    best_matches = first_per_key(matches, ["_text"], rule_precedence_order())
    labels = best_matches.select("_text", col("label").alias(output_col))
    return lookup_join(df, labels, ["_text"]).drop("_text")


def build_best_label_sql(
    source_table: str, text_expr: str, rules_table: str, output_col: str
) -> str:
    """Build ``with_best_label`` as SQL for a view. It tries every rule, so suits hand-curated lists."""
    return rf"""
        SELECT * EXCEPT (_text, _rules),
            get(filter(_rules, rule -> _text LIKE rule.pattern), 0).label AS {output_col}
        FROM (
            SELECT *, lower({text_expr}) AS _text, (
                SELECT sort_array(collect_list(struct(
                    priority IS NULL, priority, lower(keyword), label IS NULL, label,
                    '%' || replace(lower(keyword), '\\', '\\\\') || '%' AS pattern
                )))
                FROM {rules_table}
            ) AS _rules
            FROM {source_table}
        )
    """


def match_rules(df: DataFrame, text_col: str, rules: DataFrame) -> DataFrame:
    """Return one row per input row and matching rule. Texts and keywords must be lowercase.

    Each rule is indexed by an anchor, a short substring that any match must contain. Each text's
    character n-grams are joined to the anchors, and only those candidate rules are evaluated.
    """
    literals = split("keyword", "[%_]")
    longest_literal = array_max(
        transform(literals, lambda s: struct(length(s), s.alias("text")))
    )
    anchored_rules = rules.withColumn(
        "_anchor", left(longest_literal["text"], lit(_ANCHOR_LENGTH))
    )
    anchor_lengths = anchored_rules.agg(collect_set(length("_anchor"))).first()[0] or [
        _ANCHOR_LENGTH
    ]

    ngrams = [
        regexp_extract_all(text_col, lit(f"(?s)(?=(.{{{n}}}))")) for n in anchor_lengths
    ]
    probes = df.withColumn("_anchor", explode(array_distinct(concat(*ngrams))))
    candidates = lookup_join(
        probes, anchored_rules, ["_anchor"], "inner", spread_by=[text_col]
    )
    return candidates.filter(like(text_col, _build_like_pattern())).drop("_anchor")


def _build_like_pattern() -> Column:
    escaped_keyword = replace("keyword", lit("\\"), lit("\\\\"))
    return concat(lit("%"), escaped_keyword, lit("%"))
