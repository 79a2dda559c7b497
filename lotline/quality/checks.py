"""Declarative data quality checks. A check passes when it finds no violations.

Every check can be evaluated from grouped counts: the distinct values of its columns and their
``n_rows``. Partial aggregation reduces a hot key to one row before the shuffle. All counts for a
model are computed in a single scan.
"""

import logging
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from typing import ClassVar, NamedTuple, Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    some,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from lotline.functions.times import MICROS_PER_SECOND, floor_divide
from lotline.operators.joins import lookup_join
from lotline.session import create_small_df

log = logging.getLogger(__name__)

Models = Mapping[str, DataFrame]

_CHECK_METADATA_SCHEMA = (
    "number int, model string, check_name string, column_name string, counts_rows boolean, "
    "can_run boolean"
)


class DataQualityError(RuntimeError):
    """Raised when required data quality checks fail."""


class _Probe(NamedTuple):
    """A check's filter ``condition`` on a model's row counts grouped by ``columns``.

    Matches are grouped by ``key``. A group is not a violation if any match has ``excuses`` set.
    """

    model: str
    columns: tuple[str, ...]
    condition: Column
    key: Column
    excuses: bool = False


class Check(ABC):
    """A constraint on one or more columns of a named model."""

    name: ClassVar[str]
    # Whether failures are counted per row rather than per distinct invalid value.
    counts_rows: ClassVar[bool] = False

    def __init__(self, model: str, *columns: str) -> None:
        self.model = model
        self.columns = columns

    def label(self) -> tuple[str, str, str]:
        """Return the model, check name and columns that identify this check in the results."""
        return self.model, self.name, ",".join(self.columns)

    def violations(self, models: Models) -> DataFrame:
        """Return the invalid values with their row counts."""
        return _count_by(models[self.model], self.columns).filter(self.offends())

    def failing_rows(self, models: Models) -> DataFrame:
        """Return all rows that fail the check, including duplicates."""
        violations_df = self.violations(models).select(*self.columns)
        df = models[self.model]
        return lookup_join(
            df, violations_df, self.columns, "left_semi", nulls_match=True
        )

    def can_run(self, models: Models) -> bool:
        """Return whether the referenced tables and columns exist."""
        return has_columns(models, self.model, self.columns)

    def probes(self, models: Models) -> list[_Probe]:
        """Return the probes to evaluate against the models' grouped counts."""
        return [_Probe(self.model, self.columns, self.offends(), lit(""))]

    @abstractmethod
    def offends(self) -> Column:
        """Return the violation predicate on grouped counts. Another model may exempt a match."""


class NotNull(Check):
    """Check that the column contains no nulls."""

    name = "not_null"
    counts_rows = True

    def violations(self, models: Models) -> DataFrame:
        """Return the rows where the column is null."""
        return models[self.model].filter(self.offends())

    failing_rows = violations

    def offends(self) -> Column:
        return isnull(*self.columns)


class Unique(Check):
    """Check that the column has no duplicate values, ignoring nulls."""

    name = "unique"

    def offends(self) -> Column:
        return isnotnull(*self.columns) & (col("n_rows") > 1)


class UniqueCombination(Check):
    """Check that the columns form a unique composite key, treating nulls as equal."""

    name = "unique_combination"

    def offends(self) -> Column:
        return col("n_rows") > 1


class AcceptedValues(Check):
    """Check that every non-null value exactly matches an accepted value."""

    name = "accepted_values"

    def __init__(self, model: str, column: str, values: Sequence[str]) -> None:
        super().__init__(model, column)
        self.values = values

    def offends(self) -> Column:
        return ~col(*self.columns).isin(*self.values)


class Relationship(Check):
    """Check referential integrity: every non-null value must exist in the parent column."""

    name = "relationships"
    counts_rows = True

    def __init__(
        self, model: str, column: str, parent: str, parent_column: str
    ) -> None:
        super().__init__(model, column)
        self.parent = parent
        self.parent_column = parent_column

    def can_run(self, models: Models) -> bool:
        return super().can_run(models) and has_columns(
            models, self.parent, [self.parent_column]
        )

    def violations(self, models: Models) -> DataFrame:
        return (
            super()
            .violations(models)
            .join(self._parents(models), [*self.columns], "left_anti")
        )

    def probes(self, models: Models) -> list[_Probe]:
        all_keys_df = (
            models[self.model].select(*self.columns).union(self._parents(models))
        )
        child_key, parent_key = (
            col(name).try_cast(all_keys_df.schema[0].dataType).cast("string")
            for name in (*self.columns, self.parent_column)
        )
        return [
            _Probe(self.model, self.columns, self.offends(), child_key),
            _Probe(
                self.parent,
                (self.parent_column,),
                parent_key.isNotNull(),
                parent_key,
                excuses=True,
            ),
        ]

    def offends(self) -> Column:
        return isnotnull(*self.columns)

    def _parents(self, models: Models) -> DataFrame:
        return (
            models[self.parent]
            .select(self.parent_column)
            .toDF(*self.columns)
            .distinct()
        )


@dataclass(frozen=True)
class QualityReport:
    """Results of a check suite. ``failed`` holds those whose status is neither pass nor warn."""

    results: DataFrame
    failed: Sequence[Row]

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Build a report from the output of ``check_results`` and log the outcome."""
        report = cls(df, df.filter(~col("status").isin("pass", "warn")).collect())
        log.info(
            "data checks %s",
            "passed" if report.passed else f"failed: {report.summary()}",
        )
        return report

    @property
    def passed(self) -> bool:
        """Whether no check failed."""
        return not self.failed

    def summary(self) -> str:
        """Return a one-line summary of the failed checks."""
        labels = (
            f"{row.check_name} of {row.model}({row.column_name})" for row in self.failed
        )
        return "; ".join(sorted(labels))

    def raise_if_failed(self) -> None:
        """Raise ``DataQualityError`` if any check failed."""
        if not self.passed:
            raise DataQualityError(self.summary())


def check_results(checks: Sequence[Check], models: Models) -> DataFrame:
    """Return one row per check with ``failures``, ``failing_rows`` and a pass/fail ``status``.

    All checks run in one query, so none is skipped because another fails. A check that references
    a missing table or column gets the status ``invalid`` and null counts.
    """
    metadata, probes = [], defaultdict(list)
    for check_id, check in enumerate(checks):
        metadata.append(
            (check_id, *check.label(), check.counts_rows, check.can_run(models))
        )
        for probe in check.probes(models) if check.can_run(models) else ():
            probes[probe.model].append((check_id, probe, check.counts_rows))

    spark = next(iter(models.values())).sparkSession
    match_dfs = [
        _evaluate_probes(models[model], model_probes)
        for model, model_probes in probes.items()
    ]
    empty_df = create_small_df(
        spark, [], "number int, key string, excuses boolean, n_rows bigint"
    )
    totals_df = (
        reduce(DataFrame.union, match_dfs, empty_df)
        .groupBy("number", "key")
        .agg(count("*"), F.sum("n_rows"), some("excuses"))
        .toDF("number", "key", "n_values", "n_rows", "excused")
        .filter(~col("excused"))
        .groupBy("number")
        .agg(F.sum("n_values").alias("n_values"), F.sum("n_rows").alias("n_rows"))
    )
    n_values, n_rows = (
        when(col("can_run"), zeroifnull(c)) for c in ("n_values", "n_rows")
    )
    status = when(n_rows == 0, "pass").when(n_rows > 0, "fail").otherwise("invalid")
    return (
        create_small_df(spark, metadata, _CHECK_METADATA_SCHEMA)
        .join(totals_df, "number", "left")
        .select(
            "model",
            "check_name",
            "column_name",
            when(col("counts_rows"), n_rows).otherwise(n_values).alias("failures"),
            n_rows.alias("failing_rows"),
            status.alias("status"),
        )
    )


def freshness(
    df: DataFrame,
    loaded_at: str,
    clock: datetime,
    warn_after: timedelta = timedelta(days=2),
    error_after: timedelta = timedelta(days=4),
) -> DataFrame:
    """Return one row with the table's latest load time, its age, and a pass/warn/error status."""
    if clock.tzinfo is None:
        raise ValueError("the clock needs a time zone")
    last_loaded = F.max(loaded_at)
    age_micros = unix_micros(lit(clock)) - unix_micros(last_loaded)
    status = (
        when(age_micros <= warn_after // timedelta(microseconds=1), "pass")
        .when(age_micros <= error_after // timedelta(microseconds=1), "warn")
        .otherwise("error")
    )
    return df.agg(
        last_loaded.alias("last_loaded"),
        floor_divide(age_micros, MICROS_PER_SECOND).alias("age_seconds"),
        status.alias("status"),
    )


def has_columns(models: Models, model: str, columns: Sequence[str]) -> bool:
    """Return whether the model exists and has all the given columns."""
    return model in models and set(columns) <= set(models[model].columns)


def _evaluate_probes(
    df: DataFrame, probes: Sequence[tuple[int, _Probe, bool]]
) -> DataFrame:
    """Evaluate all probes in one scan. Row-counting probes can reuse any finer grouping set."""
    groupings = list(
        dict.fromkeys(frozenset(p.columns) for _, p, per_row in probes if not per_row)
    )
    all_cols = sorted({name for _, probe, _ in probes for name in probe.columns})
    matches = []
    for check_id, probe, per_row in probes:
        cols = frozenset(probe.columns)
        grouping = (
            next((finer for finer in groupings if cols <= finer), cols)
            if per_row
            else cols
        )
        if grouping not in groupings:
            groupings.append(grouping)
        grouping_id = sum(
            1 << bit for bit, c in enumerate(reversed(all_cols)) if c not in grouping
        )
        match_struct = struct(lit(check_id), probe.key, lit(probe.excuses), "n_rows")
        matches.append(
            when((col("_left_out") == grouping_id) & probe.condition, match_struct)
        )
    grouped = df.groupingSets([sorted(columns) for columns in groupings], *all_cols)
    counts_df = grouped.agg(
        count("*").alias("n_rows"), F.grouping_id().alias("_left_out")
    )
    return counts_df.select(inline(array(*matches))).filter(col("n_rows").isNotNull())


def _count_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*columns).agg(count("*").alias("n_rows"))
