"""Data quality suite definition and execution, plus the built-in warehouse checks."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lotline.quality.checks import (
    AcceptedValues,
    Check,
    Models,
    NotNull,
    QualityReport,
    Relationship,
    Unique,
    UniqueCombination,
    check_results,
    freshness,
    has_columns,
)
from lotline.schemas import LISTING_STATUSES, PROPERTY_DAY, PROPERTY_TYPES
from lotline.session import create_small_df
from lotline.sources.files import Files

_FILE_SNAPSHOT_KEY = (*PROPERTY_DAY, "source_file_key")

_KEYS = (
    ("listing_history", "property_sk"),
    ("listing_latest", "property_id"),
    ("dim_property", "property_id"),
    ("dim_property", "source_property_id"),
    ("dim_date", "date_day"),
    ("fact_latest", "property_id"),
)

STAGED_NOT_NULL = tuple(
    NotNull("staged_listings", column) for column in _FILE_SNAPSHOT_KEY
)

STAGED_CATEGORIES = (
    AcceptedValues("staged_listings", "listing_status", LISTING_STATUSES),
    AcceptedValues("staged_listings", "property_type", PROPERTY_TYPES),
)

FACT_FOREIGN_KEYS = (
    Relationship("fact_snapshot_full", "property_id", "dim_property", "property_id"),
    Relationship("fact_snapshot_full", "snapshot_date", "dim_date", "date_day"),
)

WAREHOUSE_CHECKS = (
    *STAGED_NOT_NULL,
    *STAGED_CATEGORIES,
    UniqueCombination("staged_listings", *_FILE_SNAPSHOT_KEY),
    *(
        check_cls(model, column)
        for model, column in _KEYS
        for check_cls in (NotNull, Unique)
    ),
    *(NotNull("fact_snapshot_full", column) for column in PROPERTY_DAY),
    UniqueCombination("fact_snapshot_full", *PROPERTY_DAY),
    *FACT_FOREIGN_KEYS,
)

STAR_FOREIGN_KEYS = (
    Relationship("fact_listing", "property_id", "dim_property_versions", "property_id"),
    Relationship("fact_listing", "location_id", "dim_location", "location_id"),
    Relationship("fact_listing", "snapshot_date_id", "dim_date_extended", "date_id"),
    Relationship(
        "fact_listing", "date_price_changed_id", "dim_date_extended", "date_id"
    ),
)


class FreshnessLimit(NamedTuple):
    """Warning and error thresholds for the age of a model's latest load timestamp."""

    model: str
    column: str
    warn_after: timedelta = timedelta(days=2)
    error_after: timedelta = timedelta(days=4)

    def result(self, spark: SparkSession, models: Models, clock: datetime) -> DataFrame:
        """Return the freshness status as one row in ``check_results`` format, with null counts."""
        if has_columns(models, self.model, [self.column]):
            thresholds = self.warn_after, self.error_after
            status_df = freshness(models[self.model], self.column, clock, *thresholds)
        else:
            status_df = create_small_df(spark, [("invalid",)], "status string")
        labels = self.model, "freshness", self.column, None, None
        return status_df.select(*map(lit, labels), "status")


@dataclass(frozen=True)
class Suite:
    """Data quality checks and freshness limits that are run together."""

    checks: Sequence[Check] = ()
    limits: Sequence[FreshnessLimit] = ()

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        """Load a suite from a TOML file with one section per table, for example::

        [orders]
        not_null = ["id", "day"]
        unique = ["id"]
        unique_combination = [["customer", "day"]]
        accepted_values.status = ["open", "paid"]
        relationships.customer = { table = "customers", column = "id" }
        freshness.loaded_at = { warn_after = { hours = 6 }, error_after = { days = 1 } }
        """
        checks, limits = [], []
        for model, section in tomllib.loads(Files(spark).read_text(path)).items():
            try:
                for column, config in section.pop("freshness", {}).items():
                    thresholds = {
                        name: timedelta(**duration) for name, duration in config.items()
                    }
                    limits.append(FreshnessLimit(model, column, **thresholds))
                for check_type, entries in section.items():
                    checks += _parse_checks(model, check_type, entries)
            except (AttributeError, KeyError, TypeError) as error:
                raise ValueError(
                    f"{path} declares {model} wrongly: {error!r}"
                ) from error
        return cls(checks, limits)

    def plus(self, checks: Sequence[Check]) -> Self:
        """Return a copy of this suite with the given checks appended."""
        return replace(self, checks=[*self.checks, *checks])

    def run(
        self,
        models: Models,
        clock: datetime | None = None,
        failures_dir: str | None = None,
    ) -> DataFrame:
        """Return ``check_results`` plus each freshness status as of ``clock`` (default: now).

        If ``failures_dir`` is set, the failing rows of each check are written to a new
        ``<model>/<check>/<columns>`` directory under it.
        """
        results_df = check_results(self.checks, models)
        spark = results_df.sparkSession
        if failures_dir:
            result_rows = results_df.collect()
            failed_labels = {row[:3] for row in result_rows if row.status == "fail"}
            for label, check in {check.label(): check for check in self.checks}.items():
                if label in failed_labels:
                    check.failing_rows(models).write.parquet(
                        "/".join([failures_dir, *label])
                    )
            results_df = create_small_df(spark, result_rows, results_df.schema)
        limit_dfs = (
            limit.result(spark, models, clock or datetime.now(UTC))
            for limit in self.limits
        )
        return reduce(DataFrame.union, limit_dfs, results_df)


def run_declared_checks(
    path: str, tables: Models, clock: datetime, failures_dir: str
) -> QualityReport:
    """Run the TOML suite at ``path`` on ``tables``, write failing rows and return the report."""
    suite = Suite.read(next(iter(tables.values())).sparkSession, path)
    return QualityReport.of(suite.run(tables, clock, failures_dir))


def _parse_checks(model: str, check_type: str, entries: list | Mapping) -> list[Check]:
    match check_type, entries:
        case "not_null", list():
            return [NotNull(model, column) for column in entries]
        case "unique", list():
            return [Unique(model, column) for column in entries]
        case "unique_combination", [list(), *_]:
            return [UniqueCombination(model, *columns) for columns in entries]
        case "accepted_values", dict():
            return [AcceptedValues(model, *entry) for entry in entries.items()]
        case "relationships", dict():
            return [
                Relationship(model, c, fk["table"], fk["column"])
                for c, fk in entries.items()
            ]
    raise KeyError(check_type)
