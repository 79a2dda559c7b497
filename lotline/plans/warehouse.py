"""Warehouse orchestration: layer definitions, load and repair operations, and publishing."""

import logging
import re
import zlib
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from lotline.operators.joins import null_safe_join
from lotline.plans import facts, history, views
from lotline.plans.dimensions import (
    PROPERTY_ATTRIBUTES,
    build_date_dimension,
    build_property_dimension,
    update_latest_loaded_rows,
)
from lotline.plans.landing import FileAudit, LandingZone
from lotline.plans.listing_star import ListingStarSchema
from lotline.plans.staging import (
    DEFAULT_DISTRICT,
    ListingSource,
    stage_listings,
    build_staging_sql,
)
from lotline.quality.checks import QualityReport
from lotline.quality.suite import STAR_FOREIGN_KEYS, WAREHOUSE_CHECKS, Suite
from lotline.schemas import HISTORY_TYPES
from lotline.session import create_small_df
from lotline.sources.deliveries import CsvFormat, SourceFile, get_unknown_columns
from lotline.sources.files import Files
from lotline.sources.table import Grain, Table, write_concurrently

log = logging.getLogger(__name__)


class RefreshReport(NamedTuple):
    """Per-file audit records and data quality results for a refresh."""

    first_run: bool
    files: list[FileAudit]
    quality: QualityReport


class Warehouse:
    """The raw, silver and gold layers stored under ``location``.

    All state lives in the stored tables, and each step derives its pending work from them, so an
    interrupted job can be resumed by rerunning it.

    ``checks`` run after each refresh and backfill. ``carry`` lists unknown CSV columns to propagate
    to the history from now on; ``csv_format`` must retain them. Setting ``country`` also maintains
    the ``ListingStarSchema`` tables from now on. The layers are published as SQL databases whose
    names start with ``prefix``, which defaults to the directory name plus a checksum of its path.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        *,
        grain: Grain = "day",
        csv_format: CsvFormat = CsvFormat(),
        carry: Sequence[str] = (),
        default_district: str = DEFAULT_DISTRICT,
        strict: bool = False,
        checks: Suite = Suite(WAREHOUSE_CHECKS),
        country: str | None = None,
        prefix: str | None = None,
    ) -> None:
        if not location:
            raise ValueError("a warehouse needs a location")
        self.spark = spark
        self.landing = LandingZone(
            spark, f"{location}/raw", grain, csv_format, self._last_row_id
        )
        self.withdrawals = Table(spark, f"{location}/raw/withdrawals")
        self.district_rules = Table(spark, f"{location}/silver/district_rules")
        self.history = history.get_history_table(
            spark, f"{location}/silver/listing_history", grain
        )
        self.dim_property = Table(spark, f"{location}/gold/dim_property")
        self.dim_date = Table(spark, f"{location}/gold/dim_date")
        self.fact = facts.get_fact_table(spark, f"{location}/gold/fact_snapshot", grain)
        self.star = ListingStarSchema(
            spark, f"{location}/gold", country, self.history.grain()
        )
        self.landed_counts = Table(spark, f"{location}/gold/landed_counts")
        self.last_loaded = Table(spark, f"{location}/silver/last_loaded")
        self.check_results = Table(spark, f"{location}/gold/check_results")
        self._carry = carry
        self._default_district = default_district
        self._strict = strict
        self._checks = checks

        self._prefix = _default_prefix(spark, location) if prefix is None else prefix
        if not re.fullmatch(r"\w*", self._prefix, re.ASCII):
            raise ValueError("a prefix may hold only letters, digits and underscores")
        self._tables = {
            "raw.raw_listings": self.landing.listings,
            "silver.district_rules": self.district_rules,
            "silver.listing_history": self.history,
            "gold.dim_property": self.dim_property,
            "gold.dim_date": self.dim_date,
            "gold.fact_snapshot": self.fact,
            **{f"gold.{name}": table for name, table in self.star.tables().items()},
        }
        for relation, table in self._tables.items():
            table.sql_name = self.sql_name(relation)

    def adopt(
        self,
        landing_df: DataFrame,
        history_df: DataFrame,
        rules_df: DataFrame | None = None,
    ) -> None:
        """Bootstrap from copies of an existing warehouse's landing and history tables.

        With ``rules_df``, all models are built immediately; otherwise by the first refresh.
        """

        def build_fact() -> None:
            # Use the stored history, which is ordered by date even if the input was not.
            facts.merge_facts(self.fact, self.history, full_refresh=True)

        if self.landing.listings.exists() or self.history.exists():
            raise ValueError("only an empty warehouse can adopt tables")
        write_concurrently(
            self.spark,
            lambda: self.landing.listings.overwrite(landing_df, from_scan=True),
            lambda: self.history.overwrite(history_df, from_scan=True),
        )
        if rules_df is None:
            build_fact()
        else:
            self._update_dimensions(
                build_fact, lambda: self.district_rules.overwrite(rules_df)
            )

    def refresh(
        self,
        files: str | Sequence[SourceFile],
        clock: datetime,
        rules_df: DataFrame | None = None,
        full_refresh: bool = False,
    ) -> RefreshReport:
        """Ingest source files, update all models, and run the data quality checks.

        ``rules_df`` overwrites the stored district rules and is required on the first run. With no
        files, the landing table is only read. A full refresh rebuilds the history and fact tables
        from the rows still in the landing table. Failed checks are reported but drop no rows.
        """
        if rules_df is None and not self.district_rules.recover():
            raise ValueError("the first refresh needs district rules")
        first_run = not self.history.recover()
        log.info("starting %s", "the first run" if first_run else "an incremental run")

        raw_table = self.landing.listings
        audits = (
            []
            if files in ((), []) and raw_table.exists()
            else self.landing.load(files, clock)
        )
        if rules_df is not None:
            self.district_rules.overwrite(rules_df)
        self._merge_waiting(full_refresh)
        self._update_dimensions(
            lambda: facts.merge_facts(self.fact, self.history, full_refresh)
        )
        quality, _ = write_concurrently(
            self.spark, lambda: self.run_checks(clock), self.publish
        )
        return RefreshReport(first_run, audits, quality)

    def absorb_landed(self) -> None:
        """Merge rows landed since the last call into all models and ``landed_counts``.

        This is the streaming refresh: the latest load per property and day is kept, regardless of
        arrival order or batching. The counts are written after the merge and act as its checkpoint.
        """
        self._recover()
        max_row_id = self.landing.listings.greatest("row_id")
        staged_df = self.stage(
            self.landing.listings.read_above("row_id", self._last_counted_row())
        )
        history.upsert_latest_loads(
            self.history, staged_df, self.fact, self._withdrawn()
        )

        counts_df = staged_df.select("property_id", lit(1).alias("landed_rows"))
        if self.landed_counts.exists():
            counts_df = counts_df.union(self.landed_counts.read())
        totals_df = counts_df.groupBy("property_id").agg(
            F.sum("landed_rows").alias("landed_rows")
        )
        checkpoint = (
            self.landed_counts.last_change_id()
            if max_row_id is None
            else str(max_row_id)
        )
        self._update_dimensions(
            lambda: self.landed_counts.overwrite(totals_df, change_id=checkpoint),
            incremental=True,
        )
        self.publish()

    def backfill(
        self, start: date, end: date, merge_waiting: bool = True
    ) -> QualityReport:
        """Backfill a snapshot date range in the history and gold tables from the landing table.

        New loads in the range advance the high-water mark, so pending rows for other dates are
        merged first. Set ``merge_waiting`` to false to update only the given range.
        """

        def backfill_fact() -> None:
            if merge_waiting:
                facts.merge_facts(self.fact, self.history)
            range_df = self.history.read_between("snapshot_date", start, end)
            history.overwrite_date_range(
                self.fact, facts.build_snapshot_facts(range_df), start, end
            )

        self._recover()
        if merge_waiting:
            self._merge_waiting()
        staged_df = self.staged_listings().filter(~self._withdrawn())
        history.backfill_history(self.history, staged_df, start, end)
        self._update_dimensions(backfill_fact)
        self.publish()
        return self.run_checks()

    def withdraw(self, start: datetime, end: datetime) -> None:
        """Permanently roll back the loads ingested in ``[start, end)`` from all models.

        Each affected property and day is restored to its latest remaining load from the landing
        table, which is not modified. Only the affected snapshot dates are rewritten.
        """
        if None in (start.tzinfo, end.tzinfo) or start >= end:
            raise ValueError(
                "a withdrawal needs a period of some length, with time zones"
            )
        self._recover()
        if (start, end) not in self._withdrawn_periods():
            period_df = create_small_df(
                self.spark, [(start, end)], "start timestamp, end timestamp"
            )
            self.withdrawals.append(period_df)
        is_withdrawn = self._withdrawn()
        withdrawn_df = self.history.read_above(
            "ingested_time", start, or_at=True
        ).filter(is_withdrawn)
        history.roll_back_history_rows(
            self.history, withdrawn_df, self.staged_listings(), self.fact, is_withdrawn
        )
        self._update_dimensions()
        self.publish()

    def sql_name(self, relation: str) -> str:
        """The name in the catalog of a table or view such as ``gold.fact_latest``."""
        return self._prefix + relation

    def publish(self) -> dict[str, str]:
        """Register all tables and views in the catalog and return the ``sql_name`` of each.

        Later changes are automatically visible to every session that shares the catalog.
        """
        for table in self._tables.values():
            table.publish()
        qualify = self.sql_name
        source = self._source(self.landing.listings.read(()))
        staging_args = (
            source,
            qualify("raw.raw_listings"),
            qualify("silver.district_rules"),
        )
        view_queries = {
            "silver.staged_listings": build_staging_sql(
                *staging_args, self._default_district
            ),
            "silver.listing_latest": views.build_latest_listings_sql(
                qualify("silver.listing_history")
            ),
            "gold.fact_latest": views.build_latest_facts_sql(
                qualify("gold.fact_snapshot")
            ),
        }
        for relation, query in view_queries.items():
            self.spark.sql(f"CREATE OR REPLACE VIEW {qualify(relation)} AS {query}")
        return {
            relation: qualify(relation) for relation in (*self._tables, *view_queries)
        }

    def run_checks(
        self, clock: datetime | None = None, failing_rows_dir: str | None = None
    ) -> QualityReport:
        """Run the data quality checks on the models via ``Suite.run`` and store the results."""
        models = {
            name.split(".")[1]: table.read() for name, table in self._tables.items()
        }
        models |= {
            "staged_listings": self.stage(models["raw_listings"]),
            "listing_latest": history.get_latest_listings(models["listing_history"]),
            "fact_snapshot_full": models["fact_snapshot"],
            "fact_latest": facts.get_latest_facts(models["fact_snapshot"]),
        }
        suite = (
            self._checks.plus(STAR_FOREIGN_KEYS) if self.star.country else self._checks
        )
        self.check_results.overwrite(suite.run(models, clock, failing_rows_dir))
        return QualityReport.of(self.check_results.read())

    def stage(self, landing_df: DataFrame) -> DataFrame:
        """Apply the staging model to a batch or streaming DataFrame of landing rows."""
        rules_df = self.district_rules.read()
        return stage_listings(
            self._source(landing_df), rules_df, self._default_district
        )

    def staged_listings(self) -> DataFrame:
        """Apply the staging model to the current landing table."""
        return self.stage(self.landing.listings.read())

    def wide_facts(self) -> DataFrame:
        """Return the stored facts joined to the stored property and date dimensions."""
        return facts.join_dimensions(
            self.fact.read(), self.dim_property.read(), self.dim_date.read()
        )

    def current_listings(self) -> DataFrame:
        """Return each property's latest fact, attributes and fact row count."""
        facts_df = self.fact.read().filter(col("property_id").isNotNull())
        attributes_df = self.dim_property.read().select(
            "property_id", *PROPERTY_ATTRIBUTES
        )
        counts_df = facts_df.groupBy("property_id").agg(count("*").alias("fact_rows"))
        enriched_df = facts.get_latest_facts(facts_df).join(
            attributes_df, "property_id", "left"
        )
        return enriched_df.join(counts_df, "property_id")

    def control_totals(self) -> DataFrame:
        """Return history and fact counts and sums per snapshot date, to reconcile warehouses."""

        def compute_totals(name: str, table: Table) -> DataFrame:
            df = table.read()
            totals_df = df.groupBy("snapshot_date").agg(
                *views.control_total_columns(df)
            )
            # Aggregate the distinct count separately to avoid shuffling partial sums per property.
            distinct_df = totals_df.select("snapshot_date", "properties")
            joined_df = null_safe_join(
                totals_df.drop("properties"), distinct_df, ["snapshot_date"]
            )
            return joined_df.select(lit(name).alias("table_name"), *totals_df.columns)

        return compute_totals("history", self.history).union(
            compute_totals("fact", self.fact)
        )

    def _merge_waiting(self, full_refresh: bool = False) -> None:
        watermark = (
            None if full_refresh else self.history.high_water_mark("ingested_time")
        )
        pending_df = self.stage(
            self.landing.listings.read_above("ingested_time", watermark)
        )
        history.merge_history(
            self.history, pending_df.filter(~self._withdrawn()), full_refresh
        )

    def _update_dimensions(
        self, *other_writes: Callable[[], None], incremental: bool = False
    ) -> None:
        def write_property_dimension() -> None:
            df = (
                update_latest_loaded_rows(self.last_loaded, self.history)
                if incremental
                else history_df
            )
            self.dim_property.overwrite(build_property_dimension(df))

        history_df = self.history.read()
        # The date dimension needs only the min and max dates, so skip the interior partitions.
        boundary_df = self.history.read(
            self.history.periods() - {*self.history.inner_periods()}
        )
        write_concurrently(
            self.spark,
            *other_writes,
            write_property_dimension,
            lambda: self.dim_date.overwrite(build_date_dimension(boundary_df)),
        )
        if self.star.country:
            self.star.update(self.history, self.dim_date.read())

    def _recover(self) -> None:
        for table in (self.district_rules, self.history, self.fact, self.landed_counts):
            table.recover()

    def _source(self, landing_df: DataFrame) -> ListingSource:
        passthrough_columns = [
            column
            for column, header_name in get_unknown_columns(landing_df).items()
            if column not in HISTORY_TYPES
            and (header_name in self._carry or column in self.history.columns())
        ]
        return ListingSource(
            landing_df, keep=["row_id", *passthrough_columns], strict=self._strict
        )

    def _withdrawn_periods(self) -> list[tuple[datetime, datetime]]:
        """Return the ``(start, end)`` ranges recorded by ``withdraw``."""
        if not self.withdrawals.recover():
            return []
        periods = self.withdrawals.read().toArrow().to_pylist()
        return [(period["start"], period["end"]) for period in periods]

    def _withdrawn(self) -> Column:
        load_ts = col("ingested_time")
        filters = (
            (load_ts >= start) & (load_ts < end)
            for start, end in self._withdrawn_periods()
        )
        return reduce(or_, filters, lit(False))

    def _last_counted_row(self) -> int | None:
        checkpoint = self.landed_counts.last_change_id()
        return None if checkpoint is None else int(checkpoint)

    def _last_row_id(self) -> int:
        return max(self.history.greatest("row_id") or 0, self._last_counted_row() or 0)


def refresh_warehouse(
    spark: SparkSession,
    files: str | Sequence[SourceFile],
    location: str,
    clock: datetime,
    rules_df: DataFrame | None = None,
) -> RefreshReport:
    """Create or update the warehouse at ``location`` from CSV files."""
    return Warehouse(spark, location).refresh(files, clock, rules_df)


def _default_prefix(spark: SparkSession, location: str) -> str:
    path = Files(spark).qualified(location)
    dir_name = re.sub("[^a-z0-9]", "_", path.rsplit("/", 1)[1].lower())
    return f"{dir_name}_{zlib.crc32(path.encode()):08x}_"
