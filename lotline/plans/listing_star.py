"""The listing star schema: the fact table and its location, SCD2 and date dimensions."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, struct, when

from lotline.functions.times import to_date_key, utc_date
from lotline.operators.joins import fits_broadcast, lookup_join
from lotline.operators.merge import difference
from lotline.plans.dimensions import (
    PLACE_COLUMNS,
    add_extended_date_attributes,
    build_location_dimension,
    location_id,
)
from lotline.plans.history import get_keyed_table
from lotline.plans.snapshots import deduplicate_daily_rows
from lotline.plans.staging import property_day_key
from lotline.plans.versions import (
    location_hash,
    build_location_versions,
    replay_versions,
    get_versions_table,
    with_valid_version,
)
from lotline.schemas import PROPERTY_DAY
from lotline.sources.scratch import ScratchDir
from lotline.sources.table import UNDATED, Grain, Table, write_concurrently

_KEY = "property_listing_id"


class ListingStarSchema:
    """Four gold tables at ``path``, maintained incrementally to match a full rebuild from history.

    The fact table records the history version it reflects, and that version is committed last. An
    update diffs the facts against every partition changed since then, by any writer, so it also
    completes an interrupted update. ``country`` applies to all locations and is persisted too.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        country: str | None = None,
        grain: Grain = "day",
    ) -> None:
        self.facts = get_keyed_table(spark, f"{path}/fact_listing", _KEY, grain)
        self.locations = Table(spark, f"{path}/dim_location")
        self.versions = get_versions_table(spark, f"{path}/dim_property_versions")
        self.calendar = Table(spark, f"{path}/dim_date_extended")
        stored_country = self.locations.last_change_id()
        if country and stored_country not in (None, country):
            raise ValueError(f"the stored locations are in {stored_country}")
        self.country = country or stored_country

    def tables(self) -> dict[str, Table]:
        """Return the tables by name, or an empty dict if no country was ever configured."""
        tables = (self.facts, self.locations, self.versions, self.calendar)
        return {table.path.rsplit("/", 1)[1]: table for table in tables if self.country}

    def update(self, history: Table, calendar_df: DataFrame) -> None:
        """Build the tables on the first run, or merge in changes incrementally.

        ``calendar_df`` covers the dates from the history's first snapshot to its last.
        """
        version = str(history.version())
        if not self.facts.recover() or self.facts.last_change_id() is None:
            self._build(history, calendar_df, version)
        elif self.facts.last_change_id() != version:
            self._merge(history, calendar_df, version)

    def described_facts(self) -> DataFrame:
        """Join each listing fact to its location, point-in-time version and fiscal attributes."""
        facts_df = _read_without_keys(self.facts, _KEY)
        calendar_df = self.calendar.read()
        version_columns = ["version", "valid_from", "valid_to"]
        date_columns = ["fiscal_year", "fiscal_quarter", "is_weekend"]
        lookups = {
            "location_id": self.locations.read(),
            "snapshot_date_id": calendar_df.select("date_id", *date_columns),
            "date_price_changed_id": calendar_df.selectExpr(
                "date_id", "fiscal_year change_fiscal_year"
            ),
        }
        wide_df = with_valid_version(facts_df, self.versions.read(), version_columns)
        for join_key, dimension_df in lookups.items():
            lookup_df = dimension_df.withColumnRenamed("date_id", join_key)
            # A broadcast join doesn't shuffle the facts, so skip hot key detection.
            skew_check_df = facts_df.limit(0) if fits_broadcast(lookup_df) else facts_df
            wide_df = lookup_join(
                wide_df,
                lookup_df,
                [join_key],
                spread_by=PROPERTY_DAY,
                keys_like=skew_check_df,
            )
        dimension_columns = (
            *PLACE_COLUMNS,
            *version_columns,
            *date_columns,
            "change_fiscal_year",
        )
        return wide_df.select(
            _surrogate_key(), *self.facts.columns()[1:6], *dimension_columns
        )

    def _build(self, history: Table, calendar_df: DataFrame, version: str) -> None:
        self.facts.overwrite(
            _restore_keys(self._facts_of(_read_without_keys(history, "property_sk")))
        )
        history_df = history.read()
        facts_df = self.facts.read()
        out_of_range_df = facts_df.filter(_may_extend_calendar(history))
        write_concurrently(
            history.spark,
            lambda: self.versions.overwrite(
                build_location_versions(history_df, facts_df)
            ),
            lambda: self._write_lookups(history_df, calendar_df, out_of_range_df),
        )
        self.facts.replace_periods(self.facts.read(()), (), change_id=version)

    def _merge(self, history: Table, calendar_df: DataFrame, version: str) -> None:
        def read_history_since(start_date: date) -> DataFrame:
            return history.read_between("snapshot_date", start_date, date.max)

        self.versions.recover()
        periods = self._changed_periods(history)
        is_affected = self.facts.period_of("snapshot_date").isin(*periods)
        rebuilt_df = self._facts_of(
            _read_without_keys(history, "property_sk", periods).filter(is_affected)
        )
        existing_df = _read_without_keys(self.facts, _KEY, periods).filter(is_affected)
        with ScratchDir(history.spark, "star") as scratch:
            diff_df = _restore_keys(scratch.save(difference(rebuilt_df, existing_df)))
            added_df, removed_df = diff_df.filter("surplus > 0"), diff_df.filter(
                "surplus < 0"
            )
            facts_with_diff_df = (
                self.facts.read().withColumn("surplus", lit(1)).unionByName(diff_df)
            )
            out_of_range_df = facts_with_diff_df.filter(_may_extend_calendar(history))
            date_counts_df = out_of_range_df.groupBy("price_changed_on").agg(
                F.sum("surplus").alias("n")
            )
            write_concurrently(
                history.spark,
                lambda: replay_versions(self.versions, read_history_since, diff_df),
                lambda: self._write_lookups(
                    history.read(), calendar_df, date_counts_df.filter("n > 0")
                ),
            )
            added_df = added_df.drop("surplus")
            self.facts.upsert(
                added_df,
                PROPERTY_DAY,
                key_fixes_date=True,
                remove=removed_df,
                change_id=version,
            )

    def _changed_periods(self, history: Table) -> set[str]:
        """Return rewritten or emptied periods, plus those of dated rows stored in ``UNDATED``."""
        periods = history.periods(changed_since=int(self.facts.last_change_id()))
        periods |= self.facts.periods() - history.periods()
        if UNDATED in periods:
            distinct_periods = collect_set(self.facts.period_of("snapshot_date"))
            for table in (self.facts, history):
                periods.update(table.read([UNDATED]).agg(distinct_periods).first()[0])
        return periods

    def _facts_of(self, history_df: DataFrame) -> DataFrame:
        """Build one price fact per property and day. The last three columns are for maintenance."""
        changed_on = utc_date("date_price_changed_at")
        enriched_df = history_df.select(
            "*", changed_on.alias("price_changed_on"), location_hash()
        )
        return self._located(deduplicate_daily_rows(enriched_df)).select(
            "own_key",
            "property_id",
            to_date_key("snapshot_date").alias("snapshot_date_id"),
            location_id(),
            "price",
            to_date_key("price_changed_on").alias("date_price_changed_id"),
            "snapshot_date",
            "price_changed_on",
            "location_hash",
        )

    def _write_lookups(
        self, history_df: DataFrame, calendar_df: DataFrame, facts_df: DataFrame
    ) -> None:
        self.locations.overwrite(
            build_location_dimension(self._located(history_df)), change_id=self.country
        )
        dates_df = calendar_df.select("date_day").union(
            facts_df.select("price_changed_on")
        )
        self.calendar.overwrite(
            add_extended_date_attributes(dates_df.dropna().distinct())
        )

    def _located(self, history_df: DataFrame) -> DataFrame:
        return history_df.withColumn("country", lit(self.country))


def _may_extend_calendar(history: Table) -> Column:
    """Return a filter for facts whose price change date may be outside the snapshot date range.

    The bounds are literals, so the scan can skip files whose price changes are all within range.
    """
    inner_periods = history.inner_periods()
    return (
        ~col("price_changed_on").between(inner_periods[0], inner_periods[-1])
        if inner_periods
        else lit(True)
    )


def _read_without_keys(
    table: Table, key: str, periods: Collection[str] | None = None
) -> DataFrame:
    """Read ``periods`` and the undated partition of a ``get_keyed_table`` table, without its key.

    This reduces shuffle size: the key is an incompressible hash that dated rows can recompute from
    id and date. Only undated rows keep it, in ``own_key``, a struct because the key may be null.
    """
    dated_df = table.read(
        {*(table.periods() if periods is None else periods)} - {UNDATED}
    )
    undated_df = table.read([UNDATED]).withColumn(
        "own_key", struct(col(key).alias("key"))
    )
    return dated_df.unionByName(undated_df, allowMissingColumns=True).drop(key)


def _restore_keys(facts_df: DataFrame) -> DataFrame:
    return facts_df.select(_surrogate_key(), "*").drop("own_key")


def _surrogate_key() -> Column:
    stored_key = col("own_key")
    return (
        when(stored_key.isNull(), property_day_key())
        .otherwise(stored_key["key"])
        .alias(_KEY)
    )
