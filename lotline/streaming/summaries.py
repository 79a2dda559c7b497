"""Incrementally updated summaries of a stream of cleaned snapshots.

State with one row per property is kept in Spark's state store. Data that grows over time, such as
sightings and sessions, is kept in tables where a batch rewrites only the affected partitions.
"""

from abc import ABC, abstractmethod
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    date_sub,
    explode,
    max_by,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from lotline.functions.times import month_start, utc_date
from lotline.operators.columns import all_not_null
from lotline.operators.joins import null_safe_join
from lotline.operators.sessions import merge_sessions, build_partial_sessions
from lotline.plans.snapshots import has_asking_price
from lotline.plans.warehouse import Warehouse
from lotline.schemas import AMOUNT
from lotline.sources.scratch import ScratchDir
from lotline.sources.table import UNDATED, Grain, Table
from lotline.streaming.loading import read_staged_stream
from lotline.streaming.runner import start_foreach_batch


class StreamingSummary(ABC):
    """Base class for a summary whose ``table`` and streaming checkpoint live under ``path``."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str, grain: Grain = "day") -> None:
        self.table = Table(spark, f"{path}/table", self.dated_by(), grain)
        self._checkpoint = f"{path}/checkpoint"

    def start(
        self, snapshots_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. The input must deliver each cleaned snapshot exactly once."""
        stream_df = self.prepare(snapshots_df)
        return start_foreach_batch(
            stream_df, self.apply_batch, self._checkpoint, every, self.output_mode
        )

    def follow(self, warehouse: Warehouse, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with the warehouse's landing table as its source."""
        return self.start(read_staged_stream(warehouse), every)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a prepared micro-batch into the table, unless it has already been applied."""
        with ScratchDir(self.table.spark, "batch") as scratch:
            # Always evaluate the batch, even on replay, because that updates the state store.
            materialized_df = scratch.save(batch_df)
            change_id = f"batch {batch_id}"
            if not self.table.recover() or self.table.last_change_id() != change_id:
                self.merge(materialized_df, scratch, change_id)

    @abstractmethod
    def dated_by(self) -> Column:
        """Return the date expression used to partition the table."""

    @abstractmethod
    def prepare(self, snapshots_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def merge(self, batch_df: DataFrame, scratch: ScratchDir, change_id: str) -> None:
        """Merge a micro-batch into the table as a single commit tagged with ``change_id``."""

    def _periods_in_months(self, batch_df: DataFrame) -> set[str]:
        """Return the stored periods within the batch's ``months``, plus the undated period.

        The state tracks the few months in which a property was seen; one of them holds its row.
        """
        months = batch_df.select(explode("months")).distinct().collect()
        month_prefixes = {month.isoformat()[:7] for (month,) in months}
        return {
            UNDATED,
            *(
                period
                for period in self.table.periods()
                if period[:7] in month_prefixes
            ),
        }


class LatestListings(StreamingSummary):
    """Tracks the latest snapshot and the number of rows received for each property."""

    output_mode = "update"

    def dated_by(self) -> Column:
        return col("snapshot_date")

    def prepare(self, snapshots_df: DataFrame) -> DataFrame:
        output_cols = (
            "row_id",
            "snapshot_date",
            "extracted_at",
            "price",
            "listing_status",
            "district",
        )
        recency = struct("snapshot_date", "extracted_at", "ingested_time", "row_id")
        return (
            snapshots_df.filter(all_not_null("property_id"))
            .groupBy("property_id")
            .agg(
                max_by(struct(*output_cols), recency).alias("latest"),
                count("*").alias("n_rows"),
                collect_set(month_start("snapshot_date")).alias("months"),
            )
            .select("property_id", "latest.*", "n_rows", "months")
        )

    def merge(self, batch_df: DataFrame, scratch: ScratchDir, change_id: str) -> None:
        search_periods = self._periods_in_months(batch_df)
        self.table.upsert(
            batch_df.drop("months"),
            ["property_id"],
            within=search_periods,
            change_id=change_id,
        )


class PriceDropMonitor(StreamingSummary):
    """Tracks properties whose current asking price is at most ``threshold`` times their peak."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        grain: Grain = "day",
        threshold: Decimal = Decimal("0.95"),
    ) -> None:
        super().__init__(spark, path, grain)
        self.threshold = threshold

    def dated_by(self) -> Column:
        return utc_date("last_seen")

    def prepare(self, snapshots_df: DataFrame) -> DataFrame:
        return (
            snapshots_df.filter(
                all_not_null("property_id", "extracted_at") & has_asking_price()
            )
            .groupBy("property_id")
            .agg(
                F.max("price").alias("peak_price"),
                max_by("price", struct("extracted_at", "row_id")).alias(
                    "current_price"
                ),
                F.max("extracted_at").alias("last_seen"),
                collect_set(month_start(utc_date("extracted_at"))).alias("months"),
            )
        )

    def merge(self, batch_df: DataFrame, scratch: ScratchDir, change_id: str) -> None:
        peak_price = col("peak_price")
        current_price = col("current_price")
        drop_amount = (peak_price - current_price).cast(AMOUNT).alias("drop_amount")
        price_drops_df = batch_df.filter(current_price <= peak_price * self.threshold)
        updates_df = price_drops_df.select(
            "property_id", peak_price, current_price, drop_amount, "last_seen"
        )
        search_periods = self._periods_in_months(batch_df)
        self.table.upsert(
            updates_df,
            ["property_id"],
            within=search_periods,
            remove=batch_df,
            change_id=change_id,
        )


class DailyActivity(StreamingSummary):
    """Tracks the distinct scrape count and price range per UTC day, district and status.

    Deduplicated scrapes are stored in a separate table, from which the aggregates are recomputed
    for each day affected by a batch.
    """

    _GROUP = ("scrape_day", "district", "listing_status")

    def __init__(self, spark: SparkSession, path: str, grain: Grain = "day") -> None:
        super().__init__(spark, path, grain)
        self._sightings = Table(spark, f"{path}/sightings", self.dated_by(), grain)

    def dated_by(self) -> Column:
        return col("scrape_day")

    def prepare(self, snapshots_df: DataFrame) -> DataFrame:
        return (
            snapshots_df.filter(all_not_null("property_id", "extracted_at"))
            .withColumn("scrape_day", utc_date("extracted_at"))
            .select(*self._GROUP, "property_id", "extracted_at", "price")
        )

    def merge(self, batch_df: DataFrame, scratch: ScratchDir, change_id: str) -> None:
        sightings = self._sightings
        new_sightings_df = batch_df.distinct()
        periods = sightings.periods_of(batch_df) if sightings.recover() else None
        if periods is not None:
            new_sightings_df = null_safe_join(
                new_sightings_df, sightings.read(periods), batch_df.columns, "left_anti"
            )
        sightings.append(new_sightings_df)

        grouped = sightings.read(periods).groupBy(*self._GROUP)
        summary_df = grouped.agg(
            count("*").alias("sightings"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        self.table.upsert(
            summary_df, ["scrape_day"], key_fixes_date=True, change_id=change_id
        )


class ListingSessions(StreamingSummary):
    """Sessionizes each listing's scrapes, starting a new session when inactivity exceeds ``gap``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        grain: Grain = "day",
        gap: timedelta = timedelta(days=14),
    ) -> None:
        super().__init__(spark, path, grain)
        self.gap = gap

    def dated_by(self) -> Column:
        return utc_date("last_seen")

    def prepare(self, snapshots_df: DataFrame) -> DataFrame:
        event_cols = ("property_id", "extracted_at")
        return snapshots_df.filter(all_not_null(*event_cols)).select(*event_cols)

    def merge(self, batch_df: DataFrame, scratch: ScratchDir, change_id: str) -> None:
        partial_sessions_df = build_partial_sessions(
            batch_df, "property_id", "extracted_at", self.gap
        )
        candidates_df = None
        if self.table.exists():
            # Sessions that ended more than the gap before the batch's first event can't be extended.
            cutoff_expr = date_sub(F.min(utc_date("extracted_at")), self.gap.days + 1)
            cutoff_date = batch_df.agg(cutoff_expr).first()[0]
            recent_df = self.table.read(
                self.table.periods_between(cutoff_date or date.max, date.max)
            )
            candidates_df = scratch.save(
                recent_df.join(partial_sessions_df, "property_id", "left_semi")
            )
            partial_sessions_df = partial_sessions_df.unionByName(candidates_df)
        sessions_df = merge_sessions(partial_sessions_df, "property_id", self.gap)
        keys = ["property_id", "last_seen"]
        self.table.upsert(
            sessions_df,
            keys,
            key_fixes_date=True,
            remove=candidates_df,
            change_id=change_id,
        )
