"""Readers for the input tables of a query.

``data_dir`` is either a directory of ``<name>.parquet`` tables or a warehouse root.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotline.schemas import DISTRICT_RULES_SCHEMA, HISTORY_SCHEMA
from lotline.sources.table import Table

# Input table paths, relative to the warehouse root.
WAREHOUSE_PATHS = {
    "raw_listings": "raw/listings",
    "district_rules": "silver/district_rules",
    "listing_history": "silver/listing_history",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a directory of Parquet tables."""
    return f"{data_dir}/{name}.parquet"


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw listings as strings, including any optional columns the table has."""
    return _read(spark, data_dir, "raw_listings")


def read_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the legacy snapshot source, whose schema was inferred at load time."""
    return spark.read.parquet(table_path(data_dir, "legacy_snapshots"))


def read_history(
    spark: SparkSession, data_dir: str, *needed: tuple[date, date]
) -> DataFrame:
    """Read the cleaned snapshots from previous loads.

    If ``needed`` specifies snapshot date ranges, warehouse partitions outside them are pruned.
    """
    return _read(spark, data_dir, "listing_history", HISTORY_SCHEMA, needed)


def read_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the keyword rules used to assign districts."""
    return _read(spark, data_dir, "district_rules", DISTRICT_RULES_SCHEMA)


def read_rules_file(spark: SparkSession, path: str) -> DataFrame:
    """Read district rules from Parquet or a manually maintained CSV file with a header."""
    reader = spark.read.schema(DISTRICT_RULES_SCHEMA)
    if path.lower().endswith(".csv"):
        return reader.csv(
            path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
        )
    return reader.parquet(path)


def _read(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str | None = None,
    needed: Sequence[tuple[date, date]] = (),
) -> DataFrame:
    table = Table(spark, f"{data_dir}/{WAREHOUSE_PATHS[name]}")
    if table.exists():
        periods = {
            period
            for date_range in needed
            for period in table.periods_between(*date_range)
        }
        return table.read(periods if needed else None)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(data_dir, name))
