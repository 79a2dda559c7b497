"""Views that are recomputed on each read, and control totals for published relations."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from lotline.plans.history import LISTING_RECENCY_ORDER
from lotline.schemas import AMOUNT, FACT_COLUMNS
from lotline.sources.table import SEGMENT, Table

# Temporary view names for the models that run on a directory of input tables.
SESSION_VIEWS = {
    "staged_listings": "silver_staged_listings",
    "listing_latest": "silver_listing_latest",
    "fact_latest": "gold_fact_latest",
}


def publish_view(model: str, df: DataFrame) -> DataFrame:
    """Register a model over static input as a temporary view, and return that view."""
    df.createOrReplaceTempView(SESSION_VIEWS[model])
    return df.sparkSession.table(SESSION_VIEWS[model])


def build_latest_listings_sql(history_table: str) -> str:
    """Build the SQL for the persistent view of each property's latest snapshot."""
    order_by = ", ".join(f"{name} DESC" for name in LISTING_RECENCY_ORDER)
    return f"SELECT * EXCEPT ({SEGMENT}) FROM {_build_first_row_sql(history_table, order_by)}"


def build_latest_facts_sql(fact_table: str) -> str:
    """Build the SQL for the persistent view of each property's latest fact."""
    order_by = "snapshot_date DESC NULLS FIRST, digested_time DESC, row_id DESC"
    return f"SELECT {', '.join(FACT_COLUMNS)} FROM {_build_first_row_sql(fact_table, order_by)}"


def control_total_columns(df: DataFrame) -> list[Column]:
    """Return aggregates for row count, distinct properties, total price and latest load time.

    An aggregate is null if its source column is missing.
    """
    dtypes = dict(df.dtypes)
    load_time_column = next(
        (name for name in ("ingested_time", "digested_time") if name in dtypes), None
    )
    property_count = (
        count_distinct("property_id") if "property_id" in dtypes else lit(None)
    )
    price = col("price") if dtypes.get("price") == AMOUNT else lit(None).cast(AMOUNT)
    return [
        count("*").alias("n_rows"),
        property_count.cast("bigint").alias("properties"),
        F.sum(price).alias("total_price"),
        F.max(load_time_column or lit(None).cast("timestamp")).alias("last_loaded"),
    ]


def compute_published_totals(
    spark: SparkSession, sql_names: Mapping[str, str]
) -> DataFrame:
    """Return the type and control totals of each ``layer.relation``, read only by its SQL name."""

    def summarize_relation(relation: str, sql_name: str) -> DataFrame:
        relation_type = (
            "view" if spark.catalog.getTable(sql_name).tableType == "VIEW" else "table"
        )
        labels = zip(
            ("layer", "relation_name", "kind"), (*relation.split("."), relation_type)
        )
        df = spark.table(sql_name)
        return df.agg(
            *(lit(value).alias(name) for name, value in labels),
            *control_total_columns(df),
        )

    return reduce(
        DataFrame.union, (summarize_relation(*names) for names in sql_names.items())
    )


def write_published_totals(totals_table: Table, sql_names: Mapping[str, str]) -> None:
    """Overwrite ``totals_table`` with the current ``compute_published_totals`` of its session.

    A table write lists its input partitions with one task per core instead of one per directory.
    """
    totals_table.overwrite(compute_published_totals(totals_table.spark, sql_names))


def _build_first_row_sql(table: str, order_by: str) -> str:
    row_number_sql = f"CAST(row_number() OVER (PARTITION BY property_id ORDER BY {order_by}) AS BIGINT)"
    return f"(SELECT *, {row_number_sql} AS row_num FROM {table}) WHERE row_num = 1"
