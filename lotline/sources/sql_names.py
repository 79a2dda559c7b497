"""Helpers for persistent catalog tables and views, visible to all sessions sharing the catalog.

Tables are external, so dropping one never deletes its data files.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotline.sources.files import Files

_OWNER_PROPERTY = "lotline.folder"


def publish_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    partition_column: str,
    partitions: Collection[str],
) -> None:
    """Register a Parquet directory as ``database.table`` with exactly the given partitions.

    Sessions cache each partition's file listing but fetch the partition list from the catalog on
    every read. Readers need no refresh as long as only whole partitions are added or dropped.
    """
    location = Files(spark).qualified(location)
    table_schema = StructType([*schema]).add(partition_column, "string")
    if spark.catalog.tableExists(name):
        if (
            spark.sql(f"SHOW TBLPROPERTIES {name} ('{_OWNER_PROPERTY}')").first().value
            != location
        ):
            raise ValueError(f"the name {name} belongs to another table")
        if spark.table(name).dtypes != [
            (f.name, f.dataType.simpleString()) for f in table_schema
        ]:
            spark.sql(f"DROP TABLE {name}")
    db_location = _quote_literal(location.rsplit("/", 2)[0])
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]} LOCATION {db_location}"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({table_schema.toDDL()}) USING parquet "
        f"PARTITIONED BY ({partition_column}) LOCATION {_quote_literal(location)} "
        f"TBLPROPERTIES ('{_OWNER_PROPERTY}' = {_quote_literal(location)})"
    )
    existing = {
        row[0].split("=")[1] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    for action, values in (
        ("DROP", existing - {*partitions}),
        ("ADD", {*partitions} - existing),
    ):
        if values:
            specs = (
                f"PARTITION ({partition_column} = {_quote_literal(value)})"
                for value in values
            )
            separator = ", " if action == "DROP" else " "
            spark.sql(f"ALTER TABLE {name} {action} {separator.join(specs)}")


def render_select_list(df: DataFrame, columns: Mapping[str, Column]) -> str:
    """Render columns over ``df`` as a SQL select list, so views can reuse the same definitions."""
    projected_df = df.select(*(column.alias(name) for name, column in columns.items()))
    expressions = projected_df._jdf.queryExecution().analyzed().projectList()
    return ", ".join(expressions.apply(i).sql() for i in range(expressions.size()))


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
