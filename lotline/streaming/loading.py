"""Streaming daily load from CSV files into the landing table, the history table or all models."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lotline.plans.history import upsert_latest_loads
from lotline.plans.landing import LandingZone
from lotline.plans.staging import DEFAULT_DISTRICT, ListingSource, stage_listings
from lotline.plans.warehouse import Warehouse
from lotline.sources.deliveries import SourceFile
from lotline.sources.table import Table
from lotline.streaming.runner import (
    read_parquet_stream,
    start_foreach_batch,
    create_file_stream_reader,
)


def start_ingest(
    folder: str,
    landing: LandingZone,
    checkpoint: str,
    *,
    describe: Callable[[str], SourceFile] | None = None,
    clock: Callable[[], datetime] = lambda: datetime.now(UTC),
    files_per_batch: int = 1000,
    every: str | None = None,
    after_load: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    """Ingest CSV files as they arrive in ``folder``, deduplicating scrapes.

    The stream carries only the paths of new files, and each micro-batch runs as a regular batch
    load. Headers can therefore differ, and keys are deduplicated against the landing table for as
    long as it retains them. ``describe`` can map a path to a custom ID, name and load time;
    otherwise each batch is timestamped with ``clock()``.
    """

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        paths = [path for _, path in sorted(batch_df.collect())]
        numbered_files = (
            SourceFile(path, file_id) for file_id, path in enumerate(paths, start=1)
        )
        landing.load(
            list(map(describe, paths) if describe else numbered_files), clock()
        )
        after_load()

    file_schema = (
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    files_df = (
        create_file_stream_reader(landing.spark, files_per_batch)
        .format("binaryFile")
        .schema(file_schema)
        .load(folder)
    )
    return start_foreach_batch(
        files_df.select("modificationTime", "path"), load_batch, checkpoint, every
    )


def start_warehouse_refresh(
    folder: str, warehouse: Warehouse, checkpoint: str, **options: object
) -> StreamingQuery:
    """Refresh all layers as files arrive in ``folder``, passing ``options`` to ``start_ingest``."""
    if not warehouse.district_rules.exists():
        raise ValueError(
            "the warehouse needs district rules, which a first refresh can give it"
        )
    refresh_layers = warehouse.absorb_landed
    return start_ingest(
        folder, warehouse.landing, checkpoint, after_load=refresh_layers, **options
    )


def read_staged_stream(
    warehouse: Warehouse, files_per_batch: int | None = None
) -> DataFrame:
    """Stream cleaned rows from the warehouse's landing table, each exactly once.

    The landing table is append-only. The history table is not a suitable source, because merges
    rewrite existing rows into new files.
    """
    table = warehouse.landing.listings
    schema = table.read(()).schema
    return warehouse.stage(
        read_parquet_stream(table.spark, table.data_path, schema, files_per_batch)
    )


def start_history_upsert(
    landing_df: DataFrame,
    rules_df: DataFrame,
    history: Table,
    checkpoint: str,
    *,
    default_district: str = DEFAULT_DISTRICT,
    every: str | None = None,
) -> StreamingQuery:
    """Clean a stream of landing rows and upsert the latest load for each property and day."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        upsert_latest_loads(history, batch_df)

    staged_df = stage_listings(ListingSource(landing_df), rules_df, default_district)
    return start_foreach_batch(staged_df, upsert_batch, checkpoint, every)
