"""Ingestion of CSV source files into the append-only landing table, deduplicating scrapes."""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lotline.functions.numbers import parse_decimal
from lotline.functions.times import parse_timestamp, utc_date
from lotline.operators.merge import get_new_rows
from lotline.plans.snapshots import LOAD_ORDER
from lotline.schemas import AMOUNT
from lotline.sources.deliveries import (
    CsvFormat,
    SourceFile,
    ScanResult,
    resolve_source_files,
    scan_source_files,
)
from lotline.sources.scratch import ScratchDir
from lotline.sources.table import Grain, Table, write_concurrently

log = logging.getLogger(__name__)

AUDIT_SCHEMA = (
    "file_id bigint, file_key string, status string, rows_read bigint, rows_malformed bigint, "
    "rows_inserted bigint, rows_skipped bigint"
)


class FileAudit(NamedTuple):
    """Load audit record for one source file. The last three counts sum to ``rows_read``."""

    file_id: int
    file_key: str
    status: str
    rows_read: int
    rows_malformed: int
    rows_inserted: int
    rows_skipped: int


class LandingZone:
    """The raw layer at ``path``, consisting of the landing and quarantine tables.

    Rows are partitioned by scrape date rather than load date. The scrape time is part of the
    deduplication key, so a load only checks the partitions for its own scrape dates, even if a
    file is redelivered months later.

    Old loads may be purged while downstream layers still use their row ids. ``ids_taken`` returns
    the maximum id in use elsewhere, and every load assigns row ids above it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        grain: Grain = "day",
        csv_format: CsvFormat = CsvFormat(),
        ids_taken: Callable[[], int | None] = lambda: None,
    ) -> None:
        if not path:
            raise ValueError("the landing table needs a path")
        scrape_date = utc_date(parse_timestamp(col("extracted_at")))
        self.spark = spark
        self.listings = Table(spark, f"{path}/listings", scrape_date, grain, LOAD_ORDER)
        self.quarantine = Table(spark, f"{path}/quarantine")
        self._csv_format = csv_format
        self._ids_taken = ids_taken

    def load(
        self, files: str | Sequence[SourceFile], clock: datetime
    ) -> list[FileAudit]:
        """Append records with a new deduplication key and return an audit record per file.

        ``files`` is a path, directory, glob or list of source files. ``clock`` is the load time for
        files that have none. The deduplication key is the id and scrape time as strings, plus the
        price as a decimal. Existing rows take precedence, then earlier files, then earlier records.
        New rows are assigned ids in that order, above all ids in use.

        Loads are idempotent, and retrying an interrupted load adds only the missing rows.
        """
        for name, value in (("files", files), ("clock", clock)):
            if value is None or value == "":
                raise ValueError(f"a load needs {name}")
        source_files = resolve_source_files(self.spark, files, clock)
        last_row_id = max(
            self.listings.high_water_mark("row_id") or 0, self._ids_taken() or 0
        )
        with ScratchDir(self.spark, "load") as scratch:
            scan = scan_source_files(
                self.spark, source_files, scratch, self._csv_format
            )
            inserted_rows, _ = write_concurrently(
                self.spark,
                lambda: self._append_unseen(scan.records, last_row_id),
                lambda: self.set_aside(scan),
            )
            audits = _build_file_audits(source_files, scan, inserted_rows)
        for audit in audits:
            log.info("%s", audit)
        return audits

    def set_aside(self, scan: ScanResult) -> None:
        """Quarantine rejected files and malformed records, once per file and load time."""
        existing = self.quarantine.read() if self.quarantine.recover() else None
        dedup_keys = ["source_file", "ingested_time", "line_number", "csv_text"]
        self.quarantine.append(
            get_new_rows(scan.problems, existing, dedup_keys, ["file_id"])
        )

    def _append_unseen(self, records: DataFrame, last_row_id: int) -> DataFrame:
        """Append the new records and return them as read back from the table."""
        table = self.listings
        existing = table.read(table.periods_of(records)) if table.exists() else None
        dedup_keys = [
            "property_id",
            "extracted_at",
            parse_decimal(col("price"), AMOUNT).alias("amount"),
        ]
        new_rows = get_new_rows(records, existing, dedup_keys, ["position"])
        row_id = (col("position") + last_row_id).alias("row_id")
        table.append(new_rows.select(row_id, "*").drop("position"))
        return table.read_above("row_id", last_row_id)


def load_source_files(
    spark: SparkSession,
    files: str | Sequence[SourceFile],
    target_path: str,
    clock: datetime,
) -> list[FileAudit]:
    """Load CSV files into the raw layer at ``target_path``, creating it if needed."""
    return LandingZone(spark, target_path).load(files, clock)


def _build_file_audits(
    source_files: Sequence[SourceFile], scan: ScanResult, inserted_rows: DataFrame
) -> list[FileAudit]:
    def tag_outcome(df: DataFrame, outcome: str) -> DataFrame:
        return df.select("file_id", lit(outcome).alias("outcome"))

    outcomes = (
        tag_outcome(scan.records, "sound")
        .union(tag_outcome(scan.problems, "malformed"))
        .union(tag_outcome(inserted_rows, "inserted"))
    )
    count_rows = outcomes.groupBy("file_id", "outcome").count().collect()
    counts = {(file_id, outcome): count for file_id, outcome, count in count_rows}

    def build_audit(source_file: SourceFile) -> FileAudit:
        file_id = source_file.file_id
        file_key = source_file.file_key
        if file_id in scan.rejected:
            return FileAudit(file_id, file_key, "rejected", 0, 0, 0, 0)
        valid, malformed, inserted = (
            counts.get((file_id, outcome), 0)
            for outcome in ("sound", "malformed", "inserted")
        )
        read = valid + malformed
        skipped = valid - inserted
        return FileAudit(
            file_id, file_key, "loaded", read, malformed, inserted, skipped
        )

    return [build_audit(source_file) for source_file in source_files]
