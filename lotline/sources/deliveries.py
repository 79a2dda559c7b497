"""Splittable reader for source CSV files with differing headers.

Spark's built-in CSV source maps columns across files by position, and cannot split a file whose
quoted fields contain line breaks. The files are therefore read as text, in normal-sized splits:

1. The first pass summarizes each split as three numbers and parses each file's header. Combining
   the summaries in order gives each split's starting line number and any record open at that point.
2. The second pass numbers the lines and extracts fields by their index in each file's header.
   Only the lines of multiline records are shuffled, so that they can be reassembled.
"""

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotline.schemas import LISTING_FIELDS, LOAD_KEY, LOAD_METADATA_COLUMNS
from lotline.session import create_small_df
from lotline.sources import csv_lines
from lotline.sources.files import Files
from lotline.sources.scratch import ScratchDir
from lotline.sources.table import SEGMENT
from lotline.workers import ship_library

# Strings that exporters use for null, in addition to an empty field.
NULL_MARKERS = ("NA", "N/A", "NULL", "null", "NaN", "nan", "None")

# Column metadata key that stores the original CSV header name of a retained unknown column.
HEADER_NAME = "header_name"

_KNOWN_COLUMNS = {"", "row_id", *LISTING_FIELDS, *LOAD_METADATA_COLUMNS}
_RESERVED_COLUMNS = {"file_id", "position", SEGMENT}

_LOAD_METADATA_SCHEMA = (
    "file_id bigint, ingested_time timestamp, snapshot_date string, source_file string"
)
_LAYOUTS_SCHEMA = f"{_LOAD_METADATA_SCHEMA}, lines_before bigint, width int, columns array<int>, fault string"
_SUMMARY_SCHEMA = (
    "path string, split bigint, stretch array<bigint>, "
    "header struct<width: int, places: map<string, int>, has_return: boolean>"
)
_QUARANTINE_COLUMNS = (
    "file_id",
    *LOAD_METADATA_COLUMNS,
    "line_number",
    "reason",
    "csv_text",
)


@dataclass(frozen=True)
class SourceFile:
    """A CSV file to load.

    ``file_id`` breaks ties between files with the same ``loaded_at``. ``file_key`` is recorded as
    the rows' source and defaults to the path. ``loaded_at`` defaults to the load timestamp.
    ``snapshot_date`` defaults to the UTC date of ``loaded_at`` and can be set for backfills. For a
    file split on line boundaries, ``continued_in`` lists the remaining parts, which have no header.
    """

    path: str
    file_id: int
    file_key: str | None = None
    loaded_at: datetime | None = None
    snapshot_date: date | None = None
    continued_in: Sequence[str] = ()

    def stamps(self) -> tuple[int, datetime, str, str]:
        """Return the load metadata: ``(file_id, ingested_time, snapshot_date, source_file)``."""
        loaded_at = self.loaded_at.astimezone(UTC)
        date_str = (
            self.snapshot_date.isoformat()
            if self.snapshot_date
            else f"{loaded_at:%Y%m%d}"
        )
        return self.file_id, loaded_at, date_str, self.file_key


@dataclass(frozen=True)
class CsvFormat:
    """Supplier-specific null markers and mapping from header names to listing fields.

    Unknown columns are dropped, unless ``keep_unknown`` is set to retain them as string columns.
    """

    null_markers: Sequence[str] = NULL_MARKERS
    renames: Mapping[str, str] = field(default_factory=dict)
    keep_unknown: bool = False


class ScanResult(NamedTuple):
    """Parsed records and errors from a set of source files.

    ``records`` has the listing fields as strings, the load metadata, ``file_id`` and ``position``,
    which increases in load and record order. ``problems`` has one row per malformed record and per
    rejected file, with a ``reason``. ``rejected`` maps each rejected file's ID to its reason.
    """

    records: DataFrame
    problems: DataFrame
    rejected: Mapping[int, str]


def resolve_source_files(
    spark: SparkSession, files: str | Sequence[SourceFile], clock: datetime
) -> list[SourceFile]:
    """Resolve a list, path, directory or glob to source files in load order, applying defaults."""
    if isinstance(files, str):
        paths = Files(spark).find(files)
        if not paths:
            raise FileNotFoundError(f"no files at {files}")
        files = [
            SourceFile(path, file_id) for file_id, path in enumerate(paths, start=1)
        ]
    resolved = [
        replace(
            file,
            file_key=file.path if file.file_key is None else file.file_key,
            loaded_at=file.loaded_at or clock,
        )
        for file in files
    ]
    if any(file.loaded_at.tzinfo is None for file in resolved):
        raise ValueError("load times need a time zone")
    for attribute in ("path", "file_id"):
        if len({getattr(file, attribute) for file in resolved}) < len(resolved):
            raise ValueError(f"the deliveries of one load must differ in {attribute}")
    return sorted(resolved, key=lambda file: (file.loaded_at, file.file_id))


def sanitize_column_name(header_name: str) -> str:
    """Return a catalog-safe name for an unknown CSV column.

    Spark column names are case-insensitive and catalogs restrict the allowed characters. A name
    that is not a plain lowercase identifier gets a checksum suffix, so that ``City`` does not
    collide with ``city``.
    """
    if (
        re.fullmatch("[a-z][a-z0-9_]*", header_name)
        and header_name not in _RESERVED_COLUMNS
    ):
        return header_name
    normalized = re.sub("[^a-z0-9]", "_", header_name.lower())
    return f"{normalized}_{zlib.crc32(header_name.encode()):08x}"


def get_unknown_columns(df: DataFrame) -> dict[str, str]:
    """Map each retained unknown column to its original CSV header name."""
    return {
        f.name: f.metadata[HEADER_NAME] for f in df.schema if HEADER_NAME in f.metadata
    }


def scan_source_files(
    spark: SparkSession,
    deliveries: Sequence[SourceFile],
    scratch: ScratchDir,
    csv_format: CsvFormat = CsvFormat(),
) -> ScanResult:
    """Parse resolved source files into DataFrames backed by ``scratch``.

    An entire file is rejected if its header is missing a load key column or a quoted field is
    never closed. A record with more fields than its header is malformed. Empty lines are skipped,
    and missing columns and fields are null. Line endings may be LF, CRLF or, if used throughout
    the file, CR.
    """
    ship_library(spark)
    files = Files(spark)
    parts = [
        [files.qualified(p) for p in (file.path, *file.continued_in)]
        for file in deliveries
    ]
    with ExitStack() as stack:

        def scan_splits(
            with_returns: Sequence[bool],
        ) -> tuple[DataFrame, list[list[Row]]]:
            lines = _read_all_lines(spark, parts, with_returns)
            # Persist to pin the split boundaries, which must match in both passes even if the
            # cluster is resized between them. Lost blocks are recomputed from the source files.
            stack.callback(lines.persist().unpersist)
            by_uri = defaultdict(list)
            for summary in _collect_split_summaries(lines, csv_format):
                by_uri[summary.path].append(summary)
            by_path = {
                files.qualified(unquote(uri)): splits for uri, splits in by_uri.items()
            }
            return lines, [
                [s for path in paths for s in by_path.get(path, ())] for paths in parts
            ]

        lines, summaries = scan_splits([False] * len(parts))
        with_returns = [
            bool(splits) and splits[0].header.has_return for splits in summaries
        ]
        if any(with_returns):
            lines, summaries = scan_splits(with_returns)

        reasons = [_get_rejection_reason(splits) for splits in summaries]
        headers = [
            splits[0].header for splits, reason in zip(summaries, reasons) if not reason
        ]
        unknown = sorted(
            {name for header in headers for name in header.places} - _KNOWN_COLUMNS
        )
        names = [*LISTING_FIELDS, *unknown]
        parsed_df = _parsed(lines, deliveries, summaries, names, csv_format, scratch)

    cells = col("cells")
    valid_df = parsed_df.where(col("reason").isNull()).select(
        "position",
        "file_id",
        *(cells[i].alias(name) for i, name in enumerate(LISTING_FIELDS)),
        *LOAD_METADATA_COLUMNS,
        *(
            cells[i].alias(sanitize_column_name(name), metadata={HEADER_NAME: name})
            for i, name in enumerate(unknown, start=len(LISTING_FIELDS))
        ),
    )
    file_results = list(zip(deliveries, summaries, reasons, strict=True))
    empty_files_df = create_small_df(
        spark,
        [
            (*file.stamps(), 1, reason, "")
            for file, splits, reason in file_results
            if not splits
        ],
        f"{_LOAD_METADATA_SCHEMA}, line_number bigint, reason string, csv_text string",
    )
    quarantine_df = parsed_df.where(col("reason").isNotNull()).select(
        *_QUARANTINE_COLUMNS
    )
    rejected = {file.file_id: reason for file, _, reason in file_results if reason}
    return ScanResult(valid_df, quarantine_df.unionByName(empty_files_df), rejected)


def _read_all_lines(
    spark: SparkSession, parts: Sequence[Sequence[str]], with_returns: Sequence[bool]
) -> DataFrame:
    paths_by_sep = {"\n": [], "\r": []}
    for paths, uses_cr in zip(parts, with_returns, strict=True):
        paths_by_sep["\r" if uses_cr else "\n"] += paths
    lf_df, cr_df = (
        csv_lines.read_lines(spark, paths, sep) for sep, paths in paths_by_sep.items()
    )
    return lf_df.union(cr_df)


def _collect_split_summaries(lines: DataFrame, csv_format: CsvFormat) -> list[Row]:
    """Collect the split summaries and file headers to the driver.

    At three numbers per split, the summaries are smaller than Spark's own list of splits.
    """
    schema = StructType.fromDDL(_SUMMARY_SCHEMA)

    def summarize_header(line: str) -> dict:
        # A carriage return in the middle of the first line indicates CR-only line endings.
        text, _, rest = line.partition("\r")
        names = [
            csv_format.renames.get(name, name) for name in csv_lines.parse_header(text)
        ]
        selected = set(names if csv_format.keep_unknown else LISTING_FIELDS)
        indices = {
            name: i for i, name in reversed(list(enumerate(names))) if name in selected
        }
        return {
            "width": len(names),
            "places": indices,
            "has_return": bool(rest.strip("\r")),
        }

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = [
            dict(
                zip(
                    schema.names,
                    (path, pos, [*stats], None if pos else summarize_header(line)),
                )
            )
            for (path, pos), stats, line in csv_lines.summarize_splits(batches)
        ]
        yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))

    return sorted(
        lines.mapInArrow(summarize_partition, schema).collect(), key=lambda r: r.split
    )


def _get_rejection_reason(splits: Sequence[Row]) -> str | None:
    """Return the reason a file is rejected, or ``None`` if it is accepted."""
    missing = [
        name for name in LOAD_KEY if not splits or name not in splits[0].header.places
    ]
    if missing:
        return f"header lacks {', '.join(missing)}"
    return (
        "a quote is never closed"
        if _compute_split_offsets(splits)[-1].opened_at
        else None
    )


def _compute_split_offsets(splits: Sequence[Row]) -> list[csv_lines.Place]:
    """Return the start offset of each split in a file, followed by the end offset of the last."""
    offsets = [csv_lines.Place()]
    for split in splits:
        offsets.append(offsets[-1].after(csv_lines.Stretch(*split.stretch)))
    return offsets


def _parsed(
    lines: DataFrame,
    deliveries: Sequence[SourceFile],
    summaries: Sequence[Sequence[Row]],
    names: Sequence[str],
    csv_format: CsvFormat,
    scratch: ScratchDir,
) -> DataFrame:
    """Parse accepted files' records and rejected files' headers, ordering ``cells`` by ``names``."""
    spark = lines.sparkSession
    starts = {}
    layouts = []
    lines_before = 0
    for file, splits in zip(deliveries, summaries, strict=True):
        if splits:
            header, offsets = splits[0].header, _compute_split_offsets(splits)
            starts |= {
                (s.path, s.split): (file.file_id, pos)
                for s, pos in zip(splits, offsets)
            }
            column_indices = [header.places.get(name) for name in names]
            layout = (
                lines_before,
                header.width,
                column_indices,
                _get_rejection_reason(splits),
            )
            layouts.append((*file.stamps(), *layout))
            lines_before += offsets[-1].lines
    layouts = create_small_df(spark, layouts, _LAYOUTS_SCHEMA)
    broadcast_starts = spark.sparkContext.broadcast(starts)
    numbered_df = lines.mapInArrow(
        lambda batches: csv_lines.number_lines(batches, broadcast_starts.value),
        "file_id bigint, line_number bigint, part_of bigint, text binary",
    ).withColumn("text", col("text").cast("string"))

    is_partial = col("part_of").isNotNull()
    df, n_partial = scratch.save_counting(
        _parse_records(numbered_df, layouts, csv_format), is_partial
    )
    if not n_partial:
        return df
    sorted_lines = sort_array(collect_list(struct("line_number", "csv_text")))
    merged_df = (
        df.where(is_partial)
        .groupBy("file_id", "part_of")
        .agg(array_join(sorted_lines["csv_text"], "\n").alias("text"))
        .withColumns(
            {"line_number": col("part_of"), "part_of": lit(None).cast("bigint")}
        )
    )
    return df.where(~is_partial).union(
        scratch.save(_parse_records(merged_df, layouts, csv_format))
    )


def _parse_records(
    lines: DataFrame, layouts_df: DataFrame, csv_format: CsvFormat
) -> DataFrame:
    """Parse complete records into fields, keeping ``csv_text`` for malformed and partial ones."""
    is_partial = col("part_of").isNotNull()
    record = expr(r"trim(TRAILING '\r' FROM text)")
    is_data_line = (coalesce("part_of", "line_number") > 1) & (
        is_partial | (record != "")
    )
    row_filter = when(isnull("fault"), is_data_line).otherwise(col("line_number") == 1)
    width_error = when(
        array_size("fields") > col("width"), "more fields than the header has"
    )
    reason = coalesce("fault", width_error)
    values = transform("columns", lambda i: csv_lines.unquote_field(get("fields", i)))
    cells = transform(
        values, lambda cell: when(~cell.isin("", *csv_format.null_markers), cell)
    )
    return (
        # Safe to broadcast: the layouts have at most one row per source file.
        lines.join(broadcast(layouts_df), "file_id")
        .where(row_filter)
        .withColumn("fields", when(~is_partial, csv_lines.split_fields(record)))
        .select(
            (col("lines_before") + col("line_number")).alias("position"),
            "file_id",
            *LOAD_METADATA_COLUMNS,
            "line_number",
            "part_of",
            cells.alias("cells"),
            reason.alias("reason"),
            when(is_partial, col("text"))
            .when(reason.isNotNull(), record)
            .alias("csv_text"),
        )
    )
