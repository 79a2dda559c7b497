"""Parquet tables with upsert support and crash recovery.

A table is a directory with four subdirectories::

    data/     the rows, in immutable ``segment=<period>.<version>`` directories
    staged/   the segments of an in-progress change
    retired/  replaced segments; they are never read, and this module never deletes them
    state/    numbered state files; the latest holds the schema, watermarks and any pending change

A change is written to ``staged`` once and recorded as pending. Completing it takes only idempotent
moves, which the next writer retries after a crash. Assumes a single writer at a time.
"""

import json
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, date, datetime, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    lit,
    size,
    spark_partition_id,
    to_date,
    trunc,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType, TimestampType

from lotline.operators.merge import get_max_value, get_matched_rows, get_unmatched_rows
from lotline.session import (
    estimate_input_bytes,
    is_deterministic,
    setting,
    run_concurrently,
    create_small_df,
)
from lotline.sources.files import Files
from lotline.sources.scratch import COMPRESSION
from lotline.sources.sql_names import publish_table

Grain = Literal["day", "month"]
Watermark = int | datetime
# Maximum value of each watermark column per period; timestamps are in epoch microseconds.
PeriodWatermarks = Mapping[str, Mapping[str, int | None]]

SEGMENT = "segment"
UNDATED = "undated"

# From this size on, check whether the input is already clustered by date and can skip the shuffle.
CHECK_ORDER_FROM_BYTES = 4 << 20
_EXTRA_FILES_PER_TASK = 8

# A task writes this many periods concurrently before falling back to sorting the remaining rows.
_OPEN_FILES_PER_TASK = 16

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROSECOND = timedelta(microseconds=1)


class TableNotReadyError(RuntimeError):
    """The table has not been built, or a change to it was interrupted and needs ``recover``."""


@dataclass(frozen=True)
class _TableState:
    number: int = 0
    schema: dict | None = None
    grain: Grain | None = None
    change_id: str | None = None
    # Maximum value per segment for each watermark column; timestamps are in epoch microseconds.
    marks: Mapping[str, Mapping[str, int]] = field(default_factory=dict)
    # Staging directory of the pending change, and the existing segments it replaces.
    pending: str | None = None
    replacing: Sequence[str] = ()


class Table:
    """A Parquet table stored at ``path``.

    ``dated_by`` is the date column or expression that partitions rows into periods of the given
    ``grain``, which is fixed when the table is created. Rows with a null date, and all rows of a
    table without ``dated_by``, go to the ``undated`` period. ``marked`` lists the integer or
    timestamp watermark columns, whose maximum values are recorded with each change. If
    ``sql_name`` is set, each change is also published to the catalog.

    ``implied`` defines derived columns, which can be computed from the other columns of any dated
    row. They are recomputed after a shuffle to reduce the amount of data shuffled.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dated_by: Column | str | None = None,
        grain: Grain = "day",
        marked: Sequence[str] = (),
        implied: Mapping[str, Column] | None = None,
    ) -> None:
        if not path:
            raise ValueError("a table needs a path")
        self.spark = spark
        self.path = path.rstrip("/")
        self.sql_name: str | None = None
        self._dated_by = dated_by
        self._grain = grain
        self._marked = marked
        self._implied = implied or {}
        self.data_path = f"{self.path}/data"
        self._files = Files(spark)
        self._last_seen: _TableState | None = None

    def exists(self) -> bool:
        """Return whether the table's initial write has been committed."""
        return self._state().schema is not None

    def version(self) -> int:
        """Return the table version, which increases with every change."""
        return self._state().number

    def grain(self) -> Grain:
        """Return the stored partition grain, falling back to the configured one."""
        return self._state().grain or self._grain

    def columns(self) -> list[str]:
        """Return the column names, or an empty list if the table does not exist."""
        return StructType.fromJson(self._state().schema).names if self.exists() else []

    def last_change_id(self) -> str | None:
        """Return the latest ``change_id``, which lets a writer detect a replayed change."""
        return self._state().change_id

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read all rows, or only the given periods. Columns added later are null in older rows."""
        return self._read_segments(
            None if periods is None else self._segments_of(periods)
        )

    def read_with_segments(self) -> DataFrame:
        """Read all rows, including the ``segment`` partition column."""
        schema = StructType.fromJson(self._ready_state().schema)
        return self._scan(schema.add(SEGMENT, "string"), [self.data_path])

    def read_between(self, column: str, first: date, last: date) -> DataFrame:
        """Read an inclusive range of the partition date, pruning dated periods outside it."""
        df = self.read(self.periods_between(first, last))
        return df.filter(col(column).between(first, last))

    def read_above(
        self, column: str, watermark: Watermark | None, or_at: bool = False
    ) -> DataFrame:
        """Read rows above ``watermark`` (all if ``None``), skipping segments known to be older."""
        if watermark is None:
            return self.read()
        segment_watermarks = self._state().marks.get(column)
        segments = None
        if segment_watermarks is not None:
            lower_bound = (
                (watermark - _EPOCH) // _MICROSECOND
                if isinstance(watermark, datetime)
                else watermark
            )
            newer_segments = {
                name
                for name, max_value in segment_watermarks.items()
                if max_value >= lower_bound + (not or_at)
            }
            segments = newer_segments & self._segments_in(self.data_path)
        predicate = col(column) >= watermark if or_at else col(column) > watermark
        return self._read_segments(segments).filter(predicate)

    def period_of(self, day: Column | str) -> Column:
        """Return an expression that maps a date to its period."""
        return _partition_value(day, self._state().grain)

    def periods(self, changed_since: int = 0) -> set[str]:
        """Return the stored periods, optionally only those written after a given version."""
        return {name.partition(".")[0] for name in self.segments(changed_since)}

    def segments(self, changed_since: int = 0) -> set[str]:
        """Return the stored segments, optionally only those written after a given version."""
        names = self._segments_in(self.data_path)
        return {name for name in names if int(name.partition(".")[2]) > changed_since}

    def periods_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct periods in ``df``. The result size is bounded by the date range."""
        return set(df.agg(collect_set(self._placement(self._state().grain))).first()[0])

    def periods_between(self, first: date, last: date) -> set[str]:
        """Return the stored periods that overlap the date range, plus ``undated`` if present."""
        start = first.replace(day=1) if self._state().grain == "month" else first
        return {
            p for p in self.periods() if p == UNDATED or str(start) <= p <= str(last)
        }

    def inner_periods(self) -> list[str]:
        """Return the periods known to be non-empty, in date order, excluding the first and last."""
        # Only a watermark proves a segment is non-empty, and only four-digit years sort as strings.
        non_empty_periods = {
            name.partition(".")[0]
            for watermarks in self._state().marks.values()
            for name in watermarks
        }
        return sorted(period for period in non_empty_periods if period[0].isdigit())[
            1:-1
        ]

    def high_water_mark(self, column: str) -> Watermark | None:
        """Return a column's maximum stored value, or ``None`` if the table is missing or empty.

        Completes any interrupted change first, so the watermark never advances past unwritten rows.
        """
        self.recover()
        return self.greatest(column)

    def greatest(self, column: str) -> Watermark | None:
        """Return a column's maximum committed value. Watermark columns need no data scan."""
        state = self._state()
        if state.schema is None:
            return None
        if column not in state.marks:
            return get_max_value(self.read(), column)
        max_value = max(state.marks[column].values(), default=None)
        is_timestamp = (
            StructType.fromJson(state.schema)[column].dataType == TimestampType()
        )
        return (
            _EPOCH + max_value * _MICROSECOND
            if is_timestamp and max_value is not None
            else max_value
        )

    def greatest_by_period(self, column: str) -> dict[str, int]:
        """Return a column's recorded watermarks by period, encoded as in ``PeriodWatermarks``."""
        max_by_period = {}
        for name, max_value in self._state().marks.get(column, {}).items():
            period = name.partition(".")[0]
            max_by_period[period] = max(max_value, max_by_period.get(period, max_value))
        return max_by_period

    def overwrite(
        self,
        df: DataFrame,
        *,
        from_scan: bool = False,
        period_marks: PeriodWatermarks | None = None,
        change_id: str | None = None,
    ) -> None:
        """Create or overwrite the table. If evaluating ``df`` fails, the table is unchanged.

        Set ``from_scan`` when ``df`` comes from a file scan with no shuffle, so it may still be
        clustered by date and is cheap to check. The same pass also computes the watermarks. When
        copying from a table with the same periods, pass its ``period_marks`` to skip that check.
        """
        self._claim()
        self.recover()
        grain = None if self._dated_by is None else self.grain()
        watermarks = {column: {} for column in self._marked if column in df.columns}
        schema = df.schema.toNullable().jsonValue()
        new_state = _TableState(self.version(), schema, grain, change_id, watermarks)
        known_watermarks = {}
        with self._change(new_state, self.segments(), known_watermarks) as staging_path:
            known_watermarks |= self._stage(
                df, staging_path, new_state, from_scan, period_marks
            )

    def append(self, df: DataFrame) -> None:
        """Append rows atomically, creating the table if needed. Existing files are not modified."""
        if self.recover():
            self.replace_periods(df, ())
        else:
            self.overwrite(df)

    def upsert(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        *,
        from_scan: bool = False,
        period_marks: PeriodWatermarks | None = None,
        key_fixes_date: bool = False,
        within: Collection[str] | None = None,
        remove: DataFrame | None = None,
        change_id: str | None = None,
    ) -> None:
        """Delete rows whose key is in ``updates_df`` or ``remove``, and insert all the updates.

        The updates are computed once, and only periods that gain or lose rows are rewritten. To
        find the rows to delete, the stored key columns are scanned in all periods, or only in those
        listed in ``within``. If ``key_fixes_date`` guarantees that a dated row is always in the
        same period as its replacements, only the undated period is searched.

        The updates are written directly to their new segments; see ``overwrite`` for ``from_scan``
        and ``period_marks``. Their keys are read back from those segments, and the unmatched
        existing rows are then appended alongside them.
        """
        if not self.recover():
            self.overwrite(
                updates_df,
                from_scan=from_scan,
                period_marks=period_marks,
                change_id=change_id,
            )
            return
        updates_df = self.read(()).unionByName(updates_df, allowMissingColumns=True)
        replaced_segments = set()
        new_state = self._changed_by(updates_df, change_id)
        known_watermarks = {}
        with self._change(
            new_state, replaced_segments, known_watermarks
        ) as staging_path:
            update_watermarks = self._stage(
                updates_df, staging_path, new_state, from_scan, period_marks
            )
            delete_keys_df = self._read_staged(staging_path, new_state)
            affected_periods = {
                name.partition(".")[0] for name in self._segments_in(staging_path)
            }
            if remove is not None:
                delete_keys_df = delete_keys_df.select(*keys).union(
                    remove.select(*keys)
                )
                affected_periods |= self.periods_of(remove) if key_fixes_date else set()
            existing_periods = self.periods()
            # Existing rows may be carried over into a period, which affects its watermarks.
            known_watermarks |= {
                period: watermarks
                for period, watermarks in update_watermarks.items()
                if period not in existing_periods
            }
            search_periods = (
                existing_periods
                if within is None
                else existing_periods.intersection(within)
            )
            search_periods = (
                search_periods & {UNDATED} if key_fixes_date else search_periods
            ) - affected_periods
            if search_periods and (affected_periods or remove is not None):
                affected_periods |= self.periods_of(
                    get_matched_rows(self.read(search_periods), delete_keys_df, keys)
                )
            replaced_segments |= self._segments_of(affected_periods)
            if replaced_segments:
                self._stage(
                    get_unmatched_rows(
                        self.read(affected_periods), delete_keys_df, keys
                    ),
                    staging_path,
                    new_state,
                )

    def replace_periods(
        self, df: DataFrame, periods: Collection[str], change_id: str | None = None
    ) -> None:
        """Delete the rows in ``periods`` and append ``df``, adding any new columns to the schema.

        ``df`` may be derived from the table itself. An interrupted change either has no effect or
        can be completed by ``recover``.
        """
        new_state = self._changed_by(df, change_id)
        with self._change(new_state, self._segments_of(periods), {}) as staging_path:
            self._stage(df, staging_path, new_state)

    def recover(self) -> bool:
        """Complete any pending change and return whether the table exists."""
        state = self._state()
        if state.pending:
            staging_path = f"{self.path}/staged/{state.pending}"
            self._move_segments(state.replacing, self.data_path, f"{self.path}/retired")
            self._move_segments(
                sorted(self._segments_in(staging_path)), staging_path, self.data_path
            )
            self._note(replace(state, pending=None, replacing=()))
            self.publish()
        return state.schema is not None

    def publish(self) -> None:
        """Publish the current table version to the catalog under ``sql_name``, if set."""
        if self.sql_name:
            schema = StructType.fromJson(self._ready_state().schema)
            segments = self._segments_in(self.data_path)
            publish_table(
                self.spark, self.sql_name, self.data_path, schema, SEGMENT, segments
            )

    def _changed_by(self, df: DataFrame, change_id: str | None) -> _TableState:
        state = self._ready_state()
        return replace(state, schema=self._widened(state, df), change_id=change_id)

    @contextmanager
    def _change(
        self,
        new_state: _TableState,
        replaced_segments: set[str],
        known_watermarks: PeriodWatermarks,
    ) -> Iterator[str]:
        """Yield a staging path and, on exit, commit its segments in place of ``replaced_segments``.

        Segments not covered by ``known_watermarks`` at exit are scanned for their watermarks.
        """
        staging_dir = self._files.new_folder(f"{self.path}/staged", "change")
        try:
            yield staging_dir.path
            watermarks = self._updated_marks(
                new_state, replaced_segments, staging_dir.path, known_watermarks
            )
        except Exception:
            staging_dir.remove()
            raise
        pending = staging_dir.path.rsplit("/", 1)[1]
        self._note(
            replace(
                new_state,
                marks=watermarks,
                pending=pending,
                replacing=sorted(replaced_segments),
            )
        )
        self.recover()
        staging_dir.remove()

    def _stage(
        self,
        df: DataFrame,
        staging_path: str,
        state: _TableState,
        from_scan: bool = False,
        period_marks: PeriodWatermarks | None = None,
    ) -> PeriodWatermarks:
        """Write ``df`` to staged segments and return any watermarks that are already known."""
        segment = concat(self._placement(state.grain), lit(f".{state.number + 1}"))
        segmented_df = df.select("*", segment.alias(SEGMENT))
        is_clustered, known_watermarks = False, {}
        if state.grain and period_marks:
            is_clustered = True
            known_watermarks = period_marks
        elif (
            state.grain
            and from_scan
            and estimate_input_bytes(df) >= CHECK_ORDER_FROM_BYTES
        ):
            is_clustered, known_watermarks = self._order_and_marks(df, state)
        if state.grain and not is_clustered:
            segmented_df = self._gathered(segmented_df)
        with _table_settings(df.sparkSession):
            segmented_df.write.parquet(
                staging_path, "append", partitionBy=SEGMENT, compression=COMPRESSION
            )
        return known_watermarks

    def _read_staged(self, staging_path: str, state: _TableState) -> DataFrame:
        return self._scan(
            StructType.fromJson(state.schema).add(SEGMENT, "string"), [staging_path]
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by period; adaptive query execution splits oversized partitions."""
        is_undated = col(SEGMENT).startswith(UNDATED)
        derived_cols = self._implied
        masked_cols = {name: when(is_undated, col(name)) for name in derived_cols}
        restored_cols = {
            name: masked_cols[name].otherwise(value)
            for name, value in derived_cols.items()
        }
        return (
            df.withColumns(masked_cols)
            .hint("rebalance", SEGMENT)
            .withColumns(restored_cols)
        )

    def _updated_marks(
        self,
        state: _TableState,
        replaced_segments: Collection[str],
        staging_path: str,
        known_watermarks: PeriodWatermarks,
    ) -> dict:
        """Return the watermarks of the retained and newly staged segments."""
        watermarks = {
            column: {
                name: max_value
                for name, max_value in segment_watermarks.items()
                if name not in replaced_segments
            }
            for column, segment_watermarks in state.marks.items()
        }
        staged_watermarks = {
            name: known_watermarks.get(name.partition(".")[0], {})
            for name in self._segments_in(staging_path)
        }
        if segments_to_scan := [
            name
            for name, max_values in staged_watermarks.items()
            if watermarks.keys() - max_values.keys()
        ]:
            staged_df = self._read_staged(staging_path, state)
            if len(segments_to_scan) < len(staged_watermarks):
                staged_df = staged_df.filter(col(SEGMENT).isin(segments_to_scan))
            for name, *values in (
                staged_df.groupBy(SEGMENT).agg(*_watermark_aggregates(state)).collect()
            ):
                staged_watermarks[name] = dict(zip(watermarks, values, strict=True))
        for name, max_values in staged_watermarks.items():
            for column in watermarks:
                if max_values.get(column) is not None:
                    watermarks[column][name] = max_values[column]
        return watermarks

    def _move_segments(self, segments: Sequence[str], source: str, target: str) -> None:
        self._files.move_folders(
            source, target, [f"{SEGMENT}={name}" for name in segments]
        )

    def _read_segments(self, segments: Collection[str] | None) -> DataFrame:
        if segments is None:
            return self.read_with_segments().drop(SEGMENT)
        schema = StructType.fromJson(self._ready_state().schema)
        paths = [f"{self.data_path}/{SEGMENT}={name}" for name in sorted(segments)]
        return (
            self._scan(schema, paths)
            if paths
            else create_small_df(self.spark, [], schema)
        )

    def _scan(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        with _table_settings(self.spark):
            return self.spark.read.schema(schema).parquet(*paths)

    def _placement(self, grain: Grain | None) -> Column:
        if grain and self._dated_by is None:
            raise ValueError(
                f"{self.path} is partitioned by date, so writing to it needs dated_by"
            )
        return _partition_value(self._dated_by, grain)

    def _segments_in(self, folder: str) -> set[str]:
        names = self._files.names(folder)
        prefix = f"{SEGMENT}="
        if unexpected_names := [name for name in names if not name.startswith(prefix)]:
            raise ValueError(
                f"{folder}/{unexpected_names[0]} is no segment, so a merge would overlook it"
            )
        return {name.removeprefix(prefix) for name in names}

    def _segments_of(self, periods: Collection[str]) -> set[str]:
        return {
            name
            for name in self._segments_in(self.data_path)
            if name.split(".")[0] in periods
        }

    def _order_and_marks(
        self, df: DataFrame, state: _TableState
    ) -> tuple[bool, PeriodWatermarks]:
        """In one pass, check date clustering and, if ``df`` is deterministic, get its watermarks."""
        period_col = self._placement(state.grain).alias(SEGMENT)
        task_periods_df = df.select(
            spark_partition_id().alias("_task"), period_col, *state.marks
        )
        max_exprs = (F.max(name).alias(name) for name in state.marks)
        file_stats_df = task_periods_df.groupBy("_task", SEGMENT).agg(
            count("*"), *max_exprs
        )
        period_stats_df = file_stats_df.rollup(SEGMENT).agg(
            size(collect_set("_task")), *_watermark_aggregates(state)
        )
        n_tasks, file_counts, watermarks = 0, [], {}
        for period, task_count, *values in period_stats_df.collect():
            if period is None:
                n_tasks = task_count
            else:
                file_counts.append(task_count)
                watermarks[period] = dict(zip(state.marks, values, strict=True))
        return self._lies_in_order(file_counts, n_tasks), (
            watermarks if is_deterministic(df) else {}
        )

    @staticmethod
    def _lies_in_order(file_counts: Sequence[int], n_tasks: int) -> bool:
        """Return whether the output fits in one file per period plus a small allowance per task."""
        return sum(file_counts) <= len(file_counts) + _EXTRA_FILES_PER_TASK * n_tasks

    def _widened(self, state: _TableState, df: DataFrame) -> dict:
        schema = StructType.fromJson(state.schema)
        for incoming_field in df.schema.toNullable():
            if incoming_field.name not in schema.names:
                schema.add(incoming_field)
            elif incoming_field.dataType != schema[incoming_field.name].dataType:
                stored_type = schema[incoming_field.name].dataType.simpleString()
                raise TypeError(
                    f"{self.path} stores {incoming_field.name} as {stored_type}"
                )
        return schema.jsonValue()

    def _claim(self) -> None:
        """Write the initial state file if needed, failing if the directory holds unmanaged data."""
        if not self.version():
            if self._files.exists(self.data_path):
                raise FileExistsError(
                    f"{self.data_path} exists and belongs to no table"
                )
            self._note(self._state())

    def _ready_state(self) -> _TableState:
        state = self._state()
        if state.schema is None:
            raise TableNotReadyError(f"{self.path} has not been built")
        if state.pending:
            raise TableNotReadyError(f"{self.path} is in the middle of a change")
        return state

    def _state(self) -> _TableState:
        """Return the latest state, listing the directory once and then probing for new versions."""
        if self._last_seen is None:
            state_files = self._files.names(f"{self.path}/state")
            self._last_seen = (
                self._read_note(int(state_files[-1].split(".")[0]))
                if state_files
                else _TableState()
            )
        while self._files.exists(self._note_path(self._last_seen.number + 1)):
            self._last_seen = self._read_note(self._last_seen.number + 1)
        return self._last_seen

    def _note(self, state: _TableState) -> None:
        state = replace(state, number=state.number + 1)
        self._files.create(
            self._note_path(state.number), json.dumps(asdict(state)).encode()
        )
        self._last_seen = state

    def _read_note(self, number: int) -> _TableState:
        return _TableState(**json.loads(self._files.read_text(self._note_path(number))))

    def _note_path(self, number: int) -> str:
        return f"{self.path}/state/{number:010d}.json"


def write_concurrently(spark: SparkSession, *writes: Callable[[], object]) -> list:
    """Run writes to different tables concurrently and return their results."""
    # Also set here, so the first write to finish doesn't reset the settings while others still run.
    with _table_settings(spark):
        return run_concurrently(spark, *writes)


@contextmanager
def _table_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily override Spark defaults that write timestamps without data-skipping statistics,
    use one listing task per directory, and sort all of a task's rows before writing."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    with (
        setting(spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"),
        setting(
            spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            parallelism,
        ),
        setting(
            spark, "spark.sql.maxConcurrentOutputFileWriters", str(_OPEN_FILES_PER_TASK)
        ),
    ):
        yield


def _watermark_aggregates(state: _TableState) -> list[Column]:
    """Build a max aggregate for each watermark column, with timestamps in epoch microseconds."""
    schema = StructType.fromJson(state.schema)
    timestamp_cols = {
        name for name in state.marks if schema[name].dataType == TimestampType()
    }
    return [
        F.max(unix_micros(name) if name in timestamp_cols else name)
        for name in state.marks
    ]


def _partition_value(day: Column | str | None, grain: Grain | None) -> Column:
    if grain is None:
        return lit(UNDATED)
    start = trunc(day, "month") if grain == "month" else to_date(day)
    return coalesce(start.cast("string"), lit(UNDATED))
