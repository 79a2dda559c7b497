"""Tests for table storage: upserts, schema evolution and crash recovery."""

from collections import Counter
from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, udf

from lotline.plans.views import write_published_totals
from lotline.session import create_small_df
from lotline.sources import table as table_module
from lotline.sources.files import Files
from lotline.sources.scratch import ScratchDir, checkpoint_root, releasing_scratch
from lotline.sources.table import Table, TableNotReadyError
from tests.support.helpers import (
    SimulatedCrash,
    crash,
    list_data_files,
    recorded_writes,
    collect_row_counts,
    get_shuffled_columns,
    unreadable,
    collect_sorted_values,
    write_csv,
)
from tests.support.tables import at

JANUARY = date(2025, 1, 5)
FEBRUARY = date(2025, 2, 5)
MARCH = date(2025, 3, 5)
SCHEMA = "key string, day date, value int"


@pytest.fixture(params=["day", "month"])
def table(spark, tmp_path, request):
    target_table = Table(
        spark, str(tmp_path / "a table"), "day", request.param, marked=["value"]
    )
    rows = [("a", JANUARY, 1), ("b", FEBRUARY, 2), ("b", FEBRUARY, 3), (None, None, 4)]
    target_table.overwrite(create_small_df(spark, rows, SCHEMA))
    return target_table


def test_upsert_replaces_matching_keys_and_preserves_other_partitions(
    spark, table, tmp_path
):
    january_files = {name for name in list_data_files(table.path) if "2025-01" in name}
    updates = [("b", FEBRUARY, 5), (None, None, 6), ("c", MARCH, 7), ("c", MARCH, 8)]
    for _ in range(2):
        table.upsert(
            create_small_df(spark, updates, SCHEMA), ["key", "day"], key_fixes_date=True
        )
        assert collect_row_counts(table.read()) == Counter(
            [("a", JANUARY, 1), *updates]
        )
    assert january_files and january_files < list_data_files(table.path)
    assert not list((tmp_path / "a table" / "staged").iterdir())


def test_upsert_moves_and_deletes_keys_across_partitions(spark, table):
    delete_keys_df = create_small_df(spark, [("a",)], "key string")
    table.upsert(
        create_small_df(spark, [("b", MARCH, 5)], SCHEMA),
        ["key"],
        remove=delete_keys_df,
    )
    assert collect_sorted_values(table.read(), "value") == [4, 5]


def test_schema_evolution_adds_new_columns_and_keeps_existing_ones(spark, table):
    table.upsert(
        create_small_df(
            spark, [(True, MARCH, "c")], "flag boolean, day date, key string"
        ),
        ["key"],
    )
    result_df = Table(spark, table.path).read()
    assert result_df.columns == ["key", "day", "value", "flag"]
    assert collect_row_counts(
        result_df.filter("key IN ('a', 'c')"), "value", "flag"
    ) == Counter([(1, None), (None, True)])


def test_append_rejects_column_type_change(spark, table):
    with pytest.raises(TypeError, match="value"):
        table.append(
            create_small_df(
                spark, [("c", MARCH, 1.5)], "key string, day date, value double"
            )
        )
    assert table.read().count() == 4


def test_read_by_period_prunes_partitions(table):
    pruned_df = table.read(table.periods_between(FEBRUARY, MARCH))
    assert collect_sorted_values(pruned_df, "value") == [2, 3, 4]
    assert not any("2025-01" in name for name in pruned_df.inputFiles())


def test_interrupted_commit_blocks_reads_until_recovered(spark, table, monkeypatch):
    monkeypatch.setattr(table, "_move_segments", crash)
    with pytest.raises(SimulatedCrash):
        table.upsert(
            create_small_df(spark, [("b", FEBRUARY, 5), ("c", MARCH, 9)], SCHEMA),
            ["key"],
            change_id="x",
        )

    reopened_table = Table(spark, table.path, "day")
    with pytest.raises(TableNotReadyError):
        reopened_table.read()
    assert reopened_table.high_water_mark("value") == 9
    assert collect_sorted_values(reopened_table.read(), "value") == [1, 4, 5, 9]
    assert reopened_table.last_change_id() == "x"


@pytest.mark.parametrize("moves", range(3))
def test_commit_recovers_from_crash_between_directory_moves(
    spark, table, monkeypatch, moves
):
    move_folders = Files.move_folders
    allowed_moves = iter(range(moves))

    def move_and_crash(files, source, target, names):
        for name in names:
            if next(allowed_moves, None) is None:
                crash()
            move_folders(files, source, target, [name])

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Files, "move_folders", move_and_crash)
        table.upsert(
            create_small_df(spark, [("c", JANUARY, 5), ("d", MARCH, 6)], SCHEMA),
            ["key"],
        )
    table.append(create_small_df(spark, [("e", MARCH, 7)], SCHEMA))
    assert collect_sorted_values(table.read(), "value") == [1, 2, 3, 4, 5, 6, 7]


def test_move_folders_completes_partial_move(spark, tmp_path):
    for name in ("from/a/2", "to/a/1"):
        write_csv(tmp_path / name, name)
    Files(spark).move_folders(
        str(tmp_path / "from"), str(tmp_path / "to"), ["a", "gone"]
    )
    assert Files(spark).names(str(tmp_path / "to" / "a")) == ["1", "2"]


def test_high_water_mark_avoids_scans_and_decreases_when_max_row_is_replaced(
    spark, table
):
    table.append(create_small_df(spark, [("c", MARCH, 9)], SCHEMA))
    with unreadable(table.path, "2025", "undated"):
        assert Table(spark, table.path).high_water_mark("value") == 9
    with unreadable(table.path, "2025-01", "2025-02"):
        assert collect_sorted_values(table.read_above("value", 3), "value") == [4, 9]
    assert collect_sorted_values(table.read_above("value", 3, or_at=True), "value") == [
        3,
        4,
        9,
    ]
    table.upsert(create_small_df(spark, [("c", MARCH, 0)], SCHEMA), ["key"])
    assert table.high_water_mark("value") == 4


def test_upsert_evaluates_input_once_and_moves_staged_files(
    spark, table, tmp_path, monkeypatch
):
    evaluations = spark.sparkContext.accumulator(0)
    staged_inodes = set()
    recover = table.recover

    def count_evaluation(value):
        evaluations.add(1)
        return value

    def record_inodes_and_recover():
        staged_inodes.update(
            file.stat().st_ino for file in tmp_path.glob("*/staged/**/*.parquet")
        )
        return recover()

    monkeypatch.setattr(table, "recover", record_inodes_and_recover)
    updates_df = spark.range(1).select(
        lit("b"), lit(FEBRUARY), udf(count_evaluation, "int")("id")
    )
    table.upsert(updates_df.toDF("key", "day", "value"), ["key"])
    assert evaluations.value == 1
    assert staged_inodes == {
        file.stat().st_ino for file in tmp_path.glob("*/data/*-02-*/*.parquet")
    }


def test_upsert_performs_single_write_to_staging(spark, table):
    with recorded_writes() as writes:
        table.upsert(
            create_small_df(spark, [("c", JANUARY, 5), ("b", MARCH, 6)], SCHEMA),
            ["key"],
        )
    assert [path.startswith(f"{table.path}/staged/") for path in writes] == [True]
    assert collect_sorted_values(table.read(), "value") == [1, 4, 5, 6]


def test_published_table_changes_are_visible_to_other_sessions(spark, table):
    table.sql_name, reader_session = f"by_{table.grain()}.things", spark.newSession()
    table.publish()
    assert collect_sorted_values(reader_session.table(table.sql_name), "value") == [
        1,
        2,
        3,
        4,
    ]
    table.upsert(create_small_df(spark, [("b", FEBRUARY, 5)], SCHEMA), ["key"])
    table.append(
        create_small_df(spark, [("c", JANUARY, 6, True)], f"{SCHEMA}, flag boolean")
    )
    assert collect_sorted_values(reader_session.table(table.sql_name), "value") == [
        1,
        4,
        5,
        6,
    ]
    assert "flag" in spark.newSession().table(table.sql_name).columns

    conflicting_table = Table(spark, f"{table.path} too")
    conflicting_table.sql_name = table.sql_name
    with pytest.raises(ValueError, match="another table"):
        conflicting_table.overwrite(spark.range(1))


def test_published_totals_avoid_one_task_per_daily_partition(spark, tmp_path):
    daily_table = Table(spark, str(tmp_path / "days"), "day")
    daily_table.sql_name = "many.days"
    daily_table.overwrite(spark.range(150).selectExpr("date'2025-01-01' + int(id) day"))
    totals_table = Table(spark.newSession(), str(tmp_path))
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    write_published_totals(totals_table, {"gold.days": daily_table.sql_name})
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < 150
    assert collect_row_counts(totals_table.read(), "kind", "n_rows") == Counter(
        [("table", 150)]
    )


@pytest.mark.parametrize("day_of_row", ["id div 100", "id % 12"])
def test_writes_one_file_per_day_regardless_of_input_order(
    spark, tmp_path, monkeypatch, day_of_row
):
    monkeypatch.setattr(table_module, "CHECK_ORDER_FROM_BYTES", 0)
    df = spark.range(1200, numPartitions=4).selectExpr(
        f"date'2025-01-01' + int({day_of_row}) day"
    )
    Table(spark, str(tmp_path), "day", "day").overwrite(df, from_scan=True)
    assert len(list_data_files(tmp_path)) == 12


def test_date_sorted_input_is_not_shuffled_when_tasks_span_multiple_days(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "CHECK_ORDER_FROM_BYTES", 0)
    df = spark.range(400, numPartitions=2).selectExpr(
        "date'2025-01-01' + int(id div 10) day"
    )
    with recorded_writes() as writes:
        Table(spark, str(tmp_path), "day").overwrite(df, from_scan=True)
    assert [get_shuffled_columns(written_df) for written_df in writes.values()] == [
        set()
    ]
    assert len(list_data_files(tmp_path)) == 40
    assert collect_row_counts(Table(spark, str(tmp_path)).read()) == collect_row_counts(
        df
    )


def test_failed_write_leaves_table_unchanged(spark, table):
    valid_df = create_small_df(spark, [("b", FEBRUARY, 5)], SCHEMA)
    failing_df = valid_df.withColumn("value", raise_error("no good").cast("int"))
    for write in (table.append, table.overwrite, lambda df: table.upsert(df, ["key"])):
        with pytest.raises(PySparkException, match="no good"):
            write(failing_df)
    assert collect_sorted_values(table.read(), "value") == [1, 2, 3, 4]


def test_overwrite_from_same_table_can_change_schema(table):
    table.overwrite(table.read().filter("value > 2").drop("key"))
    assert collect_row_counts(table.read()) == Counter([(FEBRUARY, 3), (None, 4)])


def test_overwrite_rejects_directory_with_unrelated_data(spark, tmp_path):
    unrelated_file = write_csv(tmp_path / "data" / "theirs.csv", "keep me")
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path)).overwrite(spark.range(1))
    assert Files(spark).exists(unrelated_file)


def test_append_rejects_unrecognized_partition_layout(table, tmp_path):
    df = table.read()
    (tmp_path / "a table" / "data" / "period=2025-01-01").mkdir()
    with pytest.raises(ValueError, match="no segment"):
        table.append(df)


def test_write_to_partitioned_table_requires_date_column(spark, table):
    with pytest.raises(ValueError, match="dated_by"):
        Table(spark, table.path).append(table.read())


def test_missing_and_empty_tables_have_no_high_water_mark(spark, tmp_path):
    target_table = Table(spark, str(tmp_path), "day")
    assert not target_table.exists() and target_table.high_water_mark("value") is None
    target_table.overwrite(create_small_df(spark, [], SCHEMA))
    assert target_table.exists() and target_table.high_water_mark("value") is None
    assert target_table.read().columns == ["key", "day", "value"]


def test_timestamps_round_trip_with_parquet_statistics(spark, tmp_path):
    target_table = Table(spark, str(tmp_path))
    timestamp = at("2025-04-06T01:30:00.000001")
    target_table.overwrite(create_small_df(spark, [(timestamp,)], "loaded timestamp"))
    assert target_table.high_water_mark("loaded") == timestamp
    (file,) = list_data_files(tmp_path)
    footer = pq.read_metadata(tmp_path / "data" / file)
    assert footer.row_group(0).column(0).statistics.max == timestamp


def test_md5_keys_compress_to_near_their_16_byte_binary_size(spark, tmp_path):
    keys_df = spark.range(20_000, numPartitions=1).selectExpr("md5(string(id)) key")
    Table(spark, str(tmp_path)).overwrite(keys_df)
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 20 * 20_000
    )


def test_partition_grain_defaults_to_day_and_is_preserved_on_reopen(
    spark, table, tmp_path
):
    new_table = Table(spark, str(tmp_path / "fresh"), "day")
    reopened_table = Table(spark, table.path, "day")
    original_periods = table.periods()
    for target_table in (new_table, reopened_table):
        target_table.overwrite(table.read())
    assert new_table.periods() == {"2025-01-05", "2025-02-05", "undated"}
    assert reopened_table.periods() == original_periods


def test_releasing_scratch_removes_leftover_directories(spark):
    with releasing_scratch():
        scratch = ScratchDir(spark, "test")
        scratch.save(spark.range(1))
    assert not Files(spark).exists(scratch.path)


def test_scratch_dir_is_under_checkpoint_root_and_removed_on_exit(spark):
    with ScratchDir(spark, "test") as scratch:
        saved_df, count = scratch.save_counting(spark.range(10), col("id") < 3)
        assert (saved_df.count(), count) == (10, 3)
        assert scratch.path.startswith(checkpoint_root(spark)) and Files(spark).names(
            scratch.path
        )
    assert not Files(spark).names(scratch.path)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
