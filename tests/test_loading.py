"""Tests for CSV parsing and landing zone ingestion, using synthetic valid and malformed files."""

import csv
import gzip
import random
from collections import Counter
from datetime import date, datetime

import pytest

from lotline.plans.landing import FileAudit, LandingZone
from lotline.session import setting
from lotline.sources import deliveries as reader
from lotline.sources.deliveries import (
    CsvFormat,
    SourceFile,
    resolve_source_files,
    scan_source_files,
)
from lotline.sources.files import Files
from tests.support.helpers import (
    SimulatedCrash,
    crash,
    list_data_files,
    get_physical_plan,
    collect_row_counts,
    collect_sorted_values,
    write_csv,
)
from tests.support.tables import at

HEADER = "property_id,extracted_at,price,address"
CLOCK = at("2025-08-01T23:30")


def scan(spark, scratch, files, csv_format=CsvFormat()):
    return scan_source_files(
        spark, resolve_source_files(spark, files, CLOCK), scratch, csv_format
    )


def collect_ordered(df, order_by, *columns):
    return [tuple(row) for row in df.orderBy(order_by).select(*columns).collect()]


def test_fields_are_mapped_by_per_file_header(spark, scratch, tmp_path):
    write_csv(
        tmp_path / "a [1] 50%.csv",
        HEADER,
        '007, t ,"1,000","a ""b""\n\nc"',
        "",
        "2",
        'NA,"None", NA,""',
    )
    write_csv(
        tmp_path / "b.csv",
        "\ufeffprice,City,snapshot_date,extracted_at,property_id",
        "5,x,y,t,#3",
        line_end="\r\n",
    )
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n4,t,6,no line end".encode())
    )

    result = scan(spark, scratch, str(tmp_path))
    assert collect_ordered(result.records, "position", *HEADER.split(","), "city") == [
        ("007", " t ", "1,000", 'a "b"\n\nc', None),
        ("2", None, None, None, None),
        (None, None, " NA", None, None),
        ("#3", "t", "5", None, None),
        ("4", "t", "6", "no line end", None),
    ]
    assert set(collect_sorted_values(result.records, "snapshot_date")) == {"20250801"}
    assert result.problems.count() == 0


def test_malformed_files_and_records_are_rejected_with_reason(spark, scratch, tmp_path):
    write_csv(tmp_path / "1.csv", HEADER, '1,t,5,"two\nlines"', "2,t,5,a,", "3,t,5,a")
    write_csv(tmp_path / "2.csv", "property_id,Extracted_At,price", "4,t,5")
    write_csv(tmp_path / "3.csv", HEADER, '5,t,5,"open', "6,t,5,a")
    write_csv(tmp_path / "4.csv")
    write_csv(tmp_path / "5.csv", HEADER)

    result = scan(spark, scratch, str(tmp_path))
    assert collect_sorted_values(result.records, "property_id") == ["1", "3"]
    assert collect_ordered(
        result.problems, "file_id", "file_id", "line_number", "reason", "csv_text"
    ) == [
        (1, 4, "more fields than the header has", "2,t,5,a,"),
        (2, 1, "header lacks extracted_at", "property_id,Extracted_At,price"),
        (3, 1, "a quote is never closed", HEADER),
        (4, 1, "header lacks property_id, extracted_at, price", ""),
    ]


@pytest.mark.parametrize("split_bytes", [300, 1_000_000])
def test_records_are_parsed_across_split_boundaries(
    spark, scratch, tmp_path, split_bytes
):
    rng = random.Random(2)
    alphabet = [
        '"',
        '"',
        ",",
        "\n",
        "\r\n",
        "\r",
        " ",
        "\\",
        "#",
        "é",
        "𝒳",
        "a",
        "\t",
        "'",
    ]
    records = [
        tuple(
            "".join(rng.choices(alphabet, k=rng.choice([0, 1, 2, 5, 20]))) or None
            for _ in range(4)
        )
        for _ in range(300)
    ]
    records[100] = ("a", "b", "c", "longer than a split\n" * 50)
    with open(tmp_path / "big.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([HEADER.split(","), *records])

    with setting(spark, "spark.sql.files.maxPartitionBytes", str(split_bytes)):
        result = scan(spark, scratch, str(tmp_path))
    assert collect_ordered(result.records, "position", *HEADER.split(",")) == records


def test_scan_tolerates_cache_loss_and_split_size_change(
    spark, scratch, tmp_path, monkeypatch
):
    second_pass = reader._parsed
    split_size_key = "spark.sql.files.maxPartitionBytes"

    def parse_after_executor_loss(*args):
        cached_rdds = list(spark.sparkContext._jsc.getPersistentRDDs().values())
        assert cached_rdds
        for rdd in cached_rdds:
            rdd.unpersist(True)
        spark.conf.set(split_size_key, "170")
        return second_pass(*args)

    monkeypatch.setattr(reader, "_parsed", parse_after_executor_loss)
    write_csv(
        tmp_path / "a.csv", HEADER, *(f'{n},t,5,"two\nlines"' for n in range(100))
    )
    with setting(spark, split_size_key, "300"):
        result = scan(spark, scratch, str(tmp_path))
    expected = [(str(n), "two\nlines") for n in range(100)]
    assert (
        collect_ordered(result.records, "position", "property_id", "address")
        == expected
    )


def test_only_zero_length_records_are_skipped(spark, scratch, tmp_path):
    write_csv(tmp_path / "a.csv", HEADER, "", " ", "\t", '""', ",", "\0x", HEADER)
    actual = collect_ordered(
        scan(spark, scratch, str(tmp_path)).records, "position", "property_id"
    )
    assert actual == [(" ",), ("\t",), (None,), (None,), ("\0x",), ("property_id",)]


@pytest.mark.parametrize("split_bytes", [9, 1_000_000])
def test_only_leading_quote_starts_quoted_field(spark, tmp_path, split_bytes):
    input_dir = tmp_path / "drops"
    landing = LandingZone(spark, str(tmp_path / "raw"))
    write_csv(input_dir / "a.csv", HEADER, '1,tiles 12",5,a', "2,t,5,b", '3,t,5,"c"d"')
    write_csv(
        input_dir / "b.csv", HEADER, '4,t,5,12"', '5,t,5,"e\n"', '6,t,5,7"', "7,t,5,f"
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", str(split_bytes)):
        audits = landing.load(str(input_dir), CLOCK)
    assert [(audit.rows_read, audit.rows_inserted) for audit in audits] == [
        (3, 3),
        (4, 4),
    ]
    addresses = [
        address
        for (address,) in collect_ordered(landing.listings.read(), "row_id", "address")
    ]
    assert addresses == ["a", "b", 'cd"', '12"', "e\n", '7"', "f"]


def test_random_quoting_matches_python_csv_module(spark, scratch, tmp_path):
    body = "".join(random.Random(5).choices('""a,\n\n', k=3000)) + 'a"\n'
    write_csv(tmp_path / "a.csv", HEADER, body)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "200"):
        result = scan(spark, scratch, str(tmp_path))
    records = [
        record for record in csv.reader(body.splitlines(keepends=True)) if record
    ]
    valid_records = [
        tuple(cell or None for cell in [*r, "", "", ""][:4])
        for r in records
        if len(r) <= 4
    ]
    assert (
        collect_ordered(result.records, "position", *HEADER.split(",")) == valid_records
    )
    assert result.problems.count() == len(records) - len(valid_records)


def test_scan_handles_wide_header_cr_line_endings_and_multipart_file(
    spark, scratch, tmp_path
):
    unknown_columns = "".join(f"unknown_{i}," for i in range(100_000))
    wide_path = write_csv(
        tmp_path / "a", unknown_columns + HEADER, "," * 100_000 + "1,t,5,wide"
    )
    cr_path = write_csv(
        tmp_path / "b", HEADER, "2,t,5,old", "3,t,5,older", line_end="\r"
    )
    first_part = write_csv(tmp_path / "d", HEADER, '4,t,5,"in')
    remaining_parts = [write_csv(tmp_path / "c", 'parts"', "5,t,5,last")]
    files = [
        SourceFile(wide_path, 1),
        SourceFile(cr_path, 2),
        SourceFile(first_part, 3, continued_in=remaining_parts),
    ]
    actual = collect_ordered(
        scan(spark, scratch, files).records, "position", "file_id", "address"
    )
    assert actual == [
        (1, "wide"),
        (2, "old"),
        (2, "older"),
        (3, "in\nparts"),
        (3, "last"),
    ]


def test_single_line_records_are_not_shuffled(spark, scratch, tmp_path, monkeypatch):
    plans, original_save = [], scratch.save
    monkeypatch.setattr(
        scratch,
        "save",
        lambda df: plans.append(get_physical_plan(df)) or original_save(df),
    )
    scan(spark, scratch, write_csv(tmp_path / "a.csv", HEADER, '1,t,5,"a, b"'))
    assert len(plans) == 1 and "partitioning" not in plans[0]


def test_keep_unknown_preserves_columns_with_arbitrary_names(spark, scratch, tmp_path):
    write_csv(
        tmp_path / "a",
        f"{HEADER},City,city,a.b `c`,file_id,,row_id",
        "1,t,5,,A,B,C,D,E,F",
    )
    records_df = scan(
        spark, scratch, str(tmp_path), CsvFormat(keep_unknown=True)
    ).records
    row = records_df.first()
    unknown_values = {
        name: row[column]
        for column, name in reader.get_unknown_columns(records_df).items()
    }
    assert (unknown_values, row.city) == (
        {"City": "A", "a.b `c`": "C", "file_id": "D"},
        "B",
    )


def test_scan_applies_custom_renames_and_null_markers(spark, scratch, tmp_path):
    write_csv(tmp_path / "a.csv", 'listingId,extracted_at,"price"', "NA,t,-")
    custom_format = CsvFormat(null_markers=["-"], renames={"listingId": "property_id"})
    records_df = scan(spark, scratch, str(tmp_path), custom_format).records
    assert collect_row_counts(records_df, "property_id", "price") == Counter(
        [("NA", None)]
    )


def test_load_deduplicates_scrapes_keeping_first_record(spark, tmp_path):
    landing = LandingZone(spark, str(tmp_path / "raw"))
    first_path = write_csv(
        tmp_path / "z.csv",
        HEADER,
        "1,2025-07-01,100,first",
        "1,2025-07-01,100.0,second",
        ",,,third",
    )
    second_path = write_csv(
        tmp_path / "a.csv",
        HEADER,
        '1,2025-07-01,"1,00",fourth',
        ",,junk,fifth",
        " 1,2025-07-01,100,sixth",
        ",,,,",
    )
    source_files = [
        SourceFile(second_path, 1, "a", at("2025-08-02T00:00")),
        SourceFile(first_path, 2, "z"),
    ]

    assert landing.load(source_files, CLOCK) == [
        FileAudit(
            2,
            "z",
            "loaded",
            rows_read=3,
            rows_malformed=0,
            rows_inserted=2,
            rows_skipped=1,
        ),
        FileAudit(
            1,
            "a",
            "loaded",
            rows_read=4,
            rows_malformed=1,
            rows_inserted=1,
            rows_skipped=2,
        ),
    ]
    stored_rows = collect_ordered(
        landing.listings.read(), "row_id", "address", "snapshot_date", "source_file"
    )
    assert stored_rows == [
        ("first", "20250801", "z"),
        ("third", "20250801", "z"),
        ("sixth", "20250802", "a"),
    ]

    files_before = list_data_files(landing.listings.path)
    replay_audits = landing.load(source_files, at("2026-01-01T00:00"))
    assert [audit.rows_inserted for audit in replay_audits] == [0, 0]
    assert list_data_files(landing.listings.path) == files_before
    assert landing.quarantine.read().count() == 1


def test_incremental_load_appends_above_existing_row_ids(spark, tmp_path):
    external_max_ids = iter([None, 1000])
    landing = LandingZone(
        spark, str(tmp_path / "raw"), ids_taken=lambda: next(external_max_ids)
    )
    landing.load(write_csv(tmp_path / "a.csv", HEADER, "1,2025-07-01,5,old"), CLOCK)
    files_before = list_data_files(landing.listings.path)

    path = write_csv(
        tmp_path / "b.csv",
        HEADER,
        "1,2025-07-02,5,new",
        "1,2025-07-01,5,again",
        "1,2025-07-01,4,cut",
    )
    landing.load([SourceFile(path, 1, snapshot_date=date(2025, 7, 2))], CLOCK)
    appended_df = landing.listings.read().filter("row_id > 1000")
    assert collect_ordered(appended_df, "row_id", "address", "snapshot_date") == [
        ("new", "2025-07-02"),
        ("cut", "2025-07-02"),
    ]
    assert files_before < list_data_files(landing.listings.path)


def test_retry_completes_interrupted_load(spark, tmp_path, monkeypatch):
    landing = LandingZone(spark, str(tmp_path / "raw"))
    landing.load(write_csv(tmp_path / "a.csv", HEADER, "1,t,5"), CLOCK)
    second_path = write_csv(tmp_path / "b.csv", HEADER, "2,t,5", "3,t,5,too,long")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Files, "move_folders", crash)
        landing.load(second_path, CLOCK)

    landing.load(second_path, CLOCK)
    assert collect_sorted_values(landing.listings.read(), "property_id") == ["1", "2"]
    assert landing.quarantine.read().count() == 1


def test_load_rejects_missing_or_ambiguous_arguments(spark, tmp_path):
    landing = LandingZone(spark, str(tmp_path / "raw"))
    path = write_csv(tmp_path / "a.csv", HEADER)
    for files, clock, expected_error in [
        (None, CLOCK, "needs files"),
        (path, None, "needs clock"),
        (path, datetime(2025, 1, 1), "time zone"),
        ([SourceFile(path, 1), SourceFile(path, 2)], CLOCK, "differ in path"),
    ]:
        with pytest.raises(ValueError, match=expected_error):
            landing.load(files, clock)
    with pytest.raises(FileNotFoundError):
        landing.load(str(tmp_path / "nothing"), CLOCK)
    with pytest.raises(ValueError, match="needs a path"):
        LandingZone(spark, "")
    assert not landing.listings.exists()
