"""Tests for column functions against hand-computed results. Malformed inputs are synthetic."""

from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql.functions import array, col, struct

from lotline.functions.address import split_address
from lotline.functions.area import acres_to_square_feet
from lotline.functions.flags import embedded_flag, parse_flag
from lotline.functions.keys import surrogate_key
from lotline.functions.numbers import float_to_text, parse_decimal, parse_integer
from lotline.functions.text import blank_to_null, fold_case_and_spaces
from lotline.functions.times import (
    parse_date,
    parse_epoch_millis,
    parse_timestamp,
    utc_date,
)
from lotline.schemas import AMOUNT, LOT_AREA
from lotline.session import create_small_df
from tests.support.helpers import get_physical_plan
from tests.support.tables import at


def assert_cases(spark, column_func, cases, schema="given string"):
    """Assert that ``column_func`` maps each input key in ``cases`` to its expected value."""
    input_df = create_small_df(
        spark, [k if isinstance(k, tuple) else (k,) for k in cases], schema
    )
    results = (
        input_df.select(column_func(*map(col, input_df.columns)))
        .toArrow()
        .column(0)
        .to_pylist()
    )
    assert dict(zip(cases, results, strict=True)) == cases


def test_trims_only_ascii_spaces(spark):
    assert_cases(
        spark,
        blank_to_null,
        {" a b ": "a b", "  ": None, None: None, "\ta\xa0": "\ta\xa0"},
    )
    assert_cases(
        spark, fold_case_and_spaces, {" 1  ÉLM   St ": "1 élm st", "a\t\tb": "a\t\tb"}
    )


def test_parse_decimal(spark):
    valid_cases = {
        "1,250,000": "1250000",
        " -5,000 ": "-5000",
        ", 7": "7",
        "+.5": "0.5",
        "7.": "7",
        "4.5e5": "450000",
        "1E+0002": "100",
        "0.005": "0.01",
        "-0.005": "-0.01",
        "0.004" + "9" * 60: "0",
        "0" * 60 + "1": "1",
        "9999999999999999.99": "9999999999999999.99",
        "0e50": "0",
        "0.0e99999999999": "0",
        "1e-99999999": "0",
    }
    invalid_inputs = [
        None,
        "",
        ".",
        "e5",
        "$5",
        "3+",
        "NaN",
        "1 0",
        "5\n",
        "\t5",
        "٣",
        "5d",
        "1e16",
    ]
    invalid_inputs += ["9999999999999999.995", "1e99999999"]
    cases = {
        text: Decimal(value) for text, value in valid_cases.items()
    } | dict.fromkeys(invalid_inputs)
    assert_cases(spark, partial(parse_decimal, decimal_type=AMOUNT), cases)


def test_parse_integer_accepts_only_whole_numbers(spark):
    valid_cases = {
        "1,024": 1024,
        "3.0": 3,
        "1.5e1": 15,
        "30e-1": 3,
        "-0.0": 0,
        "-2147483648": -(2**31),
    }
    invalid_inputs = [
        "3.5",
        "0.1",
        "9.99",
        "3." + "0" * 50 + "1",
        "1e-99999",
        "2147483648",
        "",
        "x",
        None,
    ]
    assert_cases(spark, parse_integer, valid_cases | dict.fromkeys(invalid_inputs))


def test_float_to_text_uses_plain_decimal_notation(spark):
    cases = {
        89101.0: "89101",
        1.7e12: "1700000000000",
        0.1: "0.1",
        0.0: "0",
        float("inf"): None,
    }
    assert_cases(spark, float_to_text, cases, "given double")


def test_parse_date(spark):
    valid_cases = {"20260207": date(2026, 2, 7), " 2024-02-29 ": date(2024, 2, 29)}
    invalid_inputs = [
        "20260230",
        "2026-0207",
        "2026-2-7",
        "2026-02",
        "00000101",
        "2026-02-07T00",
        "",
        None,
    ]
    assert_cases(
        spark, parse_date, valid_cases | dict.fromkeys([*invalid_inputs, "02/07/2026"])
    )
    parse_with_us_format = partial(parse_date, other_formats=["MM/dd/yyyy"])
    assert_cases(
        spark,
        parse_with_us_format,
        valid_cases | {"02/07/2026": date(2026, 2, 7)} | dict.fromkeys(invalid_inputs),
    )


def test_parse_timestamp_defaults_to_utc(spark):
    valid_cases = {
        "2026-02-07": at("2026-02-07T00:00"),
        " 2026-02-07 23:06:00 ": at("2026-02-07T23:06"),
        "2026-02-07T23:06:00-08:00": at("2026-02-08T07:06"),
        "2026-02-07T23:06:00.123456999999Z": at("2026-02-07T23:06:00.123456"),
    }
    invalid_inputs = [
        "2026-02-07T23:06",
        "2026-02-07T24:00:00",
        "2026-02-07T23:59:60",
        "2026-02-07Z",
    ]
    invalid_inputs += [
        "2026-02-30",
        "2026-02-07T23:06:00+25:00",
        "2026-02-07T23:06:00 UTC",
        "now",
        None,
    ]
    assert_cases(spark, parse_timestamp, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_epoch_millis(spark):
    valid_cases = {
        " 1770505560000 ": at("2026-02-07T23:06"),
        "1500.5": at("1970-01-01T00:00:01.5005"),
        "0" * 30 + "1.23499": at("1970-01-01T00:00:00.001234"),
        "253402300799999.9999": at("9999-12-31T23:59:59.999999"),
    }
    invalid_inputs = [
        "253402300800000",
        "9" * 40,
        "-1",
        "+1",
        "1e3",
        "1,000",
        "1.",
        ".5",
        "",
        None,
    ]
    assert_cases(spark, parse_epoch_millis, valid_cases | dict.fromkeys(invalid_inputs))


def test_parser_fast_paths_handle_simple_formats_and_boundary_values(spark):
    input_df = spark.range(1).selectExpr("string(id) given")
    for parse in (parse_integer, parse_date, parse_epoch_millis):
        first_branch = get_physical_plan(
            input_df.select(parse(col("given")).alias("read"))
        ).split("WHEN")[1]
        assert "THEN" in first_branch and "regexp_" not in first_branch

    integer_cases = {
        "999999999": 999_999_999,
        "1000000000": 10**9,
        "-007.00": -7,
        "7.": 7,
    }
    assert_cases(
        spark,
        parse_integer,
        integer_cases | dict.fromkeys(["7.01", "9999999999", "7\n", "-"]),
    )
    epoch_cases = {
        "9" * 14: at("5138-11-16T09:46:39.999"),
        "1" + "0" * 14: at("5138-11-16T09:46:40"),
    }
    assert_cases(
        spark, parse_epoch_millis, epoch_cases | dict.fromkeys(["9" * 15, "7\n"])
    )


def test_extracts_utc_date_from_timestamp(spark):
    timestamps = map(
        at, ["2025-03-01T00:00", "2025-02-28T23:59:59.999999", "1969-12-31T23:59"]
    )
    assert_cases(
        spark, utc_date, {ts: ts.date() for ts in timestamps}, "given timestamp"
    )


def test_parses_standalone_and_embedded_flags(spark):
    assert_cases(
        spark,
        parse_flag,
        {"YES": True, " 1 ": True, "f": False, "on": None, "1.0": None},
    )
    subtype_cases = {
        "{'is_FSBA': True}": True,
        "{'is_FSBA': None}": False,
        "is_fsba=no;is_fsba=yes": True,
        "is_fsba: maybe": None,
        "{}": None,
    }
    assert_cases(spark, partial(embedded_flag, key="is_fsba"), subtype_cases)


def test_addresses_are_split_by_position(spark):
    cases = {
        " 1 Main St, Elm, ZK 00272 ": ["1 Main St", "Elm", "ZK", "00272"],
        "6 Oak Ave, Unit 2, Port Elm, ZK 00272": ["6 Oak Ave", "Unit 2", "Port", "Elm"],
        "7 Oak Ave, , ZK  00272": ["7 Oak Ave", "", "ZK", None],
        "8 Oak Ave,Elm,ZK": ["8 Oak Ave,Elm,ZK", None, None, None],
        "": ["", None, None, None],
        None: [None] * 4,
    }
    assert_cases(spark, lambda address: array(*split_address(address)), cases)


def test_converts_acres_to_square_feet(spark):
    def make_area(value, unit):
        return {"value": value and Decimal(value), "unit": unit}

    def convert(value, unit):
        converted = acres_to_square_feet(value, unit)
        return struct(converted.value.alias("value"), converted.unit.alias("unit"))

    cases = {
        (Decimal("0.25"), "Acres"): make_area("10890", "sqft"),
        (Decimal("0.000125"), "acre"): make_area("5.45", "sqft"),
        (Decimal("1e13"), "acres"): make_area(None, "sqft"),
        (Decimal(500), None): make_area("500", "sqft"),
        (Decimal(90), "SQM"): make_area("90", "SQM"),
        (None, "acres"): make_area(None, "sqft"),
    }
    assert_cases(spark, convert, cases, f"size {LOT_AREA}, unit string")


def test_surrogate_keys_are_stable(spark):
    cases = {
        ("101", date(2026, 2, 7)): "ef3b4080236e9a4ff192171f12bc6be6",
        (None, date(2026, 2, 7)): "2a830a900da2509bf9572f44ff990db0",
    }
    assert_cases(spark, surrogate_key, cases, "id string, day date")
