"""Builders for test input tables. All IDs, locations and values are synthetic."""

import hashlib
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lotline.functions.keys import NULL_KEY_PLACEHOLDER
from lotline.schemas import (
    AMOUNT,
    COORDINATE,
    FLAGS,
    HISTORY_TYPES,
    LISTING_FIELDS,
    LISTING_STATUSES,
    LOT_AREA,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    AMOUNT: pa.decimal128(18, 2),
    LOT_AREA: pa.decimal128(24, 10),
    COORDINATE: pa.decimal128(12, 8),
}
_LEGACY_INTEGERS = "price price_change rent_estimate value_estimate days_listed".split()
_LEGACY_FLOATS = (
    "bedrooms bathrooms living_area lot_area_value latitude longitude".split()
)
_LEGACY_STRINGS = (
    "property_id etl_run_id lot_area_unit property_type listing_status listing_sub_type "
    "street_address city state zip_code country contingent_type"
).split()
_LEGACY_FLAGS = "has_3d_model has_image has_video coming_soon".split()

_COLUMNS = {
    "listing_history": HISTORY_TYPES,
    "raw_listings": {
        "row_id": "bigint",
        **dict.fromkeys(LISTING_FIELDS, "string"),
        "ingested_time": "timestamp",
        "snapshot_date": "string",
        "source_file": "string",
    },
    "legacy_snapshots": {
        **dict.fromkeys(_LEGACY_STRINGS, "string"),
        **dict.fromkeys([*_LEGACY_INTEGERS, "date_price_changed"], "bigint"),
        **dict.fromkeys(_LEGACY_FLOATS, "double"),
        **dict.fromkeys(_LEGACY_FLAGS, "boolean"),
        "snapshot_date": "date",
        "extracted_at": "timestamp",
        "loaded_at": "timestamp",
    },
    "district_rules": {"keyword": "string", "district": "string", "priority": "int"},
    "feed_files": {
        "file_id": "bigint",
        "file_key": "string",
        "loaded_at": "timestamp",
        "header_line": "string",
    },
    "feed_records": {"record_id": "bigint", "file_id": "bigint", "csv_text": "string"},
}


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_property_day_key(property_id: str | None, day: date | None) -> str:
    """Compute the surrogate key for a property and snapshot date without Spark."""
    parts = (
        NULL_KEY_PLACEHOLDER if part is None else str(part)
        for part in (property_id, day)
    )
    return hashlib.md5("-".join(parts).encode()).hexdigest()


def make_snapshot(
    row_id: int, property_id: str | None, day: str | None, **values: object
) -> dict:
    """Build a history row, ingested at noon on its snapshot date unless overridden in ``values``."""
    snapshot_date = day and date.fromisoformat(day)
    return {
        "row_id": row_id,
        "property_id": property_id,
        "snapshot_date": snapshot_date,
        "ingested_time": at(f"{day or '2025-01-01'}T12:00"),
        "source_file_key": "a.csv",
        "property_sk": make_property_day_key(property_id, snapshot_date),
        **values,
    }


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with an input table's schema, filling missing fields with null."""
    column_types = _COLUMNS[table_name]
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in column_types.items()]
    )

    def coerce_value(column: str, value: object) -> object:
        is_decimal = column_types[column].startswith("decimal") and value is not None
        return Decimal(str(value)) if is_decimal else value

    return pa.Table.from_pylist(
        [{c: coerce_value(c, v) for c, v in row.items()} for row in rows], schema
    )


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with an input table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in _COLUMNS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


# Synthetic test values, deliberately malformed or ambiguous.
_IDS = [
    None,
    "",
    " 7",
    "7",
    "07",
    "é",
    "～",
    "𝒳",
    *(f"p{n}" for n in range(60)),
    *["hot"] * 34,
]
_DAYS = [
    None,
    *(
        date(2024, 2, 28) + timedelta(days)
        for days in (0, 1, 2, 32, 33, 200, 201, 230, 260, 290)
    ),
    *(
        date(2024, 12, 31) + timedelta(days)
        for days in (-1, 0, 1, 14, 15, 16, 28, 29, 45, 46, 59)
    ),
    *(
        date(2025, 3, 31) + timedelta(days)
        for days in (-14, -13, 0, 1, 14, 15, 16, 29, 30)
    ),
]
_STATUSES = [*["FOR_SALE", "FOR_SALE", "SOLD"] * 3, *LISTING_STATUSES, "sold", "", None]
_TYPES = ["CONDO"] * 6 + ["LOT", "Condo", "", None]
_PLACES = ["Elm", "Elm", "Elm", "elm", " Oak ", "", None]
_NUMBER_TEXTS = [
    *(
        None,
        "",
        " ",
        ",",
        "0",
        "3",
        "3.0",
        "3.5",
        " 1,250,000 ",
        "-5,000",
        "+.5",
        "7.",
        "4.5e5",
    ),
    *(
        "1E-3",
        "0.005",
        "-0.005",
        "$5",
        "3+",
        "NaN",
        "1 000",
        "5\t",
        "5\n",
        "٣",
        "2147483648",
    ),
    *("9999999999999999.99", "9999999999999999.995", "99999999999999"),
]
_EPOCH_TEXTS = [None, "1500.5", " 0 ", "1.2345", "-1", "1e3", "1.", "9" * 15]
_FLOATS = [
    None,
    float("nan"),
    float("inf"),
    0.0,
    3.0,
    2.5,
    1.005,
    0.1 + 0.2,
    1e-7,
    1e10,
    1e30,
]
_FLAG_TEXTS = [None, "", "TRUE", " y ", "0", "No", "on", "1.0", "t\t"]
_SUBTYPES = [
    *(None, "{}", "{'is_FSBA': True}", "is_fsba=None", '{"is_openHouse": 1}'),
    *("is_open_house: true", "is_fsba: no, IS_FSBA yes", "is_openhouse maybe"),
]
_ADDRESSES = [
    *(
        None,
        "",
        " ",
        "1 Elm St, Quay Side, ZK 00272",
        "6 Oak Ave, Unit 2, Port Elm, ZK 00272",
    ),
    *(
        "7 Oak Ave, , ZK  1",
        "8 Oak Ave,Elm,ZK",
        " 9 CÔTE Rd,  Elm , ZK ",
        "2 Mill\nRun, A\\B",
    ),
]
_RULES = [
    ("quay", "The Quays", 2),
    ("QUAY", "The Quays", 2),
    ("elm", "Elmwood", 2),
    ("elm", "Elm Park", 2),
    ("oak", None, 1),
    ("côte", "Côte", 0),
    ("mill_run", "Mill", None),
    ("2%run", "Runs", None),
    ("a\\b", "Backslash", None),
    ("never", "Never", 0),
    (None, "Nowhere", 0),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate tables from small pools of edge cases so ties and boundary values are common."""
    choice = random.Random(seed).choice

    def random_timestamp(day: date | None, hour_offsets: list[int]) -> datetime:
        midnight = datetime.combine(day or date(2025, 1, 15), time.min, UTC)
        return midnight + timedelta(
            hours=choice(hour_offsets), microseconds=choice([0, 0, 0, -1, 1])
        )

    def make_history_row(row_id: int) -> dict:
        # Some properties go off market early and appear only in the earliest snapshots.
        property_id, day = choice(
            [(choice(_IDS), choice(_DAYS))] * 9
            + [(f"gone{row_id % 20}", choice(_DAYS[:11]))]
        )
        latitude, longitude = choice(
            [
                (None, 1),
                (0, 0),
                (91, 0),
                (0, 179.999),
                (0, -179.999),
                (89.999, 0),
                (89.999, 180),
            ]
            + [(-0.001, 0.001), (0.001, 0.001), (0.001, -0.001), (0.002, 0.001)] * 4
        )
        return {
            "row_id": row_id,
            "property_id": property_id,
            "snapshot_date": day,
            "extracted_at": choice([None, *[random_timestamp(day, [0, 0, 12])] * 8]),
            "ingested_time": min(
                random_timestamp(day, [12, 12, 24, 48, 1000]), at("2025-04-30T12:00")
            ),
            "source_file_key": choice("ab"),
            "price": choice(
                [None, 0, -5, 1, "9999999999999999.99", *[95, 100, 105, 110, 200] * 5]
            ),
            "value_estimate": choice([None, 0, 100, 105, 110]),
            "rent_estimate": choice([None, 0, 1, 2]),
            "living_area": choice([None, 0, "0.01", *range(20, 400)]),
            "bedrooms": choice([None, 2, 3, 3]),
            "bathrooms": choice([None, 1, 1, 1.5]),
            "days_listed": choice([None, -1, 0, 9]),
            "property_type": choice(_TYPES),
            "listing_status": choice(_STATUSES),
            "street_address": choice(
                [None, "withheld", "1 ÉLM St", " 1  élm st", "2 Oak"]
            ),
            "zip_code": choice([None] * 60 + ["", "001", "1"]),
            "latitude": latitude,
            "longitude": longitude,
            **{name: choice(_PLACES) for name in ("city", "state", "district")},
            **{name: choice([None, True, False]) for name in FLAGS},
            # Occasionally assign the surrogate key of a different property and date.
            "property_sk": choice(
                [make_property_day_key(property_id, day)] * 9
                + [make_property_day_key("hot", choice(_DAYS[-5:]))]
            ),
        }

    def make_raw_row(row_id: int) -> dict:
        day = choice(_DAYS[-12:])
        timestamps = [
            f"{day}",
            f" {day} 23:59:59 ",
            f"{day}T01:02:03.1234567Z",
            f"{day}T01:02:03-08:00",
        ]
        return {
            **{name: choice(_NUMBER_TEXTS) for name in LISTING_FIELDS},
            **{name: choice(_FLAG_TEXTS) for name in FLAGS},
            **{
                name: choice([None] * 6 + _PLACES[-4:])
                for name in ("street_address", "city", "state", "zip_code", "district")
            },
            "row_id": row_id,
            "property_id": choice(_IDS),
            "snapshot_date": choice(
                [None, "", "20250230", "2025-4-1", *[f"{day}", f" {day:%Y%m%d}"] * 5]
            ),
            "extracted_at": choice(
                [None, "", "soon", f"{day}T24:00:00", f"{day}T01:02", *timestamps]
            ),
            "ingested_time": random_timestamp(date(2025, 4, 30), [0, 12, 24, 48]),
            "source_file": choice(["a", " b ", ""]),
            "date_price_changed": choice(_EPOCH_TEXTS),
            "lot_area_unit": choice([None, " ", "Acres", " acre", "sqm", "SQFT"]),
            "property_type": choice([" CONDO ", "CONDO\t", *_TYPES]),
            "listing_status": choice(_STATUSES),
            "listing_sub_type": choice(_SUBTYPES),
            "address": choice(_ADDRESSES),
        }

    def make_legacy_row() -> dict:
        day = choice([*_DAYS, date(2023, 1, 1), date(2025, 5, 14)])
        return {
            **{name: choice(_PLACES) for name in _LEGACY_STRINGS},
            **{
                name: choice([None, 95, 100, 100, -1, 2**31, 10**16])
                for name in _LEGACY_INTEGERS
            },
            **{name: choice(_FLOATS) for name in _LEGACY_FLOATS},
            **{name: choice([None, True, False]) for name in _LEGACY_FLAGS},
            "property_id": choice([*_IDS, "new"]),
            "snapshot_date": day,
            "extracted_at": choice([None, *[random_timestamp(day, [0, 0, 12])] * 8]),
            "loaded_at": choice(
                [
                    None,
                    random_timestamp(day, [12, 24]),
                    random_timestamp(date(2025, 4, 30), [12]),
                ]
            ),
            "date_price_changed": choice(
                [None, -1, 0, 86_399_999, 253402300799999, 253402300800000]
            ),
            "listing_status": choice(_STATUSES),
            "listing_sub_type": choice(_SUBTYPES),
        }

    legacy_rows = [make_legacy_row() for _ in range(300)]
    return {
        "listing_history": [make_history_row(row_id) for row_id in range(1, 900)],
        "raw_listings": [make_raw_row(row_id) for row_id in range(1000, 1400)],
        "legacy_snapshots": legacy_rows + legacy_rows[:20],
        "district_rules": [
            dict(zip(_COLUMNS["district_rules"], rule)) for rule in _RULES
        ],
    }
