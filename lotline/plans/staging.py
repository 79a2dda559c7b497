"""Staging: convert raw listings to typed, enriched rows, one-to-one and without a shuffle."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    get,
    lit,
    raise_error,
    struct,
    transform,
    trim,
    when,
)

from lotline.functions.address import split_address
from lotline.functions.area import acres_to_square_feet
from lotline.functions.flags import embedded_flag, parse_flag
from lotline.functions.keys import surrogate_key
from lotline.functions.numbers import (
    float_to_text,
    parse_decimal,
    parse_integer,
    remove_commas,
)
from lotline.functions.text import blank_to_null
from lotline.functions.times import parse_date, parse_epoch_millis, parse_timestamp
from lotline.operators.columns import conform_columns
from lotline.operators.keywords import build_best_label_sql, with_best_label
from lotline.schemas import (
    AMOUNT,
    COORDINATE,
    FLAGS,
    HISTORY_TYPES,
    LOAD_METADATA_COLUMNS,
    LOT_AREA,
    OPTIONAL_FIELDS,
    REQUIRED_FIELDS,
)
from lotline.sources.sql_names import render_select_list
from lotline.sources.table import Table, write_concurrently

# Fallback district for listings with no location information.
DEFAULT_DISTRICT = "Las Vegas"

# Maps the two flags embedded in ``listing_sub_type`` to their keys in that string.
SUBTYPE_KEYS = {"is_fsba": "is_fsba", "is_open_house": "is_openhouse"}

# The legacy source's names for the load metadata columns, and the columns unique to that source.
LEGACY_RENAMES = {"loaded_at": "ingested_time", "etl_run_id": "source_file"}
LEGACY_EXTRAS = ("country", "coming_soon", "contingent_type")

STAGED_COLUMNS = tuple(name for name in HISTORY_TYPES if name != "row_id")

NUMBERS = (
    "price",
    "price_change",
    "bedrooms",
    "bathrooms",
    "living_area",
    "rent_estimate",
    "value_estimate",
    "days_listed",
    "latitude",
    "longitude",
)

# Target types of the fields that can fail to parse.
_PARSED_TYPES = {
    **{name: HISTORY_TYPES[name] for name in NUMBERS},
    "lot_area_value": LOT_AREA,
    "snapshot_date": "date",
    "extracted_at": "timestamp",
    "ingested_time": "timestamp",
}
_PARSERS: Mapping[str, Callable[[Column], Column]] = {
    "int": parse_integer,
    "timestamp": parse_timestamp,
    **{
        dtype: partial(parse_decimal, decimal_type=dtype)
        for dtype in (AMOUNT, COORDINATE, LOT_AREA)
    },
}


class ListingSource:
    """Validates the columns of raw listings and provides a cleaning expression for each field.

    Fields may be strings or have inferred types. ``keep`` lists extra passthrough columns,
    ``renames`` maps source column names to listing fields, and ``date_formats`` lists additional
    snapshot date formats. With ``strict``, an unparseable number, date or timestamp fails the job
    instead of becoming null.
    """

    def __init__(
        self,
        raw_df: DataFrame,
        keep: Sequence[str] = ("row_id",),
        renames: Mapping[str, str] | None = None,
        date_formats: Sequence[str] = (),
        strict: bool = False,
    ) -> None:
        required = [*keep, *REQUIRED_FIELDS, *LOAD_METADATA_COLUMNS]
        self.rows = conform_columns(raw_df, required, OPTIONAL_FIELDS, renames)
        self._parsers = {
            **_PARSERS,
            "date": partial(parse_date, other_formats=date_formats),
        }
        self._types = dict(self.rows.dtypes)
        self._keep = keep
        self._strict = strict

    def select(self, columns: Mapping[str, Column]) -> DataFrame:
        """Select the passthrough columns, followed by ``columns`` aliased to their keys."""
        return self.rows.select(
            *self._keep, *(column.alias(name) for name, column in columns.items())
        )

    def text(self, name: str) -> Column:
        """Return a field as a string, as it would appear in a source file."""
        column, dtype = col(name), self._types[name]
        if dtype == "string":
            return column
        if dtype in ("double", "float") and name not in _PARSED_TYPES:
            return float_to_text(column)
        return column.cast("string")

    def value(self, name: str) -> Column:
        """Parse a numeric, date or timestamp field to its staging type."""
        if not self._strict:
            return self._parsed(name)
        parse_error = raise_error(concat(lit(f"unreadable {name}: "), self.text(name)))
        return when(self.is_unreadable(name), parse_error).otherwise(self._parsed(name))

    def is_unreadable(self, name: str) -> Column:
        """Check whether a field is present but fails to parse.

        An empty string counts as missing only for coordinates.
        """
        text = self.text(name)
        is_coordinate = _PARSED_TYPES[name] == COORDINATE
        is_present = remove_commas(text) != "" if is_coordinate else lit(True)
        return text.isNotNull() & is_present & self._parsed(name).isNull()

    def identity(self) -> dict[str, Column]:
        """Return the property id, snapshot date, extraction and ingestion times and source file."""
        return {
            "property_id": blank_to_null(self.text("property_id")),
            "snapshot_date": self.value("snapshot_date"),
            "extracted_at": self.value("extracted_at"),
            "ingested_time": self.value("ingested_time"),
            "source_file_key": trim(self.text("source_file")),
        }

    def numbers(self) -> dict[str, Column]:
        """Parse prices, room counts, living area and coordinates."""
        return {name: self.value(name) for name in NUMBERS}

    def lot_area(self) -> dict[str, Column]:
        """Return the lot size and unit, with acres converted to square feet."""
        unit = blank_to_null(self.text("lot_area_unit"))
        area = acres_to_square_feet(self.value("lot_area_value"), unit)
        return {
            "normalized_lot_area_value": area.value,
            "normalized_lot_area_unit": area.unit,
        }

    def categories(self) -> dict[str, Column]:
        """Trim status and type. Unknown values pass through for data quality checks to report."""
        return {
            name: trim(self.text(name)) for name in ("listing_status", "property_type")
        }

    def address(self) -> dict[str, Column]:
        """Return each address component from its own column, falling back to the full address."""
        parts = split_address(self.text("address"))
        return {
            "street_address": coalesce(trim(self.text("street_address")), parts.street),
            "city": coalesce(blank_to_null(self.text("city")), parts.city),
            "state": coalesce(blank_to_null(self.text("state")), parts.state),
            "zip_code": coalesce(blank_to_null(self.text("zip_code")), parts.zip_code),
        }

    def flags(self) -> dict[str, Column]:
        """Parse the five flags. Those in ``SUBTYPE_KEYS`` fall back to ``listing_sub_type``."""
        flags = {name: parse_flag(self.text(name)) for name in FLAGS}
        for name, key in SUBTYPE_KEYS.items():
            flags[name] = coalesce(
                flags[name], embedded_flag(self.text("listing_sub_type"), key)
            )
        return flags

    def price_change_time(self) -> dict[str, Column]:
        """Parse the timestamp of the last price change from epoch milliseconds."""
        return {
            "date_price_changed_at": parse_epoch_millis(self.text("date_price_changed"))
        }

    def _parsed(self, name: str) -> Column:
        dtype = _PARSED_TYPES[name]
        return (
            col(name)
            if self._types[name] == dtype
            else self._parsers[dtype](self.text(name))
        )


def property_day_key() -> Column:
    """Build the history's surrogate key, ``property_sk``, from the cleaned id and snapshot date."""
    return surrogate_key(col("property_id"), col("snapshot_date"))


def stage_listings(
    source: ListingSource, rules_df: DataFrame, default_district: str = DEFAULT_DISTRICT
) -> DataFrame:
    """Build the staging model: the passthrough columns and 31 cleaned columns for every row."""
    no_codegen_columns = {
        name: _without_codegen(column)
        for name, column in source.price_change_time().items()
    }
    cleaned_df = source.select(_cleaned_columns(source) | no_codegen_columns)
    enriched_df = _with_district(cleaned_df, rules_df, default_district)
    passthrough = [
        name for name in cleaned_df.columns if name not in (*STAGED_COLUMNS, "address")
    ]
    return enriched_df.withColumn("property_sk", property_day_key()).select(
        *passthrough, *STAGED_COLUMNS
    )


def build_staging_sql(
    source: ListingSource,
    landing_table: str,
    rules_table: str,
    default_district: str = DEFAULT_DISTRICT,
) -> str:
    """Render the staging model as SQL over the named tables, for a persistent catalog view.

    ``source`` only needs the schema of ``landing_table``. Rules are re-read on every query.
    """
    fields = _cleaned_columns(source)
    cleaned_columns = {name: col(name) for name in source.select({}).columns} | fields
    matched_df = source.select(fields).withColumn("_by_keyword", lit(""))
    passthrough = [
        name for name in cleaned_columns if name not in (*STAGED_COLUMNS, "address")
    ]
    output_columns = {name: col(name) for name in (*passthrough, *STAGED_COLUMNS)} | {
        "district": coalesce(*_district_candidates(default_district).values()),
        "property_sk": property_day_key(),
    }
    cleaned_sql = f"(SELECT {render_select_list(source.rows, cleaned_columns)} FROM {landing_table})"
    keywords_sql = f"(SELECT keyword, district AS label, priority FROM {rules_table})"
    labelled_sql = build_best_label_sql(
        cleaned_sql, "trim(address)", keywords_sql, "_by_keyword"
    )
    return (
        f"SELECT {render_select_list(matched_df, output_columns)} FROM ({labelled_sql})"
    )


def stage_identity(source: ListingSource) -> DataFrame:
    """Only the identifying columns of the staging model, which need no district rules."""
    return source.select(source.identity()).withColumn(
        "property_sk", property_day_key()
    )


def stage_district(
    source: ListingSource, rules_df: DataFrame, default_district: str = DEFAULT_DISTRICT
) -> DataFrame:
    """Resolve each row's ``district`` and record where it came from in ``district_source``."""
    input_columns = _district_input_columns(source)
    enriched_df = _with_district(
        source.select(input_columns), rules_df, default_district
    )
    return enriched_df.drop(*(name for name in input_columns if name != "district"))


def to_keyword_rules(rules_df: DataFrame) -> DataFrame:
    """Convert district rules to the schema that the keyword operator expects."""
    return rules_df.select("keyword", col("district").alias("label"), "priority")


def quarantine_invalid_rows(
    source: ListingSource, accepted: Table, quarantine: Table
) -> None:
    """Write rows that would fail in strict mode to ``quarantine``, and the rest to ``accepted``.

    Quarantined rows list their invalid fields in ``failures`` as ``column_name`` and ``raw_value``.
    """

    def build_failure_struct(name: str) -> Column:
        failure = struct(
            lit(name).alias("column_name"), source.text(name).alias("raw_value")
        )
        return when(parse_failed[name], failure)

    parse_failed = {name: source.is_unreadable(name) for name in _PARSED_TYPES}
    is_invalid = _without_codegen(reduce(or_, parse_failed.values()))
    failures = array_compact(array(*map(build_failure_struct, parse_failed)))
    invalid_df = source.rows.filter(is_invalid).withColumn("failures", failures)
    write_concurrently(
        accepted.spark,
        lambda: accepted.overwrite(source.rows.filter(~is_invalid)),
        lambda: quarantine.overwrite(invalid_df.hint("rebalance")),
    )


def _without_codegen(column: Column) -> Column:
    """Wrap a column in a no-op that excludes its operator from whole-stage code generation.

    Whole-stage codegen puts the cleaning of all fields in one method that is too large to
    JIT-compile and runs at half the speed. Spark splits an operator containing a lambda into small
    methods instead. Narrow projections prune this column and still use whole-stage codegen.
    """
    null_expr = get(transform(array(), lambda element: element), 0)
    return coalesce(column, null_expr)


def _cleaned_columns(source: ListingSource) -> dict[str, Column]:
    return {
        **source.identity(),
        **source.numbers(),
        **source.lot_area(),
        **source.categories(),
        **source.flags(),
        **source.price_change_time(),
        **_district_input_columns(source),
    }


def _district_candidates(default_district: str) -> dict[str, Column]:
    return {
        "explicit": col("district"),
        "keyword": col("_by_keyword"),
        "city": blank_to_null("city"),
        "default": lit(default_district),
    }


def _district_input_columns(source: ListingSource) -> dict[str, Column]:
    explicit_district = blank_to_null(source.text("district"))
    return {
        **source.address(),
        "address": source.text("address"),
        "district": explicit_district,
    }


def _with_district(
    df: DataFrame, rules_df: DataFrame, default_district: str
) -> DataFrame:
    matched_df = with_best_label(
        df, trim("address"), to_keyword_rules(rules_df), "_by_keyword"
    )
    candidates = _district_candidates(default_district)
    district_source = coalesce(
        *(when(column.isNotNull(), name) for name, column in candidates.items())
    )
    district_columns = {
        "district": coalesce(*candidates.values()),
        "district_source": district_source,
    }
    return matched_df.withColumns(district_columns).drop("_by_keyword")
