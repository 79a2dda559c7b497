"""Column names, data types and accepted values shared across warehouse layers."""

AMOUNT = "decimal(18,2)"
TOTAL = "decimal(28,2)"
LOT_AREA = "decimal(24,10)"
COORDINATE = "decimal(12,8)"

# Natural key of one listing scrape. A source file without these columns cannot be loaded.
LOAD_KEY = ("property_id", "extracted_at", "price")

# Columns that must exist in the source schema, although their values may be null.
REQUIRED_FIELDS = (
    *LOAD_KEY,
    "price_change",
    "rent_estimate",
    "value_estimate",
    "bedrooms",
    "days_listed",
    "bathrooms",
    "living_area",
    "lot_area_value",
    "lot_area_unit",
    "property_type",
    "listing_status",
    "latitude",
    "longitude",
    "listing_sub_type",
    "date_price_changed",
    "has_3d_model",
    "has_image",
    "has_video",
)
OPTIONAL_FIELDS = (
    "address",
    "street_address",
    "city",
    "state",
    "zip_code",
    "district",
    "is_fsba",
    "is_open_house",
)
LISTING_FIELDS = REQUIRED_FIELDS + OPTIONAL_FIELDS
LOAD_METADATA_COLUMNS = ("ingested_time", "snapshot_date", "source_file")

# Schema of a cleaned snapshot, shared by the staging view and the history table.
HISTORY_TYPES = {
    "row_id": "bigint",
    "property_id": "string",
    "snapshot_date": "date",
    "extracted_at": "timestamp",
    "ingested_time": "timestamp",
    "source_file_key": "string",
    "price": AMOUNT,
    "price_change": AMOUNT,
    "bedrooms": "int",
    "bathrooms": AMOUNT,
    "living_area": AMOUNT,
    "normalized_lot_area_unit": "string",
    "normalized_lot_area_value": LOT_AREA,
    "rent_estimate": AMOUNT,
    "value_estimate": AMOUNT,
    "days_listed": "int",
    "property_type": "string",
    "listing_status": "string",
    "street_address": "string",
    "city": "string",
    "state": "string",
    "zip_code": "string",
    "district": "string",
    "latitude": COORDINATE,
    "longitude": COORDINATE,
    "has_3d_model": "boolean",
    "has_image": "boolean",
    "has_video": "boolean",
    "is_fsba": "boolean",
    "is_open_house": "boolean",
    "date_price_changed_at": "timestamp",
    "property_sk": "string",
}
HISTORY_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in HISTORY_TYPES.items())

LANDING_SCHEMA = (
    "row_id bigint, "
    + "".join(f"{name} string, " for name in LISTING_FIELDS)
    + "ingested_time timestamp, snapshot_date string, source_file string"
)
DISTRICT_RULES_SCHEMA = "keyword string, district string, priority int"

LOCATION_COLUMNS = (
    "street_address",
    "city",
    "state",
    "zip_code",
    "district",
    "latitude",
    "longitude",
)
FLAGS = ("has_3d_model", "has_image", "has_video", "is_fsba", "is_open_house")
MEASURES = (
    "price",
    "value_estimate",
    "rent_estimate",
    "bedrooms",
    "bathrooms",
    "living_area",
    "normalized_lot_area_value",
    "normalized_lot_area_unit",
    "days_listed",
    "listing_status",
)
PROPERTY_DAY = ("property_id", "snapshot_date")
FACT_COLUMNS = (*PROPERTY_DAY, "digested_time", *MEASURES)

FOR_SALE = "FOR_SALE"
SOLD = "SOLD"
PENDING = "PENDING"
FOR_RENT = "FOR_RENT"
OFF_MARKET = "OFF_MARKET"

# Accepted values for the data quality checks.
LISTING_STATUSES = (FOR_SALE, SOLD, PENDING, FOR_RENT, OFF_MARKET)
PROPERTY_TYPES = (
    "SINGLE_FAMILY",
    "CONDO",
    "TOWNHOUSE",
    "MULTI_FAMILY",
    "LOT",
    "MOBILE",
    "COOP",
)
