"""Schemas of the source files, staging tables and star schema tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
DATE = DateType()
INT = IntegerType()
DOUBLE = DoubleType()
AMOUNT = DecimalType(10, 2)
TOTAL = DecimalType(20, 2)


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# The 24 fields of a sales line, in file order. Identifiers are integers stored as doubles.
SALES = _build_schema(
    invoice_number=TEXT,
    sales_date=DATE,
    store_number=DOUBLE,
    store_name=TEXT,
    address=TEXT,
    city=TEXT,
    zipcode=INT,
    store_location=TEXT,
    county_number=DOUBLE,
    county=TEXT,
    category=DOUBLE,
    category_name=TEXT,
    vendor_number=DOUBLE,
    vendor_name=TEXT,
    item_number=DOUBLE,
    description=TEXT,
    pack=INT,
    bottle_volume=INT,
    item_cost_price=AMOUNT,
    item_retail_price=AMOUNT,
    bottles_sold=INT,
    sales_usd=AMOUNT,
    volume_sold_litres=AMOUNT,
    volume_sold_gallons=AMOUNT,
)

# Weekly feed schema: the sender's record ID and delivery date, followed by the sales fields.
DELIVERIES = StructType(
    _build_schema(record_id=LongType(), delivery_date=DATE).fields + SALES.fields
)

HOLIDAYS = _build_schema(date_text=TEXT, holiday=TEXT)

WEATHER = _build_schema(
    county=TEXT,
    state=TEXT,
    average_temperature=DOUBLE,
    latitude_generated=DOUBLE,
    longitude_generated=DOUBLE,
    year=INT,
    month=INT,
)

# Source files archived as tables: one row per text line, or one row per file.
ARCHIVED_LINES = _build_schema(file_name=TEXT, line=TEXT)
ARCHIVED_FILES = _build_schema(file_name=TEXT, content=TEXT)

# Maps holiday calendar field names to staging columns.
HOLIDAY_FIELDS = {"Date": "date_text", "Holiday": "holiday"}

# Maps monthly weather file headers to staging columns.
WEATHER_HEADERS = {
    "County": "county",
    "State": "state",
    "Average Temperature": "average_temperature",
    "Latitude (generated)": "latitude_generated",
    "Longitude (generated)": "longitude_generated",
    "Year": "year",
    "Month": "month",
}

# Columns of the dimensions derived from the sales lines. The first column is the natural key.
DIMENSION_COLUMNS = {
    "items": ("item_number", "description", "category_name", "bottle_volume", "pack"),
    "vendors": ("vendor_number", "vendor_name"),
    "counties": ("county_number", "county"),
    "stores": (
        "store_number",
        "store_name",
        "address",
        "city",
        "zipcode",
        "latitude",
        "longitude",
    ),
}

# Store attributes on a sales line, before the location is split into coordinates.
STORE_FIELDS = ("store_name", "address", "city", "zipcode", "store_location")

DIMENSIONS = (*DIMENSION_COLUMNS, "time")
FACT = "liquor_sales"
LAKE_TABLES = (*DIMENSIONS, FACT)

# Fact table columns: the sale's keys and measures, followed by the county's monthly temperature.
FACT_COLUMNS = (
    "invoice_number",
    "sales_date",
    "store_number",
    "county_number",
    "item_number",
    "vendor_number",
    "bottles_sold",
    "volume_sold_litres",
    "item_cost_price",
    "item_retail_price",
    "sales_usd",
    "climate_temp",
)

# Partition columns of the fact table, and the join key between sales and weather.
MONTH_COLUMNS = ["sales_year", "sales_month"]
COUNTY_MONTH_COLUMNS = ["county", *MONTH_COLUMNS]

# When delivered records share an invoice number, the latest by these columns is kept.
VERSION_COLUMNS = ["delivery_date", "record_id"]

# Stored with each row of an updatable fact table: the county name used in the weather join, the index of the
# matched reading, and the source delivery record (null for the initial load).
LINEAGE_COLUMNS = ("county", "reading_number", *VERSION_COLUMNS)
