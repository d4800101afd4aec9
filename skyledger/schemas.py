"""Explicit schemas for the service payloads, load inputs and stored tables.

Schemas are never inferred. Timestamps are timezone-naive UTC and dates are local to the capital city,
so results do not depend on the session time zone.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def struct(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Maps each stored reading column to its source daily series in the weather service.
SERIES_BY_READING = {
    "temperature_max_c": "temperature_2m_max",
    "temperature_min_c": "temperature_2m_min",
    "precipitation_mm": "precipitation_sum",
    "wind_speed_max_kmh": "wind_speed_10m_max",
    "sunshine_hours": "sunshine_duration",
}
READINGS = tuple(SERIES_BY_READING)
SERIES = tuple(SERIES_BY_READING.values())
TEMPERATURES = ("temperature_max_c", "temperature_min_c")
DAY_KEY = ("country_name", "date")

COUNTRY = struct(
    country_name=STRING,
    capital_city=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    population=BIGINT,
    area_km2=DOUBLE,
)
COUNTRY_COLUMNS = tuple(COUNTRY.names)
COUNTRY_VALUES = COUNTRY_COLUMNS[1:]
WEATHER_DAY = struct(country_name=STRING, date=DATE, **dict.fromkeys(READINGS, DOUBLE))

# Numeric fields are read as strings because the service quotes some of them.
COUNTRY_RECORD = struct(
    name=struct(common=STRING),
    capital=ArrayType(STRING),
    capitalInfo=struct(latlng=ArrayType(STRING)),
    population=STRING,
    area=STRING,
)


def weather_payload(series: tuple[str, ...], element_type: DataType) -> StructType:
    """Build a partial weather payload schema covering the dates and the given series."""
    return struct(
        daily=struct(
            time=ArrayType(STRING), **dict.fromkeys(series, ArrayType(element_type))
        )
    )


LOAD_RUNS = struct(run_id=BIGINT, started_at=TIMESTAMP, lookback_days=INT)
COUNTRY_RESPONSES = struct(
    response_id=BIGINT,
    run_id=BIGINT,
    region_name=STRING,
    attempt=INT,
    http_status=INT,
    payload=STRING,
    received_at=TIMESTAMP,
)
WEATHER_RESPONSES = struct(
    response_id=BIGINT,
    request_id=BIGINT,
    run_id=BIGINT,
    country_name=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    start_date=DATE,
    end_date=DATE,
    attempt=INT,
    http_status=INT,
    elapsed_ms=INT,
    payload=STRING,
    received_at=TIMESTAMP,
)
_BATCH_ROW = struct(row_id=BIGINT, run_id=BIGINT)
COUNTRY_BATCHES = struct(_BATCH_ROW, COUNTRY, staged_at=TIMESTAMP)
WEATHER_BATCHES = struct(_BATCH_ROW, WEATHER_DAY, staged_at=TIMESTAMP)

RAW_COUNTRIES = struct(region_name=STRING, payload=STRING, loaded_at=TIMESTAMP)
RAW_WEATHER = struct(country_name=STRING, payload=STRING, loaded_at=TIMESTAMP)
COUNTRIES = struct(COUNTRY, loaded_at=TIMESTAMP)
DAILY_WEATHER = struct(WEATHER_DAY, loaded_at=TIMESTAMP)

TABLES = {
    "load_runs": LOAD_RUNS,
    "country_responses": COUNTRY_RESPONSES,
    "weather_responses": WEATHER_RESPONSES,
    "country_batches": COUNTRY_BATCHES,
    "weather_batches": WEATHER_BATCHES,
    "raw_countries": RAW_COUNTRIES,
    "raw_weather": RAW_WEATHER,
    "countries": COUNTRIES,
    "daily_weather": DAILY_WEATHER,
}
