"""Parse nested country lists into flat, validated country rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from skyledger.functions.json_text import json_array_records, parse_json
from skyledger.functions.numbers import finite_from_text, whole_from_text
from skyledger.operators.responses import answered
from skyledger.schemas import COUNTRY_RECORD

UNKNOWN_NAME = "Unknown"


def parse_country_records(responses: DataFrame) -> DataFrame:
    """Explode the ``payload`` of each usable response into one row per record, dropping ``payload``.

    Adds the record's ``pos`` in its list, the six country columns and ``reason``, which is null for an
    accepted record. Otherwise it is the first failed rule: ``no_capital``, ``no_coordinates`` or
    ``bad_number``. A missing name defaults to ``Unknown``, and a missing population or area to 0.
    """
    passthrough_cols = [name for name in responses.columns if name != "payload"]
    elements = posexplode(json_array_records(col("payload"))).alias("pos", "text")
    coordinates = "record.capitalInfo.latlng"
    country_struct = struct(
        coalesce("record.name.common", lit(UNKNOWN_NAME)).alias("country_name"),
        get("record.capital", 0).alias("capital_city"),
        finite_from_text(get(coordinates, 0)).alias("latitude"),
        finite_from_text(get(coordinates, 1)).alias("longitude"),
        whole_from_text(coalesce("record.population", lit("0"))).alias("population"),
        finite_from_text(coalesce("record.area", lit("0"))).alias("area_km2"),
        zeroifnull(array_size(coordinates)).alias("coordinates"),
    )
    has_invalid_number = (
        isnull("latitude")
        | isnull("longitude")
        | isnull("population")
        | isnull("area_km2")
    )
    reason = (
        when(isnull("capital_city"), "no_capital")
        .when(col("coordinates") < 2, "no_coordinates")
        .when(has_invalid_number, "bad_number")
    )
    return (
        responses.filter(answered())
        .select(*passthrough_cols, elements)
        .withColumn("record", parse_json(col("text"), COUNTRY_RECORD))
        # Inlining a single-element array blocks predicate pushdown, which would repeat the JSON parsing.
        .select(*passthrough_cols, "pos", inline(array(country_struct)))
        .withColumn("reason", reason)
        .drop("coordinates")
    )


def accepted_countries(responses: DataFrame) -> DataFrame:
    """Return the records from :func:`parse_country_records` that pass validation."""
    return parse_country_records(responses).filter(isnull("reason")).drop("reason")


def rejected_countries(responses: DataFrame) -> DataFrame:
    """Return the records from :func:`parse_country_records` that fail validation."""
    return parse_country_records(responses).filter(isnotnull("reason"))


def flag_known_countries(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add a ``known`` flag indicating whether ``country_name`` has an exact match in ``countries``.

    Spark broadcasts the names if they fit under the broadcast threshold. Otherwise, adaptive query
    execution splits any skewed partitions.
    """
    known_names = countries.select("country_name", lit(True).alias("known"))
    return df.join(known_names, "country_name", "left").withColumn(
        "known", isnotnull("known")
    )
