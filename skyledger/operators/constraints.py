"""Validate batches against the clean tables' not-null, primary key and foreign key constraints before a write.

Parquet does not enforce these constraints. Duplicate deliveries of a batch row are counted once.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    translate,
    trim,
    unix_date,
    when,
)

from skyledger.functions import bitsets
from skyledger.functions.numbers import nan_to_null
from skyledger.operators.countries import flag_known_countries
from skyledger.operators.keyed import count_distinct
from skyledger.operators.quality import violated_rules
from skyledger.schemas import COUNTRY, DAY_KEY, DOUBLE


def country_null_rules() -> dict[str, Column]:
    """Return a null check for each country column. NaN counts as null; an empty string does not."""
    return {
        f"null:{field.name}": isnull(
            nan_to_null(field.name) if field.dataType == DOUBLE else field.name
        )
        for field in COUNTRY
    }


def is_complete_country() -> Column:
    return ~greatest(*country_null_rules().values())


def has_day_key() -> Column:
    return isnotnull("country_name") & isnotnull("date")


def weather_key_violation_rules() -> dict[str, Column]:
    """Return the key checks for weather rows. Requires the ``known`` column from ``flag_known_countries``."""
    return {
        "null_key": ~has_day_key(),
        "unknown_country": isnotnull("country_name") & ~col("known"),
    }


def constraint_violations(
    country_batches: DataFrame, weather_batches: DataFrame
) -> DataFrame:
    """Count violating rows per run and rule, as ``table_name``, ``run_id``, ``rule``, ``violations``.

    ``repeated_key`` counts duplicates: the rows with a complete key minus the number of distinct keys.
    """
    country_keys = country_batches.groupBy("run_id").agg(
        F.count_distinct("country_name").alias("keys")
    )
    weather_keys = count_distinct(
        weather_batches.filter(has_day_key()),
        ["run_id", "country_name"],
        unix_date("date"),
        "keys",
    )
    weather_null_rules = {f"null:{name}": isnull(name) for name in DAY_KEY}
    return _count_violations(
        "country_batches",
        country_batches,
        country_null_rules(),
        isnotnull("country_name"),
        country_keys,
    ).union(
        _count_violations(
            "weather_batches",
            weather_batches,
            weather_null_rules,
            has_day_key(),
            weather_keys,
        )
    )


def _count_violations(
    table_name: str,
    batches: DataFrame,
    null_rules: dict[str, Column],
    has_key: Column,
    key_counts: DataFrame,
) -> DataFrame:
    """Count violations per run and rule, computing duplicates as keyed rows minus distinct keys."""
    rules = null_rules | {"repeated_key": has_key}
    pattern_counts = count_distinct(
        batches.withColumns(rules), ["run_id", *rules], col("row_id"), "rows"
    )
    rule_counts = pattern_counts.select(
        "run_id",
        explode(violated_rules({name: col(name) for name in rules})).alias("rule"),
        "rows",
    )
    return (
        rule_counts.union(
            key_counts.select("run_id", lit("repeated_key"), -col("keys"))
        )
        .groupBy(lit(table_name).alias("table_name"), "run_id", "rule")
        .agg(F.sum("rows").alias("violations"))
        .filter(col("violations") > 0)
    )


def orphan_weather_names(weather_batches: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the batch country names missing from ``countries``, with a likely match by normalised name."""
    row_id = col("row_id")
    orphans = (
        weather_batches.filter(isnotnull("country_name"))
        .groupBy("country_name", "run_id", bitsets.word(row_id))
        .agg(
            bitsets.bits(row_id),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .groupBy("country_name")
        .agg(
            F.sum(bitsets.members()).alias("orphan_rows"),
            F.count_distinct("run_id").alias("runs"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .join(countries, "country_name", "left_anti")
    )
    normalised_name = translate(
        trim("country_name"), ascii_uppercase, ascii_lowercase
    ).alias("folded")
    name_lookup = countries.groupBy(normalised_name).agg(
        F.min("country_name").alias("likely_country")
    )
    return (
        orphans.select("*", normalised_name)
        .join(name_lookup, "folded", "left")
        .drop("folded")
    )


def batch_verdicts(weather_batches: DataFrame, countries: DataFrame) -> DataFrame:
    """Return each run's total, null-key and orphan row counts, and whether its batch is ``accepted``."""
    flagged = weather_batches.withColumn("has_key", has_day_key())
    country_counts = count_distinct(
        flagged, ["run_id", "country_name", "has_key"], col("row_id"), "rows"
    )

    def count_rows_if(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    run_counts = (
        flag_known_countries(country_counts, countries)
        .groupBy("run_id")
        .agg(
            F.sum("rows").alias("batch_rows"),
            count_rows_if(~col("has_key")).alias("null_key_rows"),
            count_rows_if(col("has_key") & ~col("known")).alias("orphan_rows"),
        )
    )
    return run_counts.withColumn(
        "accepted", col("null_key_rows") + col("orphan_rows") == 0
    )
