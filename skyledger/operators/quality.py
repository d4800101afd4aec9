"""Data quality checks on the stored tables, and row-level details of violations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    coalesce,
    col,
    count_if,
    explode,
    format_string,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from skyledger.functions.numbers import nan_to_null
from skyledger.schemas import DAY_KEY, TEMPERATURES

HOURS_PER_DAY = 24.0
READINGS_BY_RULE = {
    "max_below_min": TEMPERATURES,
    "negative_precipitation": ("precipitation_mm",),
    "sunshine_out_of_range": ("sunshine_hours",),
}


def range_rules() -> dict[str, Column]:
    """Map each range rule to its violation predicate. Null and NaN readings are not violations."""
    return {
        "max_below_min": col("temperature_max_c") < nan_to_null("temperature_min_c"),
        "negative_precipitation": col("precipitation_mm") < 0,
        "sunshine_out_of_range": ~nan_to_null("sunshine_hours").between(
            0, HOURS_PER_DAY
        ),
    }


def violated_rules(rules: dict[str, Column]) -> Column:
    """Return the names of the violated ``rules`` as an array."""
    return array_compact(
        array(*(when(condition, name) for name, condition in rules.items()))
    )


def first_violated_rule(rules: dict[str, Column]) -> Column:
    """Return the name of the first violated rule, or null if there is none."""
    return coalesce(*(when(condition, name) for name, condition in rules.items()))


def explode_violations(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Emit each row once per rule it violates, with the rule name in a new ``rule`` column."""
    has_violation = greatest(lit(False), *rules.values())
    return df.filter(has_violation).withColumn("rule", explode(violated_rules(rules)))


def range_violations(weather: DataFrame) -> DataFrame:
    """Return one row per weather record and violated rule, with the ``value`` and the ``bound`` it crosses."""
    rule = col("rule")
    sunshine = col("sunshine_hours")
    value = (
        when(rule == "max_below_min", col("temperature_max_c"))
        .when(rule == "negative_precipitation", col("precipitation_mm"))
        .otherwise(sunshine)
    )
    bound = (
        when(rule == "max_below_min", col("temperature_min_c"))
        .when((rule == "sunshine_out_of_range") & (sunshine > 0), HOURS_PER_DAY)
        .otherwise(0.0)
    )
    violations = explode_violations(weather, range_rules())
    return violations.select(*DAY_KEY, rule, value.alias("value"), bound.alias("bound"))


def fact_counts() -> dict[str, Column]:
    """Return aggregate expressions for the fact table: ``weather_rows`` and a violation count per range rule."""
    return {"weather_rows": F.count("*")} | {
        name: count_if(condition) for name, condition in range_rules().items()
    }


def clean_layer_counts(countries: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute the clean-layer counts for the quality checks as a single row, scanning each table once.

    Returns ``country_rows``, ``countries_missing`` and the :func:`fact_counts`.
    """
    counts_by_country = weather.groupBy("country_name").agg(
        *(count.alias(name) for name, count in fact_counts().items())
    )
    return total_counts(countries, counts_by_country)


def total_counts(countries: DataFrame, partial_counts: DataFrame) -> DataFrame:
    """Roll up partial :func:`fact_counts` into :func:`clean_layer_counts`.

    Each country with weather data must appear exactly once in ``partial_counts``.
    """
    listed_countries = countries.select("country_name", lit(True).alias("listed"))
    return listed_countries.join(partial_counts, "country_name", "full").agg(
        F.count("listed").alias("country_rows"),
        count_if(isnull("weather_rows")).alias("countries_missing"),
        *(zeroifnull(F.sum(name)).alias(name) for name in fact_counts()),
    )


def quality_report(
    raw_countries: DataFrame,
    raw_weather: DataFrame,
    countries: DataFrame,
    weather: DataFrame,
) -> DataFrame:
    """Return the seven post-load checks as ``check_name``, ``passed``, ``observed`` and ``detail``.

    The checks cover the full tables. A failed check is reported as a row and does not raise.
    """
    counts = clean_layer_counts(countries, weather).withColumns(
        {
            "raw_lists": raw_countries.agg(F.count("*")).scalar(),
            "raw_payloads": raw_weather.agg(F.count("*")).scalar(),
        }
    )
    # Each check takes a name, a format string for its detail message, and the count columns to test.
    checks = array(
        _expect_nonzero("Countries loaded", "%s rows", "country_rows"),
        _expect_nonzero("Weather records loaded", "%s rows", "weather_rows"),
        _expect_zero(
            "All countries have weather data",
            "%s countries missing weather",
            "countries_missing",
        ),
        _expect_zero("Temperature max >= min", "%s invalid rows", "max_below_min"),
        _expect_zero(
            "Precipitation non-negative", "%s negative rows", "negative_precipitation"
        ),
        _expect_zero(
            "Sunshine 0–24 h", "%s out-of-range rows", "sunshine_out_of_range"
        ),
        _expect_nonzero(
            "Raw payloads preserved",
            "raw_countries=%s, raw_weather=%s",
            "raw_lists",
            "raw_payloads",
        ),
    )
    return counts.select(inline(checks))


def _expect_nonzero(name: str, detail_format: str, *count_columns: str) -> Column:
    min_count = array_min(array(*count_columns))
    return _check_result(
        name, min_count > 0, min_count, format_string(detail_format, *count_columns)
    )


def _expect_zero(name: str, detail_format: str, count_column: str) -> Column:
    passed = col(count_column) == 0
    return _check_result(
        name,
        passed,
        col(count_column),
        when(passed, "OK").otherwise(format_string(detail_format, count_column)),
    )


def _check_result(
    name: str, passed: Column, observed: Column, detail: Column
) -> Column:
    return struct(
        lit(name).alias("check_name"),
        passed.alias("passed"),
        observed.alias("observed"),
        detail.alias("detail"),
    )
