"""Validation and deduplication of responses from the country and weather APIs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from skyledger.functions.json_text import is_json_object, json_array_elements

HTTP_OK = 200
FIRST_HTTP_ERROR = 400
HTTP_THROTTLED = 429


def answered() -> Column:
    """Return whether a response was received with a non-error HTTP status. Never null."""
    return isnotnull("http_status") & (col("http_status") < FIRST_HTTP_ERROR)


def is_usable_country_list() -> Column:
    """Return whether a response is successful and its entire payload is a single JSON array. Never null."""
    return answered() & json_array_elements(col("payload")).isNotNull()


def is_usable_weather() -> Column:
    """Return whether a response is successful and its entire payload is a single JSON object. Never null."""
    return answered() & is_json_object(col("payload"))


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by ``response_id``."""
    return responses.dropDuplicates(["response_id"])


def as_successful_responses(payloads: DataFrame) -> DataFrame:
    """Add an HTTP 200 status to stored or landed payloads so they can be processed as responses."""
    return payloads.withColumn("http_status", lit(HTTP_OK))
