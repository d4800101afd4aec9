"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str) -> Column:
    """Cast ``column`` to a valid UTF-8 string, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    An expression captured by a lambda is otherwise re-evaluated for each array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is null or not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def document_key(id_column: str, text_column: str) -> Column:
    """Build a document's join and sort key: its id, nulls last, followed by a hash of its text.

    The key is never null. Rows are treated as the same document only if both id and text match.
    """
    return struct(
        isnull(id_column).alias("unnumbered"),
        col(id_column).alias("id"),
        xxhash64(text_column).alias("digest"),
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name
