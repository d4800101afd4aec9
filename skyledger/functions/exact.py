"""Deterministic sums and means, independent of partitioning and row order.

Means of one-decimal readings often fall exactly on a rounding tie at two decimals, where the last bit
of a floating-point sum decides the result. To avoid this, each reading is rounded to six decimals and
split into an integer part and millionths. Both sum exactly for totals up to about 10^15. The integer
part is stored as a double so that infinities propagate. Unlike decimals, this *sum state* has only
primitive fields and keeps hash aggregation at full speed.

Results are rounded to two decimals, with ties away from zero. Opposite infinities yield null. Convert NaN
to null before aggregating. Functions ending in ``_sql`` return the same expressions as SQL strings for views.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, rint

from skyledger.schemas import BIGINT, DOUBLE, struct

SUM_STATE_TYPE = struct(whole=DOUBLE, millionths=BIGINT, terms=BIGINT, days=BIGINT)


def sum_state(*columns: str) -> Column:
    """Aggregate all values of ``columns`` into a sum state, skipping rows where any of them is null.

    The mean of a state over both temperature columns is therefore the mean of the daily midpoints.
    """
    return expr(sum_state_sql(*columns))


def merge(state_col: str) -> Column:
    """Merge a column of partial sum states into one state, keeping the column name."""
    return F.struct(
        *(F.sum(f"{state_col}.{field}").alias(field) for field in SUM_STATE_TYPE.names)
    ).alias(state_col)


def total(tallied: str) -> Column:
    """Return the rounded sum from a sum state column; null if the state is empty."""
    return expr(total_sql(tallied))


def mean(tallied: str) -> Column:
    """Return the rounded mean from a sum state column; null if the state is empty."""
    return expr(mean_sql(tallied))


def to_millionths(value: Column | str) -> Column:
    """Scale a reading to whole millionths: a cheaper form for min/max and small sums, exact for totals up to 10^9."""
    return rint((col(value) if isinstance(value, str) else value) * 1e6)


def from_millionths(column: str, divisor: str = "1") -> Column:
    """Unscale :func:`to_millionths` values or their sums, divide by the SQL expression ``divisor`` and round."""
    return expr(_from_hundredths(_to_hundredths(column, divisor, column)))


def sum_state_sql(*columns: str) -> str:
    integer_part = " + ".join(f"rint({name})" for name in columns)
    fractional_part = " + ".join(
        f"rint(nanvl({name} - rint({name}), 0d) * 1e6)" for name in columns
    )
    return (
        f"struct(sum({integer_part}) AS whole, sum(floor({fractional_part})) AS millionths,"
        f" count({integer_part}) * {len(columns)} AS terms, count({integer_part}) AS days)"
    )


def total_sql(tallied: str) -> str:
    integer_part = f"{tallied}.whole"
    millionths = f"{tallied}.millionths"
    return _from_hundredths(
        f"{integer_part} * 100 + {_to_hundredths(millionths, '1', f'{integer_part} * 1e6 + {millionths}')}"
    )


def mean_sql(tallied: str) -> str:
    integer_part = f"{tallied}.whole"
    millionths = f"{tallied}.millionths"
    count = f"{tallied}.terms"
    # Long division: divide the integer part first, then its remainder plus the millionths.
    quotient = f"rint(try_divide({integer_part}, {count}))"
    remainder = f"nanvl({integer_part} - {quotient} * {count}, 0d) * 1e6 + {millionths}"
    return _from_hundredths(
        f"{quotient} * 100 + {_to_hundredths(remainder, count, f'{integer_part} * 1e6 + {millionths}')}"
    )


def rounded_sql(value_sql: str) -> str:
    """Return SQL that rounds a single reading the same way as sums and means."""
    millionths = f"rint({value_sql} * 1e6)"
    return _from_hundredths(_to_hundredths(millionths, "1", millionths))


def _to_hundredths(millionths: str, divisor: str, sign_source: str) -> str:
    # An offset of a quarter of a millionth breaks ties away from zero without affecting other results.
    return f"rint(try_divide({millionths} + signum({sign_source}) * 0.25d, {divisor} * 1e4))"


def _from_hundredths(hundredths: str) -> str:
    return f"nanvl(({hundredths}) / 100 + 0d, NULL)"
