"""Exact arithmetic for money and mileage. Amounts are cast to decimal before aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ridemill.functions import ColumnOrName, as_column, quoted

CENTS = DecimalType(18, 2)
WHOLE_UNITS = DecimalType(38, 0)

# Decimals with up to this many significant digits map to distinct doubles.
_EXACT_DIGITS = 15


def to_amount(column: str, amount_type: DecimalType = CENTS) -> Column:
    """Cast a double to ``amount_type``, returning null if it does not fit.

    Rounds the double's decimal string representation half away from zero.
    """
    return F.expr(amount_expression(column, amount_type))


def amount_expression(column: str, amount_type: DecimalType = CENTS) -> str:
    """Return the SQL expression for ``to_amount``.

    Spark's cast formats each double as a string and parses it. Nearly all amounts are already a
    whole number of cents, and scaling that integer gives the same decimal in well under half
    the time.
    """
    value = quoted(column)
    sql_type = amount_type.simpleString()
    scale = amount_type.scale
    digits = min(_EXACT_DIGITS, amount_type.precision)
    unscaled = f"rint({value} * 1e{scale})"
    return f"""
        CASE WHEN abs({unscaled}) < 1e{digits} AND {unscaled} / 1e{scale} = {value}
            THEN CAST(CAST(bigint({unscaled}) AS DECIMAL({digits})) * 1e-{scale}BD AS {sql_type})
            ELSE try_cast({value} AS {sql_type})
        END
    """


def round_to_bigint(value: ColumnOrName) -> Column:
    """Round half away from zero to a bigint, or null on overflow. A plain cast would truncate."""
    return as_column(value).try_cast(WHOLE_UNITS).try_cast("bigint")


def total(amount: ColumnOrName, scale: int = CENTS.scale) -> Column:
    """Sum decimal amounts at full precision, returning null if there are no values."""
    return F.sum(amount).cast(f"decimal(38,{scale})")


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is null or zero."""
    return F.try_divide(as_column(numerator).cast("double"), denominator)


def mean(amount: ColumnOrName) -> Column:
    """Return the mean of decimal amounts as a double.

    Dividing the exact sum avoids the precision loss of a decimal ``avg`` and gives a deterministic
    result regardless of row order.
    """
    return safe_divide(F.sum(amount), F.count(amount))


def is_finite(value: ColumnOrName) -> Column:
    """Return whether a double is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")
