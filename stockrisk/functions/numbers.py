"""Column expressions for numeric parsing and precision-preserving or NaN-safe arithmetic."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, count, isnan, lit, try_divide, when

_INTEGER_PATTERN = r"\A-?\d+\z"
_DECIMAL_PATTERN = r"\A-?\d+(?:\.\d+)?\z"
_NUMBER_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _DECIMAL_PATTERN,
}
_FLOAT_TOLERANCE = 1e-9


def is_plain_number(text: Column) -> Column:
    """Check for digits with an optional minus sign and fractional part, such as ``-3`` or ``12.50``."""
    return text.rlike(_DECIMAL_PATTERN)


def parse_number(text: Column, data_type: str) -> Column:
    """Parse ``text`` as an ``int``, ``bigint`` or ``double``, returning null if malformed or out of range.

    Currency symbols, decimal commas, exponents, padding and strings such as ``NaN`` all return null.
    """
    return when(text.rlike(_NUMBER_PATTERNS[data_type]), text.try_cast(data_type))


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither NaN nor infinite. Returns null for null input."""
    return (value > -math.inf) & (value < math.inf)


def sum_ignoring_nan(value: Column) -> Column:
    """Sum a column, ignoring nulls and NaN. Returns null if no values remain."""
    return F.sum(when(~isnan(value), value))


def decimal_mean(value: Column, scale: int = 4) -> Column:
    """Compute the mean of a decimal column as the nearest double.

    ``avg`` keeps only a few extra decimal places. Dividing two integers avoids that precision loss
    and keeps equal means equal, which matters for ranking.
    """
    scale_factor = 10**scale
    return try_divide(
        (F.sum(value) * scale_factor).cast("double"), count(value) * float(scale_factor)
    )


def snap_to_zero(value: Column) -> Column:
    """Replace values within floating-point tolerance of zero with 0."""
    return when(F.abs(value) < _FLOAT_TOLERANCE, 0.0).otherwise(value)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without an intermediate cast to double."""
    return call_function("div", dividend, lit(divisor))
