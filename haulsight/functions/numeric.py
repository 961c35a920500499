"""Strict number parsing, and arithmetic that is deterministic regardless of partitioning."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_number,
    greatest,
    least,
    lit,
    nanvl,
    replace,
    rint,
    try_divide,
    when,
)

# An ASCII decimal number with optional sign, fraction and exponent.
NUMERIC_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Leaves enough spare precision for Spark to add several amounts without reducing the scale.
EXACT_DECIMAL_TYPE = "decimal(34,12)"

# Preserves full double precision from 0.001 up, but sums must stay below 10**18.
FINE = "decimal(38,20)"


def is_numeric_string(text: Column) -> Column:
    """Check if ``text`` is a decimal number. A plain cast would also accept ``3d`` and ``inf``."""
    return text.rlike(NUMERIC_PATTERN)


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither NaN nor infinite."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Return ``value`` if it is finite, else null, evaluating it only once.

    ``x % inf`` is ``x`` for finite values and NaN otherwise.
    """
    return nanvl(value % math.inf, lit(None))


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a finite double; null if invalid."""
    return when(is_numeric_string(text), finite_or_null(text.try_cast("double")))


def exact_sum(values: Column | str, decimal_type: str = EXACT_DECIMAL_TYPE) -> Column:
    """Sum a column's non-null values as decimals, returning 0 if there are none."""
    column = col(values) if isinstance(values, str) else values
    return coalesce(F.sum(column.cast(decimal_type)), lit(0))


def exact_difference(amount: Column, *deductions: Column) -> Column:
    """Subtract ``deductions`` from ``amount`` using decimal arithmetic and return a double.

    Falls back to double arithmetic for amounts that overflow the decimal type.
    """
    exact = amount.try_cast(EXACT_DECIMAL_TYPE)
    approximate = amount
    for deduction in deductions:
        exact = exact - deduction.try_cast(EXACT_DECIMAL_TYPE)
        approximate = approximate - deduction
    return coalesce(exact.cast("double"), approximate)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns as doubles; null when ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(value: Column, total: Column) -> Column:
    """Return ``value`` as an unrounded percentage of ``total``; null when ``total`` is 0."""
    return ratio(value, total) * 100


def round_exact(value: Column, decimals: int) -> Column:
    """Round half to even on the double's exact binary value, matching Python's ``round``.

    0.35 is stored just below the midpoint and rounds to 0.3, whereas Spark's ``round`` and
    ``bround`` return 0.4.
    """
    return replace(format_number(value, decimals), lit(",")).cast("double")


def round_scaled(value: Column, decimals: int) -> Column:
    """Scale, round half to even and scale back, matching NumPy."""
    return rint(value * 10**decimals) / 10**decimals


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range [``low``, ``high``]; null becomes ``low``."""
    return least(greatest(value, lit(low)), lit(high))


def bigint_array(values: Iterable[int]) -> Column:
    """Build a bigint array literal, sent to Spark as a single SQL expression."""
    return expr(f"array({', '.join(f'{value}L' for value in values)})").cast(
        "array<bigint>"
    )
