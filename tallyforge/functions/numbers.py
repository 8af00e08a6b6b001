"""Numeric parsing, clamping and rounding."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"\A\s*+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\s*+\z"
ZERO_TOLERANCE = 1e-12


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), and null for null input."""
    return F.abs(value) < float("inf")


def to_number(text: Column, without: Sequence[str] = ()) -> Column:
    """Parse ``text`` as a finite decimal number after removing the ``without`` substrings; return null if invalid."""
    for substring in without:
        text = F.replace(text, F.lit(substring))
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & is_finite(number), number)


def ordinal_encode(
    text: Column, levels: Mapping[int, Sequence[str]], default: int | None = None
) -> Column:
    """Map ``text`` to its ordinal code in ``levels`` by exact match, falling back to ``default``."""
    return F.coalesce(
        *[F.when(text.isin(*labels), code) for code, labels in levels.items()],
        F.lit(default)
    )


def zero_if_negligible(value: Column, tolerance: float = ZERO_TOLERANCE) -> Column:
    """Replace near-zero values caused by floating-point error with exactly zero."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def is_non_constant(value: Column | str) -> Column:
    """Check whether a group's values differ. Variance merged across tasks can be nonzero even for constant values."""
    return F.min(value) < F.max(value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def clamp(
    value: Column, low: Column | float | None, high: Column | float | None
) -> Column:
    """Clamp ``value`` to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return (
        F.when(value < F.lit(low), low).when(value > F.lit(high), high).otherwise(value)
    )


def quantize_half_down(value: Column, low: float, high: float, step: float) -> Column:
    """Clamp to ``[low, high]`` and round to the nearest multiple of ``step``, rounding ties down."""
    return F.ceil(clamp(value, low, high) / step - 0.5) * step


def quantize_half_even(value: Column, low: float, high: float) -> Column:
    """Clamp to ``[low, high]`` and round to the nearest integer, rounding ties to even."""
    return F.bround(clamp(value, low, high))
