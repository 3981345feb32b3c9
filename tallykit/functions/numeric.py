"""Numeric column expressions: exact rounding and lenient number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal numeral: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Spark's own casts also take 1d, 2f, 0x1p3, NaN
# and Infinity; this pattern is checked first so that those stay text.
DECIMAL_NUMERAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
INTEGER_NUMERAL = r"^[+-]?\d+$"

# Characters deleted from text before it is tried as a number: currency and
# percent signs and the thousands separator.
DEFAULT_SYMBOLS = "$,€£%"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_ratio(numerator, denominator) -> Column:
    """numerator / denominator as an exact decimal; null when the divisor is 0 or null."""
    den = _col(denominator).cast("decimal(20,0)")
    return F.when(den != 0, _col(numerator) / den)


def round_half_up(value, places: int) -> Column:
    """Round half away from zero on the exact decimal value, returned as double.

    ``F.round`` on a decimal column is exact; on a double it would round the
    binary value, so callers pass decimals wherever the input is money.
    """
    return F.round(_col(value), places).cast("double")


def round_half_even(value, places: int) -> Column:
    """Round half to even on the exact decimal value, returned as double."""
    return F.bround(_col(value), places).cast("double")


def mean_rounded(total, count, places: int = 2) -> Column:
    """total / count rounded half away from zero; null when count is 0."""
    return round_half_up(exact_ratio(total, count), places)


def percent_change(current, previous, places: int = 1) -> Column:
    """100 * (current - previous) / previous, rounded half away from zero.

    Null when previous is null or 0; a negative previous flips the sign, as the
    divisor takes no absolute value.
    """
    cur, prev = _col(current), _col(previous)
    change = (cur - prev) * F.lit(100)
    return F.when(prev != 0, F.round(change / prev, places)).cast("double")


def percent_of(part, whole, places: int = 1, half_even: bool = False) -> Column:
    """100 * part / whole rounded to ``places``; null when whole is 0."""
    ratio = F.when(_col(whole) != 0,
                   _col(part).cast("decimal(20,0)") * F.lit(100) / _col(whole).cast("decimal(20,0)"))
    return round_half_even(ratio, places) if half_even else round_half_up(ratio, places)


def strip_symbols(value, symbols: str = DEFAULT_SYMBOLS) -> Column:
    """Delete each of ``symbols`` from the text."""
    return F.translate(_col(value), symbols, "")


def parse_numeral(text) -> Column:
    """The double value of a decimal numeral, or null for anything else."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_NUMERAL), t.try_cast("double"))
