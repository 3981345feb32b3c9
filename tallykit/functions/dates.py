"""Lenient date parsing with a fixed list of candidate formats."""

from __future__ import annotations

import itertools
import re
import string
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_OF_DAY_PATTERN = "HH:mm:ss"


def _field_shapes(token: str) -> list[str]:
    """Value shapes of one field of a pattern, or of the text between fields."""
    if token == "MMM":
        return ["aaa"]
    if token[0] == "'":  # quoted text, where two quotes stand for one
        return [re.sub("[A-Za-z]", "a", re.sub("[0-9]", "d", token[1:-1])) or "'"]
    if token[0] in "yMdHmsS":
        return ["d", "dd"] if len(token) == 1 and token != "S" else ["d" * len(token)]
    return [token]


def pattern_shapes(pattern: str) -> frozenset[str]:
    """Every shape (letters as ``a``, digits as ``d``) a whole value written in ``pattern`` can have.

    Fields are years, months (MMM for a short name), days, hours, minutes,
    seconds and their fractions; letters between them stand in quotes.
    """
    tokens = re.findall(r"'[^']*'|y+|M+|d+|H+|m+|s+|S+|[^A-Za-z']+|.", pattern)
    unknown = [t for t in tokens if t[0].isalpha() and t[0] not in "yMdHmsS" or len(t) > 3 and t[0] == "M"]
    if unknown:
        raise ValueError(f"date pattern {pattern!r} has unsupported fields {unknown}")
    return frozenset("".join(p) for p in itertools.product(*map(_field_shapes, tokens)))


@dataclass(frozen=True)
class DateFormat:
    """A date pattern for Spark's parser, with the value shapes it accepts.

    A value is tried with the pattern only when its whole shape fits, which
    keeps Spark's parser from accepting partial shapes (a bare year parses as
    a date otherwise) and avoids a parse attempt per format. Every format
    also accepts a time of day ``HH:mm:ss`` after one space.
    """

    name: str
    pattern: str
    date_shapes: frozenset[str] = field(init=False)
    time_shapes: frozenset[str] = field(init=False)

    def __post_init__(self):
        object.__setattr__(self, "date_shapes", pattern_shapes(self.pattern))
        object.__setattr__(self, "time_shapes", pattern_shapes(f"{self.pattern} {TIME_OF_DAY_PATTERN}"))


# Candidate formats in tie-break order: when two parse equally many values of a
# column, the earlier one wins.
DATE_FORMATS = [
    DateFormat("iso", "yyyy-MM-dd"),
    DateFormat("month_first_slash", "M/d/yyyy"),
    DateFormat("day_first_slash", "d/M/yyyy"),
    DateFormat("year_first_slash", "yyyy/M/d"),
    DateFormat("month_first_dash", "M-d-yyyy"),
    DateFormat("day_first_dash", "d-M-yyyy"),
    DateFormat("day_month_name", "d MMM yyyy"),
    DateFormat("month_name_day", "MMM d, yyyy"),
]


def value_shape(value: Column) -> Column:
    """The value with every ASCII letter as ``a`` and every digit as ``d`` (two translations, no regex)."""
    letters = F.translate(value, string.ascii_letters, "a" * len(string.ascii_letters))
    return F.translate(letters, string.digits, "d" * 10)


def parse_with_format(value: Column, fmt: DateFormat, shape: Column | None = None) -> Column:
    """The timestamp (no zone) of a value written whole in ``fmt``, else null.

    Impossible dates such as 2024-02-30 give null. Parsing runs in the
    session time zone and is cast straight back, so wall-clock values are
    kept (sessions built by this library use UTC). ``shape`` may carry
    :func:`value_shape` of the value when it is already computed.
    """
    shape = shape if shape is not None else value_shape(value)
    date_only = F.try_to_timestamp(value, F.lit(fmt.pattern))
    with_time = F.try_to_timestamp(value, F.lit(f"{fmt.pattern} {TIME_OF_DAY_PATTERN}"))
    parsed = (F.when(shape.isin(sorted(fmt.date_shapes)), date_only)
               .when(shape.isin(sorted(fmt.time_shapes)), with_time))
    return parsed.cast("timestamp_ntz")


# The shapes in which exports write sale dates; each value is read in the first that fits.
EXPORT_DATE_FORMATS = [
    DateFormat("year_first_dash", "yyyy-M-d"),
    DateFormat("month_first_slash", "M/d/yyyy"),
    DateFormat("day_first_dash", "d-M-yyyy"),
    DateFormat("day_month_name", "d MMM yyyy"),
]


def parse_any_format(value: Column, formats: list[DateFormat] = EXPORT_DATE_FORMATS) -> Column:
    """The timestamp (no zone) of a value written whole in any of the formats, else null.

    A time ``HH:mm:ss``, with or without a fraction, may follow after a space or
    a T; without one it is midnight.
    """
    time = F.regexp_extract(value, r"[ T](\d{2}:\d{2}:\d{2}(\.\d+)?)$", 1)
    day = F.when(time == "", value).otherwise(F.left(value, F.length(value) - F.length(time) - 1))
    shape = value_shape(day)
    found = F.coalesce(*[F.when(shape.isin(sorted(fmt.date_shapes)), F.try_to_timestamp(day, F.lit(fmt.pattern))) for fmt in formats])
    midnight = found.cast("timestamp_ntz")
    timed = F.concat(F.date_format(midnight, "yyyy-MM-dd "), time).try_cast("timestamp_ntz")
    return F.when(time == "", midnight).otherwise(timed)
