"""Read dates and amounts from text written in mixed ways, and set aside what can't be read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallykit.functions.dates import EXPORT_DATE_FORMATS, DateFormat, parse_any_format
from tallykit.functions.numeric import parse_numeral, strip_symbols
from tallykit.functions.text import MISSING_TOKENS, column, null_if_missing, trim_unicode

# Currency signs and the thousands separator, deleted from amounts.
AMOUNT_SYMBOLS = "$€£₹,"


def stated(value: Column) -> Column:
    """The value without white space around it; null if it is missing, a missing-value token or a dash."""
    return null_if_missing(trim_unicode(value), [*MISSING_TOKENS, "-"])


def recover(df: DataFrame, date_col: str, amount_col: str, formats: list[DateFormat] = EXPORT_DATE_FORMATS) -> DataFrame:
    """Add ``sold_at`` and ``amount`` as read from two text columns, and ``problem``.

    Each value is read by itself, in whichever shape it has. ``problem`` names
    what is stated but can't be read: date, amount or both; else it is null.
    """
    day, money = stated(column(date_col)), stated(column(amount_col))
    read = df.withColumns({"sold_at": parse_any_format(day, formats),
                           "amount": parse_numeral(trim_unicode(strip_symbols(money, AMOUNT_SYMBOLS)))})
    no_date, no_amount = day.isNotNull() & F.col("sold_at").isNull(), money.isNotNull() & F.col("amount").isNull()
    return read.withColumn("problem", F.when(no_date & no_amount, "both").when(no_date, "date").when(no_amount, "amount"))
