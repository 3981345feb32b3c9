"""Column expressions agree with plain-Python versions of the same rules on generated text."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallykit.functions.dates import DATE_FORMATS, parse_with_format
from tallykit.functions.numeric import DECIMAL_NUMERAL, parse_numeral, strip_symbols
from tallykit.functions.text import UNICODE_WHITESPACE, normalize_names, trim_unicode

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

numeral_text = st.lists(st.sampled_from(list("0123456789.-+eE$,€£%₹ xNa")), min_size=0, max_size=9).map("".join)


def python_numeral(text):
    """The rule in plain Python: delete the symbols, then a decimal numeral or nothing."""
    cleaned = re.sub("[$,€£%]", "", text)
    return float(cleaned) if re.fullmatch(DECIMAL_NUMERAL[1:-1], cleaned) else None


@SETTINGS
@given(st.lists(numeral_text, min_size=1, max_size=20))
def test_numeral_parsing_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.x for r in df.select(parse_numeral(strip_symbols(F.col("v"))).alias("x")).collect()]
    assert got == [python_numeral(v) for v in values]


spaced_text = st.text(alphabet=st.sampled_from(list("ab ") + list(UNICODE_WHITESPACE)), max_size=8)


@SETTINGS
@given(st.lists(spaced_text, min_size=1, max_size=20))
def test_trim_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.x for r in df.select(trim_unicode("v").alias("x")).collect()]
    assert got == [v.strip(UNICODE_WHITESPACE) for v in values]


@given(st.lists(st.text(alphabet=st.sampled_from(list("aB -/_($)é1")), max_size=6), min_size=1, max_size=8))
def test_normalized_names_are_unique_and_stable(names):
    out = normalize_names(names)
    assert len(set(out)) == len(out)
    assert all(re.fullmatch(r"\w+", n) for n in out)
    assert normalize_names(out) == out


dates = st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2030, 12, 31))


def python_iso(text):
    """ISO dates and date-times written whole, parsed with the standard library."""
    for fmt in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S"):
        try:
            if re.fullmatch(r"\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?", text):
                return dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
    return None


@SETTINGS
@given(st.lists(st.one_of(dates.map(lambda d: d.isoformat()),
                          dates.map(lambda d: d.strftime("%Y-%m-%d 10:11:12")),
                          dates.map(lambda d: f"{d.month}/{d.day}/{d.year}"),
                          st.sampled_from(["2024-02-30", "2023-13-01", "2024", "tbd", "", "2024-1-5"])),
                min_size=1, max_size=20))
def test_iso_parsing_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.x for r in df.select(parse_with_format(F.col("v"), DATE_FORMATS[0]).alias("x")).collect()]
    assert got == [python_iso(v) for v in values]
