"""Cleaning steps for raw tables, and the full cleaning pass that chains them.

Steps, in the order ``clean_table`` applies them:

1. ``normalize_column_names``: snake_case, unique names.
2. ``drop_empty_rows``: rows null in every column go.
3. ``drop_empty_columns``: columns null in every row go.
4. ``drop_duplicate_rows``: one copy of identical rows, nulls equal, before
   any trimming, so values that differ only in outer spaces stay apart.
5. ``trim_strings``: outer Unicode whitespace removed from text.
6. ``parse_date_columns``: text columns with date-like names become
   timestamps under the format that parses most of their values.
7. ``coerce_numeric_columns``: text columns that are numerals in more than
   80% of rows become numbers after currency and percent signs are deleted.

Steps 3, 6 and 7 decide the output schema from the data. ``clean_table``
takes all three decisions from one aggregate over the deduplicated rows, which
it materialises once (as Parquet under the session's shared checkpoint folder)
so that neither the statistics pass nor the final projection recomputes the
de-duplication shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallykit.functions.dates import DATE_FORMATS, DateFormat, parse_with_format, value_shape
from tallykit.functions.numeric import DECIMAL_NUMERAL, DEFAULT_SYMBOLS, INTEGER_NUMERAL, strip_symbols
from tallykit.functions.text import MISSING_TOKENS, column, normalize_names, null_if_missing, trim_unicode
from tallykit.session import materialize

# Name fragments that mark a text column as holding dates (substring test on
# the lower-cased name).
DATE_NAME_HINTS = ("date", "time", "dt", "day", "month", "year")


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


# -- 1. names ---------------------------------------------------------------

def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised, unique snake_case name."""
    return df.toDF(*normalize_names(df.columns))


def column_name_map(spark: SparkSession, columns: list[str]) -> DataFrame:
    """(position, original, normalized) for each name, positions from 1."""
    rows = [(i, o, n) for i, (o, n) in enumerate(zip(columns, normalize_names(columns)), start=1)]
    schema = "position int, original string, normalized string"
    return spark.createDataFrame(rows, schema)


# -- missing tokens --------------------------------------------------------

def null_missing_tokens(df: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Turn text fields that are exactly a missing-value token into null."""
    text = set(string_columns(df))
    return df.select(*[null_if_missing(c, tokens).alias(c) if c in text else column(c) for c in df.columns])


# -- 2-4. empty rows, empty columns, duplicates -----------------------------

def drop_empty_rows(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Remove rows that are null in every column (of ``subset`` when given)."""
    return df.na.drop(how="all", subset=subset)


def non_null_counts(df: DataFrame, columns: list[str] | None = None) -> tuple[int, dict[str, int]]:
    """Rows, and non-null values per column, from one aggregate."""
    columns = columns or df.columns
    row = df.agg(F.count(F.lit(1)).alias("rows"),
                 *[F.count(column(c)).alias(f"c{i}") for i, c in enumerate(columns)]).first()
    return row["rows"], {c: row[f"c{i}"] for i, c in enumerate(columns)}


def drop_empty_columns(df: DataFrame, judged: list[str] | None = None) -> DataFrame:
    """Remove columns that are null in every row; a table with no rows keeps all.

    Only ``judged`` columns (all by default) can go. Empty strings are values.
    """
    rows, counts = non_null_counts(df, judged or df.columns)
    if rows == 0:
        return df
    return df.select(*[column(c) for c in df.columns if c not in counts or counts[c] > 0])


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """One row per group of identical rows, nulls comparing equal.

    A hash aggregate on all columns: copies collapse before and after the
    shuffle, so a large group of copies costs one row per task.
    """
    return df.dropDuplicates()


# -- 5. trimming -----------------------------------------------------------

def trim_strings(df: DataFrame) -> DataFrame:
    """Strip outer Unicode whitespace from every text column; null stays null."""
    text = set(string_columns(df))
    return df.select(*[trim_unicode(c).alias(c) if c in text else column(c) for c in df.columns])


# -- 6. dates ----------------------------------------------------------------

def date_candidates(df: DataFrame, hints=DATE_NAME_HINTS) -> list[str]:
    """Text columns whose lower-cased name contains a date hint."""
    return [c for c in string_columns(df) if any(h in c.lower() for h in hints)]


def _as_is(c: Column) -> Column:
    return c


def _with_shapes(df: DataFrame, columns: list[str], prepare) -> DataFrame:
    """Add ``__shape_<i>``, the letter/digit shape of each (prepared) candidate column."""
    return df.select("*", *[value_shape(prepare(column(c))).alias(f"__shape_{i}") for i, c in enumerate(columns)])


def _date_stat_aggs(columns: list[str], formats: list[DateFormat], prepare) -> list[Column]:
    """Per column and format, how many whole values parse (needs :func:`_with_shapes`)."""
    return [F.count(parse_with_format(prepare(column(c)), fmt, F.col(f"__shape_{i}"))).alias(f"date_{i}_{j}")
            for i, c in enumerate(columns) for j, fmt in enumerate(formats)]


def _pick_formats(row, columns: list[str], formats: list[DateFormat]) -> dict[str, DateFormat]:
    chosen = {}
    for i, c in enumerate(columns):
        best, best_n = None, 0
        for j, fmt in enumerate(formats):
            n = row[f"date_{i}_{j}"]
            if n > best_n:
                best, best_n = fmt, n
        if best is not None:
            chosen[c] = best
    return chosen


def choose_date_formats(df: DataFrame, columns: list[str],
                        formats: list[DateFormat] = DATE_FORMATS) -> dict[str, DateFormat]:
    """For each column the format parsing most whole values (earlier wins ties); none if nothing parses."""
    if not columns:
        return {}
    row = _with_shapes(df, columns, _as_is).agg(*_date_stat_aggs(columns, formats, _as_is)).first()
    return _pick_formats(row, columns, formats)


def apply_date_formats(df: DataFrame, chosen: dict[str, DateFormat]) -> DataFrame:
    return df.select(*[parse_with_format(column(c), chosen[c]).alias(c) if c in chosen else column(c)
                       for c in df.columns])


def parse_dates_best_format(df: DataFrame, columns: list[str],
                            formats: list[DateFormat] = DATE_FORMATS) -> DataFrame:
    """Parse the given text columns, each with its best format; unparsable values become null."""
    return apply_date_formats(df, choose_date_formats(df, columns, formats))


def parse_date_columns(df: DataFrame, formats: list[DateFormat] = DATE_FORMATS,
                       hints=DATE_NAME_HINTS) -> DataFrame:
    """Parse text columns with date-like names; a column no format fits stays unchanged."""
    return parse_dates_best_format(df, date_candidates(df, hints), formats)


# -- 7. numbers ----------------------------------------------------------------

@dataclass
class NumericDecision:
    column: str
    to_type: str  # "bigint" or "double"


def _numeric_stat_aggs(columns: list[str], symbols: str, prepare) -> list[Column]:
    aggs = []
    for i, c in enumerate(columns):
        s = strip_symbols(prepare(column(c)), symbols)
        aggs.append(F.count_if(s.rlike(DECIMAL_NUMERAL)).alias(f"num_{i}"))
        aggs.append(F.count_if(s.rlike(INTEGER_NUMERAL) & s.try_cast("bigint").isNotNull()).alias(f"int_{i}"))
    return aggs


def _pick_numeric(row, columns: list[str], rows: int, threshold: float) -> list[NumericDecision]:
    ratio = Fraction(str(threshold))
    out = []
    for i, c in enumerate(columns):
        parsed, ints = row[f"num_{i}"], row[f"int_{i}"]
        if rows > 0 and parsed * ratio.denominator > rows * ratio.numerator:
            out.append(NumericDecision(c, "bigint" if ints == parsed else "double"))
    return out


def numeric_expr(value: Column, to_type: str, symbols: str = DEFAULT_SYMBOLS) -> Column:
    """The numeral's value after deleting ``symbols``; null when it is no decimal numeral."""
    s = strip_symbols(value, symbols)
    if to_type == "bigint":
        return F.when(s.rlike(INTEGER_NUMERAL), s.try_cast("bigint"))
    return F.when(s.rlike(DECIMAL_NUMERAL), s.try_cast("double"))


def apply_numeric(df: DataFrame, decisions: list[NumericDecision], symbols: str = DEFAULT_SYMBOLS) -> DataFrame:
    by_col = {d.column: d for d in decisions}
    return df.select(*[numeric_expr(column(c), by_col[c].to_type, symbols).alias(c) if c in by_col else column(c)
                       for c in df.columns])


def coerce_numeric_columns(df: DataFrame, threshold: float = 0.8, symbols: str = DEFAULT_SYMBOLS) -> DataFrame:
    """Convert text columns whose values are numerals in more than ``threshold`` of all rows.

    Nulls count against a column; exactly the threshold is not enough. A
    converted column is bigint when every parsed value is an integer that
    fits, else double; values that do not parse become null.
    """
    columns = string_columns(df)
    if not columns:
        return df
    row = df.agg(F.count(F.lit(1)).alias("rows"), *_numeric_stat_aggs(columns, symbols, lambda c: c)).first()
    return apply_numeric(df, _pick_numeric(row, columns, row["rows"], threshold), symbols)


# -- the whole pass ----------------------------------------------------------

@dataclass
class CleanResult:
    """A cleaned table and what the pass decided and removed."""

    table: DataFrame
    rows_after_empty_drop: int | None = None
    rows_out: int = 0
    dropped_columns: list[str] = field(default_factory=list)
    date_formats: dict[str, str] = field(default_factory=dict)
    numeric_types: dict[str, str] = field(default_factory=dict)

    @property
    def duplicates_removed(self) -> int | None:
        if self.rows_after_empty_drop is None:
            return None
        return self.rows_after_empty_drop - self.rows_out


def clean(df: DataFrame, threshold: float = 0.8, symbols: str = DEFAULT_SYMBOLS,
          formats: list[DateFormat] = DATE_FORMATS, hints=DATE_NAME_HINTS) -> CleanResult:
    """Apply the seven cleaning steps in order and report what they did.

    Jobs: one that de-duplicates and materialises the rows with their copy
    counts, and one statistics aggregate over them that decides empty
    columns, date formats and numeric conversions and counts the removed
    copies. The returned table is a projection over the materialised rows.
    """
    named = normalize_column_names(df)
    copies = "__copies"
    grouped = drop_empty_rows(named).groupBy(*named.columns).agg(F.count(F.lit(1)).alias(copies))
    with_copies = materialize(grouped, "clean")
    deduped = with_copies.drop(copies)

    text = string_columns(deduped)
    candidates = [c for c in text if any(h in c.lower() for h in hints)]
    prepare = trim_unicode
    aggs = ([F.count(F.lit(1)).alias("rows"), F.sum(copies).alias("rows_kept")]
            + [F.count(column(c)).alias(f"nn_{i}") for i, c in enumerate(deduped.columns)]
            + _date_stat_aggs(candidates, formats, prepare)
            + _numeric_stat_aggs(text, symbols, prepare))
    row = _with_shapes(with_copies, candidates, prepare).agg(*aggs).first()
    rows = row["rows"]

    counts = {c: row[f"nn_{i}"] for i, c in enumerate(deduped.columns)}
    dropped = [] if rows == 0 else [c for c in deduped.columns if counts[c] == 0]
    chosen = {c: f for c, f in _pick_formats(row, candidates, formats).items() if c not in dropped}
    still_text = [c for c in text if c not in chosen]
    decisions = [d for d in _pick_numeric(row, text, rows, threshold)
                 if d.column in still_text and d.column not in dropped]

    out = deduped.drop(*dropped)
    out = trim_strings(out)
    out = apply_date_formats(out, chosen)
    out = apply_numeric(out, decisions, symbols)
    return CleanResult(
        table=out,
        rows_after_empty_drop=row["rows_kept"] or 0, rows_out=rows,
        dropped_columns=dropped,
        date_formats={c: f.pattern for c, f in chosen.items()},
        numeric_types={d.column: d.to_type for d in decisions},
    )


def clean_table(df: DataFrame, threshold: float = 0.8, symbols: str = DEFAULT_SYMBOLS) -> DataFrame:
    """The cleaned table of :func:`clean`."""
    return clean(df, threshold, symbols).table


def clean_until_stable(df: DataFrame, threshold: float = 0.8, symbols: str = DEFAULT_SYMBOLS) -> DataFrame:
    """Clean the table, then its output, until a pass changes neither schema nor row count.

    A pass can only rename, drop, retype or remove rows, and trimming and
    parsing are idempotent, so an unchanged schema and row count mean an
    unchanged table. Later passes remove the rows trimming made identical.
    """
    result = clean(df, threshold, symbols)
    while True:
        again = clean(result.table, threshold, symbols)
        if again.table.schema == result.table.schema and again.rows_out == result.rows_out:
            return again.table
        result = again


# -- many tables at once -------------------------------------------------------

def clean_groups(df: DataFrame, group: str, threshold: float = 0.8, symbols: str = DEFAULT_SYMBOLS,
                 formats: list[DateFormat] = DATE_FORMATS, hints=DATE_NAME_HINTS) -> tuple[DataFrame, DataFrame]:
    """Clean the rows of every ``group`` as a table of its own: (cleaned rows, log).

    ``df`` holds text columns besides the group. One aggregate over all rows
    decides every group's date formats and numeric columns, and the decisions
    are joined back to the rows, so any number of groups takes the same few
    jobs. As groups may differ in types, cleaned values are text in the form
    their type would have; a column without values stays, and is null.

    The log has a row per group: rows_before, duplicates_removed, rows_after and
    numeric_columns (names in ascending order, joined by commas).
    """
    columns, prepare = [c for c in df.columns if c != group], trim_unicode
    candidates = [c for c in columns if any(h in c.lower() for h in hints)]
    counted = materialize(df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
                          .withColumn("__filled", F.coalesce(*map(column, columns)).isNotNull()), "clean_groups")
    filled = F.col("__filled")
    stats = _with_shapes(counted, candidates, prepare).groupBy(column(group)).agg(
        F.sum("__copies").alias("rows_before"), F.count_if(filled).alias("rows_after"),
        F.coalesce(F.sum(F.when(filled, F.col("__copies") - 1)), F.lit(0)).alias("duplicates_removed"),
        *_date_stat_aggs(candidates, formats, prepare), *_numeric_stat_aggs(columns, symbols, prepare))

    ratio, kinds = Fraction(str(threshold)), []
    for i, c in enumerate(columns):
        enough = F.col(f"num_{i}") * ratio.denominator > F.col("rows_after") * ratio.numerator
        kind = F.when(enough, F.when(F.col(f"int_{i}") == F.col(f"num_{i}"), "bigint").otherwise("double"))
        if c in candidates:
            parsed = [F.col(f"date_{candidates.index(c)}_{j}") for j in range(len(formats))]
            best = F.array_max(F.array(*parsed))
            kind = F.when(best > 0, F.array_position(F.array(*parsed), best).cast("string")).otherwise(kind)
        kinds.append(kind.alias(f"__kind_{i}"))
    log = materialize(stats.select(column(group), "rows_before", "duplicates_removed", "rows_after", *kinds), "cleaning_log")

    def cleaned(i: int, c: str) -> Column:
        value, kind = trim_unicode(c), F.col(f"__kind_{i}")
        found = F.when(kind.isNull(), value)
        for to_type in ("bigint", "double"):
            found = found.when(kind == to_type, numeric_expr(value, to_type, symbols).cast("string"))
        for j, fmt in enumerate(formats if c in candidates else [], start=1):
            found = found.when(kind == str(j), parse_with_format(value, fmt).cast("string"))
        return found.alias(c)

    rows = counted.filter(filled).join(log, group).select(column(group), *[cleaned(i, c) for i, c in enumerate(columns)])
    numeric = F.array(*[F.when(F.col(f"__kind_{columns.index(c)}").isin("bigint", "double"), F.lit(c)) for c in sorted(columns)])
    return rows, log.select(column(group), "rows_before", "duplicates_removed", "rows_after", F.array_join(numeric, ",").alias("numeric_columns"))
