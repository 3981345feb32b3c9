"""Text column expressions and column-name normalising."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property: tab, line feed, vertical
# tab, form feed, carriage return, space, next line, no-break space, ogham
# space mark, the spaces U+2000 to U+200A, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
UNICODE_WHITESPACE = ("\t\n\u000b\u000c\r \u0085\u00a0\u1680"
                      + "".join(chr(c) for c in range(0x2000, 0x200B))
                      + "\u2028\u2029\u202f\u205f\u3000")

# Field values a CSV reader takes as missing: the empty string and the usual
# spellings of NA, NULL, None and NaN.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def column(name: str) -> Column:
    """The column of this exact name, whatever dots or backticks it holds."""
    return F.col(f"`{name.replace('`', '``')}`")


def _col(c) -> Column:
    return column(c) if isinstance(c, str) else c


def trim_unicode(value) -> Column:
    """Strip outer Unicode whitespace; null stays null, blank becomes ''.

    A character-set trim, not a regex: the JVM regex engine with Unicode
    classes costs several times more per value.
    """
    return F.trim(_col(value), F.lit(UNICODE_WHITESPACE))


def null_if_missing(value, tokens=MISSING_TOKENS) -> Column:
    """Null when the whole value is one of the missing-value tokens."""
    c = _col(value)
    return F.when(~c.isin(list(tokens)), c)


# Fat-content spellings folded to their canonical label, compared after trimming
# and lower-casing.
FAT_CONTENT_LABELS = {"low fat": "Low Fat", "lf": "Low Fat", "regular": "Regular", "reg": "Regular"}


def harmonize_fat_content(value) -> Column:
    """Fold the fat-content spellings into Low Fat and Regular; anything else is null."""
    key = F.lower(trim_unicode(value))
    expr = None
    for spelling, label in FAT_CONTENT_LABELS.items():
        expr = (F.when(key == spelling, label) if expr is None
                else expr.when(key == spelling, label))
    return expr


_SEPARATORS = re.compile(r"[\s\-/]+")
_NON_WORD = re.compile(r"[^\w]")


def normalize_name(name: str) -> str:
    """Trim, lower-case, runs of whitespace, - or / to one _, drop other non-word characters.

    Camel case is not split and stray underscores stay: ``Price ($)`` gives
    ``price_``. Unicode letters and digits survive.
    """
    return _NON_WORD.sub("", _SEPARATORS.sub("_", name.strip().lower()))


def normalize_names(names: list[str]) -> list[str]:
    """Normalise each name and make the result unique.

    A name equal to an earlier result gets ``_2``, ``_3``, ...; an empty result
    becomes ``col_<position>`` (from 1).
    """
    out: list[str] = []
    seen: set[str] = set()
    for position, name in enumerate(names, start=1):
        base = normalize_name(name) or f"col_{position}"
        candidate, k = base, 1
        while candidate in seen:
            k += 1
            candidate = f"{base}_{k}"
        seen.add(candidate)
        out.append(candidate)
    return out
