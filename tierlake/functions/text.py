"""Text normalisation for location names, types and brewery names.

All of these are plain Column expressions over Spark built-ins, so they
stay inside whole-stage codegen. The two Unicode normal forms (NFC and
NFKD) have no Spark built-in; they are Arrow-batched pandas UDFs meant
for the distinct values of a column, not for the hot path.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


# Characters a slug keeps; every maximal run of anything else becomes "_".
SLUG_OUTSIDE = "[^a-z0-9]+"
SLUG_FILL = "_"

# Java's \s restricted to ASCII misses no-break and other Unicode spaces;
# the (?U) flag makes \s mean the Unicode White_Space property.
_EDGE_WHITE = r"(?U)^\s+|\s+$"
_INNER_WHITE = r"(?U)\s+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def unicode_lower(c: str | Column) -> Column:
    """Lower-case with the Unicode default full case mapping (locale-free)."""
    return F.lower(_col(c))


def replace_runs(c: str | Column) -> Column:
    """Replace each maximal run of characters outside a-z and 0-9 with one '_'."""
    return F.regexp_replace(_col(c), SLUG_OUTSIDE, SLUG_FILL)


def slug(c: str | Column) -> Column:
    """Trim spaces, lower-case, then collapse other runs to '_'. NULL stays NULL.

    Accents are not folded, so 'São' gives 's_o'; '' stays ''.
    """
    return replace_runs(unicode_lower(trim_spaces(c)))


def location_key(c: str | Column) -> Column:
    """The slug with '' turned into NULL, as a partition directory stores it."""
    s = slug(c)
    return F.when(s != F.lit(""), s)


def strip_white(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), _EDGE_WHITE, "")


def type_key(c: str | Column) -> Column:
    """Normal form of a type label: edge white space removed, lower-cased."""
    return F.lower(strip_white(c))


def name_key(c: str | Column) -> Column:
    """Lower-cased name with edge white space removed and inner runs made one space."""
    return F.regexp_replace(strip_white(F.lower(_col(c))), _INNER_WHITE, " ")


def _normalizer(form: str, drop_marks: bool):
    """A pandas UDF applying one Unicode normal form.

    Built inside a function so the task code is shipped by value and
    executors need no copy of this package.
    """

    def normalize(s: pd.Series) -> pd.Series:
        def one(v):
            if v is None:
                return None
            out = unicodedata.normalize(form, v)
            if drop_marks:
                out = "".join(ch for ch in out if unicodedata.category(ch) != "Mn")
            return out

        return s.map(one)

    return F.pandas_udf(normalize, "string")


def fold_accents(c: str | Column) -> Column:
    """NFKD decomposition with nonspacing marks (category Mn) removed."""
    return _normalizer("NFKD", True)(_col(c))


def nfc(c: str | Column) -> Column:
    """Unicode canonical composition (NFC)."""
    return _normalizer("NFC", False)(_col(c))


__all__ = [
    "SLUG_FILL",
    "SLUG_OUTSIDE",
    "fold_accents",
    "location_key",
    "name_key",
    "nfc",
    "replace_runs",
    "slug",
    "strip_white",
    "trim_spaces",
    "type_key",
    "unicode_lower",
]
