"""Text clean-up expressions.

Whitespace means the Unicode White_Space property (tabs, CR/LF, no-break and
ideographic spaces included), which Java regexes name ``\\p{IsWhite_Space}``.
NFC normalisation is the one step Spark has no built-in for; it runs as an
Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHITESPACE_RUN = r"\p{IsWhite_Space}+"
EDGE_WHITESPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"
# A term of a title: a maximal run of Unicode letters, marks and decimal digits.
TERM = r"[\p{L}\p{M}\p{Nd}]+"


def collapse_whitespace(c: Column) -> Column:
    """Runs of White_Space -> one ASCII space, ends trimmed, empty -> NULL."""
    # After the runs become single ASCII spaces, Spark's trim (which strips ASCII spaces)
    # finishes the job without a second regex pass.
    tidy = F.trim(F.regexp_replace(c, WHITESPACE_RUN, " "))
    return F.nullif(tidy, F.lit(""))


def strip_whitespace(c: Column) -> Column:
    """Remove every White_Space character; empty -> NULL."""
    return F.nullif(F.regexp_replace(c, WHITESPACE_RUN, ""), F.lit(""))


def is_blank(c: Column) -> Column:
    """Empty or White_Space only (stops at the first other character)."""
    return c.rlike(r"^\p{IsWhite_Space}*$")


def _make_nfc():
    # Built inside a function so the UDF body travels to executors by value and needs
    # nothing from this package on the workers.
    def to_nfc(x):
        if not isinstance(x, str):
            return None
        return x if unicodedata.is_normalized("NFC", x) else unicodedata.normalize("NFC", x)

    def nfc_series(s: pd.Series) -> pd.Series:
        return s.map(to_nfc, na_action="ignore")

    return F.pandas_udf(nfc_series, T.StringType())


nfc = _make_nfc()
nfc.__doc__ = "Unicode NFC form of a string column (Arrow-batched pandas UDF); NULL stays NULL."


def title_key(c: Column) -> Column:
    """NFC, lower case, White_Space collapsed and trimmed; blank -> NULL."""
    return collapse_whitespace(F.lower(nfc(c)))
