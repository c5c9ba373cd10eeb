"""Name-cleaning column expressions.  All run JVM-side inside whole-stage codegen."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters kept by the ASCII punctuation rule: ASCII letters and digits, '_'
# and Java's ASCII whitespace class (space, tab, LF, VT, FF, CR).
ASCII_PUNCT = r"[^A-Za-z0-9_\s]"
# Characters kept by the Unicode rule: letters, combining marks and numbers of
# every script, '_' and whitespace.
UNICODE_PUNCT = r"[^\p{L}\p{M}\p{N}_\s]"

UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"


def strip_punct(c: Column, unicode: bool = False) -> Column:
    """Delete punctuation; NULL stays NULL.  No trimming or case change."""
    return F.regexp_replace(c, UNICODE_PUNCT if unicode else ASCII_PUNCT, "")


def ascii_lower(c: Column) -> Column:
    """Lower-case the ASCII letters only, leaving every other character as is."""
    return F.translate(c, UPPER_ASCII, LOWER_ASCII)


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing ASCII whitespace (not only U+0020)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def format_name(c: Column) -> Column:
    """Strip spaces and quotes at the ends, collapse whitespace runs, capitalise words."""
    ends = F.regexp_replace(c, r"""^[ '"]+|[ '"]+\z""", "")
    collapsed = F.regexp_replace(ends, r"(?U)\s+", " ")
    return F.initcap(F.regexp_replace(collapsed, "^ | $", ""))


def search_string(first: Column, middle: Column, last: Column) -> Column:
    """The name sent to a registry search: ``first [middle] last``, ends stripped.

    A NULL part is left out, as is an empty middle name; an empty first or
    last name still contributes its separator, which the final strip removes.
    """
    return strip_whitespace(F.concat_ws(" ", first, F.nullif(middle, F.lit("")), last))


def fold(c: Column) -> Column:
    """Comparison form of a name: ASCII punctuation deleted, lower-cased, trimmed."""
    return strip_whitespace(F.lower(strip_punct(c)))


def tokens(c: Column) -> Column:
    """Non-empty whitespace-separated words of ``fold(c)``; NULL for NULL input."""
    return F.filter(F.split(fold(c), r"\s+"), lambda t: t != "")


def last_token(words: Column) -> Column:
    """Last element of a word array, NULL when the array is NULL or empty."""
    return F.try_element_at(words, F.lit(-1))


def block_key(c: Column) -> Column:
    """Surname block key: the last token of the folded name, NULL if none."""
    return last_token(tokens(c))


def composed(c: Column) -> Column:
    """Accented letters in composed form (NFC), for which Spark has no function."""

    @F.pandas_udf(StringType())
    def nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return nfc(c)


def compared(c: Column) -> Column:
    """A name for comparison: single spaces, lower case, composed; empty for NULL."""
    return F.coalesce(F.lower(composed(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")))), F.lit(""))
