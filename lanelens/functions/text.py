"""Column expressions over raw dump text.

The dump is comma-separated text with double-quote quoting: a field holding
a comma or a quote is quoted and its inner quotes are doubled.  These
expressions validate that grammar, cut lines the way the legacy width test
does, and undo the quoting, all as JVM-side column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quoted section, emptied, next to anything but a comma, another section or the line's end.
_MISPLACED_QUOTE = '[^,"]"|"[^,"]'
_INTEGER = "\\A-?[0-9]+\\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_trailing_cr(c: str | Column) -> Column:
    """Remove one carriage return at the very end of the text."""
    x = _col(c)
    return F.when(x.endswith("\r"), x.substr(F.lit(1), F.length(x) - 1)).otherwise(x)


def char_count(c: str | Column, ch: str) -> Column:
    x = _col(c)
    return F.length(x) - F.length(F.replace(x, F.lit(ch), F.lit("")))


def masked_quotes(c: str | Column) -> Column:
    """The line with each quoted section emptied, its quotes kept.

    ``"[^"]*"`` consumes a run of non-quote characters without
    backtracking, so arbitrarily long quoted fields are safe.
    """
    return F.regexp_replace(_col(c), '"[^"]*"', '""')


def csv_well_formed(c: str | Column) -> Column:
    """True when every field is plain or fully quoted with doubled inner quotes.

    One search for a fault, which needs no stack however long the line is.
    """
    return (char_count(c, '"') % 2 == 0) & ~masked_quotes(c).rlike(_MISPLACED_QUOTE)


def csv_field_count(c: str | Column) -> Column:
    """Number of fields, counting only commas outside quoted sections."""
    return F.size(F.split(masked_quotes(c), ",", -1))


def is_integer_text(c: str | Column) -> Column:
    """Optional minus sign followed by ASCII digits only."""
    return _col(c).rlike(_INTEGER)


def comma_pieces(c: str | Column) -> Column:
    """Cut at every comma, ignoring quotes; empty pieces are kept."""
    return F.split(_col(c), ",", -1)


def unquote_csv_text(c: str | Column) -> Column:
    """Undo doubled quotes, then drop the first and last character."""
    x = F.replace(_col(c), F.lit('""'), F.lit('"'))
    return x.substr(F.lit(2), F.length(x) - 2)


def strip_id_suffix(c: str | Column) -> Column:
    """Drop a one-character type suffix and read the rest as BIGINT, else null."""
    x = _col(c)
    body = x.substr(F.lit(1), F.length(x) - 1)
    return F.when(is_integer_text(body), body.try_cast("bigint"))


def account_ref(c: str | Column) -> Column:
    """Account id named by typed text: spaces/tabs trimmed, optional minus, ASCII digits."""
    t = F.regexp_replace(_col(c), "\\A[ \\t]+|[ \\t]+\\z", "")
    return F.when(is_integer_text(t), t.try_cast("bigint"))


def integer_array(c: str | Column, kind: str = "bigint") -> Column:
    """A JSON array of integers as an array of ``kind``, null for anything else."""
    # The parser stops at the end of the array, whatever follows.
    return F.when(_col(c).rlike(r"^[^\]]*\]\s*$"), F.from_json(_col(c), f"array<{kind}>"))
