"""Side and outcome expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values a general flag reader accepts, after trimming and lower-casing.
TRUE_FLAGS = ("t", "true", "y", "yes", "1")
FALSE_FLAGS = ("f", "false", "n", "no", "0")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def radiant_won(radiant_win: str | Column = "radiant_win") -> Column:
    """Radiant won exactly when the flag is the text 't' (case-sensitive, untrimmed)."""
    return _col(radiant_win).eqNullSafe(F.lit("t"))


def side_of_slot(slot: str | Column = "player_slot") -> Column:
    """'r' for slots 0-4, 'd' for 128-132, null for any other slot."""
    s = _col(slot)
    return (F.when(s.between(0, 4), F.lit("r"))
             .when(s.between(128, 132), F.lit("d")))


def side_won(side: str | Column, radiant_win: str | Column = "radiant_win") -> Column:
    """Whether ``side`` won: radiant on a 't' flag, dire on anything else."""
    s = _col(side)
    return F.when(s == "r", radiant_won(radiant_win)).otherwise(~radiant_won(radiant_win))


def text_flag(col: str | Column) -> Column:
    """General flag reading: white space trimmed, case-free true/false words and digits, else null."""
    c = F.lower(F.regexp_replace(_col(col), "\\A\\s+|\\s+\\z", ""))
    return (F.when(c.isin(*TRUE_FLAGS), F.lit(True))
             .when(c.isin(*FALSE_FLAGS), F.lit(False))
             .otherwise(F.lit(None).cast("boolean")))


def flag_text(col: str | Column) -> Column:
    """Boolean -> 't' / 'f' as the dump writes flags."""
    c = _col(col)
    return F.when(c, F.lit("t")).when(~c, F.lit("f"))
