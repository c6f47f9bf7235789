"""Text and CSV readers and writers for dump files and exports.

Readers declare their schema and infer nothing.  Quoting follows the dump:
double quotes, inner quotes doubled (``escape='"'``); Spark's default
backslash escape would silently cut fields that hold commas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanelens.functions.outcome import flag_text
from lanelens.functions.text import drop_trailing_cr
from lanelens.schemas import PLAYER_SCHEMA, ROSTER_SLOTS, STAT_COLUMNS, TEAM_SIZE

CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "header": "false", "mode": "PERMISSIVE"}


def scan_text_lines(spark: SparkSession, uri: str) -> DataFrame:
    """One row per line of a text file or folder at a path or object store URI.

    Lines end at a newline; one carriage return before it belongs to the
    terminator.  Nothing else is touched.  The URI scheme (file, hdfs, s3a,
    ...) selects the file system, so every store is read the same way.
    """
    lines = spark.read.option("lineSep", "\n").option("wholetext", "false").text(uri)
    return lines.select(drop_trailing_cr("value").alias("value"))


def scan_player_stats(spark: SparkSession, path: str) -> DataFrame:
    """All columns of a 56-column statistics dump; the reader parses only those that are used."""
    return spark.read.options(**CSV_OPTIONS).schema(PLAYER_SCHEMA).csv(path)


def scan_players(spark: SparkSession, path: str) -> DataFrame:
    """The ids and five scoring statistics of a 56-column statistics dump."""
    return scan_player_stats(spark, path).select("match_id", "account_id", *STAT_COLUMNS)


def _text_schema(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def _flag(c: str) -> F.Column:
    return F.when(F.col(c) == "t", F.lit(True)).when(F.col(c) == "f", F.lit(False))


def scan_wide_roster(spark: SparkSession, path: str) -> DataFrame:
    """Wide roster export: 40 fields per line, (match, account, side, t/f) per slot.

    Flags are read as text and mapped ('t' true, 'f' false); a CSV boolean
    column would read 't' as null.  Match ids are read whole.
    """
    names = []
    for s in ROSTER_SLOTS:
        names += [f"match_{s}", f"account_{s}", f"side_{s}", f"win_{s}"]
    df = spark.read.options(**CSV_OPTIONS).schema(_text_schema(names)).csv(path)
    cols = [F.col(f"match_{ROSTER_SLOTS[0]}").try_cast("bigint").alias("match_id")]
    for s in ROSTER_SLOTS:
        cols += [F.col(f"account_{s}").try_cast("bigint").alias(f"account_{s}"),
                 F.col(f"side_{s}").alias(f"side_{s}"),
                 _flag(f"win_{s}").alias(f"win_{s}")]
    return df.select(*cols)


TEAM_BLOCK = ("match_id", "account_id", "side", "win", *STAT_COLUMNS)


def scan_team_rows(spark: SparkSession, path: str) -> DataFrame:
    """Team-row export: five blocks of nine fields per line -> one row per member."""
    names = [f"{f}_{k}" for k in range(1, TEAM_SIZE + 1) for f in TEAM_BLOCK]
    df = spark.read.options(**CSV_OPTIONS).schema(_text_schema(names)).csv(path)
    blocks = F.array(*[
        F.struct(F.lit(k).alias("member"),
                 F.col(f"match_id_{k}").try_cast("bigint").alias("match_id"),
                 F.col(f"side_{k}").alias("side"),
                 F.col(f"account_id_{k}").try_cast("bigint").alias("account_id"),
                 _flag(f"win_{k}").alias("win"),
                 *[F.col(f"{c}_{k}").try_cast("int").alias(c) for c in STAT_COLUMNS])
        for k in range(1, TEAM_SIZE + 1)])
    return (df.select(F.inline(blocks))
            .select("match_id", "side", "member", "account_id", "win", *STAT_COLUMNS))


def write_lines(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a one-column DataFrame of text as plain lines, overwriting by default."""
    lines.write.mode(mode).option("lineSep", "\n").text(path)


def roster_line(wide: DataFrame, sep: str) -> DataFrame:
    """Wide roster rows -> one line: (match, account, side, t/f) for each slot."""
    parts = []
    for s in ROSTER_SLOTS:
        parts += [F.col("match_id").cast("string"), F.col(f"account_{s}").cast("string"),
                  F.col(f"side_{s}"), flag_text(f"win_{s}")]
    return wide.select(F.concat_ws(sep, *parts).alias("value"))


def team_line(teams: DataFrame) -> DataFrame:
    """Assembled teams -> one comma-separated line of five nine-field blocks."""
    parts = []
    for k in range(TEAM_SIZE):
        p = F.col("players")[k]
        parts += [F.col("match_id").cast("string"), p["account_id"].cast("string"), F.col("side"),
                  flag_text("win"), *[p[c].cast("string") for c in STAT_COLUMNS]]
    return teams.select(F.concat_ws(",", *parts).alias("value"))
