"""Match-level operators: current record per match, lobby and mode filters.

A match can appear in the dump several times: identical copies, and later
re-dumps of the same match.  The current record of a match is the row with
the latest ``ingested_at``.  It is chosen with an aggregation, not a
window: ``max(struct(ingested_at, ...))`` is combined map-side, so copies of
one match collapse before the shuffle and a match with an enormous number
of copies never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FULL_LOBBY = 10
RANKED_MODE = 1


def latest_per_match(match_dump: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """One row per match_id: ``columns`` of the row with the latest ingested_at.

    Ties on ingested_at between differing rows resolve to the greatest
    (ingested_at, *columns) tuple, which is deterministic.
    """
    cols = [c for c in columns if c not in ("match_id", "ingested_at")]
    latest = F.max(F.struct(F.col("ingested_at"), *[F.col(c) for c in cols])).alias("r")
    return (match_dump
            .groupBy("match_id")
            .agg(latest)
            .select("match_id", *[F.col(f"r.{c}").alias(c) for c in ["ingested_at", *cols]]))


def full_lobby(df: DataFrame) -> DataFrame:
    """Matches with exactly ten human players; null never passes."""
    return df.where(F.col("human_players") == FULL_LOBBY)


def ranked_mode(df: DataFrame) -> DataFrame:
    """Matches of game mode 1; null never passes."""
    return df.where(F.col("game_mode") == RANKED_MODE)


def project_match_fields(match_dump: DataFrame) -> DataFrame:
    """Lobby and mode filters, then only the fields the roster build reads."""
    return ranked_mode(full_lobby(match_dump)).select("match_id", "radiant_win", "pgroup")


def dedupe_match_dump(match_dump: DataFrame) -> DataFrame:
    """Current record per match with how many dump rows the match has."""
    latest = F.max(F.struct("ingested_at", "radiant_win", "parse_status")).alias("r")
    return (match_dump.groupBy("match_id")
            .agg(latest, F.count(F.lit(1)).alias("dump_rows"))
            .select("match_id", "r.ingested_at", "r.radiant_win", "r.parse_status", "dump_rows"))
