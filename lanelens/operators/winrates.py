"""Win-rate aggregations over ranked rows.

All of them are hash aggregations keyed by (account_id, position) with
partial aggregation before the shuffle, so the anonymous account, which
holds a large share of all ranked rows, is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ("account_id", "position")


def _wins(col: str = "win"):
    return F.count_if(F.col(col)).cast("bigint")


def position_winrates(ranked: DataFrame, key: tuple[str, ...] = KEY) -> DataFrame:
    """games, wins and winrate = wins / games (0.0 without wins) per key."""
    return (ranked.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("games"), _wins().alias("wins"))
            .withColumn("winrate", F.col("wins").cast("double") / F.col("games").cast("double")))


def count_games(ranked: DataFrame) -> DataFrame:
    return ranked.groupBy(*KEY).agg(F.count(F.lit(1)).alias("games"))


def count_wins(ranked: DataFrame) -> DataFrame:
    """Won ranked rows per key; keys without a win have no row."""
    return ranked.where(F.col("win")).groupBy(*KEY).agg(F.count(F.lit(1)).alias("wins"))


def filter_wins(ranked: DataFrame) -> DataFrame:
    return ranked.where(F.col("win"))


def winrate_by_position(ranked: DataFrame) -> DataFrame:
    return position_winrates(ranked).select(*KEY, "winrate")


def union_merge_counts(games: DataFrame, wins: DataFrame) -> DataFrame:
    """Stack game and win counts and merge them per key; wins default to 0.

    Keys come from the game counts.  Both inputs are small aggregates keyed
    alike, so the merge is one more keyed aggregation over their union.
    """
    stacked = (games.select(*KEY, "games", F.lit(None).cast("bigint").alias("wins"))
               .unionByName(wins.select(*KEY, F.lit(None).cast("bigint").alias("games"), "wins")))
    return (stacked.groupBy(*KEY)
            .agg(F.sum("games").alias("games"), F.coalesce(F.sum("wins"), F.lit(0)).cast("bigint").alias("wins"))
            .where(F.col("games").isNotNull()))


def keyed_winrates(winrates: DataFrame) -> DataFrame:
    """(key struct, winrate) pairs, the shape of a keyed reduce result."""
    return winrates.select(F.struct(*KEY).alias("key"), "winrate")


def flatten_key(pairs: DataFrame) -> DataFrame:
    """Flatten (key struct, value) pairs into plain columns."""
    return pairs.select("key.*", "winrate")
