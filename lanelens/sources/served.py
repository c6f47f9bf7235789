"""The served win-rate table: (user_id, position, winrate) for lookups.

The table is Parquet.  Besides the three served columns it keeps games and
wins, so it can be merged with new batches without recomputing history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SERVED_COLUMNS = ("user_id", "position", "winrate", "games", "wins")


def to_served(winrates: DataFrame) -> DataFrame:
    """(account_id, position, games, wins, winrate) -> served layout."""
    return winrates.select(
        F.col("account_id").alias("user_id"), "position", "winrate", "games", "wins")


def from_served(served: DataFrame) -> DataFrame:
    """Served layout -> (account_id, position, games, wins, winrate)."""
    return served.select(
        F.col("user_id").alias("account_id"), "position", "games", "wins", "winrate")


def write_served(winrates: DataFrame, path: str, mode: str = "overwrite") -> None:
    to_served(winrates).write.mode(mode).parquet(path)


def read_served(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
