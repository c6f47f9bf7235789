"""Read the game tables stored as Parquet under one folder.

Each table is one Parquet dataset named ``<folder>/<name>.parquet``.  The
readers return lazy DataFrames; Catalyst prunes columns and pushes filters
into the scan, so callers select what they need and nothing else is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

GAME_TABLES = ("match_dump", "match_lines", "player_stats", "heroes", "winrate_requests")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def match_dump(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "match_dump")


def match_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "match_lines")


def player_stats(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "player_stats")


def heroes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "heroes")


def winrate_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "winrate_requests")
