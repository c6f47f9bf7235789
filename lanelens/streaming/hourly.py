"""Streaming count of matches per start hour and game mode.

The stream keeps two states: the (match, game mode, start hour) keys that it
has seen, and the count of each window.  A micro-batch emits the new counts of
the windows that it changed; they are written as files of that micro-batch,
and the served counts are the latest of each window.  Neither state expires,
so rows may arrive in any order and arbitrarily late, or carry a start time in
the future, and a match that is dumped again in the same hour counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanelens.schemas import MATCH_ROW_SCHEMA
from lanelens.session import run_folder, setting

WINDOW = ("window_start", "game_mode")
#: Partitions of each state at most.  Every task reports figures of all partitions to the driver, so what it
#: receives in a micro-batch grows with their square.
STATE_PARTITIONS = 48
CHANGES_SCHEMA = "window_start timestamp, game_mode int, matches long, epoch long"


def stream_hourly_counts(spark: SparkSession, source: str, root: str,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over everything available in ``source``; calling again with the same ``root`` resumes."""
    reader = spark.readStream.schema(MATCH_ROW_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    hour = F.timestamp_seconds(F.floor(F.col("start_time") / 3600) * 3600)
    counts = (reader.parquet(source).withColumn("window_start", hour).select("match_id", *WINDOW)
              .dropDuplicates(["match_id", *WINDOW])
              .groupBy(*WINDOW).agg(F.count(F.lit(1)).alias("matches")))

    def emit(changed: DataFrame, epoch: int) -> None:
        # A repeated micro-batch replaces what its first attempt wrote.
        changed.write.mode("overwrite").parquet(f"{root}/changes/epoch={epoch}")

    # The stream takes the setting when it starts, and on a restart the number in its checkpoint.
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), STATE_PARTITIONS)
    with setting(spark, "spark.sql.shuffle.partitions", partitions):
        query = (counts.writeStream.outputMode("update").foreachBatch(emit)
                 .option("checkpointLocation", f"{root}/checkpoint")
                 .trigger(availableNow=True)
                 .start())
    query.awaitTermination()
    return served_counts(spark, root)


def changed_counts(spark: SparkSession, root: str) -> DataFrame:
    """The new counts that each micro-batch emitted, with its number as ``epoch``."""
    return spark.read.schema(CHANGES_SCHEMA).parquet(f"{root}/changes")


def served_counts(spark: SparkSession, root: str) -> DataFrame:
    """Matches of every (window_start, game_mode) so far."""
    return changed_counts(spark, root).groupBy(*WINDOW).agg(F.max_by("matches", "epoch").alias("matches"))


def hourly_match_counts(spark: SparkSession, source: str, root: str | None = None,
                        files_per_trigger: int | None = None) -> DataFrame:
    return stream_hourly_counts(spark, source, root or run_folder(spark, "hourly_counts"), files_per_trigger)


HOURLY_MATCH_COUNTS_SQL = """
SELECT to_timestamp(floor(start_time / 3600) * 3600) AS window_start, game_mode,
       CAST(count(DISTINCT match_id) AS BIGINT) AS matches
FROM match_dump GROUP BY ALL
"""
