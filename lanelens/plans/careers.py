"""How players move between positions from one ranked game to the next.

A position is inferred anew in every match.  If accounts changed it at random
between consecutive games, the rule behind it would say little about players.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanelens.operators.matches import latest_per_match
from lanelens.plans import flagship as FL
from lanelens.schemas import ANONYMOUS_ACCOUNT, SECONDS_PER_DAY
from lanelens.sources import tables

#: An account's games are put in order in stretches of so many seconds.
STRETCH = 30 * SECONDS_PER_DAY


def ordered_positions(ranked: DataFrame, starts: DataFrame) -> DataFrame:
    """(account_id, stretch, positions): each account's positions in the order of its games, by 30 days.

    A match in which an account has several ranked rows is passed over for
    it, as is the anonymous account.  ``starts`` has each match's start_time.
    """
    single = (ranked.where(F.col("account_id") != ANONYMOUS_ACCOUNT)
              .groupBy("match_id", "account_id").agg(F.count(F.lit(1)).alias("rows"), F.min("position").alias("position"))
              .where("rows = 1"))
    games = F.array_sort(F.collect_list(F.struct("start_time", "match_id", "position")))
    return (single.join(starts, "match_id")
            .groupBy("account_id", F.floor(F.col("start_time") / STRETCH).alias("stretch"))
            .agg(games.getField("position").alias("positions")))


def position_transitions(ordered: DataFrame) -> DataFrame:
    """(from_position, to_position, transitions, share) over each game and the account's next one."""
    following = F.lead(F.slice("positions", 1, 1)).over(Window.partitionBy("account_id").orderBy("stretch"))
    joined = ordered.select(F.concat("positions", F.coalesce(following, F.array().cast("array<int>"))).alias("positions"))
    moves = F.arrays_zip(F.expr("slice(positions, 1, size(positions) - 1)").alias("from_position"),
                         F.expr("slice(positions, 2, size(positions) - 1)").alias("to_position"))
    counts = joined.select(F.inline(moves)).groupBy("from_position", "to_position").agg(F.count(F.lit(1)).alias("transitions"))
    return counts.withColumn("share", F.col("transitions") / F.sum("transitions").over(Window.partitionBy("from_position")))


def position_transition_report(spark: SparkSession, folder: str) -> DataFrame:
    starts = latest_per_match(tables.match_dump(spark, folder), ["start_time"]).select("match_id", "start_time")
    return position_transitions(ordered_positions(FL.ranked(spark, folder), starts))


POSITION_TRANSITION_REPORT_SQL = f"""
WITH {FL.RANKED_ROWS_SQL_CTE},
starts AS (
  SELECT match_id, max_by(start_time, ingested_at) AS start_time FROM match_dump GROUP BY match_id
),
games AS (
  SELECT match_id, account_id, min(position) AS position FROM ranked
  WHERE account_id <> {ANONYMOUS_ACCOUNT} GROUP BY match_id, account_id HAVING count(*) = 1
),
moves AS (
  SELECT position AS from_position,
         lead(position) OVER (PARTITION BY account_id ORDER BY start_time, match_id) AS to_position
  FROM games JOIN starts USING (match_id)
)
SELECT from_position, to_position, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_position) AS share
FROM moves WHERE to_position IS NOT NULL GROUP BY from_position, to_position
"""
