"""Which teams the position ranking leaves out, and what is wrong with their statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanelens.operators import teams as TM
from lanelens.plans import flagship as FL
from lanelens.schemas import ANONYMOUS_ACCOUNT, ROSTER_SLOTS, TEAM_SIZE
from lanelens.sources import tables


def unranked(seats: DataFrame, player_stats: DataFrame) -> DataFrame:
    """One row per side whose joined statistics rows are not exactly five, sides without any included.

    Statistics are counted by match and account first, in all and by slot,
    so a block of copies is one row when it meets the seats.  The anonymous
    account's rows count once for a side, as its seats are one roster row.
    """
    by_slot = [F.count_if(F.col("player_slot") == s).alias(f"slot_{s}") for s in ROSTER_SLOTS]
    found = TM.scoring_stats(player_stats).groupBy("match_id", "account_id").agg(F.count(F.lit(1)).alias("rows"), *by_slot)
    fitting = F.coalesce(*[F.when(F.col("player_slot") == s, F.col(f"slot_{s}")) for s in ROSTER_SLOTS], F.lit(0))
    accounts = (seats.join(found, ["match_id", "account_id"], "left")
                .groupBy("match_id", "side", "account_id")
                .agg(F.coalesce(F.max("rows"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("seats"),
                     F.count_if(fitting == 0).alias("without"), F.count_if(fitting > 1).alias("repeated")))
    anonymous = F.when(F.col("account_id") == ANONYMOUS_ACCOUNT, F.col("seats")).otherwise(0)
    return (accounts.groupBy("match_id", "side")
            .agg(F.sum("rows").alias("joined_rows"), F.sum(anonymous).alias("anonymous_seats"),
                 F.sum("without").alias("seats_without_stats"), F.sum("repeated").alias("repeated_seats"))
            .where(F.col("joined_rows") != TEAM_SIZE))


def unranked_teams(spark: SparkSession, folder: str) -> DataFrame:
    return unranked(FL.build_rosters(spark, folder), tables.player_stats(spark, folder))


UNRANKED_TEAMS_SQL = f"""
WITH {FL.RANKED_ROWS_SQL_CTE},
fits AS (
  SELECT s.match_id, s.side, s.account_id, s.player_slot,
         (SELECT count(*) FROM stats t WHERE t.match_id = s.match_id AND t.account_id = s.account_id
            AND t.player_slot = s.player_slot) AS n
  FROM seats s
),
by_side AS (
  SELECT match_id, side, count_if(account_id = {ANONYMOUS_ACCOUNT}) AS anonymous_seats,
         count_if(n = 0) AS seats_without_stats, count_if(n > 1) AS repeated_seats
  FROM fits GROUP BY match_id, side
),
sizes AS (SELECT match_id, side, count(*) AS joined_rows FROM joined GROUP BY match_id, side)
SELECT match_id, side, coalesce(joined_rows, 0) AS joined_rows, anonymous_seats, seats_without_stats, repeated_seats
FROM by_side LEFT JOIN sizes USING (match_id, side) WHERE coalesce(joined_rows, 0) <> 5
"""
