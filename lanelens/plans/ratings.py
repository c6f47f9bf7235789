"""Team strength ratings: Elo updated in time order, in rating periods.

Matches are processed period by period (a UTC day of start time by
default), oldest first.  Within a period every match is rated against the
ratings at the start of the period and the changes are summed per account,
the rating-period scheme of Glickman's Glicko system; across periods the
updates are sequential.  A team's rating is the mean of its members'
ratings; anonymous seats play at the base rating and are never rated.

Each period is one set of keyed joins, windows and aggregations.  The
seats are written once, partitioned by period, so a period reads only its
own files; the ratings table is written after every period, which keeps
the lineage flat and leaves the ratings of every period on file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanelens.operators.matches import full_lobby, latest_per_match, ranked_mode
from lanelens.operators.roster import roster_seats
from lanelens.schemas import ANONYMOUS_ACCOUNT, SECONDS_PER_DAY
from lanelens.session import completed_parts, is_complete, materialize, run_folder
from lanelens.sources import tables

BASE_RATING = 1500.0
K_FACTOR = 32.0
SCALE = 400.0


def rated_seats(match_dump: DataFrame, period_seconds: int) -> DataFrame:
    """Seats of roster matches with the rating period of the match start."""
    current = latest_per_match(match_dump, ["radiant_win", "human_players", "game_mode", "pgroup", "start_time"])
    matches = ranked_mode(full_lobby(current)).select("match_id", "radiant_win", "pgroup", "start_time")
    seats = roster_seats(matches, carry=("start_time",))
    return seats.select("match_id", "side", "account_id", "win",
                        F.floor(F.col("start_time") / period_seconds).cast("long").alias("period"))


def _period_update(seats: DataFrame, ratings: DataFrame) -> DataFrame:
    """Summed rating changes of one period's seats given the ratings before it.

    Team and opponent ratings come from two windows over the match, which
    share one shuffle by match_id; the changes are then summed per account.
    The ratings are merged, not broadcast: they would pass through the driver
    once per period.  Anonymous seats need none, so their account is no hot key.
    """
    named = F.coalesce(F.col("account_id") != ANONYMOUS_ACCOUNT, F.lit(False))
    side = Window.partitionBy("match_id", "side")
    match = Window.partitionBy("match_id")
    known = seats.where(named).join(ratings.select("account_id", "rating").hint("merge"), "account_id", "left")
    rated = (known.withColumn("r", F.coalesce("rating", F.lit(BASE_RATING))).drop("rating")
             .unionByName(seats.where(~named).withColumn("r", F.lit(BASE_RATING))))
    team = F.avg("r").over(side)
    opponent = ((F.sum("r").over(match) - F.sum("r").over(side))
                / (F.count("r").over(match) - F.count("r").over(side)))
    expected = 1.0 / (1.0 + F.pow(F.lit(10.0), (opponent - team) / SCALE))
    change = rated.withColumn("delta", F.lit(K_FACTOR) * (F.col("win").cast("double") - expected))
    return (change.where(F.col("account_id") != ANONYMOUS_ACCOUNT)
            .groupBy("account_id").agg(F.sum("delta").alias("delta"), F.count(F.lit(1)).alias("games")))


def strength_ratings(seats: DataFrame, work: str) -> DataFrame:
    """Ratings after processing every period in order.

    Calling again with the same ``work`` folder resumes after the last
    period whose ratings were written completely.
    """
    spark = seats.sparkSession
    if not is_complete(spark, f"{work}/seats"):
        # Gathered by period first, or every task would write a file for every period.
        seats.hint("rebalance", "period").write.mode("overwrite").partitionBy("period").parquet(f"{work}/seats")
    stored = spark.read.parquet(f"{work}/seats")
    # The loop runs over time periods, whose number depends on the time span
    # covered, not on the data volume; each period is a distributed job.
    periods = [r["period"] for r in stored.select("period").distinct().orderBy("period").collect()]
    done = {int(v) for v in completed_parts(spark, f"{work}/ratings", "period")}
    ratings = spark.createDataFrame([], "account_id bigint, rating double, games bigint, last_period bigint")
    finished = [p for p in periods if p in done]
    if finished:
        ratings = spark.read.parquet(f"{work}/ratings/period={finished[-1]}")
    for p in periods:
        if p in done:
            continue
        update = _period_update(stored.where(F.col("period") == p).drop("period"), ratings)
        merged = (ratings.join(update, "account_id", "full_outer")
                  .select("account_id",
                          (F.coalesce("rating", F.lit(BASE_RATING)) + F.coalesce("delta", F.lit(0.0))).alias("rating"),
                          (F.coalesce(ratings["games"], F.lit(0)) + F.coalesce(update["games"], F.lit(0))).alias("games"),
                          F.when(update["delta"].isNotNull(), F.lit(p)).otherwise(F.col("last_period"))
                          .alias("last_period")))
        ratings = materialize(merged, f"{work}/ratings/period={p}")
    return ratings


def team_strength_ratings(spark: SparkSession, folder: str, period_seconds: int = SECONDS_PER_DAY,
                          work: str | None = None) -> DataFrame:
    """Elo rating, rated games and last rated period of every named account."""
    seats = rated_seats(tables.match_dump(spark, folder), period_seconds)
    return strength_ratings(seats, work or run_folder(spark, "ratings"))
