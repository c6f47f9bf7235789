"""Players against their peers, and the score rule against itself without one of its statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanelens.functions.score import weighted_score
from lanelens.operators import teams as TM
from lanelens.plans import flagship as FL
from lanelens.schemas import ANONYMOUS_ACCOUNT, SCORE_WEIGHTS, STAT_COLUMNS
from lanelens.session import materialize, run_folder

PERCENTILES = dict(zip(STAT_COLUMNS, ("kills_percentile", "deaths_percentile", "assists_percentile", "gold_percentile", "xp_percentile")))


def percentiles(ranked: DataFrame) -> DataFrame:
    """Games and mean percentile of each statistic by account, hero and position.

    A percentile is the share of the rows of the same hero and position
    whose value is at most the player's.  It is found from counts of each
    value, which are few, so all rows of a popular hero never meet in a task.
    """
    peers = ["hero_id", "position", "statistic"]
    values = ranked.select("account_id", "hero_id", "position", F.inline(F.array(*[
        F.struct(F.lit(c).alias("statistic"), F.col(c).alias("value")) for c in STAT_COLUMNS])))
    whole = Window.partitionBy(*peers)
    upto = whole.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    shares = (values.groupBy(*peers, "value").agg(F.count(F.lit(1)).alias("rows"))
              .select(*peers, "value", (F.sum("rows").over(upto) / F.sum("rows").over(whole)).alias("share")))
    return (values.where(F.col("account_id") != ANONYMOUS_ACCOUNT).join(shares, [*peers, "value"])
            .groupBy("account_id", "hero_id", "position")
            .agg(F.count_if(F.col("statistic") == STAT_COLUMNS[0]).alias("games"),
                 *[F.avg(F.when(F.col("statistic") == c, F.col("share"))).alias(name) for c, name in PERCENTILES.items()]))


def player_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """How each player's statistics compare with everybody's on the same hero and position.

    Teams are ranked once and written, as both the counts and the players read them.
    """
    ranked = FL.ranked(spark, folder).select("account_id", "hero_id", "position", *STAT_COLUMNS)
    return percentiles(materialize(ranked, run_folder(spark, "benchmarks")))


def ablation(ranked: DataFrame) -> DataFrame:
    """How many positions change, and how far, when one statistic's weight is 0.

    All five further rankings share the shuffle that brought the teams together.
    """
    for name in STAT_COLUMNS:
        score = weighted_score([(c, 0 if c == name else w) for c, w in SCORE_WEIGHTS])
        order = Window.partitionBy(*TM.TEAM).orderBy(score, "account_id", "player_slot", "position")
        ranked = ranked.withColumn(f"without_{name}", F.row_number().over(order))
    shift = {name: F.abs(F.col(f"without_{name}") - F.col("position")) for name in STAT_COLUMNS}
    sums = ranked.agg(F.count(F.lit(1)).alias("players"), *[
        F.struct(F.lit(name).alias("statistic"), F.count_if(s > 0).alias("moved"), F.sum(s).alias("shift")).alias(name)
        for name, s in shift.items()])
    return (sums.where("players > 0").select("players", F.inline(F.array(*STAT_COLUMNS)))
            .select("statistic", "players", "moved", (F.col("moved") / F.col("players")).alias("moved_share"),
                    (F.col("shift") / F.col("players")).alias("mean_shift")))


def score_weight_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """How much each of the five score weights decides the inferred positions."""
    return ablation(FL.ranked(spark, folder))


PLAYER_BENCHMARKS_SQL = f"""
WITH {FL.RANKED_ROWS_SQL_CTE},
shares AS (
  SELECT account_id, hero_id, position,
         {", ".join(f"cume_dist() OVER (PARTITION BY hero_id, position ORDER BY {c}) AS {name}" for c, name in PERCENTILES.items())}
  FROM ranked
)
SELECT account_id, hero_id, position, count(*) AS games, {", ".join(f"avg({name}) AS {name}" for name in PERCENTILES.values())}
FROM shares WHERE account_id <> {ANONYMOUS_ACCOUNT} GROUP BY account_id, hero_id, position
"""

SCORE_WEIGHT_ABLATION_SQL = f"""
WITH {FL.RANKED_ROWS_SQL_CTE},
shifts AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS statistic, abs(position - row_number() OVER (PARTITION BY match_id, side "
    f"ORDER BY score - {w} * {c}, account_id, player_slot, position)) AS shift FROM ranked" for c, w in SCORE_WEIGHTS)})
SELECT statistic, count(*) AS players, count_if(shift > 0) AS moved, count_if(shift > 0) / count(*) AS moved_share,
       avg(shift) AS mean_shift
FROM shifts GROUP BY statistic
"""
