"""How safe a lead is: who wins when a side is ahead in gold or experience at some minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanelens.functions.outcome import radiant_won
from lanelens.functions.text import integer_array
from lanelens.operators.matches import full_lobby, latest_per_match, ranked_mode
from lanelens.plans import flagship as FL
from lanelens.sources import tables

LEADS = (("gold", "radiant_gold_adv"), ("xp", "radiant_xp_adv"))


def leads_by_minute(matches: DataFrame) -> DataFrame:
    """Matches, level ones and wins of the side ahead by resource and minute.

    ``matches`` has radiant_win and, for each resource, an array of radiant's
    lead at minute 0, 1, 2 and so on, or null.  Arrays with a null in them
    are left out.
    """
    series = F.array(*[F.struct(F.lit(name).alias("resource"), F.col(name).alias("lead")) for name, _ in LEADS])
    minutes = (matches.select(radiant_won("radiant_win").alias("radiant_won"), F.inline(series))
               .where(F.forall("lead", lambda x: x.isNotNull()))
               .select("radiant_won", "resource", F.posexplode("lead").alias("minute", "lead")))
    ahead_won = (F.col("lead") != 0) & ((F.col("lead") > 0) == F.col("radiant_won"))
    return (minutes.groupBy("resource", "minute")
            .agg(F.count(F.lit(1)).alias("matches"), F.count_if(F.col("lead") == 0).alias("level"),
                 F.count_if(ahead_won).alias("leader_wins"))
            .withColumn("leader_winrate", F.try_divide("leader_wins", F.col("matches") - F.col("level"))))


def lead_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """How often the side ahead at each minute goes on to win, over full lobbies of the ranked mode."""
    dump = tables.match_dump(spark, folder).select(
        "match_id", "ingested_at", "radiant_win", "human_players", "game_mode",
        *[integer_array(text).alias(name) for name, text in LEADS])
    current = latest_per_match(dump, ["radiant_win", "human_players", "game_mode", *[name for name, _ in LEADS]])
    return leads_by_minute(ranked_mode(full_lobby(current)))


LEAD_CONVERSION_SQL = f"""
WITH {FL.CURRENT_MATCH_SQL_CTE.replace("game_mode, pgroup", "game_mode, radiant_gold_adv, radiant_xp_adv")},
texts AS (
  SELECT 'gold' AS resource, radiant_win, radiant_gold_adv AS lead_text FROM current_match WHERE human_players = 10 AND game_mode = 1
  UNION ALL
  SELECT 'xp', radiant_win, radiant_xp_adv FROM current_match WHERE human_players = 10 AND game_mode = 1
),
series AS (
  SELECT resource, radiant_win IS NOT DISTINCT FROM 't' AS radiant_won, CAST(lead_text AS BIGINT[]) AS leads
  FROM texts WHERE regexp_full_match(lead_text, '\\s*\\[[-0-9,\\s]*\\]\\s*')
),
minutes AS (SELECT resource, radiant_won, unnest(leads) AS lead, generate_subscripts(leads, 1) - 1 AS minute FROM series)
SELECT resource, minute, count(*) AS matches, count_if(lead = 0) AS level,
       count_if(lead <> 0 AND (lead > 0) = radiant_won) AS leader_wins,
       CASE WHEN count_if(lead <> 0) > 0
            THEN count_if(lead <> 0 AND (lead > 0) = radiant_won) / count_if(lead <> 0) END AS leader_winrate
FROM minutes GROUP BY resource, minute
"""
