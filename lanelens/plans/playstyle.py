"""What players of each inferred position do: their items, and their income through the match.

Both jobs carry further columns of the statistics through the ranking, in
compact form: the distinct items of a row, and its three time series as arrays
of numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanelens.functions.text import integer_array
from lanelens.operators import teams as TM
from lanelens.plans import flagship as FL
from lanelens.sources import tables

ITEM_COLUMNS = tuple(f"item_{k}" for k in range(6))


def held_items(columns: tuple[str, ...] = ITEM_COLUMNS) -> Column:
    """The distinct items in the slots, sorted; null and 0 are empty slots."""
    return F.array_sort(F.array_distinct(F.filter(F.array(*columns), lambda x: x.isNotNull() & (x != 0))))


def item_builds(ranked: DataFrame) -> DataFrame:
    """Games, wins, win rate and share of each item by hero and position.

    ``ranked`` has an array ``items``.  Each row also counts once under the
    item null, which gives the number of all rows of the hero and position.
    """
    every = F.concat("items", F.array(F.lit(None).cast("int")))
    counts = (ranked.select("hero_id", "position", "win", F.explode(every).alias("item_id"))
              .groupBy("hero_id", "position", "item_id")
              .agg(F.count(F.lit(1)).alias("games"), F.count_if("win").alias("wins")))
    of_all = F.max(F.when(F.col("item_id").isNull(), F.col("games"))).over(Window.partitionBy("hero_id", "position"))
    return (counts.withColumn("of_all", of_all).where("item_id IS NOT NULL")
            .select("hero_id", "position", "item_id", "games", "wins", (F.col("wins") / F.col("games")).alias("winrate"),
                    (F.col("games") / F.col("of_all")).alias("share")))


def hero_item_builds(spark: SparkSession, folder: str) -> DataFrame:
    """Which items players of each hero finish with in each position, and how often they win with them."""
    stats = tables.player_stats(spark, folder).withColumn("items", held_items())
    return item_builds(TM.ranked_rows(FL.roster(spark, folder), stats, extra=("items",)))


def farm_series() -> Column:
    """(game_time, gold, xp) arrays of a statistics row; null unless all three are integers and equally long."""
    times, gold, xp = integer_array("times", "int"), integer_array("gold_t", "bigint"), integer_array("xp_t", "bigint")
    return F.struct(times.alias("game_time"), gold.alias("gold"), xp.alias("xp"))


def farm_timeline(ranked: DataFrame) -> DataFrame:
    """Players and average gold and experience by position and time of the match, from arrays ``series``."""
    parts = [F.col("series").getField(c) for c in ("game_time", "gold", "xp")]
    whole = F.lit(True)
    for part in parts:
        whole = whole & (F.size(part) == F.size(parts[0])) & F.forall(part, lambda x: x.isNotNull())
    return (ranked.where(whole)
            .select("position", F.inline(F.arrays_zip(*parts)).alias("game_time", "gold", "xp"))
            .groupBy("position", "game_time")
            .agg(F.count(F.lit(1)).alias("players"), F.avg("gold").alias("avg_gold"), F.avg("xp").alias("avg_xp")))


def position_farm_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Average gold and experience of each position through the match, to see when positions part."""
    stats = tables.player_stats(spark, folder).withColumn("series", farm_series())
    return farm_timeline(TM.ranked_rows(FL.roster(spark, folder), stats, extra=("series",)))


def _ranked_with_sql(columns: str, ties: str) -> str:
    """The ranked rows with further columns of the statistics, by which rows that tie in all else are ordered."""
    return "WITH " + FL.RANKED_ROWS_SQL_CTE.replace(
        "hero_id, kills, deaths, assists, gold_per_min, xp_per_min\n  FROM player_stats",
        f"hero_id, kills, deaths, assists, gold_per_min, xp_per_min, {columns}\n  FROM player_stats").replace(
        "s.gold_per_min, s.xp_per_min", f"s.gold_per_min, s.xp_per_min, {columns}").replace(
        "ORDER BY score, account_id, player_slot", f"ORDER BY score, account_id, player_slot, {ties}")


HERO_ITEM_BUILDS_SQL = f"""
{_ranked_with_sql(", ".join(ITEM_COLUMNS), f"list_sort(list_distinct(list_filter([{', '.join(ITEM_COLUMNS)}], lambda x: x <> 0)))")},
builds AS (
  SELECT hero_id, position, win, list_distinct([{", ".join(ITEM_COLUMNS)}]) AS items,
         count(*) OVER (PARTITION BY hero_id, position) AS of_all
  FROM ranked
)
SELECT hero_id, position, item_id, count(*) AS games, count_if(win) AS wins,
       count_if(win) / count(*) AS winrate, count(*) / any_value(of_all) AS share
FROM (SELECT *, unnest(items) AS item_id FROM builds) WHERE item_id <> 0
GROUP BY hero_id, position, item_id
"""

POSITION_FARM_TIMELINE_SQL = f"""
{_ranked_with_sql("times, gold_t, xp_t", "TRY_CAST(times AS INTEGER[]) NULLS FIRST, "
                  "TRY_CAST(gold_t AS BIGINT[]) NULLS FIRST, TRY_CAST(xp_t AS BIGINT[]) NULLS FIRST")},
series AS (
  SELECT position, TRY_CAST(times AS INTEGER[]) AS t, TRY_CAST(gold_t AS BIGINT[]) AS g, TRY_CAST(xp_t AS BIGINT[]) AS x
  FROM ranked
),
entries AS (
  SELECT position, unnest(t) AS game_time, unnest(g) AS gold, unnest(x) AS xp
  FROM series WHERE len(t) = len(g) AND len(t) = len(x)
)
SELECT position, game_time, count(*) AS players, avg(gold) AS avg_gold, avg(xp) AS avg_xp
FROM entries GROUP BY position, game_time
"""
