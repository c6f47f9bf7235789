"""Draft analysis by match: which heroes are picked and banned, and how many of each role a team fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanelens.functions.outcome import radiant_won
from lanelens.operators.matches import full_lobby, latest_per_match
from lanelens.plans import flagship as FL
from lanelens.sources import tables


def draft_entries(text: str = "picks_bans") -> Column:
    """The distinct (hero_id, team, is_pick) of a recorded draft; empty for text that is no JSON array.

    Entries are read as they are typed: a hero or team written as text, or a
    pick flag written as a number, doesn't count.
    """
    def typed(entry: Column, name: str, json_type: str, sql_type: str) -> Column:
        value = F.try_variant_get(entry, f"$.{name}", "variant")
        return F.when(F.schema_of_variant(value) == json_type, F.try_variant_get(entry, f"$.{name}", sql_type))

    # The parser stops at the end of a value, whatever follows, so the text is read inside an object.
    inside = F.when(F.col(text).rlike(r"\]\s*$"), F.try_parse_json(F.concat(F.lit('{"draft":'), F.col(text), F.lit("}"))))
    entries = F.transform(
        F.try_variant_get(inside, "$.draft", "array<variant>"),
        lambda e: F.struct(typed(e, "hero_id", "BIGINT", "int").alias("hero_id"), typed(e, "team", "BIGINT", "int").alias("team"),
                           typed(e, "is_pick", "BOOLEAN", "boolean").alias("is_pick")))
    counting = F.filter(entries, lambda e: e.hero_id.isNotNull() & e.is_pick.isNotNull() & e.team.isin(0, 1))
    return F.coalesce(F.array_distinct(counting), F.array().cast("array<struct<hero_id:int,team:int,is_pick:boolean>>"))


def pick_ban_rates(drafts: DataFrame, heroes: DataFrame) -> DataFrame:
    """Picks, bans and wins by hero from ``drafts`` (radiant_win, entries), one row per match.

    Each match is summed up by hero before the shuffle.  It also counts once
    under the hero null, which gives the number of all drafts.
    """
    def of_hero(hero: Column) -> Column:
        mine = F.filter("entries", lambda e: e.hero_id == hero)
        picked = F.filter(mine, lambda e: e.is_pick)
        won = F.filter(picked, lambda e: (e.team == 0) == radiant_won("radiant_win"))
        return F.struct(hero.alias("hero_id"), F.size(picked).alias("picks"), (F.size(mine) - F.size(picked)).alias("bans"),
                        F.size(won).alias("wins"))

    seen = F.concat(F.array_distinct(F.col("entries").getField("hero_id")), F.array(F.lit(None).cast("int")))
    counts = (drafts.where(F.size("entries") > 0).select(F.inline(F.transform(seen, of_hero)))
              .groupBy("hero_id").agg(*[F.sum(c).alias(c) for c in ("picks", "bans", "wins")], F.count(F.lit(1)).alias("contested")))
    # A row per hero is left here, so one window over all of them is small.
    every = F.max(F.when(F.col("hero_id").isNull(), F.col("contested"))).over(Window.partitionBy(F.lit(0)))
    names = heroes.select(F.col("hero_id").cast("int").alias("hero_id"), "name")
    return (counts.withColumn("drafts", every).where("hero_id IS NOT NULL")
            .join(F.broadcast(names), "hero_id", "left")
            .select("hero_id", "name", "picks", "bans", "wins", F.try_divide("wins", "picks").alias("winrate"),
                    (F.col("contested") / F.col("drafts")).alias("contest_rate")))


def draft_pick_ban_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often each hero is picked or banned in full lobbies with a recorded draft, and how often its picks win."""
    dump = tables.match_dump(spark, folder).select(
        "match_id", "ingested_at", "radiant_win", "human_players", draft_entries().alias("entries"))
    current = full_lobby(latest_per_match(dump, ["radiant_win", "human_players", "entries"]))
    return pick_ban_rates(current, tables.heroes(spark, folder))


def role_balance(seats: DataFrame, heroes: DataFrame) -> DataFrame:
    """Teams and wins by role and by how many heroes of the team hold it, none included.

    ``heroes`` is the catalogue, whose size is fixed.  A team is summed up
    from its five seats, which are already together.
    """
    roles = heroes.select(F.col("hero_id").cast("int").alias("hero_id"),
                          F.array_distinct(F.array_compact("roles")).alias("roles"))
    every_role = roles.select(F.explode("roles").alias("role")).agg(F.collect_set("role")).scalar()
    held = (seats.join(F.broadcast(roles), "hero_id", "left")
            .groupBy("match_id", "side", "win").agg(F.flatten(F.collect_list("roles")).alias("held"), F.first(every_role).alias("every")))
    by_role = F.transform("every", lambda role: F.struct(
        role.alias("role"), F.size(F.filter("held", lambda r: r == role)).alias("heroes")))
    return (held.select("win", F.inline(by_role)).groupBy("role", "heroes")
            .agg(F.count(F.lit(1)).alias("teams"), F.count_if("win").alias("wins"))
            .withColumn("winrate", F.col("wins") / F.col("teams")))


def role_balance_winrates(spark: SparkSession, folder: str) -> DataFrame:
    """Win rate of teams by how many of their heroes hold each role."""
    return role_balance(FL.build_rosters(spark, folder), tables.heroes(spark, folder))


DRAFT_PICK_BAN_RATES_SQL = f"""
WITH {FL.CURRENT_MATCH_SQL_CTE.replace("game_mode, pgroup", "game_mode, pgroup, picks_bans")},
raw AS (
  SELECT match_id, radiant_win IS NOT DISTINCT FROM 't' AS radiant_won,
         unnest(CASE WHEN json_valid(picks_bans) AND json_type(picks_bans) = 'ARRAY' THEN CAST(picks_bans AS JSON[]) END) AS e
  FROM current_match WHERE human_players = 10
),
entries AS (
  SELECT DISTINCT match_id, radiant_won, CAST(e->'hero_id' AS INTEGER) AS hero_id, CAST(e->'team' AS INTEGER) AS team,
         CAST(e->'is_pick' AS BOOLEAN) AS is_pick
  FROM raw
  WHERE json_type(e, '$.is_pick') = 'BOOLEAN' AND json_type(e, '$.hero_id') IN ('BIGINT', 'UBIGINT')
    AND CAST(e->'team' AS VARCHAR) IN ('0', '1')
)
SELECT hero_id, any_value(name) AS name, count_if(is_pick) AS picks, count_if(NOT is_pick) AS bans,
       count_if(is_pick AND (team = 0) = radiant_won) AS wins,
       CASE WHEN count_if(is_pick) > 0 THEN count_if(is_pick AND (team = 0) = radiant_won) / count_if(is_pick) END AS winrate,
       count(DISTINCT match_id) / (SELECT count(DISTINCT match_id) FROM entries) AS contest_rate
FROM entries LEFT JOIN heroes USING (hero_id) GROUP BY hero_id
"""

ROLE_BALANCE_WINRATES_SQL = f"""
WITH {FL.RANKED_ROWS_SQL_CTE},
hero_roles AS (SELECT DISTINCT hero_id, role FROM (SELECT hero_id, unnest(roles) AS role FROM heroes) WHERE role IS NOT NULL),
holding AS (
  SELECT s.match_id, s.side, s.win, r.role, count(h.role) AS heroes
  FROM seats s CROSS JOIN (SELECT DISTINCT role FROM hero_roles) r
  LEFT JOIN hero_roles h ON h.hero_id = s.hero_id AND h.role = r.role
  GROUP BY ALL
)
SELECT role, heroes, count(*) AS teams, count_if(win) AS wins, count_if(win) / count(*) AS winrate
FROM holding GROUP BY role, heroes
"""
