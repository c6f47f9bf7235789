"""Reports built on rosters, ranked teams and win rates.

Each job reads the tables it needs from a folder and returns a lazy
DataFrame.  Groupings over few keys (position, hero, seat count) rely on
partial aggregation, so their shuffles carry a handful of rows per task;
the hero catalogue is a fixed-size table and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanelens.functions.outcome import text_flag
from lanelens.functions.score import weighted_score
from lanelens.operators import matches as M
from lanelens.operators import reshape as RS
from lanelens.operators import roster as R
from lanelens.operators import teams as TM
from lanelens.operators import winrates as W
from lanelens.plans import flagship as FL
from lanelens.plans.flagship import RANKED_ROWS_SQL_CTE
from lanelens.schemas import ANONYMOUS_ACCOUNT, STAT_COLUMNS
from lanelens.session import run_folder
from lanelens.sources import tables

TOP_ACCOUNTS = 100


def _hero_names(spark: SparkSession, folder: str) -> DataFrame:
    # The hero catalogue has a fixed size, independent of the data volume.
    return F.broadcast(tables.heroes(spark, folder)
                       .select(F.col("hero_id").cast("int").alias("hero_id"), "name"))


def _rate(df: DataFrame) -> DataFrame:
    return df.withColumn("winrate", F.col("wins").cast("double") / F.col("games").cast("double"))


# -- match-level filters and projections ------------------------------------

def project_match_fields(spark: SparkSession, folder: str) -> DataFrame:
    return M.project_match_fields(tables.match_dump(spark, folder))


def filter_full_lobby(spark: SparkSession, folder: str) -> DataFrame:
    return (M.full_lobby(tables.match_dump(spark, folder))
            .select("match_id", "human_players", "game_mode", "ingested_at"))


def filter_game_mode(spark: SparkSession, folder: str) -> DataFrame:
    return (M.ranked_mode(tables.match_dump(spark, folder))
            .select("match_id", "human_players", "game_mode", "ingested_at"))


def dedupe_match_dump(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Current record per match, written to a table that replaces older versions."""
    path = target or run_folder(spark, "current_matches")
    M.dedupe_match_dump(tables.match_dump(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def sql_over_view(spark: SparkSession, folder: str, cache: bool = True) -> DataFrame:
    """Matches and dump rows per game mode, answered in SQL over a named view.

    With ``cache`` the columns the question reads are kept in memory (and
    spilled to disk) for further questions over the same view; the caller
    unpersists them.  Without it the view is a plain scan that Catalyst
    prunes to those columns.
    """
    md = tables.match_dump(spark, folder)
    if cache:
        md = md.select("match_id", "game_mode").cache()
    md.createOrReplaceTempView("match_dump")
    return spark.sql(GAME_MODE_COUNTS_SQL)


GAME_MODE_COUNTS_SQL = """
SELECT game_mode, count(DISTINCT match_id) AS matches, count(*) AS dump_rows
FROM match_dump GROUP BY game_mode
"""


def cast_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct radiant_win text read the way a general flag reader does."""
    return (tables.match_dump(spark, folder).select("radiant_win").distinct()
            .select("radiant_win", text_flag("radiant_win").alias("flag")))


CAST_FIELDS_SQL = """
SELECT radiant_win,
       CASE WHEN t IN ('t', 'true', 'y', 'yes', '1') THEN true
            WHEN t IN ('f', 'false', 'n', 'no', '0') THEN false END AS flag
FROM (SELECT radiant_win, lower(regexp_replace(radiant_win, '^\\s+|\\s+$', '', 'g')) AS t
      FROM (SELECT DISTINCT radiant_win FROM match_dump))
"""


def weighted_score_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every statistics row, repeats kept; null when a statistic is null."""
    return (tables.player_stats(spark, folder)
            .select("match_id", "account_id", "player_slot", weighted_score().alias("score")))


WEIGHTED_SCORE_SQL = """
SELECT match_id, account_id, player_slot,
       3 * kills::BIGINT + 5 * deaths::BIGINT + assists::BIGINT
       + 3 * gold_per_min::BIGINT + 5 * xp_per_min::BIGINT AS score
FROM player_stats
"""

# -- roster documents --------------------------------------------------------


def explode_roster(spark: SparkSession, folder: str) -> DataFrame:
    return R.explode_roster(tables.match_dump(spark, folder))


def derive_side(spark: SparkSession, folder: str) -> DataFrame:
    return R.derive_side(tables.match_dump(spark, folder))


def derive_win(spark: SparkSession, folder: str) -> DataFrame:
    return R.derive_win(tables.match_dump(spark, folder))


def extract_json_account(spark: SparkSession, folder: str) -> DataFrame:
    return R.extract_json_account(tables.match_dump(spark, folder))


CURRENT_MATCH_SQL_CTE = """
current_match AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY ingested_at DESC) AS rn
    FROM match_dump) WHERE rn = 1
),
slot_keys AS (SELECT unnest([0, 1, 2, 3, 4, 128, 129, 130, 131, 132]) AS player_slot)"""

EXPLODE_ROSTER_SQL = f"""
WITH {CURRENT_MATCH_SQL_CTE}
SELECT m.match_id, k.player_slot,
       CAST(json_extract_string(m.pgroup, '$."' || k.player_slot || '".account_id') AS BIGINT) AS account_id,
       CAST(json_extract_string(m.pgroup, '$."' || k.player_slot || '".hero_id') AS INTEGER) AS hero_id
FROM (SELECT * FROM current_match
      WHERE CASE WHEN json_valid(pgroup) THEN json_type(pgroup) = 'OBJECT' ELSE false END) m
JOIN slot_keys k ON list_contains(json_keys(m.pgroup), CAST(k.player_slot AS VARCHAR))
"""

EXTRACT_JSON_ACCOUNT_SQL = f"""
WITH {CURRENT_MATCH_SQL_CTE}
SELECT m.match_id, k.player_slot,
       CASE WHEN json_valid(m.pgroup) AND json_type(m.pgroup) = 'OBJECT' THEN
         CAST(json_extract_string(m.pgroup, '$."' || k.player_slot || '".account_id') AS BIGINT) END AS account_id
FROM current_match m CROSS JOIN slot_keys k
"""

DERIVE_SIDE_SQL = """
SELECT DISTINCT match_id, CAST(key AS INTEGER) AS player_slot,
       CASE WHEN CAST(key AS INTEGER) BETWEEN 0 AND 4 THEN 'r'
            WHEN CAST(key AS INTEGER) BETWEEN 128 AND 132 THEN 'd' END AS side
FROM (SELECT match_id, unnest(json_keys(pgroup)) AS key FROM match_dump
      WHERE CASE WHEN json_valid(pgroup) THEN json_type(pgroup) = 'OBJECT' ELSE false END)
WHERE regexp_full_match(key, '-?[0-9]+')
"""

DERIVE_WIN_SQL = """
SELECT match_id, radiant_win, side,
       CASE WHEN side = 'r' THEN radiant_win IS NOT DISTINCT FROM 't'
            ELSE radiant_win IS DISTINCT FROM 't' END AS win
FROM (SELECT DISTINCT match_id, radiant_win FROM match_dump)
CROSS JOIN (SELECT unnest(['r', 'd']) AS side)
"""

PROJECT_MATCH_FIELDS_SQL = """
SELECT match_id, radiant_win, pgroup FROM match_dump WHERE human_players = 10 AND game_mode = 1
"""

FILTER_FULL_LOBBY_SQL = """
SELECT match_id, human_players, game_mode, ingested_at FROM match_dump WHERE human_players = 10
"""

FILTER_GAME_MODE_SQL = """
SELECT match_id, human_players, game_mode, ingested_at FROM match_dump WHERE game_mode = 1
"""

DEDUPE_MATCH_DUMP_SQL = """
SELECT match_id, ingested_at, radiant_win, parse_status, dump_rows FROM (
  SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY ingested_at DESC) AS rn,
         count(*) OVER (PARTITION BY match_id) AS dump_rows
  FROM match_dump) WHERE rn = 1
"""

BUILD_ROSTERS_SQL = f"""
WITH {RANKED_ROWS_SQL_CTE}
SELECT match_id, player_slot, account_id, hero_id, side, win FROM seats
"""

DISTINCT_ROSTER_SQL = f"""
WITH {RANKED_ROWS_SQL_CTE}
SELECT match_id, account_id, side, win FROM roster
"""

# -- reshapes ----------------------------------------------------------------


def pivot_roster(spark: SparkSession, folder: str) -> DataFrame:
    return RS.pivot_roster(FL.build_rosters(spark, folder))


def unpivot_roster(spark: SparkSession, folder: str) -> DataFrame:
    return RS.unpivot_roster(pivot_roster(spark, folder))


def assemble_teams(spark: SparkSession, folder: str) -> DataFrame:
    team_rows = TM.complete_team_rows(FL.roster(spark, folder), tables.player_stats(spark, folder))
    return RS.assemble_teams(team_rows)


def team_results(spark: SparkSession, folder: str) -> DataFrame:
    return RS.team_results(FL.ranked(spark, folder))


def unpivot_team_positions(spark: SparkSession, folder: str) -> DataFrame:
    return RS.unpivot_team_positions(team_results(spark, folder))


def union_all_positions(spark: SparkSession, folder: str) -> DataFrame:
    """The players of all five positions in one table, repeats kept.

    Ranking labels every position in one pass, so nothing is ranked per
    position and stacked afterwards.
    """
    return FL.ranked(spark, folder).select("account_id", "position", "win")


PIVOT_ROSTER_SQL = f"""
WITH {RANKED_ROWS_SQL_CTE}
SELECT match_id,
""" + ",\n".join(
    f"  max(account_id) FILTER (WHERE player_slot = {s}) AS account_{s}, "
    f"'{'r' if s < 128 else 'd'}' AS side_{s}, "
    f"bool_or(win) FILTER (WHERE player_slot = {s}) AS win_{s}"
    for s in (0, 1, 2, 3, 4, 128, 129, 130, 131, 132)) + """
FROM seats GROUP BY match_id
"""

ASSEMBLE_TEAMS_SQL = f"""
WITH {RANKED_ROWS_SQL_CTE}
SELECT match_id, side, bool_or(win) AS win,
       list({{'account_id': account_id, 'player_slot': player_slot, 'kills': kills, 'deaths': deaths,
              'assists': assists, 'gold_per_min': gold_per_min, 'xp_per_min': xp_per_min}}
            ORDER BY account_id, player_slot, kills, deaths, assists, gold_per_min, xp_per_min) AS players
FROM team_rows GROUP BY match_id, side
"""

RANKED_MEMBERS_SQL = f"""
WITH {RANKED_ROWS_SQL_CTE}
SELECT match_id, side, account_id, position, win FROM ranked
"""

UNION_ALL_POSITIONS_SQL = f"""
WITH {RANKED_ROWS_SQL_CTE}
SELECT account_id, position, win FROM ranked
"""

RANK_POSITION_SQL = f"""
WITH {RANKED_ROWS_SQL_CTE}
SELECT match_id, side, position, account_id, player_slot, score FROM ranked
"""

FILTER_WINS_SQL = f"""
WITH {RANKED_ROWS_SQL_CTE}
SELECT match_id, side, position, account_id FROM ranked WHERE win
"""

COUNT_GAMES_SQL = f"""
WITH {RANKED_ROWS_SQL_CTE}
SELECT account_id, position, CAST(count(*) AS BIGINT) AS games FROM ranked GROUP BY ALL
"""

COUNT_WINS_SQL = f"""
WITH {RANKED_ROWS_SQL_CTE}
SELECT account_id, position, CAST(count(*) AS BIGINT) AS wins FROM ranked WHERE win GROUP BY ALL
"""

WINRATE_BY_POSITION_SQL = f"""
WITH {RANKED_ROWS_SQL_CTE}
SELECT account_id, position, CAST(count_if(win) AS DOUBLE) / count(*) AS winrate FROM ranked GROUP BY ALL
"""

UNION_MERGE_COUNTS_SQL = f"""
WITH {RANKED_ROWS_SQL_CTE}
SELECT account_id, position, CAST(count(*) AS BIGINT) AS games,
       CAST(count_if(win) AS BIGINT) AS wins FROM ranked GROUP BY ALL
"""

FORMAT_CSV_LINE_SQL = f"""
WITH {RANKED_ROWS_SQL_CTE}
SELECT concat_ws(',', account_id, position, count(*), count_if(win)) AS line FROM ranked GROUP BY account_id, position
"""

JOINED_SQL_COLUMNS = "match_id, account_id, side, win, player_slot, kills, deaths, assists, gold_per_min, xp_per_min"

JOIN_PLAYER_STATS_SQL = f"""
WITH {RANKED_ROWS_SQL_CTE}
SELECT {JOINED_SQL_COLUMNS} FROM joined
"""

TEAM_SIZE_HAVING_SQL = f"""
WITH {RANKED_ROWS_SQL_CTE}
SELECT match_id, side, CAST(count(*) AS BIGINT) AS players FROM joined GROUP BY match_id, side HAVING count(*) = 5
"""

SEMI_JOIN_COMPLETE_MATCHES_SQL = f"""
WITH {RANKED_ROWS_SQL_CTE}
SELECT {JOINED_SQL_COLUMNS} FROM joined
WHERE match_id IN (SELECT match_id FROM joined GROUP BY match_id, side HAVING count(*) = 5)
"""

BUILD_PLAYER_GAMES_SQL = f"""
WITH {RANKED_ROWS_SQL_CTE}
SELECT match_id, account_id, side, win, kills, deaths, assists, gold_per_min, xp_per_min FROM joined
WHERE match_id IN (SELECT match_id FROM joined GROUP BY match_id, side HAVING count(*) = 5)
"""

KEEP_COMPLETE_TEAMS_SQL = f"""
WITH {RANKED_ROWS_SQL_CTE}
SELECT {JOINED_SQL_COLUMNS} FROM team_rows
"""

POSITION_WINRATES_DESCENDING_SQL = f"""
WITH {RANKED_ROWS_SQL_CTE},
ranked_desc AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY match_id, side
                                    ORDER BY score DESC, account_id, player_slot) AS INTEGER) AS position_desc
  FROM team_rows
)
SELECT account_id, position_desc AS position, CAST(count(*) AS BIGINT) AS games,
       CAST(count_if(win) AS BIGINT) AS wins, CAST(count_if(win) AS DOUBLE) / count(*) AS winrate
FROM ranked_desc GROUP BY account_id, position_desc
"""


def filter_player_sql(user_id: int = 86745912) -> str:
    return f"""
WITH {RANKED_ROWS_SQL_CTE}
SELECT position, CAST(count_if(win) AS DOUBLE) / count(*) AS winrate FROM ranked
WHERE account_id = {int(user_id)} GROUP BY position
"""

# -- per-account and per-position reports ------------------------------------


def player_main_position(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's most-played position (ties to the lower position)."""
    rates = FL.compute_position_winrates(spark, folder)
    best = F.max(F.struct("games", (-F.col("position")).alias("neg_position"), "winrate")).alias("best")
    return (rates.groupBy("account_id")
            .agg(best, F.sum("games").alias("total_games"))
            .select("account_id",
                    (-F.col("best.neg_position")).cast("int").alias("main_position"),
                    F.col("best.games").alias("main_games"),
                    "total_games",
                    F.col("best.winrate").alias("main_winrate")))


PLAYER_MAIN_POSITION_SQL = f"""
WITH {RANKED_ROWS_SQL_CTE},
rates AS (SELECT account_id, position, count(*) AS games, CAST(count_if(win) AS DOUBLE) / count(*) AS winrate
          FROM ranked GROUP BY ALL)
SELECT account_id, CAST(arg_max(position, games * 10 - position) AS INTEGER) AS main_position,
       CAST(max(games) AS BIGINT) AS main_games, CAST(sum(games) AS BIGINT) AS total_games,
       arg_max(winrate, games * 10 - position) AS main_winrate
FROM rates GROUP BY account_id
"""


def position_stat_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Average statistics, score and win rate of each position."""
    ranked = FL.ranked(spark, folder)
    avgs = [F.avg(F.col(c).cast("double")).alias(f"avg_{c}") for c in STAT_COLUMNS]
    return (ranked.groupBy("position")
            .agg(F.count(F.lit(1)).alias("players"), *avgs,
                 F.avg(F.col("score").cast("double")).alias("avg_score"),
                 F.avg(F.col("win").cast("double")).alias("winrate")))


POSITION_STAT_PROFILE_SQL = f"""
WITH {RANKED_ROWS_SQL_CTE}
SELECT position, CAST(count(*) AS BIGINT) AS players, avg(kills) AS avg_kills, avg(deaths) AS avg_deaths,
       avg(assists) AS avg_assists, avg(gold_per_min) AS avg_gold_per_min, avg(xp_per_min) AS avg_xp_per_min,
       avg(score) AS avg_score, avg(CASE WHEN win THEN 1.0 ELSE 0.0 END) AS winrate
FROM ranked GROUP BY position
"""


def hero_winrates(spark: SparkSession, folder: str) -> DataFrame:
    """Win rate of each hero over all seats of roster matches."""
    seats = FL.build_rosters(spark, folder).where(F.col("hero_id").isNotNull())
    counts = seats.groupBy("hero_id").agg(F.count(F.lit(1)).alias("games"),
                                          F.count_if("win").cast("bigint").alias("wins"))
    return (_rate(counts).join(_hero_names(spark, folder), "hero_id", "left")
            .select("hero_id", "name", "games", "wins", "winrate"))


HERO_WINRATES_SQL = f"""
WITH {RANKED_ROWS_SQL_CTE}
SELECT s.hero_id, h.name, CAST(count(*) AS BIGINT) AS games, CAST(count_if(s.win) AS BIGINT) AS wins,
       CAST(count_if(s.win) AS DOUBLE) / count(*) AS winrate
FROM seats s LEFT JOIN heroes h ON h.hero_id = s.hero_id
WHERE s.hero_id IS NOT NULL GROUP BY s.hero_id, h.name
"""


def hero_position_winrates(spark: SparkSession, folder: str) -> DataFrame:
    counts = W.position_winrates(FL.ranked(spark, folder), key=("hero_id", "position"))
    return (counts.join(_hero_names(spark, folder), "hero_id", "left")
            .select("hero_id", "position", "name", "games", "wins", "winrate"))


HERO_POSITION_WINRATES_SQL = f"""
WITH {RANKED_ROWS_SQL_CTE}
SELECT r.hero_id, r.position, h.name, CAST(count(*) AS BIGINT) AS games, CAST(count_if(r.win) AS BIGINT) AS wins,
       CAST(count_if(r.win) AS DOUBLE) / count(*) AS winrate
FROM ranked r LEFT JOIN heroes h ON h.hero_id = r.hero_id GROUP BY r.hero_id, r.position, h.name
"""


def _team_heroes(spark: SparkSession, folder: str) -> DataFrame:
    """Complete teams with the (at most five) hero ids of their ranked rows."""
    return (FL.ranked(spark, folder, measures=("hero_id",)).groupBy("match_id", "side")
            .agg(F.first("win").alias("win"), F.collect_list("hero_id").alias("heroes")))


def hero_pair_winrates(spark: SparkSession, folder: str) -> DataFrame:
    """Win rate of each unordered pair of distinct heroes fielded by one team.

    A team has five heroes, so it yields at most ten pairs; the pairs are
    formed inside the team's array, not by a join.
    """
    teams = _team_heroes(spark, folder).withColumn("h", F.array_sort(F.array_distinct("heroes")))
    pairs = F.flatten(F.transform(
        F.col("h"), lambda a: F.transform(F.filter(F.col("h"), lambda b: b > a),
                                          lambda b: F.struct(a.alias("hero_a"), b.alias("hero_b")))))
    exploded = teams.select("win", F.inline(pairs))
    counts = exploded.groupBy("hero_a", "hero_b").agg(
        F.count(F.lit(1)).alias("games"), F.count_if("win").cast("bigint").alias("wins"))
    return _rate(counts)


HERO_PAIR_WINRATES_SQL = f"""
WITH {RANKED_ROWS_SQL_CTE},
team_heroes AS (SELECT DISTINCT match_id, side, win, hero_id FROM ranked)
SELECT a.hero_id AS hero_a, b.hero_id AS hero_b, CAST(count(*) AS BIGINT) AS games,
       CAST(count_if(a.win) AS BIGINT) AS wins, CAST(count_if(a.win) AS DOUBLE) / count(*) AS winrate
FROM team_heroes a JOIN team_heroes b ON a.match_id = b.match_id AND a.side = b.side AND a.hero_id < b.hero_id
GROUP BY a.hero_id, b.hero_id
"""


def lineup_winrates(spark: SparkSession, folder: str) -> DataFrame:
    """Win rate of each five-hero line-up (ascending hero ids, repeats kept)."""
    teams = _team_heroes(spark, folder).select("win", F.array_sort("heroes").alias("lineup"))
    counts = teams.groupBy("lineup").agg(F.count(F.lit(1)).alias("games"),
                                         F.count_if("win").cast("bigint").alias("wins"))
    return _rate(counts)


LINEUP_WINRATES_SQL = f"""
WITH {RANKED_ROWS_SQL_CTE},
teams AS (SELECT match_id, side, bool_or(win) AS win, list_sort(list(hero_id)) AS lineup FROM ranked GROUP BY ALL)
SELECT lineup, CAST(count(*) AS BIGINT) AS games, CAST(count_if(win) AS BIGINT) AS wins,
       CAST(count_if(win) AS DOUBLE) / count(*) AS winrate
FROM teams GROUP BY lineup
"""


def team_score_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Both teams' total scores against the outcome, for matches with two complete teams."""
    ranked = FL.ranked(spark, folder)
    is_r = F.col("side") == "r"
    per_match = (ranked.groupBy("match_id")
                 .agg(F.count(F.lit(1)).alias("rows"),
                      F.sum(F.when(is_r, F.col("score"))).alias("radiant_score"),
                      F.sum(F.when(~is_r, F.col("score"))).alias("dire_score"),
                      F.max(F.when(is_r, F.col("win"))).alias("radiant_won"))
                 .where(F.col("rows") == 10))
    higher = (F.when(F.col("radiant_score") > F.col("dire_score"), F.col("radiant_won"))
               .when(F.col("radiant_score") < F.col("dire_score"), ~F.col("radiant_won")))
    return per_match.select("match_id", "radiant_score", "dire_score", "radiant_won",
                            higher.alias("higher_won"))


TEAM_SCORE_OUTCOME_SQL = f"""
WITH {RANKED_ROWS_SQL_CTE},
m AS (SELECT match_id, sum(score) FILTER (WHERE side = 'r') AS radiant_score,
             sum(score) FILTER (WHERE side = 'd') AS dire_score,
             bool_or(win) FILTER (WHERE side = 'r') AS radiant_won
      FROM ranked GROUP BY match_id HAVING count(*) = 10)
SELECT match_id, CAST(radiant_score AS BIGINT) AS radiant_score, CAST(dire_score AS BIGINT) AS dire_score,
       radiant_won,
       CASE WHEN radiant_score > dire_score THEN radiant_won
            WHEN radiant_score < dire_score THEN NOT radiant_won END AS higher_won
FROM m
"""


def top_accounts_by_games(spark: SparkSession, folder: str, k: int = TOP_ACCOUNTS) -> DataFrame:
    """The k named accounts with the most ranked games and their win rate.

    ``orderBy().limit()`` runs as a top-k per partition and one merge of
    k rows each, so no task sorts all accounts.
    """
    rates = FL.compute_position_winrates(spark, folder).where(F.col("account_id") != ANONYMOUS_ACCOUNT)
    totals = rates.groupBy("account_id").agg(F.sum("games").alias("games"), F.sum("wins").alias("wins"))
    top = totals.orderBy(F.col("games").desc(), F.col("account_id").asc()).limit(k)
    order = Window.orderBy(F.col("games").desc(), F.col("account_id").asc())
    return top.select(F.row_number().over(order).alias("rank"), "account_id", "games",
                      (F.col("wins").cast("double") / F.col("games").cast("double")).alias("winrate"))


TOP_ACCOUNTS_BY_GAMES_SQL = f"""
WITH {RANKED_ROWS_SQL_CTE},
t AS (SELECT account_id, count(*) AS games, count_if(win) AS wins FROM ranked
      WHERE account_id <> 4294967295 GROUP BY account_id)
SELECT CAST(row_number() OVER (ORDER BY games DESC, account_id) AS INTEGER) AS rank, account_id,
       CAST(games AS BIGINT) AS games, CAST(wins AS DOUBLE) / games AS winrate
FROM t ORDER BY games DESC, account_id LIMIT 100
"""


def anonymous_seat_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many roster matches have 0..10 anonymous seats."""
    seats = FL.build_rosters(spark, folder)
    per_match = seats.groupBy("match_id").agg(
        F.count_if(F.col("account_id") == ANONYMOUS_ACCOUNT).cast("int").alias("anon_seats"))
    return per_match.groupBy("anon_seats").agg(F.count(F.lit(1)).alias("matches"))


ANONYMOUS_SEAT_REPORT_SQL = f"""
WITH {RANKED_ROWS_SQL_CTE}
SELECT CAST(anon_seats AS INTEGER) AS anon_seats, CAST(count(*) AS BIGINT) AS matches
FROM (SELECT match_id, count_if(account_id = 4294967295) AS anon_seats FROM seats GROUP BY match_id)
GROUP BY anon_seats
"""


def slot_aware_position_winrates(spark: SparkSession, folder: str) -> DataFrame:
    """Teams joined seat by seat; anonymous seats ranked but not reported."""
    seats = FL.build_rosters(spark, folder)
    ranked = TM.ranked_seat_rows(seats, tables.player_stats(spark, folder))
    named = ranked.where(F.col("account_id") != ANONYMOUS_ACCOUNT)
    return W.position_winrates(named).select(*FL.WINRATE_COLUMNS)


SLOT_AWARE_POSITION_WINRATES_SQL = f"""
WITH {RANKED_ROWS_SQL_CTE},
seat_joined AS (
  SELECT s.match_id, s.account_id, s.side, s.win, t.player_slot,
         3 * t.kills::BIGINT + 5 * t.deaths::BIGINT + t.assists::BIGINT
         + 3 * t.gold_per_min::BIGINT + 5 * t.xp_per_min::BIGINT AS score
  FROM seats s JOIN stats t
    ON s.match_id = t.match_id AND s.account_id = t.account_id AND s.player_slot = t.player_slot
),
seat_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY match_id, side ORDER BY score, account_id, player_slot) AS position
  FROM (SELECT *, count(*) OVER (PARTITION BY match_id, side) AS n FROM seat_joined) WHERE n = 5
)
SELECT account_id, CAST(position AS INTEGER) AS position, CAST(count(*) AS BIGINT) AS games,
       CAST(count_if(win) AS BIGINT) AS wins, CAST(count_if(win) AS DOUBLE) / count(*) AS winrate
FROM seat_ranked WHERE account_id <> 4294967295 GROUP BY account_id, position
"""


def hero_matchup_winrates(spark: SparkSession, folder: str) -> DataFrame:
    """Draft analysis: win rate of each hero against each opposing hero.

    Over the seats of roster matches, every (hero, opponent hero) pair of
    opposite sides of one match counts once per seat pair, from both sides,
    so (a, b) and (b, a) are both reported with complementary win rates.
    Pairs are formed inside each match's two five-hero arrays; the grouping
    by match reuses the seats' match partitioning.
    """
    seats = FL.build_rosters(spark, folder).where(F.col("hero_id").isNotNull())
    per_match = seats.groupBy("match_id").agg(
        F.collect_list(F.when(F.col("side") == "r", F.col("hero_id"))).alias("r"),
        F.collect_list(F.when(F.col("side") == "d", F.col("hero_id"))).alias("d"),
        F.max(F.when(F.col("side") == "r", F.col("win"))).alias("radiant_won"))

    def faced(mine: str, theirs: str, won: F.Column) -> DataFrame:
        pairs = F.flatten(F.transform(F.col(mine), lambda a: F.transform(
            F.col(theirs), lambda b: F.struct(a.alias("hero_id"), b.alias("opponent_id")))))
        return per_match.select(won.alias("win"), F.inline(pairs))

    both = faced("r", "d", F.col("radiant_won")).unionByName(faced("d", "r", ~F.col("radiant_won")))
    counts = both.groupBy("hero_id", "opponent_id").agg(
        F.count(F.lit(1)).alias("games"), F.count_if("win").cast("bigint").alias("wins"))
    return _rate(counts)


HERO_MATCHUP_WINRATES_SQL = f"""
WITH {RANKED_ROWS_SQL_CTE}
SELECT a.hero_id, b.hero_id AS opponent_id, CAST(count(*) AS BIGINT) AS games,
       CAST(count_if(a.win) AS BIGINT) AS wins, CAST(count_if(a.win) AS DOUBLE) / count(*) AS winrate
FROM seats a JOIN seats b ON a.match_id = b.match_id AND a.side <> b.side
WHERE a.hero_id IS NOT NULL AND b.hero_id IS NOT NULL
GROUP BY a.hero_id, b.hero_id
"""


def account_side_winrates(spark: SparkSession, folder: str) -> DataFrame:
    """Games, wins and win rate per account and side over the ranked rows."""
    return W.position_winrates(FL.ranked(spark, folder), key=("account_id", "side"))


ACCOUNT_SIDE_WINRATES_SQL = f"""
WITH {RANKED_ROWS_SQL_CTE}
SELECT account_id, side, CAST(count(*) AS BIGINT) AS games, CAST(count_if(win) AS BIGINT) AS wins,
       CAST(count_if(win) AS DOUBLE) / count(*) AS winrate
FROM ranked GROUP BY account_id, side
"""


def hero_role_position_winrates(spark: SparkSession, folder: str) -> DataFrame:
    """Draft analysis: win rate of each hero role (carry, support, ...) in each position.

    Ranked rows carry the hero of their statistics row; each hero's roles
    come from the fixed-size catalogue (broadcast) and a row counts once for
    every role of its hero.  Heroes without catalogue roles are left out.
    """
    roles = (tables.heroes(spark, folder)
             .where(F.col("roles").isNotNull())
             .select(F.col("hero_id").cast("int").alias("hero_id"), F.explode("roles").alias("role")))
    ranked = FL.ranked(spark, folder).select("hero_id", "position", "win")
    return W.position_winrates(ranked.join(F.broadcast(roles), "hero_id"), key=("role", "position"))


HERO_ROLE_POSITION_WINRATES_SQL = f"""
WITH {RANKED_ROWS_SQL_CTE},
hero_roles AS (SELECT CAST(hero_id AS INTEGER) AS hero_id, unnest(roles) AS role FROM heroes WHERE roles IS NOT NULL)
SELECT h.role, r.position, CAST(count(*) AS BIGINT) AS games, CAST(count_if(r.win) AS BIGINT) AS wins,
       CAST(count_if(r.win) AS DOUBLE) / count(*) AS winrate
FROM ranked r JOIN hero_roles h ON h.hero_id = r.hero_id GROUP BY h.role, r.position
"""
