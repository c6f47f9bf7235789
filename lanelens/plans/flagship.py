"""Position win rates: the flagship job and the steps it is built from.

match_dump -> current record per match -> full-lobby, mode-1 matches with a
complete roster -> seats -> distinct (match, account, side, win) -> join
statistics -> complete teams -> score -> rank 1-5 -> games, wins, win rate
per (account, position).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanelens.operators import roster as R
from lanelens.operators import teams as TM
from lanelens.operators import winrates as W
from lanelens.session import run_folder
from lanelens.sources import served as SV
from lanelens.sources import tables

WINRATE_COLUMNS = ("account_id", "position", "games", "wins", "winrate")


def roster(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct roster rows of the roster matches."""
    return R.distinct_roster(R.build_rosters(tables.match_dump(spark, folder)))


def pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Roster rows joined with collapsed statistics (one row per distinct pair, with copies)."""
    return TM.joined_pairs(roster(spark, folder), tables.player_stats(spark, folder))


def joined(spark: SparkSession, folder: str) -> DataFrame:
    """Roster rows joined with every matching statistics row."""
    return TM.expand_copies(pairs(spark, folder)).select(*TM.JOINED_COLUMNS)


def ranked(spark: SparkSession, folder: str, descending: bool = False,
           measures: tuple[str, ...] = TM.MEASURES) -> DataFrame:
    """Five ranked rows per complete team, with its score and ``measures``."""
    return TM.ranked_rows(roster(spark, folder), tables.player_stats(spark, folder), descending, measures=measures)


def compute_position_winrates(spark: SparkSession, folder: str, descending: bool = False) -> DataFrame:
    """Win rate per (account, position), lazily, without publishing."""
    return W.position_winrates(ranked(spark, folder, descending)).select(*WINRATE_COLUMNS)


def position_winrates(spark: SparkSession, folder: str, served_path: str | None = None) -> DataFrame:
    """Compute the flagship win rates and publish them to the served table.

    The result is written once to ``served_path`` (a fresh folder under the
    checkpoint root when not given) and returned as a scan of what was
    written, so a caller reading it does not recompute the job.
    """
    path = served_path or run_folder(spark, "positions")
    SV.write_served(compute_position_winrates(spark, folder), path)
    return SV.from_served(SV.read_served(spark, path))


def position_winrates_descending(spark: SparkSession, folder: str) -> DataFrame:
    """Variant where position 1 is the highest score of the team."""
    return compute_position_winrates(spark, folder, descending=True)


def rank_position(spark: SparkSession, folder: str) -> DataFrame:
    return ranked(spark, folder).select("match_id", "side", "position", "account_id", "player_slot", "score")


def filter_wins(spark: SparkSession, folder: str) -> DataFrame:
    return W.filter_wins(ranked(spark, folder, measures=())).select("match_id", "side", "position", "account_id")


def count_games(spark: SparkSession, folder: str) -> DataFrame:
    return W.count_games(ranked(spark, folder))


def count_wins(spark: SparkSession, folder: str) -> DataFrame:
    return W.count_wins(ranked(spark, folder))


def winrate_by_position(spark: SparkSession, folder: str) -> DataFrame:
    return W.winrate_by_position(ranked(spark, folder))


def union_merge_counts(spark: SparkSession, folder: str) -> DataFrame:
    r = ranked(spark, folder)
    return W.union_merge_counts(W.count_games(r), W.count_wins(r))


def flatten_key(spark: SparkSession, folder: str) -> DataFrame:
    return W.flatten_key(W.keyed_winrates(winrate_by_position(spark, folder)))


def join_player_stats(spark: SparkSession, folder: str) -> DataFrame:
    return joined(spark, folder)


def team_size_having(spark: SparkSession, folder: str) -> DataFrame:
    return TM.team_size_having(pairs(spark, folder))


def complete_match_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Collapsed joined rows of matches with at least one complete side."""
    return TM.semi_join_complete_matches(pairs(spark, folder))


def semi_join_complete_matches(spark: SparkSession, folder: str) -> DataFrame:
    return TM.expand_copies(complete_match_pairs(spark, folder)).select(*TM.JOINED_COLUMNS)


def keep_complete_teams(spark: SparkSession, folder: str) -> DataFrame:
    return TM.expand_copies(TM.keep_complete_teams(pairs(spark, folder))).select(*TM.JOINED_COLUMNS)


def sort_player_games(spark: SparkSession, folder: str) -> DataFrame:
    """Complete-match joined rows in global (match_id, account_id) order.

    ``orderBy`` range-partitions the collapsed rows on the sort key, so the
    order holds across partitions and the sort scales out; repeated rows are
    expanded after the sort, in place, which keeps the order.
    """
    ordered = complete_match_pairs(spark, folder).orderBy("match_id", "account_id")
    return TM.expand_copies(ordered).select(*TM.JOINED_COLUMNS)


def build_player_games(spark: SparkSession, folder: str) -> DataFrame:
    """Roster rows with the five statistics, for matches with a complete side."""
    return TM.expand_copies(complete_match_pairs(spark, folder)).select(*R.ROSTER_COLUMNS, *TM.STAT_COLUMNS)


def build_rosters(spark: SparkSession, folder: str) -> DataFrame:
    return R.build_rosters(tables.match_dump(spark, folder))


def union_distinct_roster(spark: SparkSession, folder: str) -> DataFrame:
    return R.union_distinct_roster(R.build_rosters(tables.match_dump(spark, folder)))


def filter_player(spark: SparkSession, folder: str, user_id: int = 86745912) -> DataFrame:
    """One player's positions and win rates; no rows for an unknown player.

    Only the player's own matches are joined with statistics and ranked.
    """
    played = R.matches_of_account(R.ranked_matches(tables.match_dump(spark, folder)), user_id)
    ranked_teams = TM.ranked_rows(R.distinct_roster(R.roster_seats(played)), tables.player_stats(spark, folder))
    return (W.position_winrates(ranked_teams)
            .where(F.col("account_id") == F.lit(user_id).cast("bigint"))
            .select("position", "winrate"))


def sort_by_position(spark: SparkSession, folder: str, user_id: int = 86745912) -> DataFrame:
    return filter_player(spark, folder, user_id).orderBy("position")


# Reference SQL (DuckDB) of the ranked rows the jobs above are built from.
# CURRENT_MATCH_SQL_CTE defines current_match (one record per match);
# RANKED_FROM_CURRENT_SQL_CTE goes from there to seats, joins and ranks.
CURRENT_MATCH_SQL_CTE = """
current_match AS (
  SELECT match_id, radiant_win, human_players, game_mode, pgroup FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY ingested_at DESC) AS rn
    FROM match_dump) WHERE rn = 1
)"""

RANKED_FROM_CURRENT_SQL_CTE = """
slot_keys AS (SELECT unnest([0, 1, 2, 3, 4, 128, 129, 130, 131, 132]) AS player_slot),
seat_candidates AS (
  SELECT m.mrow, m.match_id, m.radiant_win, k.player_slot,
         CAST(json_extract_string(m.pgroup, '$."' || k.player_slot || '".account_id') AS BIGINT) AS account_id,
         CAST(json_extract_string(m.pgroup, '$."' || k.player_slot || '".hero_id') AS INTEGER) AS hero_id
  FROM (SELECT *, row_number() OVER () AS mrow FROM current_match
        WHERE human_players = 10 AND game_mode = 1
          AND CASE WHEN json_valid(pgroup) THEN json_type(pgroup) = 'OBJECT' ELSE false END) m
  CROSS JOIN slot_keys k
),
seats AS (
  SELECT match_id, player_slot, account_id, hero_id,
         CASE WHEN player_slot < 5 THEN 'r' ELSE 'd' END AS side,
         CASE WHEN player_slot < 5 THEN radiant_win IS NOT DISTINCT FROM 't'
              ELSE radiant_win IS DISTINCT FROM 't' END AS win
  FROM seat_candidates
  WHERE mrow IN (SELECT mrow FROM seat_candidates GROUP BY mrow
                 HAVING count(account_id) = 10)
),
roster AS (SELECT DISTINCT match_id, account_id, side, win FROM seats),
stats AS (
  SELECT match_id, account_id, player_slot, hero_id, kills, deaths, assists, gold_per_min, xp_per_min
  FROM player_stats
  WHERE kills IS NOT NULL AND deaths IS NOT NULL AND assists IS NOT NULL
    AND gold_per_min IS NOT NULL AND xp_per_min IS NOT NULL
),
joined AS (
  SELECT r.match_id, r.account_id, r.side, r.win, s.player_slot, s.hero_id,
         s.kills, s.deaths, s.assists, s.gold_per_min, s.xp_per_min
  FROM roster r JOIN stats s ON r.match_id = s.match_id AND r.account_id = s.account_id
),
team_rows AS (
  SELECT *, 3 * kills::BIGINT + 5 * deaths::BIGINT + assists::BIGINT
            + 3 * gold_per_min::BIGINT + 5 * xp_per_min::BIGINT AS score
  FROM (SELECT *, count(*) OVER (PARTITION BY match_id, side) AS team_size FROM joined)
  WHERE team_size = 5
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY match_id, side
                                    ORDER BY score, account_id, player_slot) AS INTEGER) AS position
  FROM team_rows
)"""

RANKED_ROWS_SQL_CTE = CURRENT_MATCH_SQL_CTE + "," + RANKED_FROM_CURRENT_SQL_CTE

POSITION_WINRATES_SQL = f"""
WITH {RANKED_ROWS_SQL_CTE}
SELECT account_id, position, CAST(count(*) AS BIGINT) AS games,
       CAST(count_if(win) AS BIGINT) AS wins,
       CAST(count_if(win) AS DOUBLE) / count(*) AS winrate
FROM ranked GROUP BY account_id, position
"""
