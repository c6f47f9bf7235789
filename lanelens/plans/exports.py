"""File exports of rosters, player games and win-rate lines.

Each export overwrites its target folder and returns the written lines
read back.  Sorted exports use a global ``orderBy``: Spark range-partitions
on the key, so part files are in key order and each is sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanelens.functions.outcome import flag_text
from lanelens.operators import reshape as RS
from lanelens.operators import teams as TM
from lanelens.plans import flagship as FL
from lanelens.plans.flagship import RANKED_ROWS_SQL_CTE
from lanelens.schemas import STAT_COLUMNS
from lanelens.session import run_folder
from lanelens.sources import text as TXT


def export_rosters(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Headerless space-delimited roster file: one line of ten seats per match."""
    path = target or run_folder(spark, "rosters_txt")
    wide = RS.pivot_roster(FL.build_rosters(spark, folder))
    TXT.write_lines(TXT.roster_line(wide, " "), path)
    return TXT.scan_text_lines(spark, path)


def player_game_lines(player_games: DataFrame) -> DataFrame:
    """Player games -> comma-joined lines in global (match_id, account_id) order.

    Rows may carry a ``copies`` count; they are sorted first and expanded in
    place afterwards, so repeated rows never skew the range partitions.
    """
    fields = [F.col("match_id").cast("string"), F.col("account_id").cast("string"), F.col("side"),
              flag_text("win"), *[F.col(c).cast("string") for c in STAT_COLUMNS]]
    ordered = player_games.orderBy("match_id", "account_id")
    return TM.expand_copies(ordered).select(F.concat_ws(",", *fields).alias("value"))


def export_player_games(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Headerless CSV of player games, globally ordered by match and account."""
    path = target or run_folder(spark, "player_games_csv")
    TXT.write_lines(player_game_lines(FL.complete_match_pairs(spark, folder)), path)
    return TXT.scan_text_lines(spark, path)


def format_csv_line(spark: SparkSession, folder: str) -> DataFrame:
    """Merged counts rendered as 'account_id,position,games,wins' lines."""
    counts = FL.union_merge_counts(spark, folder)
    return counts.select(F.concat_ws(",", *[F.col(c).cast("string") for c in
                                            ("account_id", "position", "games", "wins")]).alias("line"))


SINK_DELIMITED_SQL = f"""
WITH {RANKED_ROWS_SQL_CTE}
SELECT string_agg(concat_ws(' ', match_id, account_id, side, CASE WHEN win THEN 't' ELSE 'f' END), ' '
                  ORDER BY player_slot) AS value
FROM seats GROUP BY match_id
"""

SINK_CSV_SQL = f"""
WITH {RANKED_ROWS_SQL_CTE}
SELECT concat_ws(',', match_id, account_id, side, CASE WHEN win THEN 't' ELSE 'f' END,
                 kills, deaths, assists, gold_per_min, xp_per_min) AS value FROM joined
WHERE match_id IN (SELECT match_id FROM joined GROUP BY match_id, side HAVING count(*) = 5)
"""
