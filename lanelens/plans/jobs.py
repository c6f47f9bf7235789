"""End-to-end batch jobs that publish every output of a stage.

* ``publish_rosters``: the match dump, read with its declared schema, turned
  into seat rows (written as the roster table), with the rejected match
  rows quarantined and the rosters exported as space-delimited lines.
* ``publish_player_games``: roster rows with statistics for matches with a
  complete side, written as a table (identical rows stored once with a
  ``copies`` count) and exported as comma-separated lines ordered by match
  and account.

Each output is computed once: the main table is written first and the
other outputs are derived from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanelens.functions.roster_json import is_json_object
from lanelens.operators import reshape as RS
from lanelens.operators import roster as R
from lanelens.operators import teams as TM
from lanelens.operators.matches import FULL_LOBBY, RANKED_MODE, latest_per_match
from lanelens.plans.exports import player_game_lines
from lanelens.schemas import MATCH_ROW_SCHEMA
from lanelens.session import run_folder
from lanelens.sources import tables
from lanelens.sources import text as TXT


def read_match_dump(spark: SparkSession, folder: str) -> DataFrame:
    """match_dump read with its declared schema, nothing inferred."""
    return spark.read.schema(MATCH_ROW_SCHEMA).parquet(tables.table_path(folder, "match_dump"))


def rejected_matches(match_dump: DataFrame, seats: DataFrame) -> DataFrame:
    """Current match rows without any row in ``seats``, with the ``reason``."""
    reason = (F.when(~F.col("human_players").eqNullSafe(FULL_LOBBY), "not_full_lobby")
              .when(~F.col("game_mode").eqNullSafe(RANKED_MODE), "other_game_mode")
              .when(~is_json_object("pgroup"), "invalid_roster").otherwise("no_seats"))
    rest = [c for c in match_dump.columns if c not in ("match_id", "ingested_at")]
    return (latest_per_match(match_dump, rest).join(seats.select("match_id").distinct(), "match_id", "left_anti")
            .select(*match_dump.columns, reason.alias("reason")))


def publish_rosters(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Seat rows of every roster match, with quarantine and export beside them.

    Under ``target``: ``rosters/`` (the returned table, overwritten),
    ``quarantine/`` (current match rows that gave no seats, whole, with the reason) and
    ``export/`` (one headerless space-delimited line of ten seats per match).
    """
    target = target or run_folder(spark, "rosters")
    match_dump = read_match_dump(spark, folder)
    R.build_rosters(match_dump).write.mode("overwrite").parquet(f"{target}/rosters")
    seats = spark.read.parquet(f"{target}/rosters")
    rejected_matches(match_dump, seats).write.mode("overwrite").parquet(f"{target}/quarantine")
    TXT.write_lines(TXT.roster_line(RS.pivot_roster(seats), " "), f"{target}/export")
    return seats


def publish_player_games(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Player games of matches with a complete side, as a table and an ordered CSV export.

    Under ``target``: ``player_games/`` (the returned rows) and ``export/``
    (headerless comma-separated lines in global match, account order).
    """
    target = target or run_folder(spark, "player_games")
    roster = R.distinct_roster(R.build_rosters(read_match_dump(spark, folder)))
    pairs = TM.semi_join_complete_matches(TM.joined_pairs(roster, tables.player_stats(spark, folder)))
    pairs.select(*R.ROSTER_COLUMNS, *TM.STAT_COLUMNS, "copies").write.mode("overwrite").parquet(
        f"{target}/player_games")
    written = spark.read.parquet(f"{target}/player_games")
    TXT.write_lines(player_game_lines(written), f"{target}/export")
    return TM.expand_copies(written)
