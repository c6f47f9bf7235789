"""Wide and long layouts of rosters and teams.

* wide roster: one row per match with (account, side, win) for each slot
* team row:    one row per complete team with its five player records
* team result: one row per complete team with (account, position, win) x 5

Every reshape works inside a group that Spark already partitioned by the
key (match_id, or match_id and side), so none adds a shuffle of its own,
and every group is bounded: ten seats per match, five rows per team.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelens.schemas import ROSTER_SLOTS, STAT_COLUMNS, TEAM_SIZE


def wide_roster_columns() -> list[str]:
    cols = ["match_id"]
    for s in ROSTER_SLOTS:
        cols += [f"account_{s}", f"side_{s}", f"win_{s}"]
    return cols


def pivot_roster(seats: DataFrame) -> DataFrame:
    """Seats -> one wide row per match, slot groups in slot order.

    The seats come hash-partitioned by match_id, so the grouping reuses
    that partitioning.  Side is fixed by the slot.
    """
    aggs = []
    for s in ROSTER_SLOTS:
        hit = F.col("player_slot") == s
        aggs += [F.max(F.when(hit, F.col("account_id"))).alias(f"account_{s}"),
                 F.max(F.when(hit, F.col("win"))).alias(f"win_{s}")]
    wide = seats.groupBy("match_id").agg(*aggs)
    out = [F.col("match_id")]
    for s in ROSTER_SLOTS:
        out += [F.col(f"account_{s}"), F.lit("r" if s < 128 else "d").alias(f"side_{s}"), F.col(f"win_{s}")]
    return wide.select(*out)


def unpivot_roster(wide: DataFrame) -> DataFrame:
    """Wide rows -> distinct (match_id, account_id, side, win)."""
    groups = F.array(*[
        F.struct(F.col(f"account_{s}").alias("account_id"),
                 F.col(f"side_{s}").alias("side"),
                 F.col(f"win_{s}").alias("win"))
        for s in ROSTER_SLOTS])
    return wide.select("match_id", F.inline(groups)).distinct()


PLAYER_FIELDS = ("account_id", "player_slot", *STAT_COLUMNS)


def assemble_teams(team_rows: DataFrame) -> DataFrame:
    """Complete-team rows -> one row per team with its five player records.

    Records are ordered by account_id, then player_slot.  The collected
    group is a complete team, so it never holds more than five records.
    """
    return (team_rows.groupBy("match_id", "side")
            .agg(F.first("win").alias("win"),
                 F.sort_array(F.collect_list(F.struct(*PLAYER_FIELDS))).alias("players")))


def team_results(ranked: DataFrame) -> DataFrame:
    """Ranked rows -> one row per team: (account, position, win) for each member.

    Members are in ascending account_id (then player_slot) order; fields are
    account_id_k, position_k, win_k for k = 1..5.
    """
    members = (ranked.groupBy("match_id", "side")
               .agg(F.sort_array(F.collect_list(
                   F.struct("account_id", "player_slot", "position", "win"))).alias("m")))
    cols = [F.col("match_id"), F.col("side")]
    for k in range(TEAM_SIZE):
        m = F.col("m")[k]
        cols += [m["account_id"].alias(f"account_id_{k + 1}"),
                 m["position"].alias(f"position_{k + 1}"),
                 m["win"].alias(f"win_{k + 1}")]
    return members.select(*cols)


def unpivot_team_positions(results: DataFrame) -> DataFrame:
    """Team results -> one (match_id, side, account_id, position, win) row per member."""
    members = F.array(*[
        F.struct(F.col(f"account_id_{k}").alias("account_id"),
                 F.col(f"position_{k}").alias("position"),
                 F.col(f"win_{k}").alias("win"))
        for k in range(1, TEAM_SIZE + 1)])
    return results.select("match_id", "side", F.inline(members))
