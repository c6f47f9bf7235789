"""Team operators: attach statistics, find complete teams, rank positions.

Roster rows are distinct (match_id, account_id, side, win); each joins every
player_stats row of the same match and account whose five statistics are
present, so repeated statistics rows multiply and one anonymous roster row
pairs with the anonymous statistics rows of both sides.  A team is a
(match_id, side) group of exactly five joined rows.

Identical statistics rows are first collapsed into one row with a
``copies`` count (combined map-side), and the join, the team sizes (sums of
copies), the complete-team and complete-match filters and the sorts all run
on these collapsed rows.  Copies are expanded only as the last, narrow step
(``expand_copies``); for ranking, only after the team filter has kept teams
of exactly five rows.  A block of identical rows, however large, is
therefore never shuffled or sorted as individual rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanelens.functions.score import stats_present, weighted_score
from lanelens.schemas import STAT_COLUMNS, TEAM_SIZE

SEAT_COLUMNS = ("match_id", "account_id", "player_slot")
MEASURES = ("hero_id", *STAT_COLUMNS)
STAT_ROW_COLUMNS = (*SEAT_COLUMNS, *MEASURES)
JOINED_COLUMNS = ("match_id", "account_id", "side", "win", "player_slot", *STAT_COLUMNS)
ROSTER_KEY_COLUMNS = ("match_id", "account_id", "side", "win")


def scoring_stats(player_stats: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Statistics rows usable for scoring: ids, slot, hero, five present stats and ``extra`` columns."""
    return (player_stats
            .select(*STAT_ROW_COLUMNS, *extra)
            .where(F.col("match_id").isNotNull() & F.col("account_id").isNotNull()
                   & stats_present()))


def _copies(df: DataFrame) -> F.Column:
    return F.col("copies") if "copies" in df.columns else F.lit(1).cast("bigint")


def joined_pairs(roster: DataFrame, player_stats: DataFrame) -> DataFrame:
    """Roster rows joined with collapsed statistics: one row per distinct pair.

    ``copies`` is how many identical statistics rows the pair stands for.
    Later steps (team sizes, semi-joins, sorts) work on these rows, so a
    block of identical rows is never shuffled; ``expand_copies`` restores
    one row per joined pair as the last, narrow step.
    """
    stats = collapsed_stats(player_stats)
    return (roster.select(*ROSTER_KEY_COLUMNS)
            .join(stats, ["match_id", "account_id"], "inner")
            .select(*JOINED_COLUMNS, "hero_id", "copies"))


def expand_copies(pairs: DataFrame) -> DataFrame:
    """One row per joined pair: each row repeated ``copies`` times, in place."""
    if "copies" not in pairs.columns:
        return pairs
    return (pairs.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .drop("copy", "copies"))


def joined_rows(roster: DataFrame, player_stats: DataFrame) -> DataFrame:
    """Every (roster row, statistics row) pair with equal match_id and account_id."""
    return expand_copies(joined_pairs(roster, player_stats)).select(*JOINED_COLUMNS)


def team_sizes(joined: DataFrame) -> DataFrame:
    """Joined rows per (match_id, side), counting copies; combined map-side."""
    return joined.groupBy("match_id", "side").agg(F.sum(_copies(joined)).cast("bigint").alias("players"))


def team_size_having(joined: DataFrame) -> DataFrame:
    """Sides with exactly five joined rows."""
    return team_sizes(joined).where(F.col("players") == TEAM_SIZE)


def semi_join_complete_matches(joined: DataFrame) -> DataFrame:
    """All joined rows of matches in which at least one side has five rows."""
    complete = team_size_having(joined).select("match_id").distinct()
    return joined.join(complete, "match_id", "left_semi")


def keep_complete_teams(joined: DataFrame) -> DataFrame:
    """Joined rows of (match_id, side) groups of exactly five rows."""
    complete = team_size_having(joined).select("match_id", "side")
    return joined.join(complete, ["match_id", "side"], "left_semi").select(*joined.columns)


def collapsed_stats(player_stats: DataFrame, extra: tuple[str, ...] = (),
                    measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Scoring statistics with identical rows collapsed into a ``copies`` count.

    With fewer ``measures`` than all, the score takes the place of those left
    out.  Every column is part of the key, so Spark can't leave out any itself.
    """
    stats = scoring_stats(player_stats, extra)
    if set(measures) != set(MEASURES):
        stats = stats.select(*SEAT_COLUMNS, *measures, *extra, weighted_score().alias("score"))
    return stats.groupBy(*stats.columns).agg(F.count(F.lit(1)).alias("copies"))


TEAM = ("match_id", "side")


def complete_pairs(pairs: DataFrame, team: tuple[str, ...] = TEAM, extra: tuple[str, ...] = ()) -> DataFrame:
    """Joined pairs (with ``copies``) of complete teams, copies expanded, with the score.

    A team (``team`` key) is complete when its pairs sum to exactly five
    rows.  Copies are expanded only after that test, so at most five rows
    per team are generated.
    """
    window = Window.partitionBy(*team)
    complete = (pairs
                .withColumn("team_rows", F.sum("copies").over(window))
                .where(F.col("team_rows") == TEAM_SIZE))
    expanded = complete.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    further = [c for c in team if c not in ("match_id", "side")]
    score = F.col("score") if "score" in pairs.columns else weighted_score().alias("score")
    return expanded.select(
        *further, "match_id", "side", "win", "account_id", "player_slot",
        *[c for c in MEASURES if c in pairs.columns], *extra, score)


def complete_team_rows(roster: DataFrame, player_stats: DataFrame,
                       keys: tuple[str, ...] = ("match_id", "account_id"),
                       collapsed: DataFrame | None = None, extra: tuple[str, ...] = (),
                       measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Joined rows of complete teams, one row per joined pair, with the score.

    ``keys`` are the join keys; pass ("match_id", "account_id",
    "player_slot") with a seat-level roster to pair each seat only with the
    statistics row of its own slot.  Columns: match_id, side, win,
    account_id, player_slot, hero_id, the five statistics and score.
    ``collapsed`` may supply ``collapsed_stats`` computed once for many
    calls; ``player_stats`` is then not read.  ``extra`` names further
    statistics columns to carry along, ``measures`` those of hero and
    statistics that are needed besides the score.
    """
    left = roster.select(*keys, "side", "win")
    stats = collapsed if collapsed is not None else collapsed_stats(player_stats, extra, measures)
    return complete_pairs(left.join(stats, list(keys), "inner"), extra=extra)


def ranked_seat_rows(seats: DataFrame, player_stats: DataFrame, descending: bool = False) -> DataFrame:
    """Ranked rows of teams joined seat by seat on (match, account, slot).

    Seats are not de-duplicated, so several anonymous seats of one side each
    find their own statistics row and the team is ranked as it played.
    """
    team_rows = complete_team_rows(seats, player_stats, ("match_id", "account_id", "player_slot"))
    return rank_teams(team_rows, descending)


def rank_teams(team_rows: DataFrame, descending: bool = False, team: tuple[str, ...] = TEAM,
               extra: tuple[str, ...] = ()) -> DataFrame:
    """Position 1-5 within each team by score, ties by account_id, player_slot and ``extra`` columns.

    Ascending by default, so position 1 is the lowest score.  The window
    reuses the (match_id, side) partitioning of the team filter.
    """
    score = F.col("score").desc() if descending else F.col("score").asc()
    order = Window.partitionBy(*team).orderBy(score, "account_id", "player_slot", *extra)
    return team_rows.withColumn("position", F.row_number().over(order))


def ranked_rows(roster: DataFrame, player_stats: DataFrame, descending: bool = False,
                extra: tuple[str, ...] = (), measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Five ranked rows per complete team, each with its position, ``measures`` and ``extra`` statistics columns."""
    return rank_teams(complete_team_rows(roster, player_stats, extra=extra, measures=measures), descending, extra=extra)
