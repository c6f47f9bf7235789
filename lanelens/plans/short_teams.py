"""Positions of players whose team can't be ranked, as teammates' statistics are missing.

The order of the known members is certain; open is which of the five places
are missing.  The five ordered scores of complete teams, separately for
winners and losers, are described by their means and covariances.  A short
team gets the places at which its scores are likeliest.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanelens.functions.score import weighted_score
from lanelens.operators import teams as TM
from lanelens.plans import flagship as FL
from lanelens.schemas import TEAM_SIZE
from lanelens.session import materialize, run_folder
from lanelens.sources import tables

#: Complete teams to learn from; with fewer, members are spread evenly over the places.
LEAST_TEAMS = 30


def known_members(seats: DataFrame, player_stats: DataFrame) -> DataFrame:
    """(match_id, side, win, members): the seats of each side that have statistics, by ascending score.

    Of several statistics rows of a seat the lowest score counts.
    """
    scores = (TM.scoring_stats(player_stats).groupBy("match_id", "account_id", "player_slot")
              .agg(F.min(weighted_score()).alias("score")))
    return (seats.join(scores, ["match_id", "account_id", "player_slot"]).groupBy("match_id", "side", "win")
            .agg(F.array_sort(F.collect_list(F.struct("score", "account_id", "player_slot"))).alias("members")))


def _choices(win: bool, teams: int, means: np.ndarray, covariance: np.ndarray) -> list[tuple]:
    """(win, size, choices): for each number of members every set of places, with how to weigh it.

    The misfit of a set is ``constant`` plus the sum of squares of ``rows``
    applied to the members' scores and a final 1.
    """
    found = []
    for size in range(1, TEAM_SIZE):
        choices = []
        for places in combinations(range(TEAM_SIZE), size):
            spread = [k * (TEAM_SIZE + 1) / (size + 1) - 1 for k in range(1, size + 1)]
            rows, constant = [], float(sum(abs(p - s) for p, s in zip(places, spread)))
            if teams >= LEAST_TEAMS:
                root = np.linalg.cholesky(covariance[np.ix_(places, places)])
                whiten = np.linalg.inv(root)
                rows = np.column_stack([whiten, -whiten @ means[list(places)]]).tolist()
                constant = float(2 * np.log(np.diag(root)).sum())
            choices.append((constant, rows, [p + 1 for p in places]))
        found.append((win, size, choices))
    return found


def place_choices(complete: DataFrame) -> DataFrame:
    """The choices of places for winners and losers, learned from complete teams; eight rows."""
    score = [F.col("members")[k].getField("score").cast("double") for k in range(TEAM_SIZE)]
    pairs = [(a, b) for a in range(TEAM_SIZE) for b in range(a, TEAM_SIZE)]
    sums = complete.groupBy("win").agg(F.count(F.lit(1)).alias("teams"), F.array(*[F.avg(s) for s in score]).alias("means"),
                                       F.array(*[F.covar_pop(score[a], score[b]) for a, b in pairs]).alias("covariances"))
    known = {r.win: r for r in sums.collect()}
    rows = []
    for win in (True, False):
        # One point of variance keeps the matrix regular where scores never differ.
        covariance, means, teams = np.eye(TEAM_SIZE), np.zeros(TEAM_SIZE), 0
        if win in known:
            teams, means = known[win].teams, np.array(known[win].means)
            for (a, b), value in zip(pairs, known[win].covariances):
                covariance[a, b] = covariance[b, a] = value + (a == b)
        rows += _choices(win, teams, means, covariance)
    return complete.sparkSession.createDataFrame(
        rows, "win boolean, size int, choices array<struct<constant:double, rows:array<array<double>>, places:array<int>>>")


def place_members(short: DataFrame, choices: DataFrame) -> DataFrame:
    """(match_id, player_slot, account_id, side, position) of the members of ``short`` teams."""
    scores = F.concat(F.transform("members", lambda m: m.score.cast("double")), F.array(F.lit(1.0)))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    misfit = lambda c: c.constant + total(F.transform(c["rows"], lambda row: F.pow(
        total(F.zip_with(row, F.col("scores"), lambda w, s: w * s)), F.lit(2.0))))
    best = F.array_min(F.transform("choices", lambda c: F.struct(misfit(c).alias("misfit"), c.places.alias("places"))))
    placed = (short.withColumn("size", F.size("members")).withColumn("scores", scores)
              .join(F.broadcast(choices), ["win", "size"]).select("match_id", "side", "members", best.getField("places").alias("places")))
    return (placed.select("match_id", "side", F.inline(F.arrays_zip("members", "places")).alias("member", "position"))
            .select("match_id", "member.player_slot", "member.account_id", "side", "position"))


def short_team_positions(spark: SparkSession, folder: str) -> DataFrame:
    """The likeliest position of every seat with statistics on sides where one to four seats have them."""
    members = known_members(FL.build_rosters(spark, folder), tables.player_stats(spark, folder))
    teams = materialize(members, run_folder(spark, "known-members"))
    full = F.size("members") == TEAM_SIZE
    return place_members(teams.where(~full), place_choices(teams.where(full)))
