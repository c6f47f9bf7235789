"""Positions of teams with missing statistics."""

from pyspark.sql import functions as F

from lanelens.plans import flagship as FL
from lanelens.plans import short_teams
from lanelens.schemas import RADIANT_SLOTS
from lanelens.sources import tables
from tests.support import match_row, sf_folder, team_stats, write_tables


def test_members_keep_their_position_when_one_is_missing(spark):
    folder = sf_folder("sf0.01")
    teams = short_teams.known_members(FL.build_rosters(spark, folder), tables.player_stats(spark, folder)).where(F.size("members") == 5)
    lost = F.pmod(F.xxhash64("match_id", "side"), F.lit(15))
    cut = teams.where(lost < 5).withColumn("lost", lost.cast("int"))
    truth = {(r.match_id, m.player_slot): k for r in cut.collect() for k, m in enumerate(r.members, 1) if k != r.lost + 1}
    short = cut.withColumn("members", F.filter("members", lambda m, k: k != F.col("lost")))
    found = short_teams.place_members(short, short_teams.place_choices(teams.where(lost >= 5))).collect()
    assert {(r.match_id, r.player_slot) for r in found} == set(truth) and len(found) == len(truth) > 300
    assert sum(truth[r.match_id, r.player_slot] == r.position for r in found) >= 0.75 * len(found)


def test_positions_follow_the_score_on_every_short_side(spark):
    for name in ("sf0.001", "odd"):
        folder = sf_folder(name)
        teams = short_teams.known_members(FL.build_rosters(spark, folder), tables.player_stats(spark, folder)).collect()
        got = {(r.match_id, r.player_slot): r.position for r in short_teams.short_team_positions(spark, folder).collect()}
        short = [[(r.match_id, m.player_slot) for m in r.members] for r in teams if len(r.members) < 5]
        assert short and sorted(got) == sorted(seat for side in short for seat in side)
        for side in short:
            places = [got[seat] for seat in side]
            assert places == sorted(set(places)) and set(places) <= {1, 2, 3, 4, 5}


def test_without_complete_teams_members_are_spread_evenly(spark):
    accounts = [11, 12, 13, 14, 15, 21, 22, 23, 24, 25]
    stats = team_stats(1, accounts[:5], RADIANT_SLOTS)[1:3]
    folder = write_tables(spark, [match_row(1, accounts)], stats + stats[:1])
    got = {tuple(r) for r in short_teams.short_team_positions(spark, folder).collect()}
    assert {(slot, position) for _, slot, _, _, position in got} == {(1, 2), (2, 4)}
    assert short_teams.short_team_positions(spark, write_tables(spark)).count() == 0
