"""Laws and hand-worked cases of the position, item, income and coverage reports."""

import datetime as dt

from pyspark.sql import functions as F

from lanelens.plans import careers, coverage, playstyle
from lanelens.plans import flagship as FL
from lanelens.schemas import DIRE_SLOTS, RADIANT_SLOTS
from tests.support import ANON, BASE_INGEST, match_row, sf_folder, stat_row, team_stats, write_tables

RADIANT, DIRE = [11, 12, 13, 14, 15], [21, 22, 23, 24, 25]


def test_transitions_follow_start_time_then_match_id(spark):
    # Account 11 plays positions 1, 5, 1, 5 in the order of start_time; two matches start at once.
    day = dt.timedelta(days=1)
    plan = [(4, 0, False), (1, 40, True), (2, 80, False), (3, 80, True)]
    matches, stats = [], []
    for match_id, days, last in plan:
        at = BASE_INGEST + days * day
        matches.append(match_row(match_id, RADIANT + DIRE, ingested_at=at))
        order = RADIANT[1:] + RADIANT[:1] if last else RADIANT
        stats += [stat_row(match_id, a, RADIANT_SLOTS[RADIANT.index(a)], k, 1, 1, 300, 300) for k, a in enumerate(order)]
    # In one more match account 11 has two statistics rows, so the match is passed over for it.
    matches.append(match_row(5, [11, 31, 32, 33, 34] + DIRE, ingested_at=BASE_INGEST + 60 * day))
    stats += [stat_row(5, a, s, k, 1, 1, 300, 300) for k, (a, s) in enumerate([(11, 0), (11, 0), (31, 1), (32, 2), (33, 3)])]
    folder = write_tables(spark, matches, stats)
    got = {(r.from_position, r.to_position): (r.transitions, r.share)
           for r in careers.position_transition_report(spark, folder).collect()}
    # Account 11 goes 1-5-1-5, account 12 (then 13 and so on) 2-1-2-1, and so on.
    want = {(1, 5): 2, (5, 1): 1}
    for k in range(2, 6):
        want[k, k - 1] = want.get((k, k - 1), 0) + 2
        want[k - 1, k] = want.get((k - 1, k), 0) + 1
    total = {f: sum(n for (a, _), n in want.items() if a == f) for f in range(1, 6)}
    assert got == {k: (n, n / total[k[0]]) for k, n in want.items()}


def test_transitions_are_games_less_accounts(spark):
    folder = sf_folder("sf0.01")
    report = careers.position_transition_report(spark, folder).toPandas()
    assert abs(report.groupby("from_position").share.sum() - 1).max() < 1e-9
    single = (FL.ranked(spark, folder).where(F.col("account_id") != ANON).groupBy("match_id", "account_id").count()
              .where("count = 1"))
    games, accounts = single.agg(F.count("*"), F.countDistinct("account_id")).first()
    assert report.transitions.sum() == games - accounts


def _one_team(spark, changes):
    stats = team_stats(1, RADIANT, RADIANT_SLOTS)
    for row, change in zip(stats, changes):
        row.update(change)
    return write_tables(spark, [match_row(1, RADIANT + DIRE, "t")], stats)


def test_items_count_once_a_row_and_rows_without_items_count_in_share(spark):
    rows = [{"item_0": 7, "item_3": 7, "item_5": 9}, {"item_1": 7}, {"item_0": 0}, {}, {"item_2": 9}]
    with_items = [s | r for s, r in zip(team_stats(1, RADIANT, RADIANT_SLOTS), rows)]
    # The same players again, without any item.
    folder = write_tables(spark, [match_row(1, RADIANT + DIRE, "t"), match_row(2, RADIANT + DIRE, "f")],
                          with_items + team_stats(2, RADIANT, RADIANT_SLOTS))
    got = {(r.position, r.item_id): (r.games, r.wins, r.winrate, r.share)
           for r in playstyle.hero_item_builds(spark, folder).collect()}
    assert got == {(1, 7): (1, 1, 1.0, 0.5), (1, 9): (1, 1, 1.0, 0.5), (2, 7): (1, 1, 1.0, 0.5), (5, 9): (1, 1, 1.0, 0.5)}


def test_series_that_are_not_whole_are_left_out_after_ranking(spark):
    good = {"times": "[0, 60]", "gold_t": " [0,500] ", "xp_t": "[0,\n300]"}
    folder = _one_team(spark, [good, good | {"xp_t": "[0]"}, good | {"gold_t": "[0,5.5]"}, good | {"times": "[0,60] x"},
                               good | {"gold_t": "[100,null]"}])
    got = [tuple(r) for r in playstyle.position_farm_timeline(spark, folder).orderBy("game_time").collect()]
    assert got == [(1, 0, 1, 0.0, 0.0), (1, 60, 1, 500.0, 300.0)]


def test_every_side_is_ranked_or_listed_as_left_out(spark):
    for name in ("sf0.01", "odd"):
        folder = sf_folder(name)
        sides = {tuple(r) for r in FL.build_rosters(spark, folder).select("match_id", "side").distinct().collect()}
        ranked = {tuple(r) for r in FL.ranked(spark, folder).select("match_id", "side").distinct().collect()}
        left_out = [tuple(r) for r in coverage.unranked_teams(spark, folder).select("match_id", "side").collect()]
        assert set(left_out) == sides - ranked and len(left_out) == len(sides - ranked)


def test_left_out_sides_say_what_is_wrong(spark):
    stats = team_stats(1, [11, 12, ANON, ANON, 15], RADIANT_SLOTS)[1:]
    stats += [stats[0]] * 2 + [stat_row(1, 15, 4, None, 1, 1, 1, 1)]
    folder = write_tables(spark, [match_row(1, [11, 12, ANON, ANON, 15] + DIRE)], stats)
    got = {r.side: tuple(r)[2:] for r in coverage.unranked_teams(spark, folder).collect()}
    # Radiant: account 12 three times, two anonymous rows, account 15 once, and nothing of account 11.
    assert got == {"r": (6, 2, 1, 1), "d": (0, 0, 5, 0)}
