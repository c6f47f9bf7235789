"""Hand-worked cases: sample match, ties, short and overfull teams, odd flags."""

import datetime as dt

from pyspark.sql import functions as F

from lanelens.functions.text import account_ref, strip_id_suffix
from lanelens.operators import roster as R
from lanelens.operators import teams as TM
from lanelens.plans import flagship as FL
from lanelens.plans import lookup, reports
from lanelens.schemas import DIRE_SLOTS, RADIANT_SLOTS
from tests.support import ANON, BASE_INGEST, match_row, stat_row, team_stats, write_tables

SAMPLE_ACCOUNTS = [ANON] * 6 + [45475622] + [ANON] * 3


def test_sample_match_roster_and_join(spark):
    # The published sample: nine anonymous seats and one named dire player.
    stats = [stat_row(2304340261, a, s, 1, 1, 1, 300, 300)
             for a, s in zip(SAMPLE_ACCOUNTS, RADIANT_SLOTS + DIRE_SLOTS)]
    folder = write_tables(spark, [match_row(2304340261, SAMPLE_ACCOUNTS, "t")], stats)
    seats = FL.build_rosters(spark, folder).collect()
    assert len(seats) == 10
    assert sorted((r.side, r.win) for r in seats) == [("d", False)] * 5 + [("r", True)] * 5
    assert FL.roster(spark, folder).count() == 3
    joined = FL.joined(spark, folder).collect()
    assert len(joined) == 19
    assert sum(r.side == "r" for r in joined) == 9
    assert FL.compute_position_winrates(spark, folder).count() == 0
    slot_aware = reports.slot_aware_position_winrates(spark, folder).collect()
    assert [(r.account_id, r.games) for r in slot_aware] == [(45475622, 1)]


def test_score_and_tie_break(spark):
    accounts = [101, 102, 103, 104, 105, 201, 202, 203, 204, 205]
    rows = [(101, 10, 2, 5, 600, 650), (102, 5, 4, 10, 450, 500), (103, 2, 6, 15, 300, 350),
            (104, 7, 3, 15, 300, 350), (105, 0, 9, 20, 200, 250)]
    stats = [stat_row(1, a, s, *r[1:]) for r, a, s in zip(rows, accounts, RADIANT_SLOTS)]
    folder = write_tables(spark, [match_row(1, accounts)], stats)
    ranked = {r.account_id: (r.score, r.position) for r in FL.rank_position(spark, folder).collect()}
    assert ranked == {101: (5095, 5), 102: (3895, 4), 104: (2701, 3), 103: (2701, 2), 105: (1915, 1)}
    desc = {(r.account_id, r.position) for r in FL.position_winrates_descending(spark, folder).collect()}
    assert desc == {(101, 1), (102, 2), (103, 3), (104, 4), (105, 5)}


def _full_match(match_id, radiant, dire, radiant_win="t", **over):
    return match_row(match_id, radiant + dire, radiant_win, **over)


def test_winrate_counts_wins_over_games(spark):
    radiant, dire = [11, 12, 13, 14, 15], [21, 22, 23, 24, 25]
    matches, stats = [], []
    for i, flag in enumerate(["t", "t", "f"]):
        matches.append(_full_match(100 + i, radiant, dire, flag))
        stats += team_stats(100 + i, radiant, RADIANT_SLOTS) + team_stats(100 + i, dire, DIRE_SLOTS)
    folder = write_tables(spark, matches, stats)
    rates = {(r.account_id, r.position): (r.games, r.wins, r.winrate)
             for r in FL.compute_position_winrates(spark, folder).collect()}
    assert rates[(11, 1)] == (3, 2, 2 / 3)
    assert rates[(21, 1)] == (3, 1, 1 / 3)
    assert all(0 <= w <= g for g, w, _ in rates.values())
    wins = {(r.account_id, r.position) for r in FL.count_wins(spark, folder).collect()}
    assert (11, 1) in wins


def test_winless_key_has_zero_rate_and_no_win_row(spark):
    radiant, dire = [11, 12, 13, 14, 15], [21, 22, 23, 24, 25]
    matches = [_full_match(200 + i, radiant, dire, "t") for i in range(3)]
    stats = [s for i in range(3) for s in team_stats(200 + i, radiant, RADIANT_SLOTS)
             + team_stats(200 + i, dire, DIRE_SLOTS)]
    folder = write_tables(spark, matches, stats)
    rates = {(r.account_id, r.position): (r.games, r.winrate) for r in FL.compute_position_winrates(spark, folder).collect()}
    assert rates[(21, 1)] == (3, 0.0)
    assert (21, 1) not in {(r.account_id, r.position) for r in FL.count_wins(spark, folder).collect()}


def test_short_side_drops_but_complete_opponent_stays(spark):
    radiant, dire = [11, 12, 13, 14, 15], [21, 22, 23, 24, 25]
    stats = team_stats(300, radiant, RADIANT_SLOTS) + team_stats(300, dire[:4], DIRE_SLOTS[:4])
    folder = write_tables(spark, [_full_match(300, radiant, dire)], stats)
    assert FL.semi_join_complete_matches(spark, folder).count() == 9
    kept = FL.keep_complete_teams(spark, folder).collect()
    assert len(kept) == 5 and {r.side for r in kept} == {"r"}


def test_four_and_four_or_six_and_six_keep_nothing(spark):
    radiant, dire = [11, 12, 13, 14, 15], [21, 22, 23, 24, 25]
    short = team_stats(400, radiant[:4], RADIANT_SLOTS[:4]) + team_stats(400, dire[:4], DIRE_SLOTS[:4])
    # A repeated statistics row gives each side six joined rows.
    over = (team_stats(401, radiant, RADIANT_SLOTS) + team_stats(401, radiant[:1], RADIANT_SLOTS[:1])
            + team_stats(401, dire, DIRE_SLOTS) + team_stats(401, dire[:1], DIRE_SLOTS[:1]))
    folder = write_tables(spark, [_full_match(400, radiant, dire), _full_match(401, radiant, dire)], short + over)
    assert FL.semi_join_complete_matches(spark, folder).count() == 0
    assert FL.ranked(spark, folder).count() == 0


def test_lobby_mode_and_flag_rules(spark):
    radiant, dire = [11, 12, 13, 14, 15], [21, 22, 23, 24, 25]
    matches = [_full_match(500, radiant, dire, human_players=9), _full_match(501, radiant, dire, game_mode=2),
               _full_match(502, radiant, dire, "f"), _full_match(503, radiant, dire, "T"),
               _full_match(504, radiant, dire, ""), _full_match(505, radiant, dire, None)]
    folder = write_tables(spark, matches, [])
    seats = FL.build_rosters(spark, folder)
    assert {r.match_id for r in seats.collect()} == {502, 503, 504, 505}
    radiant_wins = seats.where(F.col("side") == "r").groupBy().agg(F.max(F.col("win").cast("int"))).first()[0]
    assert radiant_wins == 0
    flags = {r.radiant_win: r.flag for r in reports.cast_fields(spark, folder).collect()}
    assert flags == {"t": True, "f": False, "T": True, "": None, None: None}


def test_latest_dump_wins_and_copies_count_once(spark):
    radiant, dire = [11, 12, 13, 14, 15], [21, 22, 23, 24, 25]
    later = BASE_INGEST + dt.timedelta(days=3)
    first = _full_match(600, radiant, dire, "f")
    redump = _full_match(600, radiant, dire, "t", ingested_at=later, parse_status=2)
    stats = team_stats(600, radiant, RADIANT_SLOTS) + team_stats(600, dire, DIRE_SLOTS)
    folder = write_tables(spark, [first, first, redump], stats)
    rates = FL.compute_position_winrates(spark, folder)
    assert rates.where("account_id = 11").first().wins == 1
    current = {r.match_id: (r.radiant_win, r.dump_rows) for r in reports.dedupe_match_dump(spark, folder).collect()}
    assert current == {600: ("t", 3)}


def test_broken_or_incomplete_rosters_are_rejected(spark):
    radiant, dire = [11, 12, 13, 14, 15], [21, 22, 23, 24, 25]
    ok = _full_match(700, radiant, dire)
    missing = _full_match(701, radiant, dire, pgroup=match_row(701, radiant + dire)["pgroup"][:-40])
    no_slot = _full_match(702, radiant, dire)
    no_slot["pgroup"] = no_slot["pgroup"].replace('"132":', '"133":')
    null_account = _full_match(703, radiant, dire)
    null_account["pgroup"] = null_account["pgroup"].replace('"account_id":25', '"account_id":null')
    extra_key = _full_match(704, radiant, dire)
    extra_key["pgroup"] = extra_key["pgroup"][:-1] + ',"255":{"account_id":99,"hero_id":1,"player_slot":255}}'
    folder = write_tables(spark, [ok, missing, no_slot, null_account, extra_key], [])
    assert {r.match_id for r in FL.build_rosters(spark, folder).collect()} == {700, 704}
    issues = {(r.match_id, r.reason) for r in reports_quality(spark, folder)}
    assert {(701, "bad_pgroup"), (702, "bad_pgroup"), (703, "bad_pgroup")} <= issues
    assert not any(m in (700, 704) for m, _ in issues)


def reports_quality(spark, folder):
    from lanelens.plans import quality
    return quality.validate_match_dump(spark, folder).collect()


def test_anonymous_fan_out_pairs_with_both_sides(spark):
    radiant = [ANON, 12, 13, 14, 15]
    dire = [ANON, 22, 23, 24, 25]
    stats = team_stats(800, radiant, RADIANT_SLOTS) + team_stats(800, dire, DIRE_SLOTS)
    folder = write_tables(spark, [_full_match(800, radiant, dire)], stats)
    joined = FL.joined(spark, folder).collect()
    assert len(joined) == 12
    assert FL.ranked(spark, folder).count() == 0
    named = reports.slot_aware_position_winrates(spark, folder).collect()
    assert sum(r.games for r in named) == 8


def test_lookup_parses_account_refs(spark):
    radiant, dire = [11, 12, 13, 14, 15], [21, 22, 23, 24, 25]
    stats = team_stats(900, radiant, RADIANT_SLOTS) + team_stats(900, dire, DIRE_SLOTS)
    ts = BASE_INGEST
    # Made-up lookup log: typed references with the usual noise.
    requests = [(1, " 11\t", ts, "api"), (2, "00012", ts, "api"), (3, "１１", ts, "api"),
                (4, "id 11", ts, "api"), (5, "11; drop table x", ts, "api"), (6, "", ts, "api"),
                (7, None, ts, "api"), (8, "-11", ts, "api"), (9, "1 1", ts, "api"), (10, "99", ts, "api")]
    folder = write_tables(spark, [_full_match(900, radiant, dire)], stats, requests=requests)
    answered = lookup.player_winrate_lookup(spark, folder).collect()
    assert [(r.request_id, r.account_id) for r in answered] == [(1, 11), (2, 12)]
    assert FL.filter_player(spark, folder, user_id=424242).count() == 0
    assert FL.filter_player(spark, folder, user_id=424242).columns == ["position", "winrate"]


def test_text_helpers(spark):
    df = spark.createDataFrame([("2304340261L",), ("12x",), ("1x2L",), ("L",)], "t string")
    got = [r[0] for r in df.select(strip_id_suffix("t")).collect()]
    assert got == [2304340261, 12, None, None]
    refs = spark.createDataFrame([(" 7 ",), ("\t-3",), ("7\n",), ("+7",)], "t string")
    assert [r[0] for r in refs.select(account_ref("t")).collect()] == [7, -3, None, None]


def test_roster_operators_compose(spark):
    radiant, dire = [11, 12, 13, 14, 15], [21, 22, 23, 24, 25]
    folder = write_tables(spark, [_full_match(1000, radiant, dire)], [])
    seats = FL.build_rosters(spark, folder)
    assert R.distinct_roster(seats).count() == 10
    wide = reports.pivot_roster(spark, folder).first()
    assert wide.account_0 == 11 and wide.side_132 == "d" and wide.win_0 is True and wide.win_128 is False
    assert TM.team_size_having(TM.joined_rows(R.distinct_roster(seats), spark.read.parquet(
        f"{folder}/player_stats.parquet"))).count() == 0


def test_flag_reader_trims_any_white_space(spark):
    from lanelens.functions.outcome import text_flag
    df = spark.createDataFrame([("\tT\n",), (" 1 ",), ("yes",), ("No",), ("x",), ("",), (None,)], "v string")
    assert [r[0] for r in df.select(text_flag("v")).collect()] == [True, True, True, False, None, None, None]


def test_sql_over_cached_view(spark):
    from tests.support import sf_folder, duckdb_rows, assert_same_rows
    folder = sf_folder("sf0.001")
    df = reports.sql_over_view(spark, folder, cache=True)
    assert_same_rows(df, duckdb_rows(folder, reports.GAME_MODE_COUNTS_SQL))
    spark.catalog.dropTempView("match_dump")
