"""Hand-worked cases and laws of the reports on drafts, leads, benchmarks and earlier knowledge."""

import datetime as dt
import json

import duckdb

from lanelens.plans import benchmarks, drafting, history, leads
from lanelens.plans import flagship as FL
from lanelens.schemas import DIRE_SLOTS, RADIANT_SLOTS
from tests.support import ANON, BASE_INGEST, as_multiset, match_row, sf_folder, stat_row, team_stats, write_tables

RADIANT, DIRE = [11, 12, 13, 14, 15], [21, 22, 23, 24, 25]


def test_only_well_typed_draft_entries_count(spark):
    pick = {"is_pick": True, "hero_id": 1, "team": 0}
    drafts = [
        [pick, pick, {"team": 1, "is_pick": False, "hero_id": 1}, pick | {"hero_id": "2"}, pick | {"team": 2}, pick | {"is_pick": 1}, 7],
        [pick | {"team": 1}, pick | {"hero_id": 3, "is_pick": False}],
        [pick | {"hero_id": None}],
    ]
    texts = [json.dumps(d) for d in drafts] + [json.dumps(pick), "[{", None, json.dumps([pick]) + " x"]
    rows = [match_row(k, RADIANT + DIRE, "t", picks_bans=t, game_mode=2) for k, t in enumerate(texts, 1)]
    folder = write_tables(spark, rows)
    got = {r.hero_id: tuple(r)[1:] for r in drafting.draft_pick_ban_rates(spark, folder).collect()}
    assert got == {1: ("Hero One", 2, 1, 1, 0.5, 1.0), 3: (None, 0, 1, 0, None, 0.5)}


def test_every_team_counts_once_for_each_role(spark):
    folder = sf_folder("sf0.01")
    matches = FL.build_rosters(spark, folder).select("match_id").distinct().count()
    report = drafting.role_balance_winrates(spark, folder).toPandas().groupby("role")[["teams", "wins"]].sum()
    assert (report.teams == 2 * matches).all() and (report.wins == matches).all()


def test_leads_of_arrays_that_are_not_whole_are_left_out(spark):
    rows = [match_row(1, RADIANT + DIRE, "t", radiant_gold_adv=" [0, 5,\n-5] ", radiant_xp_adv="[1,null]"),
            match_row(2, RADIANT + DIRE, "f", radiant_gold_adv="[0,-3]", radiant_xp_adv="[1.5]"),
            match_row(3, RADIANT + DIRE, "t", radiant_gold_adv="[]", radiant_xp_adv="[2] x", pgroup="no roster")]
    got = {tuple(r) for r in leads.lead_conversion(spark, write_tables(spark, rows)).collect()}
    assert got == {("gold", 0, 2, 2, 0, None), ("gold", 1, 2, 0, 2, 1.0), ("gold", 2, 1, 0, 0, 0.0)}


def test_a_statistic_that_is_equal_in_every_team_decides_nothing(spark):
    folder = write_tables(spark, [match_row(1, RADIANT + DIRE)], team_stats(1, RADIANT, RADIANT_SLOTS))
    got = {r.statistic: r.moved for r in benchmarks.score_weight_ablation(spark, folder).collect()}
    assert got["deaths"] == got["assists"] == 0
    assert benchmarks.score_weight_ablation(spark, write_tables(spark)).count() == 0


def test_form_counts_matches_that_ended_before_the_start(spark):
    # (match, start, duration, radiant won): 3 starts as 1 ends, while 2 still runs; 4 and 5 have no length and start together.
    plan = [(1, 1000, 100, "t"), (2, 1050, 100, "f"), (3, 1100, 10, "t"), (4, 2000, 0, "t"), (5, 2000, 0, "f")]
    rows = [match_row(m, [11, 11, ANON, 14, 15] + DIRE, won, start_time=start, duration=length) for m, start, length, won in plan]
    got = {(r.match_id, r.player_slot): tuple(r)[4:] for r in history.player_form_features(spark, write_tables(spark, rows)).collect()}
    assert len(got) == 5 * 9
    # Account 11 has two seats, on heroes 1 and 2.
    assert got[1, 0] == got[2, 1] == (0, 0, 0, 0, None)
    assert got[3, 0] == (2, 2, 1, 1, 0)
    assert got[4, 0] == (8, 4, 4, 2, 0) and got[5, 1] == (8, 6, 4, 3, 0)


def test_answers_equal_the_win_rates_of_the_dump_at_that_time(spark):
    day = dt.timedelta(days=1)
    at = [BASE_INGEST + k * day for k in range(8)]
    stats = [s for m in (1, 2, 3) for s in team_stats(m, RADIANT, RADIANT_SLOTS) + team_stats(m, DIRE, DIRE_SLOTS)]
    stats.append(stat_row(3, 11, 0, 9, 9, 9, 9, 9))
    # Match 1 is dumped again with another outcome, match 2 leaves the ranked mode and returns.
    rows = [match_row(1, RADIANT + DIRE, "t", at[0]), match_row(1, RADIANT + DIRE, "t", at[0]),
            match_row(1, RADIANT + DIRE, "f", at[4]), match_row(2, RADIANT + DIRE, "t", at[1]),
            match_row(2, RADIANT + DIRE, "t", at[2], game_mode=2), match_row(2, RADIANT + DIRE, "t", at[6]),
            match_row(3, RADIANT + DIRE, "t", at[3])]
    times = [at[0] - day, *at, at[2] - dt.timedelta(seconds=1), at[7] + day]
    requests = [(10 * k + j, user, t, "api") for k, t in enumerate(times) for j, user in enumerate((" 11", "25", "99", "x"))]
    folder = write_tables(spark, rows, stats, requests=requests)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("match_dump", "player_stats"):
        con.execute(f"CREATE VIEW all_{name} AS SELECT * FROM '{folder}/{name}.parquet/*.parquet'")
    con.execute("CREATE VIEW player_stats AS SELECT * FROM all_player_stats")

    def known(until):
        con.execute(f"CREATE OR REPLACE VIEW match_dump AS SELECT * FROM all_match_dump WHERE ingested_at <= '{until.isoformat()}'")
        return {(a, p): (games, rate) for a, p, games, _, rate in con.execute(FL.POSITION_WINRATES_SQL).fetchall()}

    now, want = known(at[7]), []
    for request_id, user, asked_at, _ in requests:
        then = known(asked_at)
        for account, position in sorted(set(then) | set(now)):
            if str(account) == user.strip():
                want.append((request_id, account, position, *then.get((account, position), (0, None)),
                             *now.get((account, position), (0, None))))
    assert as_multiset(history.lookup_answer_drift(spark, folder).collect()) == as_multiset(want)
    assert len({row[3:5] for row in want}) > 3
