"""Writers and readers round-trip: text lines, statistics CSV, exports."""

import glob
import os

from lanelens.operators import reshape as RS
from lanelens.operators import teams as TM
from lanelens.plans import exports, text_dump
from lanelens.plans import flagship as FL
from lanelens.sources import tables
from lanelens.sources import text as TXT
from tests.support import as_multiset, assert_same_rows, duckdb_rows, sf_folder, spark_rows


def test_text_lines_round_trip_drops_only_terminators(spark, tmp_path):
    # Made-up lines with a carriage return, inner white space and Unicode.
    lines = ["a,b", "x\r", "  spaced  ", "", "naïve ✓", "a\rb"]
    path = str(tmp_path / "lines")
    TXT.write_lines(spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1), path)
    got = [r.value for r in TXT.scan_text_lines(spark, path).collect()]
    assert got == ["a,b", "x", "  spaced  ", "", "naïve ✓", "a\rb"]


def test_player_stats_csv_round_trip(spark, tmp_path):
    folder = sf_folder("sf0.001")
    path = str(tmp_path / "players_csv")
    stats = tables.player_stats(spark, folder)
    stats.write.options(**TXT.CSV_OPTIONS).csv(path)
    want = stats.select("match_id", "account_id", "kills", "deaths", "assists", "gold_per_min", "xp_per_min")
    assert as_multiset(spark_rows(TXT.scan_players(spark, path))) == as_multiset(spark_rows(want))


def test_wide_roster_and_team_rows_round_trip(spark, tmp_path):
    folder = sf_folder("sf0.001")
    wide = RS.pivot_roster(FL.build_rosters(spark, folder))
    path = str(tmp_path / "wide")
    TXT.write_lines(TXT.roster_line(wide, ","), path)
    assert as_multiset(spark_rows(TXT.scan_wide_roster(spark, path))) == as_multiset(spark_rows(wide))
    teams = RS.assemble_teams(TM.complete_team_rows(FL.roster(spark, folder), tables.player_stats(spark, folder)))
    tpath = str(tmp_path / "teams")
    TXT.write_lines(TXT.team_line(teams), tpath)
    members = TXT.scan_team_rows(spark, tpath)
    assert members.count() == 5 * teams.count()
    assert {r.member for r in members.collect()} == {1, 2, 3, 4, 5}


def test_player_games_export_is_globally_ordered(spark, tmp_path):
    folder = sf_folder("sf0.01")
    target = str(tmp_path / "games")
    exports.export_player_games(spark, folder, target=target)
    keys = []
    for part in sorted(glob.glob(os.path.join(target, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            keys += [tuple(int(x) for x in line.split(",")[:2]) for line in fh if line.strip()]
    assert keys == sorted(keys)
    assert len(keys) == FL.build_player_games(spark, folder).count()


def test_roster_export_is_space_delimited(spark, tmp_path):
    folder = sf_folder("sf0.001")
    lines = exports.export_rosters(spark, folder, target=str(tmp_path / "rosters")).collect()
    assert lines and all(len(r.value.split(" ")) == 40 and '"' not in r.value for r in lines)


def test_published_rosters_and_player_games(spark, tmp_path):
    from lanelens.plans import jobs
    folder = sf_folder("sf0.001")
    target = str(tmp_path / "rosters")
    seats = jobs.publish_rosters(spark, folder, target=target)
    lines = TXT.scan_text_lines(spark, f"{target}/export").collect()
    assert len(lines) * 10 == seats.count()
    rejected = spark.read.parquet(f"{target}/quarantine")
    assert {r.reason for r in rejected.select("reason").collect()} <= {
        "not_full_lobby", "other_game_mode", "invalid_roster", "no_seats"}
    assert rejected.columns == [*jobs.MATCH_ROW_SCHEMA.names, "reason"]
    assert rejected.join(seats, "match_id").isEmpty()
    matches = tables.match_dump(spark, folder).select("match_id").distinct().count()
    assert rejected.count() + seats.select("match_id").distinct().count() == matches
    games_target = str(tmp_path / "games")
    games = jobs.publish_player_games(spark, folder, target=games_target)
    assert TXT.scan_text_lines(spark, f"{games_target}/export").count() == games.count()


def test_winrates_from_both_text_dumps(spark, tmp_path):
    folder = sf_folder("sf0.001")
    lines, players = str(tmp_path / "lines"), str(tmp_path / "players")
    TXT.write_lines(tables.match_lines(spark, folder).select("value"), lines)
    tables.player_stats(spark, folder).write.options(**TXT.CSV_OPTIONS).csv(players)
    rates = text_dump.position_winrates_from_dumps(spark, lines, players, target=str(tmp_path / "typed"))
    assert_same_rows(rates, duckdb_rows(folder, text_dump.POSITION_WINRATES_FROM_TEXT_SQL))


def test_sorted_jobs_return_rows_in_order(spark):
    folder = sf_folder("sf0.001")
    keys = [(r.match_id, r.account_id) for r in FL.sort_player_games(spark, folder).collect()]
    assert keys and keys == sorted(keys)
    rates = FL.compute_position_winrates(spark, folder)
    account = rates.groupBy("account_id").count().orderBy("count", "account_id", ascending=False).first()
    assert account["count"] > 1
    positions = [r.position for r in FL.sort_by_position(spark, folder, user_id=account.account_id).collect()]
    assert len(positions) == account["count"] and positions == sorted(positions)
