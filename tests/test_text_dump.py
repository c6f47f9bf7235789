"""Raw dump lines: grammar, field count, integer checks, quarantine reasons."""

from lanelens.operators import dump_text as DT
from lanelens.plans import text_dump
from tests.support import write_tables

GOOD = ('2300000001,2040000001,t,1767586073,3982,1546,704,63,33,112,167,0,10,0,2,0,1,1,,0,,,,,,,'
        '"{""0"":{""account_id"":1,""hero_id"":2,""player_slot"":0}}"')
HEADER = ("match_id,match_seq_num,radiant_win,start_time,duration,tower_status_radiant,tower_status_dire,"
          "barracks_status_radiant,barracks_status_dire,cluster,first_blood_time,lobby_type,human_players,"
          "leagueid,positive_votes,negative_votes,game_mode,engine,picks_bans,parse_status,chat,objectives,"
          "radiant_gold_adv,radiant_xp_adv,teamfights,version,pgroup")


def _with_chat(line: str, chat: str) -> str:
    parts = line.split(",", 21)
    parts[20] = chat
    return ",".join(parts)


def test_parse_lines_accepts_and_rejects(spark):
    # Made-up dump lines, including deliberately broken ones.
    chat = '"[{""key"":""gg, wp""}]"'
    lines = [GOOD, GOOD + "\r", _with_chat(GOOD, chat), HEADER, "", "#ff sry ward", GOOD[:-10],
             GOOD.replace("1767586073", "17675x6073"), GOOD.replace("2300000001", "23000000 1"),
             GOOD.replace(",10,", ",99999999999,", 1), GOOD + ",extra"]
    parsed = DT.parse_lines(spark.createDataFrame([(v,) for v in lines], "value string")).collect()
    reasons = [r.reason for r in parsed]
    assert reasons[:3] == [None, None, None]
    assert reasons[3] == "bad_match_id"
    assert reasons[4] == "empty"
    assert reasons[5] == "field_count"
    assert reasons[6] == "malformed_quoting"
    assert reasons[7:10] == ["bad_integer", "bad_match_id", "bad_integer"]
    assert reasons[10] == "field_count"
    first = parsed[0]
    assert first.match_id == 2300000001 and first.human_players == 10 and first.picks_bans is None
    assert first.pgroup == '{"0":{"account_id":1,"hero_id":2,"player_slot":0}}'
    assert parsed[2].chat == '[{"key":"gg, wp"}]'


def test_very_long_junk_and_control_characters(spark):
    # Made-up junk: far more fields than a match has, then a control character in a plain field.
    lines = [",".join(["x"] * 100_001), _with_chat(GOOD, "gg\x01wp"), '"a"b,' * 50_000]
    parsed = DT.parse_lines(spark.createDataFrame([(v,) for v in lines], "value string")).collect()
    assert [r.reason for r in parsed] == ["field_count", None, "malformed_quoting"]
    assert parsed[1].chat == "gg\x01wp"


def test_ingest_keeps_one_row_per_distinct_line_and_quarantines(spark, tmp_path):
    folder = write_tables(spark, lines=[HEADER, GOOD, GOOD, GOOD + "\r", "", "#junk"])
    target = str(tmp_path / "ingest")
    typed = text_dump.ingest_match_lines(spark, folder, target=target)
    assert typed.count() == 1
    quarantine = DT.read_quarantine(spark, target).collect()
    assert sorted(r.reason for r in quarantine) == ["bad_match_id", "empty", "field_count"]
    assert text_dump.scan_matches(spark, folder).count() == 3


def test_legacy_width_test_and_field_cuts(spark):
    chat = '"[{""key"":""gg, wp""}]"'
    folder = write_tables(spark, lines=[GOOD, _with_chat(GOOD, chat), HEADER])
    kept = [r.value for r in text_dump.filter_field_count(spark, folder).collect()]
    assert kept == [v for v in (GOOD, _with_chat(GOOD, chat), HEADER) if v.count(",") == 55]
    cut = text_dump.split_fields(spark, folder).collect()
    assert ("2300000001", "t", "10", "1") in [tuple(r) for r in cut]
