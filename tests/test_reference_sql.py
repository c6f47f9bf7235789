"""Each job equals its reference SQL (DuckDB over the same Parquet tables).

Runs on the smallest scale and on the odd tables, which hold nulls,
repeated rows, repeated keys and malformed documents.
"""

import os

import pytest

from lanelens.plans import (
    benchmarks, careers, coverage, drafting, exports, flagship, history, jobs, leads, lookup, playstyle, quality, reports,
    text_dump,
)
from tests.support import assert_same_rows, duckdb_rows, sf_folder

CASES = [
    ("position_winrates", flagship.compute_position_winrates, flagship.POSITION_WINRATES_SQL),
    ("published_position_winrates", flagship.position_winrates, flagship.POSITION_WINRATES_SQL),
    ("position_winrates_descending", flagship.position_winrates_descending,
     reports.POSITION_WINRATES_DESCENDING_SQL),
    ("build_rosters", flagship.build_rosters, reports.BUILD_ROSTERS_SQL),
    ("build_player_games", flagship.build_player_games, reports.BUILD_PLAYER_GAMES_SQL),
    ("publish_rosters", jobs.publish_rosters, reports.BUILD_ROSTERS_SQL),
    ("publish_player_games", jobs.publish_player_games, reports.BUILD_PLAYER_GAMES_SQL),
    ("rank_position", flagship.rank_position, reports.RANK_POSITION_SQL),
    ("filter_wins", flagship.filter_wins, reports.FILTER_WINS_SQL),
    ("count_games", flagship.count_games, reports.COUNT_GAMES_SQL),
    ("count_wins", flagship.count_wins, reports.COUNT_WINS_SQL),
    ("winrate_by_position", flagship.winrate_by_position, reports.WINRATE_BY_POSITION_SQL),
    ("union_merge_counts", flagship.union_merge_counts, reports.UNION_MERGE_COUNTS_SQL),
    ("flatten_key", flagship.flatten_key, reports.WINRATE_BY_POSITION_SQL),
    ("join_player_stats", flagship.join_player_stats, reports.JOIN_PLAYER_STATS_SQL),
    ("team_size_having", flagship.team_size_having, reports.TEAM_SIZE_HAVING_SQL),
    ("semi_join_complete_matches", flagship.semi_join_complete_matches,
     reports.SEMI_JOIN_COMPLETE_MATCHES_SQL),
    ("keep_complete_teams", flagship.keep_complete_teams, reports.KEEP_COMPLETE_TEAMS_SQL),
    ("sort_player_games", flagship.sort_player_games, reports.SEMI_JOIN_COMPLETE_MATCHES_SQL),
    ("union_distinct_roster", flagship.union_distinct_roster, reports.DISTINCT_ROSTER_SQL),
    ("filter_player", flagship.filter_player, reports.filter_player_sql()),
    ("project_match_fields", reports.project_match_fields, reports.PROJECT_MATCH_FIELDS_SQL),
    ("filter_full_lobby", reports.filter_full_lobby, reports.FILTER_FULL_LOBBY_SQL),
    ("filter_game_mode", reports.filter_game_mode, reports.FILTER_GAME_MODE_SQL),
    ("dedupe_match_dump", reports.dedupe_match_dump, reports.DEDUPE_MATCH_DUMP_SQL),
    ("sql_over_view", reports.sql_over_view, reports.GAME_MODE_COUNTS_SQL),
    ("cast_fields", reports.cast_fields, reports.CAST_FIELDS_SQL),
    ("weighted_score", reports.weighted_score_rows, reports.WEIGHTED_SCORE_SQL),
    ("explode_roster", reports.explode_roster, reports.EXPLODE_ROSTER_SQL),
    ("derive_side", reports.derive_side, reports.DERIVE_SIDE_SQL),
    ("derive_win", reports.derive_win, reports.DERIVE_WIN_SQL),
    ("extract_json_account", reports.extract_json_account, reports.EXTRACT_JSON_ACCOUNT_SQL),
    ("pivot_roster", reports.pivot_roster, reports.PIVOT_ROSTER_SQL),
    ("unpivot_roster", reports.unpivot_roster, reports.DISTINCT_ROSTER_SQL),
    ("assemble_teams", reports.assemble_teams, reports.ASSEMBLE_TEAMS_SQL),
    ("unpivot_team_positions", reports.unpivot_team_positions, reports.RANKED_MEMBERS_SQL),
    ("union_all_positions", reports.union_all_positions, reports.UNION_ALL_POSITIONS_SQL),
    ("player_main_position", reports.player_main_position, reports.PLAYER_MAIN_POSITION_SQL),
    ("position_stat_profile", reports.position_stat_profile, reports.POSITION_STAT_PROFILE_SQL),
    ("hero_winrates", reports.hero_winrates, reports.HERO_WINRATES_SQL),
    ("hero_position_winrates", reports.hero_position_winrates, reports.HERO_POSITION_WINRATES_SQL),
    ("hero_pair_winrates", reports.hero_pair_winrates, reports.HERO_PAIR_WINRATES_SQL),
    ("lineup_winrates", reports.lineup_winrates, reports.LINEUP_WINRATES_SQL),
    ("team_score_outcome", reports.team_score_outcome, reports.TEAM_SCORE_OUTCOME_SQL),
    ("top_accounts_by_games", reports.top_accounts_by_games, reports.TOP_ACCOUNTS_BY_GAMES_SQL),
    ("anonymous_seat_report", reports.anonymous_seat_report, reports.ANONYMOUS_SEAT_REPORT_SQL),
    ("slot_aware_position_winrates", reports.slot_aware_position_winrates,
     reports.SLOT_AWARE_POSITION_WINRATES_SQL),
    ("hero_matchup_winrates", reports.hero_matchup_winrates, reports.HERO_MATCHUP_WINRATES_SQL),
    ("account_side_winrates", reports.account_side_winrates, reports.ACCOUNT_SIDE_WINRATES_SQL),
    ("hero_role_position_winrates", reports.hero_role_position_winrates,
     reports.HERO_ROLE_POSITION_WINRATES_SQL),
    ("ingest_match_lines", text_dump.ingest_match_lines, text_dump.INGEST_MATCH_LINES_SQL),
    ("scan_matches", text_dump.scan_matches, text_dump.SCAN_MATCHES_SQL),
    ("position_winrates_from_text", text_dump.position_winrates_from_text,
     text_dump.POSITION_WINRATES_FROM_TEXT_SQL),
    ("filter_field_count", text_dump.filter_field_count, text_dump.FILTER_FIELD_COUNT_SQL),
    ("split_fields", text_dump.split_fields, text_dump.SPLIT_FIELDS_SQL),
    ("slice_join_fields", text_dump.slice_join_fields, text_dump.SLICE_JOIN_FIELDS_SQL),
    ("unquote_json", text_dump.unquote_json, text_dump.UNQUOTE_JSON_SQL),
    ("player_winrate_lookup", lookup.player_winrate_lookup, lookup.PLAYER_WINRATE_LOOKUP_SQL),
    ("validate_match_dump", quality.validate_match_dump, quality.VALIDATE_MATCH_DUMP_SQL),
    ("validate_player_stats", quality.validate_player_stats, quality.VALIDATE_PLAYER_STATS_SQL),
    ("export_rosters", exports.export_rosters, exports.SINK_DELIMITED_SQL),
    ("export_player_games", exports.export_player_games, exports.SINK_CSV_SQL),
    ("position_transition_report", careers.position_transition_report, careers.POSITION_TRANSITION_REPORT_SQL),
    ("hero_item_builds", playstyle.hero_item_builds, playstyle.HERO_ITEM_BUILDS_SQL),
    ("position_farm_timeline", playstyle.position_farm_timeline, playstyle.POSITION_FARM_TIMELINE_SQL),
    ("unranked_teams", coverage.unranked_teams, coverage.UNRANKED_TEAMS_SQL),
    ("draft_pick_ban_rates", drafting.draft_pick_ban_rates, drafting.DRAFT_PICK_BAN_RATES_SQL),
    ("role_balance_winrates", drafting.role_balance_winrates, drafting.ROLE_BALANCE_WINRATES_SQL),
    ("lead_conversion", leads.lead_conversion, leads.LEAD_CONVERSION_SQL),
    ("player_benchmarks", benchmarks.player_benchmarks, benchmarks.PLAYER_BENCHMARKS_SQL),
    ("score_weight_ablation", benchmarks.score_weight_ablation, benchmarks.SCORE_WEIGHT_ABLATION_SQL),
    ("player_form_features", history.player_form_features, history.PLAYER_FORM_FEATURES_SQL),
    ("format_csv_line", exports.format_csv_line, reports.FORMAT_CSV_LINE_SQL),
]

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder_name", FOLDERS)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder_name, name, job, sql):
    folder = sf_folder(folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder_name} tables not present")
    assert_same_rows(job(spark, folder), duckdb_rows(folder, sql))


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_plan_stays_in_the_jvm(spark, name, job, sql):
    """No Python evaluation and no Cartesian product in any job's physical plan."""
    plan = job(spark, sf_folder("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name}: {node}"
