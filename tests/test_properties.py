"""Invariants of the ranked teams and win rates on the scaled tables."""

import re

from pyspark.sql import functions as F

from lanelens.operators import reshape as RS
from lanelens.plans import flagship as FL
from lanelens.plans import reports
from lanelens.schemas import RADIANT_SLOTS
from tests.support import as_multiset, match_row, sf_folder, spark_rows, stat_row, team_stats, write_tables


def test_ranked_teams_hold_each_position_once(spark):
    ranked = FL.ranked(spark, sf_folder("sf0.01"))
    teams = ranked.groupBy("match_id", "side").agg(F.sort_array(F.collect_list("position")).alias("p"))
    assert teams.where(F.col("p") != F.array(*[F.lit(i) for i in range(1, 6)])).count() == 0
    rates = FL.compute_position_winrates(spark, sf_folder("sf0.01"))
    assert rates.where((F.col("wins") < 0) | (F.col("wins") > F.col("games"))).count() == 0
    assert rates.agg(F.sum("games")).first()[0] == 5 * teams.count()


def test_reshapes_invert_each_other(spark):
    folder = sf_folder("sf0.01")
    wide = reports.pivot_roster(spark, folder)
    assert as_multiset(spark_rows(RS.unpivot_roster(wide))) == as_multiset(spark_rows(FL.roster(spark, folder)))
    members = reports.unpivot_team_positions(spark, folder).select("account_id", "position", "win")
    stacked = reports.union_all_positions(spark, folder)
    assert as_multiset(spark_rows(members)) == as_multiset(spark_rows(stacked))


def test_merged_counts_agree_with_win_rates(spark):
    folder = sf_folder("sf0.01")
    merged = FL.union_merge_counts(spark, folder)
    rates = FL.compute_position_winrates(spark, folder).select("account_id", "position", "games", "wins")
    assert as_multiset(spark_rows(merged)) == as_multiset(spark_rows(rates))


def test_result_does_not_depend_on_partitioning(spark):
    folder = sf_folder("sf0.01")
    before = as_multiset(spark_rows(FL.compute_position_winrates(spark, folder)))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = as_multiset(spark_rows(FL.compute_position_winrates(spark, folder)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_flagship_plan_is_jvm_only_and_pruned(spark):
    plan = FL.compute_position_winrates(spark, sf_folder("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    explained = FL.compute_position_winrates(spark, sf_folder("sf0.01"))._jdf.queryExecution().toString()
    assert "chat" not in explained.split("ReadSchema")[1].split("\n")[0]
    assert "IsNotNull(kills)" in explained


def test_sort_merge_plan_shares_the_match_partitioning(spark):
    """With broadcast off (the large-input plan), the flagship shuffles four times."""
    folder = sf_folder("sf0.001")
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold",
                                            "spark.sql.requireAllClusterKeysForCoPartition")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
        df = FL.compute_position_winrates(spark, folder)
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        final = plan.split("== Initial Plan ==")[0]
        assert final.count("Exchange hashpartitioning") == 4
        assert "SortMergeJoin" in final
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_roster_completeness_is_tested_once_per_match(spark):
    """Repeated for each of the ten seats, the test made code too long for the JVM to compile."""
    plan = FL.build_rosters(spark, sf_folder("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"isnotnull\(roster#\d+\.slot_132\.account_id\)", plan)) == 1


def _collapse_keys(df) -> str:
    """The plan's line that collapses repeated statistics rows, with its keys."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    line, = [x for x in plan.splitlines() if "AS copies" in x]
    return line


def test_hero_pairs_shuffle_heroes_and_scores_only(spark):
    keys = _collapse_keys(reports.hero_pair_winrates(spark, sf_folder("sf0.001")))
    assert "hero_id" in keys and "kills" not in keys


def test_rows_of_equal_score_count_each_without_their_statistics(spark):
    """Account 11 has two rows with one score, from other statistics or alike; without a statistic a row doesn't count."""
    radiant, dire = [11, 12, 13, 14, 15], [21, 22, 23, 24, 25]
    one, other = stat_row(1, 11, 0, 5, 0, 0, 300, 300), stat_row(1, 11, 0, 0, 3, 0, 300, 300)
    stats = []
    for match_id, second in ((1, other), (2, one)):
        stats += [{**row, "match_id": match_id} for row in (one, second)]
        stats += team_stats(match_id, radiant[1:4], RADIANT_SLOTS[1:4])
        stats += [stat_row(match_id, 15, 4, None, 1, 1, 300, 300)]
    folder = write_tables(spark, [match_row(i, radiant + dire) for i in (1, 2)], stats)
    columns = ["match_id", "side", "position", "account_id"]
    whole = as_multiset(spark_rows(FL.ranked(spark, folder).where("win").select(*columns)))
    assert sum(whole.values()) == 10
    assert as_multiset(spark_rows(FL.ranked(spark, folder, measures=()).where("win").select(*columns))) == whole


def test_wins_shuffle_scores_only(spark):
    keys = _collapse_keys(FL.filter_wins(spark, sf_folder("sf0.001")))
    assert "score" in keys and "hero_id" not in keys and "kills" not in keys
