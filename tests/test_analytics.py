"""Jobs without a closed-form SQL answer: components, sketches, models, ratings.

Components are checked against a brute-force union-find, sketches against
exact counts within their error bounds, the outcome model by held-out
accuracy and log loss, clusters and ratings by their structure.
"""

import math
import random

from pyspark.sql import functions as F

from lanelens.plans import approx, graph, ratings
from lanelens.plans import flagship as FL
from lanelens.schemas import RADIANT_SLOTS
from tests.support import ANON, duckdb_rows, match_row, pgroup, sf_folder, write_tables


def _union_find_components(teams):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in teams:
        for m in members:
            find(m)
        for a, b in zip(members, members[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for node in parent:
        comps.setdefault(find(node), []).append(node)
    return {n: min(c) for c in comps.values() for n in c}


def test_components_match_union_find(spark):
    folder = sf_folder("sf0.01")
    seats = FL.build_rosters(spark, folder).where(F.col("account_id") != ANON)
    teams = [r.m for r in seats.groupBy("match_id", "side").agg(F.collect_list("account_id").alias("m")).collect()]
    want = _union_find_components(teams)
    got = {r.account_id: r.component for r in graph.coplay_components(spark, folder).collect()}
    assert got == want


def test_components_on_a_chain_and_loners(spark):
    # Made-up teams: a chain 1-2-3-...-9 across matches, plus a loner with anonymous mates.
    matches = []
    for i in range(1, 9):
        radiant = [i, i + 1, ANON, ANON, ANON]
        matches.append(match_row(100 + i, radiant + [50 + i, ANON, ANON, ANON, ANON]))
    folder = write_tables(spark, matches, [])
    got = {r.account_id: r.component for r in graph.coplay_components(spark, folder).collect()}
    assert all(got[i] == 1 for i in range(1, 10))
    assert all(got[50 + i] == 50 + i for i in range(1, 9))


def test_distinct_sketches_within_bounds(spark):
    folder = sf_folder("sf0.01")
    est = {r.hero_id: r.accounts_estimate for r in approx.approx_players_per_hero(spark, folder).collect()}
    exact = dict(duckdb_rows(folder, approx.EXACT_PLAYERS_PER_HERO_SQL))
    assert est.keys() == exact.keys()
    assert all(abs(est[h] - e) <= (0.05 * e if e >= 100 else 5) for h, e in exact.items())
    est = {r.day: r.accounts_estimate for r in approx.approx_daily_active_accounts(spark, folder).collect()}
    exact = dict(duckdb_rows(folder, approx.EXACT_DAILY_ACTIVE_ACCOUNTS_SQL))
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - e) <= (0.05 * e if e >= 100 else 5) for d, e in exact.items())


def test_score_quantiles_within_rank_bound(spark):
    folder = sf_folder("sf0.01")
    scores = {}
    for r in FL.ranked(spark, folder).select("position", "score").collect():
        scores.setdefault(r.position, []).append(r.score)
    for row in approx.approx_score_quantiles_by_position(spark, folder).collect():
        s = sorted(scores[row.position])
        n = len(s)
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(s) if v == value]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


def test_ratings_reward_winners(spark, tmp_path):
    # Made-up season: team A beats team B every day for three days.
    import datetime as dt
    a, b = [1, 2, 3, 4, 5], [6, 7, 8, 9, 10]
    start = dt.datetime(2026, 1, 5, 12, tzinfo=dt.timezone.utc)
    matches = [match_row(10 + d, a + b, "t", ingested_at=start + dt.timedelta(days=d)) for d in range(3)]
    folder = write_tables(spark, matches, [])
    out = {r.account_id: r for r in ratings.team_strength_ratings(spark, folder, work=str(tmp_path / "r")).collect()}
    assert set(out) == set(a + b)
    assert all(out[x].rating > 1500 and out[x].games == 3 for x in a)
    assert all(out[x].rating < 1500 for x in b)
    assert abs(sum(out[x].rating for x in a + b) - 1500 * 10) < 1e-6
    assert len({round(out[x].rating, 9) for x in a}) == 1
    assert RADIANT_SLOTS == (0, 1, 2, 3, 4)


def test_ratings_are_not_broadcast_in_each_period(spark):
    seats = spark.createDataFrame(
        [(1, "r", 1, True), (1, "r", ANON, True), (1, "d", 2, False), (1, "d", None, False)],
        "match_id long, side string, account_id long, win boolean")
    known = spark.createDataFrame([(1, 1700.0), (2, 1500.0), (ANON, 9000.0)], "account_id long, rating double")
    update = ratings._period_update(seats, known)
    expected = 1 / (1 + 10 ** ((1500 - 1600) / 400))
    assert {r.account_id: (round(r.delta, 9), r.games) for r in update.collect()} == {
        1: (round(32 * (1 - expected), 9), 1), 2: (round(-32 * (1 - expected), 9), 1)}
    assert "Broadcast" not in update._jdf.queryExecution().executedPlan().toString()


def test_ratings_and_components_resume_from_written_iterations(spark, tmp_path):
    import datetime as dt
    import shutil
    a, b = [1, 2, 3, 4, 5], [6, 7, 8, 9, 10]
    start = dt.datetime(2026, 1, 5, 12, tzinfo=dt.timezone.utc)
    matches = [match_row(10 + d, a + b, "t" if d % 2 else "f", ingested_at=start + dt.timedelta(days=d))
               for d in range(4)]
    folder = write_tables(spark, matches, [])
    work = tmp_path / "r"
    full = {r.account_id: r.rating for r in ratings.team_strength_ratings(spark, folder, work=str(work)).collect()}
    # Forget the last two periods, as if the job had stopped after the second.
    periods = sorted(p.name for p in (work / "ratings").iterdir() if p.name.startswith("period="))
    for name in periods[2:]:
        shutil.rmtree(work / "ratings" / name)
    resumed = {r.account_id: r.rating for r in ratings.team_strength_ratings(spark, folder, work=str(work)).collect()}
    assert resumed == full
    nodes, edges = graph.team_star_edges(FL.build_rosters(spark, folder))
    cwork = str(tmp_path / "cc")
    first = {r.account_id: r.component for r in graph.connected_components(nodes, edges, work=cwork).collect()}
    again = {r.account_id: r.component for r in graph.connected_components(nodes, edges, work=cwork).collect()}
    assert first == again == {x: 1 for x in a} | {x: 6 for x in b}


def _made_up_drafts(spark, n, decisive):
    """Random drafts in which the winner is random too, or hero 1 plays in a tenth and its side always wins."""
    rng = random.Random(n)
    rows = []
    for match_id in range(n):
        heroes = rng.sample(range(2, 125), 10)
        radiant = rng.random() < 0.55
        if decisive and rng.random() < 0.1:
            heroes[0 if radiant else 7] = 1
        rows.append((match_id, sorted(f"{'r' if k < 5 else 'd'}{h}" for k, h in enumerate(heroes)), float(radiant)))
    return spark.createDataFrame(rows, "match_id long, heroes array<string>, label double").coalesce(4).cache()
