"""Connected components of accounts that played on the same team.

Nodes are named accounts; two accounts are linked when they held seats on
the same side of the same match.  Each team contributes a star (its
smallest account linked to every other member), never all pairs.

Components are found with the alternating large-star / small-star
algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond",
SoCC 2014), which converges in O(log^2 n) rounds.  Each round is a handful
of keyed aggregations and joins over the edge list; the edge list is
written to the shared checkpoint folder every round, which cuts the
lineage and lets a lost executor's work be recovered from files.  The
loop runs O(log^2 n) rounds; each round is distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanelens.plans import flagship as FL
from lanelens.schemas import ANONYMOUS_ACCOUNT
from lanelens.session import completed_parts, materialize, run_folder

MAX_ROUNDS = 64


def team_star_edges(seats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) from seats: each team's smallest named account links the others.

    Seats arrive partitioned by match_id, which the per-team window reuses.
    Edges are (hi, lo) with lo < hi.
    """
    named = seats.where(F.col("account_id") != ANONYMOUS_ACCOUNT).select("match_id", "side", "account_id")
    nodes = named.select(F.col("account_id").alias("node")).distinct()
    team_min = F.min("account_id").over(Window.partitionBy("match_id", "side"))
    edges = (named.select(F.col("account_id").alias("hi"), team_min.alias("lo"))
             .where(F.col("hi") > F.col("lo")).distinct())
    return nodes, edges


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.where(F.col("v") > F.col("u")).join(m, "u")
            .select(F.col("v").alias("hi"), F.col("m").alias("lo"))
            .where(F.col("hi") != F.col("lo")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    m = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    joined = edges.join(m, "hi")
    moved = joined.select(F.greatest("lo", "m").alias("hi"), F.least("lo", "m").alias("lo"))
    centre = m.select(F.col("hi"), F.col("m").alias("lo"))
    return moved.unionByName(centre).where(F.col("hi") != F.col("lo")).distinct()


def _same(a: DataFrame, b: DataFrame) -> bool:
    """Whether two distinct edge lists are equal, checked in one job."""
    return a.subtract(b).unionByName(b.subtract(a)).isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = MAX_ROUNDS,
                         work: str | None = None) -> DataFrame:
    """(account_id, component): the smallest node id of each node's component.

    Each round's edge list is written under ``work`` (a fresh folder under
    the checkpoint root by default) and read back, cutting the lineage;
    calling again with the same ``work`` resumes after the last round.
    """
    spark = nodes.sparkSession
    work = work or run_folder(spark, "components")
    rounds = sorted(int(v) for v in completed_parts(spark, work, "round"))
    if rounds:
        # Resume from the last round written completely by an earlier run.
        start = rounds[-1]
        current = spark.read.parquet(f"{work}/round={start}")
    else:
        start = 0
        current = materialize(edges, f"{work}/round=0")
    for i in range(start + 1, max_rounds + 1):
        nxt = materialize(_small_star(_large_star(current)), f"{work}/round={i}")
        if _same(nxt, current):
            current = nxt
            break
        current = nxt
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    labels = current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return (nodes.join(labels, "node", "left")
            .select(F.col("node").alias("account_id"),
                    F.coalesce("component", "node").alias("component")))


def coplay_components(spark: SparkSession, folder: str) -> DataFrame:
    nodes, edges = team_star_edges(FL.build_rosters(spark, folder))
    return connected_components(nodes, edges)
