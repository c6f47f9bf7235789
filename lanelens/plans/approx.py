"""Approximate distinct counts and quantiles.

Spark's HyperLogLog++ (``approx_count_distinct``) and Greenwald-Khanna
(``percentile_approx``) sketches merge partially per partition, so each
group's state stays a few kilobytes however many rows it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanelens.functions.roster_json import is_json_object
from lanelens.operators.matches import latest_per_match
from lanelens.plans import flagship as FL
from lanelens.schemas import ANONYMOUS_ACCOUNT, SECONDS_PER_DAY
from lanelens.sources import tables

# Relative standard deviation of the distinct-count sketch: 1% keeps the
# estimate well inside a 5% error band.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: error at most n / 10000.
QUANTILE_ACCURACY = 10000


def _named(account: F.Column) -> F.Column:
    return F.when(account != F.lit(ANONYMOUS_ACCOUNT), account)


def approx_players_per_hero(spark: SparkSession, folder: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct named accounts per hero over all statistics rows."""
    ps = tables.player_stats(spark, folder)
    return (ps.groupBy("hero_id")
            .agg(F.approx_count_distinct(_named(F.col("account_id")), rsd).cast("double")
                 .alias("accounts_estimate")))


def utc_day(epoch_seconds: F.Column) -> F.Column:
    """UTC calendar date of an epoch-seconds value, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))


def approx_daily_active_accounts(spark: SparkSession, folder: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct named accounts per UTC day of match start.

    Every entry of a current pgroup object counts, extra keys included; the
    account ids are read from the document text in one pass.  A day whose
    rosters name no account has 0.  The shuffle that picks current records
    carries the ids instead of the text.
    """
    found = F.regexp_extract_all("pgroup", F.lit('"account_id"\\s*:\\s*(-?[0-9]+)'), 1)
    accounts = F.when(is_json_object("pgroup"), found).cast("array<bigint>")
    rosters = tables.match_dump(spark, folder).select(
        "match_id", "ingested_at", "start_time", accounts.alias("accounts"))
    entries = latest_per_match(rosters, ["start_time", "accounts"]).select(
        utc_day(F.col("start_time")).alias("day"), F.explode_outer("accounts").alias("account"))
    return (entries.groupBy("day")
            .agg(F.approx_count_distinct(_named(F.col("account")), rsd).cast("double")
                 .alias("accounts_estimate")))


def approx_score_quantiles_by_position(spark: SparkSession, folder: str,
                                       accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median, 90th and 99th percentile score of each position."""
    q = F.percentile_approx(F.col("score"), [0.5, 0.9, 0.99], accuracy)
    return (FL.ranked(spark, folder).groupBy("position").agg(q.alias("q"))
            .select("position", *[F.col("q")[i].cast("double").alias(n)
                                  for i, n in enumerate(("p50", "p90", "p99"))]))


# Exact targets the estimates approximate (DuckDB), used by the tests.
EXACT_PLAYERS_PER_HERO_SQL = """
SELECT hero_id, count(DISTINCT CASE WHEN account_id <> 4294967295 THEN account_id END) AS accounts
FROM player_stats GROUP BY hero_id
"""

EXACT_DAILY_ACTIVE_ACCOUNTS_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY ingested_at DESC) AS rn
                 FROM match_dump) WHERE rn = 1
    AND CASE WHEN json_valid(pgroup) THEN json_type(pgroup) = 'OBJECT' ELSE false END
)
SELECT CAST(to_timestamp(start_time) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(DISTINCT CASE WHEN a <> 4294967295 THEN a END) AS accounts
FROM (SELECT start_time, CAST(json_extract_string(v, '$.account_id') AS BIGINT) AS a
      FROM (SELECT start_time, unnest(map_values(CAST(CAST(pgroup AS JSON) AS MAP(VARCHAR, JSON)))) AS v FROM cur))
GROUP BY ALL
"""
