"""Data-quality reports over the dumps, written as quarantine tables.

Each report has one row per offending key and reason.  Checks that compare
rows with each other (copies, superseded records, duplicate seats) are
keyed aggregations with partial aggregation, so a key with a huge number of
copies is combined map-side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanelens.functions.roster_json import full_roster, parse_pgroup
from lanelens.operators import dump_text as DT
from lanelens.schemas import MATCH_FIELDS, STAT_COLUMNS
from lanelens.session import run_folder
from lanelens.sources import tables

MATCH_ROW_COLUMNS = tuple(n for n, _ in MATCH_FIELDS) + ("ingested_at",)


def _reasons(checks: list[tuple[str, F.Column]]) -> F.Column:
    """Array of the reason names whose check is true (nulls count as false)."""
    return F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in checks]),
                    lambda x: x.isNotNull())


def match_dump_issues(match_dump: DataFrame) -> DataFrame:
    """(match_id, ingested_at, reason) for every failed check of a dump row."""
    row_hash = F.sha2(F.to_json(F.struct(*MATCH_ROW_COLUMNS)), 256)
    ranked = F.coalesce(F.col("human_players") == 10, F.lit(False)) & F.coalesce(F.col("game_mode") == 1, F.lit(False))
    # Parse each roster document once into a column; the ten slot checks
    # then read fields of that column instead of re-parsing the text.
    parsed = match_dump.select("match_id", "ingested_at", row_hash.alias("row_hash"), "radiant_win", "human_players",
                               "game_mode", parse_pgroup("pgroup").alias("pg"))
    # Only the outcome of each check is shuffled, not the text.
    per_version = (parsed.select(
        "match_id", "ingested_at", "row_hash",
        (~F.coalesce(full_roster(F.col("pg")), F.lit(False))).alias("bad_pgroup"),
        (~F.coalesce(F.col("radiant_win").isin("t", "f"), F.lit(False))).alias("bad_radiant_win"),
        (~ranked).alias("not_ranked"))
        .groupBy("match_id", "ingested_at", "row_hash")
        .agg(F.count(F.lit(1)).alias("copies"),
             *[F.bool_or(c).alias(c) for c in ("bad_pgroup", "bad_radiant_win", "not_ranked")]))
    row_reasons = per_version.select(
        "match_id", "ingested_at",
        _reasons([("duplicate", F.col("copies") > 1),
                  *[(c, F.col(c)) for c in ("bad_pgroup", "bad_radiant_win", "not_ranked")]]).alias("reasons"))
    own = row_reasons.select("match_id", "ingested_at", F.explode("reasons").alias("reason"))
    latest = match_dump.groupBy("match_id").agg(F.max("ingested_at").alias("latest"))
    superseded = (match_dump.select("match_id", "ingested_at").distinct()
                  .join(latest, "match_id")
                  .where(F.col("ingested_at") < F.col("latest"))
                  .select("match_id", "ingested_at", F.lit("superseded").alias("reason")))
    return own.unionByName(superseded).distinct()


def validate_match_dump(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Quality report of match_dump, written to a quarantine table."""
    path = target or run_folder(spark, "match_dump_issues")
    match_dump_issues(tables.match_dump(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def player_stats_issues(player_stats: DataFrame, known_matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """(match_id, player_slot, reason) for every failed check of a statistics row.

    ``known_matches`` holds the match_id of every dumped match; ``heroes``
    is the fixed-size hero catalogue and is broadcast.
    """
    hero_ids = F.broadcast(heroes.select(F.col("hero_id").cast("int").alias("hero_id"),
                                         F.lit(True).alias("known_hero")).distinct())
    stats = player_stats.select("match_id", "player_slot", "account_id", "hero_id", *STAT_COLUMNS)
    flagged = stats.join(hero_ids, "hero_id", "left").select(
        "match_id", "player_slot",
        F.col("account_id").isNull().alias("null_account"),
        F.exists(F.array(*[F.col(c) for c in STAT_COLUMNS]), lambda x: x.isNull()).alias("null_stat"),
        F.exists(F.array(*[F.col(c) for c in STAT_COLUMNS]), lambda x: x < 0).alias("negative_stat"),
        ((F.col("hero_id") != 0) & F.col("known_hero").isNull()).alias("unknown_hero"))
    per_seat = flagged.groupBy("match_id", "player_slot").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.bool_or(c).alias(c) for c in ("null_account", "null_stat", "negative_stat", "unknown_hero")])
    known = known_matches.select("match_id").distinct().withColumn("known_match", F.lit(True))
    checked = per_seat.join(known, "match_id", "left")
    reasons = _reasons([
        ("duplicate", F.col("rows") > 1),
        ("null_account", F.col("null_account")),
        ("null_stat", F.col("null_stat")),
        ("negative_stat", F.col("negative_stat")),
        ("unknown_match", F.col("known_match").isNull()),
        ("unknown_hero", F.col("unknown_hero")),
    ])
    return checked.select("match_id", "player_slot", F.explode(reasons).alias("reason"))


def validate_player_stats(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Quality report of player_stats against both dumps and the hero catalogue."""
    path = target or run_folder(spark, "player_stats_issues")
    text_matches = DT.matches_from_lines(DT.parse_lines(tables.match_lines(spark, folder)))
    known = (tables.match_dump(spark, folder).select("match_id")
             .unionByName(text_matches.select("match_id")))
    issues = player_stats_issues(tables.player_stats(spark, folder), known, tables.heroes(spark, folder))
    issues.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


VALIDATE_MATCH_DUMP_SQL = """
WITH grouped AS (SELECT *, count(*) AS copies FROM match_dump GROUP BY ALL),
rows AS (
  SELECT match_id, ingested_at, radiant_win, human_players, game_mode, pgroup, copies,
         max(ingested_at) OVER (PARTITION BY match_id) AS latest
  FROM grouped
),
guarded AS (
  SELECT *, CASE WHEN CASE WHEN json_valid(pgroup) THEN json_type(pgroup) = 'OBJECT' ELSE false END
                 THEN pgroup END AS pg
  FROM rows
),
checked AS (
  SELECT *, coalesce(pg IS NOT NULL
      AND json_extract_string(pg, '$."0".account_id') IS NOT NULL
      AND json_extract_string(pg, '$."1".account_id') IS NOT NULL
      AND json_extract_string(pg, '$."2".account_id') IS NOT NULL
      AND json_extract_string(pg, '$."3".account_id') IS NOT NULL
      AND json_extract_string(pg, '$."4".account_id') IS NOT NULL
      AND json_extract_string(pg, '$."128".account_id') IS NOT NULL
      AND json_extract_string(pg, '$."129".account_id') IS NOT NULL
      AND json_extract_string(pg, '$."130".account_id') IS NOT NULL
      AND json_extract_string(pg, '$."131".account_id') IS NOT NULL
      AND json_extract_string(pg, '$."132".account_id') IS NOT NULL, false) AS good_pgroup
  FROM guarded
)
SELECT DISTINCT match_id, ingested_at, reason FROM (
  SELECT match_id, ingested_at, 'duplicate' AS reason FROM checked WHERE copies > 1
  UNION ALL SELECT match_id, ingested_at, 'superseded' FROM checked WHERE ingested_at < latest
  UNION ALL SELECT match_id, ingested_at, 'bad_pgroup' FROM checked WHERE NOT good_pgroup
  UNION ALL SELECT match_id, ingested_at, 'bad_radiant_win' FROM checked
            WHERE radiant_win IS NULL OR radiant_win NOT IN ('t', 'f')
  UNION ALL SELECT match_id, ingested_at, 'not_ranked' FROM checked
            WHERE human_players IS DISTINCT FROM 10 OR game_mode IS DISTINCT FROM 1
)
"""


def _validate_player_stats_sql() -> str:
    from lanelens.plans.text_dump import PARSED_LINES_SQL_CTE
    any_null = " OR ".join(f"{c} IS NULL" for c in STAT_COLUMNS)
    any_negative = " OR ".join(f"coalesce({c} < 0, false)" for c in STAT_COLUMNS)
    return f"""
WITH {PARSED_LINES_SQL_CTE},
known AS (SELECT match_id FROM match_dump UNION SELECT match_id FROM parsed_line),
hero_ids AS (SELECT DISTINCT CAST(hero_id AS INTEGER) AS hero_id FROM heroes),
per AS (
  SELECT s.match_id, s.player_slot, count(*) AS n,
         bool_or(s.account_id IS NULL) AS null_account,
         bool_or({any_null}) AS null_stat,
         bool_or({any_negative}) AS negative_stat,
         bool_or(s.hero_id <> 0 AND h.hero_id IS NULL) AS unknown_hero,
         bool_or(k.match_id IS NULL) AS unknown_match
  FROM player_stats s
  LEFT JOIN hero_ids h ON h.hero_id = s.hero_id
  LEFT JOIN known k ON k.match_id = s.match_id
  GROUP BY s.match_id, s.player_slot
)
SELECT match_id, player_slot, 'duplicate' AS reason FROM per WHERE n > 1
UNION ALL SELECT match_id, player_slot, 'null_account' FROM per WHERE null_account
UNION ALL SELECT match_id, player_slot, 'null_stat' FROM per WHERE null_stat
UNION ALL SELECT match_id, player_slot, 'negative_stat' FROM per WHERE negative_stat
UNION ALL SELECT match_id, player_slot, 'unknown_match' FROM per WHERE unknown_match
UNION ALL SELECT match_id, player_slot, 'unknown_hero' FROM per WHERE unknown_hero
"""


VALIDATE_PLAYER_STATS_SQL = _validate_player_stats_sql()
