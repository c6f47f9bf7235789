"""Helpers shared by the tests: table folders and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

GAME_TABLES = ("match_dump", "match_lines", "player_stats", "heroes", "winrate_requests")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_folder(name: str) -> str:
    return os.path.join(data_dir(), name)


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in GAME_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, expected: list[tuple]) -> None:
    got = as_multiset(spark_rows(spark_df))
    want = as_multiset(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")


# -- small hand-built tables -------------------------------------------------

import json
import tempfile

from lanelens.schemas import MATCH_SCHEMA, PLAYER_SCHEMA, ROSTER_SLOTS

BASE_INGEST = dt.datetime(2026, 1, 5, 12, 0, 0, tzinfo=dt.timezone.utc)
ANON = 4294967295


def pgroup(accounts, heroes=None, drop=(), extra=None) -> str:
    """A roster document for the ten fixed slots (accounts listed in slot order)."""
    heroes = heroes or [s % 100 + 1 for s in range(10)]
    doc = {}
    for i, slot in enumerate(ROSTER_SLOTS):
        if slot in drop:
            continue
        doc[str(slot)] = {"account_id": accounts[i], "hero_id": heroes[i], "player_slot": slot}
    if extra:
        doc.update(extra)
    return json.dumps(doc, separators=(",", ":"))


def match_row(match_id, accounts, radiant_win="t", ingested_at=BASE_INGEST, **over) -> dict:
    row = {f.name: None for f in MATCH_SCHEMA.fields}
    row.update(match_id=match_id, match_seq_num=match_id, radiant_win=radiant_win,
               start_time=int(ingested_at.timestamp()) - 3600, duration=1800, lobby_type=0,
               human_players=10, game_mode=1, parse_status=0, pgroup=pgroup(accounts))
    row.update(over)
    row["ingested_at"] = ingested_at
    return row


def stat_row(match_id, account_id, slot, kills, deaths, assists, gpm, xpm, hero_id=1) -> dict:
    row = {f.name: None for f in PLAYER_SCHEMA.fields}
    row.update(match_id=match_id, account_id=account_id, player_slot=slot, hero_id=hero_id,
               kills=kills, deaths=deaths, assists=assists, gold_per_min=gpm, xp_per_min=xpm,
               leaver_status=0)
    return row


def write_tables(spark, matches=(), stats=(), lines=None, heroes=None, requests=None) -> str:
    """Write hand-built tables as Parquet into a fresh folder and return it."""
    from pyspark.sql import types as T
    folder = tempfile.mkdtemp(prefix="lanelens-tables-")
    match_schema = T.StructType(MATCH_SCHEMA.fields + [T.StructField("ingested_at", T.TimestampType())])
    spark.createDataFrame([tuple(m[f.name] for f in match_schema.fields) for m in matches], match_schema) \
        .write.parquet(f"{folder}/match_dump.parquet")
    spark.createDataFrame([tuple(s[f.name] for f in PLAYER_SCHEMA.fields) for s in stats], PLAYER_SCHEMA) \
        .write.parquet(f"{folder}/player_stats.parquet")
    spark.createDataFrame([(v,) for v in (lines or [])], "value string") \
        .write.parquet(f"{folder}/match_lines.parquet")
    spark.createDataFrame(heroes or [(1, "Hero One", "str", "Melee", ["Carry"])],
                          "hero_id bigint, name string, primary_attr string, attack_type string, roles array<string>") \
        .write.parquet(f"{folder}/heroes.parquet")
    spark.createDataFrame(requests or [], "request_id bigint, user_ref string, requested_at timestamp, source string") \
        .write.parquet(f"{folder}/winrate_requests.parquet")
    return folder


def team_stats(match_id, accounts, slots, base=0):
    """One statistics row per seat with distinct, increasing scores."""
    return [stat_row(match_id, a, s, base + i, 1, 1, 300 + 10 * i, 300 + 10 * i)
            for i, (a, s) in enumerate(zip(accounts, slots))]
