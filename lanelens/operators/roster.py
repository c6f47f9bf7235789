"""Roster operators: from the pgroup document to one row per seat.

A roster match is the current record of a match with ten human players,
game mode 1 and a pgroup holding all ten fixed slots, each with an account.
Seats carry the slot, account, hero, side ('r' for slots 0-4, 'd' for
128-132) and whether that side won.  Everything is a projection or a
generator over one match row, so the seat expansion adds no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanelens.functions.outcome import radiant_won, side_of_slot, side_won
from lanelens.functions.roster_json import (
    is_json_object, parse_pgroup, parsed_ok, pgroup_keys, seat,
)
from lanelens.operators.matches import FULL_LOBBY, RANKED_MODE, full_lobby, latest_per_match, ranked_mode
from lanelens.schemas import RADIANT_SLOTS, ROSTER_SLOTS

ROSTER_COLUMNS = ("match_id", "account_id", "side", "win")


def compact_roster(parsed: Column) -> Column:
    """Parsed pgroup -> compact record: ``ok`` and (account_id, hero_id) per fixed slot."""
    fields = [F.struct(seat(parsed, s).getField("account_id").alias("account_id"),
                       seat(parsed, s).getField("hero_id").alias("hero_id")).alias(f"slot_{s}")
              for s in ROSTER_SLOTS]
    return F.struct(parsed_ok(parsed).alias("ok"), *fields)


def with_compact_roster(matches: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Replace the pgroup text by its compact record ``roster``.

    The text is parsed once per row into a column first; the compact record
    then reads fields of that column.
    """
    parsed = matches.select(*keep, parse_pgroup("pgroup").alias("pg"))
    return parsed.select(*keep, compact_roster(F.col("pg")).alias("roster"))


def _complete(roster: Column) -> Column:
    """True when the document was valid and every fixed slot has an account."""
    accounts = [roster.getField(f"slot_{s}").getField("account_id").isNotNull() for s in ROSTER_SLOTS]
    return reduce(lambda a, b: a & b, accounts, roster.getField("ok"))


def _seat_structs(roster: Column, won: Column) -> Column:
    seats = []
    for s in ROSTER_SLOTS:
        e = roster.getField(f"slot_{s}")
        radiant = s in RADIANT_SLOTS
        seats.append(F.struct(
            F.lit(s).cast("int").alias("player_slot"),
            e.getField("account_id").alias("account_id"),
            e.getField("hero_id").alias("hero_id"),
            F.lit("r" if radiant else "d").alias("side"),
            (won if radiant else ~won).alias("win"),
        ))
    return F.array(*seats)


def roster_seats(matches: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Ten seat rows per match whose pgroup holds all ten slots with accounts.

    Input: one row per match with match_id, radiant_win and either the
    pgroup text or its compact ``roster`` record (filters on lobby and mode
    already applied).  Output columns: match_id, player_slot, account_id,
    hero_id, side, win, then any ``carry`` columns of the match row.

    Completeness is tested once per match, inside the generator: an
    incomplete match has no array of seats and so gives no rows.  Tested in
    a filter, it could be pushed below the parse, which would then run once
    per slot.
    """
    if "roster" not in matches.columns:
        matches = with_compact_roster(matches, ("match_id", "radiant_win", *carry))
    roster = F.col("roster")
    seats = F.when(_complete(roster), _seat_structs(roster, radiant_won("radiant_win")))
    return matches.select("match_id", F.inline(seats), *carry)


def ranked_matches(match_dump: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Current records of full-lobby, mode-1 matches (match_id, radiant_win, roster, then ``carry``).

    The roster document is parsed before the shuffle that picks each
    match's current record, so the shuffle carries the compact record
    (about a tenth of the JSON text) instead of the text.  Records of other
    lobbies and modes can still be a match's current one, but their rosters
    are neither parsed nor carried.
    """
    counts = (F.col("human_players") == FULL_LOBBY) & (F.col("game_mode") == RANKED_MODE)
    compact = with_compact_roster(
        match_dump.withColumn("pgroup", F.when(counts, F.col("pgroup"))),
        ("match_id", "ingested_at", "radiant_win", "human_players", "game_mode", *carry))
    current = latest_per_match(compact, ["radiant_win", "human_players", "game_mode", "roster", *carry])
    return ranked_mode(full_lobby(current)).select("match_id", "radiant_win", "roster", *carry)


def matches_of_account(matches: DataFrame, account_id: int) -> DataFrame:
    """Those of ``ranked_matches`` in which the account has a seat."""
    seated = F.array(*[F.col("roster").getField(f"slot_{s}").getField("account_id") for s in ROSTER_SLOTS])
    return matches.where(F.array_contains(seated, F.lit(account_id).cast("bigint")))


def build_rosters(match_dump: DataFrame) -> DataFrame:
    """Seats of every roster match, ten per match."""
    return roster_seats(ranked_matches(match_dump))


def distinct_roster(seats: DataFrame) -> DataFrame:
    """Distinct (match_id, account_id, side, win): anonymous seats of a side merge.

    The seats arrive hash-partitioned by match_id, which already satisfies
    the distribution this aggregate needs, so it adds no shuffle.
    """
    return seats.select(*ROSTER_COLUMNS).distinct()


def explode_roster(match_dump: DataFrame) -> DataFrame:
    """One row per fixed slot key present in each current pgroup object.

    No lobby or mode filter.  account_id / hero_id are null where the slot's
    value is null.  Other keys are ignored; a missing slot gives no row.
    The shuffle carries the compact record and the slot keys, not the text.
    """
    slot_keys = F.array_intersect(pgroup_keys("pgroup"), F.array(*[F.lit(str(s)) for s in ROSTER_SLOTS]))
    keyed = match_dump.select("match_id", "ingested_at", "pgroup", slot_keys.alias("keys"))
    current = latest_per_match(with_compact_roster(keyed, ("match_id", "ingested_at", "keys")), ["keys", "roster"])
    entries = F.array(*[
        F.struct(
            F.lit(s).cast("int").alias("player_slot"),
            F.col("roster").getField(f"slot_{s}").getField("account_id").alias("account_id"),
            F.col("roster").getField(f"slot_{s}").getField("hero_id").alias("hero_id"),
            F.array_contains(F.col("keys"), str(s)).alias("present"),
        )
        for s in ROSTER_SLOTS
    ])
    return (current
            .select("match_id", F.inline(entries))
            .where("present")
            .drop("present"))


def derive_side(match_dump: DataFrame) -> DataFrame:
    """Distinct (match_id, slot key as integer, side) over all JSON-object pgroups."""
    keyed = (match_dump
             .select("match_id", F.explode(pgroup_keys("pgroup")).alias("key"))
             .where(F.col("key").rlike("^-?[0-9]+$"))
             .select("match_id", F.col("key").try_cast("int").alias("player_slot"))
             .where(F.col("player_slot").isNotNull())
             .distinct())
    return keyed.select("match_id", "player_slot", side_of_slot("player_slot").alias("side"))


def derive_win(match_dump: DataFrame) -> DataFrame:
    """Two rows per distinct (match_id, radiant_win): each side and whether it won."""
    sides = F.array(F.lit("r"), F.lit("d"))
    return (match_dump.select("match_id", "radiant_win").distinct()
            .select("match_id", "radiant_win", F.explode(sides).alias("side"))
            .select("match_id", "radiant_win", "side", side_won("side").alias("win")))


def extract_json_account(match_dump: DataFrame) -> DataFrame:
    """Ten rows per match: the account id under each fixed slot key, or null."""
    current = latest_per_match(with_compact_roster(match_dump, ("match_id", "ingested_at")), ["roster"])
    entries = F.array(*[
        F.struct(F.lit(s).cast("int").alias("player_slot"),
                 F.col("roster").getField(f"slot_{s}").getField("account_id").alias("account_id"))
        for s in ROSTER_SLOTS
    ])
    return current.select("match_id", F.inline(entries))


def union_distinct_roster(seats: DataFrame) -> DataFrame:
    """Stack the ten per-slot roster projections and remove duplicates.

    ``roster_seats`` already stacks the ten slot projections of a match with
    one ``inline`` generator, so the union is a single pass over the matches
    rather than ten scans; the distinct then merges anonymous seats.
    """
    return distinct_roster(seats)


__all__ = [
    "ROSTER_COLUMNS", "roster_seats", "ranked_matches", "matches_of_account", "build_rosters",
    "distinct_roster", "explode_roster", "derive_side", "derive_win",
    "extract_json_account", "union_distinct_roster", "is_json_object",
]
