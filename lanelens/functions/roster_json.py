"""Column expressions over the pgroup roster document.

pgroup is a JSON object from slot key ("0".."4", "128".."132") to
``{account_id, hero_id, player_slot}``.  It is parsed once per row with
``from_json`` into a record with one field per fixed slot, so field access
is independent of key order and extra keys are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanelens.schemas import PGROUP_CORRUPT_FIELD, PGROUP_SCHEMA, ROSTER_SLOTS


def parse_pgroup(col: str | Column = "pgroup") -> Column:
    """pgroup text -> struct with one seat record per fixed slot.

    Truncated or otherwise invalid JSON is flagged in the corrupt-record
    field (see ``parsed_ok``) rather than returned as a partial record.
    """
    return F.from_json(col, PGROUP_SCHEMA, {"columnNameOfCorruptRecord": PGROUP_CORRUPT_FIELD})


def parsed_ok(parsed: Column) -> Column:
    """True when the parsed pgroup was a complete JSON object."""
    return parsed.isNotNull() & parsed.getField(PGROUP_CORRUPT_FIELD).isNull()


def pgroup_keys(col: str | Column = "pgroup") -> Column:
    """Keys of the outermost JSON object; null when pgroup is not a JSON object."""
    return F.json_object_keys(col)


def is_json_object(col: str | Column = "pgroup") -> Column:
    return pgroup_keys(col).isNotNull()


def seat(parsed: Column, slot: int) -> Column:
    """The seat record of ``slot``; null when the key is absent or pgroup is invalid."""
    return F.when(parsed_ok(parsed), parsed.getField(str(slot)))


def slot_account(parsed: Column, slot: int) -> Column:
    return seat(parsed, slot).getField("account_id")


def full_roster(parsed: Column) -> Column:
    """True when all ten fixed slots hold a non-null account id."""
    return reduce(
        lambda a, b: a & b,
        [slot_account(parsed, s).isNotNull() for s in ROSTER_SLOTS],
    )
