"""Repair the structure of conversations with the cheapest edits.

A whole conversation is an optional system turn and then user and assistant
in turn, the assistant last, or nothing at all.  Going through the rows in
order, each is kept, deleted or given the role that is due, and empty turns
may be inserted anywhere.  Blank and repeated rows must go, and a text that
breaks off costs extra if it stays.

The cheapest edits are found depth first by branch and bound: an explicit
stack of prefixes, a lower bound of what the remaining rows cost, the best
whole sequence so far, and a table of the best prefix for each row and state.
A prefix that the table or the bound shows to be worse is left, until none
remains.

Rows arrive sorted and a conversation is searched in parts.  Of each part the
cheapest edits to every state are kept; what all of them have in common is
decided and leaves memory.  So a very long conversation needs memory for the
edits' initials and a digest of each distinct turn, but not for its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 4, 3, 3, 3

#: States: nothing yet, after system, after user, after assistant.  A conversation may end in the first and last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FITS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
DUE = (USER, USER, ASSISTANT, USER)
INITIAL = {USER: "u", ASSISTANT: "a"}
#: Steps for a due user and a due assistant.  They sort like the edits' initials.
INSERT, REROLE = {USER: "I", ASSISTANT: "J"}, {USER: "R", ASSISTANT: "S"}
INITIALS = str.maketrans("JS", "IR")
NAME = {"I": "user", "J": "assistant", "R": "user", "S": "assistant"}

#: Rows that are searched together.
PART_ROWS = 64
#: What follows one state can follow any other at a cost no higher than this.
SWITCH_COST = 10

Row = tuple[str, bool, int]  # initial of the role, whether the row must go, extra cost if it stays
Found = tuple[int, str]  # cost and steps; the smaller is better


def lower_bounds(rows: list[Row], goals: tuple[int, ...]) -> list[dict[int, int]]:
    """What the rows from each one on cost at least, by the role that is due before it.

    The bound lets any number of system turns stay, anywhere before a user's.
    """
    ends = {DUE[goal] for goal in goals}
    bounds = [{due: 0 if due in ends else INSERT_COST for due in (USER, ASSISTANT)}]
    for initial, must_go, extra in reversed(rows):
        after, alone = bounds[-1], {}
        for due, other in ((USER, ASSISTANT), (ASSISTANT, USER)):
            costs = [DELETE_COST + after[due]]
            if not must_go:
                costs.append(extra + after[other] + (0 if initial == INITIAL[due] else REROLE_COST))
                if initial == "s" and due == USER:
                    costs.append(extra + after[due])
            alone[due] = min(costs)
        bounds.append({due: min(alone[due], INSERT_COST + alone[other]) for due, other in ((USER, ASSISTANT), (ASSISTANT, USER))})
    return bounds[::-1]


def cheapest(rows: list[Row], start: int, goals: tuple[int, ...]) -> Found | None:
    """The cheapest steps through ``rows`` from the state ``start`` to one of ``goals``; of equally cheap ones the ASCII-least."""
    n, least = len(rows), lower_bounds(rows, goals)
    best: Found | None = None
    table: dict[tuple[int, int], Found] = {}
    stack = [(least[0][DUE[start]], "", 0, 0, start)]
    while stack:
        at_least, steps, cost, i, state = stack.pop()
        if best and (at_least > best[0] or (at_least == best[0] and steps > best[1][:len(steps)])):
            continue
        known = table.get((i, state))
        if known and known <= (cost, steps):
            continue
        table[i, state] = (cost, steps)
        if i == n and state in goals and (best is None or (cost, steps) < best):
            best = (cost, steps)
        due = DUE[state]
        after = [(INSERT_COST, INSERT[due], i, due)]
        if i < n:
            initial, must_go, extra = rows[i]
            after.append((DELETE_COST, "D", i + 1, state))
            if not must_go:
                after.append((extra + REROLE_COST, REROLE[due], i + 1, due))
                if initial in FITS[state]:
                    after.append((extra, "K", i + 1, FITS[state][initial]))
        # The most promising step is looked at first.
        stack += sorted(((cost + more + least[k][DUE[s]], steps + step, cost + more, k, s) for more, step, k, s in after),
                        reverse=True)
    return best


class Repair:
    """One conversation whose rows are added in order.

    ``turns`` receives (role, text) of the repaired turns as soon as they are decided.
    """

    def __init__(self, part_rows: int = PART_ROWS):
        self.blank = self.duplicate = self.truncated = self.illegal = self.distinct_turns = 0
        self.first_turn = self.last_turn = self.last_initial = None
        self.seen: set[bytes] = set()
        self.part_rows, self.part = part_rows, []
        self.undecided: list[tuple[str, str]] = []
        self.paths: dict[int, Found] = {NOTHING: (0, "")}
        self.audit: list[str] = []
        self.turns: list[tuple[str, str]] = []

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.distinct_turns += 1
        initial = role[:1]
        if self.last_initial is not None and self.last_initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.last_initial = initial
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        packed = text.rstrip(WHITE_SPACE)
        must_go, extra = True, 0
        if not packed:
            self.blank += 1
        elif digest in self.seen:
            self.duplicate += 1
        else:
            must_go = False
            if packed[-1] not in ".!?":
                self.truncated += 1
                extra = TRUNCATED_COST
        self.seen.add(digest)
        self.part.append((initial, must_go, extra))
        self.undecided.append((role, text))
        if len(self.part) == self.part_rows:
            self._search([(s,) for s in range(4)])

    def _search(self, goals: list[tuple[int, ...]]) -> None:
        paths: dict[int, Found] = {}
        for goal in goals:
            for start, (cost, steps) in self.paths.items():
                if found := cheapest(self.part, start, goal):
                    whole = (cost + found[0], steps + found[1])
                    paths[goal[0]] = min(paths.get(goal[0], whole), whole)
        enough = min(cost for cost, _ in paths.values()) + SWITCH_COST
        paths = {state: found for state, found in paths.items() if found[0] <= enough}
        decided = commonprefix([steps for _, steps in paths.values()])
        self.paths = {state: (cost, steps[len(decided):]) for state, (cost, steps) in paths.items()}
        self.part = []
        self.audit.append(decided.translate(INITIALS))
        rows = iter(self.undecided)
        for step in decided:
            role, text = next(rows) if step not in "IJ" else ("", "")
            if step != "D":
                self.turns.append((NAME.get(step, role), text))
        self.undecided = list(rows)

    def close(self) -> tuple[int, ...]:
        """Decide the rest; (gaps, blank, duplicate, truncated, illegal, cost) of the conversation."""
        self._search([(NOTHING, ASSISTANT)])
        gaps = self.last_turn - self.first_turn + 1 - self.distinct_turns if self.distinct_turns else 0
        (cost, _), = self.paths.values()
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Repair, tuple[int, ...] | None]]:
    """(conv_id, repair, figures) after the last row of a conversation, and without figures after each batch."""
    conv_id, repair = None, None
    for batch in batches:
        for found, turn, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if repair is None or found != conv_id:
                if repair is not None:
                    yield conv_id, repair, repair.close()
                conv_id, repair = found, Repair()
            repair.add(turn, role, text)
        if repair is not None:
            yield conv_id, repair, None
    if repair is not None:
        yield conv_id, repair, repair.close()


def _in_order(conversations: DataFrame) -> DataFrame:
    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                                *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(schema)], schema=schema)


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, place, role, text) of the repaired conversations, ``place`` counting from 0.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are not looked at.  Rows are taken in the order of ``turn``, nulls
    first; those of one turn by role and text, so the order of the input does
    not matter.  A null role or text is a single space.  Repeated rows are
    faults like any others.  Rows without an id are one conversation.  A
    conversation of which nothing is worth keeping has no rows, nor has an
    empty table.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, place = [], 0
        for conv_id, repair, figures in _conversations(batches):
            out += [(conv_id, place + k, role, text) for k, (role, text) in enumerate(repair.turns)]
            place = 0 if figures else place + len(repair.turns)
            repair.turns = []
            if not figures:
                yield _batch(out, schema)
                out = []
        yield _batch(out, schema)

    return _in_order(conversations).mapInArrow(rows, "conv_id long, place long, role string, text string")


def repair_reports(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """A row for each conversation: its faults, the cost and initials of its edits, and a digest of the result.

    Rows are taken as in ``repaired_turns``.  ``gaps`` counts the missing
    numbers between the first and last turn; ``blank``, ``duplicate`` and
    ``truncated`` count rows by their first fault, and ``illegal`` the
    neighbours whose roles don't follow each other.  The digest is that of the
    repaired ``role:text``, joined by newlines.  Conversations that only
    ``ids`` (``conv_id``) knows have no rows, no faults and an empty result.
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in counts],
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, digest, between = [], hashlib.sha256(), ""
        for conv_id, repair, figures in _conversations(batches):
            for role, text in repair.turns:
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
            repair.turns = []
            if figures:
                out.append((conv_id, *figures, "".join(repair.audit), digest.hexdigest()))
                digest, between = hashlib.sha256(), ""
            else:
                yield _batch(out, schema)
                out = []
        yield _batch(out, schema)

    found = _in_order(conversations).mapInArrow(
        rows, ", ".join(f"{c} long" for c in ("conv_id", *counts)) + ", audit string, repaired_sha256 string")
    if ids is None:
        return found
    every = ids.select(F.col("conv_id").cast("long").alias("every_id")).distinct()
    return every.join(found, F.col("every_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("every_id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
