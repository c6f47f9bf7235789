"""Repairs against a plain shortest-path search over all edits, on conversations made up for the test."""

import hashlib
import heapq
import random

from pyspark.sql import functions as F

from lanelens.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string"


def _plain(rows):
    """(cost, audit, result) of the cheapest edits of (role, text, fault) rows, tried in the order of (cost, audit)."""
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, last, result = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            return cost, audit, "\n".join(result)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        due = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 3, audit + "I", i, due[0], (*result, f"{due}:")))
        if i == len(rows):
            continue
        role, text, fault = rows[i]
        extra = 3 * (fault == "truncated")
        heapq.heappush(heap, (cost + 4, audit + "D", i + 1, last, result))
        if fault in ("blank", "duplicate"):
            continue
        heapq.heappush(heap, (cost + extra + 3, audit + "R", i + 1, due[0], (*result, f"{due}:{text}")))
        if role[:1] == due[0] or (last == "" and role[:1] == "s"):
            heapq.heappush(heap, (cost + extra, audit + "K", i + 1, role[0], (*result, f"{role}:{text}")))
    raise AssertionError("every conversation can be repaired")


def _faults(rows):
    found, seen = [], set()
    for role, text in rows:
        packed = text.strip(" \t\n\v\f\r")
        fault = ("blank" if not packed else "duplicate" if (role, text) in seen
                 else "truncated" if packed[-1] not in ".!?" else "")
        seen.add((role, text))
        found.append((role, text, fault))
    return found


def _made_up(seed):
    rng = random.Random(seed)
    roles = ["system", *["user", "assistant"] * 3, None, "moderator", ""]
    texts = ["Fine. ", "Why?", "It breaks off", "", " \n", None, "Yes! ", *[f"No {k}." for k in range(9)]]
    rows = []
    for conv_id in range(150):
        for k in range(rng.randint(1, 9) if conv_id else 200):
            rows.append((conv_id, rng.choice([k, k, k, k + 2, None]), rng.choice(roles), rng.choice(texts)))
    return rows


def test_repairs_are_the_cheapest(spark):
    rows = _made_up(4)
    table = spark.createDataFrame(rows, SCHEMA).withColumn("place", F.lit("clash")).repartition(5)
    reports = {r.conv_id: r for r in conversation_repair.repair_reports(table).collect()}
    turns = {}
    for t in conversation_repair.repaired_turns(table).orderBy("conv_id", "place").collect():
        turns.setdefault(t.conv_id, []).append(f"{t.role}:{t.text}")
    assert len(reports) == 150
    for conv_id, found in reports.items():
        mine = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x)
                       for c, t, r, x in rows if c == conv_id))
        faults = _faults([(r, x) for *_, r, x in mine])
        cost, audit, result = _plain(faults)
        assert (found.cost, found.audit) == (cost, audit)
        assert "\n".join(turns.get(conv_id, [])) == result
        assert found.repaired_sha256 == hashlib.sha256(result.encode()).hexdigest()
        for fault in ("blank", "duplicate", "truncated"):
            assert found[fault] == sum(f == fault for *_, f in faults)
        assert found.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(faults, faults[1:]))
        numbers = {t for known, t, *_ in mine if known}
        assert found.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_parts_of_any_size_give_the_same_repair():
    rng = random.Random(8)
    for part_rows in [1, 2, 5] * 60:
        whole, parts = conversation_repair.Repair(1000), conversation_repair.Repair(part_rows)
        for k in range(rng.randint(0, 40)):
            row = (k, rng.choice(["system", "user", "assistant"]), rng.choice(["Yes.", "cut", "", f"{k}.", f"{k + 1}?"]))
            whole.add(*row)
            parts.add(*row)
        assert whole.close() == parts.close()
        assert "".join(whole.audit) == "".join(parts.audit) and whole.turns == parts.turns


def test_a_long_conversation_is_decided_on_the_way():
    repair = conversation_repair.Repair()
    for k in range(5000):
        repair.add(k, "user" if k % 2 == 0 or k % 97 == 0 else "assistant", f"Turn {k}.")
        assert len(repair.undecided) <= 3 * conversation_repair.PART_ROWS


def test_conversations_without_rows_or_id(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_repair.repair_reports(empty).isEmpty() and conversation_repair.repaired_turns(empty).isEmpty()
    rows = spark.createDataFrame([(None, None, "user", "Hi."), (None, 3, "assistant", "Hello.")], SCHEMA)
    ids = spark.createDataFrame([(7,), (7,), (None,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in conversation_repair.repair_reports(rows, ids).collect()}
    assert found == {7: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest()),
                     None: (0, 0, 0, 0, 0, 0, "KK", hashlib.sha256(b"user:Hi.\nassistant:Hello.").hexdigest())}
