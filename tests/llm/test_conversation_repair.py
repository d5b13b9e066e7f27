"""Conversation repair against a search over all edits in order of cost, on made-up conversations."""

from __future__ import annotations

import heapq
import random

from airledger.llm.conversation_repair import repair_digests, repaired_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string, audit int"


def cheapest(rows: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cost, edits and repaired rows: the first complete repair in order of cost and edits."""
    expected = {"": "us", "s": "u", "u": "a", "a": "u"}
    seen: set[tuple[str, str]] = set()
    must_go, extra = [], []
    for row in rows:
        shown = row[1].strip(" \t\n\v\f\r")
        must_go.append(not shown or row in seen)
        extra.append(3 if shown and shown[-1] not in ".!?" else 0)
        seen.add(row)
    waiting = [(0, "", 0, "", ())]
    done = set()
    while True:
        cost, edits, at, last, kept = heapq.heappop(waiting)
        if at == len(rows) and last in ("", "a"):
            return cost, edits, list(kept)
        if (at, last) in done:
            continue
        done.add((at, last))
        following = expected[last][0]
        name = {"u": "user", "a": "assistant"}[following]
        heapq.heappush(waiting, (cost + 3, edits + "I", at, following, (*kept, (name, ""))))
        if at == len(rows):
            continue
        role, text = rows[at]
        heapq.heappush(waiting, (cost + 4, edits + "D", at + 1, last, kept))
        if not must_go[at]:
            price = cost + extra[at]
            heapq.heappush(waiting, (price + 3, edits + "R", at + 1, following, (*kept, (name, text))))
            if role[:1] and role[0] in expected[last]:
                heapq.heappush(waiting, (price, edits + "K", at + 1, role[0], (*kept, (role, text))))


def made_up_conversations() -> dict[int, list[tuple[int | None, str | None, str | None]]]:
    rnd = random.Random(4)
    texts = ["Yes.", "Yes.", "No!", "Why?", "Well, ", "", " \n", None, "So it is. "]
    found = {}
    for conv_id in range(250):
        rows = []
        for turn in range(rnd.choice([1, 2, 3, 6, 9, 70 if conv_id % 50 == 0 else 4])):
            role = ("user", "assistant")[turn % 2] if rnd.random() < 0.8 else rnd.choice(["system", "tool", "", None])
            text = rnd.choice(texts) if rnd.random() < 0.4 else f"Answer {turn}."
            rows.append((turn if rnd.random() < 0.9 else None, role, text))
        found[conv_id] = rows
    return found


def test_repairs_match_a_search_over_all_edits(spark):
    conversations = made_up_conversations()
    rows = [(c, *row, "x", 1) for c, rows in conversations.items() for row in rows]
    random.Random(1).shuffle(rows)
    got = {r.conv_id: r for r in repaired_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert got.keys() == conversations.keys()
    for conv_id, rows in conversations.items():
        filled = [(turn, role if role is not None else " ", text if text is not None else " ") for turn, role, text in rows]
        filled.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        result = got[conv_id]
        edits = (result.cost, result.audit, [tuple(r) for r in result.repaired])
        assert edits == cheapest([r[1:] for r in filled])
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(filled, filled[1:])]
        assert result.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        turns = {r[0] for r in filled} - {None}
        assert result.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)


def test_faults_are_counted_once_a_row(spark):
    # A made-up conversation with one fault of each kind, and one row that has two.
    rows = [
        (7, 1, "user", "Hello.", "", 0),
        (7, 2, "assistant", "Hello there", "", 0),
        (7, 3, "user", " ", "", 0),
        (7, 3, "user", " ", "", 0),
        (7, 6, "assistant", "Hello there", "", 0),
    ]
    row = repair_digests(spark.createDataFrame(rows, SCHEMA)).first()
    assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal) == (2, 2, 1, 1, 1)
    assert (row.cost, row.audit) == (15, "KKDDD")
    assert repair_digests(spark.createDataFrame([], SCHEMA)).count() == 0
