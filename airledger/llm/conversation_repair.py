"""Repair the turn structure of conversations with the fewest costly edits.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user turn and an assistant turn. Edits form a lattice: a node says how many
rows are done and which role came last, and its arcs keep, rerole or delete the
next row or insert an empty one, at whole-number costs. The cheapest way through
is found by the auction algorithm for shortest paths: a path is extended over
the arc that looks cheapest by the prices of the nodes ahead, or goes back one
node and raises a price. The final prices show which arcs lie on cheapest ways,
and of these the one with the alphabetically least edits is followed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

# What came last: nothing, a system turn, a user turn or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# Where a turn leads, by the initial of its role.
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
# Where a turn leads whose role may be chosen.
CHOSEN = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
MAY_END = (START, ASSISTANT)

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
ADJACENT = {"su", "ua", "au"}
WHITE_SPACE = " \t\n\v\f\r"

# Rows are priced in blocks of this many, from the last block to the first.
BLOCK_ROWS = 64

REPAIRED = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
    "cost long, audit string, repaired array<struct<role:string,text:string>>"
)


def fault(role: str, text: str, seen: set[tuple[str, str]]) -> str | None:
    """The first fault of a row, given the rows before it; adds the row to ``seen``."""
    known = (role, text) in seen
    seen.add((role, text))
    shown = text.rstrip(WHITE_SPACE)
    if not shown:
        return BLANK
    if known:
        return DUPLICATE
    return None if shown[-1] in ".!?" else TRUNCATED


class Lattice:
    """Edits of one conversation; node 4 * rows done + last role, then one final node."""

    def __init__(self, initials: list[str], faults: list[str | None]):
        self.initials, self.faults = initials, faults
        self.end = 4 * (len(initials) + 1)
        self.price = [0] * (self.end + 1)

    def arcs(self, node: int) -> list[tuple[str, int, int]]:
        """Edit, cost and next node of every arc, edits in alphabetical order."""
        row, last = divmod(node, 4)
        chosen = CHOSEN[last]
        insert = (INSERT, INSERT_COST, 4 * row + chosen)
        if row == len(self.initials):
            return [("", 0, self.end), insert] if last in MAY_END else [insert]
        found = [(DELETE, DELETE_COST, node + 4), insert]
        if self.faults[row] not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST if self.faults[row] == TRUNCATED else 0
            kept = FOLLOWS[last].get(self.initials[row])
            if kept is not None:
                found.append((KEEP, extra, 4 * row + 4 + kept))
            found.append((REROLE, REROLE_COST + extra, 4 * row + 4 + chosen))
        return found

    def settle(self) -> int:
        """Find the prices of cheapest ways to the end; return the cost from the start.

        The prices of a block's first nodes are exact once a path from each has
        arrived, so the block before ends there. The work thus grows with the
        number of rows, not with its square.
        """
        rows, price = len(self.initials), self.price
        stop = self.end
        for first in range(rows // BLOCK_ROWS * BLOCK_ROWS, -1, -BLOCK_ROWS):
            # No way out of a block is cheaper than its cheapest edits of every row.
            least = min(price[stop: stop + 4])
            for row in range(min(first + BLOCK_ROWS - 1, rows), first - 1, -1):
                if row < rows and self.faults[row]:
                    least += TRUNCATED_COST if self.faults[row] == TRUNCATED else DELETE_COST
                price[4 * row: 4 * row + 4] = [least] * 4
            for last in (START, SYSTEM, USER, ASSISTANT) if first else (START,):
                self._auction(4 * first + last, stop)
            stop = 4 * first
        return price[START]

    def _auction(self, origin: int, stop: int) -> None:
        """Extend and contract a path from ``origin`` until it reaches a node from ``stop`` on."""
        price, path = self.price, [origin]
        while path[-1] < stop:
            node = path[-1]
            best, ahead = min((cost + price[to], to) for _, cost, to in self.arcs(node))
            if price[node] == best:
                path.append(ahead)
                continue
            price[node] = best
            if len(path) > 1:
                path.pop()

    def least_edits(self) -> list[tuple[str, int]]:
        """The alphabetically least of the cheapest edits, each with the role it leads to.

        Only arcs whose cost equals the difference of their nodes' prices lie on
        cheapest ways. One that leads nowhere is given up and not tried again.
        """
        price, closed = self.price, set()
        way = [(START, "")]
        while way[-1][0] != self.end:
            node = way[-1][0]
            for edit, cost, to in self.arcs(node):
                if price[node] == cost + price[to] and to not in closed:
                    way.append((to, edit))
                    break
            else:
                closed.add(node)
                way.pop()
        return [(edit, node % 4) for node, edit in way[1:-1]]


def repair(turns: list[int | None], roles: list[str], texts: list[str]) -> tuple:
    """Counts of faults, and the cheapest repair, of one conversation's rows in order."""
    seen: set[tuple[str, str]] = set()
    faults = [fault(role, text, seen) for role, text in zip(roles, texts)]
    initials = [role[:1] for role in roles]
    known = {t for t in turns if t is not None}
    lattice = Lattice(initials, faults)
    cost = lattice.settle()
    edits = lattice.least_edits()
    rows = zip(roles, texts)
    repaired = []
    for edit, role in edits:
        old = ("", "") if edit == INSERT else next(rows)
        if edit == KEEP:
            repaired.append(old)
        elif edit != DELETE:
            repaired.append((ROLES[role], old[1]))
    return (
        max(known) - min(known) + 1 - len(known) if known else 0,
        faults.count(BLANK),
        faults.count(DUPLICATE),
        faults.count(TRUNCATED),
        sum(a + b not in ADJACENT for a, b in zip(initials, initials[1:])),
        cost,
        "".join(edit for edit, _ in edits),
        repaired,
    )


def repaired_conversations(rows: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation of ``rows`` (conv_id, turn, role, text).

    Rows are taken by turn, nulls first; rows of one turn by role and text. A row
    is blank without a character other than white space, a duplicate when role
    and text occurred before, and truncated when it doesn't end in '.', '!' or
    '?'; its first fault counts. Keeping a row is free, giving it the role user or
    assistant costs 3, deleting it 4 and inserting an empty row 3. Blank and
    duplicate rows must go, and a truncated row that stays costs 3 more.

    Returns, per conversation: ``gaps`` (turn numbers missing between the least and
    the greatest), the number of rows by fault, ``illegal`` (neighbouring rows
    whose roles can't follow each other), ``cost``, ``audit`` (initials of the edits,
    of equally cheap ones the alphabetically least) and the ``repaired`` rows. A
    null role or text counts as one space; other columns are ignored. The repaired
    rows of a conversation are one value, so one task handles a conversation.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list] = {name: [] for name in ("conv_id", "turn", "role", "text")}
        for batch in batches:
            for name, values in waiting.items():
                values.extend(batch.column(name).to_pylist())
            ids = waiting["conv_id"]
            if not ids:
                continue
            # The last conversation may go on in the next batch.
            done = len(ids) - 1
            while done and ids[done - 1] == ids[-1]:
                done -= 1
            if done:
                yield results(*(values[:done] for values in waiting.values()))
                for values in waiting.values():
                    del values[:done]
        if waiting["conv_id"]:
            yield results(*waiting.values())

    def results(ids: list, turns: list, roles: list, texts: list) -> pa.RecordBatch:
        opens = [k for k in range(len(ids)) if k == 0 or ids[k] != ids[k - 1]]
        found = [
            (ids[a], *repair(turns[a:b], roles[a:b], texts[a:b])) for a, b in zip(opens, [*opens[1:], len(ids)])
        ]
        role_text = pa.struct([("role", pa.string()), ("text", pa.string())])
        types = [pa.int64()] * 7 + [pa.string(), pa.list_(role_text)]
        names = [part.split()[0] for part in REPAIRED.split(", ")]
        columns = [list(column) for column in zip(*found)]
        columns[-1] = [[{"role": r, "text": t} for r, t in rows] for rows in columns[-1]]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    filled = rows.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    return filled.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(run, REPAIRED)


def repair_digests(rows: DataFrame) -> DataFrame:
    """``repaired_conversations`` with a digest of the repaired rows (role:text, one a line) instead of them."""
    lines = F.transform("repaired", lambda r: F.concat(r["role"], F.lit(":"), r["text"]))
    found = repaired_conversations(rows)
    return found.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")
