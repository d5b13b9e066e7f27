"""Periodic runs against a search over every period, on small made-up texts."""

from __future__ import annotations

import random
import re

from airledger.llm.periodic_runs import periodic_runs, run_digests

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_trying_every_period(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every longest stretch of four periods and six words."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            if at > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            at += at == start
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_texts() -> list[str | None]:
    rnd = random.Random(11)
    texts: list[str | None] = [None, "", " \t\n", "one", "a " * 5, "a " * 6, "a b " * 4, "ha ha\n" * 3000]
    for _ in range(300):
        text = []
        for _ in range(rnd.randrange(1, 5)):
            unit = [f"w{rnd.randrange(rnd.choice([1, 2, 9]))}" for _ in range(rnd.randrange(1, 9))]
            text += (unit * 12)[: rnd.randrange(1, 70)]
        texts.append(rnd.choice([" ", "\n", " \r\n"]).join(text))
    return texts + texts[20:40]


def test_runs_match_a_search_over_every_period(spark):
    # Extra columns share names with the result; rows repeat.
    rows = [(k, t, "x", 1) for k, t in enumerate(made_up_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, period int").repartition(3)
    got = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        runs = by_trying_every_period(words)
        assert [tuple(r) for r in got[doc_id].runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert got[doc_id].collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_the_longest_run_is_reported(spark):
    # Made-up words: two runs of eight words, the second of period 2.
    text = "x " + "a " * 8 + "y " + "b c " * 4
    docs = spark.createDataFrame([(1, text), (1, text), (2, "no run here"), (None, None)], "doc_id long, text string")
    got = run_digests(docs).select("doc_id", "n_runs", "start", "length", "period", "exponent_milli").collect()
    none = (0, None, None, None, None)
    assert sorted(map(tuple, got), key=str) == sorted(
        [(1, 2, 1, 8, 1, 8000)] * 2 + [(2, *none), (None, *none)], key=str
    )
    assert run_digests(docs.limit(0)).count() == 0
