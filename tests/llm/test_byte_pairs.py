"""Byte-level encoding against tiktoken, and back, on made-up texts with odd ones."""

from __future__ import annotations

import base64
import os
import random

import pytest

from airledger.llm.byte_pairs import VOCABULARY, decoded, encoded, encoded_and_decoded
from airledger.llm.tokenizing import SPLIT


@pytest.fixture(scope="module")
def encoding():
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("made here", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def made_up_texts() -> list[str | None]:
    rnd = random.Random(7)
    # The last of these are letters that regular expression engines class differently.
    texts: list[str | None] = [None, "", "  \n\n a", "I'LL it's", "<|endoftext|>", "x" * 5000, "ab" * 3000, " " * 999]
    texts += ["word՘next֋", "aᲊ1 \U0003134f"]
    ranges = [(32, 127), (32, 0x2FF), (0x370, 0xD800), (0xE000, 0x110000)]
    for _ in range(600):
        letters = (chr(rnd.randrange(*rnd.choice(ranges))) for _ in range(rnd.randrange(1, 50)))
        texts.append("".join(letters))
        texts.append("".join(rnd.choice("etaoinshr ") for _ in range(rnd.randrange(1, 700))))
    return texts + texts[5:30]


def test_ids_are_those_of_tiktoken_and_decode_to_the_text(spark, encoding):
    rows = [(k, t, 1, "x") for k, t in enumerate(made_up_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int, decoded string").repartition(3)
    got = {r.doc_id: r for r in decoded(encoded(docs)).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        assert got[doc_id].ids == encoding.encode_ordinary(text or "")
        assert bytes(got[doc_id].decoded) == (text or "").encode()
    assert {r.doc_id: r for r in encoded_and_decoded(docs).collect()} == got


def test_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decoded(encoded(docs)).count() == 0
    row = decoded(spark.createDataFrame([(1, None)], "doc_id long, ids array<int>")).first()
    assert (row.ids, bytes(row.decoded)) == (None, b"")
