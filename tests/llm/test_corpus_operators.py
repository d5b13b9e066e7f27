"""Corpus operators against brute force, on small made-up rows that include odd ones."""

from __future__ import annotations

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from airledger.llm import main_text as html
from airledger.llm.line_chunks import line_chunks, without_repeated_lines
from airledger.llm.mixing import mix_documents, mixed_stream
from airledger.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from airledger.llm.nearest import top_inner_products
from airledger.llm.packing import SEQUENCE_TOKENS, packed_documents
from airledger.llm.preferences import preference_examples
from airledger.llm.quality import fit_quality, score_quality
from airledger.llm.repeats import without_repeats
from airledger.llm.toxicity import fit_severity, score_severity, without_toxic

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Extra columns whose names also occur inside the operators.
SCHEMA = "doc_id long, text string, source string, key string, n long, kept string, start int"


def made_up_texts(seed: int = 3, n: int = 90) -> list[str | None]:
    """Invented texts: copies, near copies, shared passages, odd and very long ones."""
    rnd = random.Random(seed)
    words = [f"{a}{b}" for a in ("wor", "lan", "mi", "é") for b in ("da", "ro", "kel", "su", "ti", "on")]
    base = [" ".join(rnd.choice(words) for _ in range(rnd.randrange(30, 160))) for _ in range(12)]
    texts: list[str | None] = [None, "", " \n\t", "one", "One", "two words", "\n\n", "x" * 250, "ab" * 300]
    for _ in range(n):
        text = rnd.choice(base).split(" ")
        for _ in range(rnd.randrange(0, 6)):
            text[rnd.randrange(len(text))] = rnd.choice(words)
        for at in range(9, len(text), 10):
            text[at] += "\n"
        texts.append(" ".join(text).replace("\n ", "\n"))
    return texts + [base[0], base[0], " ".join(base * 8)]


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    return [(i, t, [None, "a", "b", "b"][i % 4], "k", i, "no", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_strings_match_brute_force(docs, rows, keep_first):
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    seen, first = collections.Counter(), {}
    for d, t in texts:
        for i in range(len(t) - 199):
            seen[t[i: i + 200]] += 1
            first.setdefault(t[i: i + 200], (d, i))
    expected = {}
    for d, t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 199):
            w = t[i: i + 200]
            if (first[w] != (d, i)) if keep_first else seen[w] > 1:
                gone[i: i + 200] = True
        expected[d] = (len(t), int(gone.sum()), np.frombuffer(t, np.uint8)[~gone].tobytes())
    got = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in without_repeats(docs, keep_first).collect()}
    assert got == expected


def test_near_duplicates_match_brute_force(docs, rows):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for r in rows:
        w = WORD.findall((r[1] or "").translate(lower))
        sets[r[0]] = {tuple(w[i: i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 75 * len(sets[a] | sets[b]) and root[a] < root[b]:
                    root[b], changed = root[a], True
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs).collect()}
    assert got == {d: (len(s), root[d], root[d] == d) for d, s in sets.items()}
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {d for d in sets if root[d] == d}


def test_rows_that_repeat_id_and_text_stay_once(spark):
    # Made-up rows, as in a table that was loaded twice.
    rows = [(1, "one two three four five six"), (2, "one two three four five six"), (3, "seven eight"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows * 2 + [(None, "nine ten")] * 2, "doc_id long, text string").repartition(4)
    left = sorted(map(tuple, without_near_duplicates(docs).collect()), key=str)
    assert left == sorted([rows[0], *rows[2:], (None, "nine ten"), (None, "nine ten")], key=str)


def test_line_chunks_join_to_the_text_and_only_later_copies_go(docs, rows):
    for r in docs.select("text", line_chunks(docs["text"]).alias("c")).collect():
        assert r.text == (None if r.c is None else "\n".join(c.body for c in r.c))
    left = without_repeated_lines(docs)
    assert left.columns == docs.columns
    got = {r.doc_id: r.text for r in left.collect()}
    before = {r[0]: r[1] for r in rows}
    assert got[0] is None and got[1] == ""
    assert any(got.get(d) != t for d, t in before.items())
    lines_left, lines_before = (
        {line for t in some.values() if t for line in t.split("\n")} for some in (got, before)
    )
    assert lines_left | {" \t"} >= {line for line in lines_before if line.strip()}


def test_shared_passages_of_a_few_lines_leave_later_documents(spark):
    # Made-up lines; some passages overlap, and one text has blank lines and a blank start.
    own = iter(f"own line {i}" for i in range(10_000))
    passages = [[f"passage {k} line {i}" for i in range(2 + k % 4)] for k in range(40)]
    texts, expected = [], []
    for copy in range(3):
        for k, passage in enumerate(passages):
            before, after = ([next(own) for _ in range(n)] for n in (k % 3, 1 + k % 2))
            part = passage[1:] if copy == 2 and len(passage) > 2 else passage
            texts.append("\n".join(before + part + after))
            expected.append("\n".join(before + (part if copy == 0 else []) + after))
    texts += ["\n \nnew\n\n" + "\n\n".join(passages[3]) + "\nend", "single\n\nx", "single\n\ny"]
    expected += ["\n \nnew\n\nend", "single\n\nx", "single\n\ny"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.text for r in without_repeated_lines(docs).collect()}
    assert got == dict(enumerate(expected))


def test_copies_of_whole_documents_leave_no_scraps(spark):
    # Made-up lines.
    texts = ["\n".join(f"text {k} line {i}" for i in range(2 + k)) for k in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts * 3)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.text for r in without_repeated_lines(docs).collect()}
    assert got == dict(enumerate(texts))


def test_mix_reaches_targets_with_whole_documents(docs, rows):
    mixed = mix_documents(docs).collect()
    sizes = {r[0]: len(WORD.findall(r[1] or "")) for r in rows}
    taken, target = collections.Counter(), {}
    for r in mixed:
        assert r.size == sizes[r.doc_id] and r.taken in (0, r.size, 2 * r.size)
        taken[rows[r.doc_id][2]] += r.taken
        target[rows[r.doc_id][2]] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    # Whole documents cannot come nearer than half of a source's longest one in every case.
    longest = {s: max(r.size for r in mixed if rows[r.doc_id][2] == s) for s in target}
    assert all(abs(taken[s] - target[s]) <= longest[s] / 2 for s in target)
    assert sorted(map(str, mixed)) == sorted(map(str, mix_documents(docs).collect()))
    assert mixed_stream(docs).count() == sum(r.copies for r in mixed)


def test_rows_that_repeat_an_id_are_mixed_one_by_one(spark):
    # Made-up rows: few ids, so that most of them repeat with texts of other sizes.
    rnd = random.Random(8)
    rows = [(rnd.randrange(40), "ab"[i % 2], "w " * rnd.randrange(1, 60)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(3)
    for seed in range(3):
        mixed = mix_documents(docs, seed=seed).collect()
        assert len(mixed) == len(rows)
        assert all(r.taken in (0, r.size, 2 * r.size) for r in mixed)


def test_input_columns_may_share_names_with_added_ones(spark):
    names = "mixed_id long, _mixed_id long, mixed_finish long, of long, _of long, text_hash long, removed long, _removed long"
    docs = spark.createDataFrame([(1, "a", "One\nTwo\nThree", *range(8))], f"doc_id long, source string, text string, {names}")
    for result in (mixed_stream(docs), without_repeated_lines(docs)):
        assert result.columns == docs.columns
        assert result.distinct().collect() == docs.collect()


def test_packing_is_gapless_and_keeps_every_token(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packed_documents(docs, path).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for r in rows:
        ids = np.array(tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [2], dtype="<u4")
        at = 0
        for p in sorted(by_doc[r[0]], key=lambda p: p.piece):
            assert p.start == at and p.ids_crc32 == zlib.crc32(ids[at: at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= SEQUENCE_TOKENS
    total = sum(p.length for p in pieces)
    assert len(by_sequence) <= 1.05 * total / SEQUENCE_TOKENS + 1


def test_top_inner_products_match_brute_force(spark):
    rnd = random.Random(1)
    vectors = [(i, [rnd.gauss(0, 1) for _ in range(8)], "x") for i in range(400)]
    vectors += [(i, vectors[5][1], "x") for i in range(400, 450)]
    odd = [(500, None, "x"), (501, [float("nan")] * 8, "x"), (502, [None] * 8, "x"), (600, [float("inf")] * 8, "x")]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>, key string")
    got = [tuple(r) for r in top_inner_products(df, F.col("vec_id") % 100 == 0).collect()]
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v, _ in vectors}
    expected = []
    for q in range(0, 450, 100):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores)]
    assert sorted(got) == sorted(expected)


def test_quality_statistics_and_held_out_accuracy(spark):
    rnd = random.Random(2)
    words = ["amber", "river", "stone", "cloud", "light", "garden", "winter", "paper"]
    # Invented junk: every word carries a symbol.
    rows = [
        (i, " ".join(rnd.choice(words) + str(rnd.randrange(99)) + ("#$" if i % 3 == 0 else "") for _ in range(60)))
        for i in range(300)
    ] + [(900, None), (901, "same words here again and so on\n" * 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(901, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert all(got[i].kept == (i % 3 > 0) for i in range(200, 300))
    assert got[900].n_words == 0 and got[900].base_failed and not got[900].kept
    assert (got[901].n_dup_lines, got[901].n_repeat_words, got[901].base_failed) == (8, 63, True)


def test_toxic_documents_are_found_and_clean_ones_kept(spark):
    rnd = random.Random(4)
    words = [f"{a}{b}" for a in "bdfgklm" for b in ("ane", "oru", "ilt", "esk")]
    # Made-up insults stand for toxic words; their endings vary.
    rows = [
        (i, " ".join([rnd.choice(words) for _ in range(40)] + (["grumpfel" + rnd.choice("abc")] if i % 4 == 0 else [])))
        for i in range(400)
    ] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(250)], "doc_id long, toxic int")
    model = fit_severity(docs, labels)
    got = {r.doc_id: r for r in score_severity(docs, model).collect()}
    assert all(got[i].toxic == (i % 4 == 0) for i in range(400))
    assert got[4].severity > got[5].severity and not got[900].toxic
    assert without_toxic(docs, model).count() == 302


def test_common_turns_become_the_prompt(spark):
    # Made-up conversations.
    schema = "conv_id long, turn int, role string, text string, side string"
    chosen = [(1, 0, "user", "Hi", "x"), (1, 1, "assistant", "Hello <|im_end|>", "x"), (1, 1, "assistant", "Hello <|im_end|>", "x"), (2, 0, None, None, "x")]
    rejected = [(1, 0, "user", "Hi", "x"), (1, 1, "assistant", "Go away", "x"), (1, 2, "user", "Why?", "x"), (3, 0, "user", "?", "x")]
    got = preference_examples(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema))
    one, two, three = sorted(got.collect())
    assert one.prompt == "<|im_start|>user\nHi<|im_end|>\n" and one.n_common_turns == 1
    assert [tuple(s) for s in one.chosen] == [("<|im_start|>assistant\n", False), ("Hello < |im_end|><|im_end|>\n", True)]
    assert [s.trained for s in one.rejected] == [False, True, False, False]
    assert two.rejected == [] and three.chosen == []


def test_main_text_leaves_out_everything_around_the_article():
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><li>Menu</nav>"
        "<div class='cookie-notice'>Accept</div><article><h1>A &amp; B</h1><p>One\n  two<br>three<p><b>Four</b>!"
        "<aside>Ad</aside><form>Name</form></article><section id=comments><p>First!</section><footer>&copy;</footer>"
    )
    assert html.main_text(page, []) == "A & B\n\nOne two three\n\nFour!"
    assert html.main_text("", []) == "" and html.main_text("<p", []) == "" and html.main_text("a < b", []) == "a < b"


@pytest.mark.parametrize(
    "page",
    [
        "<div class='layout has-sidebar'><article><h1>Title</h1><p>Story</article></div>",
        "<div class='with-nav no-footer'><article class='post comments-open'><h1>Title</h1><p>Story</article></div>",
        "<article><div class='entry-header'><h1>Title</h1></div><p>Story</article>",
        "<article><div class='header'><h1>Title</h1></div><p>Story</article>",
        "<div class='header'>Site</div><div><div class='post-header'><h1>Title</h1></div><p>Story</div>",
        "<article><h1>Title</h1><p>Story<div class='sidebar menu'>Menu</div><div class='comments'>First!</div></article>",
        # An article's topics, a form around the page, and names that only contain a side word.
        "<article class='post category-social tag-cookies'><h1>Title</h1><p>Story</article>",
        "<form action='/'><nav>A menu</nav><div><h1>Title</h1><p>Story</div><footer>Us</footer></form>",
        "<div class='share-price-news'><h1>Title</h1><p>Story</div><div class='related-posts'>More</div>",
        "<div class='social'><h1>Title</h1><p>Story</div><article class='comment-body'><p>I was here first!</article>",
        "<div><h1>Title</h1><p>Story</div><div class='cookie-notice'>A long text about cookies and more.</div>",
    ],
)
def test_class_names_of_state_and_layout_hide_no_article(page):
    assert html.main_text(page, []) == "Title\n\nStory"


def test_story_outside_of_article_elements_is_found():
    story = "<div><p>" + "One two three. " * 9 + "</p><p>Four.</p></div>"
    expected = ("One two three. " * 9).strip() + "\n\nFour."
    assert expected in html.main_text(story + "<article><p>Teaser</p></article>", [])
    assert html.main_text("<h1 class='main-title'>Title</h1>" + story, []) == "Title\n\n" + expected
    assert html.main_text("<div>More</div><div class='main'>" + story + "</div>", []) == expected
    assert html.main_text("<div>More</div><article>" + story + "</article>", []) == expected


def test_wrapper_separates_fixed_text_from_slots():
    pages = [f"<div>Daily News</div><div><p>Story {i}</p><p>More {i}</p></div>" for i in range(4)]
    wrapper = html.infer_wrapper([html.page_pattern(html.text_blocks(p)) for p in pages])
    assert [(b["path"], b["repeated"], b["text"] is None) for b in wrapper] == [("div", False, False), ("div>p", True, True)]
    assert html.main_text(pages[0], wrapper) == "Story 0\n\nMore 0"


def test_subheadings_that_articles_share_stay(spark):
    # Made-up recipes with the same subheadings, and a box that every article of the host ends with.
    def page(i: int) -> str:
        box = "<h3>Our letter</h3><p>Read it every day.</p>"
        return f"<article><h1>Dish {i}</h1><h2>Ingredients</h2><p>{i} eggs</p><h2>Method</h2><p>Stir it {i} times, then let it rest.</p>{box}</article>"

    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(1, 60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(30)
    for row in html.extract_main_text(pages).collect():
        i = row.page_id
        assert row.text == f"Dish {i}\n\nIngredients\n\n{i} eggs\n\nMethod\n\nStir it {i} times, then let it rest."
    # The wrapper tells the box from the article.
    assert html.main_text(page(1), []).endswith("Read it every day.")


def test_fixed_text_is_learned_from_all_pages_of_a_host(spark):
    # Made-up pages: a notice on every fifth, a rare layout with a line of its own, and copies of one article.
    def page(i: int) -> str:
        notice = "<p>Our offices are closed today.</p>" if i % 5 == 0 else ""
        rare = "<section>Printed edition</section>" if i % 40 == 1 else ""
        return f"{rare}<div>{notice}<p>Story {i} is told here at some length, {i * 7} words.</p><p>End {i}</p></div>"

    copy = "<div><p>One article that stands on many pages of a host.</p><p>Its end.</p></div>"
    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(200)]
    rows += [(i, f"http://b.example/{i}", copy + f"<div>{i}</div>") for i in range(200, 220)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    got = {r.page_id: r.text for r in html.extract_main_text(pages).collect()}
    for i in range(200):
        assert got[i] == f"Story {i} is told here at some length, {i * 7} words.\n\nEnd {i}"
    for i in range(200, 220):
        assert got[i] == f"One article that stands on many pages of a host.\n\nIts end.\n\n{i}"


def test_empty_tables_give_empty_results(spark, none):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    results = [
        without_repeats(none),
        without_repeated_lines(none),
        score_severity(none, fit_severity(none, labels)),
        near_duplicate_groups(none),
        preference_examples(turns, turns),
        packed_documents(none),
        mix_documents(none),
        mixed_stream(none),
        html.extract_main_text(pages),
        top_inner_products(vectors, F.col("vec_id") % 100 == 0),
        score_quality(none, fit_quality(none, labels)),
    ]
    assert [r.count() for r in results] == [0] * len(results)
