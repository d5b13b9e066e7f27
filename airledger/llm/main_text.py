"""Main text of web pages, with wrappers inferred per host.

A page is read as a stream of text blocks, each with the path of block-level
elements around it. Pages of one host come from the same templates, so they are
aligned one after the other into a wrapper, a regular expression without
unions: a block that only some pages have becomes optional, adjacent blocks of
one path a repeated group, and text that differs a slot. Text that is fixed on
a host belongs to its template; how many of the host's stories it stands with
is counted over all pages.

The main text is what stands in the wrapper's slots, except for menus, notices
and the like. Article and main elements narrow it down where they hold the
bulk of that text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b
from heapq import nlargest
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.tables import stored
from airledger.session import maybe_broadcast, read_table

# Distinct pages that must agree before a text counts as part of the template.
MIN_AGREEING = 3
# They must also be this share of the host's pages with such a block: outside and inside of article elements.
MIN_SHARE, MIN_SHARE_IN_MAIN = 0.1, 0.5
# A task aligns about this many wrappers of one host.
MERGED_AT_ONCE = 16
FIXED = "array<struct<path:string,text:bigint,pages:bigint>>"

# Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section "
    "summary table tbody tfoot thead tr ul".split()
)
# Elements whose text is never part of an article.
SIDE_ELEMENTS = frozenset("aside dialog fieldset footer form menu nav search".split())
# Words in a class, id or role that mark menus, notices, adverts, comments and the like.
SIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "footer header masthead menu modal nav navbar navigation newsletter notice popup promo promotion related "
    "replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# First and last words of class names that describe a state or layout, such as has-sidebar or comments-open.
STATE_STARTS = frozenset("has with without no".split())
STATE_ENDS = frozenset("open closed enabled disabled".split())
# With one of these words, a header class marks the head of an article, not of the site.
ENTRY_WORDS = frozenset("article entry post story".split())
MAIN_ELEMENTS = frozenset(["article", "main"])
# Elements that hold a whole page or article whatever their classes say.
WHOLE_ELEMENTS = frozenset("html body main article".split())
# Elements that some sites wrap around everything.
LAYOUT_ELEMENTS = frozenset("form div section fieldset table".split())
COMMENT_WORDS = frozenset("comment comments replies respond".split())
# Words that only say what kind of container a class stands for.
CONTAINER_WORDS = frozenset(
    "area articles author bar block blocks body bottom box buttons container content footer form global grid group "
    "header inner items left links list main outer page pages panel post posts primary right row secondary section "
    "signup site slot stories text thread title top unit wrap wrapper".split()
)
HEADINGS = frozenset("h2 h3 h4 h5 h6 dt".split())

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|title|textarea|svg|iframe|select|button|object)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)"
    r"|</?[a-z!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
LABELS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORDS = re.compile(r"[a-z]+")
TITLED = re.compile(r">(?:h1|article|main)(?![a-z0-9])")

Block = tuple[str, str]


def text_blocks(html: str) -> list[Block]:
    """The page's text as (element path, text) in page order; void of markup, white space joined.

    A path lists the open block elements, each as ``name`` or ``name.labels``.
    """
    found: list[Block] = []
    path: list[str] = []
    said: list[str] = []

    def close() -> None:
        text = " ".join(unescape("".join(said)).split())
        if text:
            found.append((">".join(path), text))
        said.clear()

    at = 0
    for token in TOKEN.finditer(html):
        said.append(html[at: token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if name in ("br", "td", "th"):
            said.append(" ")
        if name not in BLOCKS:
            continue
        close()
        names = [p.partition(".")[0] for p in path]
        if token["end"]:
            if name in names:
                del path[len(names) - 1 - names[::-1].index(name):]
            continue
        if names and names[-1] == "p" or name in ("li", "tr", "dd", "dt") and names[-1:] == [name]:
            path.pop()
        if name != "hr":
            labels = " ".join(a or b or c for a, b, c in LABELS.findall(token["attributes"]))
            path.append(".".join([name, *sorted(_label_words(labels))]))
    said.append(html[at:])
    close()
    return found


def _label_words(labels: str) -> set[str]:
    """The class names and the like that tell what an element holds, each as one of ``SIDE_WORDS``.

    A name counts only as a whole: each of its words marks side matter or a
    container, so that related-posts does and share-price-news doesn't.
    """
    found: set[str] = set()
    for label in labels.lower().split():
        words = WORDS.findall(label)
        if len(words) > 1 and (words[0] in STATE_STARTS or words[-1] in STATE_ENDS):
            continue
        marks = SIDE_WORDS.intersection(words)
        if marks and all(w in marks or w in CONTAINER_WORDS for w in words):
            found.update(w for w in marks if w != "header" or not ENTRY_WORDS.intersection(words))
        found.update(w for w in words if w == "main")
    return found


@lru_cache(maxsize=100_000)
def _side_marks(path: str) -> tuple[tuple[str, bool], ...]:
    """The elements that make a path side matter, each as its own path, and whether its bulk may excuse it."""
    found, inside_main, until = [], False, ""
    for element in path.split(">"):
        until = f"{until}>{element}" if until else element
        name, *words = element.split(".")
        marks = SIDE_WORDS.intersection(words) - ({"header"} if inside_main else set())
        if name in WHOLE_ELEMENTS:
            # Blog software writes an article's topics among its classes; only reader comments are told by them.
            marks = marks & COMMENT_WORDS if name == "article" else set()
        if name in SIDE_ELEMENTS or (name == "header" and not inside_main) or marks:
            found.append((until, name in LAYOUT_ELEMENTS and not marks & COMMENT_WORDS))
        inside_main |= name in MAIN_ELEMENTS
    return tuple(found)


def side_paths(blocks: list[Block]) -> set[str]:
    """The paths of a page's side matter.

    A form or a plain container with the page's title or article and most of its
    text, reader comments aside, is its layout and no side matter.
    """
    marked = {path: _side_marks(path) for path, _ in blocks}
    if not any(marked.values()):
        return set()
    total, held, titled = 0, {}, set()
    for path, text in blocks:
        marks = marked[path]
        if any(not excusable for _, excusable in marks):
            continue
        total += len(text)
        for until, _ in marks:
            held[until] = held.get(until, 0) + len(text)
            if TITLED.search(path, len(until)):
                titled.add(until)
    return {
        path
        for path, marks in marked.items()
        if any(not excusable or until not in titled or 2 * held[until] <= total for until, excusable in marks)
    }


def _in_main(path: str) -> bool:
    return any(e.partition(".")[0] in MAIN_ELEMENTS for e in path.split(">"))


def _named_main(path: str) -> bool:
    return any("main" in e.split(".")[1:] for e in path.split(">"))


def _main_part(blocks: list[Block]) -> list[Block]:
    """The blocks in article or main elements, or below the class main, if they hold the bulk of the text.

    Elements do when no other path has more text, classes when all others
    together have less. Otherwise all blocks are the main part.
    """
    for is_inside, outweighs in ((_in_main, max), (_named_main, sum)):
        inside, others = 0, {"": 0}
        for path, text in blocks:
            if is_inside(path):
                inside += len(text)
            else:
                others[path] = others.get(path, 0) + len(text)
        if inside and inside >= outweighs(others.values()):
            return [b for b in blocks if is_inside(b[0])]
    return blocks


def page_pattern(blocks: list[Block]) -> list[dict]:
    """A wrapper that fits one page: its blocks, adjacent ones of one path as a repeated group.

    ``said`` sums up all texts of a block, which tells pages with different texts apart.
    """
    pattern: list[dict] = []
    for path, text in blocks:
        if pattern and pattern[-1]["path"] == path:
            said = _mark(f"{pattern[-1]['said']} {text}")
            pattern[-1] |= {"repeated": True, "text": None, "said": said}
        else:
            mark = _mark(text)
            block = {"path": path, "text": mark, "said": mark, "pages": 1}
            pattern.append(block | {"optional": False, "repeated": False})
    return pattern


def align(wrapper: list[dict], page: list[dict]) -> list[dict]:
    """The wrapper generalised so that it also fits the page."""
    matcher = SequenceMatcher(None, [b["path"] for b in wrapper], [b["path"] for b in page], autojunk=False)
    merged: list[dict] = []
    for kind, a, b, c, d in matcher.get_opcodes():
        if kind == "equal":
            for old, new in zip(wrapper[a:b], page[c:d]):
                merged.append(
                    {
                        "path": old["path"],
                        "text": old["text"] if old["text"] == new["text"] else None,
                        "optional": old["optional"] or new["optional"],
                        "repeated": old["repeated"] or new["repeated"],
                        "pages": old["pages"] + new["pages"],
                        "said": 0,
                    }
                )
        else:
            merged += [block | {"optional": True} for block in wrapper[a:b] + page[c:d]]
    return merged


def extend(wrapper: list[dict], page: list[dict]) -> list[dict]:
    """The wrapper generalised to the page's elements, whatever their texts.

    A page that the wrapper has all blocks for, in their order, adds none.
    """
    merged, at = [], 0
    for block in wrapper:
        if at < len(page) and page[at]["path"] == block["path"]:
            merged += align([block], [page[at]])
            at += 1
        else:
            merged.append(block | {"optional": True})
    return merged if at == len(page) else align(wrapper, page)


def infer_wrapper(pages: list[list[dict]]) -> list[dict]:
    """Align the distinct pages of a host one after the other."""
    distinct = list({json.dumps(p): p for p in pages}.values())
    wrapper = distinct[0] if distinct else []
    for page in distinct[1:]:
        wrapper = align(wrapper, page)
    return wrapper


def content_slots(wrapper: list[dict], paths: set[str]) -> dict[str, set[int]]:
    """The wrapper's blocks that can hold main text, of these paths of a page without its side matter.

    Each path comes with the fixed texts to leave out.
    """
    there = [b for b in wrapper if b["path"] in paths]
    slots: dict[str, set[int]] = {b["path"]: set() for b in there}
    for block in there:
        if block["text"] and block["pages"] >= MIN_AGREEING:
            slots[block["path"]].add(block["text"])
    return slots


def main_text(html: str, wrapper: list[dict]) -> str:
    """The text that the wrapper's content slots take from the page, joined by empty lines.

    Blocks unknown to the wrapper are slots.
    """
    blocks = text_blocks(html)
    known = {b["path"] for b in wrapper}
    own = [b for b in page_pattern(blocks) if b["path"] not in known]
    slots = content_slots(wrapper + own, {path for path, _ in blocks} - side_paths(blocks))
    filled: list[Block] = []
    follows = False
    for path, text in reversed(blocks):
        if path not in slots:
            continue
        heads = _in_main(path) and path.rpartition(">")[2].partition(".")[0] in HEADINGS
        # Articles of one host share subheadings; such a heading stays if what it heads does.
        if _mark(text) not in slots[path] or (heads and follows):
            filled.append((path, text))
            follows = True
        elif not heads:
            follows = False
    return "\n\n".join(text for _, text in _main_part(filled[::-1]))


def _mark(text: str) -> int:
    digest = blake2b(text.encode("utf-8", "replace"), digest_size=8).digest()
    return int.from_bytes(digest, "big", signed=True)


def _host(url: Column) -> Column:
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)
    return F.lower(F.coalesce(host, F.lit("")))


def _said_with(blocks: list[Block]) -> Iterator[tuple[str, int | None, int]]:
    """(path, text, story) for a page's blocks that are no side matter, and (path, None, story) for each path.

    The story is the longest other text, so copies of an article tell of one story.
    """
    side = side_paths(blocks)
    plain = {(path, text) for path, text in blocks if path not in side}
    longest = nlargest(2, {text for _, text in plain}, key=lambda text: (len(text), text))
    stories = [*map(_mark, longest), 0]
    for path, text in plain:
        yield path, _mark(text), stories[text == longest[0]]
    for path in {path for path, _ in plain}:
        yield path, None, stories[0]


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the texts of pages (host, html) stand with, and a wrapper per host and batch."""
    for batch in batches:
        rows: set[tuple] = set()
        wrappers: dict[str, list[dict]] = {}
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            blocks = text_blocks(html)
            rows.update((host, *said, None) for said in _said_with(blocks))
            page = [b | {"text": None, "said": 0} for b in page_pattern(blocks)]
            wrappers[host] = extend(wrappers[host], page) if host in wrappers else page
        for host, wrapper in wrappers.items():
            # Blocks of a single page are slots anyway.
            shared = [b | {"pages": 1} for b in wrapper if b["pages"] > 1]
            rows.add((host, None, None, None, json.dumps(shared)))
        columns = list(zip(*rows)) or [()] * 5
        types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], names=["host", "path", "text", "story", "wrapper"]
        )


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper per host from those of its batches, with the host's fixed texts as optional blocks."""
    for batch in batches:
        merged = []
        for wrappers, fixed in zip(batch.column("wrappers").to_pylist(), batch.column("fixed").to_pylist()):
            wrapper: list[dict] = []
            for part in wrappers:
                wrapper = extend(wrapper, json.loads(part)) if wrapper else json.loads(part)
            kind = {"said": 0, "optional": True, "repeated": False}
            merged.append(json.dumps(wrapper + [block | kind for block in fixed or []]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("host"), pa.array(merged, pa.string())], names=["host", "wrapper"]
        )


def host_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper per host (host, wrapper as JSON), from all pages with url and html.

    Texts are counted with partial aggregation and every batch sends one
    wrapper per host, so a host with most of the pages is no burden on one task.
    """
    hosts = pages.filter(F.col("html").isNotNull()).select(_host(F.col("url")).alias("host"), "html")
    scanned = hosts.mapInArrow(_scanned, "host string, path string, text long, story long, wrapper string")
    scanned = stored(scanned, "page-blocks")
    counts = scanned.filter("path is not null").groupBy("host", "path", "text")
    counts = stored(counts.agg(F.count_distinct("story").alias("pages")), "block-counts")
    every = counts.filter("text is null").select("host", "path", F.col("pages").alias("of"))
    in_main = F.col("path").rlike(r"(^|>)(article|main)([.>]|$)")
    share = F.when(in_main, MIN_SHARE_IN_MAIN).otherwise(MIN_SHARE)
    fixed = counts.filter((F.col("pages") >= MIN_AGREEING) & F.col("text").isNotNull()).join(every, ["host", "path"])
    fixed = fixed.filter(F.col("pages") >= share * F.col("of")).groupBy("host")
    fixed = fixed.agg(F.sort_array(F.collect_list(F.struct("path", "text", "pages"))).alias("fixed"))
    parts = scanned.filter("wrapper is not null").select("host", "wrapper").distinct()
    while True:
        most = parts.groupBy("host").count().agg(F.max("count")).first()[0] or 0
        if most <= MERGED_AT_ONCE:
            break
        # Wrappers of a large host are merged group by group, then those of the groups.
        group = F.pmod(F.xxhash64("wrapper"), F.lit(-(-2 * most // MERGED_AT_ONCE)))
        groups = parts.groupBy("host", group.alias("group")).agg(F.sort_array(F.collect_set("wrapper")).alias("wrappers"))
        groups = groups.select("host", "wrappers", F.lit(None).cast(FIXED).alias("fixed"))
        parts = stored(groups.mapInArrow(_merged, "host string, wrapper string").distinct(), "merged-wrappers")
    parts = parts.groupBy("host").agg(F.sort_array(F.collect_set("wrapper")).alias("wrappers"))
    return stored(parts.join(fixed, "host", "left").mapInArrow(_merged, "host string, wrapper string"), "wrappers")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page (page_id, url, html), row by row: page_id, url, text, n_chars.

    A null or empty page gives an empty text; a page without a usable url is
    read with the wrapper of all such pages. Other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wrappers: dict[str | None, list[dict]] = {None: []}
            texts = []
            for html, wrapper in zip(batch.column("html").to_pylist(), batch.column("wrapper").to_pylist()):
                if wrapper not in wrappers:
                    wrappers[wrapper] = json.loads(wrapper)
                texts.append(main_text(html or "", wrappers[wrapper]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("page_id"),
                    batch.column("url"),
                    pa.array(texts, pa.string()),
                    pa.array(map(len, texts), pa.int64()),
                ],
                names=["page_id", "url", "text", "n_chars"],
            )

    wrappers = maybe_broadcast(host_wrappers(pages))
    named = pages.select("page_id", "url", "html", _host(F.col("url")).alias("host"))
    return named.join(wrappers, "host", "left").select("page_id", "url", "html", "wrapper").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long"
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
