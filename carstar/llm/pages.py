"""Main text of web pages, found with wrappers inferred from the pages of the same host.

Pages of a host come from a few templates. Each page is reduced to a stream of text slots, each with
the containers around it. The streams of a host are aligned one after the other. Where they agree, the
text belongs to the template. Where texts differ, the slot becomes a field, repeated if there are
several. What only one page has becomes optional. The result is a union-free regular expression that
fits every page of the host, its wrapper.

The wrapper decides about parts whose tags and names tell nothing. A container with nothing but
template text, such as a menu or a legal line, is left out; one with a field is kept whole, so an
article never loses a passage that other pages share. Repeated containers with several kinds of fields
and no headings are lists of records, such as reader comments, and are left out too.

Tags for menus, footers, sidebars, forms and the like count on every page, and so do names of parts as
far as they are known. If a page has an article, only slots inside it count. No rule may empty a page:
names give way if nothing else is left, then the wrapper. An article that a host shows on all its pages
without an article tag, beside other text that varies, is taken for template text.

Wrappers are merged like sums: first within each task, then between tasks, so a host with very many
pages is never read by one task. Null and empty pages have no text. Pages without a host share one
wrapper. Unclosed paragraphs end with the next block, other unclosed tags with their container. Very
long pages are read whole; a page has to fit into a task's memory.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carstar.llm.urls import host_and_path
from carstar.operators.ranking import join_counted
from carstar.session import checkpoint_dir
from carstar.sources.tables import read_table

_ATTRIBUTES = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+"""
_TOKEN = re.compile(
    rf"<!--(?:.*?-->|.*)|<(script|style|noscript|template|svg|iframe|textarea|title)\b{_ATTRIBUTES}>(?:.*?</\1\s*>|.*)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Tags inside a line of text; they separate nothing.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Tags that end a block of text but hold no template parts.
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre hr table tbody thead tfoot tr td th caption figure figcaption address".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Blocks that end where the next one of their kind starts.
UNCLOSED = frozenset("li dt dd td th tr".split())
VOID = frozenset("area base col embed img input link meta param source track".split())
BOILERPLATE_TAGS = frozenset("head nav header footer aside form button select dialog menu".split())
#: Words in a class, id or role that mark a part as something else than the article.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer"
    " header login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related"
    " search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Those whose parts often hold articles of their own, which are never the page's.
OTHER_ARTICLES = frozenset("ad ads advert advertisement adverts comment comments disqus promo promoted related sponsor sponsored".split())
#: Words that may stand beside boilerplate words in a name, as in ``site-footer``. With any other word, as in
#: ``has-sidebar`` or ``post-header``, the name says something else.
LAYOUT_WORDS = frozenset("area bar block bottom box container global inner item left links list main primary right secondary section site top wrap wrapper".split())
ARTICLE_TAGS = frozenset(["article", "main"])

#: Pages per task when wrappers are handed to the pages of a host.
PAGES_PER_TASK = 100_000
#: Tasks that share the merging of one host's wrappers.
MERGERS = 32
#: Wrappers that a task holds before it passes them on.
HELD_WRAPPERS = 10_000


class Block(NamedTuple):
    """A block of text. ``place``: the containers around it, outermost first, where ``+`` marks one that
    follows an equal one. ``tag``: its own tag. ``part``: the number of its innermost container."""

    place: str
    tag: str
    part: int
    text: str


class Slot(NamedTuple):
    """A text slot of a wrapper. ``text``: a hash of place and text, 0 for a field. ``page``: a hash of the
    only page it was found on, 0 if different pages agree on it."""

    place: str
    text: int
    page: int


def text_blocks(page: str) -> Iterator[Block]:
    """All blocks of text on a page, in order."""
    stack: list[tuple[str, int, set[str]]] = [("", 0, set())]  # place element, number, and elements seen inside
    parts, own, at = 0, "", 0
    block: list[str] = []

    def finished() -> Iterator[Block]:
        text = " ".join(html.unescape("".join(block)).split())
        block.clear()
        if text:
            yield Block(" ".join(element for element, *_ in stack[1:]), own, stack[-1][1], text)

    for token in _TOKEN.finditer(page):
        block.append(page[at : token.start()])
        at = token.end()
        closing, tag = token[2], (token[3] or "").lower()
        if not tag or tag in INLINE:
            continue
        if tag == "br":
            block.append(" ")
            continue
        yield from finished()
        own = tag if tag in BLOCKS and not closing else ""
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if _tag(stack[depth][0]) == tag:
                    del stack[depth:]
                    break
            continue
        top = _tag(stack[-1][0])
        if top == "p" or (top == tag and tag in UNCLOSED):
            stack.pop()
        names = _names(token[4])
        if (tag not in BLOCKS or any(map(_is_boilerplate, names))) and tag not in VOID and not token[4].endswith("/"):
            element = ".".join([tag, *sorted(names)])
            parts += 1
            again = element in stack[-1][2]
            stack[-1][2].add(element)
            stack.append((f"{element}.+" if again else element, parts, set()))
    block.append(page[at:])
    yield from finished()


def _tag(element: str) -> str:
    return element.partition(".")[0]


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=7).digest(), "big") + 1


def _text_hash(block: Block) -> int:
    return _hash(f"{block.place.replace('.+', '')}|{block.tag}|{block.text}")


def _names(attributes: str) -> set[str]:
    """Whole names, with a hyphen between their words."""
    names = (re.sub(r"[^a-z0-9]+", "-", name).strip("-") for found in _NAMES.findall(attributes) for name in "".join(found).lower().split())
    return {name for name in names if name}


@lru_cache(1 << 14)
def _is_boilerplate(name: str) -> bool:
    words = set(name.split("-"))
    return bool(words & BOILERPLATE_WORDS) and words <= BOILERPLATE_WORDS | LAYOUT_WORDS


def page_stream(page: str) -> list[Slot]:
    """The wrapper of a single page: every slot has its own text."""
    found = [(f"{block.place}|{block.tag}", _text_hash(block)) for block in text_blocks(page)]
    name = _hash(str([text for _, text in found]))
    return [Slot(place, text, name) for place, text in found]


def fold_repeats(slots: list, longest: int = 8) -> list:
    """Neighbouring equal groups of up to ``longest`` slots become one, the shortest first."""
    for size in range(1, longest + 1):
        out: list = []
        for slot in slots:
            out.append(slot)
            if len(out) >= 2 * size and out[-size:] == out[-2 * size : -size]:
                del out[-size:]
        slots = out
    return slots


def align(wrapper: list[Slot], other: list[Slot]) -> list[Slot]:
    """The wrapper, generalised so that it fits the pages of ``other`` too.

    Between slots on which both agree, places that both have become fields, and what only one has
    becomes optional.
    """
    merged: list[Slot] = []
    left, right = ([slot.text or slot.place for slot in slots] for slots in (wrapper, other))
    for kind, a, b, c, d in SequenceMatcher(None, left, right, autojunk=False).get_opcodes():
        if kind == "equal":
            merged += [x if x.page == y.page else x._replace(page=0) for x, y in zip(wrapper[a:b], other[c:d], strict=True)]
        else:
            both = {slot.place for slot in wrapper[a:b]} & {slot.place for slot in other[c:d]}
            merged += [Slot(slot.place, 0, 0) if slot.place in both else slot for slot in wrapper[a:b] + other[c:d]]
    return fold_repeats(merged)


def template_texts(wrapper: list[Slot]) -> set[int]:
    """Hashes of the texts that different pages have in common, where no page has another."""
    return {slot.text for slot in wrapper if slot.text and not slot.page}


def record_lists(wrapper: list[Slot]) -> set[str]:
    """Places of repeated containers that hold several kinds of fields and no headings."""
    kinds: dict[str, set[str]] = {}
    for slot in wrapper:
        if slot.text and not slot.page:
            continue
        place, _, tag = slot.place.rpartition("|")
        elements = place.split(" ")
        for i, element in enumerate(elements, 1):
            if element.endswith(".+") and _tag(element) != "section":
                kinds.setdefault(" ".join(elements[:i]).replace(".+", ""), set()).add(tag if tag in HEADINGS else f"{' '.join(elements[i:])}|{tag}")
    return {place for place, found in kinds.items() if len(found) > 1 and not found & HEADINGS}


@lru_cache(1 << 14)
def place_kind(place: str) -> str | None:
    """What the text of a place is.

    ``article``: inside an article. ``held``: inside an article, but a part around that article is
    named like a sidebar or the like. ``open``: no article is around it. ``named``: its names say that it
    is something else. None: its tags say so.
    """
    parts = [part.split(".") for part in place.split(" ") if part]
    parts = parts[max((i for i, (tag, *_) in enumerate(parts) if tag == "main"), default=0) :]  # what holds the main part is no sidebar
    tagged = [i for i, (tag, *_) in enumerate(parts) if tag in ARTICLE_TAGS]
    named = [i for i, (tag, *names) in enumerate(parts) if tag not in ("html", "body") and {"main", "article"} & {w for name in names for w in name.split("-")}]
    inside = tagged or named
    article = inside[0] if inside else 0
    marked = [
        i for i, (tag, *names) in enumerate(parts)
        if any(map(_is_boilerplate, names)) and tag not in ("html", "body", "main") and not (tag == "article" and i == article)
    ]
    if any(tag in BOILERPLATE_TAGS and not _in_article(parts, i) for i, (tag, *_) in enumerate(parts)):
        return None
    if any(i >= article or OTHER_ARTICLES & {w for name in parts[i][1:] for w in name.split("-")} for i in marked):
        return "named"
    return "held" if marked else "article" if inside else "open"


def article_text(page: str, template: Iterable[int] = (), lists: Iterable[str] = ()) -> str:
    """The page's article. ``template`` and ``lists`` come from the wrapper of its host."""
    template, lists = set(template), tuple(f"{place} " for place in lists)
    blocks = [(place_kind(block.place), block) for block in text_blocks(page)]
    varying = {block.part for _, block in blocks if _text_hash(block) not in template}
    found: dict[tuple[str | None, bool], list[str]] = {}
    for kind, block in blocks:
        own = block.part in varying and not (lists and f"{block.place.replace('.+', '')} ".startswith(lists))
        for strict in {own, False}:
            found.setdefault((kind, strict), []).append(block.text)
    order = [("article", True), ("article", False), ("held", True), ("open", True), ("named", True), ("held", False), ("open", False)]
    return "\n\n".join(next((found[key] for key in order if key in found), []))


def _in_article(parts: list[list[str]], at: int) -> bool:
    """Whether a header stands inside an article, where it holds the headline."""
    return parts[at][0] == "header" and any(part[0] == "article" for part in parts[:at])


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Per ``host``: its number of ``pages``, ``template`` texts and ``lists`` of records."""
    schema = "host string, wrapper string, pages long"

    def rows(wrappers: dict[str, tuple[list[Slot], int]]) -> pa.RecordBatch:
        columns = list(wrappers), [json.dumps(wrapper) for wrapper, _ in wrappers.values()], [n for _, n in wrappers.values()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)], names=["host", "wrapper", "pages"])

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, tuple[list[Slot], int]] = {}
        for batch in batches:
            for host, page in zip(batch["host"].to_pylist(), batch["html"], strict=True):
                stream = page_stream(page.as_py() or "")
                wrapper, n = wrappers.get(host, (stream, 0))
                wrappers[host] = align(wrapper, stream), n + 1
            if len(wrappers) > HELD_WRAPPERS:
                yield rows(wrappers)
                wrappers = {}
        yield rows(wrappers)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: dict[str, tuple[list[Slot], int]] = {}
        for batch in batches:
            for host, text, n in zip(*(batch[c].to_pylist() for c in ("host", "wrapper", "pages")), strict=True):
                if current and host not in current:
                    yield rows(current)
                    current = {}
                other = [Slot(*slot) for slot in json.loads(text)]
                wrapper, before = current.get(host, (other, 0))
                current[host] = align(wrapper, other), before + n
        yield rows(current)

    def conclude(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wrappers = [[Slot(*slot) for slot in json.loads(text)] for text in batch["wrapper"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["host"], batch["pages"], pa.array([sorted(template_texts(w)) for w in wrappers], pa.list_(pa.int64())), pa.array([sorted(record_lists(w)) for w in wrappers], pa.list_(pa.string()))],
                names=["host", "pages", "template", "lists"],
            )

    merged = pages.select("host", "html").mapInArrow(infer, schema)
    for keys in (["host", F.pmod(F.xxhash64("wrapper"), F.lit(MERGERS))], ["host"]):
        merged = merged.repartition(*keys).sortWithinPartitions("host", "wrapper").mapInArrow(merge, schema)
    return merged.mapInArrow(conclude, "host string, pages long, template array<long>, lists array<string>")


def extract_articles(pages: DataFrame) -> DataFrame:
    """Per row: ``page_id``, ``url`` and ``text``, the article's blocks joined by blank lines."""
    checkpoint_dir(pages.sparkSession)
    hosted = pages.select("page_id", "url", "html", host_and_path(F.col("url"))[0].alias("host"))
    wrapped = join_counted(hosted, infer_wrappers(hosted).checkpoint(), ["host"], "pages", PAGES_PER_TASK)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [article_text(page.as_py() or "", template.as_py(), lists.as_py()) for page, template, lists in zip(batch["html"], batch["template"], batch["lists"], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return wrapped.select(F.col("page_id").cast("long"), "url", "html", "template", "lists").mapInArrow(extract, "page_id long, url string, text string")


def article_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    return extract_articles(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
