"""Finds and removes passages of test items in training documents.

Text and items are compared as lower-cased alphanumeric words. All items go into one
generalised suffix automaton, a graph that spells every run of words of any item. A document's
words stream through it; at each word the automaton knows the longest run ending there that
some item contains. A run of ``window`` words is a leak, and so is an item shorter than that
when it occurs as a whole.

Most words of most documents cannot be part of a leak. Only stretches whose every pair of
neighbouring words occurs in an item, and which are long enough, enter the automaton; this
skips nothing that could match.

The automaton has to fit into every Python worker, so items are taken in blocks of
``block_words`` words. Each block is one more pass over the documents, which are checkpointed
between passes; a block is never larger, however many items there are.

Null and empty texts have no words and no hits, and an item without words never matches. Items
that share an id count as one item; a null id marks words but names no item. Without items, no
document has hits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carstar.llm.frames import spare_name
from carstar.llm.words import ALPHANUMERIC, Slab, Words, find_words, slabs, window_hashes
from carstar.session import checkpoint_dir
from carstar.sources.tables import read_table

WINDOW = 10
BLOCK_WORDS = 500_000


class ItemAutomaton:
    """Generalised suffix automaton over the words of a block of items."""

    def __init__(self, items: Iterable[tuple[str | None, np.ndarray]], window: int = WINDOW):
        """``items``: id and word hashes of each."""
        items = [(name, hashes) for name, hashes in items if len(hashes)]
        self.window = window
        self.shortest = min((min(len(h), window) for _, h in items), default=0)
        self.words = np.unique(np.concatenate([h for _, h in items])) if items else np.zeros(0, np.uint64)
        pairs = [window_hashes(h, 2) for _, h in items]
        self.pairs = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.uint64)
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        coded = [(name, np.searchsorted(self.words, h).tolist()) for name, h in items]
        for _, codes in coded:
            last = 0
            for code in codes:
                last = self._extend(last, code)
        #: Items by the state that holds one of their windows, and by window length.
        self.ending: dict[int, dict[int, set[str | None]]] = {}
        for name, codes in coded:
            size = min(len(codes), window)
            state = length = 0
            for at, code in enumerate(codes, 1):
                state, length = self.step(state, length, code)
                if at >= size:
                    self.ending.setdefault(self._holding(state, size), {}).setdefault(size, set()).add(name)

    def _add(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, parent: int, code: int) -> int:
        """The state for ``parent``'s longest run plus ``code``, cut out of a longer one if need be."""
        child = self.next[parent][code]
        if self.length[child] == self.length[parent] + 1:
            return child
        copy = self._add(self.length[parent] + 1, self.link[child], dict(self.next[child]))
        self.link[child] = copy
        while parent >= 0 and self.next[parent].get(code) == child:
            self.next[parent][code] = copy
            parent = self.link[parent]
        return copy

    def _extend(self, last: int, code: int) -> int:
        if code in self.next[last]:
            return self._split(last, code)
        new = self._add(self.length[last] + 1, 0, {})
        while last >= 0 and code not in self.next[last]:
            self.next[last][code] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, code)
        return new

    def _holding(self, state: int, size: int) -> int:
        """The state that holds the last ``size`` words of ``state``'s runs."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def step(self, state: int, length: int, code: int) -> tuple[int, int]:
        """State and length of the longest matching run after one more word."""
        while state and code not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        if code in self.next[state]:
            return self.next[state][code], length + 1
        return 0, 0

    def matches(self, hashes: np.ndarray) -> Iterator[tuple[int, int, set[str | None]]]:
        """Start, end and items of each window that occurs in a run of known words."""
        state = length = 0
        for end, code in enumerate(np.searchsorted(self.words, hashes).tolist(), 1):
            state, length = self.step(state, length, code)
            at, known = state, length
            while at > 0:
                for size, names in self.ending.get(at, {}).items():
                    if size <= known:
                        yield end - size, end, names
                at = self.link[at]
                known = self.length[at]

    def stretches(self, words: Words, texts: np.ndarray) -> Iterator[tuple[int, int]]:
        """Word ranges in which every neighbouring pair occurs in an item, if long enough."""
        n = len(words.hashes)
        if not n or not len(self.words):
            return
        joined = np.zeros(n, bool)  # word i continues the stretch of word i - 1
        joined[1:] = _contains(self.pairs, window_hashes(words.hashes, 2)) & (texts[1:] == texts[:-1])
        starts = np.flatnonzero(~joined)
        ends = np.append(starts[1:], n)
        long_enough = ends - starts >= self.shortest
        for start, end in zip(starts[long_enough].tolist(), ends[long_enough].tolist(), strict=True):
            if end - start > 1 or _contains(self.words, words.hashes[start:end])[0]:
                yield start, end


def _contains(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _item_blocks(items: DataFrame, window: int, block_words: int) -> Iterator[ItemAutomaton]:
    """Automata over the items, each of ``block_words`` words or a single longer item."""
    block, size = [], 0
    for row in items.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator():
        (slab,) = slabs(pa.array([row[1]]))
        hashes = find_words(slab, ALPHANUMERIC).hashes
        if block and size + len(hashes) > block_words:
            yield ItemAutomaton(block, window)
            block, size = [], 0
        block.append((row[0], hashes))
        size += len(hashes)
    yield ItemAutomaton(block, window)


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching ranges joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def mark_leaks(
    documents: DataFrame, items: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS
) -> tuple[DataFrame, str]:
    """``documents`` with one more column, and that column's name.

    It is a struct: ``n_words``, ``n_hit`` (words inside leaks), ``items`` (ids of the items
    that leak) and ``spans`` (start and end of each leaking passage, as word positions and as
    byte offsets into the text).
    """
    name = spare_name(documents, "leaks")
    return _marked(documents, items, name, window, block_words), name


def _marked(documents: DataFrame, items: DataFrame, name: str, window: int, block_words: int, finish=None) -> DataFrame:
    """``documents`` with their leaks in column ``name``.

    ``finish`` takes the marked batches and returns batches with the columns of ``documents``. It
    runs in the same Python workers as the last pass, so a task never needs two of them.
    """
    span = "struct<word: long, word_end: long, byte: long, byte_end: long>"
    marked = documents.withColumn(
        name, F.expr(f"cast(null as struct<n_words: long, n_hit: long, items: array<string>, spans: array<{span}>>)")
    )
    blocks = _item_blocks(items, window, block_words)
    automaton = next(blocks)
    while automaton is not None:
        following = next(blocks, None)
        mark = _marker(documents.sparkSession.sparkContext.broadcast(automaton), name)
        if following is not None:
            checkpoint_dir(documents.sparkSession)
            marked = marked.mapInArrow(mark, marked.schema).checkpoint()
        elif finish is None:
            marked = marked.mapInArrow(mark, marked.schema)
        else:
            marked = marked.mapInArrow(lambda batches, mark=mark: finish(mark(batches)), documents.schema)
        automaton = following
    return marked


def _marker(shared, name: str):
    def mark_slab(automaton: ItemAutomaton, slab: Slab, before: list[dict | None]) -> list[dict]:
        words = find_words(slab, ALPHANUMERIC)
        n_words = np.diff(words.of_text)
        texts = np.repeat(np.arange(len(slab)), n_words)
        spans: dict[int, list[tuple[int, int]]] = {}
        items: dict[int, set[str]] = {}
        for start, end in automaton.stretches(words, texts):
            text = int(texts[start])
            for low, high, names in automaton.matches(words.hashes[start:end]):
                spans.setdefault(text, []).append((start + low, start + high))
                items.setdefault(text, set()).update(x for x in names if x is not None)
        out = []
        for text, n in enumerate(n_words.tolist()):
            old = before[slab.first + text] or {"items": [], "spans": []}
            first, at = int(words.of_text[text]), int(slab.bounds[text])
            found = spans.get(text, []) + [(first + s["word"], first + s["word_end"]) for s in old["spans"]]
            joined = _merged(found)
            out.append({
                "n_words": n,
                "n_hit": sum(b - a for a, b in joined),
                "items": sorted(items.get(text, set()) | set(old["items"])),
                "spans": [
                    {"word": a - first, "word_end": b - first, "byte": int(words.starts[a]) - at, "byte_end": int(words.ends[b - 1]) - at}
                    for a, b in joined
                ],
            })
        return out

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in batches:
            before = batch[name].to_pylist() if batch[name].null_count < len(batch) else [None] * len(batch)
            rows = [row for slab in slabs(batch["text"]) for row in mark_slab(automaton, slab, before)]
            at = batch.schema.get_field_index(name)
            yield batch.set_column(at, batch.schema.field(at), pa.array(rows, batch.schema.field(at).type))

    return mark


def remove_leaks(
    documents: DataFrame, items: DataFrame, window: int = WINDOW, max_coverage: float = 0.5, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """``documents`` without leaking passages, and without those that consist of them.

    A document of which more than ``max_coverage`` of the words leak is dropped; from others
    the passages are cut out. Texts without leaks stay as they are, byte for byte.
    """
    name = spare_name(documents, "leaks")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaks, texts = batch[name].to_pylist(), batch["text"].to_pylist()
            for row, leak in enumerate(leaks):
                if leak["spans"]:
                    data = texts[row].encode()
                    edges = [0, *(x for s in leak["spans"] for x in (s["byte"], s["byte_end"])), len(data)]
                    texts[row] = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()
            at = batch.schema.get_field_index("text")
            clean = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type)).drop_columns([name])
            yield clean.filter(pa.array([leak["n_hit"] <= max_coverage * leak["n_words"] for leak in leaks], pa.bool_()))

    return _marked(documents, items, name, window, block_words, cut)


def leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside passages of test items, and a digest of the items."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked, name = mark_leaks(documents, read_table(spark, data_dir, "benchmark"))
    leaks = F.col(name)
    return marked.select(
        "doc_id",
        leaks["n_words"].alias("n_words"),
        leaks["n_hit"].alias("n_hit"),
        F.size(leaks["items"]).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort(leaks["items"])), 256).alias("items_sha256"),
        (leaks["n_hit"] > 0).alias("contaminated"),
    )
