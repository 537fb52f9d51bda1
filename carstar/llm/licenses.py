"""Finds short license notices in texts, also where a few letters differ.

Texts and notices are compared as lower-cased alphanumeric words with one space between them. A
notice may differ from the text by a number of edits that depends on its length. If it is cut into
one piece more than that, at least one piece is in the text unchanged (the pigeonhole principle).
So one pass over a text looks for the pieces of all notices, and only the places around a piece are
compared with its notice, by a regular expression that allows the edits. Words in capitals and
numbers tell licenses apart and allow none.

Null and empty texts have no words and no notices. Long texts are searched as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carstar.llm.frames import spare_name
from carstar.llm.words import ALPHANUMERIC
from carstar.sources.tables import read_table

#: Characters of a notice for each edit that it may differ by.
CHARACTERS_PER_EDIT = 9

_WORDS_ONLY = bytes(b + 32 if 0x41 <= b <= 0x5A else b if ALPHANUMERIC[b] else 0x20 for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _fixed(word: str) -> bool:
    return word == word.upper()


@dataclass(frozen=True)
class Notice:
    """A notice and the license it names; ``exact`` ones may not differ at all."""

    label: str
    text: str
    exact: bool = False
    edits: int = field(init=False)

    def __post_init__(self):
        open_to_edits = sum(len(w) for w in self.text.split() if not _fixed(w))
        object.__setattr__(self, "edits", 0 if self.exact else open_to_edits // CHARACTERS_PER_EDIT)

    def pieces(self) -> Iterator[tuple[int, str]]:
        """Places and texts of ``edits + 1`` pieces that together make up the notice."""
        text = self.text.lower()
        edges = [len(text) * k // (self.edits + 1) for k in range(self.edits + 2)]
        return ((a, text[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True))

    def pattern(self) -> regex.Pattern:
        """Matches whole words that differ from the notice by at most ``edits`` edits in each open stretch."""
        parts, words = [], self.text.split(" ")
        for k, word in enumerate(words):
            space = " " if k else ""
            if self.exact or _fixed(word):
                parts.append(("", space + word.lower()))
            elif parts and parts[-1][0]:
                parts[-1] = ("open", parts[-1][1] + space + word)
            else:
                parts.append(("open", space + word))
        body = "".join(f"(?:{text}){{e<={self.edits}}}" if kind else text for kind, text in parts)
        return regex.compile(f"(?b)(?<![^ ]){body}(?![^ ])")


#: Phrases that name a license wherever their words stand together.
PHRASES = (
    Notice("mit", "under the mit license", exact=True),
    Notice("apache-2", "apache license version 2", exact=True),
    Notice("cc-by-nc", "cc by nc", exact=True),
)

#: Usual notices of well-known licenses.
NOTICES = (
    Notice("mit", "released under the MIT license"),
    Notice("mit", "licensed under the MIT license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    Notice("apache-2", "licensed under the APACHE license version 2"),
    Notice("cc-by-nc", "licensed under CC BY NC"),
    Notice("cc-by-nc", "creative commons attribution NONCOMMERCIAL"),
    Notice("cc-by-sa", "licensed under CC BY SA"),
    Notice("cc-by-sa", "creative commons attribution SHAREALIKE"),
    Notice("gpl-2", "GNU GENERAL public license version 2"),
    Notice("gpl-3", "GNU GENERAL public license version 3"),
    Notice("lgpl", "GNU LESSER general public license"),
    Notice("agpl-3", "GNU AFFERO general public license"),
    Notice("mpl-2", "MOZILLA public license version 2"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification"),
)


@dataclass(frozen=True)
class Match:
    """A notice found in a text: characters of the plain words, and edits."""

    notice: int
    start: int
    end: int
    edits: int


class NoticeSearch:
    """Searches plain words for all of the given notices at once."""

    def __init__(self, notices: Sequence[Notice]):
        self.notices = notices
        self.patterns = [n.pattern() for n in notices]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, notice in enumerate(notices):
            for place, piece in notice.pieces():
                pieces.setdefault(piece, []).append((number, place))
        self.seeds = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.seeds.add_word(piece, (len(piece), owners))
        self.seeds.make_automaton()

    def candidates(self, words: str) -> dict[int, list[tuple[int, int]]]:
        """Per notice, the stretches of ``words`` that it may be in: whole words, in order, apart from each other."""
        found: dict[int, list[tuple[int, int]]] = {}
        for last, (length, owners) in self.seeds.iter(words):
            for number, place in owners:
                notice = self.notices[number]
                start = last + 1 - length - place - notice.edits
                end = start + len(notice.text) + 2 * notice.edits
                start = words.rfind(" ", 0, max(start, 0)) + 1
                end = words.find(" ", max(end, 0))
                found.setdefault(number, []).append((start, len(words) if end < 0 else end))
        for number, spans in found.items():
            joined: list[tuple[int, int]] = []
            for start, end in sorted(spans):
                if joined and start <= joined[-1][1]:
                    joined[-1] = joined[-1][0], max(end, joined[-1][1])
                else:
                    joined.append((start, end))
            found[number] = joined
        return found

    def matches(self, words: str) -> list[Match]:
        """Every notice in ``words``, ordered by place."""
        found = []
        for number, spans in self.candidates(words).items():
            for start, end in spans:
                for match in self.patterns[number].finditer(words[start:end]):
                    edits = sum(match.fuzzy_counts)
                    if edits <= self.notices[number].edits:
                        found.append(Match(number, start + match.start(), start + match.end(), edits))
        return sorted(found, key=lambda m: (m.start, m.end, m.notice))


def plain_words(text: str | None) -> str:
    """The words of a text, A-Z lower-cased, with one space between them."""
    return b" ".join((text or "").encode().translate(_WORDS_ONLY).split()).decode()


NOTICE_TYPE = "struct<label: string, exact: boolean, edits: int, similarity: double, word: long, word_end: long, start: long, end: long>"


def mark_notices(documents: DataFrame, notices: Sequence[Notice] = PHRASES + NOTICES) -> tuple[DataFrame, str]:
    """``documents`` with one more column, and that column's name.

    It is a struct: ``n_words``, and ``notices``, an array with a struct for each place where a
    notice stands: its label, whether it came from an exact phrase, its edits, its similarity
    (1 without edits), the range of words from 0, and the range of characters in the text.
    """
    name = spare_name(documents, "license_notices")
    kind = f"struct<n_words: long, notices: array<{NOTICE_TYPE}>>"
    marked = documents.withColumn(name, F.expr(f"cast(null as {kind})"))

    def describe(search: NoticeSearch, text: str | None) -> dict:
        words = plain_words(text)
        matches = search.matches(words)
        rows, places = [], []
        if matches:
            places = [m.span() for m in _WORD.finditer(text)]
        for match in matches:
            notice = search.notices[match.notice]
            first = words.count(" ", 0, match.start)
            last = first + words.count(" ", match.start, match.end)
            rows.append({
                "label": notice.label, "exact": notice.exact, "edits": match.edits, "similarity": 1 - match.edits / len(notice.text),
                "word": first, "word_end": last + 1, "start": places[first][0], "end": places[last][1],
            })
        return {"n_words": words.count(" ") + 1 if words else 0, "notices": rows}

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = NoticeSearch(notices)
        for batch in batches:
            rows = [describe(search, text.as_py()) for text in batch["text"]]
            at = batch.schema.get_field_index(name)
            yield batch.set_column(at, batch.schema.field(at), pa.array(rows, batch.schema.field(at).type))

    return marked.mapInArrow(mark, marked.schema), name


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, places of exact phrases, and the licenses that its notices name.

    ``score`` is the similarity of the closest notice, 0 without one.
    """
    marked, name = mark_notices(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    notices = F.col(name)["notices"]
    phrases = F.filter(notices, lambda n: n["exact"])
    starts = F.transform(phrases, lambda n: n["word"])

    def labels(found):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda n: n["label"]))), ",")

    return marked.select(
        "doc_id",
        F.col(name)["n_words"].alias("n_words"),
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(notices).alias("labels"),
        F.coalesce(F.array_max(F.transform(notices, lambda n: n["similarity"])), F.lit(0.0)).alias("score"),
    )
