"""Notice search against patterns run over whole texts, and on odd texts."""

from __future__ import annotations

import random
import re

from carstar.llm.licenses import NOTICES, PHRASES, NoticeSearch, mark_notices, plain_words

# Made-up filler between notices.
FILLER = "ensed ander the lic version works mit freely cc bay public ż word 2 3 charge".split()


def garbled(text: str, edits: int, rng: random.Random) -> str:
    letters = list(text.lower())
    for _ in range(edits):
        at = rng.randrange(len(letters))
        letters[at : at + rng.choice([0, 1])] = rng.choice(["x", "", "q"])
    return "".join(letters)


def test_seeds_lose_no_match():
    search, rng = NoticeSearch(PHRASES + NOTICES), random.Random(5)
    found = 0
    for _ in range(400):
        parts = []
        for _ in range(3):
            parts += rng.choices(FILLER, k=rng.randrange(12))
            notice = rng.choice(search.notices)
            parts.append(garbled(notice.text, rng.randrange(notice.edits + 2), rng))
        words = plain_words(" ".join(parts))
        whole = {
            number
            for number, pattern in enumerate(search.patterns)
            for m in pattern.finditer(words)
            if sum(m.fuzzy_counts) <= search.notices[number].edits
        }
        assert {m.notice for m in search.matches(words)} == whole
        found += len(whole)
    assert found > 600


def test_notices_and_spans(spark):
    rows = [
        (1, "Intro. Released under the MIT License!", "x"),
        (2, "Żółć (Apache License, Version 2.0) cc-by-nc CC BY NC", "x"),
        (3, "Licenced undr the Apache Licence, version 2", "x"),
        (4, "licensed under CC BY ND; GNU General Public License version 3", "x"),
        (5, None, "x"), (6, "", "x"), (7, " \n--", "x"), (None, "word", None),
        (8, "Long " * 300_000 + "under the\nMIT license", "x"),
        (8, "under the mitlicense", "x"),
    ]
    marked, name = mark_notices(spark.createDataFrame(rows, "doc_id long, text string, license_notices string"))
    assert name != "license_notices"
    found = [(r["doc_id"], r["text"], r[name]) for r in marked.collect()]
    labels = [sorted({n["label"] for n in f["notices"]}) for _, _, f in found]
    assert labels == [["mit"], ["apache-2", "cc-by-nc"], ["apache-2"], ["gpl-3"], [], [], [], [], ["mit"], []]
    assert [f["n_words"] for _, _, f in found] == [6, 12, 7, 11, 0, 0, 0, 1, 300_004, 3]
    assert found[0][1][found[0][2]["notices"][0]["start"] :].startswith("Released under")
    exact = [n for n in found[1][2]["notices"] if n["exact"]]
    assert [(n["word"], n["word_end"]) for n in exact] == [(1, 5), (6, 9), (9, 12)]
    for _, text, f in found:
        for n in f["notices"]:
            assert len(re.findall(r"\w+", text[n["start"] : n["end"]])) == n["word_end"] - n["word"]


def test_no_documents(spark):
    marked, _ = mark_notices(spark.createDataFrame([], "doc_id long, text string"))
    assert marked.count() == 0
