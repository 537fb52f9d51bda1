"""Vectorised word rules and quality measures against plain regular expressions."""

import collections
import random
import re

import numpy as np
import pyarrow as pa

from carstar.llm import quality, words

WORD = re.compile("[^\x20\x09-\x0D]+")


def made_up_texts(seed: int, parts: list[str], count: int = 400, most: int = 120) -> list[str | None]:
    rng = random.Random(seed)
    return [None, "", " ", "a"] + ["".join(rng.choice(parts) for _ in range(rng.randrange(most))) for _ in range(count)]


def test_words_match_the_pattern_in_every_slab_size():
    texts = made_up_texts(1, ["ab", "C", "é", " ", "\t", "\n", "\x0b", "x" * 9])
    for size in (1, 50, 1 << 20):
        found = []
        for slab in words.slabs(pa.array(texts), size):
            w = words.find_words(slab, words.SPACED)
            for a, b in zip(w.of_text[:-1], w.of_text[1:], strict=True):
                found.append([bytes(slab.data[s:e]).decode() for s, e in zip(w.starts[a:b], w.ends[a:b], strict=True)])
        assert found == [WORD.findall(t or "") for t in texts]


def test_hashes_ignore_ascii_case_only():
    assert words.word_hash("Ab") == words.word_hash("aB") != words.word_hash("ba")
    assert words.word_hash("É") != words.word_hash("é")


def test_measures_match_a_plain_count():
    texts = made_up_texts(2, ["a ", "b ", "é", "\n", "#", "b", "\x0b", "\t", "A"])

    def plain(text):
        found = WORD.findall(text)
        windows = collections.Counter(tuple(found[i : i + 5]) for i in range(len(found) - 4))
        repeated = {j for i in range(len(found) - 4) if windows[tuple(found[i : i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)

    got = quality.measure_texts(pa.array(texts))
    assert list(zip(*(got[k].tolist() for k in quality.MEASURES[:5]), strict=True)) == [plain(t or "") for t in texts]


def test_accepted_cutoffs_keep_the_promised_share():
    """Over many draws, the true rejection rate exceeds the limit rarely enough."""
    rng, broken, cutoffs = np.random.default_rng(3), 0, np.round(0.1 * 1.15 ** np.arange(40), 4)
    for _ in range(300):
        ratio = rng.exponential(0.3, 1500)
        above = [int((ratio > c).sum()) for c in cutoffs]
        best = quality.accepted_cutoff(above, len(ratio), 0.02, 0.05)
        broken += best is not None and np.exp(-cutoffs[best] / 0.3) > 0.02
    assert broken <= 0.09 * 300


def test_a_few_hundred_labels_a_language_suffice_to_reject_junk(spark):
    """Made-up texts: every tenth is labelled bad and has a symbol after each word."""
    rows = [(i, (" | " if i % 10 == 0 else " ").join(f"word{i}x{j}" for j in range(30)), "abcd"[i % 4]) for i in range(1, 1200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(r[0], int(r[0] % 10 > 0)) for r in rows], "doc_id long, quality int")
    cutoffs = quality.fit_cutoffs(documents, labels)
    assert {r.doc_id for r in quality.keep_good_documents(documents, cutoffs).collect()} == {r[0] for r in rows if r[0] % 10}


def test_binomial_tail():
    assert abs(quality.binomial_tail(1, 3, 0.5) - 0.5) < 1e-12
    assert quality.binomial_tail(3, 3, 0.5) == 1.0


def test_without_labels_only_the_floor_rejects(spark):
    documents = spark.createDataFrame([(1, "w " * 9, "en"), (2, " ".join(f"w{i}" for i in range(20)), None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    cutoffs = quality.fit_cutoffs(documents, labels)
    assert cutoffs == {}
    assert [r.doc_id for r in quality.keep_good_documents(documents, cutoffs).collect()] == [2]
