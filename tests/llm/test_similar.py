"""The similarity join against comparing all pairs, on made-up near copies."""

import collections
import random
import re

from pyspark.sql import functions as F

from carstar.llm import similar
from carstar.llm.components import connected_components

WORD = re.compile("[^\x20\x09-\x0D]+")


def shingles(text):
    found = WORD.findall((text or "").lower())
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def all_pairs(documents):
    sets = {i: shingles(t) for i, t in documents}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in sets}


def near_copies(seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    documents = [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "ONE")]
    common = "a very common line that many of the documents share".split()
    for _ in range(120):
        base = common * (rng.random() < 0.4) + [rng.choice(words) for _ in range(rng.choice([1, 5, 7, 8, 9, 10, 12, 16, 25, 60, 300]))]
        for _ in range(rng.choice([1, 2, 3, 9])):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(copy) // 25 + 1)):
                at = rng.randrange(len(copy))
                copy[at : at + rng.randrange(2)] = [rng.choice(words)]
            documents.append((10 + 7 * len(documents), " ".join(copy)))
    return documents


def test_components_match_all_pairs(spark):
    documents = near_copies(4)
    table = spark.createDataFrame(documents, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_components(table).collect()}
    assert got == all_pairs(documents)


def test_large_sets_are_told_apart_by_their_parity(spark):
    """Made-up long texts: near ones link as all pairs say, and of half-equal ones no text is compared."""
    rng = random.Random(8)
    documents = []
    for size in (900, 1030, 1900, 2060, 2600, 4100):
        base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        for changes in (0, 1, size // 60, size // 40, size // 33, size // 25, size // 8):
            copy = list(base)
            for at in rng.sample(range(size), changes):
                copy[at] = f"x{rng.randrange(10**6)}"
            documents.append((len(documents), " ".join(copy[: size - rng.randrange(size // 20)])))
    table = spark.createDataFrame(documents, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_components(table).collect()}
    assert got == all_pairs(documents)

    described = similar._describe(table).where("set_id is not null")
    sets = described.select("set_id", "doc_id", F.col("n_shingles").alias("size"), "wide")
    of_doc = {r.doc_id: r.set_id for r in sets.collect()}
    last = len(documents) - 7  # the first copy of the largest text
    pairs = [(of_doc[last], of_doc[last + k]) for k in (1, 2, 6)]
    compared = similar._compared(table, sets, spark.createDataFrame(pairs, "head long, other long"))
    assert {(r.head, r.other): r.linked for r in compared.collect()} == {pairs[0]: True, pairs[1]: True}


def test_one_row_of_each_component_stays(spark):
    same = " ".join(f"w{i}" for i in range(30))
    rows = [(5, same, "x"), (3, same, "x"), (3, same, "x"), (7, "other words", "x"), (None, same, "x"), (8, None, "x"), (9, None, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, text_hash string")
    kept = similar.keep_one_of_each(table)
    assert kept.columns == table.columns
    assert collections.Counter(r.doc_id for r in kept.collect()) == {3: 1, 7: 1, None: 1, 8: 1, 9: 1}


def test_empty_table(spark):
    assert similar.similar_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 200), (200, 100), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 200: 100}
