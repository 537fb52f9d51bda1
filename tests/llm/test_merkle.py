"""Hash trees against a plain level-by-level version, on small and odd documents."""

from __future__ import annotations

from hashlib import sha256

import pytest

from carstar.llm import merkle
from carstar.llm.merkle import folded_root, hash_trees, leaf_digest, manifest, proof_digest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string"


def sha(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_leaf(row) -> str:
    doc_id, text, lang, source, n_chars, _ = row
    values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)]
    return sha("".join(values))


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf the digests beside its path."""
    nodes, proofs, owners = leaves, [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        above, above_owners = [], []
        for at in range(0, len(nodes), 2):
            pair = nodes[at : at + 2]
            if len(pair) == 2:
                for mine, other in ((at, at + 1), (at + 1, at)):
                    for leaf in owners[mine]:
                        proofs[leaf].append(nodes[other])
            above.append(sha("".join(pair)))
            above_owners.append(sum(owners[at : at + 2], []))
        nodes, owners = above, above_owners
    return nodes[0], proofs


def plain_manifest(rows) -> dict:
    by_lang: dict = {}
    for row in rows:
        by_lang.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, plain_leaf(row)))
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: plain_tree([leaf for *_, leaf in sorted(by_lang[lang])]) for lang in langs}
    root, above = plain_tree([trees[lang][0] for lang in langs])
    out = []
    for lang, more in zip(langs, above, strict=True):
        subroot, proofs = trees[lang]
        out += [(leaf, subroot, root, sha("".join(proof + more))) for (*_, leaf), proof in zip(sorted(by_lang[lang]), proofs, strict=True)]
    return sorted(out)


def documents(n: int) -> list[tuple]:
    langs = ["en", "en", "en", "de", "é", None]
    rows = [(i, f"text {i} ż", langs[i * i % 6], None if i % 5 == 0 else "web", None if i % 7 == 0 else i, "clash") for i in range(n)]
    return rows + [(3, "text 3 again", "en", "web", 1, None), (None, None, "en", None, None, None), (None, "", "xx", "", 0, None), (3, "x" * 200_000, "en", None, 5, None)]


@pytest.mark.parametrize(("n", "block"), [(3, 4), (45, 4), (70, 2), (40, 4096)])
def test_manifest_equals_plain_trees(spark, monkeypatch, n, block):
    monkeypatch.setattr(merkle, "BLOCK", block)
    rows = documents(n)
    found = manifest(spark.createDataFrame(rows, SCHEMA).repartition(5))
    report = found.select("leaf", "subroot", "root", proof_digest(F.col("steps")))
    assert sorted(map(tuple, report.collect())) == plain_manifest(rows)


def test_proofs_lead_to_the_root_only_from_untouched_documents(spark):
    rows = spark.createDataFrame(documents(30), SCHEMA)
    claim = leaf_digest("doc_id", "source", "lang", F.col("n_chars") + F.when(F.col("doc_id") % 3 == 0, 1).otherwise(0), "text")
    checked = manifest(rows, claim).withColumn("same", folded_root(F.col("claim"), F.col("steps")) == F.col("root"))
    for row in checked.collect():
        assert row["same"] == (row["claim"] == row["leaf"])
    assert checked.where("not same").count() > 5


def test_equal_documents_and_single_leaves(spark):
    twice = [(1, "a", "en", "w", 1, None)] * 2
    found = manifest(spark.createDataFrame(twice, SCHEMA)).collect()
    assert [(r["subroot"], r["root"]) for r in found] == [(sha(plain_leaf(twice[0]) * 2),) * 2] * 2
    (alone,) = manifest(spark.createDataFrame(twice[:1], SCHEMA)).collect()
    assert alone["leaf"] == alone["root"] == plain_leaf(twice[0]) and alone["steps"] == []


def test_no_documents(spark):
    assert manifest(spark.createDataFrame([], SCHEMA)).count() == 0
    assert hash_trees(spark.createDataFrame([], "tree int, digest binary"), ["digest"]).count() == 0
