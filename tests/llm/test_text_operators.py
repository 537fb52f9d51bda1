"""Decontamination, toxicity, likelihood, sharding, urls and pages on small made-up rows."""

import collections
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from carstar.llm import archives, decontaminate, likelihood, pages, sharding, toxicity, urls
from carstar.llm.tokens import default_model

ALPHANUMERIC = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


@pytest.mark.parametrize(("window", "block_words"), [(4, 10**6), (10, 10**6), (10, 12)])
def test_leaks_match_a_plain_search(spark, window, block_words):
    rng = random.Random(7)

    def text(n, letters):
        return "".join(rng.choice("abcdeé"[:letters]) + rng.choice([" ", ". ", "-", "\n"]) for _ in range(n))

    items = [(i, text(rng.randrange(14), 3 + i % 2)) for i in range(14)] + [(99, None), (3, "a b")]
    documents = [(i, text(rng.randrange(60), 6)) for i in range(150)] + [(1000, None), (1001, "")]

    def plain(document):
        words, hit, ids = ALPHANUMERIC.findall(document or ""), set(), set()
        for item_id, item in items:
            known = ALPHANUMERIC.findall(item or "")
            n = min(window, len(known))
            windows = {tuple(known[i : i + n]) for i in range(len(known) - n + 1)} if n else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    ids.add(str(item_id))
        return len(words), len(hit), sorted(ids)

    table = spark.createDataFrame(documents, "doc_id long, text string")
    marked, name = decontaminate.mark_leaks(table, spark.createDataFrame(items, "item_id long, text string"), window, block_words)
    got = {r[0]: (r[1]["n_words"], r[1]["n_hit"], r[1]["items"]) for r in marked.select("doc_id", name).collect()}
    assert got == {i: plain(t) for i, t in documents}


def test_leaking_passages_are_cut_and_the_rest_is_untouched(spark):
    item = " ".join(f"q{i}" for i in range(12))
    before = "é " + " ".join(f"w{i}" for i in range(20))
    rows = [(1, f"{before} {item}!", 0), (2, item, 0), (3, before, 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, leaks int")
    kept = decontaminate.remove_leaks(table, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == [(1, f"{before} !", 0), (3, before, 0)]


def test_marginals_match_summing_over_all_tag_sequences():
    model = toxicity.ToxicityModel(emission=np.array([-3.0, 1.2]), transition=np.array([[0.5, -1.0], [0.2, 0.7]]))
    for at in ([0, 2, 5], [1, 2, 6], [3]):
        strength = np.zeros(7)
        strength[at] = np.arange(len(at)) + 2.0
        toxic, total = np.zeros(7), 0.0
        for tags in itertools.product((0, 1), repeat=7):
            weight = np.exp(
                sum(t * (model.emission[0] + model.emission[1] * s) for t, s in zip(tags, strength, strict=True))
                + sum(model.transition[a, b] for a, b in itertools.pairwise(tags))
            )
            toxic, total = toxic + weight * np.array(tags), total + weight
        assert np.allclose(model.marginals(7, np.array(at), strength[at]), (toxic / total)[at])


def test_toxic_words_are_learnt_and_located(spark):
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(600):
        words = [f"w{rng.randrange(200)}" for _ in range(40)]
        if i % 5 == 0:
            words[rng.randrange(40)] = "zounds" + rng.choice(["", "es", "ing"])  # a made-up slur
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 5 == 0)))
    documents = spark.createDataFrame([*rows, (1000, None)], "doc_id long, text string")
    model = toxicity.fit_toxicity(documents, spark.createDataFrame(labels, "doc_id long, toxic int"))
    scored = toxicity.score_toxicity(documents, model).join(documents, "doc_id").withColumn("out", toxicity.held_out(F.col("doc_id"))).collect()
    assert all((r.score >= 0.7) == (r.doc_id % 5 == 0) for r in scored if r.out and r.doc_id < 1000)
    assert all(r.text[s.start : s.end].startswith("zounds") for r in scored for s in r.spans)
    assert next(r.score for r in scored if r.doc_id == 1000) < 0.7


def test_toxic_words_of_a_rare_language_are_learnt(spark):
    rng = random.Random(9)
    rows, rare = [], {i for i in range(0, 2000, 4) if i // 4 % 55 == 0}
    for i in range(2000):
        words = [f"w{rng.randrange(200)}" for _ in range(30)]
        if i % 4 == 0:
            words[rng.randrange(30)] = "caramba" if i in rare else "zounds"  # made-up slurs of two languages
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(documents.drop("toxic"), documents.drop("text"))
    left = {r.doc_id for r in toxicity.drop_toxic_documents(documents.where(toxicity.held_out(F.col("doc_id"))), model).collect()}
    assert left and all(i % 4 for i in left)


def test_without_labels_scores_are_even(spark):
    documents = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    model = toxicity.fit_toxicity(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(documents, model).first().score == 0.5


def test_word_probability_sums_over_all_segmentations():
    lattice = likelihood.PieceLattice({"▁": -1.0, "a": -2.0, "▁a": -1.5, "aa": -2.5, "▁aa": -4.0})
    ways = [-1 - 2 - 2, -1.5 - 2, -1 - 2.5, -4]
    assert abs(lattice.log_probability("aa") - np.log(np.exp(ways).sum())) < 1e-12
    counts = collections.defaultdict(float)
    lattice.add_expected("aa", 2.0, counts)
    assert abs(sum(len(p) * c for p, c in counts.items()) - 2 * 3) < 1e-9


def test_likelihood_of_documents(spark):
    rows = [(1, "the cat"), (2, "The dog the"), (3, None), (4, "new")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in likelihood.score_documents(table, F.col("doc_id") < 4, default_model()).collect()}
    assert {i: (r.n_tokens, r.n_known, r.train_tokens) for i, r in got.items()} == {1: (3, 3, 8), 2: (4, 4, 8), 3: (1, 1, 8), 4: (2, 1, 8)}
    assert abs(got[4].base_score - (np.log10(1 / 13) + np.log10(4 / 13))) < 1e-9  # 8 tokens of 4 kinds
    assert got[3].score > got[4].score


def test_shards_are_level_and_keep_groups_together(spark):
    rows = [(i, f"text {i}") for i in range(900)] + [(1000 + i, f"copy {i // 3}") for i in range(90)] + [(2000, None), (2000, None)]
    got = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=8).collect()
    slots = collections.defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert len(got) == len(rows) and len(slots) == 8
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    groups = collections.defaultdict(set)
    for r in got:
        if 1000 <= r.doc_id < 2000:
            groups[r.text_crc32].add(r.shard)
    assert sum(len(g) > 1 for g in groups.values()) <= 3


def test_large_groups_gather_in_few_shards(spark):
    """A third of the rows are copies of one text; parts of half a shard each find a place."""
    rows = [(i, f"text {i}" if i % 3 else "copy") for i in range(6000)]
    got = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=20).collect()
    copies = collections.Counter(r.shard for r in got if r.doc_id % 3 == 0)
    assert len(copies) <= 14 and min(copies.values()) > 100
    assert set(collections.Counter(r.shard for r in got).values()) == {300}


def test_groups_change_places_between_full_shards(spark):
    """Every text occurs twice or three times, so no shard has room of its own to give."""
    rows = [(i, f"pair {i // 2}" if i < 8000 else f"three {i // 3}") for i in range(14000)]
    got = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=10).collect()
    assert sorted((r.shard, r.slot) for r in got) == [(shard, slot) for shard in range(10) for slot in range(1400)]
    places = collections.defaultdict(set)
    for r in got:
        places[rows[r.doc_id][1]].add(r.shard)
    assert sum(len(shards) > 1 for shards in places.values()) < len(places) / 100


def test_refused_moves_send_documents_back(spark):
    held = "unit long, shard int, held long, target int, portion int"
    swap = [(1, 0, 5, 1, 0), (2, 1, 5, 0, 0)]  # two full shards change places
    assert sharding._admitted(spark.createDataFrame(swap, held), [10, 10], 10)[1] == [10, 10]
    last, load = sharding._admitted(spark.createDataFrame(swap[:1], held), [10, 10], 10)
    assert last[1] == -1 and load == [10, 10]


def test_cascade_is_exact_for_all_keys(spark):
    keys = spark.range(5000).selectExpr("cast(id as string) as key")
    listed = keys.where("key % 9 = 0")
    cascade = urls.BloomCascade(listed, keys)
    assert keys.where(cascade.contains(F.col("key")) != F.expr("key % 9 = 0")).count() == 0
    assert spark.range(1).select(urls.BloomCascade(listed.limit(0), keys).contains(F.lit("1"))).first()[0] is False


@pytest.mark.parametrize("most", [10, 1])
def test_urls(spark, most):
    rows = [(1, "http://A.Example.ORG/es/x?y"), (2, "https://bad.net#/"), (3, "no scheme"), (4, None), (5, "x://notorg/"), (6, "x://good.net/de/")]
    listed = spark.createDataFrame([("bad.net",), ("a.example.org",)], "key string")
    got = {r.page_id: tuple(r)[1:] for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), listed, keys_per_cascade=most).collect()}
    assert got == {
        1: ("a.example.org", "/es/x", "example.org/es/", "block"), 2: ("bad.net", "", None, "block"), 3: ("", "", None, "allow"),
        4: ("", "", None, "allow"), 5: ("notorg", "/", None, "allow"), 6: ("good.net", "/de/", None, "allow"),
    }


def test_arc_versions_and_revisits(spark, scratch):
    def record(url, number, page, more=""):
        body = f"HTTP/1.1 200 OK\r\nContent-Length: {len(page)}\r\nX-Page-Id: {number}\r\n\r\n{page}"
        return f"\n{url} 1.2.3.4 20200102030405 text/html {more}{len(body)}\n{body}"

    first = "1 0 x\nURL IP-address Archive-date Content-type Archive-length\n"
    second = "2 0 x\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
    tricky = "a\r\n\r\nWARC/1.1\n\nb"
    old = f"filedesc://a 0.0.0.0 2020 text/plain {len(first)}\n{first}" + record("http://a/", 1, tricky) + record("http://b/", 2, "")
    new = f"filedesc://b 0.0.0.0 2020 text/plain 200 - - 0 b {len(second)}\n{second}" + record("http://c/", 3, tricky, "200 - - 0 b ")
    table = spark.createDataFrame([(bytearray(old, "utf-8"),), (bytearray(new, "utf-8"),)], "content binary")
    got = {r.number: r for r in archives.convert_archives(table, f"{scratch}/warc").collect()}
    assert {i: (r.payload_bytes, r.record_type, r.refers_to) for i, r in got.items()} == {
        1: (len(tricky), "revisit", 3), 2: (0, "response", None), 3: (len(tricky), "response", None)
    }
    assert got[1].payload_digest == archives.payload_digest(tricky.encode())


def test_articles_without_the_parts_around_them(spark):
    page = (
        "<!doctype html><head><title>t</title><script>var x='</p>'</script></head><body><nav><a>menu</a></nav><div class='cookie-notice'>ok</div>"
        "<article><header><h1>Head &amp; line</h1></header><p>One\n two<br>three<p><b>Four</b></p><aside>more</aside>"
        "<div class='comments'><p>reader</p></div></article><form>f</form><footer>end</footer></body>"
    )
    plain = "<body><div id=menu>m</div><div><p>Only text</p></div></body>"
    rows = [(1, "http://a/1", page), (2, "http://b/1", plain), (3, "http://a/2", None), (4, None, "")]
    got = {r.page_id: r.text for r in pages.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "Head & line\n\nOne two three\n\nFour", 2: "Only text", 3: "", 4: ""}


def test_pages_of_a_host_may_have_different_templates(spark):
    rows = [(1, "http://a/1", "<body><p>skip</p><article><p>One</p></article>"), (2, "http://a/2", "<body><div><p>Two</p></div><div class=menu>m</div>")]
    rows += [(3, None, rows[0][2]), (4, None, rows[1][2])]
    got = {r.page_id: r.text for r in pages.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "One", 2: "Two", 3: "One", 4: "Two"}


@pytest.mark.parametrize(("page", "text"), [
    ("<body class='has-sidebar'><article class='post no-comments'><div class='post-header'><h1>Head</h1></div><p>One</p></article>", "Head\n\nOne"),
    ("<body class=sidebar><article class=comments><p>One</p></article><div class='site-footer'>end</div>", "One"),
    ("<div class='right sidebar'><article><p>One</p></article></div><p>x</p>", "One"),
    ("<div id=search><main><p>One</p><div class='sidebar-left'>side</div></main></div>", "One"),
    ("<div><p>A longer text</p></div><div class=related><article>Other</article></div>", "A longer text"),
    ("<div><p>One</p></div><div id=comments><article>A longer comment</article></div>", "One"),
    ("<body class=article-page><div class='right sidebar'><article>One</article></div>", "One"),
    ("<article><p>One</p><div id=comments><article class=comment>reader</article></div></article>", "One"),
])
def test_names_around_an_article_do_not_remove_it(page, text):
    assert pages.article_text(page) == text


@pytest.mark.parametrize(("page", "text"), [
    ("<article><p class=notice>Note<p>One<div>Two</div></article>", "One\n\nTwo"),
    ("<section class=social><p>One</p></section>", "One"),
    ("<div><p data-id=comments>One</p></div>", "One"),
    ("<p title='a > b'>One</p><p title=it's>Two</p>", "One\n\nTwo"),
])
def test_odd_markup(page, text):
    assert pages.article_text(page) == text


def test_wrappers_fold_repeats_and_add_optional_parts():
    assert pages.fold_repeats(["a", "b", "a", "b", "c", "c"]) == ["a", "b", "c"]
    a, b, c = (pages.Slot(place, number, 7) for number, place in enumerate("abc", 1))
    assert pages.align([a, c], [x._replace(page=8) for x in (a, b, c)]) == [a._replace(page=0), b._replace(page=8), c._replace(page=0)]
    others = [pages.Slot("b", 10 + i, 8) for i in range(3)]
    assert pages.align([a, b, c], [a, *others, c]) == [a, pages.Slot("b", 0, 0), c]


def test_the_wrapper_finds_articles_without_telling_names(spark):
    """Menu, legal line and readers' comments look like the article; only other pages tell them apart."""
    def page(i):
        comments = "".join(f"<div class=k3><b>Reader {i} {j}</b><p>Reply {i} {j}</p></div>" for j in range(i % 3))
        return (
            f"<body><div><ul><li>Home</li><li>News</li></ul></div>{'<div>We use cookies</div>' if i % 2 else ''}"
            f"<div><h1>Title {i}</h1><p>Text {i}</p><p>A passage of all pages</p></div><div>{comments}</div><div>All rights reserved</div>"
        )

    rows = [(i, "http://a/", page(i)) for i in range(24)] + [(i, "http://a/", page(5)) for i in (24, 25)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)
    got = {r.page_id: r.text for r in pages.extract_articles(table).collect()}
    want = {i: f"Title {n}\n\nText {n}\n\nA passage of all pages" for i, n in [*enumerate(range(24)), (24, 5), (25, 5)]}
    assert got == want
    assert pages.article_text(page(5)) != want[5]
