"""Delivered CSV files and registry pages: decoding, contracts and the page walk.

All file contents and page bodies here are made up for the tests.
"""

from __future__ import annotations

import datetime
import json
import os

import pytest

from carstar import jobs
from carstar.sources import offer_files, rates, registry
from tests import fixtures

T0 = datetime.datetime(2025, 1, 1)
HEADER = "brand,model,price_in_pln,mileage,gearbox,engine_capacity,fuel_type,city,voivodeship,year"


def _files(spark, files):
    rows = [(name, T0, content) for name, content in files]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp_ntz, content binary")


def test_encodings_are_chosen_per_file(spark):
    line = "kia,Rio,1000,1,manual,1,benzyna,Kraków,śląskie,2020"
    text = f"{HEADER}\n{line}\n"
    files = [
        ("utf8.csv", text.encode("utf-8")),
        ("bom.csv", b"\xef\xbb\xbf" + text.encode("utf-8")),
        ("cp1250.csv", text.encode("cp1250")),
        ("latin1.csv", f"{HEADER}\nkia,Rio,1000,1,manual,1,benzyna,Château,x,2020\n".encode("latin-1") + b"\x81\n"),
        ("bad_utf8.csv", text.encode("utf-8").replace(b"Rio", b"R\xffo")),
    ]
    rows = {(r.file_name, r.line_no): r for r in offer_files.csv_scan_encodings(_files(spark, files)).collect()}
    assert rows[("utf8.csv", 2)].encoding == "utf-8" and rows[("utf8.csv", 2)].fields["city"] == "Kraków"
    assert rows[("bom.csv", 2)].encoding == "utf-8" and rows[("bom.csv", 2)].fields["brand"] == "kia"
    assert rows[("cp1250.csv", 2)].encoding == "cp1250" and rows[("cp1250.csv", 2)].fields["voivodeship"] == "śląskie"
    assert rows[("latin1.csv", 2)].encoding == "latin-1" and rows[("latin1.csv", 2)].fields["city"] == "Château"
    assert rows[("bad_utf8.csv", 2)].encoding == "cp1250"


def test_csv_rules(spark):
    content = (
        "model,brand,price_in_pln,mileage,gearbox,engine_capacity,fuel_type,city,voivodeship,year,description\r\n"
        '"Octavia, 1.6","sko""da",NA,,N/A,null,nan,<NA>,#N/A, 2018,"long text"\r\n'
        "\r\n"
        "Fabia,skoda,1\r\n"
        "Yaris,toyota,1,2,3,4,5,6,7,8,9,surplus\n"
    ).encode("utf-8")
    rows = {r.line_no: r for r in offer_files.csv_scan_encodings(_files(spark, [("f.csv", content)])).collect()}
    assert sorted(rows) == [2, 4, 5]
    f = rows[2].fields
    assert f["model"] == "Octavia, 1.6" and f["brand"] == 'sko"da'
    assert f["price_in_pln"] is None and f["mileage"] is None and f["gearbox"] is None
    assert f["engine_capacity"] is None and f["fuel_type"] is None and f["city"] is None and f["voivodeship"] is None
    assert f["year"] == " 2018"
    assert rows[4].fields["mileage"] is None and rows[4].fields["price_in_pln"] == "1"
    assert rows[5].fields["description"] == "9"


def test_contract_rejects_files_missing_columns(spark):
    good = f"{HEADER},url\nkia,Rio,1,1,manual,1,benzyna,X,Y,2020,http://x\n".encode()
    bad = "brand,model,price_in_pln,mileage,engine_capacity,fuel_type,city,voivodeship,year\nkia,Rio,1,1,1,b,X,Y,2020\n".encode()
    rows, rejected = offer_files.csv_contract(_files(spark, [("good.csv", good), ("bad.csv", bad)]))
    assert [(r.file_name, r.missing) for r in rejected.collect()] == [("bad.csv", ["gearbox"])]
    got = rows.collect()
    assert [(r.file_name, r.line_no, r.brand, r.year, r.source) for r in got] == [("good.csv", 2, "kia", "2020", "csv_offers")]
    assert list(rows.columns) == ["file_name", "line_no", *offer_files.OFFER_FIELDS, "source"]


# -- registry pages --------------------------------------------------------------

def _page(items, next_url=None):
    return json.dumps({"data": items, "links": {"self": "x", "next": next_url}, "meta": {}})


def _pages(spark, rows):
    return spark.createDataFrame(rows, fixtures.PAGES_SCHEMA)


def _py_walk(rows):
    """Plain-Python page walk: kept fetch per page, then follow links from page 1."""
    kept = {}
    for page_id, crawl, _, _, _, page_no, _, status, body in sorted(rows):
        try:
            parsed = json.loads(body)
        except ValueError:
            continue
        if status != 200 or not isinstance(parsed, dict) or not 1 <= page_no <= 20:
            continue
        kept.setdefault((crawl, page_no), (page_id, parsed))
    reached = {}
    for crawl in {r[1] for r in rows}:
        p = 1
        while (crawl, p) in kept:
            page_id, parsed = kept[(crawl, p)]
            data = parsed.get("data")
            reached[(crawl, p)] = (page_id, len(data) if isinstance(data, list) else 0)
            links = parsed.get("links")
            if not (isinstance(links, dict) and links.get("next") is not None) or p >= 20:
                break
            p += 1
    return reached


def _walk_rows():
    item = {"attributes": {"marka": "KIA", "model": "RIO", "rok-produkcji": 2020, "rodzaj-paliwa": "BENZYNA"}}
    rows = []
    pid = 0

    def add(crawl, page_no, status, body):
        nonlocal pid
        pid += 1
        rows.append((pid, crawl, "2", "20250101", "20250131", page_no, T0, status, body))

    add(1, 1, 503, "<html>busy</html>")          # failed, refetched below
    add(1, 1, 200, _page([item, item], "n2"))
    add(1, 2, 200, _page([item], "n3"))
    add(1, 2, 200, _page([item], "n3"))           # repeated fetch, ignored
    add(1, 3, 200, '{"data": [1, 2')              # truncated: chain broken at page 3
    add(2, 1, 503, "<html>busy</html>")           # crawl that never got page 1
    for p in range(1, 23):                        # chain running past twenty pages
        add(3, p, 200, _page([item, 7, None], f"n{p + 1}"))
    add(4, 1, 200, _page([], None))               # crawl without data
    add(5, 2, 200, _page([item], None))           # page 2 without page 1
    return rows


def test_page_walk_matches_python(spark):
    rows = _walk_rows()
    reached, failed = registry.paged_json_scan(_pages(spark, rows))
    got = {(r.crawl_id, r.page_no): (r.page_id, r.item_count) for r in reached.collect()}
    assert got == _py_walk(rows)
    assert max(p for c, p in got if c == 3) == 20
    assert sorted(r.crawl_id for r in failed.collect()) == [2, 5]


def test_refetch_list(spark):
    rows = _walk_rows()
    got = {r.crawl_id: (r.page_no, r.reason, r.attempts) for r in registry.registry_refetch_list(_pages(spark, rows)).collect()}
    assert got == {1: (3, "chain_broken", 1), 2: (1, "first_page_failed", 1), 5: (1, "first_page_failed", 0)}


def test_flatten_aliases_and_non_objects(spark):
    items = [
        {"attributes": {"marka": "", "brand": "gruna", "model": "M", "year": 2021, "pojemnosc-silnika": 1598.0,
                        "data-pierwszej-rejestracji": "2025-01-02", "voivodeship": "Slaskie"}},
        {"attributes": "not an object"},
        {"id": "no attributes"},
        7, None, "n/a", [],
    ]
    rows = [(1, 1, "24", "20250101", "20250131", 1, T0, 200, _page(items))]
    out = sorted(registry.json_flatten_aliases(_pages(spark, rows)).collect(), key=lambda r: r.item_index)
    assert [r.item_index for r in out] == list(range(7))
    first = out[0]
    assert (first.brand, first.model, first.year, first.engine_capacity) == ("gruna", "M", "2021", "1598.0")
    assert (first.first_registration_date, first.voivodeship, first.source) == ("2025-01-02", "Slaskie", "cepik_api")
    assert all(r.brand is None and r.model is None for r in out[1:])


def test_jobs_store_what_they_reject(spark, tmp_path):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    jobs.csv_contract(spark, data, str(tmp_path))
    jobs.paged_json_scan(spark, data, str(tmp_path))
    for name, listed in (("rejected_files", jobs.csv_rejected_files), ("failed_crawls", jobs.failed_crawls)):
        want = listed(spark, data)
        got = spark.read.parquet(str(tmp_path / name))
        assert got.columns == want.columns
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_a_rate_written_as_text_does_not_count(spark):
    # Made-up rate documents.
    docs = spark.createDataFrame(
        [(i, "EUR", 200, f'{{"rates": [{{"effectiveDate": "2025-01-0{i}", "mid": {mid}}}]}}', None) for i, mid in ((1, "4.25"), (2, '"3.9"'), (3, "null"))],
        "doc_id long, code string, http_status int, body string, fetched_at timestamp_ntz",
    )
    assert [(r.doc_id, str(r.rate)) for r in rates.fx_rates_scan(docs).collect()] == [(1, "4.2500")]


def test_only_a_body_that_is_one_json_object_is_usable(spark):
    bodies = ['{"data": []}', "{}", '{"data": []} trailing', '{"data": []}, {"data": []}', "[{}]", "5", '"{}"', "null", "", "{", None]
    pages = spark.createDataFrame(
        [(i, "c", "02", None, None, i, 200, b) for i, b in enumerate(bodies)],
        "page_id long, crawl_id string, region_code string, date_from date, date_to date, page_no int, http_status int, body string",
    )
    assert [r.page_id for r in registry.page_meta(pages).where("usable").orderBy("page_id").collect()] == [0, 1]
