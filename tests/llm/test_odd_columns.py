"""Columns of the documents that share a name with an operator's own, and damaged archives."""

from __future__ import annotations

from carstar.llm.archives import read_arc
from carstar.llm.similar import keep_one_of_each
from carstar.llm.toxicity import fit_toxicity


def test_clashing_column_names(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(i, text if i < 3 else f"{text} {i} {i + 1} {i + 2} {i * 7}", "x", 1, 2, 3) for i in range(12)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic string, labelled_id int, kept_id int, kept_hash int")
    kept = keep_one_of_each(documents)
    assert kept.columns == documents.columns and kept.where("doc_id < 3").count() == 1
    labels = spark.createDataFrame([(i, i % 2) for i in range(12)], "doc_id long, toxic int")
    fit_toxicity(documents, labels)


def test_archive_lines_with_spaces_and_damaged_records():
    # Made-up archive: the second URL has a space, and a broken line follows it.
    about = b"1 0 test\nURL IP-address Archive-date Content-type Archive-length\n"
    content = b"filedesc://a 0.0.0.0 20240101000000 text/plain %d\n" % len(about) + about
    for url in (b"http://a/", b"http://a/b c"):
        content += b"\n" + url + b" 192.0.2.1 20240102030405 text/html 5\nhello"
    content += b"\nbroken line\nhttp://d/ 192.0.2.1 20240102030405 text/html 2\nok\n"
    records = [(fields["URL"], body) for fields, body in read_arc(content)]
    assert records == [("http://a/", b"hello"), ("http://a/b c", b"hello"), ("http://d/", b"ok")]
