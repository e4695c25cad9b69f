"""Web archives: every payload comes back, in chunks, with its digest."""

import hashlib

from pitwall.llm import warc
from pitwall.session import new_work_dir


def test_payloads_come_back(spark, monkeypatch):
    long = "<p>ünï\r\n\r\nWARC/1.1\r\n</p>" * 60
    pages = [(1, "http://a", long), (2, None, long), (3, "http://c\r\nX: y", "short"), (4, "d", "short"),
             (5, "e", None), (6, "f", "y" * 3_000_000), (7, "g", long), (7, "g", long)]
    path = new_work_dir(spark, "archive-test")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = warc.read_archive(spark, path).orderBy("record", "chunk").collect()
    last = [r for r in rows if r.last]
    assert len(last) == len(pages)
    for row in last:
        html = (dict((p[0], p[2]) for p in pages)[int(row.record)] or "").encode()
        assert (row.bytes, row.sha1) == (len(html), hashlib.sha1(html).hexdigest())
        if row.type == "response" and row.record != "7":
            assert b"".join(bytes(r.data) for r in rows if r.record == row.record) == html
    kinds = {r.record: (r.type, r.refers_to) for r in last}
    assert kinds["1"] == kinds["2"] == ("revisit", "7")
    assert all(kinds[k] == ("response", None) for k in "34567")
    assert max(r.chunk for r in rows if r.record == "6") == 2
    assert all(len(r.data) <= warc.CHUNK_BYTES for r in rows)


def test_chunks_depend_on_the_payload_alone(spark):
    """Equally long pages in one file, which is longer than a chunk."""
    pages = spark.range(150).selectExpr("id page_id", "'u' url", "rpad(cast(id as string), 20000, 'xyz') html")
    path = new_work_dir(spark, "archive-test")
    warc.write_archive(pages.coalesce(1), path)
    assert [r.chunk for r in warc.read_archive(spark, path, with_data=False).collect()] == [0] * 150


def test_empty_table(spark):
    path = new_work_dir(spark, "archive-test")
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archive(spark, path).collect() == []
