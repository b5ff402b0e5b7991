from __future__ import annotations

import gzip
import hashlib
import re
import time

from barsmith.llm import warc

PAGE = """<!DOCTYPE html><html><head><title>A &amp; <b>B</b></title><style>p{x:1}</style></head><body>
<script>var t="<p>no</p>";</script><!-- no --><p>One <b>t</b>wo<br>three</p><a class=x href="/a?b&amp;c">go</a>
<a href='d'>é</a> 1 < 2</body></html>"""


def test_text_title_and_links():
    got = warc.page_parts(PAGE)
    assert got == {"title": "A & B", "links": ["/a?b&c", "d"], "text": "One two\nthree\ngo é 1 < 2"}
    assert warc.page_parts(None) == warc.page_parts("") == {"title": "", "links": [], "text": ""}
    assert warc.page_parts("<p>" * 100000 + "x")["text"] == "x"


def test_unclosed_tags_take_no_longer_than_others():
    start = time.monotonic()
    for tag in ("<a ", "<p ", "<title ", "<!doctype ", "<"):
        warc.page_parts(tag * 300_000)
    assert time.monotonic() - start < 20


def test_records_are_linked_and_files_can_be_read_back(spark, tmp_path):
    rows = [(1, "http://a/", PAGE, "<urn:x:1>", "Server: s\r\nX-Y: z"), (2, None, None, None, None),
            (3, "http://b/", "plain\r\n\r\ntext", None, ""), (3, "http://b/", "plain\r\n\r\ntext", None, "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, record_id string, headers string")
    records = warc.derive_records(pages.selectExpr("*", "1 as r"))
    found = records.collect()
    assert len(found) == 2 * len(rows)
    assert {r.refers_to for r in found if r.page_id == 1} == {"<urn:x:1>"}
    meta = next(r for r in found if r.page_id == 1 and r.record_type == "metadata")
    assert "title: A & B\r\n" in meta.record and "outlink: /a?b&c\r\n" in meta.record
    assert "source-header: X-Y: z\r\n" in meta.record and meta.source_digest in meta.record

    warc.write_records(records, str(tmp_path / "out"))
    data = b"".join(gzip.decompress(p.read_bytes()) for p in (tmp_path / "out").glob("*.gz"))
    read = {}
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = dict(re.findall(r"([\w-]+): (.*?)\r\n", head.decode() + "\r\n"))
        block, data = rest[:int(fields["Content-Length"])], rest[int(fields["Content-Length"]):]
        assert fields["WARC-Block-Digest"] == "sha256:" + hashlib.sha256(block).hexdigest()
        assert data[:4] == b"\r\n\r\n"
        data = data[4:]
        read[fields["WARC-Record-ID"]] = fields
    assert set(read) == {r.record_id for r in found}
    assert all(read[f["WARC-Concurrent-To"]]["WARC-Refers-To"] == f["WARC-Refers-To"] for f in read.values())


def test_empty_table(spark):
    assert warc.derive_records(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
