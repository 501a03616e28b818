"""Web archives: whole-file streams in, single members out, every page read back.  The pages are made up for the test."""

import gzip
import hashlib
import json

from cairn.llm import warc


def test_round_trip_with_shared_payloads(spark, tmp_path):
    long = "<p>é</p>" * 400
    pages = [(1, "http://a.example/ü?x=1", long), (5, None, long), (3, "http://b.example/\r\nX: y", long), (4, "u", "short"),
             (6, "u", "short"), (7, "u", None), (8, "u", ""), (9, "u", "WARC/1.1\r\n\r\n" * 100), (None, "u", "x"), (4, "u", "short")]
    df = spark.createDataFrame([(*p, "own") for p in pages], "page_id long, url string, html string, archive string")
    written = warc.write_crawl(df, f"{tmp_path}/crawl").checkpoint()
    archives = warc.normalise(warc.find_revisits(written), f"{tmp_path}/out").checkpoint()
    rows = warc.read_archives(archives).collect()
    expected = []
    for i, _, html in pages:
        data = (html or "").encode()
        kind, other = ("revisit", 5) if html == long and i != 5 else ("response", None)
        expected.append((i, kind, other, len(data), hashlib.sha1(data).hexdigest()))
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(((r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in rows), key=key) == sorted(expected, key=key)
    for r in archives.collect():
        data = open(r.archive, "rb").read()
        index = [json.loads(x) for x in open(r.archive + ".index.jsonl")]
        assert len(index) == r.records and sum(x["length"] for x in index) == len(data)
        for x in index:
            assert gzip.decompress(data[x["offset"]:x["offset"] + x["length"]]).startswith(b"WARC/1.1\r\n")


def test_empty_table(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    written = warc.write_crawl(none, f"{tmp_path}/crawl")
    assert warc.read_archives(warc.normalise(warc.find_revisits(written), f"{tmp_path}/out")).count() == 0
