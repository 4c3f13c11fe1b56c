import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from newsrank.llm.files import write_bytes
from newsrank.llm.warc import page_records, read_warc, write_warc
from newsrank.session import scratch_folder

# Made up for the test.
PAGES = [
    (1, "http://a.example/é?x=1%20&y", "<p>" + "long page " * 300), (2, None, "<p>" + "long page " * 300),
    (3, "http://b.example/\r\nWARC-Type: fake", "short"), (4, "", "short"), (5, "u", None), (6, "u", ""),
    (7, "u", "\r\n\r\nWARC/1.1\r\n\r\n" * 100), (9, "u", "<p>" + "long page " * 300), (None, "n", "é" * 600), (8, "u", "x" * 300_000),
]


@pytest.fixture(scope="module")
def archive(spark):
    folder = scratch_folder(spark, "warc-test")
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, payload string")
    write_warc(page_records(pages.repartition(3)), folder)
    return folder


def test_round_trip(spark, archive):
    got = {r.record_id: r for r in read_warc(spark, archive).collect()}
    assert len(got) == len(PAGES)
    for i, url, html in PAGES:
        r, payload = got[None if i is None else f"<urn:page:{i}>"], (html or "").encode()
        assert (r.target_uri, r.payload_bytes) == (url, len(payload))
        assert r.payload_digest == hashlib.sha1(payload).hexdigest()
        if i in (1, 2):
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", "<urn:page:9>", None)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("response", None, payload)


@pytest.mark.parametrize("split", [64 << 20, 700, 50])
def test_every_split_gives_each_record_once(spark, archive, split):
    read_warc(spark, archive)
    found = spark.read.format("warc").option("splitBytes", split).load(archive)
    assert found.count() == len(PAGES) == found.select("record_id").distinct().count()


def test_filters_reach_the_source_and_payloads_are_skipped(spark, archive):
    found = read_warc(spark, archive, payload=False).where(F.col("record_type") == "revisit")
    assert {r.payload_bytes for r in found.collect()} == {len(PAGES[0][2])} and found.count() == 2
    assert read_warc(spark, archive).where(F.col("record_id").isin("<urn:page:3>", "<urn:page:8>")).count() == 2
    assert read_warc(spark, archive, payload=False).where("payload is not null").count() == 0


def test_archives_of_other_writers(spark):
    folder = scratch_folder(spark, "warc-test")
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:x:1>\r\nContent-Length: 4\r\n\r\nhey!\r\n\r\n"
    write_bytes(f"{folder}/a.warc.gz", gzip.compress(info), gzip.compress(info.replace(b"x:1", b"x:2") + b" " * 200_000))
    got = sorted((r.record_id, r.record_type, bytes(r.payload)) for r in read_warc(spark, folder).collect())
    assert got == [("<urn:x:1>", "warcinfo", b"hey!"), ("<urn:x:2>", "warcinfo", b"hey!")]


def test_plain_files_and_members_with_several_records(spark):
    folder = scratch_folder(spark, "warc-test")
    head = "WARC/1.1\r\nWARC-Type: {}\r\nWARC-Record-ID: <urn:x:{}>\r\nContent-Length: {}\r\n\r\n"
    bodies = [b"one", b"", b"\r\n\r\nWARC/1.1\r\n" * 20_000, b"\r\n", b"last"]
    records = [head.format("resource" if i % 2 else "metadata", i, len(b)).encode() + b + b"\r\n\r\n" for i, b in enumerate(bodies)]
    write_bytes(f"{folder}/plain.warc", *records)
    write_bytes(f"{folder}/whole.warc.gz", gzip.compress(b"".join(records)))
    write_bytes(f"{folder}/mixed.warc.gz", gzip.compress(b"".join(records[:2])), gzip.compress(b"".join(records[2:])))
    write_bytes(f"{folder}/_notes.txt", b"not an archive")
    got = sorted((r.record_id, bytes(r.payload)) for r in read_warc(spark, folder).collect())
    assert got == sorted((f"<urn:x:{i}>", b) for i, b in enumerate(bodies) for _ in range(3))
    assert read_warc(spark, folder, payload=False).where("record_type = 'resource'").count() == 6
    write_bytes(f"{folder}/notes.txt", b"not an archive")
    with pytest.raises(Exception, match="isn't a WARC file"):
        read_warc(spark, folder).collect()


def test_empty_table_and_folder(spark):
    folder = scratch_folder(spark, "warc-test")
    assert read_warc(spark, folder).count() == 0
    write_warc(page_records(spark.createDataFrame([], "page_id long, url string, html string")), folder)
    assert read_warc(spark, folder).count() == 0
