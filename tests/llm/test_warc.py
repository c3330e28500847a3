"""Archives: an exact round trip, also for payloads that hold records themselves."""

import base64
import hashlib

from syncwright.llm.warc import read_archives, write_archives

FAKE = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: {}\r\n\r\n{}\r\n\r\n"


def round_trip(spark, tmp, pages, split=None):
    if split:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        df = spark.createDataFrame(pages, "page_id long, url string, html string, digest string").repartition(3)
        write_archives(df, tmp + "/w")
        return read_archives(spark, tmp + "/w").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def check(pages, got):
    kept = {}
    for i, _, html, _ in pages:
        if i is not None:
            kept[html or ""] = max(i, kept.get(html or "", i))
    assert len(got) == len(pages)
    want = []
    for i, _, html, _ in pages:
        body = (html or "").encode()
        first = kept.get(html or "")
        again = first is not None and first != i
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        want.append((i, len(body), digest, "revisit" if again else "response", first if again else None, None if again else body))
    rows = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload and bytes(r.payload) if r.payload is None else bytes(r.payload)) for r in got]
    assert sorted(rows, key=repr) == sorted(want, key=repr)


def test_round_trip_with_copies_nulls_and_odd_rows(spark, out_dir):
    pages = [(i, f"http://a/{i}", f"<p>é {i % 7}</p>\r\n\r\n", None) for i in range(30)]
    pages += [(40, None, None, "x"), (41, "bad\r\nurl", "", None), (None, "u", "only once", None), (50, "u", "dup", None), (50, "u", "dup", None)]
    check(pages, round_trip(spark, out_dir, pages))


def test_records_inside_payloads_are_not_records(spark, out_dir):
    inner = FAKE.format(5, "hello")
    pages = [(i, "u", f"page {i} " * (i % 5 + 1), None) for i in range(60)]
    pages += [
        (100, "u", inner, None),
        (101, "u", "before" + inner + inner + "after", None),
        (102, "u", "WARC/1.1\r\n", None),
        (103, "u", "x" * 3000 + FAKE.format(100000, "short") + "y" * 3000 + inner, None),
        (104, "u", "WARC/1.1\r\nContent-Length: 7", None),
    ]
    check(pages, round_trip(spark, out_dir, pages, split="2000"))


def test_empty_table(spark, out_dir):
    assert round_trip(spark, out_dir, []) == []
