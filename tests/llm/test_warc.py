"""Web archives: round trips, magics inside payloads, files cut into many parts. All pages are made up."""

import hashlib

from tagwise.llm.warc import page_records, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, refers_to string, payload string"
MAGIC = "WARC/1.1\r\n"


def fake_record(length):
    return f"{MAGIC}WARC-Type: response\r\nWARC-Record-ID: <urn:page:666>\r\nContent-Length: {length}\r\n\r\n{'z' * 50}\r\n\r\n"


def expected(rows):
    first = {}
    for page_id, _, html, *_ in rows:
        if len((html or "").encode()) >= 100:
            first[html] = min(page_id, first.get(html, page_id))
    out = []
    for page_id, _, html, *_ in rows:
        data = (html or "").encode()
        again = first.get(html, page_id) != page_id
        out.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first[html] if again else None))
    return sorted(out)


def check(spark, rows, path):
    write_archives(spark.createDataFrame(rows, SCHEMA).repartition(2), path)
    assert sorted(map(tuple, page_records(read_archives(spark, path)).collect())) == expected(rows)


def test_round_trip_with_magics_inside(spark, tmp_path):
    rows = [(i, f"http://a.example/{i}", f"<p>{i} é\r\n\r\n</p>" * (i % 40), "x", "y") for i in range(200)]
    rows += [(300 + i, None, "shared payload " * 20, None, None) for i in range(20)]
    rows += [(400, "a\r\nb", None, None, None), (401, None, "", None, None), (402, None, "short", None, None), (403, None, "short", None, None)]
    rows += [(500, None, MAGIC, None, None), (501, None, f"x{MAGIC}{MAGIC}y", None, None), (502, None, fake_record(50) * 3, None, None),
             (503, None, fake_record(10**12), None, None), (504, None, fake_record(-5) + "end", None, None), (505, None, "long " * 100_000, None, None)]
    check(spark, rows, str(tmp_path / "whole"))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        check(spark, rows, str(tmp_path / "cut"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_repeated_and_missing_ids(spark, tmp_path):
    shared, own = "shared page " * 20, "a page of its own " * 20
    rows = [(1, None, shared, None, None), (2, None, shared, None, None), (2, None, own, None, None), (3, None, own, None, None),
            (3, None, own, None, None), (4, None, "twice " * 30, None, None), (4, None, "twice " * 30, None, None), (None, None, shared, None, None)]
    write_archives(spark.createDataFrame(rows, SCHEMA).repartition(2), str(tmp_path / "ids"))
    found = page_records(read_archives(spark, str(tmp_path / "ids"))).collect()
    digest = {text: hashlib.sha256(text.encode()).hexdigest() for text in (shared, own, "twice " * 30)}
    assert sorted(((r.page_id, r.payload_digest, r.record_type, r.refers_to) for r in found), key=str) == sorted([
        (1, digest[shared], "response", None), (2, digest[shared], "revisit", 1), (2, digest[own], "response", None),
        (3, digest[own], "revisit", 2), (3, digest[own], "revisit", 2),
        (4, digest["twice " * 30], "response", None), (4, digest["twice " * 30], "response", None), (None, digest[shared], "response", None)], key=str)


def test_no_pages(spark, tmp_path):
    check(spark, [], str(tmp_path / "none"))
