import base64
import hashlib
import os

from pyspark.sql import functions as F

from crawlscope.llm.warc import read_records, write_pages

#: Made-up pages; some payloads look like records of an archive.
FAKE = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
BODIES = ["<p>one</p>", "<p>one</p>", "", None, "ends with breaks\r\n\r\n", FAKE, f"x{FAKE}{FAKE}WARC/1.", "WARC/1.", "é\n東京" * 300,
          "WARC/1.0\r\nContent-Length: 9999999\r\n\r\n", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"]


def digest(body):
    return base64.b32encode(hashlib.sha1((body or "").encode()).digest()).decode()


def round_trip(spark, rows, path, **options):
    write_pages(spark.createDataFrame(rows, "page_id long, url string, html string, head string"), path, **options)
    return {r.record_id: r for r in read_records(spark, path).collect()}


def check(got, rows):
    latest = {}
    for page, _, body, _ in rows:
        latest[body or ""] = max(page, latest.get(body or "", page))
    assert len(got) == len(rows)
    for page, url, body, _ in rows:
        r, source = got[f"<urn:page:{page}>"], latest[body or ""]
        assert (r.record_type, r.refers_to) == (("response", None) if page == source else ("revisit", f"<urn:page:{source}>"))
        assert bytes(r.payload).decode() == ((body or "") if page == source else "")
        assert (r.payload_digest, r.http_length, r.target_uri) == (f"sha1:{digest(body)}", len((body or "").encode()), url)


def test_payloads_that_look_like_records(spark, tmp_path):
    rows = [(i, f"http://a.example/{i}" if i % 3 else None, BODIES[i % len(BODIES)] and BODIES[i % len(BODIES)] + "y" * (i // 22), "x") for i in range(60)]
    check(round_trip(spark, rows, f"{tmp_path}/a"), rows)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")  # parts that end inside records
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        got = {r.record_id: r for r in read_records(spark, f"{tmp_path}/a").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    check(got, rows)


def test_small_payloads_are_not_compared(spark, tmp_path):
    got = round_trip(spark, [(1, "u", "ab", ""), (2, "u", "ab", ""), (3, "u", "abc", ""), (4, "u", "abc", "")], f"{tmp_path}/a", least_bytes=3)
    assert [got[f"<urn:page:{i}>"].record_type for i in (1, 2, 3, 4)] == ["response", "response", "revisit", "response"]


def test_foreign_and_damaged_archives(spark, tmp_path):
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:%d>\r\ncontent-length: 4\r\n\r\n\x00\xff\r\n\r\n\r\n"
    os.makedirs(f"{tmp_path}/a")
    with open(f"{tmp_path}/a/one.warc", "wb") as file:
        file.write(record % 1 + record % 2 + (record % 3)[:-7])
    got = read_records(spark, f"{tmp_path}/a").select("record_id", F.hex("payload")).collect()
    assert sorted(map(tuple, got)) == [("<urn:x:1>", "00FF0D0A"), ("<urn:x:2>", "00FF0D0A")]


def test_empty_table(spark, tmp_path):
    assert round_trip(spark, [], f"{tmp_path}/a") == {}
