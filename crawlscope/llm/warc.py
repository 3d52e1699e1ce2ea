"""Web pages written to WARC archives and read back.

Writing stores every payload once: of pages with equal payloads one becomes a response
record, and the others revisit it.

Reading has to cope with large files that many tasks read in parts. The marker that starts a
record can also stand inside a payload, so a task cannot tell real records from false ones.
Each marker is therefore taken as a candidate with the offset at which its record would end.
Jumping along these offsets from the start of the file, in doubling steps, marks the
candidates that are real; all others are payload and are put back where they came from.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlscope.llm.stored import stored

MARKER = "WARC/1."
_CRLF = "\r\n"
_END = _CRLF * 2
_HEX32, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(data: Column) -> Column:
    """The SHA-1 of a column in upper-case base 32, from 20 bits of its hex form at a time."""
    groups = [F.lpad(F.conv(F.substring(F.sha1(data), at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*groups), _HEX32, _BASE32)


def revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(page_id, refers_to) of pages whose payload a page with a larger id has too.

    Only payloads of ``least_bytes`` or more are compared. Just ids and digests are shuffled.
    """
    body = F.coalesce("html", F.lit("")).cast("binary")
    prints = pages.select("page_id", F.octet_length(body).alias("bytes"), F.sha1(body).alias("digest"))
    prints = prints.filter(F.col("page_id").isNotNull() & (F.col("bytes") >= least_bytes)).drop("bytes")
    latest = prints.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return prints.join(latest, "digest").filter("page_id < refers_to").select("page_id", "refers_to")


def write_pages(pages: DataFrame, path: str, date: str = "2026-05-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write ``pages`` (page_id, url, html) as uncompressed WARC files into the new folder ``path``.

    A null html is an empty payload, a null url is left out, and line breaks in a url are
    escaped. Rows without a page_id cannot be named and are not written. Rows with equal
    page_id and payload each become a record.
    """
    known = stored(revisits(pages, least_bytes).distinct(), "revisits").select(F.col("page_id").alias("id"), "refers_to")
    rows = pages.filter(F.col("page_id").isNotNull()).join(known, F.col("page_id") == F.col("id"), "left")
    html = F.coalesce("html", F.lit(""))
    again = F.col("refers_to").isNotNull()

    def name(page_id: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(page_id), F.lit(">"))

    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}Content-Length: "),
        F.octet_length(html), F.lit(_END),
    )
    block = F.concat(http, F.when(again, "").otherwise(html))
    fields = {
        "WARC-Type": F.when(again, "revisit").otherwise("response"),
        "WARC-Record-ID": name("page_id"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.regexp_replace("url", r"[\r\n]", "%0A"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), sha1_base32(html.cast("binary"))),
        "WARC-Refers-To": F.when(again, name("refers_to")),
        "WARC-Profile": F.when(again, _PROFILE),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block),
    }
    lines = [F.concat(F.lit(f"{field}: "), value) for field, value in fields.items()]
    head = F.concat_ws(_CRLF, F.lit(f"{MARKER}1"), *lines)  # skips fields that are null
    record = F.concat(head, F.lit(_END), block)
    rows.select(record.alias("value")).write.option("lineSep", _END).text(path)


def _field(name: str) -> Column:
    """A header field of a record, or null."""
    found = F.regexp_extract("head", rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def _misplaced(pieces: pa.Table) -> pa.Table:
    """Pieces of one file that are not a whole record, with the record they belong to.

    ``pieces`` are the stretches between markers. A piece is a real record if following
    record ends from the start of the file leads to it.
    """
    pieces = pieces.sort_by([("block", "ascending"), ("seq", "ascending")])
    size, head, length = (np.asarray(pieces[c].fill_null(-1)) for c in ("size", "head", "length"))
    n, mark = len(size), len(MARKER)
    start = np.cumsum(size + mark) - size - 2 * mark  # of each piece's marker; the first piece has none
    end_of_file = start[-1] + mark + size[-1]
    end = np.where((length >= 0) & (head < size), start + mark + head + len(_END) + length + len(_END), -1)
    following = np.searchsorted(start[1:], end) + 1
    meets = (following < n) & (start[np.minimum(following, n - 1)] == end)
    # n stands for the proper end of the file, n + 1 for nowhere.
    jump = np.concatenate([np.where(meets, following, np.where(end == end_of_file, n, n + 1)), [n, n + 1]])
    whole = jump[:n] <= n
    real = np.zeros(n + 2, dtype=bool)
    real[min(1, n)] = n > 1 and size[0] == 0
    for _ in range(n.bit_length()):
        real[jump[real]] = True
        jump = jump[jump]
    real = real[:n] & whole
    owner = np.maximum.accumulate(np.where(real, np.arange(n), 0))
    inside = real[owner] & (start < end[owner])
    several = np.bincount(owner[inside], minlength=n) > 1
    odd = ~real | several[owner]
    seq = np.asarray(pieces["seq"])
    record = pa.array(seq[owner], mask=~inside)
    return pa.table({"odd": pa.array(seq), "record": record}).filter(pa.array(odd))


def _put_together(pieces: pa.Table) -> pa.Table:
    """One record from its pieces, with the markers that cut them."""
    pieces = pieces.sort_by("seq")
    return pa.table({"data": pa.array([MARKER.encode().join(pieces["data"].to_pylist())], pa.binary())})


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the uncompressed WARC files in ``path``.

    Columns: ``record_type``, ``record_id``, ``target_uri``, ``refers_to`` and
    ``payload_digest`` as in the headers, ``http_length`` (the Content-Length of a stored
    HTTP response) and ``payload`` (binary, without HTTP headers). Files are read in parts
    of any size. A record that is cut short, and what follows it in its file, cannot be
    reached and is left out.
    """
    head = F.substring_index("value", _END, 1)
    length = F.regexp_extract(head, r"(?i)\r\nContent-Length:[ \t]*(\d{1,18})", 1)
    pieces = stored(
        spark.read.option("lineSep", MARKER).text(path).select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("seq"),
            F.col("value").cast("binary").alias("data"),
            F.octet_length("value").cast("long").alias("size"),
            F.octet_length(head).cast("long").alias("head"),
            F.when(length != "", length.cast("long")).alias("length"),
        ),
        "warc-pieces",
    )
    # Per file only numbers meet in one task: three for each marker.
    odd = stored(pieces.drop("data").groupBy("file").applyInArrow(_misplaced, "odd long, record long"), "warc-odd")
    plain = pieces.join(odd, F.col("seq") == F.col("odd"), "left_anti").select("data")
    mended = (
        pieces.join(odd.filter("record is not null"), F.col("seq") == F.col("odd"))
        .select("record", "seq", "data").groupBy("record").applyInArrow(_put_together, "data binary")
    )
    text = F.col("data").cast("string")
    records = plain.unionByName(mended).withColumn("head", F.substring_index(text, _END, 1))
    size = _field("Content-Length").cast("int")
    records = records.withColumn("body", F.substring("data", F.octet_length("head") + 1 + len(_END), size))
    http = F.coalesce(_field("Content-Type").startswith("application/http"), F.lit(False))
    http_head = F.when(http, F.substring_index(F.col("body").cast("string"), _END, 1))
    return records.withColumn("http_head", http_head).select(
        _field("WARC-Type").alias("record_type"),
        _field("WARC-Record-ID").alias("record_id"),
        _field("WARC-Target-URI").alias("target_uri"),
        _field("WARC-Refers-To").alias("refers_to"),
        _field("WARC-Payload-Digest").alias("payload_digest"),
        F.regexp_extract("http_head", r"(?i)\r\nContent-Length:[ \t]*(\d{1,18})", 1).try_cast("long").alias("http_length"),
        F.when(http, F.substring("body", F.octet_length("http_head") + 1 + len(_END), size)).otherwise(F.col("body")).alias("payload"),
    )
