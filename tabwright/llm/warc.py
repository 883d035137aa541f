"""Write web pages as WARC archives and put them together again.

Archives are read as text whose line separator is the beginning of a record, so
a task holds a record at a time, and an archive that isn't compressed is read in
parallel splits.  Long records are written in segments; reading groups the
segments by the record they continue, orders them, checks their total length
and removes the chunked framing of the HTTP transfer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright._shipping import ship_by_value
from tabwright.io import read_table
from tabwright.runtime import cut_lineage, scratch_path

VERSION = "WARC/1.1\r\n"
BLANK = "\r\n\r\n"
#: So many revisits (some 100 MB) are sent to the pages; more are joined by shuffle.
BROADCAST_REVISITS = 500_000
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


def chunked(payload: bytes, size: int = 4096) -> bytes:
    """A payload in chunked transfer framing.

    A chunk also ends inside every record beginning that the payload happens to
    hold, so none can be mistaken for the start of a record.
    """
    mark = VERSION.encode()
    parts = []
    for i, piece in enumerate(payload.split(mark)):
        piece = (mark[4:] if i else b"") + piece
        parts += [piece[at:at + size] for at in range(0, len(piece), size)]
        parts.append(mark[:4])
    parts.pop()
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts if p) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload of a body in chunked transfer framing; None if the framing is broken."""
    out, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            return None
        if size == 0:
            return b"".join(out)
        at = end + 2 + size
        if size < 0 or body[at:at + 2] != b"\r\n":
            return None
        out.append(body[end + 2:at])
        at += 2


def write_archive(pages: DataFrame, path: str, segment_bytes: int = 65_536, id_col: str = "page_id",
                  url_col: str = "url", html_col: str = "html", least_revisit: int = 100) -> None:
    """Write one record per page to compressed WARC files in the folder ``path``, one file a task.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one
    with the smallest id is a response and the others are revisits that refer to
    it.  A response longer than ``segment_bytes`` continues in further records.
    A null payload is empty.
    """
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                         F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"))
    prints = pages.select("id", F.octet_length("payload").alias("n"), F.sha2("payload", 256).alias("digest")).where(
        f"n >= {least_revisit}")
    first = prints.groupBy("digest").agg(F.min("id").alias("first"))
    revisits = cut_lineage(prints.join(first, "digest").where("id <> first").select("id", "digest", "first").distinct())
    if revisits.count() <= BROADCAST_REVISITS:
        revisits = F.broadcast(revisits)
    planned = (pages.withColumn("digest", F.sha2("payload", 256)).alias("p")
               .join(revisits.alias("r"), F.expr("p.id = r.id and p.digest = r.digest"), "left")
               .select(F.col("p.id").cast("string").alias("id"), "p.url", "p.payload", "p.digest",
                       F.col("r.first").cast("string").alias("first")))

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for page in batch.itertuples():
                yield pd.DataFrame({"record": list(_page_records(page, segment_bytes))})

    (planned.mapInPandas(records, "record binary").select(F.col("record").cast("string").alias("value"))
     .write.option("lineSep", BLANK).option("compression", "gzip").text(path))


def _page_records(page, segment_bytes: int) -> Iterator[bytes]:
    """The WARC records of one page, without the blank lines that end each."""
    name = f"<urn:page:{page.id}:{page.digest[:16]}>"
    uri = "".join(c if c > " " else "%%%02X" % ord(c) for c in page.url or "")
    common = [f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha256:{page.digest}"]

    def record(kind: str, block: bytes, *fields: str) -> bytes:
        head = [f"WARC-Type: {kind}", *fields, *common, f"Content-Length: {len(block)}"]
        return (VERSION + "\r\n".join(head) + BLANK).encode("utf-8", "surrogatepass") + block

    if page.first is not None:
        yield record("revisit", b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(page.payload),
                     f"WARC-Record-ID: {name}", f"WARC-Refers-To: <urn:page:{page.first}:{page.digest[:16]}>")
        return
    block = HTTP + chunked(page.payload)
    parts = [block[at:at + segment_bytes] for at in range(0, len(block), segment_bytes)]
    if len(parts) == 1:
        yield record("response", block, f"WARC-Record-ID: {name}")
        return
    yield record("response", parts[0], f"WARC-Record-ID: {name}", "WARC-Segment-Number: 1")
    for i, part in enumerate(parts[1:], 2):
        total = [f"WARC-Segment-Total-Length: {len(block)}"] if i == len(parts) else []
        yield record("continuation", part, f"WARC-Record-ID: {name[:-1]}:{i}>", f"WARC-Segment-Origin-ID: {name}",
                     f"WARC-Segment-Number: {i}", *total)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The pages of all archives in a folder, put together from their segments.

    Returns (id, url, record_type, refers_to, payload, payload_bytes,
    payload_digest, complete).  Ids are strings.  A revisit has no payload of its
    own; length and digest are those of the page it refers to.  ``complete`` is
    false, and the payload null, where a segment is missing or cut short, the
    lengths don't add up, the framing is broken or the digest differs.  Records
    that repeat an id and a payload are one page; other record types are left out.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [r for r in map(_parse_record, batch["value"]) if r]
            yield pd.DataFrame(rows, columns=["origin", "number", "total", "type", "url", "refers", "digest", "block"]
                               ).astype({"total": "Int64"})

    def assemble(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([_assemble(r.origin, r.segments) for r in batch.itertuples()], columns=[
                "id", "url", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest", "complete"]
                ).astype({"payload_bytes": "Int64"})

    fields = "number int, total long, type string, url string, refers string, digest string, block binary"
    lines = spark.read.option("lineSep", VERSION).text(path).where("value <> ''")
    segments = (lines.select(F.col("value").cast("binary").alias("value")).mapInPandas(parse, f"origin string, {fields}")
                .groupBy("origin").agg(F.collect_list(F.struct(*(f.split()[0] for f in fields.split(", ")))).alias("segments")))
    return segments.mapInPandas(assemble, "id string, url string, record_type string, refers_to string, payload binary, "
                                          "payload_bytes long, payload_digest string, complete boolean")


def _parse_record(record: bytes) -> tuple | None:
    head, _, rest = bytes(record).partition(BLANK.encode())
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n") if ": " in line)
    kind, size = fields.get("WARC-Type"), int(fields.get("Content-Length", 0))
    if kind not in ("response", "revisit", "continuation"):
        return None
    total = fields.get("WARC-Segment-Total-Length")
    block = rest[:size] if len(rest) >= size else None
    return (fields.get("WARC-Segment-Origin-ID") or fields.get("WARC-Record-ID"), int(fields.get("WARC-Segment-Number", 0)),
            int(total) if total else None, kind, fields.get("WARC-Target-URI"), fields.get("WARC-Refers-To"),
            fields.get("WARC-Payload-Digest", "").removeprefix("sha256:"), block)


def _page_id(name: str | None) -> str | None:
    return name and name.removeprefix("<urn:page:").rpartition(":")[0]


def _assemble(origin: str, segments) -> tuple:
    """One page from the segments of its record, in whatever order they come."""
    parts = {s["number"]: s for s in segments}
    first = parts[min(parts)]
    blocks = [parts[n]["block"] for n in sorted(parts)]
    numbers = sorted(parts) == ([0] if len(parts) == 1 else list(range(1, len(parts) + 1)))
    block = b"".join(blocks) if numbers and None not in blocks else None
    total = parts[max(parts)]["total"]
    if block is not None and len(parts) > 1 and len(block) != total:
        block = None
    head, _, body = (block or b"").partition(BLANK.encode())
    page = (_page_id(origin), first["url"] or None, first["type"], _page_id(first["refers"]))
    if first["type"] == "revisit":
        sizes = [int(line.split(b":")[1]) for line in head.split(b"\r\n") if line.startswith(b"Content-Length:")]
        return *page, None, sizes[0] if sizes else None, first["digest"], bool(sizes)
    payload = (unchunked(body) if b"Transfer-Encoding: chunked" in head else body) if block is not None else None
    if payload is None or hashlib.sha256(payload).hexdigest() != first["digest"]:
        return *page, None, None, first["digest"], False
    return *page, payload, len(payload), first["digest"], True


def archived_pages_query(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back and report each record."""
    path = scratch_path(spark, "warc")
    write_archive(read_table(spark, root, "pages"), path)
    return read_archive(spark, path).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "complete")


ship_by_value(__name__)
