"""Conversion of legacy ARC archives to WARC, and writing and reading WARC archives.

An ARC archive opens with a version block that names the fields of its header lines; each
header line ends with the length of the document after it. A WARC record gets an identifier,
a timestamp, a type and digests made from these.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcounts.llm.common import join_groups, map_slices, read_columns, stage
from stationcounts.session import scratch_dir

#: Header fields of the two ARC versions, as their version blocks list them.
ARC_FIELDS = {
    1: "URL IP-address Archive-date Content-type Archive-length",
    2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename "
       "Archive-length",
}
VISIBLE = "".join(map(chr, range(33, 127)))
CRAWLED = "20250101000000"
#: Records in one archive file.
ARCHIVE_RECORDS = 2000


def write_arc(rows: list[tuple], version: int = 1) -> bytes:
    """An ARC archive of (page_id, url, body) rows, each an HTTP response."""
    def line(url: str, kind: str, length: int) -> bytes:
        more = " 200 - - 0 pages.arc" if version == 2 else ""
        return f"{url} 0.0.0.0 {CRAWLED} {kind}{more} {length}\n".encode()

    intro = f"{version} 0 pages\n{ARC_FIELDS[version]}\n".encode()
    out = [line("filedesc://pages.arc", "text/plain", len(intro)), intro]
    for page, url, body in rows:
        head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        head += f"Content-Length: {len(body)}\r\n"
        head += "" if page is None else f"X-Page-Id: {page}\r\n"
        block = f"{head}\r\n".encode() + body
        # A URL may hold white space, which would break the header line.
        out += [b"\n", line(quote(url or "about:blank", safe=VISIBLE), "text/html", len(block)),
                block]
    return b"".join(out)


def read_arc(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and document of each record; the version block is not returned."""
    fields, at = ["Archive-length"], 0
    while at < len(archive):
        end = archive.index(b"\n", at)
        values = archive[at:end].decode("utf-8", "replace").split(" ")
        if not any(values):  # the line end between two records
            at = end + 1
            continue
        size = int(values[-1])
        block = archive[end + 1:end + 1 + size]
        if len(block) < size:
            raise ValueError(f"ARC record at byte {at} is cut off")
        at = end + 1 + size
        if values[0].startswith("filedesc:"):
            fields = block.decode().splitlines()[1].split(" ")
        elif len(values) != len(fields):
            raise ValueError(f"ARC header with {len(values)} fields instead of {len(fields)}")
        else:
            yield dict(zip(fields, values)), block


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(page: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page}:{digest}')}>"


def http_field(head: bytes, name: bytes) -> int | None:
    """An integer field of an HTTP header block."""
    for line in head.split(b"\r\n")[1:]:
        key, _, value = line.partition(b":")
        if key.lower() == name:
            return int(value)
    return None


def convert_arcs(arcs: DataFrame) -> DataFrame:
    """One row per ARC document of ``arcs`` (column ``archive``), ready to be a WARC record."""
    def run(archives):
        rows = []
        for archive in archives:
            for fields, block in read_arc(archive):
                head, _, payload = block.partition(b"\r\n\r\n")
                day = fields["Archive-date"]
                rows.append((
                    http_field(head, b"x-page-id"), fields["URL"],
                    f"{day[:4]}-{day[4:6]}-{day[6:8]}T{day[8:10]}:{day[10:12]}:{day[12:14]}Z",
                    base32_sha1(payload), head, payload))
        return tuple(zip(*rows)) or ([],) * 6

    return map_slices(arcs.select("archive"), run, "page_id long, uri string, date string, "
                      "digest string, head binary, payload binary", rows=1)


def mark_revisits(records: DataFrame, least: int = 0) -> DataFrame:
    """Adds refers_to: the smallest page_id with the same payload, null for that page itself.

    Payloads shorter than ``least`` bytes are never revisits.
    """
    keys = records.where(F.length("payload") >= least).select("page_id", "digest")
    firsts = keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"),
                                        F.count("*").alias("pages"))
    revisits = (join_groups(keys, firsts.where("pages > 1"), "digest", "pages")
                .where(F.col("refers_to").isNotNull()
                       & ~F.col("refers_to").eqNullSafe(F.col("page_id")))
                .select(F.col("page_id").alias("_page"), F.col("digest").alias("_digest"),
                        "refers_to").distinct())
    return records.join(revisits, records["page_id"].eqNullSafe(revisits["_page"])
                        & (records["digest"] == revisits["_digest"]), "left").drop(
        "_page", "_digest")


def write_warcs(records: DataFrame, path: str) -> None:
    """Writes the records as gzipped WARC files; revisits keep the HTTP header only."""
    def run(pages, uris, dates, digests, heads, payloads, refers):
        out = []
        for page, uri, date, digest, head, payload, first in zip(
                pages, uris, dates, digests, heads, payloads, refers):
            block = head + b"\r\n\r\n" + (payload if first is None else b"")
            fields = {
                "WARC-Type": "response" if first is None else "revisit",
                "WARC-Record-ID": record_id(page, digest), "WARC-Date": date,
                "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{digest}",
                "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
                "Content-Type": "application/http; msgtype=response",
                "Content-Length": len(block)}
            if first is not None:
                fields |= {
                    "WARC-Profile": "http://netpreserve.org/warc/1.0/revisit/"
                                    "identical-payload-digest",
                    "WARC-Refers-To": record_id(first, digest), "X-Refers-To-Page-Id": first}
            lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
            out.append(f"WARC/1.0\r\n{lines}\r\n".encode() + block)
        return [out]

    columns = ["page_id", "uri", "date", "digest", "head", "payload", "refers_to"]
    # Two line ends close a WARC record; the text writer puts them after each row.
    (map_slices(records.select(*columns), run, "record binary")
     .select(F.col("record").cast("string").alias("value")).write
     .option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", ARCHIVE_RECORDS).text(path))


def read_warc(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an uncompressed WARC archive."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        lines = archive[at:end].decode().split("\r\n")[1:]
        fields = dict(line.split(": ", 1) for line in lines)
        start = end + 4
        at = start + int(fields["Content-Length"])
        yield fields, archive[start:at]
        at += 4


def read_warcs(spark: SparkSession, path: str) -> DataFrame:
    """Page, payload size and digest, record type and reference of each record below ``path``.

    A response whose payload doesn't have the size and digest of its headers is an error.
    """
    def run(files):
        rows = []
        for file in files:
            for fields, block in read_warc(gzip.decompress(file)):
                head, _, payload = block.partition(b"\r\n\r\n")
                first = fields.get("X-Refers-To-Page-Id")
                size = http_field(head, b"content-length")
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if first is None and (size, digest) != (len(payload), base32_sha1(payload)):
                    raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
                rows.append((http_field(head, b"x-page-id"), size, digest,
                             fields["WARC-Type"], None if first is None else int(first)))
        return tuple(zip(*rows)) or ([],) * 5

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return map_slices(files.select("content"), run, "page_id long, payload_bytes long, "
                      "payload_digest string, record_type string, refers_to long", rows=1)


def archive_pages(pages: DataFrame, path: str, version: int = 1) -> DataFrame:
    """Converts ``pages`` from ARC to WARC archives below ``path`` and reads those back.

    Returns a row per page. A null html is an empty payload, and empty payloads are equal like
    any others; a null url is written as about:blank. Repeated rows of the page that others
    refer to are all responses.
    """
    spark = pages.sparkSession
    arcs = map_slices(
        pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary")),
        lambda *columns: [[write_arc(list(zip(*columns)), version)]], "archive binary")
    write_warcs(mark_revisits(stage(convert_arcs(arcs), "arc-records")), path)
    return read_warcs(spark, path)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every page and lists the records read back from the archives."""
    return archive_pages(read_columns(spark, folder, "pages", "page_id", "url", "html"),
                         scratch_dir(spark, "warc"))
