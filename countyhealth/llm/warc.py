"""Web archives: writing WARC records and reading them back, past damaged stretches.

A record is one line of Spark's text writer, whose line separator is the blank lines that end a record; so archives
are plain WARC files on any store that Spark writes to.  A payload is stored once: pages with an equal payload are
revisits that refer to it.

The reader takes plain archives and archives of gzip members.  After a failed check it searches for the next member
or version line that holds a valid record, goes on there, and reports the bytes between as a gap.  Each mark is searched
for once, so the time grows with the archive's length however much of it is damaged.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countyhealth.session import checkpoint_dir, materialize
from countyhealth.sources.tables import read_table

BREAK = "\r\n"
END = "\r\n\r\n"
#: Records of one file at most.  The reader holds a whole file in memory.
RECORDS = 2000
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
#: A version line and the headers after it, up to the empty line.  Another version line among them means that the end is lost.
HEAD = re.compile(rb"WARC/1\.[01]\r\n((?:(?!WARC/1\.[01]\r\n)[^\r]++(?:\r(?!\n)[^\r]*+)*+\r\n)*+)\r\n")
MEMBER = re.compile(rb"\x1f\x8b\x08")
#: Compressed bytes that are read at a time.
STEP = 1 << 16
SCHEMA = ("archive string, offset long, length long, problem string, record_id string, record_type string, url string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")


def base32_sha1(data: Column) -> Column:
    """SHA-1 of a binary column in upper-case base32, as archives spell it."""
    hexed = F.sha1(data)
    digits = [F.lpad(F.conv(F.substring(hexed, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def archive_records(pages: DataFrame, key: str, url: str, payload: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """One WARC record (column `value`) for each page: a response, or a revisit of an equal payload.

    Of pages with equal payloads the one with the largest key is the response.  A null payload is an empty one.  Rows
    that repeat key and payload of a response are responses too.  Only keys and digests are shuffled for this.
    """
    body = F.coalesce(F.col(payload).cast("string"), F.lit(""))
    rows = pages.select(F.col(key).cast("long").alias("id"), F.regexp_replace(F.col(url).cast("string"), r"[\x00-\x20]", "%20").alias("url"), body.alias("body"))
    rows = rows.withColumn("digest", base32_sha1(F.encode("body", "UTF-8")))
    digests = materialize(rows.select("id", "digest"), "digests")
    first = digests.groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = digests.join(first, "digest").where("not id <=> first").select(F.col("id").alias("of"), F.col("digest").alias("same"), "first").distinct()
    rows = rows.join(materialize(again, "revisits"), F.col("id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("same")), "left")

    name = lambda k: F.concat(F.lit("<urn:page:"), F.coalesce(k.cast("string"), F.lit("")), F.lit(">"))
    line = lambda head, value: F.concat(F.lit(head + ": "), value, F.lit(BREAK))
    revisit = F.col("first").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("body").cast("string"), F.lit(END))
    rows = rows.withColumn("http", http).withColumn("block", F.when(revisit, F.col("http")).otherwise(F.concat("http", "body")))
    return rows.select(F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")), line("WARC-Record-ID", name(F.col("id"))),
        line("WARC-Date", F.lit(date)), F.coalesce(line("WARC-Target-URI", F.col("url")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", name(F.col("first"))), line("WARC-Profile", F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"), line("Content-Length", F.octet_length("block").cast("string")),
        F.lit(BREAK), "block").alias("value"))


def write_archives(records: DataFrame, folder: str) -> None:
    """Write records as WARC files into a new folder."""
    records.write.option("lineSep", END).option("maxRecordsPerFile", RECORDS).text(folder)


def record_at(data: bytes, start: int) -> tuple[int, dict[str, str], bytes] | str:
    """The record at a place: its end, headers and block; or what is wrong with it."""
    if not VERSION.match(data, start):
        return "no version line"
    head = HEAD.match(data, start)
    if not head:
        return "headers without end"
    lines = head[1].decode("utf-8", "replace").split(BREAK)
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
        return "no length"
    end = head.end() + int(headers["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        return "wrong length"
    block = data[head.end():end]
    digest = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") == "response" and digest.startswith("sha1:"):
        if base64.b32encode(hashlib.sha1(block.partition(b"\r\n\r\n")[2]).digest()).decode() != digest[5:]:
            return "wrong digest"
    return end + 4, headers, block


def member_at(data: bytes, start: int) -> tuple[int, bytes] | str:
    """The gzip member at a place: its end and content; or what is wrong with it."""
    inflate, plain = zlib.decompressobj(31), []
    at = start
    try:
        while not inflate.eof and at < len(data):
            plain.append(inflate.decompress(data[at:at + STEP]))
            at += STEP
    except zlib.error:
        return "damaged member"
    return (min(at, len(data)) - len(inflate.unused_data), b"".join(plain)) if inflate.eof else "member without end"


def salvage(data: bytes) -> Iterator[tuple[int, int, str, dict[str, str], bytes]]:
    """Every valid record of an archive and every gap, as (offset, length, problem, headers, block) in file order.

    `problem` is empty for records.  Records of a gzip member have the member's offset and length.
    """
    at, bad, problem = 0, None, ""
    # The next place of each mark, as far as it is known.
    marks = {VERSION: -1, MEMBER: -1}
    while at < len(data):
        found: list[tuple[int, int, str, dict[str, str], bytes]] = []
        if MEMBER.match(data, at):
            member = member_at(data, at)
            wrong = member if isinstance(member, str) else ""
            if not isinstance(member, str):
                end = member[0]
                found = [(at, end - at, *rest) for _, _, *rest in salvage(member[1])]
        else:
            record = record_at(data, at)
            wrong = record if isinstance(record, str) else ""
            if not wrong:
                end = record[0]
                found = [(at, end - at, "", record[1], record[2])]
        if found:
            if bad is not None:
                yield bad, at - bad, problem, {}, b""
                bad = None
            yield from found
            at = end
            continue
        if bad is None:
            bad, problem = at, wrong or "empty member"
        for mark, place in marks.items():
            if place <= at:
                next_ = mark.search(data, at + 1)
                marks[mark] = next_.start() if next_ else len(data)
        at = min(marks.values())
    if bad is not None:
        yield bad, len(data) - bad, problem, {}, b""


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the WARC files in a folder, and a row with a `problem` for every gap of unreadable bytes.

    payload_bytes and payload_digest of a revisit are those of the payload it refers to; its payload is null.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in SCHEMA.split(", ")]
        kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
        schema = pa.schema([(part.split()[0], kinds[part.split()[1]]) for part in SCHEMA.split(", ")])
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, size = [], 0
                for offset, length, problem, headers, block in salvage(content.as_py()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    stated = re.search(rb"(?i)\r\ncontent-length: *([0-9]{1,18})", http)
                    revisit = headers.get("warc-type") == "revisit"
                    rows.append(dict(zip(names, (
                        path, offset, length, problem or None, headers.get("warc-record-id"), headers.get("warc-type"), headers.get("warc-target-uri"),
                        headers.get("warc-refers-to"), headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                        None if problem else int(stated[1]) if revisit and stated else len(payload), None if revisit or problem else payload))))
                    size += len(payload)
                    if size > 1 << 22:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(run, SCHEMA)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the `pages` table as archives below the shared checkpoint folder, and list what reading them back gives.

    These archives are new, so a gap in them is an error.
    """
    pages = read_table(spark, folder, "pages")
    target = f"{checkpoint_dir(spark).rstrip('/')}/archives-{spark.range(1).select(F.uuid()).first()[0]}"
    write_archives(archive_records(pages, "page_id", "url", "html"), target)
    number = lambda name: F.regexp_extract(name, "^<urn:page:(-?[0-9]*)>$", 1).try_cast("long")
    gap = F.raise_error(F.concat_ws(" ", F.lit("unreadable bytes in"), "archive", F.lit("at byte"), F.col("offset").cast("string")))
    return read_archives(spark, target).where(F.when(F.col("problem").isNull(), True).otherwise(gap.cast("boolean"))).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))
