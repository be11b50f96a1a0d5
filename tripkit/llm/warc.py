"""WARC archives of web captures: write them, read them back and put each capture together again.

A capture is a transaction of three records: the request, the response (or a revisit record, if an
earlier capture had the same payload) and metadata. Request and metadata name the response in
``WARC-Concurrent-To``; reading joins the records on it and gives one nested row per capture.

Every record of an archive starts with the version line and the id of the archive, a random one. This
pair separates the records when Spark reads the files as text, so that files are read in parallel
and payloads may hold anything, WARC records included. Archives of other writers are read file by file.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.common import PIECE, new_folder, read_table, shipped

#: Payloads with fewer bytes are always stored; a revisit record would be no shorter.
MIN_REVISIT_BYTES = 100
CRLF, BLANK = "\r\n", "\r\n\r\n"
#: What a revisit record says about the payload that it leaves out.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Columns of a record and the header fields that they come from.
FIELDS = {"type": "WARC-Type", "record_id": "WARC-Record-ID", "concurrent_to": "WARC-Concurrent-To", "url": "WARC-Target-URI",
          "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}


def record_start(archive_id: str) -> str:
    return f"WARC/1.1{CRLF}WARC-Warcinfo-ID: <urn:uuid:{archive_id}>{CRLF}"


def _lines(*lines) -> Column:
    """Header lines; a line whose value is null is left out."""
    return F.concat_ws(CRLF, *[F.lit(x) if isinstance(x, str) else F.concat(F.lit(x[0]), F.lit(": "), x[1]) for x in lines])


def _record(archive_id: str, head: Column, body: Column) -> Column:
    """A whole record but for the last line break, which the text writer adds."""
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return F.concat(F.lit(f"{record_start(archive_id)}WARC-Date: {now}{CRLF}"), head, F.lit(f"{CRLF}Content-Length: "),
                    F.octet_length(body).cast("string"), F.lit(BLANK), body, F.lit(CRLF))


def write_archives(pages: DataFrame, path: str) -> str:
    """Write the captures ``pages`` (``page_id``, ``url``, ``html``) as WARC files; returns the archive id.

    Of captures with equal payloads of at least 100 bytes, that with the smallest ``page_id`` is
    stored as a response and the others as revisits of it. A null ``html`` is an empty payload, a null
    ``url`` has no target address. Further columns are not stored.
    """
    archive_id = str(uuid.uuid4())
    payload = F.coalesce("html", F.lit(""))
    captures = pages.select(
        F.col("page_id").cast("string").alias("page"), F.col("page_id").alias("page_order"),
        F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A").alias("url"), payload.alias("payload"),
        F.sha2(payload.cast("binary"), 256).alias("digest"), F.octet_length(payload).alias("payload_bytes"),
        F.hex(F.xxhash64("url", payload)).alias("version"))
    shared = (captures.filter(F.col("payload_bytes") >= MIN_REVISIT_BYTES).groupBy("digest")
              .agg(F.min(F.struct("page_order", "page", "version")).alias("first"), F.count(F.lit(1)).alias("n"))
              .filter("n > 1").select("digest", "first"))
    captures = captures.join(shared, "digest", "left")
    name = lambda page, version, kind: F.concat(
        F.lit("<urn:page:"), F.coalesce(page, F.lit("")), F.lit(":"), version, F.lit(f":{kind}>"))
    own = lambda kind: name(F.col("page"), F.col("version"), kind)
    revisit = F.col("first").isNotNull() & ~F.col("first.page_order").eqNullSafe(F.col("page_order"))
    http = _lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8",
                  ("Content-Length", F.col("payload_bytes").cast("string")))
    target = ("WARC-Target-URI", F.col("url"))
    answer = _record(archive_id, _lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")), ("WARC-Record-ID", own("response")), target,
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("WARC-Profile", F.when(revisit, SAME_PAYLOAD)),
        ("WARC-Refers-To", F.when(revisit, name(F.col("first.page"), F.col("first.version"), "response"))),
        "Content-Type: application/http; msgtype=response"),
        F.concat(http, F.lit(BLANK), F.when(revisit, "").otherwise(F.col("payload"))))
    request = _record(archive_id, _lines(
        "WARC-Type: request", ("WARC-Record-ID", own("request")), ("WARC-Concurrent-To", own("response")), target,
        "Content-Type: application/http; msgtype=request"),
        F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(f" HTTP/1.1{BLANK}")))
    metadata = _record(archive_id, _lines(
        "WARC-Type: metadata", ("WARC-Record-ID", own("metadata")), ("WARC-Concurrent-To", own("response")), target,
        "Content-Type: application/warc-fields"),
        _lines(("pageId", F.col("page")), ("payloadBytes", F.col("payload_bytes").cast("string"))))
    (captures.select(F.explode(F.array(request, answer, metadata)).alias("value"))
     .write.option("lineSep", CRLF).option("compression", "gzip").text(path))
    return archive_id


def _field(head: Column, name: str) -> Column:
    found = F.regexp_extract(head, f"(?m)^{name}: *([^\r\n]*)", 1)
    return F.when(found != "", found)


def read_records(spark: SparkSession, path: str, archive_id: str) -> DataFrame:
    """The records of an archive: type, ids, address, other header fields and the block as bytes."""
    lines = spark.read.option("lineSep", record_start(archive_id)).text(path).filter(F.col("value") != "")
    head = F.substring_index("value", BLANK, 1)
    rows = lines.select(head.alias("head"), F.col("value").cast("binary").alias("raw"))
    length = _field(F.col("head"), "Content-Length").cast("int")
    return rows.select(
        *[_field(F.col("head"), header).alias(c) for c, header in FIELDS.items()],
        F.substring(F.col("raw"), F.octet_length("head") + 5, length).alias("block"))


def split_records(content: bytes) -> Iterator[list]:
    """The records of one WARC file, plain or gzipped, by the length that each states: the values of ``FIELDS`` and the block."""
    file = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        file = gzip.GzipFile(fileobj=file)
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue  # blank lines between records
        head = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head.setdefault(name.strip().lower(), value.strip())
        yield [*(head.get(name.lower()) for name in FIELDS.values()), file.read(int(head.get("content-length", 0)))]


def read_foreign_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of WARC files by any writer, in the columns of ``read_records``.

    A task holds one file at a time, which should therefore not exceed the usual size of about 1 GB.
    """
    names = [*FIELDS, "block"]
    kinds = [pa.string()] * len(FIELDS) + [pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        flush = lambda: pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)
        for batch in batches:
            for content in batch.column("content"):
                for record in split_records(content.as_py()):
                    rows.append(record)
                    size += len(record[-1])
                    if size > PIECE:
                        yield flush()
                        rows, size = [], 0
        yield flush()

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(shipped(run), ", ".join(f"{c} {'binary' if c == 'block' else 'string'}" for c in names))


def page_of(record_id: Column) -> Column:
    """The page id within a record id; null if the page had none."""
    return F.regexp_extract(record_id, "^<urn:page:([^:]*):", 1).try_cast("long")


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit record, with its request and metadata records nested in it.

    Captures whose request or metadata record is missing have null there. The digest of a response
    is computed from the payload read, that of a revisit is the one its record states. A capture that
    is stored twice gives two rows.
    """
    http = F.substring_index(F.col("block").cast("string"), BLANK, 1)
    payload = F.substring(F.col("block"), F.octet_length(http) + 5, F.octet_length("block"))
    answers = records.filter(F.col("type").isin("response", "revisit")).select(
        F.col("record_id").alias("capture"), "url", "type", "refers_to",
        F.when(F.col("type") == "response", payload).alias("payload"),
        F.when(F.col("type") == "response", F.sha2(payload, 256)).otherwise(
            F.regexp_replace("payload_digest", "^sha256:", "")).alias("payload_digest"))

    def others(kind: str) -> DataFrame:
        rows = records.filter((F.col("type") == kind) & F.col("concurrent_to").isNotNull())
        return (rows.select(F.col("concurrent_to").alias("capture"),
                            F.struct("record_id", F.col("block").cast("string").alias("text")).alias(kind))
                .groupBy("capture").agg(F.min(kind).alias(kind)))

    joined = answers.join(others("request"), "capture", "left").join(others("metadata"), "capture", "left")
    size = F.regexp_extract("metadata.text", "payloadBytes: *([0-9]+)", 1).try_cast("long")
    return joined.select(
        page_of(F.col("capture")).alias("page_id"), "url", "request",
        F.struct(F.col("capture").alias("record_id"), "type", "refers_to", "payload_digest",
                 size.alias("payload_bytes"), "payload").alias("response"), "metadata")


def page_archive(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages, read the archive back and report the stored payload of every page."""
    path = new_folder(spark, "warc")
    archive_id = write_archives(read_table(spark, base, "pages"), path)
    return assemble_captures(read_records(spark, path, archive_id)).select(
        "page_id", "response.payload_bytes", "response.payload_digest", F.col("response.type").alias("record_type"),
        page_of(F.col("response.refers_to")).alias("refers_to"))
