"""WARC archives as a Spark data source, and pages archived with payloads stored once.

``spark.read.format("warc")`` has a partition per archive file. Headers are parsed first;
conditions on them that Spark hands down decide whether a record's block is read at all, as
does the choice of columns: other blocks are skipped by their length. Archives are written with
each record compressed by itself, as is usual for them.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

from clinilake.llm.storage import shared_folder, small_side, stored

SCHEMA = "record_type string, record_id string, target_uri string, refers_to_uri string, page_id string, refers_to_page string, payload_digest string, content_length long, payload_length long, payload binary"

#: Columns that headers alone answer.
_HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "page_id": "X-Page-ID",
    "refers_to_page": "X-Refers-To-Page-ID",
    "payload_digest": "WARC-Payload-Digest",
}

#: A file is closed once it has so many bytes.
FILE_BYTES = 64 << 20
COMPRESSION = 3

VERSION = b"WARC/1.1\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _lines(headers: dict[str, str]) -> bytes:
    clean = {name: str(value).replace("\r", " ").replace("\n", " ") for name, value in headers.items()}
    return "".join(f"{name}: {value}\r\n" for name, value in clean.items()).encode() + b"\r\n"


def record(row, date: str) -> bytes:
    """One WARC record: an HTTP response with its payload, or a revisit with its HTTP headers only."""
    payload = bytes(row["payload"] or b"")
    revisit = row["record_type"] == "revisit"
    length = row["payload_length"] if revisit else len(payload)
    block = b"HTTP/1.1 200 OK\r\n" + _lines({"Content-Type": "text/html; charset=utf-8", "Content-Length": length})
    block += b"" if revisit else payload
    headers = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": row["target_uri"],
        "WARC-Payload-Digest": "sha1:" + row["payload_digest"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        headers |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To-Target-URI": row["refers_to_uri"]}
    headers |= {_HEADERS[name]: row[name] for name in ("page_id", "refers_to_page") if row[name] is not None}
    return VERSION + _lines(headers) + block + b"\r\n\r\n"


def _read_headers(file) -> dict[str, str] | None:
    """The headers of the next record, by lower-case name; None at the end of the file."""
    line = file.readline()
    while line in (b"\r\n", b"\n"):
        line = file.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    headers, last = {}, ""
    while (line := file.readline()) not in (b"\r\n", b"\n", b""):
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if text[:1] in " \t" and last:
            headers[last] += " " + text.strip()
        else:
            last, _, value = text.partition(":")
            last = last.strip().lower()
            headers[last] = value.strip()
    return headers


def _http_parts(file, length: int, with_payload: bool) -> tuple[int, int, bytes | None]:
    """How many of a block's ``length`` bytes were read, the payload's length by the HTTP headers, and the payload if wanted."""
    stated, used = None, 0
    while used < length:
        line = file.readline(length - used)
        used += len(line)
        if line in (b"\r\n", b"\n", b""):
            break
        if line.lower().startswith(b"content-length:"):
            stated = int(line.partition(b":")[2])
    payload = file.read(length - used) if with_payload else None
    return length if with_payload else used, length - used if stated is None else stated, payload


def _skip(file, length: int) -> None:
    while length > 0 and (part := file.read(min(length, 1 << 20))):
        length -= len(part)


class WarcPartition(InputPartition):
    def __init__(self, path: str):
        self.path = path


class WarcReader(DataSourceReader):
    """Plans a partition per file and keeps the conditions on headers that it can test itself."""

    def __init__(self, schema: StructType, options: dict):
        self.columns, self.path, self.conditions = schema.names, options["path"], []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for condition in filters:
            column = getattr(condition, "attribute", (None,))[0]
            if column in _HEADERS and isinstance(condition, EqualTo | In):
                values = {condition.value} if isinstance(condition, EqualTo) else set(condition.value)
                self.conditions.append((column, values))
            else:
                yield condition

    def partitions(self) -> list[WarcPartition]:
        files, path = fs.FileSystem.from_uri(self.path)
        found = [f.path for f in files.get_file_info(fs.FileSelector(path, recursive=True)) if f.is_file]
        return [WarcPartition(name) for name in sorted(found) if name.endswith((".warc", ".warc.gz"))] or [WarcPartition("")]

    def read(self, partition: WarcPartition) -> Iterator[tuple]:
        if not partition.path:
            return
        files, _ = fs.FileSystem.from_uri(self.path)
        if partition.path.endswith(".gz"):
            file = io.BufferedReader(files.open_input_stream(partition.path, compression="gzip"), 1 << 20)
        else:
            file = io.BufferedReader(files.open_input_file(partition.path), 1 << 20)
        with file:
            yield from self._records(file)

    def _records(self, file) -> Iterator[tuple]:
        wants_block = bool({"payload", "payload_length"} & set(self.columns))
        while (headers := _read_headers(file)) is not None:
            row = {name: headers.get(header.lower()) for name, header in _HEADERS.items()}
            if row["payload_digest"]:
                row["payload_digest"] = row["payload_digest"].rpartition(":")[2]
            length = row["content_length"] = int(headers.get("content-length", 0))
            chosen = all(row[name] in values for name, values in self.conditions)
            end = file.tell() + length if file.seekable() else None
            used = 0
            if chosen:
                if wants_block and headers.get("content-type", "").startswith("application/http"):
                    used, row["payload_length"], row["payload"] = _http_parts(file, length, "payload" in self.columns)
                elif wants_block:
                    row["payload_length"] = length
                    if "payload" in self.columns:
                        used, row["payload"] = length, file.read(length)
                yield tuple(row.get(name) for name in self.columns)
            if end is None:
                _skip(file, length - used)
            else:
                file.seek(end)


class WarcFiles(WriterCommitMessage):
    def __init__(self, names: list[str]):
        self.names = names


class WarcWriter(DataSourceWriter):
    """Writes records to files with unfinished names, which the commit turns into final ones.

    Files of a lost or repeated task keep their unfinished names, which readers ignore.
    """

    def __init__(self, options: dict):
        self.path = options["path"]
        self.date = options.get("date") or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator) -> WarcFiles:
        files, folder = fs.FileSystem.from_uri(self.path)
        files.create_dir(folder, recursive=True)
        names, file = [], None
        for row in iterator:
            if file is None:
                names.append(f"{folder}/{uuid.uuid4().hex}.warc.gz")
                file = files.open_output_stream(names[-1] + ".part")
            file.write(gzip.compress(record(row, self.date), COMPRESSION, mtime=0))
            if file.tell() >= FILE_BYTES:
                file.close()
                file = None
        if file is not None:
            file.close()
        return WarcFiles(names)

    def commit(self, messages: list[WarcFiles | None]) -> None:
        files, _ = fs.FileSystem.from_uri(self.path)
        for name in (name for message in messages if message for name in message.names):
            files.move(name + ".part", name)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``; ``df.write.format("warc").mode("append").save(folder)``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; write to a new folder")
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make the format known to the session, and let Spark hand conditions down to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_archives(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The records under ``folder``; naming ``columns`` keeps payloads unread that nobody asks for."""
    register(spark)
    fields = [f for f in StructType.fromDDL(SCHEMA) if not columns or f.name in columns]
    return spark.read.format("warc").schema(StructType(fields)).load(folder)


def archive_pages(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write a record for each row of ``pages(page_id, url, html, ...)`` to new files under ``folder``.

    The payload is the html in UTF-8 (null: empty). Of pages with equal payloads of at least
    ``least_bytes`` bytes the one with the smallest page_id is written as response, the others
    as revisits without a payload; smaller payloads are always written. A record's target is
    the page's url, or ``urn:page:ID`` if that is null; the page_id has a header of its own. Pages
    without a page_id are always responses, since nothing could refer to them.

    Only ids, urls and digests are shuffled to find equal payloads, and payloads only if more
    pages are revisits than a broadcast may hold.
    """
    register(pages.sparkSession)

    @F.arrow_udf("string")
    def digest(payload: pa.Array) -> pa.Array:
        return pa.array([payload_digest(p.as_py()) for p in payload])

    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    page = F.col("page_id").cast("long")
    target = F.coalesce("url", F.concat(F.lit("urn:page:"), page), F.concat(F.lit("urn:unnamed-page:"), F.uuid()))
    rows = pages.select(page.alias("page_id"), target.alias("target_uri"), payload.alias("payload"))
    rows = rows.withColumn("payload_digest", digest("payload")).withColumn("payload_length", F.length("payload").cast("long"))
    named = stored(rows.where("page_id is not null").select("page_id", "target_uri", "payload_digest", "payload_length"))
    named = named.where(F.col("payload_length") >= least_bytes)
    first = named.groupBy("payload_digest").agg(F.min(F.struct("page_id", "target_uri")).alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = named.join(first, "payload_digest").where("page_id <> first.page_id").select(
        F.col("page_id").alias("of_page"), F.col("payload_digest").alias("of_digest"), "first"
    )
    revisit = F.col("first").isNotNull()
    (
        rows.join(small_side(revisits.distinct()), (F.col("page_id") == F.col("of_page")) & (F.col("payload_digest") == F.col("of_digest")), "left")
        .select(
            F.when(revisit, "revisit").otherwise("response").alias("record_type"),
            F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")).alias("record_id"),
            "target_uri",
            F.col("first.target_uri").alias("refers_to_uri"),
            F.col("page_id").cast("string").alias("page_id"),
            F.col("first.page_id").cast("string").alias("refers_to_page"),
            "payload_digest",
            F.lit(None).cast("long").alias("content_length"),
            "payload_length",
            F.when(~revisit, F.col("payload")).alias("payload"),
        )
        .write.format("warc")
        .mode("append")
        .save(folder)
    )


def archive_report(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in a new shared folder, and list what the archives hold for each page.

    For responses, length and digest are taken from the payload as read back; revisits have
    those that their headers state. Pages without a page_id have a null one here, too.
    """
    spark = pages.sparkSession
    root = shared_folder(spark)
    folder = f"{root if ':/' in root else 'file://' + root}/archives-{uuid.uuid4().hex}"
    archive_pages(pages, folder)

    @F.arrow_udf("string")
    def digest(payload: pa.Array) -> pa.Array:
        return pa.array([payload_digest(p.as_py()) for p in payload])

    page = F.col("page_id").try_cast("long").alias("page_id")
    full = read_archives(spark, folder, "record_type", "page_id", "payload").where("record_type = 'response'")
    revisits = read_archives(spark, folder, "record_type", "page_id", "refers_to_page", "payload_digest", "payload_length")
    return full.select(
        page, F.length("payload").cast("long").alias("payload_bytes"), digest("payload").alias("payload_digest"), "record_type", F.lit(None).cast("long").alias("refers_to")
    ).union(
        revisits.where("record_type = 'revisit'").select(page, "payload_length", "payload_digest", "record_type", F.col("refers_to_page").try_cast("long"))
    )
