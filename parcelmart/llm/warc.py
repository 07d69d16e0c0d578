"""WARC archives: writing crawled pages with revisit records, and reading archives that may be damaged.

Archives hold one gzip member per record. The reader checks each member's checksum, each record's length
and each payload's digest. After a failed check it looks for the next member or version line, whichever comes
first, recovers what follows and reports the bytes between as a gap. Of a damaged member it recovers the
records before the damage.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.llm.storage import broadcast_if_small, read_table, shared_folder, stored

#: An archive file ends with the record that reaches this size.
ARCHIVE_BYTES = 64 << 20
#: Payloads of at least so many bytes are stored once.
REVISIT_BYTES = 0
CHUNK = 1 << 20
MEMBER = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(page_id: int | None, url: str | None, payload: bytes, original: int | None, revisit: bool,
                date: str) -> bytes:
    """One WARC record: the page's response, or a revisit of the equal payload of page ``original``."""
    block = _HTTP % len(payload) + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", url or f"urn:page:{page_id}"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block))}
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:page:{original}>", "WARC-Profile": _PROFILE}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


@dataclass
class Record:
    """A record of an archive, or a gap: bytes that hold no sound record, with the reason."""

    offset: int
    length: int
    fields: dict[str, str] = field(default_factory=dict)
    block: bytes = b""
    fault: str | None = None

    @property
    def payload(self) -> bytes:
        return self.block.partition(b"\r\n\r\n")[2] if self.block.startswith(b"HTTP/") else self.block


def parse_record(data: bytes, at: int) -> tuple[Record, int]:
    """The record at ``at`` and where it ends; ValueError says which check failed."""
    version = _VERSION.match(data, at)
    if not version:
        raise ValueError("no version line")
    end = data.find(b"\r\n\r\n", at)
    if end < 0:
        raise ValueError("header without end")
    lines = data[version.end():end].decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    length = fields.get("content-length", "")
    if not length.isdecimal():
        raise ValueError("no content length")
    stop = end + 4 + int(length)
    if data[stop:stop + 4] != b"\r\n\r\n":
        raise ValueError("wrong length")
    record = Record(at, stop + 4 - at, fields, data[end + 4:stop])
    digest = fields.get("warc-payload-digest", "")
    if fields.get("warc-type") == "response" and digest.startswith("sha1:") and digest[5:] != payload_digest(record.payload):
        raise ValueError("wrong payload digest")
    return record, stop + 4


def parse_records(data: bytes) -> Iterator[Record]:
    """Records of uncompressed bytes, with a gap wherever checks fail."""
    at, bad, fault = 0, None, ""
    while at < len(data):
        try:
            record, end = parse_record(data, at)
        except ValueError as error:
            bad, fault = (at, str(error)) if bad is None else (bad, fault)
            following = _VERSION.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if bad is not None:
            yield Record(bad, at - bad, fault=fault)
            bad = None
        yield record
        at = end
    if bad is not None:
        yield Record(bad, len(data) - bad, fault=fault)


def _member(file: pa.NativeFile, at: int) -> tuple[bytes, int]:
    """Content and end of the gzip member at ``at``; ValueError if it is damaged."""
    inflate, parts = zlib.decompressobj(31), []
    file.seek(at)
    while not inflate.eof:
        chunk = file.read(CHUNK)
        if not chunk:
            raise ValueError("member cut short")
        at += len(chunk)
        try:
            parts.append(inflate.decompress(chunk))
        except zlib.error as error:
            raise ValueError("damaged member") from error
    return b"".join(parts), at - len(inflate.unused_data)


def _inflate_to_fault(inflate, data: bytes) -> tuple[bytes, bool]:
    """What ``data`` yields before its first fault, to the byte, and whether it has none."""
    before = inflate.copy()
    try:
        return inflate.decompress(data), True
    except zlib.error:
        if len(data) == 1:
            return b"", False
    half = len(data) // 2
    first, sound = _inflate_to_fault(before, data[:half])
    return (first + _inflate_to_fault(before, data[half:])[0] if sound else first), False


def _before_damage(file: pa.NativeFile, at: int) -> list[Record]:
    """Records at the start of the damaged gzip member at ``at``, up to the last one that its digest confirms.

    Damage can lie well before the byte at which inflating fails, so later records may hold it. If only the
    member's checksum fails, any record's header may be wrong, and none is returned.
    """
    inflate, parts, sound = zlib.decompressobj(31), [], True
    file.seek(at)
    while sound and not inflate.eof and (chunk := file.read(CHUNK)):
        part, sound = _inflate_to_fault(inflate, chunk)
        parts.append(part)
    records, confirmed = [], 0
    for record in parse_records(b"".join(parts)):
        if record.fault:
            return records[:confirmed]
        records.append(record)
        if record.fields.get("warc-type") == "response" and record.fields.get("warc-payload-digest", "").startswith("sha1:"):
            confirmed = len(records)
    return records if sound else []


def _next_start(file: pa.NativeFile, at: int, size: int) -> int:
    """Where the next gzip member or version line may start, from ``at`` on."""
    while at < size:
        file.seek(at)
        chunk = file.read(CHUNK)
        found = _START.search(chunk)
        if found:
            return at + found.start()
        at += max(len(chunk) - 9, 1)  # a version line has 10 bytes
    return size


def read_archive(file: pa.NativeFile) -> Iterator[Record]:
    """Records and gaps of an archive in file order, compressed by member or plain.

    Offsets are the file's; those of several records in one member are the member's. A damaged member is a
    gap even where its first records are recovered; they come before it, with its offset and no length. One
    member, or one file with plain records, is held in memory.
    """
    size, plain = file.size(), None
    at, bad, fault, recovered = 0, None, "", []
    while at < size:
        file.seek(at)
        head, early = file.read(10), []
        try:
            if _VERSION.match(head):
                if plain is None:
                    file.seek(0)
                    plain = file.read()
                record, end = parse_record(plain, at)
                # Members can hold text as it is; what was recovered from one isn't reported again.
                found = [] if (record.fields, record.block) in recovered else [record]
            elif head.startswith(MEMBER):
                try:
                    data, end = _member(file, at)
                except ValueError:
                    early = _before_damage(file, at)
                    raise
                found = [Record(at, end - at, r.fields, r.block, r.fault) for r in parse_records(data)]
            else:
                raise ValueError("no member or version line")
        except ValueError as error:
            if early and bad is not None:
                yield Record(bad, at - bad, fault=fault)
            if early:
                yield from (Record(at, 0, r.fields, r.block) for r in early)
                recovered = [(r.fields, r.block) for r in early]
            bad, fault = (at, str(error)) if bad is None or early else (bad, fault)
            at = _next_start(file, at + 1, size)
            continue
        # Within a gap, a member without any record is part of a damaged record's payload.
        if bad is None or any(not r.fault for r in found):
            if bad is not None:
                yield Record(bad, at - bad, fault=fault)
                bad, recovered = None, []
            yield from found
        at = end
    if bad is not None:
        yield Record(bad, size - bad, fault=fault)


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = REVISIT_BYTES,
                   archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write one record per page below ``folder``, which all executors reach; returns (path, records).

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, that with the largest page_id is a
    response and the others revisit it; rows that tie for the largest id are all responses. A NULL html is
    an empty payload. A NULL page_id revisits a page that has one, and is a response where none has. Files
    of failed attempts aren't listed.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    shared = stored(rows.where(F.octet_length("payload") >= revisit_bytes).groupBy(F.col("digest").alias("shared"))
                    .agg(F.count("*").alias("n"), F.max("page_id").alias("original")).where("n > 1").drop("n"))
    placed = rows.join(broadcast_if_small(shared), F.col("digest") == F.col("shared"), "left").select(
        "page_id", "url", "payload", "original")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        system.create_dir(base, recursive=True)
        done, out, path, n = [], None, "", 0
        for batch in batches:
            for page_id, url, payload, original in zip(*(c for c in batch.columns)):
                page, first = page_id.as_py(), original.as_py()
                revisit = first is not None and page != first
                data = page_record(page, url.as_py(), payload.as_py(), first, revisit, date)
                if out is None:
                    path, n = f"{base}/pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(path, compression=None)
                squeeze = zlib.compressobj(5, zlib.DEFLATED, 31)
                out.write(squeeze.compress(data) + squeeze.flush())
                n += 1
                if out.tell() >= archive_bytes:
                    out.close()
                    done, out = [*done, (path, n)], None
        if out is not None:
            out.close()
            done.append((path, n))
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.string()), pa.array([k for _, k in done], pa.int64())],
                                         ["path", "records"])

    return stored(placed.mapInArrow(write, "path string, records long"))


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record or gap in the files that ``archives(path)`` lists on ``folder``'s file system.

    Gaps have ``fault``, the check that failed, and no other field than path, offset and length.
    """
    schema = ("path string, offset long, length long, record_type string, record_id string, refers_to string, "
              "target_uri string, payload_digest string, payload_bytes long, payload binary, fault string")
    names = [x.split()[0] for x in schema.split(", ")]
    kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.binary(), pa.string()]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system = fs.FileSystem.from_uri(folder)[0] if "://" in folder or folder.startswith("file:") else fs.LocalFileSystem()
        batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                with system.open_input_file(path) as file:
                    for r in read_archive(file):
                        get = r.fields.get
                        inner = re.search(rb"(?i)\r\ncontent-length: *(\d+)", r.block[:CHUNK]) if get("warc-type") == "revisit" else None
                        size = None if r.fault else int(inner[1]) if inner else len(r.payload)
                        digest = (get("warc-payload-digest") or "").removeprefix("sha1:") or None
                        rows.append((path, r.offset, r.length, get("warc-type"), get("warc-record-id"), get("warc-refers-to"),
                                     get("warc-target-uri"), digest, size, None if r.fault else r.payload, r.fault))
                        held += len(r.block)
                        if held > 8 * CHUNK or len(rows) >= 5000:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    return archives.select("path").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back, and return what their records say of each page."""
    target = f"{shared_folder(spark)}/archives-{uuid.uuid4().hex}"
    archives = write_archives(read_table(spark, folder, "pages"), target)
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1)
    whole = lambda c: F.when(number(c) != "", number(c)).cast("long")
    return read_archives(archives, target).where("fault is null").select(
        whole("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        whole("refers_to").alias("refers_to"))
