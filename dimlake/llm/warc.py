"""Web archives as seekable Zstandard bundles of WARC records."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimlake.llm.common import stored
from dimlake.session import scratch_path
from dimlake.sources.tables import read_table

# Frame types of the seekable Zstandard format: a skippable frame holds the
# seek table and ends with its own magic number.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_ID = re.compile(rb"<urn:page:(-?\d*)>")
_FRAMES_PER_TASK = 64
_INDEX = "page_id long, bundle string, frame int, offset long"


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    """A shared file system and the path in it; needs no JVM, so tasks can use it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


@dataclass
class Record:
    """One archived page; a revisit has no payload of its own but keeps its size and digest."""

    page_id: int | None
    url: str | None
    payload: bytes | None
    size: int
    digest: str
    refers_to: int | None = None

    def encoded(self, date: str) -> bytes:
        name = lambda n: b"<urn:page:%s>" % (b"" if n is None else str(n).encode())
        http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % self.size
        block = http + (self.payload or b"")
        head = [
            b"WARC/1.1",
            b"WARC-Type: " + (b"response" if self.refers_to is None else b"revisit"),
            b"WARC-Record-ID: " + name(self.page_id),
            b"WARC-Date: " + date.encode(),
            b"WARC-Target-URI: " + re.sub(rb"[\x00-\x20\x7f]", lambda m: b"%%%02X" % m[0][0], (self.url or "").encode()),
            b"WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(self.digest)),
            b"Content-Type: application/http; msgtype=response",
            b"Content-Length: %d" % len(block),
        ]
        if self.refers_to is not None:
            head[2:2] = [
                b"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                b"WARC-Refers-To: " + name(self.refers_to),
            ]
        return b"\r\n".join(head) + b"\r\n\r\n" + block + b"\r\n\r\n"

    @classmethod
    def parsed(cls, data: bytes, at: int) -> Record:
        """The record at ``at``; a response's size and digest are taken from its payload."""
        end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(b": ", 1) for line in data[at:end].split(b"\r\n")[1:])
        block = data[end + 4 : end + 4 + int(head[b"Content-Length"])]
        http, payload = block.split(b"\r\n\r\n", 1)
        number = lambda field: int(n) if (n := _ID.match(head[field])[1]) else None
        url = head[b"WARC-Target-URI"].decode() or None
        if head[b"WARC-Type"] == b"revisit":
            size = int(re.search(rb"Content-Length: (\d+)", http)[1])
            digest = base64.b32decode(head[b"WARC-Payload-Digest"].removeprefix(b"sha1:")).hex()
            return cls(number(b"WARC-Record-ID"), url, None, size, digest, number(b"WARC-Refers-To"))
        return cls(number(b"WARC-Record-ID"), url, payload, len(payload), hashlib.sha1(payload).hexdigest())


class BundleWriter:
    """Writes records to one file, in independently compressed frames with a seek table at the end."""

    def __init__(self, folder: str, date: str, frame_bytes: int, level: int = 3):
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        files, root = _opened(folder)
        files.create_dir(root)
        self.out = files.open_output_stream(f"{root}/{self.name}", compression=None)
        self.date, self.frame_bytes = date, frame_bytes
        self.packer = zstandard.ZstdCompressor(level=level)
        self.frame, self.filled, self.sizes, self.written = [], 0, [], 0

    def add(self, record: Record) -> tuple[int, int]:
        """The frame that holds the record and its offset inside, before compression."""
        place = len(self.sizes), self.filled
        data = record.encoded(self.date)
        self.frame.append(data)
        self.filled += len(data)
        if self.filled >= self.frame_bytes:
            self._flush()
        return place

    def _flush(self) -> None:
        packed = self.packer.compress(b"".join(self.frame))
        self.out.write(packed)
        self.sizes.append((len(packed), self.filled))
        self.written += len(packed)
        self.frame, self.filled = [], 0

    def close(self) -> None:
        if self.frame:
            self._flush()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.out.close()


class BundleReader:
    """Reads single frames of a bundle, found through its seek table."""

    def __init__(self, folder: str, name: str):
        files, root = _opened(folder)
        self.file = files.open_input_file(f"{root}/{name}")
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{name} has no seek table")
        table = self.file.read_at(8 * count, size - 9 - 8 * count)
        self.places, at = [], 0
        for packed, full in struct.iter_unpack("<II", table):
            self.places.append((at, packed, full))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, full = self.places[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=full)


def write_bundles(
    pages: DataFrame, folder: str, date: str, least: int = 1000, frame_bytes: int = 1 << 20, bundle_bytes: int = 1 << 28
) -> DataFrame:
    """Archives ``pages`` (page_id, url, html) in ``folder``; returns the index (page_id, bundle, frame, offset).

    The payload is the html in UTF-8, empty if null.  Of pages with equal
    payloads of ``least`` bytes or more, the one with the largest id is
    archived whole and the others as revisits of it.  Null ids are archived
    whole; repeated ids make a record each.  ``date`` is the records'
    WARC-Date.  ``folder`` is on storage that all executors reach; a task that
    is run again writes new files, and only files in the index count.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    marks = stored(
        pages.where(F.octet_length("html") >= least).select("page_id", F.sha2(payload, 256).alias("mark")), "payload-digests"
    )
    originals = stored(
        marks.groupBy("mark").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "repeated-payloads",
    )
    revisits = marks.join(originals, "mark").where("page_id <> original").select("page_id", "mark", "original").distinct()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = None
        for batch in batches:
            rows = []
            for page, url, data, digest, original in batch.itertuples(index=False):
                writer = writer or BundleWriter(folder, date, frame_bytes)
                page, original = (None if pd.isna(n) else int(n) for n in (page, original))
                record = Record(page, url, data if original is None else None, len(data), digest, original)
                rows.append((page, writer.name, *writer.add(record)))
                if writer.written >= bundle_bytes:
                    writer.close()
                    writer = None
            yield pd.DataFrame(rows, columns=["page_id", "bundle", "frame", "offset"]).astype({"page_id": "Int64"})
        if writer:
            writer.close()

    marked = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("mark"))
    records = marked.join(revisits, ["page_id", "mark"], "left").select(
        F.col("page_id").cast("long"), F.col("url"), payload.alias("payload"), F.sha1(payload).alias("digest"), F.col("original").cast("long")
    )
    return stored(records.mapInPandas(write, _INDEX), "warc-index")


def read_bundles(index: DataFrame, folder: str, with_payload: bool = False) -> DataFrame:
    """The records that ``index`` lists: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Any part of an index will do: only the frames that hold its records are
    read.  ``with_payload`` adds url and payload, which is null for revisits.
    Tasks are cut by the number of frames, since the index says little about
    how much there is to read.
    """
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    columns = [c.split()[0] for c in schema.split(", ")] + ["url", "payload"] * with_payload

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader, name = None, None
        for batch in batches:
            for bundle, frame, offsets in batch.sort_values(["bundle", "frame"]).itertuples(index=False):
                if bundle != name:
                    reader, name = BundleReader(folder, bundle), bundle
                data = reader.frame(frame)
                rows = []
                for at in offsets:
                    r = Record.parsed(data, int(at))
                    kind = "response" if r.refers_to is None else "revisit"
                    rows.append((r.page_id, r.size, r.digest, kind, r.refers_to, r.url, r.payload)[: len(columns)])
                yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    tasks = -(-index.select("bundle", "frame").distinct().count() // _FRAMES_PER_TASK) or 1
    frames = index.repartition(tasks, "bundle", "frame").groupBy("bundle", "frame").agg(F.collect_list("offset").alias("offsets"))
    return frames.mapInPandas(read, schema + ", url string, payload binary" * with_payload)


def archive_report(spark: SparkSession, root: str) -> DataFrame:
    """Archives every page and reads the archives back."""
    folder = scratch_path(spark, "warc")
    index = write_bundles(read_table(spark, root, "pages"), folder, date="2024-01-01T00:00:00Z")
    return read_bundles(index, folder)
