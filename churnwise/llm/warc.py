"""Web pages written as WARC archives by many tasks, and read back.

Records are sorted by range, so the same pages give the same archives.  Each
task writes its records to a file under a temporary name, begins another when
the compressed size reaches a limit, and renames a file when it is complete.
The manifest, written last, lists the files that belong to the archive; what a
lost or repeated task left behind is not in it and is never read.

Files are opened with Arrow's file systems, so the folder may be on a shared
disk, in HDFS or in an object store.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from churnwise.llm.storage import stored

ROLL_BYTES = 256 << 20
DATE = "1970-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "file string, first_sort string, records long, bytes long, sha256 string"
_RECORD = "record_id string, uri string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _line(value: str | None) -> str:
    """A header value on one line."""
    return re.sub(r"\s+", " ", value or "").strip()


def record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str = DATE) -> bytes:
    """One record, compressed by itself; a revisit names the record it refers to and leaves its payload out."""
    digest = base32_sha1(payload)
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
               "WARC-Target-URI": _line(uri), "Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha1:{digest}"}
    if refers_to:
        headers |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": _PROFILE}
    else:
        block += payload
    headers |= {"WARC-Block-Digest": f"sha1:{base32_sha1(block)}", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=6, mtime=0)


class _Roll:
    """The file that a task is writing."""

    def __init__(self, store: fs.FileSystem, folder: str, name: str, first: str):
        task = TaskContext.get()
        self._store, self._final = store, f"{folder}/{name}"
        self._temporary = f"{folder}/.{name}.{task.stageId()}-{task.taskAttemptId()}"
        self._out, self._sha = store.open_output_stream(self._temporary, compression=None), hashlib.sha256()
        self.name, self.first, self.records, self.bytes = name, first, 0, 0

    def add(self, data: bytes) -> None:
        self._out.write(data)
        self._sha.update(data)
        self.records += 1
        self.bytes += len(data)

    def commit(self) -> dict:
        self._out.close()
        self._store.move(self._temporary, self._final)
        return {"file": self.name, "first_sort": self.first, "records": self.records, "bytes": self.bytes, "sha256": self._sha.hexdigest()}


def write_warc(records: DataFrame, folder: str, roll_bytes: int = ROLL_BYTES, date: str = DATE) -> DataFrame:
    """Write the records of page_records into a new folder and return its manifest.

    No record spans two files.  An empty table gives an empty manifest.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        part, roll, done, earlier = TaskContext.get().partitionId(), None, [], {}
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                for r in batch.slice(at, 64).to_pylist():
                    if r["payload"] is None:
                        earlier = {k: v for k, v in earlier.items() if v[0] == r["sort_key"]} | {r["record_id"]: (r["sort_key"], r["refers_to"])}
                        continue
                    if roll is None:
                        roll = _Roll(store, path, f"part-{part:06d}-{len(done):04d}.warc.gz", str(r["sort_key"]))
                    roll.add(record(r["record_id"], r["uri"], r["payload"], earlier.get(r["record_id"], (None, None))[1], date))
                    if roll.bytes >= roll_bytes:
                        done.append(roll.commit())
                        roll = None
        if roll:
            done.append(roll.commit())
        if done:
            yield pa.RecordBatch.from_pylist(done)

    placed = records.repartitionByRange("sort_key").sortWithinPartitions("sort_key", F.col("payload").isNotNull(), "record_id")
    written = placed.select("sort_key", "record_id", "uri", "payload", "refers_to").mapInArrow(write, _MANIFEST)
    written.write.parquet(f"{folder}/manifest")
    return records.sparkSession.read.schema(_MANIFEST).parquet(f"{folder}/manifest")


def parse_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one uncompressed archive; payload is null in revisits."""
    while line := stream.readline():
        if line.strip() == b"":
            continue
        if not line.startswith(b"WARC/1."):
            raise ValueError(f"no record begins with {line[:40]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        if headers["warc-block-digest"] != f"sha1:{base32_sha1(block)}":
            raise ValueError(f"damaged record {headers['warc-record-id']}")
        head, _, payload = block.partition(b"\r\n\r\n")
        revisit = headers["warc-type"] == "revisit"
        yield {"record_id": headers["warc-record-id"].strip("<>"), "uri": headers["warc-target-uri"], "record_type": headers["warc-type"],
               "refers_to": headers["warc-refers-to"].strip("<>") if revisit else None,
               "payload_bytes": int(re.search(rb"(?i)content-length: *(\d+)", head)[1]),
               "payload_digest": headers["warc-payload-digest"].removeprefix("sha1:"), "payload": None if revisit else payload}


class _Members(io.RawIOBase):
    """A stream of gzip members, read piece by piece."""

    def __init__(self, source, piece: int = 1 << 20):
        self._source, self._piece, self._unpack, self._left = source, piece, zlib.decompressobj(31), b""

    def readable(self) -> bool:
        return True

    def readinto(self, target) -> int:
        while True:
            packed = self._left or self._source.read(self._piece)
            if not packed:
                return 0
            data = self._unpack.decompress(packed, len(target))
            self._left = self._unpack.unconsumed_tail
            if self._unpack.eof:
                self._left, self._unpack = self._unpack.unused_data, zlib.decompressobj(31)
            if data:
                target[:len(data)] = data
                return len(data)


def read_warc(manifest: DataFrame, folder: str) -> DataFrame:
    """The records of the files that the manifest lists, one task for each file."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                held, size = [], 0
                with store.open_input_stream(f"{path}/{name}", compression=None) as source:
                    for r in parse_records(io.BufferedReader(_Members(source), 1 << 20)):
                        held.append(r)
                        size += len(r["payload"] or b"") + 500
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema)

    schema = pa.schema([("record_id", pa.string()), ("uri", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
    # With a given number of partitions Spark does not gather these few rows in one task.
    files = manifest.select("file").repartition(max(1, manifest.count()), "file")
    return files.mapInArrow(read, _RECORD)


def page_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_bytes: int = 0) -> DataFrame:
    """Records for write_warc of all pages, each payload stored once.

    Of pages with equal payloads of at least least_bytes, that with the smallest
    id is the response and the others revisit it; smaller payloads are all
    responses, as are rows that repeat both id and payload of one.  Null html is
    an empty payload; a null id comes after all others.

    A revisit is announced by a row of its own without payload, so that pages
    are dealt out only once, by range, however many of them share a payload.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    keyed = pages.select(F.col(id_col).alias("sort_key"), F.col(url_col).alias("uri"), payload.alias("payload"), F.sha2(payload, 256).alias("content"))

    def name(key: str) -> Column:
        return F.concat_ws(":", F.lit("urn:page"), F.coalesce(F.col(key).cast("string"), F.lit("")), F.left("content", F.lit(16)))

    copies = stored(keyed.where(F.octet_length("payload") >= least_bytes).select("sort_key", "content"))
    first = stored(copies.groupBy("content").agg(F.min("sort_key").alias("first_key"), F.count("*").alias("n")).where("n > 1"))
    again = copies.join(first, "content").where(~F.col("sort_key").eqNullSafe(F.col("first_key"))).distinct()
    notes = again.select("sort_key", name("sort_key").alias("record_id"), F.lit(None).cast("string").alias("uri"),
                         F.lit(None).cast("binary").alias("payload"), name("first_key").alias("refers_to"))
    return keyed.select("sort_key", name("sort_key").alias("record_id"), "uri", "payload", F.lit(None).cast("string").alias("refers_to")).unionByName(notes)


def page_id(record_id: Column) -> Column:
    """The page's id, as text, in the name that page_records gave its record."""
    return F.nullif(F.regexp_extract(record_id, "^urn:page:(.*):[0-9a-f]{16}$", 1), F.lit(""))
