"""WARC archives: a writer that stores repeated payloads once, and a sequential reader.

Every record is its own gzip member.  The reader inflates a member piece by
piece, frames the record by its Content-Length and checks its digests, so a
task holds one record at a time however large the archive is.

Archives are written by the tasks through ``pyarrow.fs`` (local, HDFS, S3 and
GCS addresses).  A task that is run again writes new files; only the files of
the task that succeeded are in the table that ``write_archives`` returns.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARCHIVE_BYTES = 256 << 20
CHUNK = 1 << 18
URN = "urn:record:"
SOFTWARE_VERSION = b"WARC/1.1\r\n"


def sha1_label(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One uncompressed record: a response, or a revisit that keeps only the HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{URN}{record_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": sha1_label(payload),
        "WARC-Block-Digest": sha1_label(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if uri is not None:
        head["WARC-Target-URI"] = quote(uri, safe=":/?#[]@!$&'()*+,;=%-._~")
    if refers_to is not None:
        head["WARC-Refers-To"] = f"<{URN}{refers_to}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return SOFTWARE_VERSION + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _location(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def write_archives(pages: DataFrame, id_col: str, uri_col: str, payload_col: str, out_dir: str,
                   archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write one record per row below ``out_dir``; returns the archives (path, records).

    Of rows with equal payloads the one with the largest id is a full response
    and the others are revisits that refer to it.  A null payload is empty; a
    row whose id is null is a revisit if another row has its payload.  Rows that
    repeat both id and payload are all responses.  An archive is closed once it
    holds ``archive_bytes``.
    """
    rows = pages.select(F.col(id_col).cast("string").alias("id"), F.col(uri_col).alias("uri"),
                        F.coalesce(payload_col, F.lit("")).alias("payload"), F.col(id_col).alias("order"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    repeated = (rows.groupBy("digest").agg(F.max("order").alias("original"), F.count("*").alias("n"))
                .where("n > 1 and original is not null").drop("n"))
    rows = rows.join(repeated, "digest", "left").select(
        "id", "uri", "payload",
        F.when(~F.col("order").eqNullSafe(F.col("original")), F.col("original").cast("string")).alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _location(out_dir)
        out, path, held, done = None, "", 0, []
        for batch in batches:
            columns = [batch.column(0), batch.column(1), batch.column(2).cast(pa.binary()), batch.column(3)]
            for record_id, uri, payload, refers_to in zip(*columns):
                if out is None:
                    path, held = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(path, compression=None)
                squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
                raw = record_bytes(record_id.as_py() or "", uri.as_py(), payload.as_py(), refers_to.as_py(), date)
                out.write(squeeze.compress(raw) + squeeze.flush())
                held += 1
                if out.tell() >= archive_bytes:
                    out.close()
                    done.append((path, held))
                    out = None
        if out is not None:
            out.close()
            done.append((path, held))
        if done:
            yield pa.RecordBatch.from_arrays(
                [pa.array([f"{out_dir}/{p.rsplit('/', 1)[1]}" for p, _ in done]), pa.array([n for _, n in done])],
                ["path", "records"])

    _location(out_dir)[0].create_dir(_location(out_dir)[1], recursive=True)
    return rows.mapInArrow(write, "path string, records long")


class Members:
    """The gzip members of a stream, each inflated only as far as it is read."""

    def __init__(self, stream, chunk: int = CHUNK):
        self.stream, self.chunk, self.raw, self.inflate = stream, chunk, b"", None

    def next(self) -> bool:
        """Go to the next member, past what is left of this one; False at the end of the stream."""
        while self.inflate is not None and self.read(self.chunk):
            pass
        self.raw = self.raw or self.stream.read(self.chunk)
        self.inflate = zlib.decompressobj(31) if self.raw else None
        return self.inflate is not None

    def read(self, most: int) -> bytes:
        """Up to ``most`` bytes of this member; empty at its end."""
        while not self.inflate.eof:
            self.raw = self.raw or self.stream.read(self.chunk)
            if not self.raw:
                raise EOFError("the archive ends inside a record")
            piece = self.inflate.decompress(self.raw, most)
            self.raw = self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail
            if piece:
                return piece
        return b""


def read_records(stream, chunk: int = CHUNK) -> Iterator[dict]:
    """The records of a gzipped archive in order: lower-case headers, block and digest check.

    ``intact`` is false where a digest or the length does not fit.  Damaged
    compression or a cut-off archive ends the sequence with a record that has
    only ``error``.
    """
    members = Members(stream, chunk)
    try:
        while members.next():
            held = b""
            while b"\r\n\r\n" not in held and (piece := members.read(chunk)):
                held += piece
            head, _, rest = held.partition(b"\r\n\r\n")
            first, *lines = head.decode("utf-8", "replace").split("\r\n")
            headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
            if not first.startswith("WARC/") or not headers.get("content-length", "").isdigit():
                yield {"error": "not a WARC record"}
                continue
            length, parts, got = int(headers["content-length"]), [rest], len(rest)
            while got < length and (piece := members.read(chunk)):
                parts.append(piece)
                got += len(piece)
            block = b"".join(parts)[:length]
            http, _, payload = block.partition(b"\r\n\r\n")
            intact = len(block) == length
            if "warc-block-digest" in headers:
                intact &= headers["warc-block-digest"] == sha1_label(block)
            if headers.get("warc-type") == "response" and "warc-payload-digest" in headers:
                intact &= headers["warc-payload-digest"] == sha1_label(payload)
            yield {"headers": headers, "http": http, "payload": payload, "intact": intact}
    except (zlib.error, EOFError) as damage:
        yield {"error": str(damage)}


def _row(record: dict, with_payload: bool) -> dict:
    if "error" in record:
        return {"intact": False, "error": record["error"]}
    headers = record["headers"]
    plain = lambda name: headers[name].strip("<>").removeprefix(URN) if name in headers else None
    lengths = [line.split(b":")[1] for line in record["http"].lower().split(b"\r\n") if line.startswith(b"content-length:")]
    return {
        "record_id": plain("warc-record-id"), "record_type": headers.get("warc-type"),
        "target_uri": headers.get("warc-target-uri"), "refers_to": plain("warc-refers-to"),
        "payload_bytes": int(lengths[0]) if lengths else len(record["payload"]),
        "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        "payload": record["payload"] if with_payload else None, "intact": record["intact"],
    }


RECORD = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                    ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("payload", pa.binary()), ("intact", pa.bool_()), ("error", pa.string())])


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record of the archives named in column ``path``, read in sequence, one archive per task row.

    Returns record_id, record_type, target_uri, refers_to, payload_bytes and
    payload_digest (both of the full payload, also for revisits), payload,
    intact and error.  An archive that cannot be read to its end yields a last
    row with ``error``.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = _location(path)
                with store.open_input_stream(name, compression=None) as stream:
                    rows, size = [], 0
                    for record in read_records(stream):
                        rows.append(_row(record, with_payload))
                        size += 200 + len(record.get("payload", b"")) * with_payload
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, RECORD)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, RECORD)

    kinds = "record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, " \
            "payload_digest string, payload binary, intact boolean, error string"
    return archives.select("path").mapInArrow(read, kinds)
