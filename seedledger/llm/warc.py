"""Writing pages to WARC files and reading them back.

Payloads travel as rows of (record, chunk number, bytes), so no step holds more than
a few chunks of one record.  Digests are carried from chunk to chunk.  Of equal
payloads one record holds the bytes; the others are revisits that name it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import IO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedledger.llm.storage import stored

# Bytes of a payload in one row.
CHUNK_BYTES = 1 << 20
# A file is closed once it holds this many compressed bytes.
FILE_BYTES = 1 << 30
# Payloads from this size on are stored once.
REVISIT_BYTES = 1000
# Rows and bytes gathered before a reader hands them on.
BATCH_ROWS, BATCH_BYTES = 5000, 8 << 20

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

KEY = ["page_id", "url", "digest"]
FILES = "path string, n_records long"
CHUNKS = ("page_id long, record_type string, refers_to long, chunk int, is_last boolean, "
          "n_bytes long, digest string, data binary")
_ARROW_CHUNKS = pa.schema([
    ("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("chunk", pa.int32()),
    ("is_last", pa.bool_()), ("n_bytes", pa.int64()), ("digest", pa.string()), ("data", pa.binary())])


def _payloads(pages: DataFrame) -> DataFrame:
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.make_valid_utf8("url").alias("url"), payload.alias("payload"),
                        F.sha1(payload).alias("digest"))


def chunk_payloads(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Rows of ``page_id``, ``url``, ``digest`` (of the whole payload), ``chunk`` and ``data``."""
    last = F.greatest(F.ceil(F.octet_length("payload") / chunk_bytes), F.lit(1)).cast("int") - 1
    return _payloads(pages).withColumn("chunk", F.explode(F.sequence(F.lit(0), last))).select(
        *KEY, "chunk", F.substring("payload", F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes)).alias("data"))


def plan_records(pages: DataFrame) -> DataFrame:
    """One row for each different page, with its size, how often it occurs (``n``) and
    the page that holds its payload (``response``, null where it is the only record)."""
    rows = stored(_payloads(pages).groupBy(*KEY).agg(
        F.max(F.octet_length("payload")).cast("long").alias("size"), F.count("*").alias("n")))
    page = F.struct("page_id", "url")
    shared = (rows.where(F.col("size") >= REVISIT_BYTES).groupBy(F.col("digest").alias("of"))
              .agg(F.max(page).alias("response"), F.sum("n").alias("records")).where("records > 1"))
    return rows.join(shared, F.col("digest") == F.col("of"), "left").select(*KEY, "size", "n", "response")


def record_id(page_id: int | None, url: str | None, copy: int = 0) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {copy} {url}').urn}>"


def _head(fields: dict[str, object]) -> bytes:
    lines = [f"{k}: {re.sub(r'[\x00-\x20\x7f]+', '%20', str(v)) if k.endswith('URI') else v}"
             for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode()


class _Archive:
    """One gzip-compressed WARC file; every record is a gzip member of its own."""

    def __init__(self, folder: str, written_at: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        self.written_at = written_at
        files, path = fs.FileSystem.from_uri(self.path)
        files.create_dir(path.rsplit("/", 1)[0], recursive=True)
        self.out = files.open_output_stream(path, compression=None)
        self.n_records, self.member = 0, None

    def begin(self, plan: dict, copy: int, revisit: bool) -> None:
        """Starts a record; the payload of a response follows through ``add``."""
        self.end()
        response = plan["response"] or plan
        digest = base64.b32encode(bytes.fromhex(plan["digest"])).decode()
        fields = {
            "WARC-Type": "revisit" if revisit else "response",
            "WARC-Record-ID": record_id(plan["page_id"], plan["url"], copy),
            "WARC-Date": self.written_at,
            "WARC-Target-URI": plan["url"],
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Content-Type": "application/http;msgtype=response",
            "Content-Length": len(HTTP_HEAD) + (0 if revisit else plan["size"]),
            "Page-ID": plan["page_id"]}
        if revisit:
            fields |= {"WARC-Profile": REVISIT_PROFILE, "Payload-Length": plan["size"],
                       "WARC-Refers-To": record_id(response["page_id"], response["url"]),
                       "Refers-To-Page-ID": response["page_id"]}
        self.member = zlib.compressobj(1, wbits=31)
        self.add(_head(fields) + HTTP_HEAD)
        self.n_records += 1

    def add(self, data: bytes) -> None:
        self.out.write(self.member.compress(data))

    def end(self) -> None:
        if self.member:
            self.out.write(self.member.compress(b"\r\n\r\n") + self.member.flush())
            self.member = None

    def close(self) -> dict:
        self.end()
        self.out.close()
        return {"path": self.path, "n_records": self.n_records}


def _holds_payload(plan: dict) -> bool:
    return plan["response"] in (None, {"page_id": plan["page_id"], "url": plan["url"]})


def _writer(folder: str, written_at: str, file_bytes: int):
    """Writes the sorted rows of a partition: for each page its plan, then its chunks."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, files, plan, at, copy = None, [], {}, -1, 0
        for row in (row for batch in batches for part in range(0, len(batch), 64)
                    for row in batch.slice(part, 64).to_pylist()):
            large = plan and plan["size"] >= REVISIT_BYTES
            if row["chunk"] < 0:
                if archive and archive.out.tell() >= file_bytes:
                    files.append(archive.close())
                    archive = None
                archive = archive or _Archive(folder, written_at)
                plan, at, copy = row, -1, 0
                if plan["size"] >= REVISIT_BYTES:
                    for again in range(plan["n"] - 1, 0, -1):
                        archive.begin(plan, again, revisit=True)
                    archive.begin(plan, 0, revisit=not _holds_payload(plan))
            elif not large:  # one chunk for each repeated row
                archive.begin(plan, copy, revisit=False)
                archive.add(row["data"])
                copy += 1
            elif _holds_payload(plan) and row["chunk"] > at:  # repeated rows bring their chunks again
                archive.add(row["data"])
                at = row["chunk"]
        if archive:
            files.append(archive.close())
        yield pa.RecordBatch.from_pylist(files, pa.schema([("path", pa.string()), ("n_records", pa.int64())]))

    return write


def write_archives(pages: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES,
                   file_bytes: int = FILE_BYTES) -> DataFrame:
    """Writes one record per row of ``pages`` and returns the files (``path``, ``n_records``).

    ``pages`` needs ``page_id``, ``url`` and ``html``.  A null ``html`` is an empty
    payload; null ids and URLs are left out of the record.  Of equal payloads of at
    least ``REVISIT_BYTES``, the page with the largest id is the response and the
    others revisit it; of repeated rows, one counts as the page and the others
    revisit it too.  ``folder`` must be reachable by all executors.  A task that
    runs again writes new files, and only files of finished tasks are returned.
    """
    plans = plan_records(pages)
    rows = chunk_payloads(pages, max(chunk_bytes, REVISIT_BYTES)).unionByName(plans.withColumn("chunk", F.lit(-1)), allowMissingColumns=True)
    ordered = rows.repartition(*KEY).sortWithinPartitions(*KEY, "chunk")
    written_at = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(ordered.mapInArrow(_writer(folder, written_at, file_bytes), FILES))


def _read_head(stream: IO[bytes]) -> dict[str, str] | None:
    """Header fields of the next record, or None at the end of the file."""
    line = stream.readline()
    while line == b"\r\n":
        line = stream.readline()
    fields = {}
    while line.strip():
        name, _, value = line.decode().partition(":")
        fields[name.strip()] = value.strip()
        line = stream.readline()
    return fields or None


def _number(text: str | None) -> int | None:
    return None if text is None else int(text)


def read_records(stream: IO[bytes], chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> Iterator[dict]:
    """The records of an open, uncompressed WARC stream as chunk rows.

    ``n_bytes`` and ``digest`` cover the payload up to and with the chunk, so the
    last row of a record has those of the whole payload.
    """
    while (head := _read_head(stream)) is not None:
        left = int(head["Content-Length"])
        while (line := stream.readline()) != b"\r\n":
            left -= len(line)
        left -= 2
        row = {"page_id": _number(head.get("Page-ID")), "record_type": head["WARC-Type"],
               "refers_to": _number(head.get("Refers-To-Page-ID")), "chunk": 0, "data": None}
        if head["WARC-Type"] == "revisit":
            digest = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
            yield row | {"is_last": True, "n_bytes": int(head["Payload-Length"]), "digest": digest}
            continue
        sha1, n_bytes, chunk = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(left, chunk_bytes))
            if left and not data:
                raise EOFError(f"record of page {row['page_id']} is cut off")
            sha1.update(data)
            left, n_bytes = left - len(data), n_bytes + len(data)
            yield row | {"chunk": chunk, "is_last": not left, "n_bytes": n_bytes, "digest": sha1.hexdigest(),
                         "data": data if with_data else None}
            chunk += 1
            if not left:
                break


def _reader(chunk_bytes: int, with_data: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p.as_py() for batch in batches for p in batch.column("path")):
            files, inner = fs.FileSystem.from_uri(path)
            with files.open_input_stream(inner, compression=None) as raw, gzip.open(raw) as stream:
                rows, held = [], 0
                for row in read_records(stream, chunk_bytes, with_data):
                    rows.append(row)
                    held += len(row["data"] or b"")
                    if len(rows) >= BATCH_ROWS or held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _ARROW_CHUNKS)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, _ARROW_CHUNKS)

    return read


def read_archives(files: DataFrame, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> DataFrame:
    """The records of WARC files (``path``) as rows of ``CHUNKS``, one file at a time
    in a task.  No files give an empty result."""
    spread = files.select("path").repartition(max(1, files.count()))
    return spread.mapInArrow(_reader(chunk_bytes, with_data), CHUNKS)
