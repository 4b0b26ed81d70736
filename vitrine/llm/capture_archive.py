"""Web archives with a two-level capture index.

Pages are written as WARC records, one gzip member each. A payload that was
stored before becomes a revisit record that names the first one.

The index has one line per record, sorted by reversed-host URL key. Lines are
packed into compressed blocks; a sparse directory holds the first key of each
block. A look-up searches the directory by halves, reads one block's byte
range, searches its lines by halves and reads the record's byte range. A scan
takes the same road for all blocks.

Archive and index files go through pyarrow's file systems, so the folder may
be a shared mount, HDFS or an object store. A retried task writes new files;
only files that the index names count.
"""

from __future__ import annotations

import base64
import bisect
import datetime as dt
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Sequence
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.shared import Scratch, shared_path
from vitrine.session import ship_package

ARCHIVE_BYTES = 1 << 30
BLOCK_LINES = 3000
READ_BYTES = 8 << 20

LINE = "url_key string, id string, file string, offset long, length long"
DIRECTORY = "first_key string, file string, offset long, length long, lines long"
CAPTURE = ("id string, url string, record_type string, payload_bytes long, payload_digest string, "
           "refers_to string, payload binary")
URL = re.compile(r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)(?::\d*)?([^#]*)", re.S)
UNSAFE = re.compile(r"[\s\x00-\x1f\x7f-\x9f]")


def url_key(url: str | None) -> str:
    """example: http://www.b.org/x?y -> org,b,www)/x?y, in lower case; a text
    that is no URL is its own key."""
    found = URL.match(url or "")
    if not found:
        return (url or "").lower()
    return f"{','.join(reversed(found[1].split('.')))}){found[2] or '/'}".lower()


def _files(path: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(path)


def _urn(capture_id: str) -> str:
    return f"urn:capture:{quote(capture_id, safe='')}"


def _bare(name: str) -> str:
    return unquote(name.strip("<>").removeprefix("urn:capture:"))


def record(capture_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record as a gzip member. A response holds the payload below a
    minimal HTTP head. A revisit states the payload's size and digest without
    holding it.

    White space and control characters in a URL are percent-encoded, as the
    format asks; ``X-Source-URL`` then has the URL as it was. A page without a
    URL goes by its record's name.
    """
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    target = _urn(capture_id) if url is None else UNSAFE.sub(lambda m: quote(m[0]), url)
    head = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", f"<{_urn(capture_id)}>"),
            ("WARC-Date", date), ("WARC-Target-URI", target),
            ("WARC-Payload-Digest", f"sha1:{digest}"), ("X-Payload-Length", str(len(payload)))]
    if url is not None and url != target:
        head.append(("X-Source-URL", json.dumps(url)))
    if refers_to:
        head += [("WARC-Refers-To", f"<{_urn(refers_to)}>"),
                 ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
        block = b""
    else:
        block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + payload
    head += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    lines = "".join(f"{k}: {v}\r\n" for k, v in head)
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + pack.flush()


def parse_record(member: bytes) -> dict:
    """What ``record`` wrote; the digest of a payload that is there is taken
    from its bytes, not from the header."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    named = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    response = named["WARC-Type"] == "response"
    payload = rest[:int(named["Content-Length"])].partition(b"\r\n\r\n")[2] if response else None
    url = json.loads(named["X-Source-URL"]) if "X-Source-URL" in named else named["WARC-Target-URI"]
    return {"id": _bare(named["WARC-Record-ID"]), "url": None if f"<{url}>" == named["WARC-Record-ID"] else url,
            "record_type": named["WARC-Type"],
            "payload_bytes": len(payload) if response else int(named["X-Payload-Length"]),
            "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode() if response
            else named["WARC-Payload-Digest"].removeprefix("sha1:"),
            "refers_to": _bare(named["WARC-Refers-To"]) if "WARC-Refers-To" in named else None, "payload": payload}


def _write_archives(folder: str, date: str):
    def run(batches):
        fs, root = _files(folder)
        fs.create_dir(root, recursive=True)
        out, name, at = None, "", 0
        for batch in batches:
            rows = []
            for capture_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None or at >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = fs.open_output_stream(f"{root}/{name}", compression=None)
                member = record(capture_id, url, payload, refers_to, date)
                out.write(member)
                rows.append((url_key(url), capture_id, name, at, len(member)))
                at += len(member)
            if rows:
                yield pa.record_batch(list(map(pa.array, zip(*rows, strict=True))), ["url_key", "id", "file", "offset", "length"])
        if out:
            out.close()
    return run


def _write_blocks(folder: str):
    def run(batches):
        fs, root = _files(folder)
        fs.create_dir(root, recursive=True)
        out, name, at, waiting = None, f"{uuid.uuid4().hex}.idx", 0, []

        def block():
            nonlocal out, at
            out = out or fs.open_output_stream(f"{root}/{name}", compression=None)
            packed = zlib.compress("\n".join(json.dumps(x) for x in waiting).encode())
            out.write(packed)
            entry = (waiting[0][0], name, at, len(packed), len(waiting))
            at += len(packed)
            waiting.clear()
            return entry

        entries = []
        for batch in batches:
            for line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                waiting.append(line)
                if len(waiting) == BLOCK_LINES:
                    entries.append(block())
        if waiting:
            entries.append(block())
        if out:
            out.close()
            with fs.open_output_stream(f"{root}/{name}.dir") as f:
                f.write(json.dumps(entries).encode())
        if entries:
            yield pa.record_batch(list(map(pa.array, zip(*entries, strict=True))),
                                  ["first_key", "file", "offset", "length", "lines"])
    return run


class Archive:
    """Archives and their index under one folder; ``directory`` lists the
    blocks of the index and where they lie."""

    def __init__(self, folder: str, directory: DataFrame):
        self.folder, self.directory = folder, directory

    def scan(self) -> DataFrame:
        """Every capture, read through the index (columns: CAPTURE)."""
        lines = self.directory.select("file", "offset", "length").mapInArrow(_read_blocks(self.folder), LINE)
        # Records that lie together are read together.
        near = lines.withColumn("part", F.expr(f"offset div {8 * READ_BYTES}"))
        return (near.repartition("file", "part").sortWithinPartitions("file", "offset")
                .select("file", "offset", "length").mapInArrow(_read_records(self.folder), CAPTURE))

    def look_up(self, urls: DataFrame, url_col: str = "url") -> DataFrame:
        """Captures of the given URLs: ``asked`` and the columns of CAPTURE.
        URLs that were never captured give no row. Only the first key of each
        index file is sent to the executors; they read the rest as needed."""
        parts = self.directory.groupBy("file").agg(F.min("first_key").alias("first_key")).orderBy("first_key", "file")
        found = self.directory.sparkSession.sparkContext.broadcast([(r["first_key"], r["file"]) for r in parts.collect()])
        return urls.select(F.col(url_col).alias("asked")).mapInArrow(
            _look_up(self.folder, found), f"asked string, {CAPTURE}")


def _block_lines(fs, path: str, offset: int, length: int) -> list[list]:
    with fs.open_input_file(path) as f:
        return [json.loads(x) for x in zlib.decompress(f.read_at(length, offset)).split(b"\n")]


def _read_blocks(folder: str):
    def run(batches):
        fs, root = _files(folder)
        for batch in batches:
            for name, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                lines = _block_lines(fs, f"{root}/index/{name}", offset, length)
                yield pa.record_batch(list(map(pa.array, zip(*lines, strict=True))), ["url_key", "id", "file", "offset", "length"])
    return run


_CAPTURE_TYPES = [("id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                  ("payload_digest", pa.string()), ("refers_to", pa.string()), ("payload", pa.binary())]


def _captures(rows: list[dict], more: Sequence[tuple[str, pa.DataType]] = ()) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, pa.schema([*more, *_CAPTURE_TYPES]))


def _read_records(folder: str):
    def run(batches):
        fs, root = _files(folder)
        name, f, rows, size = None, None, [], 0
        buffer, start = b"", 0
        for batch in batches:
            for file, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if file != name:
                    if f:
                        f.close()
                    name, f, buffer = file, fs.open_input_file(f"{root}/archive/{file}"), b""
                if not (buffer and start <= offset and offset + length <= start + len(buffer)):
                    buffer, start = f.read_at(max(length, READ_BYTES // 8), offset), offset
                rows.append(parse_record(buffer[offset - start:offset - start + length]))
                size += rows[-1]["payload_bytes"]
                if size > READ_BYTES or len(rows) == 10_000:
                    yield _captures(rows)
                    rows, size = [], 0
        if f:
            f.close()
        if rows:
            yield _captures(rows)
    return run


def _candidates(first_keys: list[str], key: str) -> range:
    """Positions in a sorted list of first keys whose span can hold ``key``."""
    return range(max(0, bisect.bisect_left(first_keys, key) - 1), bisect.bisect_right(first_keys, key))


def _look_up(folder: str, found):
    def run(batches):
        fs, root = _files(folder)
        parts, part, entries = found.value, None, []
        for batch in batches:
            for url in batch.column(0).to_pylist():
                key, rows = url_key(url), []
                for at in _candidates([p[0] for p in parts], key):
                    if parts[at][1] != part:
                        part = parts[at][1]
                        with fs.open_input_stream(f"{root}/index/{part}.dir") as f:
                            entries = json.loads(f.read())
                    for k in _candidates([e[0] for e in entries], key):
                        lines = _block_lines(fs, f"{root}/index/{part}", entries[k][2], entries[k][3])
                        keys = [x[0] for x in lines]
                        for line in lines[bisect.bisect_left(keys, key):bisect.bisect_right(keys, key)]:
                            with fs.open_input_file(f"{root}/archive/{line[2]}") as f:
                                rows.append({"asked": url, **parse_record(f.read_at(line[4], line[3]))})
                if rows:
                    yield _captures(rows, [("asked", pa.string())])
    return run


def write_archive(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload: Column | None = None,
                  min_revisit_bytes: int = 0, now: dt.datetime | None = None) -> Archive:
    """Archive every row in the shared folder and index it.

    The payload defaults to the column ``html`` in UTF-8; null is an empty
    payload. Of equal payloads of at least ``min_revisit_bytes`` the one with
    the smallest id is stored, the others become revisits of it. Ids are
    unique and not null. A null URL is indexed under the empty key. Records
    are dated ``now`` (UTC; the present time if not given).
    """
    now = now or dt.datetime.now(dt.timezone.utc)
    spark = pages.sparkSession
    ship_package(spark)
    folder = shared_path(spark, "captures")
    scratch = Scratch(spark, "captures-table")
    body = F.encode(F.col("html"), "UTF-8") if payload is None else payload
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(body, F.lit(b"")).alias("payload"))
    digests = scratch.keep(rows.where(F.octet_length("payload") >= min_revisit_bytes)
                           .select("id", F.unhex(F.sha1("payload")).alias("digest")))
    firsts = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    again = digests.join(firsts, "digest").where("id <> first").select("id", F.col("first").cast("string").alias("refers_to"))
    marked = rows.join(again, "id", "left").select(F.col("id").cast("string").alias("id"), "url", "payload", "refers_to")
    lines = scratch.keep(marked.mapInArrow(_write_archives(f"{folder}/archive", f"{now:%Y-%m-%dT%H:%M:%SZ}"), LINE))
    blocks = lines.repartitionByRange("url_key", "id").sortWithinPartitions("url_key", "id")
    directory = scratch.keep(blocks.mapInArrow(_write_blocks(f"{folder}/index"), DIRECTORY))
    scratch.drop(digests, lines)
    return Archive(folder, directory)
