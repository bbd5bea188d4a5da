"""Web archives in ZIP packages: write records in parallel, and read them by byte ranges.

A package holds one WARC member of separately gzipped records and an index member with a
JSON line per record. Both are stored without ZIP compression, so a reader that knows the
ZIP directory can fetch any record by its byte range.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayt.session import ensure_checkpoint_dir, materialize

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: Bytes of records after which a task starts another package.
PACKAGE_BYTES = 128_000_000


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _open(path: str):
    """The file system and path of a URI; a plain path is a local or mounted one."""
    return fs.FileSystem.from_uri(path.replace("file:///", "/", 1).replace("file:/", "/", 1))


def warc_record(page: dict) -> bytes:
    """One response or revisit record; a revisit has the headers of the response without its payload."""
    revisit = page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}\r\n\r\n".encode()
    block = http if revisit else http + page["payload"]
    headers = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
        "WARC-Date": "2026-01-01T00:00:00Z", "WARC-Target-URI": " ".join((page["url"] or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest(page['payload'])}", "Content-Type": "application/http; msgtype=response"}
    if revisit:
        headers |= {"WARC-Refers-To": f"<urn:page:{page['refers_to']}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + f"Content-Length: {len(block)}\r\n\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=3, mtime=0)


def _fields(lines: bytes) -> dict[str, str]:
    """Header fields by lower-case name, without the first line."""
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _page(urn: str | None) -> int | None:
    """The page id in a record id that :func:`warc_record` gave; null for ids of other writers."""
    return int(urn[len("<urn:page:"):-1]) if urn and urn.startswith("<urn:page:") else None


def parse_record(raw: bytes) -> dict:
    """Page id, type, reference, payload (of all but revisits), its length and its digest from one record, gzipped or plain.

    Payloads stay as they were sent. Their digest is computed from what was read, and must be
    the stated one where the record has a SHA-1. A revisit without a stated length has a null one.
    """
    head, _, rest = (gzip.decompress(raw) if raw[:2] == b"\x1f\x8b" else raw).partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[:int(fields["content-length"])]
    http, payload = {}, block
    if block.startswith(b"HTTP/"):
        lines, _, payload = block.partition(b"\r\n\r\n")
        http = _fields(lines)
    length = int(http["content-length"]) if "content-length" in http else None
    scheme, _, stated = fields.get("warc-payload-digest", "").partition(":")
    row = {"page_id": _page(fields["warc-record-id"]), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
           "refers_to": _page(fields.get("warc-refers-to"))}
    if fields["warc-type"] == "revisit":
        return row | {"payload": None, "payload_bytes": length, "payload_digest": stated or None}
    found = digest(payload)
    if length not in (None, len(payload)) or (scheme == "sha1" and stated != found):
        raise ValueError(f"damaged record {fields['warc-record-id']}")
    return row | {"payload": payload, "payload_bytes": len(payload), "payload_digest": found}


def stored_members(file, size: int) -> dict[str, tuple[int, int]]:
    """Start and length of each stored member of a ZIP package, from its central directory (ZIP64 included)."""
    tail_at = max(0, size - 65_557 - 20)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP package")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if count == 0xFFFF or 0xFFFFFFFF in (length, start):
        locator = tail.rfind(b"PK\6\7", 0, end)
        wide = file.read_at(56, struct.unpack_from("<Q", tail, locator + 8)[0])
        count, length, start = struct.unpack_from("<QQQ", wide, 32)
    directory, members, at = file.read_at(length, start), {}, 0
    for _ in range(count):
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, full, names, extras, comment = struct.unpack_from("<IIHHH", directory, at + 20)
        offset = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46:at + 46 + names].decode()
        extra = directory[at + 46 + names:at + 46 + names + extras]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # ZIP64 sizes, each present only where the short field is full
                values = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full, packed, offset = (next(values) if x == 0xFFFFFFFF else x for x in (full, packed, offset))
            extra = extra[4 + n:]
        if method == 0:
            local = file.read_at(30, offset)
            members[name] = offset + 30 + sum(struct.unpack_from("<HH", local, 26)), packed
        at += 46 + names + extras + comment
    return members


def record_places(file, size: int) -> list[tuple[int, int]]:
    """Start and length in the package of every record that its indexes list, in order and each once.

    Every stored member under ``indexes/`` with JSON lines or CDXJ lines (a key and a time before
    the JSON) counts, gzipped or not. A line names its archive in ``filename``; without one it
    means the package's only archive.
    """
    members = stored_members(file, size)
    archives = {name.rpartition("/")[2]: place for name, place in members.items() if name.startswith("archive/")}
    places = set()
    for name, (start, length) in members.items():
        if not name.startswith("indexes/") or not name.removesuffix(".gz").endswith((".jsonl", ".cdxj", ".cdx")):
            continue
        lines = file.read_at(length, start)
        for line in (gzip.decompress(lines) if name.endswith(".gz") else lines).splitlines():
            if b"{" not in line or line.startswith(b"!"):  # a header of the index
                continue
            entry = json.loads(line[line.index(b"{"):])
            if "filename" not in entry and len(archives) != 1:
                raise ValueError(f"{name} doesn't say which archive holds a record")
            base = archives[entry["filename"].rpartition("/")[2]][0] if "filename" in entry else next(iter(archives.values()))[0]
            places.add((base + int(entry["offset"]), int(entry["length"])))
    return sorted(places)


def write_archives(pages: DataFrame, folder: str, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write pages (page_id, url, payload, refers_to) into packages under ``folder``; returns their path and record count.

    Every attempt of a task writes files of its own, and only the table of committed tasks
    names packages, so that a lost executor leaves no half-written package in use.
    """

    def write(batches):
        where, root = _open(folder)
        where.create_dir(root, recursive=True)
        package = None

        def close() -> pa.RecordBatch:
            out, archive, member, path, index, _ = package
            member.close()
            archive.writestr(INDEX, "".join(index))
            archive.close()
            out.close()
            return pa.RecordBatch.from_pylist([{"path": path, "records": len(index)}])

        for batch in batches:
            for row in range(len(batch)):
                if package is None:
                    path = f"{root}/{uuid.uuid4().hex}.wacz"
                    out = where.open_output_stream(path)
                    archive = zipfile.ZipFile(_Counting(out), "w", zipfile.ZIP_STORED)
                    package = [out, archive, archive.open(ARCHIVE, "w", force_zip64=True), path, [], 0]
                page = batch.slice(row, 1).to_pylist()[0]
                record = warc_record(page)
                package[2].write(record)
                package[4].append(json.dumps({"page_id": page["page_id"], "offset": package[5], "length": len(record)}) + "\n")
                package[5] += len(record)
                if package[5] >= package_bytes:
                    yield close()
                    package = None
        if package is not None:
            yield close()

    return materialize(pages.select("page_id", "url", "payload", "refers_to").mapInArrow(write, "path string, records bigint"))


class _Counting(io.RawIOBase):
    """A write-only stream that knows its position, as ZIP writing needs."""

    def __init__(self, out):
        self.out, self.at = out, 0

    def writable(self) -> bool:
        return True

    def write(self, data) -> int:
        self.out.write(bytes(data))
        self.at += len(data)
        return len(data)

    def tell(self) -> int:
        return self.at


def read_archives(paths: DataFrame, run_bytes: int = 4_000_000) -> DataFrame:
    """Read the records of the packages in column ``path`` by range, without unpacking them.

    The package's indexes give every record's place, in any number of archive members. The places are dealt over all tasks in
    stretches of about ``run_bytes``, and each stretch is one ranged read.
    """

    def locate(batches):
        for batch in batches:
            for path in batch["path"].to_pylist():
                where, name = _open(path)
                with where.open_input_file(name) as file:
                    found = record_places(file, file.size())
                run, first, end = [], 0, 0
                for start, length in found:
                    if run and (start != end or end - first >= run_bytes):
                        yield pa.RecordBatch.from_pylist([{"path": path, "start": first, "lengths": run}], schema=places)
                        run = []
                    if not run:
                        first = start
                    run.append(length)
                    end = start + length
                if run:
                    yield pa.RecordBatch.from_pylist([{"path": path, "start": first, "lengths": run}], schema=places)

    places = pa.schema([("path", pa.string()), ("start", pa.int64()), ("lengths", pa.list_(pa.int64()))])
    fields = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])

    def fetch(batches):
        for batch in batches:
            for place in batch.to_pylist():
                where, name = _open(place["path"])
                with where.open_input_file(name) as file:
                    raw, at, records = file.read_at(sum(place["lengths"]), place["start"]), 0, []
                for n in place["lengths"]:
                    records.append(parse_record(raw[at:at + n]))
                    at += n
                yield pa.RecordBatch.from_pylist(records, schema=fields)

    found = paths.select("path").repartition(max(1, min(10_000, paths.count())), "path").mapInArrow(locate, "path string, start bigint, lengths array<bigint>")
    found = materialize(found)
    # A stated number of tasks, since a place is a small row that stands for much to read.
    return found.repartition(max(1, min(100_000, found.count() // 8 + 1)), "path", "start").mapInArrow(
        fetch, "page_id bigint, url string, record_type string, refers_to bigint, payload binary, payload_bytes bigint, payload_digest string")


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages as payload rows, where equal payloads of ``least_bytes`` or more refer to that with the largest page id.

    ``pages`` has page_id, url and html; null html is an empty payload. Rows that repeat the
    largest page id of a payload are all responses.
    """
    rows = pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload")).withColumn("key", F.sha2("payload", 256))
    # Only repeated payloads have an entry here; the payloads themselves meet just this table.
    last = materialize(rows.where(F.octet_length("payload") >= least_bytes).groupBy("key").agg(F.max("page_id").alias("last"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return rows.join(last, "key", "left").withColumn("refers_to", F.when(F.col("last") != F.col("page_id"), F.col("last"))).drop("key", "last")


def archive_folder(spark) -> str:
    """A new folder for packages in the shared storage of the session."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/archives/{uuid.uuid4().hex}"
