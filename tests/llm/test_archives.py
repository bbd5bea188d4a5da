"""Web archive packages of other writers; the pages are made up for the tests."""

from __future__ import annotations

import gzip
import json
import tempfile
import zipfile

from bayt.llm import warc


def _record(kind: str, name: str, payload: bytes) -> bytes:
    http = b"HTTP/1.1 200 OK\r\ncontent-type: text/html\r\n\r\n" + payload
    head = f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: <urn:uuid:{name}>\r\nWARC-Target-URI: http://{name}.example/\r\nContent-Length: {len(http)}\r\n\r\n"
    return head.encode() + http + b"\r\n\r\n"


def test_packages_with_several_archives_and_usual_indexes(spark):
    """Two archives, one of plain records; the CDXJ index is ordered by address and the gzipped one repeats an entry."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    members, index = {}, []
    for file, names, pack in (("one.warc.gz", ["c", "a"], gzip.compress), ("two.warc", ["b"], bytes)):
        data = pack(_record("warcinfo", "info", b""))
        for name in names:
            record = pack(_record("response", name, name.encode() * 3))
            index.append(f"example,{name})/ 20260101000000 " + json.dumps({"url": f"http://{name}.example/", "filename": file, "offset": str(len(data)), "length": str(len(record))}))
            data += record
        members[f"archive/{file}"] = data
    with zipfile.ZipFile(f"{folder}/other.wacz", "w", zipfile.ZIP_STORED) as package:
        for name, data in members.items():
            with package.open(name, "w", force_zip64=True) as out:
                out.write(data)
        package.writestr("indexes/index.cdxj", "!meta {}\n" + "\n".join(sorted(index)))
        package.writestr("indexes/more.cdxj.gz", gzip.compress(index[0].encode()))
        package.writestr("pages/pages.jsonl", "{}")
    rows = warc.read_archives(spark.createDataFrame([(f"{folder}/other.wacz",)], "path string")).collect()
    assert sorted((r["url"], bytes(r["payload"]), r["payload_bytes"], r["page_id"]) for r in rows) == [
        (f"http://{n}.example/", n.encode() * 3, 3, None) for n in "abc"]
    assert {r["payload_digest"] for r in rows} == {warc.digest(n.encode() * 3) for n in "abc"}


def test_empty_tables_and_packages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    written = warc.write_archives(warc.mark_revisits(pages), warc.archive_folder(spark))
    assert warc.read_archives(written).count() == 0
