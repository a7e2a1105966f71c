"""WARC records in ZIP packages: writing, and reading single records by their place."""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.tables import filled, staged

#: Payloads below this many bytes are stored each time.
REVISIT_FROM = 100
#: Compressed bytes of a package after which a task starts the next one.
PACKAGE = 1 << 28
#: Index entries that one task reads together.
TOGETHER = 2000
#: Compressed bytes that a task reads from the packages, about.
READ = 1 << 26
WARC, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
RECORD_ID = re.compile(r"<urn:record:(-?\d+)>")
#: Signatures and fixed parts of a ZIP file's end, of its 64-bit end and of where that lies, and of a member's entries.
END, END64, LOCATOR = "<4s4H2LH", "<4sQ2H2L4Q", "<4sLQL"
ENTRY, LOCAL = "<4s6H3L5H2L", "<4s5H3L2H"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """File system and inner path of a folder or file that all executors share."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?=[^/])", "/", path))


def record(key: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, which tells the payload's length, and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    address = re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url or "urn:missing")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:record:{'' if key is None else key}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {address}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines.insert(3, f"WARC-Refers-To: <urn:record:{refers_to}>")
        lines.insert(4, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Fields of a WARC record: id, url, type, what it refers to, and the payload with its length and digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if not revisit and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    ids = [int(m[1]) if (m := RECORD_ID.match(fields.get(name, ""))) else None for name in ("WARC-Record-ID", "WARC-Refers-To")]
    return {
        "id": ids[0], "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"], "refers_to": ids[1],
        "payload_bytes": size, "payload_digest": digest, "payload": None if revisit else payload,
    }


def zip_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where the stored members of a ZIP file lie: name to offset and length of their bytes.

    Reads only the end of the file, the central directory and the members' own headers. Members
    that are compressed in the ZIP file can't be read by range and are left out.
    """
    size = file.size()
    start = max(0, size - (1 << 16) - struct.calcsize(END))
    tail = file.read_at(size - start, start)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("not a ZIP file")
    _, _, _, _, count, length, offset, _ = struct.unpack_from(END, tail, at)
    if 0xFFFF == count or 0xFFFFFFFF in (length, offset):
        _, _, place, _ = struct.unpack(LOCATOR, file.read_at(struct.calcsize(LOCATOR), start + at - struct.calcsize(LOCATOR)))
        *_, count, length, offset = struct.unpack(END64, file.read_at(struct.calcsize(END64), place))
    directory, at, members = file.read_at(length, offset), 0, {}
    for _ in range(count):
        _, _, _, _, method, _, _, _, packed, plain, names, extras, notes, _, _, _, local = struct.unpack_from(ENTRY, directory, at)
        name = directory[at + struct.calcsize(ENTRY) :][:names].decode()
        extra = directory[at + struct.calcsize(ENTRY) + names :][:extras]
        while len(extra) >= 4:
            kind, width = struct.unpack_from("<2H", extra)
            if kind == 1:  # 64-bit values, only for the fields that overflow
                values = iter(struct.unpack_from(f"<{width // 8}Q", extra, 4))
                plain, packed, local = (next(values) if x == 0xFFFFFFFF else x for x in (plain, packed, local))
            extra = extra[4 + width :]
        at += struct.calcsize(ENTRY) + names + extras + notes
        if method == zipfile.ZIP_STORED:
            *_, own_name, own_extra = struct.unpack(LOCAL, file.read_at(struct.calcsize(LOCAL), local))
            members[name] = (local + struct.calcsize(LOCAL) + own_name + own_extra, packed)
    return members


def indexed_records(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Offset and length, in the package, of all records in its indexes.

    An index line is JSON, usually after a key and a time. Its file name tells the archive, and can be
    missing when there is only one. Records that several indexes name are listed once.
    """
    members = {name: place for name, place in zip_members(file).items() if not name.endswith("/")}
    archives = {name.removeprefix("archive/"): at for name, (at, _) in members.items() if name.startswith("archive/")}
    indexes = [place for name, place in members.items() if name.startswith("indexes/") and not name.endswith(".idx")]
    if not indexes:
        raise ValueError("no stored index in the package")
    found = {}
    for at, length in indexes:
        data = file.read_at(length, at)
        for line in (gzip.decompress(data) if data.startswith(b"\x1f\x8b") else data).splitlines():
            if line.strip() and not line.startswith(b"!"):
                entry = json.loads(line if line.startswith(b"{") else line.split(b" ", 2)[2])
                if "filename" not in entry and len(archives) > 1:
                    raise ValueError("an index line doesn't tell which archive it means")
                begin = archives[entry["filename"]] if "filename" in entry else next(iter(archives.values()))
                found[begin + int(entry["offset"])] = int(entry["length"])
    return sorted(found.items())


def with_revisits(pages: DataFrame, id_col: str, url_col: str, payload_col: str, least: int = REVISIT_FROM) -> DataFrame:
    """Add digest and ``refers_to``: of equal payloads, all but the one with the smallest id refer to it."""
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), filled(payload_col).alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    equal = rows.where(F.octet_length("payload") >= least).groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    firsts = staged(equal.where("n > 1").select("digest", "first"), "equal-payloads")
    return rows.join(firsts, "digest", "left").withColumn("refers_to", F.when(F.col("id") != F.col("first"), F.col("first"))).drop("first")


def write_packages(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", least: int = REVISIT_FROM
) -> DataFrame:
    """Write a WARC record for every row into ZIP packages in ``folder``; return their paths.

    Each task writes packages of its own with an archive of gzipped records and an index, both stored.
    A package of a task that fails is never listed. Null payloads and urls are empty; repeated rows become
    repeated records.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in columns), strict=True))
        system, root = file_system(folder)
        system.create_dir(root, recursive=True)
        row = next(rows, None)
        while row is not None:
            name, lines, at = f"{uuid.uuid4().hex}.wacz", [], 0
            with system.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(WARC, "w", force_zip64=True) as archive:
                    while row is not None and at < PACKAGE:
                        key, url, payload, digest, refers_to = row
                        data = gzip.compress(record(key, url, payload.encode(), digest, refers_to, date), 1, mtime=0)
                        archive.write(data)
                        lines.append(json.dumps({"url": url, "digest": f"sha256:{digest}", "offset": at, "length": len(data)}))
                        at += len(data)
                        row = next(rows, None)
                package.writestr(INDEX, "\n".join(lines))
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [len(lines)]})

    columns = ["id", "url", "payload", "digest", "refers_to"]
    records = with_revisits(pages, id_col, url_col, payload_col, least).select(columns)
    return staged(records.mapInArrow(run, "path string, records long"), "packages")


def read_packages(packages: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read all records of the packages in column ``path``.

    One step lists each package's records from its directory and index, the next reads them by
    range, so a large package is read by many tasks. Returns id, ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes``, ``payload_digest`` and, if asked for, ``payload``, which revisits don't hold.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                system, inner = file_system(path)
                with system.open_input_file(inner) as file:
                    entries = indexed_records(file)
                yield pa.RecordBatch.from_pydict({
                    "path": [path] * len(entries), "part": [i // TOGETHER for i in range(len(entries))],
                    "offset": [at for at, _ in entries], "length": [length for _, length in entries],
                })

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, file = None, None
        for batch in batches:
            found = []
            for path, offset, length in zip(*(batch[c].to_pylist() for c in ("path", "offset", "length")), strict=True):
                if path != opened:
                    system, inner = file_system(path)
                    opened, file = path, system.open_input_file(inner)
                found.append(parse_record(gzip.decompress(file.read_at(length, offset))))
            yield pa.RecordBatch.from_pylist([{n: r[n] for n in schema.names} for r in found], schema)

    schema = pa.schema(
        [("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
         ("payload_bytes", pa.int64()), ("payload_digest", pa.string())] + [("payload", pa.binary())] * with_payload
    )
    types = "id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
    entries = packages.select("path").repartition("path").mapInArrow(listed, "path string, part long, offset long, length long")
    entries = staged(entries, "record-places")
    tasks = 1 + (entries.agg(F.sum("length")).first()[0] or 0) // READ
    return entries.repartition(tasks, "path", "part").sortWithinPartitions("path", "offset").mapInArrow(read, types + ", payload binary" * with_payload)
