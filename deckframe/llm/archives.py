"""Web archives: WARC records in ZIP packages, read in place.

A package stores its members uncompressed: ``archive/data.warc.gz``, one gzip
member per record, and ``indexes/index.tsv`` with offset and length of each.
The reader finds both in the ZIP directory at the end of the file and then reads
only the byte ranges it needs, so nothing is unpacked.
"""

from __future__ import annotations

import hashlib
import struct
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckframe.config import ensure_checkpoint_dir, run_dir

WARC_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.tsv"
# Payloads from this size on are stored once and revisited.
MIN_REVISIT_BYTES = 1000
# A package is closed and a new one begun at this many records.
MAX_RECORDS = 50_000
# Neighbouring records are fetched together, up to this many bytes at a time.
RANGE_BYTES = 4 << 20

_END, _END64_AT, _END64 = b"PK\x05\x06", b"PK\x06\x07", b"PK\x06\x06"
_ENTRY, _LOCAL = b"PK\x01\x02", b"PK\x03\x04"


class Member(NamedTuple):
    """Where the bytes of a stored member lie in its package."""

    start: int
    size: int


def _read(file: BinaryIO, start: int, size: int) -> bytes:
    file.seek(start)
    data = file.read(size)
    if len(data) != size:
        raise ValueError(f"package ends before byte {start + size}")
    return data


def stored_members(file: BinaryIO, file_size: int) -> dict[str, Member]:
    """The uncompressed members of a ZIP package, from its (ZIP64) central directory."""
    tail_at = max(0, file_size - 22 - 0xFFFF)
    tail = _read(file, tail_at, file_size - tail_at)
    end = tail.rfind(_END)
    if end < 0:
        raise ValueError("no ZIP directory found")
    count, size, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20:end - 16] == _END64_AT:
        at = struct.unpack_from("<Q", tail, end - 12)[0]
        record = _read(file, at, 56)
        if record[:4] != _END64:
            raise ValueError("broken ZIP64 directory record")
        count, size, start = struct.unpack_from("<QQQ", record, 32)
    directory, at, members = _read(file, start, size), 0, {}
    for _ in range(count):
        if directory[at:at + 4] != _ENTRY:
            raise ValueError("broken ZIP directory entry")
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, full, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46:at + 46 + name_size].decode("utf-8")
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, length = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values stand here for the fields that are full, in this order
                values = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
                full = next(values) if full == 0xFFFFFFFF else full
                packed = next(values) if packed == 0xFFFFFFFF else packed
                header = next(values) if header == 0xFFFFFFFF else header
            extra = extra[4 + length:]
        if method == 0:
            local = _read(file, header, 30)
            if local[:4] != _LOCAL:
                raise ValueError(f"broken local header of {name}")
            members[name] = Member(header + 30 + sum(struct.unpack_from("<HH", local, 26)), packed)
        at += 46 + name_size + extra_size + note_size
    return members


def _record(page: str, url: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Target-URI: {' '.join(url.split())}",
            f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _write_packages(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        row = next(rows, None)
        while row is not None:
            path, index, at = f"{root}/{uuid4().hex}.wacz", [], 0
            with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w") as package:
                with package.open(WARC_MEMBER, "w", force_zip64=True) as member:
                    while row is not None and len(index) < MAX_RECORDS:
                        page, url, html, digest, refers_to = row
                        data = _gzip(_record(page, url, html.encode(), digest, refers_to))
                        member.write(data)
                        index.append(f"{page}\t{at}\t{len(data)}\n")
                        at += len(data)
                        row = next(rows, None)
                package.writestr(INDEX_MEMBER, "".join(index))
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [len(index)]})
    return write


def write_archives(pages: DataFrame, folder: str | None = None, id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a WARC record for every page into packages; returns their ``path, records``.

    Of pages with equal payloads of ``MIN_REVISIT_BYTES`` or more, the one with
    the largest identifier is stored as a response and the others as revisits of
    it; rows that repeat identifier and payload are all responses.  Null pages
    have an empty payload and null URLs an empty address.  Packages go to a new
    folder under the shared one.  A task that is run again writes new packages,
    and only those of finished tasks are returned.
    """
    spark = pages.sparkSession
    ensure_checkpoint_dir(spark)
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"),
                        html.alias("html"), F.sha1(html).alias("digest"))
    copies = (rows.where(F.octet_length("html") >= MIN_REVISIT_BYTES).groupBy("digest")
              .agg(F.max("id").alias("last"), F.min("id").alias("first")).where("first < last")
              .select("digest", "last").checkpoint())
    refers_to = F.when(F.coalesce(F.col("id") < F.col("last"), F.col("last").isNotNull()), F.col("last"))
    return (rows.join(copies, "digest", "left")
            .select(F.coalesce(F.col("id").cast("string"), F.lit("")), "url", "html", "digest",
                    refers_to.cast("string"))
            .mapInArrow(_write_packages(folder or run_dir(spark, "archives")), "path string, records long")
            .checkpoint())


def _list_ranges(folder: str):
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            with store.open_input_file(path) as file:
                members = stored_members(file, file.size())
                records, index = members[WARC_MEMBER], members[INDEX_MEMBER]
                places = [tuple(map(int, line.split("\t")[1:]))
                          for line in _read(file, *index).decode().splitlines()]
            ranges: list[list[int]] = []
            for start, size in places:
                if not ranges or sum(ranges[-1][1:]) + size > RANGE_BYTES:
                    ranges.append([records.start + start])
                ranges[-1].append(size)
            yield pa.RecordBatch.from_pydict(
                {"path": pa.array([path] * len(ranges), pa.string()),
                 "start": pa.array([r[0] for r in ranges], pa.int64()),
                 "sizes": pa.array([r[1:] for r in ranges], pa.list_(pa.int64()))})
    return locate


def parse_record(data: bytes) -> tuple[str, str, str | None, str, int, bytes]:
    """Page, type, page it refers to, digest, full payload length and payload of a record.

    The payload of a response is measured and hashed, and a record whose headers
    say otherwise raises an error.  A revisit has no payload; its headers describe
    that of the page it refers to.
    """
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].partition(":")[2]
    if fields["WARC-Type"] == "response":
        measured = len(payload), hashlib.sha1(payload).hexdigest()
        if measured != (length, digest):
            raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
        length, digest = measured
    page = lambda name: fields[name][len("<urn:page:"):-1] if name in fields else None
    return (page("WARC-Record-ID"), fields["WARC-Type"], page("WARC-Refers-To"),
            digest, length, payload)


def _read_ranges(folder: str, with_payload: bool):
    names = ["page", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for path, start, sizes in (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))):
            with store.open_input_file(path) as file:
                data, at, records = _read(file, start, sum(sizes)), 0, []
            for size in sizes:
                records.append(parse_record(zlib.decompress(data[at:at + size], 31)))
                at += size
            columns = dict(zip(names, zip(*records)))
            types = [pa.string()] * 4 + [pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_pydict({n: pa.array(columns[n], t) for n, t in zip(names, types)
                                              if with_payload or n != "payload"})
    return read


def read_archives(packages: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of the packages that ``packages.path`` names.

    Returns ``page, record_type, refers_to, payload_digest, payload_bytes`` and
    ``payload`` (empty for revisits).  ``folder`` names the file system.
    """
    schema = "page string, record_type string, refers_to string, payload_digest string, payload_bytes long"
    ranges = packages.select("path").mapInArrow(_list_ranges(folder), "path string, start long, sizes array<long>")
    return (ranges.repartition("path", "start")
            .mapInArrow(_read_ranges(folder, with_payload), schema + ", payload binary" * with_payload))
