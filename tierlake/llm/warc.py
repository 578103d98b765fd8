"""Web archives: WARC records packed in ZIP files, and a reader that fetches
single records without extracting anything.

Each task writes one package: a ZIP file with a stored (uncompressed) member of
gzipped WARC records and a stored index of their places. The reader finds the
members through the central directory, also in ZIP64 form, and reads only the
ranges it needs, on any file system that pyarrow knows.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
FULL = 0xFFFFFFFF
RECORD = (
    "record_id string, page_id long, url string, record_type string, refers_to_id string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and inner path of a path or URI."""
    return fs.FileSystem.from_uri(path if urlsplit(path).scheme else f"file://{path}")


# Writing


def warc_record(fields: dict[str, str], block: bytes) -> bytes:
    head = "".join(f"{k}: {' '.join(str(v).split())}\r\n" for k, v in fields.items())
    return gzip.compress(f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


class PackageWriter:
    """Writes stored members one after another, then a central directory that
    uses ZIP64 fields throughout, so that no size is too large."""

    def __init__(self, out) -> None:
        self.out, self.at, self.entries = out, 0, []

    def write(self, data: bytes) -> None:
        self.out.write(data)
        self.at += len(data)

    def member(self, name: str, parts: Iterator[bytes]) -> None:
        """Sizes and checksum follow the data, as they are not known before."""
        start, crc, size = self.at, 0, 0
        extra = struct.pack("<HHQQ", 1, 16, 0, 0)
        self.write(struct.pack("<IHHHHHIIIHH", 0x04034B50, 45, 8, 0, 0, 33, 0, FULL, FULL, len(name), len(extra)) + name.encode() + extra)
        for part in parts:
            crc, size = zlib.crc32(part, crc), size + len(part)
            self.write(part)
        self.write(struct.pack("<IIQQ", 0x08074B50, crc, size, size))
        self.entries.append((name, start, crc, size))

    def close(self) -> None:
        start = self.at
        for name, at, crc, size in self.entries:
            extra = struct.pack("<HHQQQ", 1, 24, size, size, at)
            head = struct.pack("<IHHHHHHIIIHHHHHII", 0x02014B50, 45, 45, 8, 0, 0, 33, crc, FULL, FULL, len(name), len(extra), 0, 0, 0, 0, FULL)
            self.write(head + name.encode() + extra)
        n, end = len(self.entries), self.at
        self.write(struct.pack("<IQHHIIQQQQ", 0x06064B50, 44, 45, 45, 0, 0, n, n, end - start, start))
        self.write(struct.pack("<IIQI", 0x07064B50, 0, end, 1))
        self.write(struct.pack("<IHHHHIIH", 0x06054B50, 0, 0, 0xFFFF, 0xFFFF, FULL, FULL, 0))


def write_packages(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write one record per page into packages under folder; returns their
    paths and record counts.

    Of pages with equal payloads of at least min_revisit_bytes bytes, that with
    the smallest id is written as a response, the others as revisits that
    refer to it and repeat no payload. Of rows that share the smallest id one
    is the response; null ids come last. A null payload is empty, a null URL
    an empty string. Other columns are ignored. A task that runs again writes a
    new package, and only the packages returned count.
    """
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.coalesce(F.col(url_col), F.lit("")).alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha1(payload)).alias("digest"),
        F.monotonically_increasing_id().alias("row"),
    )
    first = F.min(F.struct(F.col("page_id").isNull().alias("last"), "page_id", "row")).alias("first")
    firsts = (
        rows.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first, F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select("digest", F.col("first.page_id").alias("first_id"), F.col("first.row").alias("first_row"))
    )
    long_enough = F.octet_length("payload") >= min_revisit_bytes
    known = rows.join(firsts, "digest", "left").withColumn("revisit", F.coalesce(long_enough & (F.col("row") != F.col("first_row")), F.lit(False)))
    known = known.withColumn("size", F.octet_length("payload")).withColumn("payload", F.when(~F.col("revisit"), F.col("payload")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index: list[bytes] = []

        def records() -> Iterator[bytes]:
            at = 0
            for batch in batches:
                for r in batch.itertuples(index=False):
                    page = None if pd.isna(r.page_id) else int(r.page_id)
                    fields = {
                        "WARC-Type": "revisit" if r.revisit else "response",
                        "WARC-Record-ID": f"<urn:row:{r.row}>",
                        "WARC-Target-URI": r.url,
                        "WARC-Payload-Digest": f"sha1:{base64.b32encode(r.digest).decode()}",
                        "Content-Type": "application/http; msgtype=response",
                    }
                    if r.revisit:
                        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                        fields["WARC-Refers-To"] = f"<urn:row:{int(r.first_row)}>"
                    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {r.size}\r\n\r\n".encode()
                    data = warc_record(fields, http + (b"" if r.revisit else r.payload))
                    refers = None if not r.revisit or pd.isna(r.first_id) else int(r.first_id)
                    entry = {"page_id": page, "refers_to": refers, "offset": at, "length": len(data)}
                    index.append(f"{json.dumps(entry)}\n".encode())
                    at += len(data)
                    yield data

        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.wacz"
        with store.open_output_stream(f"{root}/{name}") as out:
            package = PackageWriter(out)
            package.member(ARCHIVE, records())
            package.member(INDEX, iter(index))
            package.close()
        yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [len(index)]})

    columns = ["page_id", "url", "payload", "digest", "row", "first_id", "first_row", "revisit", "size"]
    return known.select(*columns).mapInPandas(write, "path string, records long")


# Reading


def read_range(file, at: int, size: int) -> bytes:
    file.seek(at)
    return file.read(size)


def members(file) -> dict[str, tuple[int, int]]:
    """Place and size of each stored member, from the central directory."""
    total = file.size()
    tail_at = max(0, total - 65_557)
    tail = read_range(file, tail_at, total - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    count, size, start = struct.unpack("<HII", tail[end + 10 : end + 20])
    if count == 0xFFFF or size == FULL or start == FULL:
        (wide,) = struct.unpack("<Q", read_range(file, tail_at + end - 12, 8))
        count, size, start = struct.unpack("<QQQ", read_range(file, wide + 32, 24))
    directory, at, found = read_range(file, start, size), 0, {}
    for _ in range(count):
        method, _, _, _, packed, whole, n_name, n_extra, n_note = struct.unpack("<HHHIIIHHH", directory[at + 10 : at + 34])
        (local,) = struct.unpack("<I", directory[at + 42 : at + 46])
        name = directory[at + 46 : at + 46 + n_name].decode("utf-8")
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, length = struct.unpack("<HH", extra[:4])
            if kind == 1:
                # Only the fields that do not fit are here, in this order.
                wide = iter(struct.unpack(f"<{length // 8}Q", extra[4 : 4 + length // 8 * 8]))
                whole = next(wide) if whole == FULL else whole
                packed = next(wide) if packed == FULL else packed
                local = next(wide) if local == FULL else local
            extra = extra[4 + length :]
        if method == 0:
            n_local = struct.unpack("<HH", read_range(file, local + 26, 4))
            found[name] = (local + 30 + sum(n_local), packed)
        at += 46 + n_name + n_extra + n_note
    return found


def parse_record(data: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """Fields, HTTP head and payload of one gzipped record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, http, payload


def read_records(spark: SparkSession, packages: DataFrame, span: int = 512) -> DataFrame:
    """Read all records of the packages (column path) back: RECORD's columns.

    The indexes are read first and dealt out in ranges of `span` records, so a
    large package is read by many tasks. Payloads are checked against their
    digests.
    """

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                store, inner = open_store(path)
                with store.open_input_file(inner) as file:
                    found = members(file)
                    start, left = found[INDEX]
                    base, rest = found[ARCHIVE][0], b""
                    lines: list[str] = []
                    while left:
                        piece = read_range(file, start, min(left, 4 << 20))
                        start, left = start + len(piece), left - len(piece)
                        *whole, rest = (rest + piece).split(b"\n")
                        lines += [x.decode() for x in whole]
                        while len(lines) >= span or (lines and not left):
                            yield pd.DataFrame({"path": [path], "base": [base], "entries": [lines[:span]]})
                            lines = lines[span:]

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, base, lines in zip(batch["path"], batch["base"], batch["entries"]):
                entries = [json.loads(x) for x in lines]
                store, inner = open_store(path)
                out = []
                with store.open_input_file(inner) as file:
                    for e in entries:
                        fields, http, payload = parse_record(read_range(file, base + e["offset"], e["length"]))
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        revisit = fields["WARC-Type"] == "revisit"
                        if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                            raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {path}")
                        size = int(http.rpartition(b"Content-Length: ")[2])
                        out.append(
                            (fields["WARC-Record-ID"], e["page_id"], fields["WARC-Target-URI"], fields["WARC-Type"])
                            + (fields.get("WARC-Refers-To"), e["refers_to"], size, digest, None if revisit else payload)
                        )
                names = [c.split()[0] for c in RECORD.split(", ")]
                yield pd.DataFrame(out, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    dealt = packages.select("path").mapInPandas(places, "path string, base long, entries array<string>")
    return dealt.repartition(spark.sparkContext.defaultParallelism * 2).mapInPandas(records, RECORD)
