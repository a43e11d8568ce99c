"""A deterministic, sharded WARC writer, and a reader for its archives.

Records are sorted by id over the whole table and cut into parts of about
``part_bytes``.  The borders between parts are quantiles of the ids whose hashes
are least, so they depend on the pages alone and not on how Spark deals them out.
A part is written as gzip members, one for each record, and goes on in a new file
once the current one reaches ``roll_bytes`` compressed.  Record headers and digests are made anew
from the payloads, with one fixed date, so the same table always gives the same
bytes.

Of records with equal payloads, the one with the smallest id is written in
full and the rest as revisits that refer to it.  Which is which is settled on
digests alone; the decisions join their records in the sort, so payloads are
shuffled once.

A file is written under a temporary name and moved to its own when complete.
The manifest is a table that Spark commits after all files; readers open only
the files that it lists, so what lost or repeated tasks leave does no harm.

Defined cases: a null payload is empty; a null url leaves its header out; a
record without an id is always written in full, in a part that its content decides; repeated ids with equal
payloads give one response and revisits of it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MANIFEST = "file string, n_records long, n_bytes long, sha256 string"
RECORD = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = re.compile(r"<urn:x-page:(-?\d+|none):\w+>")


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:x-page:{'none' if page_id is None else page_id}:{digest}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member; a revisit keeps the HTTP headers and leaves the payload out."""
    digest = _digest(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_record_id(page_id, digest)}",
        f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}"] if url is not None else []),
        *([f"WARC-Refers-To: {_record_id(refers_to, digest)}", f"WARC-Profile: {REVISIT_PROFILE}"] if refers_to is not None else []),
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Block-Digest: sha1:{_digest(block)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    member = zlib.compressobj(6, zlib.DEFLATED, 31)
    return member.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + member.flush()


def arrow_uri(folder: str) -> str:
    """The address under which Arrow knows a folder: it writes s3 where Hadoop writes s3a or s3n."""
    return re.sub("^s3[an]://", "s3://", folder)


class _Files:
    """The files of one part: rolled by size, moved into place when complete."""

    def __init__(self, folder: str, part: int, roll_bytes: int):
        self.store, self.root = fs.FileSystem.from_uri(arrow_uri(folder))
        self.part, self.roll_bytes, self.done = part, roll_bytes, []
        self.out = None

    def add(self, member: bytes) -> None:
        if self.out is None:
            self.temporary = f"{self.root}/_temporary-{uuid.uuid4().hex}"
            self.out = self.store.open_output_stream(self.temporary)
            self.n, self.size, self.hash = 0, 0, hashlib.sha256()
        self.out.write(member)
        self.hash.update(member)
        self.n, self.size = self.n + 1, self.size + len(member)
        if self.size >= self.roll_bytes:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            name = f"pages-{self.part:06d}-{len(self.done):05d}.warc.gz"
            self.store.move(self.temporary, f"{self.root}/{name}")
            self.done.append({"file": name, "n_records": self.n, "n_bytes": self.size, "sha256": self.hash.hexdigest()})
            self.out = None


#: Ids drawn for each part to find its borders.
DRAWN = 64


def part_borders(pages: DataFrame, part_bytes: int) -> np.ndarray:
    """The first ids of all parts but the first."""
    n, size = pages.agg(F.count("page_id"), F.sum(F.octet_length("html").cast("long"))).first()
    parts = 1 + (size or 0) // part_bytes
    if parts == 1 or not n:
        return np.empty(0, np.int64)
    # The same ids for the same pages, in whatever order they are read.
    share = min(1.0, DRAWN * parts / n)
    drawn = pages.where(f"page_id IS NOT NULL AND pmod(xxhash64(page_id), 1073741824) < {int(share * (1 << 30))}").select(F.col("page_id").cast("long")).distinct()
    ids = np.sort(drawn.toArrow().column(0).to_numpy())
    return np.unique(ids[np.arange(1, parts) * len(ids) // parts]) if len(ids) else ids


def write_archives(
    pages: DataFrame,
    folder: str,
    roll_bytes: int = 1 << 30,
    part_bytes: int = 1 << 27,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Writes page_id, url and html of ``pages`` to ``folder`` and returns its manifest.

    Payloads shorter than ``min_revisit_bytes`` are always written in full.
    """
    spark = pages.sparkSession
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    keys = rows.select("page_id", F.sha1("payload").alias("sha1"), F.length("payload").alias("size")).where(
        F.col("page_id").isNotNull() & (F.col("size") >= min_revisit_bytes)
    )
    first = keys.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = keys.join(first, "sha1").where("page_id > refers_to").select("page_id", "sha1", "refers_to").distinct()
    both = rows.select("page_id", "url", "payload", F.lit(None).cast("string").alias("sha1"), F.lit(None).cast("long").alias("refers_to"), F.lit(1).alias("kind")).unionByName(
        revisits.select("page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"), "sha1", "refers_to", F.lit(0).alias("kind"))
    )
    schema = StructType.fromDDL(MANIFEST)
    arrow = to_arrow_schema(schema)
    store, root = fs.FileSystem.from_uri(arrow_uri(folder))
    store.create_dir(root)
    borders = part_borders(pages, part_bytes)

    @F.pandas_udf("int")
    def part_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(borders, ids.to_numpy(), "right"))

    # Pages without an id may be many, so they are spread over all parts.
    anywhere = F.pmod(F.xxhash64("url", "payload"), F.lit(len(borders) + 1)).cast("int")
    part = F.when(F.col("page_id").isNull(), anywhere).otherwise(part_of(F.coalesce(F.col("page_id").cast("long"), F.lit(0))))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = None
        page, target = None, {}
        for batch in batches:
            for page_id, url, payload, sha1, refers_to, kind, own in zip(*batch.columns):
                page_id, payload, own = page_id.as_py(), payload.as_py(), own.as_py()
                if files is None or files.part != own:
                    if files is not None:
                        files.close()
                        yield pa.RecordBatch.from_pylist(files.done, arrow)
                    files = _Files(folder, own, roll_bytes)
                if page_id != page:
                    page, target = page_id, {}
                if kind.as_py() == 0:
                    target[sha1.as_py()] = refers_to.as_py()
                    continue
                key = hashlib.sha1(payload).hexdigest()
                files.add(record(page_id, url.as_py(), payload, target.get(key), date))
                if page_id is not None and len(payload) >= min_revisit_bytes:
                    target.setdefault(key, page_id)
        if files is not None:
            files.close()
            yield pa.RecordBatch.from_pylist(files.done, arrow)

    manifest = f"{folder}/manifest"
    dealt = both.withColumn("part", part).repartitionByRange(len(borders) + 1, "part")
    dealt.sortWithinPartitions("part", "page_id", "kind", "payload", "url").mapInArrow(write, schema).write.parquet(manifest)
    return spark.read.schema(schema).parquet(manifest)


def parse_records(stream) -> Iterator[dict]:
    """Records of an open, uncompressed WARC stream, checked against their digests."""
    while line := stream.readline():
        if not line.strip():
            continue
        head = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            head[name.lower()] = value.strip()
        block = stream.read(int(head["content-length"]))
        if head["warc-block-digest"] != f"sha1:{_digest(block)}":
            raise ValueError(f"damaged record {head['warc-record-id']}")
        http, _, payload = block.partition(b"\r\n\r\n")
        revisit = head["warc-type"] == "revisit"
        page = _ID.fullmatch(head["warc-record-id"])[1]
        yield {
            "page_id": None if page == "none" else int(page),
            "url": head.get("warc-target-uri"),
            "record_type": head["warc-type"],
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": head["warc-payload-digest"].removeprefix("sha1:"),
            "refers_to": int(_ID.fullmatch(head["warc-refers-to"])[1]) if revisit else None,
            "payload": None if revisit else payload,
        }


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row for each record of the files that the manifest of ``folder`` lists."""
    schema = StructType.fromDDL(RECORD)
    if not payloads:
        schema = StructType(schema.fields[:-1])
    arrow = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(arrow_uri(folder))
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with store.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    held, size = [], 0
                    for row in parse_records(stream):
                        held.append(row)
                        size += len(row["payload"] or b"") if payloads else 100
                        if size > 1 << 22:
                            yield pa.RecordBatch.from_pylist(held, arrow)
                            held, size = [], 0
                    yield pa.RecordBatch.from_pylist(held, arrow)

    files = spark.read.schema(StructType.fromDDL(MANIFEST)).parquet(f"{folder}/manifest").select("file")
    # With a stated number of partitions, the short list of names is not gathered into one task.
    return files.repartition(max(files.count(), 1)).mapInArrow(read, schema)
