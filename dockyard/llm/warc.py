"""Write web pages to WARC archives and read them back.

Records are sorted by page id over shards whose borders depend on the ids alone,
so the same pages always give the same files. Inside a shard a new file begins
once the last one has reached its compressed size. Files are written under
temporary names, renamed when complete, and count once the manifest lists them.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.session import fresh_dir, write_and_read

MANIFEST = "file string, records bigint, bytes bigint, sha256 string"
RECORDS = ("page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, "
           "refers_to bigint, payload string")
#: Shard borders are taken from about this many ids for each shard.
IDS_PER_SHARD = 64
#: Compressed bytes that one task reads back, in whole files.
TASK_BYTES = 16 << 20


def _record_name(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest[:16]}>"


def format_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: the whole response, or a revisit that names the page with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {_record_name(page_id, digest)}", f"WARC-Date: {date}",
            "WARC-Target-URI: " + re.sub(r"[\s\x00-\x1f\x7f]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url or ""),
            f"WARC-Payload-Digest: sha256:{digest}", f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: {_record_name(refers_to, digest)}"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _compressed(record: bytes) -> bytes:
    """A gzip member that is the same on every machine."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    tail = zlib.crc32(record).to_bytes(4, "little") + (len(record) & 0xFFFFFFFF).to_bytes(4, "little")
    return b"\x1f\x8b\x08\x00\x00\x00\x00\x00\x00\xff" + body + tail


class _Archive:
    """One file, under a temporary name until it is complete."""

    def __init__(self, path: str, name: str):
        self.store, self.root = fs.FileSystem.from_uri(path)
        self.name, self.temporary = name, f"{self.root}/_temporary/{uuid.uuid4().hex}"
        self.store.create_dir(f"{self.root}/_temporary", recursive=True)
        self.out = self.store.open_output_stream(self.temporary, compression=None)
        self.records, self.bytes, self.digest = 0, 0, hashlib.sha256()

    def add(self, record: bytes) -> None:
        packed = _compressed(record)
        self.out.write(packed)
        self.digest.update(packed)
        self.records += 1
        self.bytes += len(packed)

    def commit(self) -> tuple[str, int, int, str]:
        self.out.close()
        self.store.move(self.temporary, f"{self.root}/{self.name}")
        return self.name, self.records, self.bytes, self.digest.hexdigest()


def _shard_borders(rows: DataFrame, shards: int) -> np.ndarray:
    """Ids at which new shards begin, from a sample that a hash of the id chooses."""
    if shards < 2:
        return np.zeros(0, np.int64)
    every = max(1, rows.count() // (shards * IDS_PER_SHARD))
    ids = np.sort([r[0] for r in rows.filter("id is not null").filter(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).select("id").toLocalIterator()])
    return np.unique(ids[np.arange(1, shards) * len(ids) // shards]) if len(ids) else ids


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   date: str = "2024-01-01T00:00:00Z", least_shared: int = 100, shard_bytes: int = 64 << 20,
                   roll_bytes: int = 16 << 20) -> DataFrame:
    """Write one record per page below ``path`` and return the manifest.

    Of pages with the same payload of ``least_shared`` bytes or more, the one
    with the smallest id is stored and the others refer to it. A shard holds
    about ``shard_bytes`` of payload; a file ends when its compressed size
    reaches ``roll_bytes``. ``path`` can be any location that both Spark and
    pyarrow reach; it should be new or empty.

    A null payload is stored as empty. Pages without an id come first and are
    always stored whole. Rows that repeat an id each get a record; those that
    repeat the smallest id of a payload are all stored whole. An empty table
    gives no files and an empty manifest.
    """
    rows = pages.select(F.col(page_id).cast("bigint").alias("id"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(html), F.lit("")).alias("payload")).withColumn("digest", F.sha2("payload", 256))
    digests = write_and_read(rows.select("id", "digest", F.octet_length("payload").alias("size")), "archives")
    firsts = write_and_read(digests.filter(F.col("size") >= least_shared).groupBy("digest")
                            .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"), "archives")
    revisits = digests.join(firsts, "digest").filter(F.col("id") > F.col("first")).select("id", "digest", "first").distinct()

    total = digests.agg(F.sum("size")).first()[0] or 0
    borders = digests.sparkSession.sparkContext.broadcast(_shard_borders(digests, -(-total // shard_bytes)))

    @F.pandas_udf("int")
    def shard(ids: pd.Series) -> pd.Series:
        known = ids.notna()
        found = np.zeros(len(ids), np.int32)
        found[known] = np.searchsorted(borders.value, ids[known].astype("int64"), "right")
        return pd.Series(found)

    # What is decided about a page travels as a row of its own and is sorted
    # before the page, so the wide rows are shuffled once.
    both = rows.withColumn("first", F.lit(None).cast("bigint")).unionByName(
        revisits.withColumns({"url": F.lit(None).cast("string"), "payload": F.lit(None).cast("string")}))
    spread = (both.withColumn("shard", shard("id")).repartitionById(len(borders.value) + 1, "shard")
              .sortWithinPartitions("shard", F.col("id").asc_nulls_first(), F.col("payload").isNotNull(), "digest", "url")
              .select("shard", "id", "url", "payload", "digest", "first"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, at, files, same, refers = None, None, 0, None, {}
        done = []
        for batch in batches:
            for row in batch.to_pylist():
                if row["id"] != same:
                    same, refers = row["id"], {}
                if row["payload"] is None:
                    refers[row["digest"]] = row["first"]
                    continue
                if archive and (row["shard"] != at or archive.bytes >= roll_bytes):
                    done.append(archive.commit())
                    archive = None
                if row["shard"] != at:
                    at, files = row["shard"], 0
                if archive is None:
                    archive = _Archive(path, f"pages-{at:06d}-{files:05d}.warc.gz")
                    files += 1
                archive.add(format_record(row["id"], row["url"], row["payload"].encode(), row["digest"], refers.get(row["digest"]), date))
        if archive:
            done.append(archive.commit())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done, strict=True)], ["file", "records", "bytes", "sha256"])

    spread.mapInArrow(write, MANIFEST).write.parquet(f"{path}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{path}/manifest")


def parse_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and content block of each record."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        if len(block) < int(headers["content-length"]):
            raise ValueError(f"record {headers.get('warc-record-id')} is cut off")
        yield headers, block


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All page records of the files that the manifest below ``path`` lists.

    Payloads of responses are checked against their digest; a record that
    doesn't match stops the read. Revisits have a null ``payload``.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(path)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, size = [], 0
                with gzip.open(store.open_input_stream(f"{root}/{name}", compression=None)) as stream:
                    for headers, block in parse_records(stream):
                        rows.append(_row(headers, block))
                        size += len(block)
                        if size >= 8 << 20:
                            yield _batch(rows)
                            rows, size = [], 0
                if rows:
                    yield _batch(rows)

    manifest = spark.read.schema(MANIFEST).parquet(f"{path}/manifest")
    # File names are few bytes for much work, so the number of tasks follows the files' sizes.
    tasks = -(-(manifest.agg(F.sum("bytes")).first()[0] or 1) // TASK_BYTES)
    return manifest.select("file").repartition(tasks).mapInArrow(read, RECORDS)


def _row(headers: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
    digest = headers["warc-payload-digest"].removeprefix("sha256:")
    page, refers = (headers.get(k, "::").split(":")[2] for k in ("warc-record-id", "warc-refers-to"))
    whole = headers["warc-type"] == "response"
    if whole and (len(payload) != length or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"record {headers['warc-record-id']} doesn't match its digest")
    return (int(page) if page else None, headers["warc-target-uri"], headers["warc-type"], length, digest,
            int(refers) if refers else None, payload.decode() if whole else None)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                                      [x.split()[0] for x in RECORDS.split(", ")])


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and tell how each page was stored."""
    path = fresh_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    return read_archives(spark, path).drop("payload", "url")
