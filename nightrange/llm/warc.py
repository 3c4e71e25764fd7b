"""Writing pages as WARC archives in parallel, and reading them back.

The same pages always give the same files: records are sorted by page_id and dealt into
shards of about equal size, at quantiles of a sample chosen by hash; headers and digests are
computed from the page alone, and a shard rolls to its next file at a given compressed size.
Which page holds a payload in full is settled on the digests, so that payloads are shuffled
only once. A task writes
under a temporary name, renames the finished file and reports it; the manifest that Spark
then commits names the files that count, so lost or repeated tasks leave nothing behind
that a reader would see.
"""

from __future__ import annotations

import base64
import hashlib
import json
import math
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrange.sources.tables import stage

_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_SPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the name space of URLs


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path; a plain path or file:/ is a folder that all machines mount."""
    plain = re.sub(r"^file:/+", "/", path)
    return (fs.LocalFileSystem(), plain) if plain.startswith("/") else fs.FileSystem.from_uri(path)


def _record(page_id: int | None, copy: int, url: str | None, payload: bytes, first_id: int | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit that names the response."""
    def name(page: int | None, n: int) -> str:
        return f"<urn:uuid:{uuid.uuid5(_SPACE, f'page/{page}/{n}')}>"

    revisit = first_id is not None
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = _HEADERS % len(payload) + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": name(page_id, copy), "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", url or "about:blank"), "WARC-Page-ID": json.dumps(page_id),
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
    }
    if revisit:
        fields |= {"WARC-Refers-To": name(first_id, 0), "WARC-Refers-To-Page-ID": json.dumps(first_id),
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


class _Roll:
    """The files of one shard, one gzip member per record."""

    def __init__(self, folder: str, shard: int, limit: int):
        self.files, self.folder = _open(folder)
        self.shard, self.limit, self.number, self.done = shard, limit, 0, []
        self.out = None

    def write(self, record: bytes) -> None:
        if self.out is None:
            self.temporary = f"{self.folder}/.writing-{uuid.uuid4().hex}"
            self.out, self.size, self.records = self.files.open_output_stream(self.temporary), 0, 0
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        data = packer.compress(record) + packer.flush()
        self.out.write(data)
        self.size += len(data)
        self.records += 1
        if self.size >= self.limit:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            name = f"pages-{self.shard:06d}-{self.number:04d}.warc.gz"
            self.files.move(self.temporary, f"{self.folder}/{name}")
            self.done.append((name, self.records, self.size))
            self.out, self.number = None, self.number + 1


def _cuts(rows: DataFrame, shards: int) -> list[int]:
    """Page ids that part the rows into ``shards`` of about equal number: at most about 20 sampled ids for each."""
    step = max(1, rows.count() // (20 * shards))
    quantiles = F.percentile("page_id", F.array(*[F.lit(i / shards) for i in range(1, shards)]))
    cuts = rows.filter(F.pmod(F.xxhash64("page_id"), F.lit(step)) == 0).agg(quantiles).first()[0] if shards > 1 else None
    return sorted({int(c) for c in cuts or []})


def write_archives(pages: DataFrame, path: str, shards: int | None = None, file_bytes: int = 1 << 30,
                   revisit_from: int = 0, date: str = "2024-01-01T00:00:00Z", shard_bytes: int = 32 << 20) -> None:
    """Write ``pages`` (page_id, url, html) as WARC files and a manifest under ``path``, a new folder.

    Of the pages with equal payloads of at least ``revisit_from`` bytes, the one with the
    largest page_id is written in full and the others revisit it. A null html is an empty
    payload. Pages without a page_id come first, revisit a page that has one, and are written
    in full otherwise. Of rows that repeat the page_id and payload to keep, one is in full.
    No pages give no files and an empty manifest. Without ``shards``, their number follows
    from the payloads' total size, about ``shard_bytes`` each.
    """
    files, folder = _open(path)
    files.create_dir(folder, recursive=True)
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", body.alias("payload")).withColumn("digest", F.unhex(F.sha1("payload")))
    known = stage(rows.select("page_id", "digest", F.octet_length("payload").alias("size")), "payload-digests")
    firsts = (
        known.filter(F.col("size") >= revisit_from).groupBy("digest")
        .agg(F.max("page_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1").drop("n")
    )
    # For each page with a shared payload, a row without one that comes before its record.
    shared = known.join(firsts, "digest").select("page_id", "digest", "first_id").distinct()
    if shards is None:
        shards = int(known.agg(F.sum("size")).first()[0] or 0) // shard_bytes + 1
    cuts = _cuts(known, shards)

    def dealt(table: DataFrame) -> DataFrame:
        """Add ``shard``, found by binary search among the cuts; rows without a page_id are in the first."""
        if not cuts:
            return table.withColumn("shard", F.lit(0))
        splits = [-math.inf, *map(float, cuts), math.inf]
        place = Bucketizer(splits=splits, inputCol="at", outputCol="found", handleInvalid="keep")
        found = place.transform(table.withColumn("at", F.coalesce(F.col("page_id").cast("double"), F.lit(-math.inf))))
        return found.withColumn("shard", F.col("found").cast("int")).drop("at", "found")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roll, last, copy, first_id = None, None, 0, None
        done: list[tuple[str, int, int]] = []
        for batch in batches:
            for row in batch.to_pylist():
                if roll is None or roll.shard != row["shard"]:
                    if roll:
                        roll.close()
                        done += roll.done
                    roll, last = _Roll(path, row["shard"], file_bytes), None
                this = row["page_id"], row["digest"]
                if this != last:
                    last, copy, first_id = this, 0, row["first_id"]
                if row["payload"] is None:
                    continue
                full = first_id is None or (row["page_id"] == first_id and copy == 0)
                roll.write(_record(row["page_id"], copy, row["url"], row["payload"], None if full else first_id, date))
                copy += 1
        if roll:
            roll.close()
            done += roll.done
        yield pa.RecordBatch.from_pylist([dict(zip(("file", "records", "bytes"), d)) for d in done],
                                         pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

    together = dealt(rows.withColumn("first_id", F.lit(None).cast("long"))).unionByName(dealt(shared), allowMissingColumns=True)
    (
        together.repartitionById(len(cuts) + 1, "shard")
        .sortWithinPartitions("shard", "page_id", "digest", F.col("payload").isNotNull(), "url")
        .mapInArrow(run, "file string, records long, bytes long").write.json(f"{path}/manifest")
    )


def _records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """The fields and block of each record, one gzip member at a time."""
    unpack, data = zlib.decompressobj(31), bytearray()
    chunk = stream.read(1 << 20)
    while chunk:
        data += unpack.decompress(chunk)
        chunk = unpack.unused_data if unpack.eof else stream.read(1 << 20)
        if unpack.eof:
            head, _, rest = bytes(data).partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield fields, rest[:int(fields["Content-Length"])]
            unpack, data = zlib.decompressobj(31), bytearray()
            chunk = chunk or stream.read(1 << 20)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives that the manifest under ``path`` names.

    page_id, url, payload_bytes, payload_digest, record_type, refers_to and payload (null for
    a revisit). The digests of every record are checked; a damaged file fails the job.
    """
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = _open(path)
        schema = pa.schema(list(zip(names, [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()])))
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, size = [], 0
                with files.open_input_stream(f"{folder}/{name}", compression=None) as stream:
                    for fields, block in _records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        full = fields["WARC-Type"] == "response"
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        for expected, part in ((fields["WARC-Block-Digest"], block), (f"sha1:{digest}", payload))[:1 + full]:
                            if expected != f"sha1:{base64.b32encode(hashlib.sha1(part).digest()).decode()}":
                                raise ValueError(f"{name}: wrong digest in {fields['WARC-Record-ID']}")
                        length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        rows.append((json.loads(fields["WARC-Page-ID"]), fields["WARC-Target-URI"], length, digest, fields["WARC-Type"],
                                     json.loads(fields.get("WARC-Refers-To-Page-ID", "null")), payload if full else None))
                        size += len(block)
                        if size > 16 << 20:
                            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)

    manifest = spark.read.schema("file string, records long, bytes long").json(f"{path}/manifest")
    dealt = manifest.select("file").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "file")
    return dealt.mapInArrow(run, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
                                 "refers_to long, payload binary")
