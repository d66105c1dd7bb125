"""Web archives: a sharded WARC writer whose files depend on the records alone, and a reader.

Records are dealt to shards by key range and sorted there. Each shard is written as one or more
``.warc.gz`` files, a new one being begun once the last has reached a compressed size. A payload
that occurs more than once is stored with the record of the largest key; the others are revisits.

Tasks write under temporary names. When all have finished, their files are moved to their final
names, and last the table ``manifest`` names them. Readers open only what it names, so tasks that
were lost, repeated or cut short leave nothing behind that counts. Writing the same records again,
in any order and partitioning, gives the same files byte for byte.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import quote, unquote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.llm.texts import small_batches
from creditmart.sources.sinks import path_exists

#: Payload in a shard, the least and most shards, and keys sampled for each to place its borders.
SHARD_BYTES, LEAST_SHARDS, MOST_SHARDS, SAMPLED = 64 << 20, 16, 10_000, 32
#: Compressed size at which a file is closed.
FILE_BYTES = 1 << 30

FILES = "shard int, number int, written string, records long, bytes long"
MANIFEST = "file string, records long, bytes long"
RECORDS = "key string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string"

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Characters that can't stand in a header line are percent-encoded in addresses.
BREAKS = {n: f"%{n:02X}" for n in [*range(32), 127]}


def _record_id(key: str | None) -> str:
    """The address that names a record in its archive; a null key has none of its own."""
    return "<urn:record>" if key is None else f"<urn:record:{quote(key, safe='')}>"


def _key_of(record_id: str | None) -> str | None:
    if record_id in (None, "<urn:record>"):
        return None
    return unquote(record_id[len("<urn:record:") : -1])


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _lines(first: str, headers: dict[str, object]) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in headers.items() if v is not None), "", ""]).encode()


def page_record(key: str | None, url: str | None, payload: bytes, refers_to: str | None, captured: str) -> bytes:
    """A response with its payload, or a revisit of ``refers_to`` with the payload's headers alone."""
    block = _lines("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    revisit = refers_to is not None
    block += b"" if revisit else payload
    return _lines("WARC/1.1", {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(key),
        "WARC-Date": captured,
        "WARC-Target-URI": None if url is None else url.translate(BREAKS),
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": _record_id(refers_to) if revisit else None,
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }) + block + b"\r\n\r\n"


def _shard_borders(digests: DataFrame) -> tuple[int, list[tuple]]:
    """Number of shards, and the first place of each but the first: (key is known, key, digest).

    The sampled keys are those of smallest hash, so they depend on nothing but the table.
    """
    total = digests.agg(F.sum("size")).first()[0] or 0
    shards = int(np.clip(-(-total // SHARD_BYTES), LEAST_SHARDS, MOST_SHARDS))
    hashed = [F.xxhash64("key", "digest"), "key", "digest"]
    sample = digests.orderBy(*hashed).limit(SAMPLED * shards).collect()
    places = sorted((r.key is not None, r.key, bytes(r.digest), r["size"]) for r in sample)
    if not places:
        return shards, []
    ends = np.cumsum([place[3] + 1 for place in places])
    cuts = np.searchsorted(ends, ends[-1] * np.arange(1, shards) / shards)
    return shards, [places[cut][:3] for cut in cuts]


def write_archives(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    least_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
    captured: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write a record for each row into a new set of archives at ``folder``, on shared storage.

    Equal payloads of at least ``least_bytes`` are stored once, with the largest key; rows that
    share that key all keep theirs. Null payloads are empty, null addresses are left out, and
    null keys come first and only refer to others. Every record gets the time ``captured``.
    """
    spark = pages.sparkSession
    if path_exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds archives")
    building = f"{folder}/_building-{uuid.uuid4().hex}"
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    records = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), body.alias("payload"))
    records = records.withColumn("digest", F.unhex(F.sha1("payload")))
    store, root = fs.FileSystem.from_uri(building)
    try:
        sizes = records.select("key", "digest", F.octet_length("payload").cast("long").alias("size"))
        sizes.write.parquet(f"{building}/digests")
        digests = spark.read.parquet(f"{building}/digests")
        _write_shards(records, digests, building, least_bytes, file_bytes, captured)
        _publish(spark, building, folder)
    finally:
        if store.get_file_info(root).type == fs.FileType.Directory:
            store.delete_dir(root)  # made above, by this call


def _write_shards(
    records: DataFrame, digests: DataFrame, building: str, least_bytes: int, file_bytes: int, captured: str
) -> None:
    """Write each shard's files under temporary names, and list them."""
    shards, borders = _shard_borders(digests)

    def shard_of(keys: pa.Array, digests: pa.Array) -> pa.Array:
        places = zip(keys.to_pylist(), digests.to_pylist(), strict=True)
        return pa.array([bisect_right(borders, (k is not None, k, d)) for k, d in places], pa.int32())

    # One small row for each repeated payload tells the writer what the record after it refers to.
    stored = digests.where(F.col("size") >= least_bytes).groupBy("digest").agg(
        F.max("key").alias("refers_to"), F.count("*").alias("copies")
    ).where("copies > 1 and refers_to is not null")
    notes = digests.join(stored, "digest").where(~F.col("key").eqNullSafe(F.col("refers_to")))
    rows = records.withColumn("refers_to", F.lit(None)).unionByName(
        notes.select("key", "digest", "refers_to"), allowMissingColumns=True
    )
    dealt = rows.repartitionById(shards, F.arrow_udf(shard_of, "int")("key", "digest"))
    ordered = dealt.sortWithinPartitions(
        F.asc_nulls_first("key"), "digest", F.col("payload").isNotNull(), F.asc_nulls_first("url")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(building)
        shard, attempt = TaskContext.get().partitionId(), uuid.uuid4().hex
        files: list[list] = []
        out = note = None
        for batch in small_batches(batches):
            for own, url, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if payload is None:
                    note = own, digest, refers_to
                    continue
                if out is None or files[-1][4] >= file_bytes:
                    if out is not None:
                        out.close()
                    name = f"{attempt}-{len(files)}"
                    files.append([shard, len(files), name, 0, 0])
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                target = note[2] if note and note[:2] == (own, digest) else None
                member = gzip.compress(page_record(own, url, payload, target, captured), mtime=0)
                out.write(member)
                files[-1][3] += 1
                files[-1][4] += len(member)
        if out is not None:
            out.close()
            yield from pa.Table.from_pandas(pd.DataFrame(files, columns=[c.split()[0] for c in FILES.split(", ")])).cast(
                pa.schema([("shard", pa.int32()), ("number", pa.int32()), ("written", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())])
            ).to_batches()

    text = [F.col("key").cast("string"), "url", "payload", "digest", F.col("refers_to").cast("string")]
    ordered.select(*text).mapInArrow(write, FILES).write.parquet(f"{building}/files")


def _publish(spark: SparkSession, building: str, folder: str) -> None:
    """Move the listed files to their final names, then write the manifest."""

    def move(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, source = fs.FileSystem.from_uri(building)
        _, target = fs.FileSystem.from_uri(folder)
        for frame in frames:
            names = [f"{s:05d}-{n:05d}.warc.gz" for s, n in zip(frame.shard, frame.number, strict=True)]
            for written, name in zip(frame.written, names, strict=True):
                # A repeated task finds what the lost one has already moved.
                if store.get_file_info(f"{source}/{written}").type == fs.FileType.File:
                    store.move(f"{source}/{written}", f"{target}/{name}")
            yield pd.DataFrame({"file": names, "records": frame.records, "bytes": frame.bytes})

    files = spark.read.schema(FILES).parquet(f"{building}/files")
    files.mapInPandas(move, MANIFEST).coalesce(1).write.parquet(f"{folder}/manifest")


def _headers(stream: io.BufferedReader) -> dict[str, str] | None:
    """The header lines up to the next empty one, by lower-case name; None at the end."""
    if not stream.readline():
        return None
    headers = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        headers[name.lower()] = value.strip()
    return headers


def parse_records(stream: io.BufferedReader) -> Iterator[tuple]:
    """The page records of an unpacked archive: the columns of ``RECORDS``, then the payload.

    Payloads are checked against their digests; a damaged one raises ValueError.
    """
    while (headers := _headers(stream)) is not None:
        block = io.BytesIO(stream.read(int(headers["content-length"])))
        stream.read(4)
        size = int(_headers(block)["content-length"])
        kind, digest = headers["warc-type"], headers["warc-payload-digest"].removeprefix("sha1:")
        payload = None if kind == "revisit" else block.read()
        key = _key_of(headers["warc-record-id"])
        if payload is not None and (_digest(payload) != digest or len(payload) != size):
            raise ValueError(f"the payload of record {key} is damaged")
        yield key, headers.get("warc-target-uri"), kind, size, digest, _key_of(headers.get("warc-refers-to")), payload


def read_archives(spark: SparkSession, folder: str, payloads: bool = False) -> DataFrame:
    """Read the records of all archives that the manifest of ``folder`` names.

    Keys come back as text. With ``payloads`` a last column ``payload`` holds the stored bytes,
    null for revisits.
    """
    schema = f"{RECORDS}, payload binary" if payloads else RECORDS
    names = [c.split()[0] for c in schema.split(", ")]
    types = {"payload_bytes": pa.int64(), "payload": pa.binary()}

    def rows(part: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*part, strict=True))[: len(names)]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, types.get(n, pa.string())) for n, c in zip(names, columns, strict=True)], names=names
        )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(f"{root}/{name}", compression=None) as packed:
                    part, size = [], 0
                    for record in parse_records(io.BufferedReader(gzip.GzipFile(fileobj=packed), 1 << 16)):
                        part.append(record)
                        size += record[3] if payloads else 0
                        if len(part) == 1000 or size > 8 << 20:
                            yield rows(part)
                            part, size = [], 0
                    if part:
                        yield rows(part)

    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    files = manifest.count()
    # Files are dealt out one by one, whatever their number.
    return manifest.select("file").repartition(max(1, min(files, 10_000))).mapInArrow(read, schema)
