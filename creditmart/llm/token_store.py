"""Token-id shards on disk with a minimal perfect hash index for keyed access.

A store is a folder with
  ``payload/*.ids``     raw little-endian ids (16 bits wide for vocabularies up to 65,536, else 32)
  ``payload/*.offsets`` for each shard, where its documents start (64-bit, one more than documents)
  ``shards``            Parquet: one row for each shard, with its place in the whole sequence
  ``index``             Parquet: one row for each index part, a minimal perfect hash of its keys

Documents lie in ascending key order (nulls first), rows with equal keys side by side. A key is
hashed to its index part and then to one slot there; the slot's fingerprint tells strangers
apart and its row number leads to the shard and offset, however large the store is.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.llm.texts import small_batches

#: Keys in one part of the index, on average.
KEYS_PER_PART = 50_000
#: Bits for each key in one level of the hash, and levels before the rest is listed.
BITS_PER_KEY, LEVELS = 2, 40
#: Most bytes of payload read at once.
READ_BYTES = 8 << 20

SHARD = "shard int, file string, width int, documents long, ids long"
INDEX = "part int, keys int, bits binary, sizes binary, prints binary, rows binary, counts binary"


def _hashes(key: str) -> list[F.Column]:
    text = F.coalesce(F.col(key).cast("string"), F.lit("\0null"))
    return [F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(7), text).alias("h2")]


def write_store(
    docs: DataFrame,
    folder: str,
    encode: Callable[[list[str | None]], list[bytes]],
    end_id: int,
    vocabulary: int,
    key: str = "doc_id",
    text: str = "text",
) -> None:
    """Encode documents in key order into a new store at ``folder``, on storage all executors share.

    ``encode`` gives the 32-bit ids of each text of a list; ``end_id`` closes each document.
    A lost task writes its shard anew under another name, and only files named in ``shards``
    belong to the store. Null texts hold the end id alone; an empty table makes an empty store.
    """
    width = 2 if vocabulary <= 1 << 16 else 4
    end = np.uint32(end_id).tobytes()

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, name, documents, ids, ends = TaskContext.get().partitionId(), uuid.uuid4().hex, 0, 0, [np.zeros(1, np.int64)]
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{root}/payload")
        with store.open_output_stream(f"{root}/payload/{name}.ids") as payload:
            for batch in small_batches(batches):
                coded = [own + end for own in encode(batch.column(1).to_pylist())]
                payload.write(np.frombuffer(b"".join(coded), np.uint32).astype(f"<u{width}").tobytes())
                ends.append(ids + np.cumsum([len(own) // 4 for own in coded], dtype=np.int64))
                ids = int(ends[-1][-1]) if len(ends[-1]) else ids
                rows = np.arange(documents, documents + len(coded))
                documents += len(coded)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.full(len(coded), shard, np.int32)), pa.array(rows)]
                    + [pa.array([None] * len(coded), kind) for kind in (pa.string(), pa.int64())],
                    names=["key", "shard", "row", "file", "ids"],
                )
        with store.open_output_stream(f"{root}/payload/{name}.offsets") as offsets:
            offsets.write(np.concatenate(ends).astype("<i8").tobytes())
        last = [pa.nulls(1, keys), pa.array([shard], pa.int32()), pa.array([documents]), pa.array([name]), pa.array([ids])]
        yield pa.RecordBatch.from_arrays(last, names=["key", "shard", "row", "file", "ids"])

    from pyspark.sql.pandas.types import to_arrow_type

    keys = to_arrow_type(docs.schema[key].dataType)
    kind = docs.schema[key].dataType.simpleString()
    # The row's place in the input parts equal keys, so none of them fills a shard alone.
    ordered = (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("place"))
        .repartitionByRange(F.asc_nulls_first("key"), "place")
        .sortWithinPartitions(F.asc_nulls_first("key"), "place")
        .select("key", "text")
    )
    spark = docs.sparkSession
    schema = f"key {kind}, shard int, row long, file string, ids long"
    ordered.mapInArrow(write_shard, schema).write.parquet(f"{folder}/documents")
    written = spark.read.parquet(f"{folder}/documents")
    shards = written.where("file is not null").select(
        "shard", "file", F.lit(width).alias("width"), F.col("row").alias("documents"), "ids"
    )
    shards.coalesce(1).write.parquet(f"{folder}/shards")  # one row for each shard
    _write_index(written.where("file is null").select("key", "shard", "row"), folder)


def read_shards(spark: SparkSession, folder: str) -> pd.DataFrame:
    """The shards in order, each with its first document and first id; one row for each file."""
    shards = spark.read.schema(SHARD).parquet(f"{folder}/shards").where("documents > 0").toPandas().sort_values("shard")
    shards["first"] = shards.documents.cumsum() - shards.documents
    shards["start"] = shards.ids.cumsum() - shards.ids
    return shards.reset_index(drop=True)


def _write_index(documents: DataFrame, folder: str) -> None:
    spark = documents.sparkSession
    shards = read_shards(spark, folder)
    parts = int(shards.documents.sum() // KEYS_PER_PART + 1)
    number, first = shards.shard.to_numpy(), shards["first"].to_numpy()

    def build(group: pd.DataFrame) -> pd.DataFrame:
        rows = first[np.searchsorted(number, group.shard)] + group.row.to_numpy()
        h1, h2 = group.h1.to_numpy().view(np.uint64), group.h2.to_numpy().view(np.uint64)
        bits, sizes = build_hash(h1, h2)
        slots = find_slots(h1, h2, bits, sizes)
        order = np.argsort(slots)
        values = [_prints(h2)[order], rows[order].astype(np.int64), group.n.to_numpy()[order].astype(np.int64)]
        row = [int(group.part.iloc[0]), len(group), np.packbits(bits).tobytes(), sizes.tobytes()]
        return pd.DataFrame([row + [v.tobytes() for v in values]], columns=[c.split()[0] for c in INDEX.split(", ")])

    (
        documents.groupBy("key")
        .agg(F.min(F.struct("shard", "row")).alias("at"), F.count("*").alias("n"))
        .select(*_hashes("key"), "at.shard", "at.row", "n")
        .withColumn("part", F.pmod("h1", F.lit(parts)).cast("int"))
        .groupBy("part")
        .applyInPandas(build, INDEX)
        .write.parquet(f"{folder}/index")
    )


def _places(h1: np.ndarray, h2: np.ndarray, level: int, size: int) -> np.ndarray:
    x = h1 ^ (h2 + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return ((x ^ (x >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


def build_hash(h1: np.ndarray, h2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A minimal perfect hash: at each level, keys alone at their place take it for good.

    Returns the places taken, level after level, and the size of each level.
    """
    levels, sizes = [], []
    while len(h1):
        if len(levels) == LEVELS:
            raise ValueError("two keys share a 128-bit hash")
        size = BITS_PER_KEY * len(h1)
        at = _places(h1, h2, len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(alone)
        sizes.append(size)
        left = ~alone[at]
        h1, h2 = h1[left], h2[left]
    return np.concatenate(levels) if levels else np.zeros(0, bool), np.array(sizes, np.int64)


def find_slots(h1: np.ndarray, h2: np.ndarray, bits: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slot of each key, from 0 without gaps; -1 for keys that find no place."""
    rank = np.cumsum(bits) - 1
    slots, open_keys, base = np.full(len(h1), -1, np.int64), np.arange(len(h1)), 0
    for level, size in enumerate(sizes.tolist()):
        at = base + _places(h1[open_keys], h2[open_keys], level, size)
        met = bits[at]
        slots[open_keys[met]] = rank[at[met]]
        open_keys, base = open_keys[~met], base + size
    return slots


def _prints(h2: np.ndarray) -> np.ndarray:
    return (h2 >> np.uint64(32)).astype(np.uint32)


def find_documents(keys: DataFrame, folder: str, key: str = "doc_id") -> DataFrame:
    """Look distinct keys up in the index: the first row of each and how many rows it has.

    Keys that the store doesn't hold are left out (a stranger passes its fingerprint once in
    four billion times).
    """
    spark = keys.sparkSession
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    parts = int(read_shards(spark, folder).documents.sum() // KEYS_PER_PART + 1)

    def probe(wanted: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        if wanted.empty or part.empty:
            return pd.DataFrame({key: wanted[key][:0], "row": [], "n": []})
        own = part.iloc[0]
        h1, h2 = wanted.h1.to_numpy().view(np.uint64), wanted.h2.to_numpy().view(np.uint64)
        sizes = np.frombuffer(own.sizes, np.int64)
        bits = np.unpackbits(np.frombuffer(own.bits, np.uint8), count=int(sizes.sum())).astype(bool)
        slots = find_slots(h1, h2, bits, sizes)
        known = (slots >= 0) & (np.frombuffer(own.prints, np.uint32)[slots] == _prints(h2))
        rows, counts = (np.frombuffer(c, np.int64)[slots[known]] for c in (own.rows, own.counts))
        return pd.DataFrame({key: wanted[key][known].array, "row": rows, "n": counts})

    # Keys pass through pandas as text, which keeps nulls and long numbers as they are.
    hashed = keys.select(key).distinct().select(F.col(key).cast("string").alias(key), *_hashes(key))
    found = (
        hashed.withColumn("part", F.pmod("h1", F.lit(parts)).cast("int"))
        .groupBy("part")
        .cogroup(index.groupBy("part"))
        .applyInPandas(probe, f"{key} string, row long, n long")
    )
    return found.withColumn(key, F.col(key).cast(keys.schema[key].dataType))


def read_documents(found: DataFrame, folder: str, key: str = "doc_id") -> DataFrame:
    """Read the ids of looked-up documents: a row for each document, in no set order.

    Adds ``start`` (ids of all documents before it) and ``ids`` (32-bit little-endian, with
    the end id) to the key.
    """
    spark = found.sparkSession
    shards = read_shards(spark, folder)
    first, files = np.append(shards["first"].to_numpy(), shards.documents.sum()), shards.file.tolist()
    starts, widths = shards.start.to_numpy(), shards.width.tolist()
    kind = found.schema[key].dataType.simpleString()

    def by_shard(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Part the rows of each key by shard; only keys with many rows span several."""
        for frame in frames:
            low = np.searchsorted(first, frame.row, side="right") - 1
            high = np.searchsorted(first, frame.row + frame.n - 1, side="right") - 1
            out = frame.loc[frame.index.repeat(high - low + 1)].reset_index(drop=True)
            shard = np.repeat(low, high - low + 1) + out.groupby(np.repeat(np.arange(len(frame)), high - low + 1)).cumcount().to_numpy()
            begin = np.maximum(out.row, first[shard])
            stop = np.minimum(out.row + out.n, first[shard + 1])
            yield pd.DataFrame({key: out[key], "shard": shard.astype(np.int32), "row": begin - first[shard], "n": stop - begin})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        names = [key, "start", "ids"]
        shard, payload, offsets = -1, None, None
        for batch in batches:
            keys, (own, rows, counts) = batch.column(0), (batch.column(i).to_numpy() for i in (1, 2, 3))
            which = np.repeat(np.arange(len(rows)), counts)
            row = np.repeat(rows - np.cumsum(counts) + counts, counts) + np.arange(len(which))
            at = 0
            while at < len(which):
                if own[which[at]] != shard:
                    shard = int(own[which[at]])
                    payload = store.open_input_file(f"{root}/payload/{files[shard]}.ids")
                    with store.open_input_file(f"{root}/payload/{files[shard]}.offsets") as file:
                        offsets = np.frombuffer(file.read(), "<i8")
                # Documents that lie side by side are read in one go.
                width, stop = widths[shard], at + 1
                while (
                    stop < len(which)
                    and own[which[stop]] == shard
                    and row[stop] == row[stop - 1] + 1
                    and (offsets[row[stop] + 1] - offsets[row[at]]) * width <= READ_BYTES
                ):
                    stop += 1
                begin, end = offsets[row[at]], offsets[row[stop - 1] + 1]
                ids = np.frombuffer(payload.read_at(int(end - begin) * width, int(begin) * width), f"<u{width}").astype("<u4")
                bounds = (4 * (offsets[row[at] : row[stop - 1] + 2] - begin)).astype(np.int32)
                values = pa.Array.from_buffers(pa.binary(), stop - at, [None, pa.py_buffer(bounds.tobytes()), pa.py_buffer(ids.tobytes())])
                start = pa.array(starts[shard] + offsets[row[at:stop]])
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(which[at:stop])), start, values], names=names)
                at = stop

    text_keys = found.select(F.col(key).cast("string").alias(key), "row", "n")
    runs = text_keys.mapInPandas(by_shard, f"{key} string, shard int, row long, n long")
    runs = runs.withColumn(key, F.col(key).cast(kind))
    placed = runs.repartitionByRange("shard", "row").sortWithinPartitions("shard", "row")
    return placed.mapInArrow(read, f"{key} {kind}, start long, ids binary")
