"""Best-fit packing of tokenized documents into sequences of fixed capacity.

Only the histogram of piece lengths is planned, which is no longer than the capacity however
many documents there are: lengths are placed from the longest down, each into the sequences
with the least room that still fits it. Pieces then take the planned slots by joining on their
length and their rank within it.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmart.llm.texts import small_batches

PIECES = "piece int, start long, length long, ids binary, ids_crc32 long, task int, task_rank long"
SLOTS = "length long, low long, high long, first_sequence long, per_sequence long, first_offset long"


def write_pieces(
    docs: DataFrame,
    folder: str,
    encode: Callable[[list[str | None]], list[bytes]],
    end_id: int,
    vocabulary: int,
    capacity: int = 2048,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents, cut those longer than ``capacity``, and save the pieces at ``folder``.

    ``encode`` gives the 32-bit ids of each text of a list; ``end_id`` closes each document. All
    pieces but a document's first are full. A null or empty text is a piece of the end id alone.
    ``ids`` are saved as little-endian integers of 16 bits if the vocabulary allows, else of 32;
    ``ids_crc32`` is that of the 32-bit ids. ``task`` and ``task_rank`` number the pieces of each length within the task that made them.
    """
    end = np.uint32(end_id).tobytes()
    narrow = vocabulary <= 1 << 16
    names = ["key", *(c.split()[0] for c in PIECES.split(", "))]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in small_batches(batches):
            rows = []
            for i, own in enumerate(encode(batch.column(1).to_pylist())):
                ids = own + end
                total = len(ids) // 4
                begin, stop = 0, total % capacity or capacity
                piece = 0
                while begin < total:
                    part = ids[4 * begin : 4 * stop]
                    length = stop - begin
                    saved = np.frombuffer(part, "<u4").astype("<u2").tobytes() if narrow else part
                    rows.append((i, piece, begin, length, saved, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
                    begin, stop, piece = stop, stop + capacity, piece + 1
            which, *columns = zip(*rows, strict=True) if rows else [()] * 8
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int32(), pa.int64()]
            arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(which, pa.int64())), *arrays], names=names)

    kind = docs.schema[key].dataType.simpleString()
    pieces = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(cut, f"key {kind}, {PIECES}")
    pieces.write.parquet(folder)
    return docs.sparkSession.read.parquet(folder).withColumnRenamed("key", key)


def plan_slots(histogram: dict[int, int], capacity: int) -> pd.DataFrame:
    """Place a histogram of lengths, best fit first, from the longest length down.

    A row of the plan says: pieces ranked ``low`` to ``high`` (exclusive) within ``length`` go
    ``per_sequence`` at a time to sequences from ``first_sequence`` on, from ``first_offset`` on.
    """
    rows: list[tuple[int, int, int, int, int, int]] = []
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: runs of (sequence, count)
    sequences = 0

    def fill(length: int, low: int, left: int, first: int, count: int, free: int) -> int:
        """Put up to ``left`` pieces into a run of equal sequences; returns how many went in."""
        each = free // length
        whole = min(count, left // each)
        if whole:
            rows.append((length, low, low + whole * each, first, each, capacity - free))
            room[free - each * length].append((first, whole))
        placed = whole * each
        rest = min(left - placed, each) if whole < count else 0
        if rest:
            rows.append((length, low + placed, low + placed + rest, first + whole, rest, capacity - free))
            room[free - rest * length].append((first + whole, 1))
        if (untouched := count - whole - bool(rest)) > 0:
            room[free].append((first + count - untouched, untouched))
        return placed + rest

    for length in sorted(histogram, reverse=True):
        low, left = 0, histogram[length]
        for free in sorted(f for f in room if f >= length):
            runs = room.pop(free)
            while runs and left:
                first, count = runs.pop()
                placed = fill(length, low, left, first, count, free)
                low, left = low + placed, left - placed
            room[free] += runs
            if not room[free]:
                del room[free]
            if not left:
                break
        if left:
            needed = -(-left // (capacity // length))
            fill(length, low, left, sequences, needed, capacity)
            sequences += needed
    return pd.DataFrame(rows, columns=[c.split()[0] for c in SLOTS.split(", ")])


def pack(pieces: DataFrame, folder: str, capacity: int = 2048) -> DataFrame:
    """Give every saved piece its ``sequence_id`` and the ``offset`` where it starts there.

    ``folder`` takes a small table that says where each task's pieces of a length begin in rank.

    Sequences have no gaps. Equal lengths, repeated rows and null keys need no care: a piece's
    slot depends on its length and rank alone. No pieces make no sequences.
    """
    spark = pieces.sparkSession
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    # Saved first, so that Spark knows its size: while it is small, no piece is moved.
    counts.select("length", "task", F.coalesce(before, F.lit(0)).alias("base")).write.parquet(folder)
    bases = spark.read.parquet(folder)
    histogram = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = plan_slots(histogram, capacity)  # sized by the capacity, not by the documents
    plan = spark.createDataFrame([tuple(map(int, r)) for r in slots.itertuples(index=False)], SLOTS)
    rank = F.col("rank") - F.col("low")
    return (
        pieces.join(bases, ["length", "task"])
        .withColumn("rank", F.col("base") + F.col("task_rank"))
        .join(F.broadcast(plan), "length")
        .where("rank >= low and rank < high")
        .withColumn("sequence_id", F.col("first_sequence") + F.floor(rank / F.col("per_sequence")))
        .withColumn("offset", F.col("first_offset") + rank % F.col("per_sequence") * F.col("length"))
        .drop("task", "task_rank", "base", "rank", *(c.split()[0] for c in SLOTS.split(", ")[1:]))
    )
