"""Fingerprints whose likeness follows edit distance, by random walks over characters.

Every text is walked with the same random numbers: at each step the present character is
written down, and a bit drawn for that step and character says whether to move on to the next.
Walks over two texts that differ by an edit soon fall into step again, so edit distance turns
into Hamming distance between what is written down. A fingerprint samples the walk at places
that depend on its length alone; bands of it find likely copies, which the whole verifies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.llm.components import connected_components
from creditmart.llm.texts import map_texts
from creditmart.sources.workspace import run_folder

#: Places sampled from a walk, each giving one hexadecimal digit.
PLACES = 128
#: Characters that make up a digit, from its place on.
SPAN = 4
#: Digits in a band; copies must agree on one whole band.
BAND = 8
#: Most fingerprints of one band compared in one task; larger bands are split into blocks, and
#: every two blocks meet in a task of their own.
BLOCK = 1000
#: Texts are walked in stretches of this many characters, which bounds the steps of one walk.
STRETCH = 1 << 17
#: Characters walked at once.
CHARS_AT_ONCE = 3_000_000


def _mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 32-bit numbers."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x7FEB352D)
    x = (x ^ (x >> np.uint32(15))) * np.uint32(0x846CA68B)
    return x ^ (x >> np.uint32(16))


def steps_of(sizes: np.ndarray | int) -> np.ndarray:
    """Steps walked over texts of some sizes: two a character and a reserve of two deviations.

    A walk moves on at every second step on average; with the reserve nearly all reach the end,
    so that changes there count like any others.
    """
    return 2 * np.asarray(sizes, np.int64) + np.ceil(2 * np.sqrt(2 * np.asarray(sizes, float))).astype(np.int64)


def sampled_places(steps: np.ndarray) -> np.ndarray:
    """For each number of steps, the places where the walk is sampled.

    Places spread over the whole walk, and walks of nearly the same length share nearly all.
    """
    places = np.zeros((len(steps), PLACES), np.int64)
    number = np.arange(PLACES, dtype=np.uint32)
    for level in range(int(steps.max(initial=1)).bit_length()):
        drawn = _mix(number * np.uint32(64) + np.uint32(level)).astype(np.int64)
        # Half of the places move on to the upper half of a walk twice as long.
        higher = (1 << level) + ((drawn >> 1) * (1 << level) >> 31)
        places = np.where((drawn & 1 == 1) & (higher < steps[:, None]), higher, places)
    return places


def walk(stretches: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Walk over texts side by side, ``steps_of`` their sizes.

    Returns what was written down step by step, where each step begins in it, and each text's
    place within a step. Past its end, a text is followed by a sign of its last character.
    """
    sizes = np.array([len(s) for s in stretches], np.int64)
    order = np.argsort(-sizes, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    codes = np.zeros(int(sizes.sum()) + len(sizes), np.uint32)
    ends = np.cumsum(sizes[order] + 1) - 1
    at = ends - sizes[order]
    for i, begin in zip(order.tolist(), at.tolist(), strict=True):
        codes[begin : begin + len(stretches[i])] = stretches[i]
    drawn = _mix(codes)
    drawn[ends] = np.where(sizes[order] > 0, _mix(drawn[np.maximum(ends - 1, 0)]), 0)
    own_steps = steps_of(sizes[order])
    steps = int(own_steps.max(initial=0))
    walking = np.searchsorted(-own_steps, -np.arange(steps), side="left")  # texts with steps to go
    begins = np.concatenate([[0], np.cumsum(walking)])
    written = np.zeros(int(begins[-1]) + 1, np.uint32)
    turns = _mix(np.arange(1, steps + 1, dtype=np.uint32))
    for step, (count, begin) in enumerate(zip(walking.tolist(), begins.tolist(), strict=False)):
        met = drawn[at[:count]]
        written[begin : begin + count] = met
        met = (met + turns[step]) * np.uint32(0x9E3779B1)
        met ^= met >> np.uint32(15)
        met *= np.uint32(0x85EBCA77)
        at[:count] += met >> np.uint32(31)
        np.minimum(at[:count], ends[:count], out=at[:count])
    return written, begins, rank


def fingerprints(texts: list[str]) -> list[str]:
    """The fingerprint of each text; it depends on the text alone."""
    order = sorted(range(len(texts)), key=lambda i: len(texts[i]))
    done: list[str] = [""] * len(texts)
    at = size = 0
    for i, which in enumerate(order):
        size += len(texts[which])
        if size >= CHARS_AT_ONCE or i == len(order) - 1:
            own = order[at : i + 1]
            for k, value in zip(own, _fingerprints([texts[k] for k in own]), strict=True):
                done[k] = value
            at, size = i + 1, 0
    return done


def _fingerprints(texts: list[str]) -> list[str]:
    codes = [np.frombuffer(t.encode("utf-32-le", "surrogatepass"), np.uint32) for t in texts]
    stretches = [c[k : k + STRETCH] for c in codes for k in range(0, max(len(c), 1), STRETCH)]
    written, begins, rank = walk(stretches)
    sizes = np.array([len(c) for c in codes], np.int64)
    first = np.concatenate([[0], np.cumsum(np.maximum(-(-sizes // STRETCH), 1))[:-1]])
    stretch_steps = int(steps_of(STRETCH))
    steps = sizes // STRETCH * stretch_steps + steps_of(sizes % STRETCH)
    places = sampled_places(np.maximum(steps, 1))
    digits = np.zeros(places.shape, np.uint32)
    for k in range(SPAN):
        place = places + k
        inside = place < steps[:, None]
        place = np.where(inside, place, 0)
        lane = rank[first[:, None] + place // stretch_steps]
        where = np.where(inside, begins[np.minimum(place % stretch_steps, len(begins) - 1)] + lane, len(written) - 1)
        digits = _mix(digits + written[where] + np.uint32(k))
    hexes = np.frombuffer(b"0123456789abcdef", np.uint8)[digits >> np.uint32(28)]
    return [row.tobytes().decode() for row in hexes]


def likeness(a: str, b: str) -> float:
    """Share of equal digits, less what chance gives: 1 for equal texts, about 0 for strangers."""
    x, y = np.frombuffer(a.encode(), np.uint8), np.frombuffer(b.encode(), np.uint8)
    return float(max(0.0, _likeness((x == y).mean())))


def _likeness(equal: np.ndarray) -> np.ndarray:
    return (equal - 1 / 16) * 16 / 15


def fingerprint_documents(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the ``fingerprint`` of each document; null texts count as empty."""
    return map_texts(docs, lambda texts: [fingerprints([t or "" for t in texts])], "fingerprint string", text, keep)


def find_links(digits: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Links that connect all rows of digits whose likeness is ``least`` or more, directly or by steps.

    Each row is compared with those that nothing has reached yet, so a large group of copies
    costs little more than one comparison with each.
    """
    left, rest, reached, links = np.arange(len(digits)), digits, [], []
    while len(left):
        if not reached:
            reached.append(int(left[0]))
            left, rest = left[1:], rest[1:]
            continue
        hub = reached.pop()
        near = _likeness((rest == digits[hub]).mean(axis=1)) >= least
        if near.any():
            links += [(hub, int(i)) for i in left[near]]
            reached += left[near].tolist()
            left, rest = left[~near], rest[~near]
    return links


def group_by_fingerprint(prints: DataFrame, least: float = 0.8) -> DataFrame:
    """Groups of fingerprints that are alike, as (``fingerprint``, ``alike``).

    All fingerprints that agree on a band are compared as a whole, and links of ``least``
    likeness or more make groups; ``alike`` numbers them. Two that are barely alike enough may
    agree on no band: at a likeness of 0.8, about 3 pairs in 100. Works on distinct
    fingerprints, so copies of a text cost nothing; a null one is in no group.
    """
    distinct = prints.select("fingerprint").where("fingerprint is not null").distinct()
    nodes = distinct.select(F.xxhash64("fingerprint").alias("node"), "fingerprint")
    band = F.explode(F.sequence(F.lit(0), F.lit(PLACES // BAND - 1))).alias("band")
    digits = F.substring("fingerprint", F.col("band") * BAND + 1, F.lit(BAND))
    banded = nodes.select("node", "fingerprint", band).select("node", F.xxhash64("band", digits).alias("band"))
    banded = banded.repartition("band")  # once, for the count and for the join
    members = [F.count("*").alias("n"), F.min("node").alias("first"), F.bit_xor("node").alias("all")]
    shared = banded.groupBy("band").agg(*members).where("n > 1")
    # Copies agree on many bands; those with the same members are compared once.
    shared = shared.groupBy("n", "first", "all").agg(F.min("band").alias("band"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")
    met = banded.join(shared.select("band", blocks), "band").join(nodes, "node")
    tasks = (
        met.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("node", "band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint")
    )

    def link(group: pd.DataFrame) -> pd.DataFrame:
        own = group.node.to_numpy()
        rows = np.frombuffer("".join(group.fingerprint).encode(), np.uint8).reshape(-1, PLACES)
        a, b = np.array(find_links(rows, least), np.int64).reshape(-1, 2).T
        return pd.DataFrame({"a": own[a], "b": own[b]})

    found = connected_components(tasks.groupBy("band", "low", "high").applyInPandas(link, "a long, b long"))
    return nodes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("alike"))


COMPARED = (
    "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def splice(text: str, following: str) -> str:
    """A text whose second half gives way to as much of the start of another."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compare(texts: list[str]) -> list[tuple]:
    """Results of ``COMPARED`` for all texts but the last, each followed by the next one."""
    edited = [splice(a, b) for a, b in zip(texts, texts[1:], strict=False)]
    prints = fingerprints(texts + edited)
    own, changed = prints[: len(texts)], prints[len(texts) :]
    return [
        (len(t), hashlib.sha256(e.encode("utf-8", "replace")).hexdigest(), p, q, likeness(p, q), likeness(p, n))
        for t, e, p, q, n in zip(texts, edited, own, changed, own[1:], strict=False)
    ]


def compare_with_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each document, the next one in key order, and a splice of the two.

    The last document is followed by the first. ``near_edited`` and ``near_next`` tell how
    alike the fingerprints are. Null texts count as empty; null keys come first, and rows with
    equal keys follow in the order of the input. Each task goes through one range of keys; the
    texts where two ranges meet are compared in a second, small step.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "fingerprints")
    names = ["key", *(c.split()[0] for c in COMPARED.split(", ")), "task", "first_text", "last_text"]
    kinds = [pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
    kind = docs.schema[key].dataType

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, first, last, last_key = TaskContext.get().partitionId(), None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = last + [t or "" for t in batch.column(1).to_pylist()]
            keys = batch.column(0) if last_key is None else pa.concat_arrays([last_key, batch.column(0)])
            first = texts[0] if first is None else first
            last, last_key = texts[-1:], keys[-1:]
            if rows := _compare(texts):
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                rest = [pa.nulls(len(rows), k) for k in (pa.int32(), pa.string(), pa.string())]
                yield pa.RecordBatch.from_arrays([keys[:-1], *columns, *rest], names=names)
        if first is not None:
            columns = [pa.nulls(1, k) for k in kinds]
            rest = [pa.array([task], pa.int32()), pa.array([first]), pa.array(last)]
            yield pa.RecordBatch.from_arrays([last_key, *columns, *rest], names=names)

    ordered = (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("place"))
        .repartitionByRange(F.asc_nulls_first("key"), "place")
        .sortWithinPartitions(F.asc_nulls_first("key"), "place")
        .select("key", "text")
    )
    schema = f"key {kind.simpleString()}, {COMPARED}, task int, first_text string, last_text string"
    ordered.mapInArrow(compare, schema).write.parquet(folder)
    written = spark.read.parquet(folder)

    ends = written.where("task is not null")
    tasks = sorted(r.task for r in ends.select("task").collect())  # one number for each task
    following = spark.createDataFrame(list(zip(tasks, tasks[1:] + tasks[:1], strict=True)), "task int, next int")
    starts = ends.select(F.col("task").alias("next"), F.col("first_text").alias("next_text"))
    pairs = ends.select("key", "task", "last_text").join(following, "task").join(starts, "next")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_compare([a, b])[0] for a, b in zip(*(batch.column(i).to_pylist() for i in (1, 2)), strict=True)]
            columns = [pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names[:7])

    met = pairs.select("key", "last_text", "next_text").mapInArrow(meet, f"key {kind.simpleString()}, {COMPARED}")
    return written.where("task is null").select(*names[:7]).union(met).withColumnRenamed("key", key)
