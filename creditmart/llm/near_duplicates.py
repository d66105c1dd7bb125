"""Near-duplicate documents by circulant MinHash, banding and exact verification.

A document is its set of distinct word shingles. Two permutations make the whole signature:
one scatters the shingles, and the other, shifted round by one place for each coordinate,
ranks them. Documents that agree on a band of coordinates become candidates; each family of
candidates is then compared on its full sets, and links at the threshold or above join
documents into groups.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.llm.components import connected_components
from creditmart.llm.texts import Remembered, kept_in_worker, map_texts
from creditmart.sources.workspace import run_folder

#: Coordinates in a band, and bands: a pair at 0.8 is missed once in two million times.
ROWS, BANDS = 6, 48
#: Most documents of one family, and most of their shingles, in one block. Larger families are
#: split into blocks, and every two blocks meet in a task of their own.
BLOCK, BLOCK_SHINGLES = 2000, 2_000_000
#: Words whose hashes a task remembers.
REMEMBERED = 200_000
#: Shingles whose signature is worked out at a time.
SHINGLES_AT_ONCE = 1024

SIGNED = "set_hash binary, n_shingles long, bands array<long>"


def _word_hashes() -> Remembered:
    """64-bit hashes of words, kept between tasks."""
    return kept_in_worker("word hashes", lambda: Remembered(xxhash.xxh64_intdigest, REMEMBERED))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``size`` words, letters A to Z in lower case.

    A text with fewer words has its whole sequence as its one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    codes = np.fromiter(map(_word_hashes().__getitem__, words), np.uint64, len(words))
    size = min(size, len(words)) or 1
    rolled = codes[: len(codes) - size + 1].copy()
    for i in range(1, size):
        rolled = (rolled ^ (rolled >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + codes[i : len(codes) - size + 1 + i]
    return np.unique(rolled)


def band_keys(found: np.ndarray) -> np.ndarray:
    """Keys of a document's bands: equal keys make two documents candidates."""
    # The first permutation: shingles spread over a circle of 2^32 places.
    places = ((found * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(ROWS * BANDS, dtype=np.uint32)[:, None]
    least = np.full(ROWS * BANDS, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(places), SHINGLES_AT_ONCE):
        # The second one, shifted round by one more place for each coordinate.
        x = places[at : at + SHINGLES_AT_ONCE] + shifts
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x7FEB352D)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x846CA68B)
        np.minimum(least, x.min(axis=1), out=least)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in least.reshape(BANDS, ROWS).T.astype(np.uint64):
        keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + row
    return keys.view(np.int64)


def _sign(texts: list[str | None], size: int) -> tuple[list, list, list]:
    sets = [shingles(text, size) for text in texts]
    return (
        [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
        [len(s) for s in sets],
        [band_keys(s) if len(s) else None for s in sets],
    )


def find_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets whose similarity is ``percent`` or more, directly or by steps.

    Each set is compared with those that nothing has reached yet, so a large group of copies
    costs little more than one comparison with each.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(codes, np.cumsum(sizes)[:-1])
    marked = np.zeros(codes.max() + 1, bool)
    left, reached, links = np.arange(len(sets)), [], []
    flat = codes
    while len(left):
        if not reached:
            reached.append(int(left[0]))
            flat, left = flat[sizes[left[0]] :], left[1:]
            continue
        hub = reached.pop()
        marked[own[hub]] = True
        starts = np.cumsum(sizes[left]) - sizes[left]
        common = np.add.reduceat(marked[flat], starts, dtype=np.int64)
        marked[own[hub]] = False
        near = 100 * common >= percent * (sizes[hub] + sizes[left] - common)
        if near.any():
            links += [(hub, int(i)) for i in left[near]]
            reached += left[near].tolist()
            flat, left = flat[np.repeat(~near, sizes[left])], left[~near]
    return links


def _families(classes: DataFrame) -> DataFrame:
    """Candidate families: documents connected by equal band keys, as (``node``, ``family``)."""
    # Dealt out once by band, for the count and for the join: each row is two numbers, and
    # both only stream through them, so a crowded band needs time but no memory.
    keyed = classes.select("node", F.explode("bands").alias("band")).repartition("band")
    shared = keyed.groupBy("band").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1")
    found = connected_components(keyed.join(shared, "band").select(F.col("node").alias("a"), F.col("first").alias("b")))
    members = found.select("node", F.col("component").alias("family"))
    return members.union(found.select("component", "component").distinct())


def _only_members(rows: DataFrame, members: DataFrame) -> DataFrame:
    """The rows whose ``node`` is among the members, found where they lie.

    Every task gets a bitmap of the members, about one bit for each document, so that texts of the
    others need not be dealt out for a join.
    """
    marks = members.groupBy(F.bitmap_bucket_number("node").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("node")).alias("bits")
    )
    at = F.bitmap_bit_position("node")
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1
    found = rows.withColumn("bucket", F.bitmap_bucket_number("node")).join(F.broadcast(marks), "bucket")
    return found.where(marked).select(*rows.columns)


def _verify(families: DataFrame, signed: DataFrame, size: int, percent: int, folder: str) -> DataFrame:
    """Links between documents of a family that are near enough on their full sets."""
    sized = families.join(signed.select("node", "n_shingles"), "node")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    # Saved first: while the members are few, Spark sends them to the texts and deals out no others.
    families.join(sized.groupBy("family").agg(blocks.alias("blocks")), "family").write.parquet(folder)
    members = signed.sparkSession.read.parquet(folder)
    tasks = (
        _only_members(signed.select("node", "text"), members)
        .join(members, "node")
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("node", "family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "text")
    )

    def link(group: pd.DataFrame) -> pd.DataFrame:
        nodes = group.node.to_numpy()
        found = find_links([shingles(text, size) for text in group.text], percent)
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pd.DataFrame({"a": nodes[a], "b": nodes[b]})

    return tasks.groupBy("family", "low", "high").applyInPandas(link, "a long, b long")


def _sign_rows(docs: DataFrame, key: str, text: str, size: int, kept: list[str], folder: str) -> DataFrame:
    """Save each row with a number of its own and its signature; a kept text is saved once."""
    own = text in kept
    source = docs.select(
        F.monotonically_increasing_id().alias("node"),
        F.struct(*(docs[f"`{c}`"] for c in kept)).alias("row"),
        F.col(key).alias("key"),
        F.col(text).alias("text"),
    )
    results = ["node", "row", "key"] + ([] if own else ["text"])
    map_texts(source, lambda texts: _sign(texts, size), SIGNED, keep=results).write.parquet(folder)
    signed = docs.sparkSession.read.parquet(folder)
    return signed.withColumn("text", F.col("row")[text]) if own else signed


def _first_rows(signed: DataFrame, size: int, percent: int, folder: str) -> DataFrame:
    """The first row of the group that each distinct set belongs to, as (``set_hash``, ``first_row``)."""
    # Copies share one node, that of their first row; only nodes are compared.
    first = F.min(F.struct(F.isnull("key").alias("missing"), "key", "node")).alias("first")
    classes = signed.where("n_shingles > 0").groupBy("set_hash").agg(F.min("node").alias("node"), first)
    banded = signed.join(classes.select("node"), "node", "left_semi").select("node", "bands")
    links = _verify(_families(banded), signed, size, percent, f"{folder}-members")
    groups = connected_components(links)
    placed = classes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    firsts = placed.groupBy("component").agg(F.min("first").alias("first_row"))
    return placed.select("set_hash", "component").join(firsts, "component").select("set_hash", "first_row")


def group_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add each document's near-duplicate group.

    Documents are linked if the intersection of their shingle sets is ``percent`` hundredths of
    the union or more; groups are what links connect. Adds ``n_shingles``, ``component_id`` (the
    smallest key of the group) and ``first_of_group`` (true for one row of each group, one with
    that key). Rows without words stand alone. Null keys count only where a group has no other.
    Columns of the input with a result's name give way to the result.
    """
    results = {"n_shingles", "component_id", "first_of_group"}
    kept = [c for c in (keep or docs.columns) if c.lower() not in results]
    folder = run_folder(docs.sparkSession, "near-duplicates")
    signed = _sign_rows(docs, key, text, size, kept, folder)
    found = _first_rows(signed, size, percent, folder)
    alone = F.col("first_row").isNull()
    return signed.join(found, "set_hash", "left").select(
        "row.*",
        "n_shingles",
        F.when(alone, F.col("key")).otherwise(F.col("first_row.key")).alias("component_id"),
        (alone | (F.col("node") == F.col("first_row.node"))).alias("first_of_group"),
    )


def drop_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest key, as it came.

    Groups are those of ``group_near_duplicates``; rows without words all stay.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")
    signed = _sign_rows(docs, key, text, size, docs.columns, folder)
    found = _first_rows(signed, size, percent, folder)
    others = signed.select("node", "set_hash").join(found, "set_hash").where("node != first_row.node")
    # Saved first, so that Spark knows their size: while they are few, no document is moved.
    others.select("node").write.parquet(f"{folder}-dropped")
    return signed.join(spark.read.parquet(f"{folder}-dropped"), "node", "left_anti").select("row.*")
