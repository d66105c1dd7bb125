"""Hard negatives for contrastive training, by a vertical scan of vectors.

Vectors are dealt into blocks and turned on their side, so that each dimension is one column.
Every anchor reads the columns in the order of its own largest components. What the unread
columns can still add lies between bounds known from each column's least and largest value, so
after every few columns the rows that can't reach the anchor's windows drop out of its candidates;
few rows are read to the end, and those get exact scores.

Two scans find, for each anchor, first its nearest rows of the same label (positives), then the
nearest rows of other labels whose scores lie in a window below each positive's.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmart.sources.workspace import run_folder

#: Most components in a block. Below it, blocks grow in number and size alike.
BLOCK_COMPONENTS = 1 << 24
#: Columns read between two looks at the candidates.
COLUMNS_AT_ONCE = 16
#: Components count in whole steps of 1/256.
STEPS = 256

FOUND = "anchor_id long, place int, row_id long, score long"
NO_LIMIT = np.array([1 << 53])


class Block(NamedTuple):
    """Rows of one block sorted by label; ``columns`` has a line for each dimension."""

    ids: np.ndarray
    labels: np.ndarray
    columns: np.ndarray
    least: np.ndarray
    most: np.ndarray

    def between(self, start: int, stop: int) -> Block:
        own = slice(start, stop)
        return self._replace(ids=self.ids[own], labels=self.labels[own], columns=self.columns[:, own])


def make_block(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Block:
    """Turn rows into columns. Of rows with one id only the first takes part."""
    first = np.unique(ids, return_index=True)[1]
    order = first[np.argsort(labels[first], kind="stable")]
    columns = np.ascontiguousarray(vectors[order].T.astype(np.float32))  # exact: below 24 bits
    return Block(ids[order], labels[order], columns, columns.min(axis=1, initial=0), columns.max(axis=1, initial=0))


def nearest_in_windows(
    block: Block, fit: np.ndarray, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, count: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The first ``count`` rows whose scores lie in each window, as (window, ids, scores).

    Window ``i`` goes from ``low[i]`` to ``high[i]``; higher scores come first, then smaller ids.
    ``fit`` marks the rows of the block that may take part.
    """
    widest = max(-block.least.min(initial=0), block.most.max(initial=0)) * np.abs(anchor).max(initial=0)
    anchor = anchor.astype(np.float32 if widest * len(anchor) < 1 << 24 else np.float64)  # either is exact
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = anchor * block.least, anchor * block.most
    # What the columns from each place on can still add, at least and at most.
    add_least, add_most = (np.append(np.cumsum(end(*ends)[order][::-1])[::-1], 0) for end in (np.minimum, np.maximum))
    rows, partial = None, np.zeros(len(block.ids), anchor.dtype)
    for at in range(0, len(order), COLUMNS_AT_ONCE):
        read = order[at : at + COLUMNS_AT_ONCE]
        partial += anchor[read] @ (block.columns[read] if rows is None else block.columns[read[:, None], rows])
        least, most = partial + add_least[at + len(read)], partial + add_most[at + len(read)]
        alive = np.zeros(len(partial), bool)
        for lowest, highest in zip(low, high, strict=True):
            reach = fit & (most >= lowest) & (least <= highest)
            # Rows that are in the window for certain set a mark that others must be able to reach.
            certain = least[reach & (least >= lowest) & (most <= highest)]
            if len(certain) >= count:
                reach &= most >= np.partition(certain, -count)[-count]
            alive |= reach
        left = np.flatnonzero(alive)
        if not len(left):
            return
        if len(left) < 0.7 * len(alive):
            rows = left if rows is None else rows[left]
            partial, fit = partial[left], fit[left]
    ids = block.ids if rows is None else block.ids[rows]
    for window, (lowest, highest) in enumerate(zip(low, high, strict=True)):
        inside = np.flatnonzero(fit & (partial >= lowest) & (partial <= highest))
        first = inside[np.lexsort((ids[inside], -partial[inside]))[:count]]
        if len(first):
            yield window, ids[first], partial[first].astype(np.int64)


def usable_rows(vectors: DataFrame, key: str, vector: str, label: str, anchor: Column) -> DataFrame:
    """The rows that can be compared, with their components in whole steps.

    A row takes no part if its key, label, vector or any component is null, or a component isn't
    finite or so large that scores would lose digits (40,000 and more with 64 dimensions).
    """
    numbers = F.col(vector).cast("array<double>")
    limit = F.sqrt(F.lit(float(1 << 53)) / F.greatest(F.size(vector), F.lit(1))) / STEPS - 1
    exact = F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < limit))
    known = F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull()
    return vectors.where(known & exact).select(
        F.size(vector).alias("size"), F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        F.transform(numbers, lambda x: F.floor(x * STEPS).cast("int")).alias("vector"), anchor.alias("is_anchor"),
    )


def _scan(rows: DataFrame, anchors: DataFrame, blocks: int, count: int, least_percent: int | None) -> DataFrame:
    """Compare every anchor with every block, and merge what the blocks found.

    Without ``least_percent`` an anchor looks for the nearest rows of its own label. With it, it
    looks for rows of other labels, in a window below each of its ``positive_scores``.
    """

    def search(block: Block, piece: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
        ids, labels = piece.column("id").to_numpy(), piece.column("label").to_numpy()
        vectors = piece.column("vector").flatten().to_numpy().reshape(len(ids), -1)
        scores = piece.column("positive_scores").to_pylist()
        for own, label, vector, positives in zip(ids.tolist(), labels.tolist(), vectors, scores, strict=True):
            start, stop = np.searchsorted(block.labels, [label, label + 1])
            if least_percent is None:
                part, low, high = block.between(start, stop), -NO_LIMIT, NO_LIMIT
                fit = part.ids != own
            else:
                part, high = block, np.array(positives)
                low = -(-least_percent * high // 100)
                fit = np.ones(len(block.ids), bool)
                fit[start:stop] = False
            for window, found, score in nearest_in_windows(part, fit, vector, low, high, count):
                yield [np.full(len(found), own), np.full(len(found), window, np.int32), found, score]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A block's rows come before the anchors that are compared with them.
        now, parts, block = None, [], None
        names = [c.split()[0] for c in FOUND.split(", ")]
        for batch in batches:
            key = np.stack([batch.column(c).cast(pa.int32()).to_numpy() for c in ("size", "block", "asks")])
            cuts = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
            for start, stop in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                piece, (size, number, asks) = batch.slice(start, stop - start), key[:, start]
                if (size, number) != now:
                    now, parts, block = (size, number), [], None
                if not asks:
                    vectors = piece.column("vector").flatten().to_numpy().reshape(stop - start, size)
                    parts.append((piece.column("id").to_numpy(), piece.column("label").to_numpy(), vectors))
                elif parts or block:
                    block = block or make_block(*map(np.concatenate, zip(*parts, strict=True)))
                    parts = []
                    if found := list(search(block, piece)):
                        columns = [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)]
                        yield pa.RecordBatch.from_arrays(columns, names=names)

    asking = anchors.withColumn("asks", F.lit(True)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    number = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    asked = rows.drop("is_anchor").withColumn("asks", F.lit(False)).withColumn("block", number)
    together = asked.unionByName(asking, allowMissingColumns=True).repartition(blocks, "size", "block")
    found = together.sortWithinPartitions("size", "block", "asks", "id", "label", "vector").mapInArrow(run, FOUND)
    best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
) -> DataFrame:
    """For each anchor and each of its positives, the nearest rows of other labels just below it.

    ``anchor`` marks the anchors among the rows. A row's score is its inner product with the
    anchor, in whole steps; higher scores come first, then smaller keys. The positives are the
    first rows of the anchor's label, and a negative scores from ``least_percent`` of its
    positive's score up to all of it, so positives below 0 have none. ``usable_rows`` says which
    rows take part. Vectors are compared with those of equal length; of rows that share a key the
    one with the smallest label, then vector, counts. Work grows with anchors times rows; no pair
    is saved, only the best of each block.
    """
    rows = usable_rows(vectors, key, vector, label, anchor)
    known = rows.agg(F.count("*").alias("rows"), F.sum("size").alias("components")).first()
    blocks = int(max(1, (known.rows or 0) ** 0.5 / 16, (known.components or 0) / BLOCK_COMPONENTS))
    first = F.min(F.struct("size", "label", "vector")).alias("first")
    anchors = rows.where("is_anchor").groupBy("id").agg(first).select("id", "first.*")
    own = _scan(rows, anchors.withColumn("positive_scores", F.lit(None).cast("array<long>")), blocks, positives, None)
    found = F.array_sort(F.collect_list(F.struct("rank", "row_id", "score")))
    folder = run_folder(vectors.sparkSession, "positives")  # saved, as both steps below read them
    own.groupBy(F.col("anchor_id").alias("id")).agg(found.alias("positives")).write.parquet(folder)
    nearest = vectors.sparkSession.read.parquet(folder)
    asking = anchors.join(nearest, "id").withColumn("positive_scores", F.col("positives.score"))
    others = _scan(rows, asking.drop("positives"), blocks, negatives, least_percent)
    return others.join(nearest.withColumnRenamed("id", "anchor_id"), "anchor_id").select(
        "anchor_id",
        F.col("positives")[F.col("place")]["row_id"].alias("positive_id"),
        "rank",
        F.col("row_id").alias("negative_id"),
        F.col("positives")[F.col("place")]["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
