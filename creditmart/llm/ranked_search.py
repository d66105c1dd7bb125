"""Ranked lexical search: the best documents for each of a set of items, by a dual-tree search.

Every document is reduced to the items' terms in it. Each task then builds trees over its
documents, whose nodes hold the most that any document below them can give for each term, and
goes down them together with a tree over the items, whose nodes hold the terms of all items below
them. Where a pair of nodes can't reach the weakest last place of its items, all its documents and
items are passed over at once; what is left at the leaves is scored in full. Nothing that could
rank is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmart.llm.texts import small_batches
from creditmart.sources.workspace import run_folder

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII. This table
#: lowers A-Z and turns the other bytes of UTF-8 into spaces.
TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
#: Terms of the items searched at a time; the documents are read once for each such share.
TERMS_AT_ONCE = 50_000
#: Documents in one tree and in each of its leaves, and items in a leaf.
TREE_DOCUMENTS, LEAF_DOCUMENTS, LEAF_ITEMS = 4096, 128, 4

COUNTED = "doc_id long, terms long, places array<int>, counts array<int>"
#: Stands for a null key while keys are compared; it comes last.
NO_KEY = np.iinfo(np.int64).max


def split_terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


class Share(NamedTuple):
    """Some items: keys, the numbers of all their terms, and the numbers of each item's terms."""

    keys: list
    numbers: dict[bytes, int]
    terms: list[np.ndarray]


def _shares(items: DataFrame, key: str, text: str) -> Iterator[Share]:
    """The items in shares of up to ``TERMS_AT_ONCE`` terms; an item with more is a share alone."""
    share = Share([], {}, [])
    texts = items.groupBy(F.col(key).alias("key")).agg(F.collect_set(text).alias("texts"))
    for row in texts.toLocalIterator():
        own = sorted(set().union(*map(split_terms, row.texts)))
        if share.keys and len(share.numbers) + len(own) > TERMS_AT_ONCE:
            yield share
            share = Share([], {}, [])
        share.keys.append(row.key)
        share.terms.append(np.array([share.numbers.setdefault(t, len(share.numbers)) for t in own], np.int64))
    if share.keys:
        yield share


def count_terms(docs: DataFrame, numbers: dict[bytes, int], key: str, text: str) -> DataFrame:
    """How many terms each document has, and how often the numbered ones occur in it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, places, counts = [], [], []
            for content in batch.column(1).to_pylist():
                words = split_terms(content)
                found = np.fromiter((numbers.get(word, -1) for word in words), np.int32, len(words))
                place, often = np.unique(found[found >= 0], return_counts=True)
                sizes.append(len(words))
                places.append(place)
                counts.append(often)
            ends = pa.array(np.cumsum([0, *map(len, places)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(c), pa.int32())) for c in (places, counts)]
            columns = [batch.column(0), pa.array(sizes, pa.int64()), *lists]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "terms", "places", "counts"])

    return docs.select(F.col(key).cast("long"), F.col(text).cast("string")).mapInArrow(count, COUNTED)


class Documents(NamedTuple):
    """Gains of the terms in some documents: term ``place[i]`` gives document ``row[i]`` ``gain[i]``."""

    keys: np.ndarray
    row: np.ndarray
    place: np.ndarray
    gain: np.ndarray

    def part(self, chosen: np.ndarray) -> Documents:
        """The documents marked in ``chosen``, numbered anew."""
        own = chosen[self.row]
        return Documents(self.keys[chosen], (np.cumsum(chosen) - 1)[self.row[own]], self.place[own], self.gain[own])


class Node(NamedTuple):
    """A node of either tree. ``most`` is per term: the largest gain of a document below, or 1."""

    most: np.ndarray
    parts: list[Node]
    leaf: Documents | np.ndarray | None
    longest: int = 0


def _halves(places: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Part rows by the term that the share nearest to half of them has; the marked ones have it."""
    having = np.bincount(places, minlength=1)
    chosen = np.zeros(count, bool)
    chosen[rows[places == np.abs(having - count / 2).argmin()]] = True
    balanced = count // 8 < chosen.sum() < count - count // 8
    return chosen if balanced else np.arange(count) < count // 2


def document_tree(documents: Documents, terms: int) -> Node:
    """Part documents until few are left, and hold each part's largest gain of every term.

    With very many terms leaves are larger, so that a tree never holds much more than 2**24 gains.
    """
    if len(documents.keys) > max(LEAF_DOCUMENTS, TREE_DOCUMENTS * terms >> 24):
        chosen = _halves(documents.place, documents.row, len(documents.keys))
        parts = [document_tree(documents.part(half), terms) for half in (chosen, ~chosen)]
        return Node(np.maximum(parts[0].most, parts[1].most), parts, None)
    most = np.zeros(terms, np.int64)
    np.maximum.at(most, documents.place, documents.gain)
    return Node(most, [], documents)


def item_tree(items: np.ndarray, terms: list[np.ndarray]) -> Node:
    """Part items likewise; ``most`` lists the terms below, ``longest`` counts those of one item."""
    own = [terms[i] for i in items]
    places, sizes = np.concatenate(own), list(map(len, own))
    parts = []
    if len(items) > LEAF_ITEMS:
        chosen = _halves(places, np.repeat(np.arange(len(items)), sizes), len(items))
        parts = [item_tree(items[half], terms) for half in (chosen, ~chosen)]
    return Node(np.unique(places), parts, items, max(sizes))


class Search:
    """The best documents so far for each item of a share."""

    def __init__(self, share: Share, best: int):
        self.terms, self.best = share.terms, best
        self.root = item_tree(np.arange(len(share.keys)), share.terms)
        none = np.zeros(0, np.int64)
        self.scores, self.keys = [none] * len(share.keys), [none] * len(share.keys)
        self.last = np.ones(len(share.keys), np.int64)  # the least score that still gets a place

    def can_rank(self, documents: Node, items: Node) -> bool:
        """Whether a document of one node may reach the weakest last place of an item of the other.

        No item has more than ``longest`` terms, so no more of the largest gains can add up.
        """
        gains = documents.most[items.most]
        if len(gains) > items.longest:
            gains = np.partition(gains, -items.longest)[-items.longest :] if items.longest else gains[:0]
        return gains.sum() >= self.last[items.leaf].min()

    def visit(self, documents: Node, items: list[Node]) -> None:
        """Go down both trees by one step, and on with the pairs that may rank."""
        near = [node for node in items if self.can_rank(documents, node)]
        if documents.parts:
            below = [part for node in near for part in node.parts or [node]]
            for part in documents.parts if below else ():
                self.visit(part, below)
            return
        while near:
            node = near.pop()
            if node.parts:
                near += [part for part in node.parts if self.can_rank(documents, part)]
                continue
            for item in node.leaf:
                if documents.most[self.terms[item]].sum() >= self.last[item]:
                    self._enter(item, self._scores(documents, item), documents.leaf.keys)

    def _scores(self, documents: Node, item: int) -> np.ndarray:
        """The item's score of each document in a leaf."""
        own, wanted = documents.leaf, np.zeros(len(documents.most), bool)
        wanted[self.terms[item]] = True
        hits = wanted[own.place]
        scores = np.zeros(len(own.keys), np.int64)
        np.add.at(scores, own.row[hits], own.gain[hits])
        return scores

    def _enter(self, item: int, scores: np.ndarray, keys: np.ndarray) -> None:
        good = scores >= self.last[item]
        if good.any():
            scores = np.append(self.scores[item], scores[good])
            keys = np.append(self.keys[item], keys[good])
            first = np.lexsort((keys, -scores))[: self.best]
            self.scores[item], self.keys[item] = scores[first], keys[first]
            if len(first) == self.best:
                self.last[item] = scores[first[-1]]


def rank_documents(
    items: DataFrame,
    docs: DataFrame,
    best: int = 50,
    item_key: str = "item_id",
    item_text: str = "text",
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The ``best`` documents for each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Documents score by BM25 in whole numbers (weights in thousandths, half of the length counted),
    and only those above 0 rank; equal scores go by ascending key, null keys last. Texts that are
    null or hold no term match nothing. Items that share a key are one item with the terms of all;
    documents that share a key rank each for itself. Items go through the driver in shares of
    bounded size, and the counts of each share's terms are saved before the search.
    """
    spark = docs.sparkSession
    found = [_rank_share(share, docs, best, key, text, items.schema[item_key].dataType) for share in _shares(items, item_key, item_text)]
    schema = f"item_id {items.schema[item_key].dataType.simpleString()}, doc_id long, score long"
    candidates = reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], schema)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    doc_id = F.when(F.col("doc_id") != int(NO_KEY), F.col("doc_id")).alias("doc_id")
    return ranked.select("item_id", "rank", doc_id, "score")


def _rank_share(share: Share, docs: DataFrame, best: int, key: str, text: str, item_type) -> DataFrame:
    """The best documents of each task for each item of a share."""
    from pyspark.sql.pandas.types import to_arrow_type

    spark = docs.sparkSession
    folder = run_folder(spark, "term-counts")
    count_terms(docs, share.numbers, key, text).write.parquet(folder)
    counted = spark.read.schema(COUNTED).parquet(folder)
    whole = counted.agg(F.count_if(F.col("terms") > 0).alias("documents"), F.sum("terms").alias("terms")).first()
    total, length = whole.documents, whole.terms or 0
    weights = np.zeros(len(share.numbers), np.int64)
    for place, holding in counted.select(F.explode("places").alias("place")).groupBy("place").count().collect():
        weights[place] = math.floor(1000 * math.log((2 * total + 2) / (2 * holding + 1)))
    kind = to_arrow_type(item_type)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(share, best)
        for batch in small_batches(batches, TREE_DOCUMENTS):
            sizes, often = batch.column("terms").to_numpy(), batch.column("counts").flatten().to_numpy().astype(np.int64)
            row = np.repeat(np.arange(batch.num_rows), batch.column("places").value_lengths().to_numpy())
            place = batch.column("places").flatten().to_numpy()
            half = 50 + 50 * sizes * total // max(length, 1)
            gain = weights[place] * (1_000_000_000 * often // (1000 * often + 20 * half[row]))
            keys = batch.column("doc_id").fill_null(int(NO_KEY)).to_numpy()
            search.visit(document_tree(Documents(keys, row, place, gain), len(weights)), [search.root])
        owner = np.repeat(np.arange(len(share.keys)), list(map(len, search.keys)))
        yield pa.RecordBatch.from_arrays(
            [pa.array([share.keys[i] for i in owner], kind), *(pa.array(np.concatenate(c)) for c in (search.keys, search.scores))],
            names=["item_id", "doc_id", "score"],
        )

    return counted.mapInArrow(run, f"item_id {item_type.simpleString()}, doc_id long, score long")
