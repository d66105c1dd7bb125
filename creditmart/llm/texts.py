"""Shared plumbing: apply a function of texts to a table, batch by batch."""

from __future__ import annotations

import re
from collections.abc import Callable, Hashable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Words as runs of anything but ASCII white space.
WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Bytes of text worked on at a time; a longer text is taken alone.
BYTES_AT_ONCE = 4_000_000

Kept = TypeVar("Kept")
_kept: dict[Hashable, object] = {}


def kept_in_worker(name: Hashable, make: Callable[[], Kept]) -> Kept:
    """What an operator keeps between the tasks of a Python worker, such as a tokenizer.

    A worker serves one operator after another. Only what was asked for last stays, so the
    memories of different operators don't add up.
    """
    if name not in _kept:
        _kept.clear()
        _kept[name] = make()
    return _kept[name]


class Remembered(dict):
    """Values worked out once for each key, up to about twice ``most`` of them.

    When ``most`` are known, they become the old ones. Old values that are asked for again come
    back; the others are dropped when their turn comes.
    """

    def __init__(self, work_out: Callable[[Hashable], object], most: int):
        super().__init__()
        self.work_out, self.most, self.old = work_out, most, {}

    def __missing__(self, key):
        value = self.old.pop(key, None)
        if value is None:
            value = self.work_out(key)
        if len(self) >= self.most:
            self.old = dict(self)
            self.clear()
        self[key] = value
        return value


def map_texts(
    docs: DataFrame,
    compute: Callable[[list[str | None]], Sequence[Sequence]],
    results: str,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``map_column`` with the texts of a batch as a list of strings (nulls included)."""
    return map_column(docs, lambda texts: compute(texts.to_pylist()), results, text, keep)


def map_column(
    docs: DataFrame,
    compute: Callable[[pa.Array], Sequence[Sequence]],
    results: str,
    column: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Append result columns computed from one column, one Arrow batch at a time.

    ``compute`` gets the column's values in a batch and returns one sequence per column of
    the DDL string ``results``. ``keep`` names the input columns to pass on (all by default);
    one that shares a result's name gives way to the result.
    """
    added = T.StructType.fromDDL(results)
    taken = {name.lower() for name in added.names}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in taken]
    schema = T.StructType([docs.schema[c] for c in kept] + added.fields)
    types = [_arrow_type(f.dataType) for f in added.fields]
    names = kept + added.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, column):
            columns = compute(batch.column(batch.schema.get_field_index(column)))
            arrays = [batch.column(batch.schema.get_field_index(c)) for c in kept]
            arrays += [
                c if isinstance(c, pa.Array) else pa.array(c, kind)
                for c, kind in zip(columns, types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    needed = [*dict.fromkeys([*kept, column])]
    return docs.select(*(docs[f"`{c}`"] for c in needed)).mapInArrow(run, schema)


def by_size(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of up to ``BYTES_AT_ONCE`` of text in a column, or of one long text."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        known = pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type)
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) if known else np.zeros(len(texts))
        part = np.cumsum(sizes, dtype=np.int64) // BYTES_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for low, high in zip(cuts, cuts[1:]):
            yield batch.slice(low, high - low)
        del batch, texts
        release_memory()


def release_memory() -> None:
    """Give unused memory back: Arrow keeps it for itself, and a machine has several workers."""
    pa.default_memory_pool().release_unused()


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for steps whose results are much larger than their input."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
        del batch
        release_memory()


def _arrow_type(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)
