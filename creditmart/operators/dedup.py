"""Keeping one row per key.

The pick is a grouped ``min`` over a struct, not a window: Spark combines rows on the map
side before the shuffle, so a key that holds a large share of the rows (a broker account,
say) is reduced to one row per input partition before it moves, and no task ever holds a
whole hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType


def _descending(df: DataFrame, name: str) -> Column:
    """Order key whose ascending order is the descending order of column ``name``."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, NumericType):
        return -F.col(name).cast("double")
    if isinstance(dtype, DateType):
        return -F.unix_date(F.col(name))
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return -F.unix_micros(F.col(name).cast("timestamp"))
    raise TypeError(f"descending order on {dtype.simpleString()} column {name!r} is not supported")


def pick_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple[str, bool, bool]] | None = None,
) -> DataFrame:
    """One row per ``keys``: the first row under ``order``; all columns come from that row.

    ``order`` is a list of (column, ascending, nulls_last). By default it is the other
    columns in schema order, ascending, NULLs last -- a total order, so the result is
    repeatable. NULL keys form one group. Rows tied on every ordering column are equal in
    those columns; among them the remaining columns decide, ascending, NULLs last.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    order = list(order) if order is not None else []
    ordered = {name for name, _, _ in order}
    order += [(c, True, True) for c in others if c not in ordered]
    # min() compares structs field by field: whether a value is missing, then the value. Only
    # columns in descending order are carried a second time, as they are.
    fields, source = [], {}
    for i, (name, ascending, nulls_last) in enumerate(order):
        missing = F.isnull(name) if nulls_last else F.isnotnull(name)
        fields += [missing.alias(f"_n{i}"), (F.col(name) if ascending else _descending(df, name)).alias(f"_v{i}")]
        if ascending:
            source[name] = f"_v{i}"
    for j, name in enumerate(c for c in others if c not in source):
        fields.append(F.col(name).alias(f"_p{j}"))
        source[name] = f"_p{j}"
    picked = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_best.{source[c]}").alias(c) for c in df.columns])


def dedup_by_key(
    df: DataFrame, keys: Sequence[str] = ("Customer_ID", "snapshot_date")
) -> DataFrame:
    """Keep one row per key, chosen repeatably (other columns ascending, NULLs last)."""
    return pick_first(df, keys)
