"""Month-partitioned sinks.

A mart table is one folder partitioned by ``snapshot_date``. Writing a range of months
replaces exactly those months: months that got rows are swapped in by Spark's dynamic
partition overwrite, and requested months that got no rows are overwritten with an empty
file (so old rows do not survive and the schema stays readable). Other months are never
touched. Which months were written is learned during the same scan through an
``Observation``, so no extra pass and no table data reaches the driver.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _partition_value(v) -> str:
    if isinstance(v, (_dt.date, _dt.datetime)):
        return v.isoformat()
    return str(v)


def _as_tuple(part) -> tuple:
    if isinstance(part, tuple):
        return part
    if isinstance(part, list):
        return tuple(part)
    return (part,)


def write_partitions(
    df: DataFrame,
    path: str,
    requested: Iterable,
    partition_by: Sequence[str] = ("snapshot_date",),
    fmt: str = "parquet",
    metrics: dict[str, Column] | None = None,
) -> dict:
    """Replace the ``requested`` partitions of the table at ``path`` with the rows of ``df``.

    ``requested`` lists partition values (dates, or tuples for several partition columns).
    ``metrics`` are extra aggregate expressions computed during the same scan. Returns the
    observed metrics plus ``partitions_written`` and ``partitions_emptied``.
    """
    partition_by = list(partition_by)
    metrics = dict(metrics or {})
    obs = Observation()
    observed = df.observe(
        obs,
        F.collect_set(F.struct(*partition_by)).alias("_partitions"),
        F.count(F.lit(1)).alias("rows_written"),
        *[c.alias(n) for n, c in metrics.items()],
    )
    writer = (
        observed.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
    )
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.format(fmt).save(path)

    spark = df.sparkSession
    try:
        result = dict(obs.get)
        written = {tuple(r) for r in result.pop("_partitions")}
    except Exception:
        # Adaptive execution drops the metrics node when it finds the shuffle empty, and the
        # observation then has no values. Recompute the partitions the input holds instead
        # (an extra pass on this path only).
        result = {}
        written = {tuple(r) for r in df.select(*partition_by).distinct().collect()}
    emptied = []
    file_schema = StructType([f for f in df.schema.fields if f.name not in partition_by])
    for part in requested:
        key = _as_tuple(part)
        if key in written:
            continue
        sub = "/".join(f"{c}={_partition_value(v)}" for c, v in zip(partition_by, key))
        empty = spark.createDataFrame([], file_schema)
        w = empty.coalesce(1).write.mode("overwrite")
        if fmt == "csv":
            w = w.option("header", True)
        w.format(fmt).save(f"{path.rstrip('/')}/{sub}")
        emptied.append(key if len(key) > 1 else key[0])
    result["partitions_written"] = sorted(k if len(k) > 1 else k[0] for k in written)
    result["partitions_emptied"] = emptied
    return result


def replace_staged(df: DataFrame, path: str, parts: Sequence, partition_by: str = "snapshot_date") -> None:
    """Replace the partitions ``parts`` of a table with rows worked out from the table itself.

    The rows are saved beside the table first and published from there. If the job stops half-way,
    ``finish_staged`` completes the replacement, so no row is lost.
    """
    spark, run = df.sparkSession, uuid.uuid4().hex
    df.write.parquet(f"{_staged(path)}/{run}")
    listed = spark.createDataFrame([(p,) for p in parts], StructType([df.schema[partition_by]]))
    listed.coalesce(1).write.parquet(f"{_staged(path)}/{run}{LISTED}")  # from here on it will be completed
    _publish(spark, path, run)


def finish_staged(spark: SparkSession, path: str) -> None:
    """Complete replacements of a table's partitions that were staged in full but not published."""
    if not path_exists(spark, _staged(path)):
        return
    folder = spark._jvm.org.apache.hadoop.fs.Path(_staged(path))
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    names = {status.getPath().getName() for status in found}
    for name in sorted(n for n in names if n.endswith(LISTED)):
        run = name.removesuffix(LISTED)
        listed_in_full = path_exists(spark, f"{_staged(path)}/{name}/_SUCCESS")
        if listed_in_full and f"{run}{PUBLISHED}" not in names:
            _publish(spark, path, run)


LISTED, PUBLISHED = ".parts", ".published"


def _staged(path: str) -> str:
    return f"{path.rstrip('/')}/_staged"


def _publish(spark: SparkSession, path: str, run: str) -> None:
    listed = spark.read.parquet(f"{_staged(path)}/{run}{LISTED}")
    write_partitions(
        spark.read.parquet(f"{_staged(path)}/{run}"), path, [r[0] for r in listed.collect()], partition_by=listed.columns
    )
    listed.limit(0).write.parquet(f"{_staged(path)}/{run}{PUBLISHED}")


MANIFEST = "_completed"


EVENTS = "job_key string, snapshot_date date, run_id string, completed_at timestamp_ntz, finished boolean"


def record_event(
    spark: SparkSession, path: str, job_key: str, months: Iterable[_dt.date], run_id: str, finished: bool
) -> None:
    """Append to the table's manifest that a job starts on some months, or has finished them.

    The manifest lives in ``<path>/_completed``; Spark's partition discovery skips folders
    starting with '_' so readers of the table never see it.
    """
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    if rows := [(job_key, m, run_id, now, finished) for m in months]:
        events = spark.createDataFrame(rows, EVENTS)
        events.coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/{MANIFEST}")


def last_events(spark: SparkSession, path: str) -> list[Row]:
    """The last event of each job and month in the manifest (a row for each; none without one)."""
    target = f"{path.rstrip('/')}/{MANIFEST}"
    if not path_exists(spark, target):
        return []
    last = F.max_by(F.struct("run_id", "finished"), F.struct("completed_at", "finished"))
    events = spark.read.schema(EVENTS).parquet(target).fillna(True, ["finished"])
    grouped = events.groupBy("job_key", "snapshot_date").agg(last.alias("last"), F.max("completed_at").alias("at"))
    return grouped.select("job_key", "snapshot_date", "last.*", "at").collect()


def finish_times(spark: SparkSession, path: str, job_key: str) -> dict[_dt.date, _dt.datetime]:
    """When each month was finished, without those that a later run has started on."""
    return {e.snapshot_date: e.at for e in last_events(spark, path) if e.job_key == job_key and e.finished}


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path))
