"""Positions and running counts over ordered rows without funnelling a group into one task.

A window partitioned by a group key sorts each group inside one task, and an
unpartitioned window sorts everything inside one task. One organizer or event may
hold a large share of all rows, so these helpers range-partition the rows on
(group, order) instead: a hot group is spread over several partitions, each sorted
locally, and per-partition totals (a table no larger than the number of partitions
times the groups that straddle them) carry the count across partition edges.

The range-partitioned rows are checkpointed to the session's checkpoint folder,
so the partition number and in-partition ordinal read by both passes are the same
even if a task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow.session import work_dir

_PID = "__part"
_ORD = "__ordinal"


def _ranged(df: DataFrame, keys: Sequence[Column], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    work_dir(spark)
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_ORD, F.monotonically_increasing_id())
    )
    return ranged.checkpoint(eager=True)


def _with_slice(ranged: DataFrame, slices: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add to each row what ``slices`` holds for its group and partition; a NULL key is a group of its own."""
    keys = [*by, _PID]
    named = slices.select(*[F.col(c).alias(f"__of_{c}") for c in keys], *[c for c in slices.columns if c not in keys])
    same = [F.col(c).eqNullSafe(F.col(f"__of_{c}")) for c in keys]
    return ranged.join(named, reduce(and_, same), "inner").drop(*[f"__of_{c}" for c in keys])


def _asc(c: str | Column) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def with_position(
    df: DataFrame,
    order: Sequence[str | Column],
    by: Sequence[str] = (),
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based position by ``order``, restarting for each value of ``by``.

    ``order`` must make every row's place unique (end it with an id) for the
    position to be deterministic.
    """
    keys = [_asc(c) for c in by] + [_asc(c) for c in order]
    ranged = _ranged(df, keys, partitions)
    # Rows of a group are contiguous inside a partition, so the first ordinal of the
    # group in that partition locates every other row of it there.
    stats = ranged.groupBy(*by, _PID).agg(
        F.count(F.lit(1)).alias("__n"), F.min(_ORD).alias("__first")
    )
    before = Window.partitionBy(*by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    if by:
        offsets = stats.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
        joined = _with_slice(ranged, offsets.drop("__n"), by)
    else:
        # Only one count per partition reaches the driver.
        counts = sorted((r[_PID], r["__n"], r["__first"]) for r in stats.collect())
        rows, running = [], 0
        for pid, n, first in counts:
            rows.append((pid, running, first))
            running += n
        offsets = df.sparkSession.createDataFrame(
            rows, f"{_PID} int, __offset bigint, __first bigint"
        )
        joined = ranged.join(F.broadcast(offsets), [_PID], "inner")
    pos = F.col("__offset") + (F.col(_ORD) - F.col("__first")) + F.lit(1)
    return joined.withColumn(name, pos.cast("int")).drop(_PID, _ORD, "__offset", "__first")


def count_before(
    df: DataFrame,
    flag: str | Column,
    order: Sequence[str | Column],
    by: Sequence[str],
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add, per row, how many earlier rows of its group (by ``order``) have ``flag`` true."""
    flag_col = F.col(flag) if isinstance(flag, str) else flag
    keys = [_asc(c) for c in by] + [_asc(c) for c in order]
    ranged = _ranged(df.withColumn("__flag", flag_col.cast("int")), keys, partitions)
    stats = ranged.groupBy(*by, _PID).agg(F.sum("__flag").alias("__n"))
    before_part = Window.partitionBy(*by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn(
        "__offset", F.coalesce(F.sum("__n").over(before_part), F.lit(0))
    ).drop("__n")
    # Within one partition and group the rows are in order; the running sum there is a
    # window over a bounded slice (at most one partition's rows).
    local = Window.partitionBy(*by, _PID).orderBy(_ORD).rowsBetween(Window.unboundedPreceding, -1)
    counted = ranged.withColumn("__local", F.coalesce(F.sum("__flag").over(local), F.lit(0)))
    return (
        _with_slice(counted, offsets, by)
        .withColumn(name, (F.col("__offset") + F.col("__local")).cast("bigint"))
        .drop(_PID, _ORD, "__offset", "__local", "__flag")
    )


def last_before(
    df: DataFrame,
    value: str | Column,
    order: Sequence[str | Column],
    by: Sequence[str],
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add, per row, the last non-NULL ``value`` among earlier rows of its group."""
    val = F.col(value) if isinstance(value, str) else value
    keys = [_asc(c) for c in by] + [_asc(c) for c in order]
    ranged = _ranged(df.withColumn("__val", val), keys, partitions)
    # The last value seen in each partition's slice of a group, carried to later slices.
    stats = ranged.groupBy(*by, _PID).agg(
        F.max_by("__val", F.when(F.col("__val").isNotNull(), F.col(_ORD))).alias("__part_last")
    )
    before_part = Window.partitionBy(*by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    carry = stats.withColumn("__carry", F.last("__part_last", ignorenulls=True).over(before_part)).drop("__part_last")
    local = Window.partitionBy(*by, _PID).orderBy(_ORD).rowsBetween(Window.unboundedPreceding, -1)
    seen = ranged.withColumn("__local", F.last("__val", ignorenulls=True).over(local))
    return (
        _with_slice(seen, carry, by)
        .withColumn(name, F.coalesce("__local", "__carry"))
        .drop(_PID, _ORD, "__val", "__local", "__carry")
    )
