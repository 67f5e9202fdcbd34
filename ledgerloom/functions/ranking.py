"""Skew-safe numbering of rows in a total order, globally or per key.

``row_number()`` over a window without ``partitionBy`` runs in a single
task, and one partitioned by a key runs a hot key (a payroll account, the
``{}`` job body) in a single task.  ``rank_rows`` instead range-partitions
on (key, order), so every task gets an equal slice even when one key holds
a third of the rows, numbers rows by their position inside the sorted
slice, and adds the count of the key's rows in earlier slices.  The offset
table has at most one row per (slice, key) run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shuffle_partitions
from .lineage import materialize

_MID, _PID, _POS = "_rank_mid", "_rank_pid", "_rank_pos"
_N, _FIRST, _BEFORE = "_rank_n", "_rank_first", "_rank_before"


def rank_rows(df: DataFrame, order: Sequence[Column], keys: Sequence[str] = (),
              rank_col: str = "rank", num_partitions: int | None = None,
              rank_type: str = "long") -> DataFrame:
    """Add ``rank_col`` = 1, 2, ... in ``order`` within each ``keys`` group.

    ``order`` should end with a unique column so that ranks are
    deterministic.  Rows with null keys form their own group.  The numbered
    slices are written once to the checkpoint folder, so the offsets and the
    ranks always come from the same slicing.
    """
    n = num_partitions or shuffle_partitions(df.sparkSession)
    sort_cols = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    part = (df.repartitionByRange(n, *sort_cols)
            .sortWithinPartitions(*sort_cols)
            .withColumn(_MID, F.monotonically_increasing_id())
            .withColumn(_PID, F.spark_partition_id())
            .withColumn(_POS, F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33))
            .drop(_MID))
    part = materialize(part)
    stats = part.groupBy(_PID, *keys).agg(
        F.count(F.lit(1)).alias(_N), F.min(_POS).alias(_FIRST))
    w = Window.partitionBy(*keys).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn(_BEFORE, F.coalesce(F.sum(_N).over(w), F.lit(0).cast("long")))
    stats = stats.select(
        F.col(_PID).alias("_s_pid"), *[F.col(k).alias(f"_s_{k}") for k in keys],
        _FIRST, _BEFORE)
    if not keys:
        # One row per slice: a bound fixed by the partition count.
        stats = F.broadcast(stats)
    cond = F.col(_PID) == F.col("_s_pid")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_s_{k}"))
    out = part.join(stats, cond, "inner")
    rank = (F.col(_BEFORE) + F.col(_POS) - F.col(_FIRST) + F.lit(1)).cast(rank_type)
    return out.withColumn(rank_col, rank).drop(
        _PID, _POS, _FIRST, _BEFORE, "_s_pid", *[f"_s_{k}" for k in keys])


def top_k(df: DataFrame, order: Sequence[Column], k: int,
          rank_col: str = "rank", rank_type: str = "int") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank.

    Plans as a partial top-k on every partition followed by a merge of at
    most ``k`` rows per partition, so nothing larger than ``k`` rows meets
    in one task.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w).cast(rank_type))


def top_k_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  k: int, rank_col: str = "rank", rank_type: str = "int") -> DataFrame:
    """The first ``k`` rows of every key group, ranked.

    ``row_number() <= k`` plans with a partial per-key limit before the
    shuffle, so a hot key sends at most ``k`` rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k)
            .withColumn(rank_col, F.col(rank_col).cast(rank_type)))


def running_sums(ranked: DataFrame, keys: Sequence[str], position: str, value: str, total: str,
                 chunk: int = 10_000) -> DataFrame:
    """Add ``total``, the sum of ``value`` up to each row's ``position`` within its key.

    Positions are 1, 2, ... as ``rank_rows`` gives them.  Sums run within
    chunks of positions and start from the sums of the chunks before, so a hot
    key's rows are spread over many tasks.
    """
    rows = ranked.withColumn("_chunk", F.floor((F.col(position) - 1) / chunk))
    inside = Window.partitionBy(*keys, "_chunk").orderBy(position).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    # Keys of a single chunk need no start, so only long ones are joined.
    starts = rows.groupBy(*keys, "_chunk").agg(F.sum(value).alias("_start")).withColumn(
        "_start", F.sum("_start").over(earlier)).where(F.col("_chunk") > 0)
    return (rows.withColumn(total, F.sum(value).over(inside)).join(starts, [*keys, "_chunk"], "left")
            .withColumn(total, F.col(total) + F.coalesce("_start", F.lit(0))).drop("_chunk", "_start"))
