"""Global ranks and per-key top-k without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.session import cut_lineage

_LOCAL_BITS = 33


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number all rows 1..n in ``order`` (a total order), in parallel.

    The rows are range-partitioned on the order and sorted within each partition,
    so a row's position is its partition's offset plus its index inside the
    partition.  The index comes from the generated row id (partition id in the
    high bits, index in the low bits); the offsets come from one count per
    partition, a table of at most a few thousand rows.  The staged rows are
    checkpointed first, so the counts and the final rows see the same ids even if
    a task is re-run.
    """
    staged = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    staged = cut_lineage(staged)
    staged = staged.withColumn("_pid", F.shiftright(F.col("_mid"), _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    counts = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_n")
    return (
        staged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
        .drop("_mid", "_pid", "_local", "_offset")
    )


def top_k_per_key(df: DataFrame, key: str, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each key; Spark limits each key map-side before the shuffle."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
