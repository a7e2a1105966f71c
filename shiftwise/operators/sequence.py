"""Ordered per-employee scans that stay parallel when one employee is huge.

Clock rules look at an employee's punches in time order: the previous valid
action, the last clock-in, running sums.  A plain window partitioned by employee
would put a shared account (a front-desk kiosk can carry a large share of all
punches) into one task.  ``scan`` instead partitions the window by
(employee, bucket) and carries each value across buckets with a small seed table built from
per-bucket summaries.  Only such large accounts are cut into several buckets (``time_slot``),
so everybody else costs one summary row:

1. within a bucket, an ordinary window gives the value from earlier rows of the bucket;
2. a map-side-combined aggregate reduces every (key, bucket) to one summary row;
3. a window over those summary rows (one per key and bucket, however large the key)
   gives each bucket the value carried in from all earlier buckets and from an
   optional ``initial`` state (for example stored history);
4. one join on (key, bucket) attaches the seed.

The result equals the unbucketed window as long as bucket order agrees with the
row order, which holds for a bucket derived from the leading ordering column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.functions.clock import epoch_seconds


#: Rows of one key that a task puts in order with ease; at most so many larger keys are cut up.
#: Any key beyond these has less than that part of all rows.
BUSY_ROWS, BUSY_KEYS = 1_000_000, 1_000


def busy_keys(rows: DataFrame, key: str) -> list:
    """The keys with the most rows, if they have more than ``BUSY_ROWS``.

    A table too small to hold that many rows (at eight bytes each) isn't counted.
    """
    if rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 8 * BUSY_ROWS:
        return []
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > BUSY_ROWS)
    return [r[0] for r in counts.orderBy(F.desc("count")).limit(BUSY_KEYS).collect()]


def time_slot(rows: DataFrame, key: str = "employee_id", ts: str = "ts", busy: list | None = None) -> Column:
    """Bucket of the ordered scans: the minute of a row of a busy key, and one for all rows of any other.

    A minute bounds what one account can put into a task.  Rows without a time come first.  The slot is
    never null, so joins on it add no filter that would keep Spark from reusing a shuffle.  ``busy`` is the
    result of ``busy_keys``, if the caller has it.
    """
    minute = F.coalesce(F.floor(epoch_seconds(F.col(ts)) / 60), F.lit(-(1 << 62)))
    busy = busy_keys(rows, key) if busy is None else busy
    return F.when(F.col(key).isin(busy), minute).otherwise(F.lit(0).cast("long")) if busy else F.lit(0).cast("long")


@dataclass(frozen=True)
class Carry:
    """One scanned value.

    kind ``"last"``: the last non-null ``value`` of rows strictly before this row.
    kind ``"max"``:  the greatest ``value`` of rows strictly before this row.
    kind ``"sum"``:  the running sum of ``value`` up to and including this row.
    """

    name: str
    value: Column
    kind: str = "last"


def scan(
    df: DataFrame,
    key: str,
    bucket: Column | str,
    order: list[str],
    carries: list[Carry],
    initial: DataFrame | None = None,
) -> DataFrame:
    """Add one column per ``Carry`` computed over each key's rows in ``order``.

    ``initial`` has columns ``key`` and one column per carry name; its values act
    as if they came before every row of the key.  Pass ``bucket`` as the name of
    an existing column to keep the rows' current (key, bucket) partitioning
    across several scans; a Column expression is added as a temporary column.
    """
    if isinstance(bucket, str):
        b = bucket
        staged = df
    else:
        b = "_scan_bucket"
        staged = df.withColumn(b, bucket)
    staged = staged.withColumns({f"_v_{c.name}": c.value for c in carries})

    w = Window.partitionBy(key, b).orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    position = F.struct(*[F.col(o) for o in order])
    summary_aggs = []
    for c in carries:
        v = F.col(f"_v_{c.name}")
        if c.kind == "last":
            summary_aggs.append(F.max_by(v, F.when(v.isNotNull(), position)).alias(f"_v_{c.name}"))
        elif c.kind == "max":
            summary_aggs.append(F.max(v).alias(f"_v_{c.name}"))
        elif c.kind == "sum":
            summary_aggs.append(F.sum(v).alias(f"_v_{c.name}"))
        else:
            raise ValueError(f"unknown carry kind {c.kind!r}")
    summary = staged.groupBy(key, b).agg(*summary_aggs).withColumn("_initial", F.lit(False))
    if initial is not None:
        first = initial.select(
            F.col(key),
            F.lit(None).cast(summary.schema[b].dataType).alias(b),
            *[F.col(c.name).cast(summary.schema[f"_v_{c.name}"].dataType).alias(f"_v_{c.name}") for c in carries],
            F.lit(True).alias("_initial"),
        )
        summary = summary.unionByName(first)

    wk = Window.partitionBy(key).orderBy(F.col("_initial").desc(), F.col(b).asc_nulls_first())
    earlier = wk.rowsBetween(Window.unboundedPreceding, -1)
    seed_cols = []
    for c in carries:
        v = F.col(f"_v_{c.name}")
        if c.kind == "last":
            seed_cols.append(F.last(v, ignorenulls=True).over(earlier).alias(f"_s_{c.name}"))
        elif c.kind == "max":
            seed_cols.append(F.max(v).over(earlier).alias(f"_s_{c.name}"))
        else:
            seed_cols.append(F.sum(v).over(earlier).alias(f"_s_{c.name}"))
    seeds = summary.select(F.col(key), F.col(b), F.col("_initial"), *seed_cols).where(~F.col("_initial"))

    out = staged.join(seeds.drop("_initial"), [key, b], "left")
    results = {}
    for c in carries:
        v = F.col(f"_v_{c.name}")
        s = F.col(f"_s_{c.name}")
        if c.kind == "last":
            results[c.name] = F.coalesce(F.last(v, ignorenulls=True).over(before), s)
        elif c.kind == "max":
            results[c.name] = F.greatest(F.max(v).over(before), s)
        else:
            results[c.name] = F.coalesce(F.sum(v).over(upto), F.lit(0)) + F.coalesce(s, F.lit(0))
    out = out.withColumns(results)
    temporary = [] if isinstance(bucket, str) else [b]
    return out.drop(*temporary, *[f"_v_{c.name}" for c in carries], *[f"_s_{c.name}" for c in carries])
