"""Steps shared by the corpus operators: written intermediate tables and text columns."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise.session import run_dir


def staged(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` into the shared run folder and return the written table.

    Later steps read it any number of times without recomputing it, and a lost
    executor costs only the tasks it was running.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces of at most ``rows`` rows, so that a task holds few texts and results at a time."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def filled(column: str) -> Column:
    """A text column in which null counts as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, limit: int) -> DataFrame:
    """About ``limit`` labelled documents at most, as ``text`` and the columns of ``labels`` besides its id.

    ``labels`` has ``id_col`` first. All of them are taken when there are fewer. The sample depends
    only on the ids, and the labels taken are few enough to send to every executor.
    """
    total = labels.count()
    share = F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < int((1 << 30) * min(1.0, limit / max(total, 1)))
    rated = labels.where(share).withColumnRenamed(id_col, "_rated_id")
    texts = docs.select(F.col(id_col).alias("_id"), filled(text_col).alias("text"))
    return texts.join(F.broadcast(rated), F.col("_id") == F.col("_rated_id")).drop("_id", "_rated_id")
