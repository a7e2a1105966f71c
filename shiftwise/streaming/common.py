"""Shared plumbing of the streams: sources, published changes and the run loop."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftwise.session import committed, mark_complete, path_exists
from shiftwise.sources.schemas import schema
from shiftwise.sources.tables import change_path, finished_changes


def file_stream(spark: SparkSession, folder: str, name: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of input ``name`` landing in ``folder``.

    ``glob`` selects the files (default ``<name>.parquet``, which also suits a
    folder holding one file per table).
    """
    reader = spark.readStream.schema(schema(name)).option("pathGlobFilter", glob or f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def changes_before(spark: SparkSession, out: str, number: int | None = None) -> dict[int, str]:
    """Folders of a stream's finished changes by their number, optionally only those before ``number``."""
    found = {int(path.rsplit("=", 1)[1]): path for path in finished_changes(spark, out)}
    return {n: path for n, path in found.items() if number is None or n < number}


def read_changes(
    spark: SparkSession, out: str, columns: StructType, *parts: str, before: int | None = None, since: int = 0
) -> DataFrame:
    """The tables ``parts`` of a stream's finished changes as one, optionally only of changes from one up to another."""
    changes = [path for n, path in changes_before(spark, out, before).items() if n >= since]
    paths = [path for change in changes for part in parts if path_exists(spark, path := f"{change}/{part}")]
    return spark.read.schema(columns).parquet(*paths) if paths else spark.createDataFrame([], columns)


def unseen(batch: DataFrame, written: DataFrame, key: str = "id") -> DataFrame:
    """Rows of ``batch`` whose ``key`` is not among those ``written`` before.

    Keys grow with arrival, so the batch's range of keys skips most written files by their statistics.
    """
    low, high = batch.agg(F.min(key), F.max(key)).first()
    return batch if low is None else batch.join(written.where(F.col(key).between(low, high)).select(key), key, "left_anti")


def publishing(spark: SparkSession, out: str, write: Callable[[DataFrame, int, str], None]) -> Callable[[DataFrame, int], None]:
    """Handler that lets ``write`` put each micro-batch into a numbered change, which then counts as a whole.

    A micro-batch that comes again after a crash is skipped if its change was finished and replaces it otherwise.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        change = change_path(out, epoch)
        if not committed(spark, change):
            write(batch, epoch, change)
            mark_complete(spark, change)

    return handle


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  name: str | None = None) -> None:
    """Process everything available now, micro-batch by micro-batch, then stop.

    Restarting with the same ``checkpoint`` continues after the last committed epoch.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
