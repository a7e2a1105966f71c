"""Sinks: snapshots, appended batches and CSV files, always into new folders.

Parquet has no in-place update, so every changed table is published as a new
snapshot folder and never written over its input.  Spark's commit protocol makes
each folder appear whole (its ``_SUCCESS`` marker is written last).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").parquet(path)
    return path


def write_table_partitioned(df: DataFrame, path: str, column: str) -> str:
    """New table folder with one sub-folder per value of ``column``."""
    df.write.mode("errorifexists").partitionBy(column).parquet(path)
    return path


def write_replace(df: DataFrame, path: str, partition_by: str | None = None) -> str:
    """Idempotent write of one batch: a retried batch replaces its own folder."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return path


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """CSV folder of part files, each with a header line; fields are quoted where needed.

    ``partition_by`` names columns whose values get folders of their own.
    """
    (
        df.write.mode("errorifexists")
        .partitionBy(*partition_by)
        .option("header", True)
        .option("quoteAll", False)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_csv_strings(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV written by ``write_csv`` back as strings, renaming the header labels."""
    from pyspark.sql.types import StringType, StructField, StructType

    schema = StructType([StructField(c, StringType()) for c in columns])
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("enforceSchema", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(schema)
        .csv(path)
    )
