"""Typed scans of the tables a job reads.

Every table is one Parquet dataset ``<folder>/<name>.parquet`` (a file or a
folder of part files).  Reads declare the schema, so nothing is inferred and a
column projection or filter reaches the Parquet scan.

Jobs never write over their input: each puts its changes into a folder of its own.  A later
job reads them when it is given those folders before the original one, newest first.

A change may hold a table's new rows, rows that replace those with the same id, or the whole
table.  It counts once its ``_SUCCESS`` marker exists, so all of its tables appear together.
A job that goes on, such as a stream, numbers its changes in sub-folders of its folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.session import committed, matching, path_exists
from shiftwise.sources.schemas import DDL, DEFAULTS, schema


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def appended_path(folder: str, name: str) -> str:
    """Where a job keeps the rows that it appends to table ``name``."""
    return f"{folder.rstrip('/')}/{name}/outcome=accepted"


def replaced_path(folder: str, name: str) -> str:
    """Where a job keeps whole rows of table ``name`` that replace those with the same id.

    Besides the table's columns they have ``version``; of one folder's rows for an id the highest counts.
    """
    return f"{folder.rstrip('/')}/{name}/outcome=replaced"


def change_path(folder: str, number: int) -> str:
    """Folder of a numbered change of a job that makes several."""
    return f"{folder.rstrip('/')}/change={number:08d}"


def folder_list(folders: str | Sequence[str]) -> list[str]:
    return [folders] if isinstance(folders, str) else list(folders)


def finished_changes(spark: SparkSession, folder: str) -> list[str]:
    """The finished changes in a job's folder, oldest first: the folder itself or numbered ones in it."""
    if committed(spark, folder):
        return [folder.rstrip("/")]
    return [path.removesuffix("/_SUCCESS") for path in matching(spark, folder, "change=*/_SUCCESS")]


def load_table(spark: SparkSession, folders: str | Sequence[str], name: str) -> DataFrame:
    """Typed scan of table ``name`` with the changes made in ``folders``.

    All folders but the last hold changes, newest first. One without a finished change is an error, as
    its job has failed, is still at work or wrote elsewhere.
    """
    *changes, original = folder_list(folders)
    whole, appended, replaced = None, [], []
    for folder in changes:
        finished = finished_changes(spark, folder)
        if not finished:
            raise ValueError(f"{folder} holds no finished change")
        places = "" if finished == [folder.rstrip("/")] else "change=*/"
        wholes, added, anew = (
            {path.removesuffix(end) for path in matching(spark, folder, places + end.strip("/"))}
            for end in (table_path("", name), appended_path("", name), replaced_path("", name))
        )
        if not places:  # matching paths name their file system, the folder itself may not
            wholes, added, anew = (finished if found else [] for found in (wholes, added, anew))
        whole = max((c for c in finished if c in wholes), default=None)
        newer = [c for c in finished if whole is None or c >= whole]
        appended += [appended_path(c, name) for c in newer if c in added]
        replaced.append([replaced_path(c, name) for c in newer if c in anew])
        if whole:
            break
    base = table_path(whole or original, name)
    read = spark.read.schema(schema(name))
    if appended and not whole and not path_exists(spark, base):  # a table that began with a job's rows
        rows = read.parquet(*appended)
    else:
        rows = read.parquet(base, *appended)
    for paths in filter(None, reversed(replaced)):
        rows = _with_replaced(rows, spark.read.schema(schema(name).add("version", "long")).parquet(*paths))
    return rows


def _with_replaced(rows: DataFrame, newer: DataFrame) -> DataFrame:
    """``rows`` with those of ``newer``, which has far fewer rows, in place of the ones with the same id."""
    latest = newer.groupBy("id").agg(F.max_by(F.struct(*rows.columns), "version").alias("_newer"))
    return rows.join(latest, "id", "left").select(
        *(F.when(F.col("_newer").isNotNull(), F.col("_newer")[c]).otherwise(F.col(c)).alias(c) for c in rows.columns))


class Tables:
    """Lazy accessor: ``Tables(spark, folder).employees`` scans employees.parquet once per use.

    ``folders`` is a table folder, or folders of changes (newest first) followed by it.
    """

    def __init__(self, spark: SparkSession, folders: str | Sequence[str]):
        self.spark = spark
        self.folders = folders

    def __getattr__(self, name: str) -> DataFrame:
        if name not in DDL:
            raise AttributeError(name)
        return load_table(self.spark, self.folders, name)


def conform_schema(df: DataFrame, name: str) -> DataFrame:
    """Bring an older extract of table ``name`` up to the current schema.

    Columns the extract lacks get the schema's default (null where there is none);
    columns it has keep their values, nulls included, cast to the current type.
    """
    target = schema(name)
    defaults = DEFAULTS.get(name, {})
    present = set(df.columns)
    cols = []
    for field in target.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            default = defaults.get(field.name)
            cols.append(F.lit(default).cast(field.dataType).alias(field.name))
    return df.select(*cols)


# Column names of the operational database that differ from the table schemas here.
JDBC_RENAMES = {"attendance": {"timestamp": "ts"}, "audit_logs": {"timestamp": "ts"}}


def load_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict[str, str],
    num_partitions: int,
    lower_id: int,
    upper_id: int,
) -> DataFrame:
    """Typed, parallel read of table ``name`` from an operational SQL database.

    The read is split into ``num_partitions`` ranges of ``id`` between
    ``lower_id`` and ``upper_id`` (rows outside still arrive, in the edge
    partitions), renamed to this schema's column names and conformed to its
    types; columns the schema does not know (such as password hashes) are dropped.
    """
    raw = spark.read.jdbc(
        url,
        name,
        column="id",
        lowerBound=lower_id,
        upperBound=upper_id,
        numPartitions=num_partitions,
        properties=properties,
    )
    for old, new in JDBC_RENAMES.get(name, {}).items():
        if old in raw.columns:
            raw = raw.withColumnRenamed(old, new)
    known = {f.name for f in schema(name).fields}
    return conform_schema(raw.select(*[c for c in raw.columns if c in known]), name)
