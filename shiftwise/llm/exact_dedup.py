"""Exact deduplication of texts by content hash with a comparison of the texts themselves."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.tables import filled, staged


def duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """Say for every row which row of its group of equal texts stays.

    Rows are grouped by a 128-bit content hash together with the text, so two texts
    that share a hash are still told apart by their bytes. Equal texts collapse inside
    each map task, and only hashes meet the rows again: a group holding a third of the
    table never gathers in one task.

    Returns id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. A null text is the
    empty text. ``keep`` picks the smallest or largest id. Rows that repeat an id and its text
    count as rows of the group and share one decision. A null id is never the one to stay unless
    its whole group has none.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    pick = F.min if keep == "smallest" else F.max
    texts = docs.select(F.col(id_col).alias("id"), filled(text_col).alias("text"))
    hashed = texts.withColumn("hash", content_hash(F.col("text")))
    groups = staged(
        hashed.groupBy("hash", "text")
        .agg(pick("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"),
        "duplicate-groups",
    )
    rows = hashed.select("id", "hash", F.sha2("text", 256).alias("text_sha256"))
    found = rows.join(groups, ["hash", "text_sha256"], "left")
    stays = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(id_col),
        stays.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(stays).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """Keep one row of each group of equal texts, with all its columns.

    It is the row with the smallest (or largest) id; one without an id stays only if no other has one. Of rows
    that repeat both id and text any one stays. Rows that share an id but not the text are told apart. A null
    text equals the empty one.
    """
    others = [c for c in docs.columns if c != text_col]
    row = F.struct(F.col(text_col).isNull().alias("missing"), F.struct(*others).alias("rest"))
    order = F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"))
    pick, order = (F.min_by, order) if keep == "smallest" else (F.max_by, F.struct(id_col))
    rows = docs.select(filled(text_col).alias("text"), row.alias("row"), order.alias("order"))
    kept = rows.groupBy(F.md5("text").alias("hash"), "text").agg(pick("row", "order").alias("row"))
    text = F.when(~F.col("row.missing"), F.col("text"))
    return kept.select(*((text if c == text_col else F.col("row")["rest"][c]).alias(c) for c in docs.columns))
