"""Attaching a one-row table to every row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_single_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of ``one_row`` to every row of ``df``.

    ``one_row`` must be a global aggregate (exactly one row by construction), so
    broadcasting it is bounded whatever the data size and no row is multiplied.
    """
    return df.crossJoin(F.broadcast(one_row))
