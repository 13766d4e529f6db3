"""Keeping the first row of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One whole row per key: the row that sorts first by ``order``.

    ``row_number() == 1`` plans as a partial ``WindowGroupLimit`` before the shuffle, so a
    key held by many rows is cut to one row per input split before it moves.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def drop_stored_keys(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Rows of ``batch`` whose ``key`` is not in ``stored``.

    The stored keys are first cut to those the batch holds (a semi-join whose small side,
    the batch keys, adaptive execution can broadcast by its measured size), so a small
    batch never shuffles the whole stored table; large batches fall back to shuffle joins.
    """
    batch_keys = batch.select(key).distinct()
    hits = stored.select(key).join(batch_keys, key, "left_semi")
    return batch.join(hits, key, "left_anti")
