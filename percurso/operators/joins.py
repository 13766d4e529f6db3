"""Equi-joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from percurso.config import shuffle_partitions


def _as_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def hot_keys(df: DataFrame, keys: str | Sequence[str], *, share_per_task: float | None = None,
             total: int | None = None) -> DataFrame:
    """Keys holding more rows than one task's fair share, with how many ways to split each.

    The threshold is ``total / (4 * shuffle partitions)`` rows unless ``share_per_task``
    gives the fraction directly, so the table has at most ``1 / share`` rows whatever the
    data size: it is safe to broadcast. Counting uses a partial aggregate, so a hot key
    is summed within each split before anything moves; the total is a scalar subquery of
    the same plan, not a separate action, unless the caller already knows it.
    """
    keys = _as_list(keys)
    spark = df.sparkSession
    share = share_per_task or 1.0 / (4 * shuffle_partitions(spark))
    total = df.agg(F.count(F.lit(1))).scalar() if total is None else F.lit(total)
    threshold = F.greatest(F.lit(1), F.floor(total * F.lit(share)))
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return (counts.filter(F.col("_rows") > threshold)
            .select(*keys, F.ceil(F.col("_rows") / threshold).cast("int").alias("_splits")))


def salted_join(big: DataFrame, small: DataFrame, keys: str | Sequence[str], *, how: str = "inner",
                spread: Sequence[str], hot: DataFrame | None = None,
                share_per_task: float | None = None) -> DataFrame:
    """Join ``big`` to ``small`` on ``keys``, splitting hot keys of ``big`` across tasks.

    ``small`` must hold few rows per key (it is copied once per split of a hot key).
    Each row of ``big`` with a hot key gets a split number from a hash of its ``spread``
    columns, so a retried task puts every row in the same split again; ``small`` rows of
    that key are copied to every split. Cold keys keep split 0 on both sides. The join is
    then a plain shuffle join on (keys, split). ``how`` may be inner, left, left_semi or
    left_anti: each ``big`` row meets exactly the ``small`` rows it would meet unsplit.
    Null keys never match, as in a plain equi-join.
    """
    keys = _as_list(keys)
    if hot is None:
        hot = hot_keys(big, keys, share_per_task=share_per_task)
    hot = F.broadcast(hot)
    big_salted = (big.join(hot, keys, "left")
                  .withColumn("_split", F.when(F.col("_splits").isNull(), F.lit(0))
                              .otherwise(F.pmod(F.xxhash64(*spread), F.col("_splits")).cast("int")))
                  .drop("_splits"))
    small_salted = (small.join(hot, keys, "left")
                    .withColumn("_split", F.explode(F.sequence(
                        F.lit(0), F.coalesce(F.col("_splits"), F.lit(1)) - 1)))
                    .drop("_splits"))
    return big_salted.join(small_salted, [*keys, "_split"], how).drop("_split")
