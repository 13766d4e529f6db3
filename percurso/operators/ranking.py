"""Ranking: exact global positions without a single-partition window, and top-k."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from percurso.config import shuffle_partitions
from percurso.frames import stored


def _range_bounds(df: DataFrame, key: str, ranges: int) -> list[float]:
    """Bounds that cut ``key`` into about equal-sized ranges, from one aggregate pass."""
    probs = [i / ranges for i in range(1, ranges)] or [0.5]
    quantiles = df.agg(F.percentile_approx(key, probs, 10 * ranges).alias("q")).first()["q"] or []
    return sorted({b for b in quantiles if b is not None and math.isfinite(b)})


def exact_rank(df: DataFrame, order: Sequence[str], *, descending: bool = True,
               out: str = "posicao", out_type: str = "int", materialize: bool = True,
               buckets: int | None = None, bounds: list[float] | None = None) -> DataFrame:
    """Add ``out`` = 1 + number of rows that sort strictly before the row.

    Rows are ordered by the numeric column ``order[0]`` (descending by default), then by
    the remaining ``order`` columns. Ties on all order columns share a rank; with a unique
    order it is a gapless row number.

    The order is cut into value ranges (``percentile_approx`` bounds, applied with a
    ``Bucketizer``), each range is ranked in its own window partition, and each row adds
    the row count of all earlier ranges, a table of one row per range. So the work spreads
    over up to one task per shuffle partition, and equal values always share a range.
    A caller that already knows how the order key is spread can pass ``bounds``. With
    ``materialize``, the input is stored first, so the bounds pass and the ranking compute it
    once.
    """
    spark = df.sparkSession
    if materialize and bounds is None:
        df = stored(df, "to-rank")
    n = buckets or shuffle_partitions(spark)
    measure = F.col(order[0]).cast("double")
    sort_key = -measure if descending else measure
    keyed = df.withColumn("_rank_key", sort_key)
    if bounds is None:
        bounds = _range_bounds(keyed, "_rank_key", n)
    if bounds:
        splits = [-math.inf, *bounds, math.inf]
        bucketed = Bucketizer(splits=splits, inputCol="_rank_key", outputCol="_rank_bucket",
                              handleInvalid="keep").transform(keyed)
        bucketed = bucketed.withColumn("_rank_bucket", F.col("_rank_bucket").cast("int"))
    else:
        bucketed = keyed.withColumn("_rank_bucket", F.lit(0))

    first = F.col(order[0]).desc_nulls_last() if descending else F.col(order[0]).asc_nulls_last()
    rest = [F.col(c).asc_nulls_last() for c in order[1:]]
    local = F.rank().over(Window.partitionBy("_rank_bucket").orderBy(first, *rest))

    sizes = bucketed.groupBy("_rank_bucket").agg(F.count(F.lit(1)).alias("_rank_rows"))
    before = Window.orderBy("_rank_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_rank_bucket", F.coalesce(F.sum("_rank_rows").over(before), F.lit(0)).alias("_rank_offset"))

    ranked = bucketed.withColumn("_rank_local", local)
    ranked = ranked.join(F.broadcast(offsets), "_rank_bucket")
    return (ranked.withColumn(out, (F.col("_rank_offset") + F.col("_rank_local")).cast(out_type))
            .drop("_rank_key", "_rank_bucket", "_rank_local", "_rank_offset"))


def top_k(df: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ties by ``key`` ascending, null last.

    Plans as ``TakeOrderedAndProject``: each task keeps its own ``k`` best rows.
    """
    return df.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last()).limit(k)


def half_up_mean(total: str, count: str) -> Column:
    """``total / count`` rounded half-up to cents, exactly, for a non-negative total.

    Computed on whole cents with integer division, so no intermediate rounding of the
    quotient can move the last cent.
    """
    cents = f"CAST({total} * 100 AS DECIMAL(38,0))"
    quotient = f"(2 * {cents} + {count}) DIV (2 * {count})"
    return (F.expr(f"CAST({quotient} AS DECIMAL(38,0))") / F.lit(100)).cast("decimal(38,2)")
