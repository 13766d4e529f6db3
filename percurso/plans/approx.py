"""Approximate answers with bounded error, from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation: 1% keeps estimates well inside 5%.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy, far inside 1% of n.
QUANTILE_ACCURACY = 10_000


def distinct_travellers(trips: DataFrame) -> DataFrame:
    """Estimated distinct traveller names per agency (exact text; nulls not counted)."""
    return trips.groupBy("nome_orgao_superior").agg(
        F.approx_count_distinct("nome_viajante", rsd=DISTINCT_RSD).cast("double").alias("viajantes"))


def trip_cost_quantiles(trips: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of trip cost per agency.

    Each value is a trip cost that occurs in the agency, at a rank within ``n /
    QUANTILE_ACCURACY`` of the target rank.
    """
    q = F.percentile_approx("valor_total", [0.5, 0.9], QUANTILE_ACCURACY)
    return (trips.groupBy("nome_orgao_superior").agg(q.alias("_q"))
            .select("nome_orgao_superior", F.col("_q")[0].cast("decimal(20,2)").alias("mediana"),
                    F.col("_q")[1].cast("decimal(20,2)").alias("p90")))


def top_destinations(legs: DataFrame, share: float = 0.01) -> DataFrame:
    """Destination cities receiving at least ``share`` of all legs, with their leg counts.

    Counting per city is a partial aggregate whose output is one row per city, so the
    count is exact and as cheap as a sketch; the total is a scalar subquery of the plan.
    """
    counts = legs.filter(F.col("destino").isNotNull()).groupBy("destino").agg(
        F.count(F.lit(1)).alias("quantidade"))
    total = legs.agg(F.count(F.lit(1))).scalar()
    return (counts.filter(F.col("quantidade") >= total * F.lit(share))
            .select("destino", F.col("quantidade").cast("double").alias("quantidade")))
