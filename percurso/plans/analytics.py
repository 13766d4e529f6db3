"""Analytics over the cleaned and raw tables: joins, profiles and load history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from percurso.functions.keys import coerce_key
from percurso.operators.joins import salted_join
from percurso.operators.ranking import top_k
from percurso.plans.gold import MONEY
from percurso.plans.silver import first_trip_rows, trip_candidates
from percurso.schemas import KEY, LOAD_COLUMNS, RAW_COLUMNS


def monthly_agency_cost(trips: DataFrame) -> DataFrame:
    """Trips and total cost per agency and start month (null month is its own group)."""
    return trips.groupBy("nome_orgao_superior", F.trunc("data_inicio", "month").alias("mes")).agg(
        F.count(F.lit(1)).alias("viagens"),
        F.sum("valor_total").cast(MONEY).alias("custo_total"))


def trip_leg_join(trips: DataFrame, legs: DataFrame, *, share_per_task: float | None = None) -> DataFrame:
    """Every (trip, leg) pair whose coerced trip key equals the leg's key.

    ``legs`` must carry ``ordem_carga``. Keys held by many legs (the placeholder ``-1``
    holds about a tenth) are split across tasks by :func:`salted_join`, with the few trip
    rows of such a key copied to each split.
    """
    trip_side = (trips.select(coerce_key(F.col("id_viagem")).alias("_k"),
                              F.col("id_viagem").alias("_trip"), "valor_total")
                 .filter(F.col("_k").isNotNull()))
    leg_side = legs.select(F.col("id_viagem").alias("_k"), "ordem_carga", "destino",
                           "uf_destino", "meio_transporte")
    pairs = salted_join(leg_side, trip_side, "_k", spread=["ordem_carga"],
                        share_per_task=share_per_task)
    return pairs.select(F.col("_trip").alias("id_viagem"), "ordem_carga", "destino", "uf_destino",
                        "meio_transporte", "valor_total")


def destination_cost_shares(trips: DataFrame, legs: DataFrame) -> DataFrame:
    """Trips per destination city and its share of their cost, in whole cents.

    A trip's cost is split equally over its distinct cities; the cents left over go one each to the
    first ones by name, null last. A trip without legs has null as its only city. So the shares
    add up to what all trips cost. Legs are reduced to one row per trip key and city first.
    """
    cities = legs.select(F.col("id_viagem").alias("_k"), "destino").distinct()
    of_trip = Window.partitionBy("_k")
    placed = cities.select("_k", "destino", F.count(F.lit(1)).over(of_trip).alias("_n"),
                           F.row_number().over(of_trip.orderBy(F.col("destino").asc_nulls_last())).alias("_nth"))
    shares = (trips.select(coerce_key(F.col("id_viagem")).alias("_k"), (F.col("valor_total") * 100).cast("decimal(22,0)").alias("_cents"))
              .join(placed, "_k", "left")
              .select("destino", F.expr("_cents DIV coalesce(_n, 1) + int(coalesce(_nth, 1) <= _cents % coalesce(_n, 1))")
                      .cast("decimal(22,0)").alias("_share")))
    return shares.groupBy("destino").agg(F.count(F.lit(1)).alias("viagens"),
                                         (F.sum("_share") / 100).cast(MONEY).alias("custo"))


def leg_key_skew_profile(legs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` trip keys with the most legs and their share of all legs."""
    total = legs.agg(F.count(F.lit(1))).scalar()
    counts = legs.groupBy("id_viagem").agg(F.count(F.lit(1)).alias("quantidade"))
    top = top_k(counts, "quantidade", "id_viagem", k)
    return top.select("id_viagem", "quantidade", (F.col("quantidade") / total).cast("double").alias("fracao"))


def trip_key_collisions(trips: DataFrame) -> DataFrame:
    """Numbers that two or more distinct trip key texts coerce to (``007`` and ``7``)."""
    keyed = trips.select(coerce_key(F.col("id_viagem")).alias("numero"), "id_viagem").filter(
        F.col("numero").isNotNull())
    grouped = keyed.groupBy("numero").agg(F.array_sort(F.collect_set("id_viagem")).alias("chaves"))
    return (grouped.withColumn("quantidade", F.size("chaves").cast("int"))
            .filter(F.col("quantidade") >= 2))


def data_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in LOAD_COLUMNS]


def reloaded_rows(raw: DataFrame, table: str) -> DataFrame:
    """Per load file: rows repeating an earlier-loaded row in every data column.

    Each group of identical data rows keeps its first-loaded row; every other row is a
    reload. Counted as (rows of the file) - (first rows the file holds), so only
    per-group minima move through the shuffle and no join back to the rows is needed.
    """
    groups = raw.groupBy(*data_columns(raw)).agg(
        F.min_by("arquivo", "ordem_carga").alias("arquivo"))
    firsts = groups.groupBy("arquivo").agg(F.count(F.lit(1)).alias("_firsts"))
    per_file = raw.groupBy("arquivo").agg(F.count(F.lit(1)).alias("linhas"))
    return (per_file.join(firsts, "arquivo", "left")
            .select(F.lit(table).alias("tabela"), "arquivo",
                    (F.col("linhas") - F.coalesce(F.col("_firsts"), F.lit(0))).alias("recargas"),
                    "linhas")
            .filter(F.col("recargas") > 0))


def ignored_trip_corrections(raw: DataFrame, *, share_per_task: float | None = None) -> DataFrame:
    """Later trip rows of a key that differ from its kept first row, with the differing columns."""
    cols = sorted(c for c in RAW_COLUMNS["raw_viagem"] if c != KEY and c in raw.columns)
    rows = trip_candidates(raw).select("ordem_carga", KEY, *cols)
    kept = first_trip_rows(raw).select(
        KEY, F.col("ordem_carga").alias("ordem_mantida"), *[F.col(c).alias(f"_kept_{c}") for c in cols])
    paired = salted_join(rows, kept, KEY, spread=["ordem_carga"], share_per_task=share_per_task)
    differing = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_kept_{c}")), F.lit(c)) for c in cols]))
    return (paired.filter(F.col("ordem_carga") != F.col("ordem_mantida"))
            .select("ordem_carga", F.col(KEY).alias("id_viagem"), "ordem_mantida",
                    differing.alias("colunas"))
            .filter(F.size("colunas") > 0))


def load_audit(raw: DataFrame, table: str) -> DataFrame:
    """Rows, first load time and ordinal range per load file of one raw table."""
    return raw.groupBy("arquivo").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.min("carga_ts").alias("carga_ts"),
        F.min("ordem_carga").alias("primeira_ordem"),
        F.max("ordem_carga").alias("ultima_ordem"),
    ).select(F.lit(table).alias("tabela"), "arquivo", "linhas", "carga_ts", "primeira_ordem", "ultima_ordem")
