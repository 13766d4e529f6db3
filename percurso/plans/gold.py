"""Silver -> gold: the ranked answers about agencies, destinations, payments and legs.

Every per-group measure is built with a partial (map-side) aggregate before its shuffle.
Rankings use :func:`percurso.operators.ranking.exact_rank`; the top-k answers use an
ordered limit, so no query funnels data rows through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from percurso.functions.keys import coerce_key
from percurso.functions.text import fold_case_and_accents
from percurso.operators.ranking import exact_rank, half_up_mean, top_k

MONEY = "decimal(38,2)"


def agency_totals(trips: DataFrame) -> DataFrame:
    """Per exact agency text: ``custo_total`` (sum of ``valor_total``) and ``viagens``."""
    return trips.groupBy("nome_orgao_superior").agg(
        F.sum("valor_total").cast(MONEY).alias("custo_total"),
        F.count(F.lit(1)).alias("viagens"))


def agency_cost_ranking(trips: DataFrame) -> DataFrame:
    return exact_rank(agency_totals(trips), ["custo_total"])


def top5_agencies(trips: DataFrame, k: int = 5) -> DataFrame:
    return top_k(agency_totals(trips), "custo_total", "nome_orgao_superior", k).select(
        "nome_orgao_superior", "custo_total")


def top_spending_agency(trips: DataFrame) -> DataFrame:
    """The first row of the agency top five, with the measure named ``total_pago``."""
    return top5_agencies(trips, 1).select(
        "nome_orgao_superior", F.col("custo_total").alias("total_pago"))


def top5_agencies_folded(trips: DataFrame, k: int = 5) -> DataFrame:
    """Top agencies when names equal up to case and accents form one agency.

    Each group is labelled by its smallest member text; white space still matters.
    """
    groups = trips.groupBy(fold_case_and_accents("nome_orgao_superior").alias("_folded")).agg(
        F.min("nome_orgao_superior").alias("nome_orgao_superior"),
        F.sum("valor_total").cast(MONEY).alias("custo_total"))
    return top_k(groups, "custo_total", "nome_orgao_superior", k).select(
        "nome_orgao_superior", "custo_total")


def trip_keys(trips: DataFrame, *cols: str) -> DataFrame:
    """Trips with their key coerced to a number (``_k``); keys that do not coerce drop."""
    return (trips.select(coerce_key(F.col("id_viagem")).alias("_k"), *cols)
            .filter(F.col("_k").isNotNull()))


def destination_means(trips: DataFrame, legs: DataFrame) -> DataFrame:
    """Mean trip cost per destination city over (trip, leg) pairs, with the pair count.

    Legs are first counted per (trip key, city), so a key held by many legs enters the
    join as one row per city. A trip with two legs to a city counts twice there, and its
    whole cost goes to each of its cities.
    """
    per_key_city = legs.groupBy(F.col("id_viagem").alias("_k"), "destino").agg(
        F.count(F.lit(1)).alias("_legs"))
    pairs = per_key_city.join(trip_keys(trips, "valor_total"), "_k")
    sums = pairs.groupBy("destino").agg(
        F.sum(F.col("valor_total") * F.col("_legs")).cast(MONEY).alias("_total"),
        F.sum("_legs").alias("pares"))
    return sums.select("destino", half_up_mean("_total", "pares").alias("custo_medio"), "pares")


def destination_cost_ranking(trips: DataFrame, legs: DataFrame) -> DataFrame:
    return exact_rank(destination_means(trips, legs), ["custo_medio"]).select(
        "destino", "custo_medio", "pares", "posicao")


def top3_destinations(trips: DataFrame, legs: DataFrame, k: int = 3) -> DataFrame:
    return top_k(destination_means(trips, legs), "custo_medio", "destino", k).select(
        "destino", "custo_medio")


def longest_trip(trips: DataFrame) -> DataFrame:
    """The trip with the largest duration; ties by the smallest key text."""
    return (trips.select("id_viagem", "nome_viajante", "nome_orgao_superior", "duracao_dias", "valor_total")
            .orderBy(F.col("duracao_dias").desc_nulls_last(), F.col("id_viagem").asc_nulls_last())
            .limit(1))


def payment_type_stats(payments: DataFrame) -> DataFrame:
    """Per payment type (null a group): count, total and half-up cents mean."""
    sums = payments.groupBy("tipo_pagamento").agg(
        F.count(F.lit(1)).alias("pagamentos"),
        F.sum("valor").cast(MONEY).alias("valor_total"))
    return sums.withColumn("valor_medio", half_up_mean("valor_total", "pagamentos"))


def payment_type_means(payments: DataFrame) -> DataFrame:
    return exact_rank(payment_type_stats(payments), ["valor_medio"]).select(
        "tipo_pagamento", "pagamentos", "valor_total", "valor_medio", "posicao")


def top_payment_type(payments: DataFrame) -> DataFrame:
    return top_k(payment_type_stats(payments), "valor_medio", "tipo_pagamento", 1).select(
        "tipo_pagamento", "valor_medio")


def leg_counts(legs: DataFrame, column: str) -> DataFrame:
    """Legs per value of ``column`` as exact text; null is a group."""
    return legs.groupBy(column).agg(F.count(F.lit(1)).alias("quantidade"))


def transport_mode_counts(legs: DataFrame) -> DataFrame:
    return exact_rank(leg_counts(legs, "meio_transporte"), ["quantidade"])


def destination_state_counts(legs: DataFrame) -> DataFrame:
    return exact_rank(leg_counts(legs, "uf_destino"), ["quantidade"])


def top_transport_mode(legs: DataFrame) -> DataFrame:
    return top_k(leg_counts(legs, "meio_transporte"), "quantidade", "meio_transporte", 1)


def top_destination_state(legs: DataFrame) -> DataFrame:
    return top_k(leg_counts(legs, "uf_destino"), "quantidade", "uf_destino", 1)


def payments_per_key(payments: DataFrame) -> DataFrame:
    """Payment total and count per numeric trip key (one row per key)."""
    return payments.groupBy(F.col("id_viagem").alias("_k")).agg(
        F.sum("valor").cast(MONEY).alias("_pago"), F.count(F.lit(1)).alias("_n"))


def agency_paid_ranking(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Agencies ranked by the payments recorded against their trips.

    A payment belongs to every trip whose coerced key equals its key (trips 007 and 7
    both get it); payments of no trip are left out.
    """
    pairs = trip_keys(trips, "nome_orgao_superior").join(payments_per_key(payments), "_k")
    sums = pairs.groupBy("nome_orgao_superior").agg(
        F.sum("_pago").cast(MONEY).alias("total_pago"),
        F.sum("_n").alias("pagamentos"))
    return exact_rank(sums, ["total_pago"])


def trip_payment_reconciliation(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Each trip's declared total beside the payments recorded for its key."""
    keyed = trips.select("id_viagem", "valor_total", coerce_key(F.col("id_viagem")).alias("_k"))
    joined = keyed.join(payments_per_key(payments), "_k", "left")
    pago = F.coalesce(F.col("_pago"), F.lit(0).cast(MONEY))
    return joined.select(
        "id_viagem", "valor_total", pago.alias("pago"),
        F.coalesce(F.col("_n"), F.lit(0)).alias("pagamentos"),
        (F.col("valor_total") - pago).cast(MONEY).alias("diferenca"))


def agency_refund_share(trips: DataFrame) -> DataFrame:
    """Per agency: refunds (``valor_devolucao``), total cost and the refund share of the cost.

    The trip total adds the refund, so the share says how much of an agency's reported
    cost is money returned; ``parcela_devolucao`` is null for an agency with no cost.
    """
    sums = trips.groupBy("nome_orgao_superior").agg(
        F.sum("valor_devolucao").cast(MONEY).alias("devolucao_total"),
        F.sum("valor_total").cast(MONEY).alias("custo_total"),
        F.count(F.lit(1)).alias("viagens"))
    share = F.when(F.col("custo_total") > 0, (F.col("devolucao_total") / F.col("custo_total")).cast("double"))
    return sums.withColumn("parcela_devolucao", share)


def payment_coverage(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Per agency: trips, trips with at least one payment on their key, and the share."""
    paid_keys = payments.select(F.col("id_viagem").alias("_k")).distinct().withColumn("_paid", F.lit(1))
    keyed = trips.select("nome_orgao_superior", coerce_key(F.col("id_viagem")).alias("_k"))
    flagged = keyed.join(paid_keys, "_k", "left")
    sums = flagged.groupBy("nome_orgao_superior").agg(
        F.count(F.lit(1)).alias("viagens"),
        F.count("_paid").alias("viagens_pagas"))
    return sums.withColumn("cobertura", (F.col("viagens_pagas") / F.col("viagens")).cast("double"))
