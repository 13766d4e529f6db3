"""Ticket prices: by how early they were bought, and month by month on the same routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from percurso.functions.dates import parse_date
from percurso.functions.keys import coerce_key
from percurso.operators.ranking import half_up_mean
from percurso.plans.silver import keyed_children, ticket_price

ROUTE = ["meio_de_transporte", "pais_origem_ida", "uf_origem_ida", "cidade_origem_ida", "pais_destino_ida",
         "uf_destino_ida", "cidade_destino_ida"]


def dated_tickets(raw: DataFrame) -> DataFrame:
    """Cleaned tickets with their route and purchase date (``data_compra``)."""
    return keyed_children(raw).select("id_viagem", *ROUTE, parse_date(F.col("data_da_emissao_compra")).alias("data_compra"),
                                      ticket_price(raw.columns).alias("valor_passagem"))


def price_by_advance(trips: DataFrame, tickets: DataFrame) -> DataFrame:
    """Tickets and their mean price by the days from purchase to the start of the trip (``antecedencia``).

    Tickets are added up per trip key and purchase date before they meet the trips, so a key with very
    many tickets has at most one row per date.
    """
    bought = tickets.groupBy("id_viagem", "data_compra").agg(F.count(F.lit(1)).alias("tickets"),
                                                             F.sum("valor_passagem").alias("paid"))
    starts = (trips.select(coerce_key(F.col("id_viagem")).alias("id_viagem"), "data_inicio").filter("id_viagem IS NOT NULL")
              .groupBy("id_viagem", "data_inicio").agg(F.count(F.lit(1)).alias("trips")))
    return (bought.join(starts, "id_viagem").groupBy(F.datediff("data_inicio", "data_compra").alias("antecedencia"))
            .agg(F.sum(F.col("tickets") * F.col("trips")).alias("passagens"), F.sum(F.col("paid") * F.col("trips")).alias("paid"))
            .select("antecedencia", "passagens", half_up_mean("paid", "passagens").alias("preco_medio")))


def price_index(tickets: DataFrame) -> DataFrame:
    """A chained index of ticket prices per purchase month, 100 in the first.

    Each month is compared with the one before on the routes that both have, weighted by the
    earlier month's tickets. So a shift towards dearer routes leaves the index as it is. Months
    without tickets are passed over, and a month without such routes keeps the index.
    """
    monthly = (tickets.filter("valor_passagem > 0 AND data_compra IS NOT NULL")
               .groupBy(F.trunc("data_compra", "month").alias("mes"), *ROUTE)
               .agg(F.count(F.lit(1)).alias("n"), F.sum("valor_passagem").cast("double").alias("paid")))
    by_month = Window.orderBy("mes")  # over one row per month
    months = monthly.select("mes").distinct().withColumn("previous", F.lag("mes").over(by_month))
    on_route = Window.partitionBy(*ROUTE).orderBy("mes")
    known = F.col("last") == F.col("previous")
    steps = (monthly.withColumns({"last": F.lag("mes").over(on_route), "last_n": F.lag("n").over(on_route),
                                  "last_paid": F.lag("paid").over(on_route)})
             .join(F.broadcast(months), "mes").groupBy("mes")
             .agg(F.sum("n").alias("passagens"), F.count_if(known).alias("rotas"),
                  (F.sum(F.when(known, F.col("paid") / F.col("n") * F.col("last_n")))
                   / F.sum(F.when(known, F.col("last_paid")))).alias("step")))
    return steps.select("mes", "passagens", "rotas",
                        (100 * F.product(F.coalesce("step", F.lit(1.0))).over(by_month)).alias("indice"))
