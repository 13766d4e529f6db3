"""Layer refreshes over a :class:`~percurso.sources.store.TableStore`.

Every table is replaced by a single commit, so a failed job leaves the previous version
readable, never an empty or half-written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from percurso.frames import literal_frame
from percurso.plans import gold, silver
from percurso.plans.ingest import ingest_delivery
from percurso.schemas import GOLD_TABLES, SILVER_OF_RAW
from percurso.sources.store import TableStore

SILVER_JOBS = (
    ("raw_viagem", silver.silver_trips),
    ("raw_pagamento", silver.silver_payments),
    ("raw_trecho", silver.silver_legs),
    ("raw_passagem", silver.silver_tickets),
)


def silver_refresh(store: TableStore) -> DataFrame:
    """Rebuild the four silver tables in order; skip entities whose raw table is absent.

    An error in one job stops the remaining ones (the exception propagates); tables
    already replaced keep their new rows and the others their old ones.
    """
    rows = []
    for raw_table, build in SILVER_JOBS:
        if not store.exists(raw_table):
            continue
        target = SILVER_OF_RAW[raw_table]
        rows.append((target, store.replace(target, build(store.read(raw_table)))))
    return literal_frame(store.spark, rows, "tabela string, linhas bigint")


def gold_tables(trips: DataFrame, legs: DataFrame, payments: DataFrame) -> dict[str, DataFrame]:
    """The gold answers keyed by gold table name (the top-spending agency comes later)."""
    return {
        GOLD_TABLES["gold_top5_agencies"]: gold.top5_agencies(trips),
        GOLD_TABLES["gold_top3_destinations"]: gold.top3_destinations(trips, legs),
        GOLD_TABLES["gold_longest_trip"]: gold.longest_trip(trips),
        GOLD_TABLES["gold_top_payment_type"]: gold.top_payment_type(payments),
        GOLD_TABLES["gold_top_transport_mode"]: gold.top_transport_mode(legs),
        GOLD_TABLES["gold_top_destination_state"]: gold.top_destination_state(legs),
    }


def gold_refresh(store: TableStore) -> DataFrame:
    """Replace the seven gold tables from the stored silver tables.

    The top-spending agency is the first row of the stored top five, so the agency
    aggregate runs once.
    """
    trips = store.read("silver_viagem")
    legs = store.read("silver_trecho")
    payments = store.read("silver_pagamento")
    rows = []
    for table, df in gold_tables(trips, legs, payments).items():
        rows.append((table, store.replace(table, df)))
    top = store.read(GOLD_TABLES["gold_top5_agencies"])
    spending = gold.top_k(top, "custo_total", "nome_orgao_superior", 1).select(
        "nome_orgao_superior", F.col("custo_total").alias("total_pago"))
    table = GOLD_TABLES["gold_top_spending_agency"]
    rows.append((table, store.replace(table, spending)))
    return literal_frame(store.spark, rows, "tabela string, linhas bigint")


# Gold table, its group column and its measure, for the long form of all gold rows.
GOLD_LONG_FORM = (
    ("gold_top5_orgaos", "nome_orgao_superior", "custo_total"),
    ("gold_top3_destinos", "destino", "custo_medio"),
    ("gold_maior_viagem", "id_viagem", "valor_total"),
    ("gold_tipo_pagamento", "tipo_pagamento", "valor_medio"),
    ("gold_meio_transporte", "meio_transporte", "quantidade"),
    ("gold_uf_destino", "uf_destino", "quantidade"),
    ("gold_orgao_maior_gasto", "nome_orgao_superior", "total_pago"),
)


def gold_long_form(store: TableStore) -> DataFrame:
    """Every gold row as (tabela, posicao, chave, valor), ranked in each query's order."""
    from pyspark.sql import Window
    parts = []
    for table, key, measure in GOLD_LONG_FORM:
        df = store.read(table)
        order = (F.col("duracao_dias").desc(), F.col(key).asc_nulls_last()) if table == "gold_maior_viagem" \
            else (F.col(measure).desc(), F.col(key).asc_nulls_last())
        # Gold tables hold at most five rows, so one window over each is bounded.
        ranked = df.withColumn("posicao", F.row_number().over(Window.orderBy(*order)).cast("int"))
        parts.append(ranked.select(F.lit(table).alias("tabela"), "posicao", F.col(key).alias("chave"),
                                   F.col(measure).cast("decimal(38,2)").alias("valor")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_to_gold(store: TableStore, lines: DataFrame) -> DataFrame:
    """Load a delivery into raw, rebuild silver, rebuild gold; returns the gold rows.

    The per-file load status is kept as the table ``ingest_status``.
    """
    status = ingest_delivery(store, lines)
    store.replace("ingest_status", status)
    silver_refresh(store)
    gold_refresh(store)
    return gold_long_form(store)


def trips_by_start_year(store: TableStore, trips: DataFrame, table: str = "silver_viagem_por_ano") -> DataFrame:
    """Write trips partitioned by start year (``ano``); returns rows per partition."""
    by_year = trips.withColumn("ano", F.year("data_inicio").cast("int"))
    store.replace(table, by_year, partition_by=["ano"])
    return store.read(table).groupBy("ano").agg(F.count(F.lit(1)).alias("linhas"))
