"""Raw -> silver cleaning, one plan per entity.

Each function takes the raw DataFrame and returns the typed silver rows. Only the trip
plan shuffles (first-load deduplication); the child plans are narrow scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from percurso.functions.dates import duration_days, parse_date
from percurso.functions.keys import coerce_key
from percurso.functions.money import clean_money, drop_thousands_dots
from percurso.operators.dedup import keep_first
from percurso.schemas import KEY, TRIP_AMOUNTS, TRIP_RENAMES

TOTAL_TYPE = "decimal(20,2)"


def trip_candidates(raw: DataFrame) -> DataFrame:
    """Raw trip rows that trip cleaning considers: key and agency both present."""
    return raw.filter(F.col(KEY).isNotNull() & F.col("nome_do_orgao_superior").isNotNull())


def first_trip_rows(raw: DataFrame) -> DataFrame:
    """The first-loaded raw row of each exact trip key text (``007`` and ``7`` differ)."""
    return keep_first(trip_candidates(raw), [KEY], ["ordem_carga"])


def clean_trip_columns(rows: DataFrame, *, thousands: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename, parse dates, clean the four amounts and derive duration and total."""
    cols = list(keep)
    for raw_name, name in TRIP_RENAMES:
        c = F.col(raw_name)
        if name in ("data_inicio", "data_fim"):
            c = parse_date(c)
        elif name in TRIP_AMOUNTS:
            c = clean_money(drop_thousands_dots(c) if thousands else c)
        cols.append(c.alias(name))
    typed = rows.select(*cols)
    total = sum((F.col(a) for a in TRIP_AMOUNTS[1:]), F.col(TRIP_AMOUNTS[0]))
    return (typed
            .withColumn("duracao_dias", duration_days(F.col("data_inicio"), F.col("data_fim")))
            .withColumn("valor_total", total.cast(TOTAL_TYPE)))


def silver_trips(raw: DataFrame, *, thousands: bool = False, keep_load_order: bool = False) -> DataFrame:
    """One typed row per exact trip key: the first load of the key, cleaned.

    ``thousands`` opts in to reading ``1.234,56`` as 1234.56 instead of 0.
    ``keep_load_order`` keeps ``ordem_carga`` as the first column.
    """
    keep = ("ordem_carga",) if keep_load_order else ()
    return clean_trip_columns(first_trip_rows(raw), thousands=thousands, keep=keep)


def keyed_children(raw: DataFrame) -> DataFrame:
    """Child rows with a present trip key that coerces to a 64-bit integer, as ``id_viagem``."""
    return (raw.filter(F.col(KEY).isNotNull())
            .withColumn("id_viagem", coerce_key(F.col(KEY)))
            .filter(F.col("id_viagem").isNotNull()))


def _with_order(cols: list, keep_load_order: bool) -> list:
    return (["ordem_carga"] if keep_load_order else []) + cols


def available(raw: DataFrame, renames: list[tuple[str, str]]) -> list:
    """Renamed columns for the optional raw columns that are present, in order."""
    return [F.col(old).alias(new) for old, new in renames if old in raw.columns]


def silver_payments(raw: DataFrame, *, keep_load_order: bool = False) -> DataFrame:
    """Payments with a numeric key and a cleaned amount; no deduplication, orphans kept.

    The key and amount columns are required; the payment type is left out if absent.
    """
    rows = keyed_children(raw.filter(F.col("valor").isNotNull()))
    return rows.select(*_with_order([
        "id_viagem",
        *available(raw, [("tipo_de_pagamento", "tipo_pagamento")]),
        clean_money(F.col("valor")).alias("valor"),
    ], keep_load_order))


def silver_legs(raw: DataFrame, *, keep_load_order: bool = False) -> DataFrame:
    """Legs with a numeric key and their place and transport text unchanged.

    Place and transport columns absent from the raw table are left out.
    """
    optional = [("origem_cidade", "origem"), ("destino_cidade", "destino"), ("destino_uf", "uf_destino"),
                ("meio_de_transporte", "meio_transporte")]
    return keyed_children(raw).select(*_with_order(["id_viagem", *available(raw, optional)], keep_load_order))


def ticket_price_column(columns: list[str]) -> str | None:
    """The raw column holding the ticket price: ``valor_da_passagem`` or ``valor``."""
    present = [c for c in ("valor_da_passagem", "valor") if c in columns]
    if len(present) > 1:
        raise ValueError("ambiguous ticket price: both valor_da_passagem and valor are present")
    return present[0] if present else None


def ticket_price(columns: list[str]) -> Column:
    """The cleaned ticket price; 0 where the raw table has no price column."""
    price = ticket_price_column(columns)
    return clean_money(F.col(price)) if price else F.lit(0).cast("decimal(18,2)")


def silver_tickets(raw: DataFrame, *, keep_load_order: bool = False) -> DataFrame:
    """Tickets with a numeric key and a cleaned price; a missing price is 0."""
    return keyed_children(raw).select(*_with_order(
        ["id_viagem", ticket_price(raw.columns).alias("valor_passagem")], keep_load_order))
