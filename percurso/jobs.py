"""Runnable jobs: each takes a session and the folder holding the raw Parquet tables.

A job reads the tables it needs from ``root`` (``<root>/<table>.parquet``), runs its plan
and returns the result DataFrame. Jobs that publish a table write it to ``out`` (a layer
table store folder); without one they use a new folder under the session's checkpoint
folder.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from percurso.config import scratch_root
from percurso.operators import graph
from percurso.plans import (analytics, approx, csv_load, gold, history, ingest, layers, matching, outliers, quality,
                            quality_counts, refresh, reloads, silver, statements, tickets, travellers, trip_merge)
from percurso.schemas import GOLD_TABLES, RAW_TABLES
from percurso.sources import delivery, jdbc
from percurso.sources.raw import read_table
from percurso.sources.store import TableStore


def _raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _trips(spark, root, **kw):
    return silver.silver_trips(_raw(spark, root, "raw_viagem"), **kw)


def _legs(spark, root, **kw):
    return silver.silver_legs(_raw(spark, root, "raw_trecho"), **kw)


def _payments(spark, root, **kw):
    return silver.silver_payments(_raw(spark, root, "raw_pagamento"), **kw)


def _tickets(spark, root, **kw):
    return silver.silver_tickets(_raw(spark, root, "raw_passagem"), **kw)


def output_store(spark: SparkSession, out: str | None, label: str) -> TableStore:
    return TableStore(spark, out or scratch_root(spark, label))


# -- silver ------------------------------------------------------------------------------
def _replace_silver(spark: SparkSession, table: str, df: DataFrame, out: str | None) -> DataFrame:
    """Replace one silver table whole and return its stored rows."""
    store = output_store(spark, out, "silver")
    store.replace(table, df)
    return store.read(table)


def silver_trips(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _replace_silver(spark, "silver_viagem", _trips(spark, root), out)


def silver_trips_thousands(spark: SparkSession, root: str) -> DataFrame:
    return _trips(spark, root, thousands=True).select(
        "id_viagem", "valor_diarias", "valor_passagens", "valor_devolucao", "valor_outros_gastos",
        "valor_total")


def silver_payments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _replace_silver(spark, "silver_pagamento", _payments(spark, root), out)


def silver_legs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _replace_silver(spark, "silver_trecho", _legs(spark, root), out)


def silver_tickets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _replace_silver(spark, "silver_passagem", _tickets(spark, root), out)


# -- gold --------------------------------------------------------------------------------
def _publish(spark: SparkSession, query: str, df: DataFrame, out: str | None) -> DataFrame:
    """Replace the gold table of ``query`` with ``df``; return the stored rows in query order.

    Stored rows carry no order; gold tables hold at most five rows, so ordering them by
    measure descending, then key ascending (nulls last) on read is free.
    """
    store = output_store(spark, out, "gold")
    table = GOLD_TABLES[query]
    store.replace(table, df)
    stored = store.read(table)
    key, measure = stored.columns[0], stored.columns[1]
    if query == "gold_longest_trip":
        measure = "duracao_dias"
    return stored.orderBy(stored[measure].desc(), stored[key].asc_nulls_last())


def gold_top5_agencies(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _publish(spark, "gold_top5_agencies", gold.top5_agencies(_trips(spark, root)), out)


def gold_top3_destinations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    df = gold.top3_destinations(_trips(spark, root), _legs(spark, root))
    return _publish(spark, "gold_top3_destinations", df, out)


def gold_longest_trip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _publish(spark, "gold_longest_trip", gold.longest_trip(_trips(spark, root)), out)


def gold_top_payment_type(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _publish(spark, "gold_top_payment_type", gold.top_payment_type(_payments(spark, root)), out)


def gold_top_transport_mode(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _publish(spark, "gold_top_transport_mode", gold.top_transport_mode(_legs(spark, root)), out)


def gold_top_destination_state(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _publish(spark, "gold_top_destination_state", gold.top_destination_state(_legs(spark, root)), out)


def gold_top_spending_agency(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _publish(spark, "gold_top_spending_agency", gold.top_spending_agency(_trips(spark, root)), out)


def gold_top5_agencies_folded(spark: SparkSession, root: str) -> DataFrame:
    return gold.top5_agencies_folded(_trips(spark, root))


# -- rankings and analytics --------------------------------------------------------------
def agency_cost_ranking(spark: SparkSession, root: str) -> DataFrame:
    return gold.agency_cost_ranking(_trips(spark, root))


def destination_cost_ranking(spark: SparkSession, root: str) -> DataFrame:
    return gold.destination_cost_ranking(_trips(spark, root), _legs(spark, root))


def transport_mode_counts(spark: SparkSession, root: str) -> DataFrame:
    return gold.transport_mode_counts(_legs(spark, root))


def destination_state_counts(spark: SparkSession, root: str) -> DataFrame:
    return gold.destination_state_counts(_legs(spark, root))


def payment_type_means(spark: SparkSession, root: str) -> DataFrame:
    return gold.payment_type_means(_payments(spark, root))


def agency_paid_ranking(spark: SparkSession, root: str) -> DataFrame:
    return gold.agency_paid_ranking(_trips(spark, root), _payments(spark, root))


def trip_payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return gold.trip_payment_reconciliation(_trips(spark, root), _payments(spark, root))


def trip_leg_join(spark: SparkSession, root: str) -> DataFrame:
    return analytics.trip_leg_join(_trips(spark, root), _legs(spark, root, keep_load_order=True))


def destination_cost_shares(spark: SparkSession, root: str) -> DataFrame:
    return analytics.destination_cost_shares(_trips(spark, root), _legs(spark, root))


def overlapping_trips(spark: SparkSession, root: str) -> DataFrame:
    return travellers.overlapping_trips(travellers.traveller_trips(_raw(spark, root, "raw_viagem")))


def continuous_absences(spark: SparkSession, root: str) -> DataFrame:
    return travellers.continuous_absences(travellers.traveller_trips(_raw(spark, root, "raw_viagem")))


def ticket_price_by_advance(spark: SparkSession, root: str) -> DataFrame:
    return tickets.price_by_advance(_trips(spark, root), tickets.dated_tickets(_raw(spark, root, "raw_passagem")))


def ticket_price_index(spark: SparkSession, root: str) -> DataFrame:
    return tickets.price_index(tickets.dated_tickets(_raw(spark, root, "raw_passagem")))


def monthly_agency_cost(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_agency_cost(_trips(spark, root))


def leg_key_skew_profile(spark: SparkSession, root: str) -> DataFrame:
    return analytics.leg_key_skew_profile(_legs(spark, root))


def trip_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    return analytics.trip_key_collisions(_trips(spark, root))


def reloaded_rows_report(spark: SparkSession, root: str) -> DataFrame:
    parts = [analytics.reloaded_rows(_raw(spark, root, t), t) for t in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts)


def ignored_trip_corrections(spark: SparkSession, root: str) -> DataFrame:
    return analytics.ignored_trip_corrections(_raw(spark, root, "raw_viagem"))


def remove_reloaded_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Remove the rows that an earlier load already holds from the raw tables in ``out``; returns them."""
    return reloads.remove_reloaded_rows(layer_store(spark, root, out, "repair"))


def trip_version_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every version of each trip record, stored as the table ``historico_viagem``."""
    store = output_store(spark, out, "history")
    store.replace("historico_viagem", history.trip_versions(_raw(spark, root, "raw_viagem")))
    return store.read("historico_viagem")


def raw_load_audit(spark: SparkSession, root: str) -> DataFrame:
    parts = [analytics.load_audit(_raw(spark, root, t), t) for t in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts)


# -- quality -----------------------------------------------------------------------------
def _raws(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: _raw(spark, root, t) for t in RAW_TABLES}


def check_trip_primary_key(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_trip_primary_key(_raw(spark, root, "raw_viagem"))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(_raws(spark, root))


def check_nonnegative(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_nonnegative(_raws(spark, root))


def check_orphans(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_orphans(_raws(spark, root))


def check_leg_sequence_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_leg_sequence_unique(_raw(spark, root, "raw_trecho"))


def check_declared_types(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_declared_types(_raws(spark, root))


def quality_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rows breaking each declared rule; with ``out``, a later run scans only loads that came since."""
    raws = _raws(spark, root)
    return quality_counts.report(quality_counts.add_new_loads(output_store(spark, out, "quality"), raws), list(raws))


def quarantine_bad_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Tag each breaking raw row; write quarantined and clean rows to their own tables."""
    raws = _raws(spark, root)
    store = output_store(spark, out, "quarantine")
    tags = quality.quarantine_tags(quality.rule_violations(raws))
    tags_table = "quarantine_tags"
    store.replace(tags_table, tags)
    stored = store.read(tags_table)
    for t, raw in raws.items():
        quality.split_clean_quarantined(store, raw, t, stored)
    return stored


def declared_write_gate(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    report = layers.build_declared(_raws(spark, root), output_store(spark, out, "declared"))
    return report.select("tabela", "violacoes", "gravada")


def silver_declared_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return layers.build_declared(_raws(spark, root), output_store(spark, out, "declared"), check_types=True)


def create_layer_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return layers.create_layer_tables(spark, output_store(spark, out, "layers"))


def surrogate_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.surrogate_ids(_raws(spark, root))


# -- delivery and ingest -----------------------------------------------------------------
def layer_store(spark: SparkSession, root: str, out: str | None = None, label: str = "layers") -> TableStore:
    """A table store whose raw tables start as the Parquet tables under ``root``.

    The inputs are adopted, not copied: later appends and replacements go to the store
    folder and the input files are never written.
    """
    store = output_store(spark, out, label)
    for t in RAW_TABLES:
        if not store.exists(t):
            store.adopt(t, f"{root.rstrip('/')}/{t}.parquet")
    return store


def _delivery(spark: SparkSession, root: str) -> DataFrame:
    return _raw(spark, root, "csv_entrega")


def clean_delivery_headers(spark: SparkSession, root: str) -> DataFrame:
    return delivery.header_names(_delivery(spark, root)).select("arquivo", "posicao", "bruto", "cabecalho")


def _parse(spark: SparkSession, root: str, table: str) -> DataFrame:
    return delivery.parse_records(_delivery(spark, root), table)


def parse_delivery_trips(spark: SparkSession, root: str) -> DataFrame:
    return _parse(spark, root, "raw_viagem")


def parse_delivery_legs(spark: SparkSession, root: str) -> DataFrame:
    return _parse(spark, root, "raw_trecho")


def parse_delivery_payments(spark: SparkSession, root: str) -> DataFrame:
    return _parse(spark, root, "raw_pagamento")


def parse_delivery_tickets(spark: SparkSession, root: str) -> DataFrame:
    return _parse(spark, root, "raw_passagem")


def ingest_delivery(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    store = layer_store(spark, root, out, "ingest")
    return ingest.ingest_delivery(store, _delivery(spark, root))


def ingest_delivery_overwrite(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    store = layer_store(spark, root, out, "ingest")
    return ingest.ingest_delivery_overwrite(store, _delivery(spark, root))


def load_csv_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append the CSV files under ``root`` to the raw tables in ``out``; returns the rows added.

    The table ``relatorio_csv`` in ``out`` tells which expected files were loaded, absent or failed.
    """
    store = output_store(spark, out, "csv")
    added, report = csv_load.load_csv_folder(store, root)
    store.replace("relatorio_csv", report)
    return added


# -- refreshes ---------------------------------------------------------------------------
def silver_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return refresh.silver_refresh(layer_store(spark, root, out, "silver"))


def gold_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    store = layer_store(spark, root, out, "gold")
    refresh.silver_refresh(store)
    return refresh.gold_refresh(store)


def raw_to_gold_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return refresh.raw_to_gold(layer_store(spark, root, out, "run"), _delivery(spark, root))


def trips_by_start_year(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return refresh.trips_by_start_year(output_store(spark, out, "by-year"), _trips(spark, root))


def silver_trips_merge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return trip_merge.merge_trip_loads(output_store(spark, out, "merge"), _raw(spark, root, "raw_viagem"))


# -- approximations and graphs -----------------------------------------------------------
def approx_distinct_travellers(spark: SparkSession, root: str) -> DataFrame:
    return approx.distinct_travellers(_trips(spark, root))


def approx_trip_cost_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.trip_cost_quantiles(_trips(spark, root))


def approx_top_destinations(spark: SparkSession, root: str) -> DataFrame:
    return approx.top_destinations(_legs(spark, root))


def city_route_components(spark: SparkSession, root: str) -> DataFrame:
    return graph.city_components(_legs(spark, root))


# -- export, statements and exploratory analytics ----------------------------------------
def silver_jdbc_export(spark: SparkSession, root: str, url: str | None = None,
                       properties: dict | None = None) -> DataFrame:
    """Export the four silver tables over JDBC in batches and read them back in parallel.

    Without a ``url`` the target is an in-memory database inside this JVM.
    """
    if url is None:
        url, properties = jdbc.embedded_url(f"percurso_{uuid.uuid4().hex[:8]}")
    tables = {"silver_viagem": _trips(spark, root), "silver_pagamento": _payments(spark, root),
              "silver_trecho": _legs(spark, root), "silver_passagem": _tickets(spark, root)}
    return jdbc.round_trip(tables, url, properties or {})


def silver_insert_select(spark: SparkSession, root: str, out: str | None = None, *,
                         target: str = "silver_viagem_2025",
                         sql: str = "SELECT * FROM silver_viagem WHERE year(data_inicio) = 2025") -> DataFrame:
    """Insert the rows of a query over the silver layer into ``target``; by default the trips of 2025."""
    store = layer_store(spark, root, out, "statement")
    refresh.silver_refresh(store)
    statements.insert_select(store, target, sql)
    return store.read(target)


def trip_cost_outliers(spark: SparkSession, root: str) -> DataFrame:
    return outliers.trip_cost_outliers(_trips(spark, root), _legs(spark, root, keep_load_order=True))


def agency_name_matching(spark: SparkSession, root: str) -> DataFrame:
    return matching.name_matches(_raw(spark, root, "raw_viagem"), _raw(spark, root, "raw_trecho"),
                                 _raw(spark, root, "raw_pagamento"))


def agency_refund_share(spark: SparkSession, root: str) -> DataFrame:
    return gold.agency_refund_share(_trips(spark, root))


def payment_coverage(spark: SparkSession, root: str) -> DataFrame:
    return gold.payment_coverage(_trips(spark, root), _payments(spark, root))


def gold_top5_agencies_matched(spark: SparkSession, root: str) -> DataFrame:
    matches = matching.name_matches(_raw(spark, root, "raw_viagem"), _raw(spark, root, "raw_trecho"),
                                    _raw(spark, root, "raw_pagamento"))
    return matching.top_agencies_by_canonical_name(_trips(spark, root), matches)
