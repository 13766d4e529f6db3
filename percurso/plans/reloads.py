"""Repairing raw tables after a file was loaded twice."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from percurso.frames import literal_frame, stored
from percurso.operators.joins import salted_join
from percurso.plans.analytics import data_columns
from percurso.plans.ingest import committed_rows
from percurso.schemas import RAW_TABLES
from percurso.sources.store import TableStore

REMOVED = "tabela string, ordem_carga bigint, arquivo string"


def content_digest(columns: list[str]) -> Column:
    """SHA-256 of the values of ``columns``: equal for rows with equal texts, nulls included."""
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def rows_loaded_before(raw: DataFrame) -> DataFrame:
    """``ordem_carga`` and ``arquivo`` of every row whose content an earlier load of the table holds.

    Loads are ordered by their smallest ordinal. Rows repeated inside one load alone are not
    reloads, as two payments or legs may look alike. Only digests are shuffled, and a content or
    load with very many rows is split over tasks.
    """
    loads = raw.groupBy("arquivo").agg(F.min("ordem_carga").alias("_load"))
    rows = raw.select("ordem_carga", "arquivo", content_digest(data_columns(raw)).alias("_content"))
    placed = stored(salted_join(rows, loads, "arquivo", spread=["ordem_carga"]), "row-contents")
    firsts = (placed.groupBy("_content").agg(F.min("_load").alias("_first"), F.max("_load").alias("_last"))
              .filter("_first < _last").drop("_last"))
    return (salted_join(placed, firsts, "_content", spread=["ordem_carga"]).filter("_load > _first")
            .select("ordem_carga", "arquivo"))


def remove_reloaded_rows(store: TableStore) -> DataFrame:
    """Take the rows that an earlier load already holds out of every raw table; returns those removed.

    A table is replaced by one commit, so a failure leaves its old rows, and a table without
    reloaded rows isn't written. The files a table was loaded from stay known to it, so a
    later load doesn't add them again.
    """
    parts = []
    for table in RAW_TABLES:
        if not store.exists(table):
            continue
        raw = store.read(table)
        removed = stored(rows_loaded_before(raw), "reloaded-rows")
        if removed.isEmpty():
            continue
        loaded = committed_rows(store, table)
        store.replace(table, raw.join(removed.select("ordem_carga"), "ordem_carga", "left_anti").select(*raw.columns),
                      sources=sorted(loaded), source_rows=loaded)
        parts.append(removed.select(F.lit(table).alias("tabela"), "ordem_carga", "arquivo"))
    return reduce(DataFrame.unionByName, parts) if parts else literal_frame(store.spark, [], REMOVED)
