"""Caller-given statements against the layer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from percurso.sources.store import TableStore


def register_views(store: TableStore, tables: list[str]) -> None:
    """Expose the current version of each table as a temporary view of the same name."""
    for t in tables:
        store.read(t).createOrReplaceTempView(t)


def _store_tables(store: TableStore) -> list[str]:
    jvm_path = store._Path(store.root)
    fs = store._fs(store.root)
    if not fs.exists(jvm_path):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(jvm_path) if s.isDirectory()]
    return [n for n in names if not n.startswith("_") and store.exists(n)]


def run_query(store: TableStore, sql: str) -> DataFrame:
    """Run a SELECT over the layer tables, each visible under its own name."""
    register_views(store, _store_tables(store))
    return store.spark.sql(sql)


def insert_select(store: TableStore, target: str, sql: str, *, overwrite: bool = False) -> int:
    """``INSERT INTO target SELECT ...``: add (or with ``overwrite`` replace) the rows of
    the query in ``target`` as one commit; returns the rows written."""
    result = run_query(store, sql)
    if overwrite or not store.exists(target):
        return store.replace(target, result)
    return store.append(target, result)
