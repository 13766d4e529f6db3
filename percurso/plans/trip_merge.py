"""Adding trips to a stored table so that the first-loaded row of each key stays.

The table is dealt to buckets by a hash of the trip key, each a folder of its own. A batch is compared with
the stored keys of the buckets it falls into, so a small batch reads a small part of a large table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from percurso.frames import stored
from percurso.operators.dedup import drop_stored_keys
from percurso.plans import silver
from percurso.sources.store import TableStore

KEY_BUCKETS = 64
FOLDER = "_bucket"


def bucket_numbers(rows: DataFrame) -> set[int]:
    return {r[FOLDER] for r in rows.select(FOLDER).distinct().collect()}


def stored_keys(store: TableStore, table: str, buckets: set[int]) -> DataFrame:
    """The trip keys of ``table`` that lie in ``buckets``; no other file is read."""
    ends = tuple(f"/{FOLDER}={b}" for b in buckets)
    paths = [p for e in store.live_commits(table) for p in e["paths"] if p.endswith(ends)]
    return (store.spark.read.schema("id_viagem string").parquet(*paths) if paths
            else store.spark.createDataFrame([], "id_viagem string"))


def add_new_trips(store: TableStore, table: str, trips: DataFrame, sources: list[str]) -> None:
    """Append the ``trips`` whose key ``table`` doesn't hold, in one commit labelled with ``sources``.

    ``trips`` has one row per ``id_viagem``. The first call creates the table.
    """
    dealt = trips.withColumn(FOLDER, F.pmod(F.xxhash64("id_viagem"), F.lit(KEY_BUCKETS)).cast("int"))
    if store.exists(table):
        dealt = stored(dealt, "new-trips")
        dealt = drop_stored_keys(dealt, stored_keys(store, table, bucket_numbers(dealt)), "id_viagem")
    folder, rows = store.write_parts(dealt, table, [FOLDER])
    written = sorted(bucket_numbers(store.spark.read.parquet(folder))) if rows else []
    store.commit_paths(table, [f"{folder}/{FOLDER}={b}" for b in written], mode="append", schema=trips.schema, rows=rows,
                       sources=sources)


def merge_trip_loads(store: TableStore, raw: DataFrame, table: str = "silver_viagem_incremental") -> DataFrame:
    """Merge the loads of ``raw`` that ``table`` doesn't have yet, all in one pass; returns the whole table.

    A load is one ``arquivo``. Loads already merged are recorded in the table's commits and skipped, so a
    rerun or a restart applies nothing twice. Among new loads the first-loaded row of a key wins.
    """
    known = store.committed_sources(table) if store.exists(table) else set()
    loads = [r.arquivo for r in raw.select("arquivo").distinct().collect()]
    new = sorted(set(loads) - known)
    if new or not store.exists(table):
        rows = raw if len(new) == len(loads) else raw.filter(F.col("arquivo").isin(new))
        add_new_trips(store, table, silver.silver_trips(rows, keep_load_order=True), new)
    return store.read(table).drop("ordem_carga")
