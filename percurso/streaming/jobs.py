"""The streaming jobs."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from percurso.plans import silver
from percurso.plans.ingest import STATUS_SCHEMA, ingest_delivery
from percurso.plans.trip_merge import add_new_trips
from percurso.sources.store import TableStore
from percurso.streaming.sources import DELIVERY_SCHEMA, landed_folders, raw_stream, run

TRIP_STREAM_COLUMNS = ("ordem_carga", "id_viagem", "nome_orgao_superior", "data_inicio", "data_fim",
                       "duracao_dias", "valor_total")


def _marker(query: str, checkpoint: str, batch_id: int) -> str:
    """Names a batch of one stream; a stream is known by its checkpoint, where its batches are numbered."""
    return f"{query}@{checkpoint.rstrip('/')}:{batch_id}"


def new_trips_of_batch(store: TableStore, batch: DataFrame, table: str, marker: str) -> DataFrame:
    """Append the batch's trips whose keys were never emitted; returns exactly those rows.

    The first-loaded row of each key in the batch wins and keys already in ``table``
    are dropped. If ``marker`` was already committed (a replayed batch), nothing is
    written and the rows committed then are returned.
    """
    if not (store.exists(table) and marker in store.committed_sources(table)):
        trips = silver.silver_trips(batch, keep_load_order=True).select(*TRIP_STREAM_COLUMNS)
        add_new_trips(store, table, trips, [marker])
    return store.read_sources(table, [marker])


def start_silver_trips_stream(spark: SparkSession, landing: str, store: TableStore, checkpoint: str, *,
                              table: str = "silver_viagem_stream", totals: str | None = None,
                              query: str = "silver_trips", available_now: bool = True):
    """Keep a cleaned trips table (and optionally agency totals) from streaming raw trips.

    The stored trips table is the set of seen keys; the stream checkpoint holds progress.
    With ``totals``, each batch's new trips are also added into per-agency running totals,
    applied at most once per batch.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        marker = _marker(query, checkpoint, batch_id)
        emitted = new_trips_of_batch(store, batch, table, marker)
        if totals is None:
            return
        last = store.last_commit(totals)
        if last is not None and last.get("batch") == marker:
            return
        delta = emitted.groupBy("nome_orgao_superior").agg(
            F.sum("valor_total").cast("decimal(38,2)").alias("custo_total"),
            F.count(F.lit(1)).alias("viagens"))
        merged = delta
        if store.exists(totals):
            merged = store.read(totals).unionByName(delta)
        merged = merged.groupBy("nome_orgao_superior").agg(
            F.sum("custo_total").cast("decimal(38,2)").alias("custo_total"),
            F.sum("viagens").cast("bigint").alias("viagens"))
        store.replace(totals, merged, batch=marker)

    writer = (raw_stream(spark, landing, "raw_viagem").writeStream.queryName(query)
              .option("checkpointLocation", checkpoint).foreachBatch(apply))
    return run(writer, available_now)


def start_leg_mode_counts_stream(spark: SparkSession, landing: str, store: TableStore, checkpoint: str, *,
                                 table: str = "contagem_meio_transporte", available_now: bool = True):
    """Running leg counts per transport mode, kept as stateful streaming aggregation.

    The counts live in the stream's state store (checkpointed); each batch replaces the
    stored table with the complete, current counts, which is safe to repeat.
    """
    legs = silver.silver_legs(raw_stream(spark, landing, "raw_trecho"))
    counts = legs.groupBy("meio_transporte").agg(F.count(F.lit(1)).alias("quantidade"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.replace(table, batch, batch=batch_id)

    writer = (counts.writeStream.outputMode("complete").queryName("leg_mode_counts")
              .option("checkpointLocation", checkpoint).foreachBatch(apply))
    return run(writer, available_now)


def start_daily_load_volume_stream(spark: SparkSession, landings: dict[str, str], store: TableStore,
                                   checkpoint: str, *, table: str = "volume_diario_carga",
                                   available_now: bool = True):
    """Rows loaded per raw table and UTC day, as tumbling one-day windows on ``carga_ts``.

    No watermark is set, so a row loaded long after others still counts in its own day;
    the state is one row per table and day.
    """
    streams = [raw_stream(spark, path, t).select(F.lit(t).alias("tabela"), "carga_ts")
               for t, path in landings.items()]
    union = streams[0]
    for s in streams[1:]:
        union = union.unionByName(s)
    daily = union.groupBy("tabela", F.window("carga_ts", "1 day").alias("janela")).agg(
        F.count(F.lit(1)).alias("linhas"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("janela.start")) / 86400).cast("int"))
        out = batch.select("tabela", day.alias("dia"), "linhas")
        store.replace(table, out, batch=batch_id)

    writer = (daily.writeStream.outputMode("complete").queryName("daily_load_volume")
              .option("checkpointLocation", checkpoint).foreachBatch(apply))
    return run(writer, available_now)


def start_delivery_ingest_stream(spark: SparkSession, landing: str, store: TableStore, checkpoint: str, *,
                                 status_table: str = "ingest_status_stream", query: str = "delivery_ingest",
                                 available_now: bool = True):
    """Ingest delivery files as they land, each valid file appended to its raw table once.

    A folder in ``landing`` holds whole delivery files, in any number of Parquet parts. When a part
    turns up, its folder is read whole, so no record is parsed without its header. Each batch
    runs the batch ingest (which skips files already committed) and records the files' outcomes;
    failed files are reported and the stream goes on.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        marker = _marker(query, checkpoint, batch_id)
        if store.exists(status_table) and marker in store.committed_sources(status_table):
            return
        folders = [unquote(r.folder) for r in batch.select("folder").distinct().collect()]
        if not folders:
            return
        status = ingest_delivery(store, spark.read.schema(DELIVERY_SCHEMA).parquet(*folders))
        if store.exists(status_table):
            store.append(status_table, status, sources=[marker])
        else:
            store.replace(status_table, status, sources=[marker])

    writer = (landed_folders(spark, landing).writeStream.queryName(query)
              .option("checkpointLocation", checkpoint).foreachBatch(apply))
    return run(writer, available_now)


def stream_status(store: TableStore, status_table: str = "ingest_status_stream") -> DataFrame:
    """One row per delivery file: its first reported outcome."""
    if not store.exists(status_table):
        return store.spark.createDataFrame([], STATUS_SCHEMA)
    rows = store.read(status_table)
    return rows.groupBy("arquivo").agg(F.first("tabela").alias("tabela"), F.max("linhas").alias("linhas"),
                                       F.max("ok").alias("ok"))
