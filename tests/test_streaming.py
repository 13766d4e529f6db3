"""Streaming jobs over landing folders the test fills, stopped and restarted between loads."""

import datetime as dt
import os

from pyspark.sql import functions as F

from percurso.plans import silver
from percurso.plans.layers import raw_schema
from percurso.schemas import RAW_COLUMNS
from percurso.sources.store import TableStore
from percurso.streaming import jobs as streaming
from percurso.streaming.sources import DELIVERY_SCHEMA

UTC = dt.timezone.utc


def _trip(ordem, arquivo, day, key, agency, amount):
    values = {c: None for c in RAW_COLUMNS["raw_viagem"]}
    values.update({"identificador_do_processo_de_viagem": key, "nome_do_orgao_superior": agency,
                   "nome": f"P{ordem}", "periodo_data_de_inicio": "01/02/2025",
                   "periodo_data_de_fim": "03/02/2025", "valor_diarias": amount})
    return (ordem, arquivo, dt.datetime(2025, 6, day, 12, tzinfo=UTC), *values.values())


# Made-up loads: a first load, then a correction of key 7 and a new key in a later load.
LOADS = [
    [_trip(1, "a/2025_Viagem.csv", 1, "7", "Defesa", "10,00"), _trip(2, "a/2025_Viagem.csv", 1, "8", "Saúde", "5,00"),
     _trip(3, "a/2025_Viagem.csv", 1, "8", "Saúde", "5,00")],
    [_trip(4, "b/2025_Viagem.csv", 3, "7", "Defesa", "99,00"), _trip(5, "b/2025_Viagem.csv", 3, "9", "Defesa", "1,00")],
]


def _land(spark, landing, i, rows):
    spark.createDataFrame(rows, raw_schema("raw_viagem")).coalesce(1).write.parquet(os.path.join(landing, f"{i:05d}"))


def test_trip_stream_survives_restart_and_keeps_first_rows(spark, workdir):
    landing, store = os.path.join(workdir, "landing"), TableStore(spark, os.path.join(workdir, "store"))
    checkpoint = os.path.join(workdir, "checkpoint")

    def run():
        streaming.start_silver_trips_stream(spark, landing + "/*", store, checkpoint, totals="totals").awaitTermination()

    _land(spark, landing, 0, LOADS[0])
    run()
    _land(spark, landing, 1, LOADS[1])
    run()
    run()
    got = {r.id_viagem: r.valor_total for r in store.read("silver_viagem_stream").collect()}
    batch = silver.silver_trips(spark.createDataFrame(LOADS[0] + LOADS[1], raw_schema("raw_viagem")))
    assert got == {r.id_viagem: r.valor_total for r in batch.collect()}
    totals = {r.nome_orgao_superior: (float(r.custo_total), r.viagens) for r in store.read("totals").collect()}
    assert totals == {"Defesa": (11.0, 2), "Saúde": (5.0, 1)}


def test_daily_volume_counts_late_rows_in_their_day(spark, workdir):
    landing, store = os.path.join(workdir, "landing"), TableStore(spark, os.path.join(workdir, "store"))
    checkpoint = os.path.join(workdir, "checkpoint")
    for i, rows in enumerate(LOADS):
        _land(spark, landing, i, rows)
        streaming.start_daily_load_volume_stream(spark, {"raw_viagem": landing + "/*"}, store,
                                                 checkpoint).awaitTermination()
    late = [_trip(6, "c/2025_Viagem.csv", 1, "10", "Defesa", "1,00")]
    _land(spark, landing, 2, late)
    streaming.start_daily_load_volume_stream(spark, {"raw_viagem": landing + "/*"}, store, checkpoint).awaitTermination()
    got = {(r.dia, r.linhas) for r in store.read("volume_diario_carga").collect()}
    assert got == {(dt.date(2025, 6, 1), 4), (dt.date(2025, 6, 3), 2)}


def test_leg_mode_counts_stream(spark, workdir):
    landing, store = os.path.join(workdir, "landing"), TableStore(spark, os.path.join(workdir, "store"))
    checkpoint = os.path.join(workdir, "checkpoint")
    cols = RAW_COLUMNS["raw_trecho"]

    def leg(ordem, key, mode):
        values = {c: None for c in cols}
        values.update({"identificador_do_processo_de_viagem": key, "meio_de_transporte": mode})
        return (ordem, "a/2025_Trecho.csv", dt.datetime(2025, 6, 1, tzinfo=UTC), *values.values())

    # Made-up legs, including a junk key that cleaning drops and a null mode.
    batches = [[leg(1, "7", "Aéreo"), leg(2, "x", "Aéreo")], [leg(3, "007", "Aéreo"), leg(4, "8", None)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, raw_schema("raw_trecho")).coalesce(1).write.parquet(os.path.join(landing, f"{i:05d}"))
        streaming.start_leg_mode_counts_stream(spark, landing + "/*", store, checkpoint).awaitTermination()
    got = {r.meio_transporte: r.quantidade for r in store.read("contagem_meio_transporte").collect()}
    assert got == {"Aéreo": 2, None: 1}
    assert store.read("contagem_meio_transporte").filter(F.col("quantidade") < 0).count() == 0


def test_delivery_in_several_parts_is_stored_whole(spark, workdir):
    # A made-up delivery file of ten payments, written as two Parquet parts of which one has the header.
    from percurso.schemas import RAW_COLUMNS as columns
    landing, store = os.path.join(workdir, "landing it"), TableStore(spark, os.path.join(workdir, "store"))
    name, fields = "remessa/2025_Pagamento.csv", columns["raw_pagamento"]
    texts = [";".join(fields)] + [";".join([str(n), *["x"] * (len(fields) - 2), "1,00"]) for n in range(10)]
    lines = [(i, name, i, bytearray(text.encode("latin-1"))) for i, text in enumerate(texts, start=1)]
    for part in (lines[:6], lines[6:]):
        (spark.createDataFrame(part, DELIVERY_SCHEMA).coalesce(1)
         .write.mode("append").parquet(os.path.join(landing, "00000")))
    streaming.start_delivery_ingest_stream(spark, landing + "/*", store, os.path.join(workdir, "checkpoint")).awaitTermination()
    assert [tuple(r) for r in streaming.stream_status(store).collect()] == [(name, "raw_pagamento", 10, True)]
    assert sorted(r.ordem_carga for r in store.read("raw_pagamento").collect()) == list(range(2, 12))


def test_delivery_of_a_header_alone_adds_no_rows(spark, workdir):
    landing, store = os.path.join(workdir, "landing"), TableStore(spark, os.path.join(workdir, "store"))
    header = bytearray(";".join(RAW_COLUMNS["raw_pagamento"]).encode())
    spark.createDataFrame([(1, "remessa/2025_Pagamento.csv", 1, header)], DELIVERY_SCHEMA).write.parquet(f"{landing}/00000")
    streaming.start_delivery_ingest_stream(spark, landing + "/*", store, os.path.join(workdir, "checkpoint")).awaitTermination()
    assert [tuple(r) for r in streaming.stream_status(store).collect()] == [("remessa/2025_Pagamento.csv", "raw_pagamento", 0, True)]
    assert store.read("raw_pagamento").isEmpty()


def test_a_backlog_of_small_loads_takes_one_batch(spark, workdir):
    landing, store = os.path.join(workdir, "landing"), TableStore(spark, os.path.join(workdir, "store"))
    for i in range(4):
        _land(spark, landing, i, [_trip(i, f"{i}/2025_Viagem.csv", 1, "7", "Defesa", f"{i + 1},00")])
    streaming.start_silver_trips_stream(spark, landing + "/*", store, os.path.join(workdir, "checkpoint"),
                                        totals="totals").awaitTermination()
    assert len(store.commits("silver_viagem_stream")) == len(store.commits("totals")) == 1
    assert [(r.id_viagem, float(r.valor_total)) for r in store.read("silver_viagem_stream").collect()] == [("7", 1.0)]
