"""Traveller, ticket and repair plans on hand-made rows with hand-worked results."""

import datetime as dt
from decimal import Decimal

import pytest

from percurso.plans import analytics, reloads, tickets, travellers
from percurso.sources.store import TableStore

DAY = dt.date(2025, 1, 1)


def trips_frame(spark, rows):
    """Trips from (key, name, first day, last day, cost), days counted from January 1st; invented names."""
    day = lambda n: None if n is None else DAY + dt.timedelta(n)
    return spark.createDataFrame(
        [(k, name, "***.1", day(a), day(b), Decimal(cost)) for k, name, a, b, cost in rows],
        "id_viagem string, nome_viajante string, cpf_viajante string, data_inicio date, data_fim date, valor_total decimal(20,2)")


def test_shared_days_count_once(spark):
    trips = trips_frame(spark, [("1", "Ana", 0, 10, 1), ("2", "Ana", 2, 4, 1), ("3", "Ana", 3, 6, 1), ("4", "Ana", 10, 12, 1),
                                ("5", "Bia", 0, 10, 1), ("6", "Ana", 5, 5, 1), ("7", "Ana", None, 9, 1)])
    found = {r.id_viagem: r.dias_sobrepostos for r in travellers.overlapping_trips(trips).collect()}
    assert found == {"1": 4, "2": 2, "3": 3}


def test_a_traveller_with_very_many_trips(spark):
    trips = trips_frame(spark, [(str(i), "Ana", i % 50, i % 50 + 2, 1) for i in range(3000)])
    rows = travellers.overlapping_trips(trips).collect()
    assert len(rows) == 3000 and {r.dias_sobrepostos for r in rows} == {2}
    (absence,) = travellers.continuous_absences(trips).collect()
    assert (absence.inicio, absence.dias, absence.viagens, absence.valor_total) == (DAY, 52, 3000, 3000)


def test_trips_without_a_free_day_between_are_one_absence(spark):
    trips = trips_frame(spark, [("1", "Ana", 0, 2, 5), ("2", "Ana", 3, 3, 7), ("3", "Ana", 5, 6, 1), ("4", "Ana", 9, 8, 9),
                                ("5", "Bia", 1, 9, 2), ("6", "Bia", 2, 3, 3)])
    rows = {(r.nome_viajante, (r.inicio - DAY).days, (r.fim - DAY).days, r.dias, r.viagens, int(r.valor_total))
            for r in travellers.continuous_absences(trips).collect()}
    assert rows == {("Ana", 0, 3, 4, 2, 12), ("Ana", 5, 6, 2, 1, 1), ("Bia", 1, 9, 9, 2, 5)}


def test_left_over_cents_go_to_the_first_cities(spark):
    trips = trips_frame(spark, [("7", "Ana", 0, 1, "1.00"), ("007", "Ana", 0, 1, "0.02"), ("8", "Ana", 0, 1, "9.99")])
    legs = spark.createDataFrame([(7, "C"), (7, "B"), (7, "B"), (7, None), (9, "D")], "id_viagem long, destino string")
    rows = {r.destino: (r.viagens, r.custo) for r in analytics.destination_cost_shares(trips, legs).collect()}
    assert rows == {"B": (2, Decimal("0.35")), "C": (2, Decimal("0.34")), None: (3, Decimal("10.32"))}


@pytest.fixture()
def ticket_rows(spark):
    """Invented tickets on two routes: both get dearer by half in March, and February has none."""
    def ticket(key, city, date, price):
        return key, "Aéreo", None, None, "Natal", None, None, city, date and dt.date(2025, *date), Decimal(price)
    return spark.createDataFrame(
        [ticket(7, "Rio", (1, 5), 100), ticket(7, "Rio", (1, 9), 300), ticket(7, "Acre", (1, 9), 1000),
         ticket(7, "Rio", (3, 2), 300), ticket(8, "Acre", (3, 2), 1500), ticket(8, "Acre", (3, 4), 1500),
         ticket(8, "Bahia", (4, 1), 10), ticket(8, "Bahia", None, 10), ticket(9, "Bahia", (4, 1), 0)],
        "id_viagem long, " + ", ".join(f"{c} string" for c in tickets.ROUTE) + ", data_compra date, valor_passagem decimal(18,2)")


def test_price_index_compares_like_routes(ticket_rows):
    rows = [(r.mes.month, r.passagens, r.rotas, round(r.indice, 9)) for r in tickets.price_index(ticket_rows).orderBy("mes").collect()]
    assert rows == [(1, 3, 0, 100.0), (3, 3, 2, 150.0), (4, 1, 0, 150.0)]


def test_price_by_days_in_advance(spark, ticket_rows):
    trips = trips_frame(spark, [("7", "Ana", 10, 11, 1), ("007", "Ana", 10, 12, 1), ("x", "Ana", 10, 12, 1), ("8", "Bia", None, 3, 1)])
    rows = {r.antecedencia: (r.passagens, r.preco_medio) for r in tickets.price_by_advance(trips, ticket_rows).collect()}
    assert rows == {6: (2, 100), 2: (4, 650), -50: (2, 300), None: (4, 755)}


def test_reloaded_rows_go_and_repeats_inside_a_load_stay(spark, workdir):
    store = TableStore(spark, workdir)
    ts = dt.datetime(2025, 1, 1)
    rows = [(1, "a", ts, "7", "x"), (2, "a", ts, "7", "x"), (3, "b", ts, "7", "x"), (4, "b", ts, "7", None),
            (5, "b", ts, "7", None), (6, "c", ts, "7", None), (7, "c", ts, None, None), (8, "c", ts, "7", "")]
    raw = spark.createDataFrame(rows, "ordem_carga long, arquivo string, carga_ts timestamp, chave string, valor string")
    store.replace("raw_pagamento", raw, sources=["a", "b", "c"], source_rows={"a": 2, "b": 3, "c": 3})
    removed = reloads.remove_reloaded_rows(store)
    assert {tuple(r) for r in removed.collect()} == {("raw_pagamento", 3, "b"), ("raw_pagamento", 6, "c")}
    assert {r.ordem_carga for r in store.read("raw_pagamento").collect()} == {1, 2, 4, 5, 7, 8}
    assert store.committed_sources("raw_pagamento") == {"a", "b", "c"}
    before = len(store.commits("raw_pagamento"))
    assert reloads.remove_reloaded_rows(store).isEmpty() and len(store.commits("raw_pagamento")) == before


def test_a_failed_repair_leaves_the_table(spark, workdir, monkeypatch):
    store = TableStore(spark, workdir)
    raw = spark.createDataFrame([(i, f"load{i}", dt.datetime(2025, 1, 1), "7") for i in range(3)],
                                "ordem_carga long, arquivo string, carga_ts timestamp, chave string")
    store.replace("raw_trecho", raw)
    monkeypatch.setattr(store, "_write_text_once", lambda *a: (_ for _ in ()).throw(OSError("disk full")))
    with pytest.raises(OSError):
        reloads.remove_reloaded_rows(store)
    assert TableStore(spark, workdir).read("raw_trecho").count() == 3
