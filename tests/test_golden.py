"""A small hand-made delivery taken from CSV files through raw, silver and gold."""

import decimal
import os

import pytest

from percurso.plans import refresh
from percurso.plans.ingest import ingest_delivery
from percurso.plans.layers import create_layer_tables
from percurso.sources.csv_files import delivery_lines
from percurso.sources.store import TableStore

TRIP_HEADER = ("Identificador do processo de viagem;Número da Proposta (PCDP);Situação;Viagem Urgente;"
               "Código do órgão superior;Nome do órgão superior;CPF viajante;Nome;Cargo;Função;"
               "Período - Data de início;Período - Data de fim;Destinos;Motivo;Valor diárias;"
               "Valor passagens;Valor devolução;Valor outros gastos")

# Made-up trips: key, agency, traveller, start, end, four amounts (dirty on purpose).
TRIPS = [
    ("001", "", "P0", "01/01/2025", "02/01/2025", "999,00", "0", "0", "0"),
    ("001", "Educação", "P1", "01/02/2025", "04/02/2025", "100,50", "200,00", "10,00", "0,00"),
    ("001", "Defesa", "P2", "01/02/2025", "28/02/2025", "5,00", "0", "0", "0"),
    ("002", "Defesa", "P3", "1/3/2025", "11/03/2025", "1.234,56", "50,00", "-5,00", ""),
    ("003", "Educação", "P4", "31/02/2025", "05/03/2025", "20,00", "abc", "0", "0"),
    ("004", "Saúde", "P5", "10/04/2025", "08/04/2025", "70,00", "0", "0", "0"),
    ("", "Saúde", "P6", "01/05/2025", "02/05/2025", "1,00", "0", "0", "0"),
]
LEGS = ["Identificador do processo de viagem;Destino - Cidade;Destino - UF;Meio de transporte",
        "001;Recife;PE;Aéreo", "001;Recife;PE;Aéreo", "003;Recife;PE;Rodoviário", "002;Natal;RN;Aéreo",
        "004;Lisboa;;Aéreo", "999;Natal;RN;Fluvial", "x;Natal;RN;Fluvial"]
PAYMENTS = ["Identificador do processo de viagem;Tipo de pagamento;Valor",
            "001;DIÁRIAS;100,00", "002;DIÁRIAS;NA", "003;DIÁRIAS;abc", "001;PASSAGEM;40,00"]
TICKETS = ["Identificador do processo de viagem;Valor da passagem", "001;200,00", "002;", "x;9,00"]


def _trip_line(t):
    key, agency, name, start, end, a, b, c, d = t
    return ";".join([key, "", "", "", "", agency, "", name, "", "", start, end, "", "", a, b, c, d])


def _write(folder, name, lines):
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(("\r\n".join(lines) + "\r\n").encode("latin-1"))


@pytest.fixture()
def golden(spark, workdir):
    folder = os.path.join(workdir, "entrega_0001")
    os.makedirs(folder)
    _write(folder, "2025_Viagem.csv", [TRIP_HEADER] + [_trip_line(t) for t in TRIPS])
    _write(folder, "2025_Trecho.csv", LEGS)
    _write(folder, "2025_Pagamento.csv", PAYMENTS)
    _write(folder, "2025_Passagem.csv", TICKETS)
    store = TableStore(spark, os.path.join(workdir, "layers"))
    create_layer_tables(spark, store)
    lines = delivery_lines(spark, folder)
    status = ingest_delivery(store, lines).collect()
    assert all(r.ok for r in status) and len(status) == 4
    refresh.silver_refresh(store)
    refresh.gold_refresh(store)
    return store


def _d(x):
    return decimal.Decimal(x)


def test_silver_tables(golden):
    trips = {r.id_viagem: (r.nome_viajante, r.duracao_dias, r.valor_total)
             for r in golden.read("silver_viagem").collect()}
    assert trips == {"001": ("P1", 3, _d("310.50")), "002": ("P3", 10, _d("50.00")),
                     "003": ("P4", 0, _d("20.00")), "004": ("P5", -2, _d("70.00"))}
    assert golden.read("silver_trecho").count() == 6
    assert golden.read("silver_pagamento").count() == 3
    assert sorted(tuple(r) for r in golden.read("silver_passagem").collect()) == [(1, _d("200.00")), (2, _d("0.00"))]


def test_gold_tables(golden):
    def rows(t):
        return [tuple(r) for r in golden.read(t).collect()]
    assert sorted(rows("gold_top5_orgaos"), key=lambda r: -r[1]) == [
        ("Educação", _d("330.50")), ("Saúde", _d("70.00")), ("Defesa", _d("50.00"))]
    assert sorted(rows("gold_top3_destinos"), key=lambda r: -r[1]) == [
        ("Recife", _d("213.67")), ("Lisboa", _d("70.00")), ("Natal", _d("50.00"))]
    assert rows("gold_maior_viagem") == [("002", "P3", "Defesa", 10, _d("50.00"))]
    assert rows("gold_tipo_pagamento") == [("DIÁRIAS", _d("50.00"))]
    assert rows("gold_meio_transporte") == [("Aéreo", 4)]
    assert rows("gold_uf_destino") == [("PE", 3)]
    assert rows("gold_orgao_maior_gasto") == [("Educação", _d("330.50"))]


def test_silver_rerun_changes_nothing(golden):
    before = sorted(tuple(r) for r in golden.read("silver_viagem").collect())
    refresh.silver_refresh(golden)
    assert sorted(tuple(r) for r in golden.read("silver_viagem").collect()) == before
