"""Loading CSV files from a folder. All file contents are made up for the tests."""

import csv
import io
import os
import random

import pytest

from percurso import jobs
from percurso.sources.csv_files import delivery_lines
from percurso.sources.store import TableStore

KEY = "Identificador do processo de viagem"
TRIPS = [f"{KEY};Nome", '7;"Ana;\nLima"', "", "8;José", "8;José"]
LEGS = [f"{KEY};Sequência Trecho;Destino - Cidade", "7;1;Natal", "8;1;NA"]
LEGS_LATER = [f"Destino - Cidade;{KEY}", "Recife;9"]
TICKETS = [f"{KEY};Meio de transporte", "7;Aéreo;too many"]


def write(folder: str, name: str, lines: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as file:
        file.write("".join(line + "\r\n" for line in lines).encode("latin-1"))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_of_a_file_read_by_many_tasks_equal_the_csv_module(spark, workdir, line_end):
    rng = random.Random(5)
    written = [[str(i), *("".join(rng.choice('ab ;"é\n') for _ in range(rng.randrange(30))) for _ in range(2))] for i in range(1500)]
    written[700][1] = "a long note\n" * 2000  # spans several blocks
    buffer = io.StringIO(newline="")
    csv.writer(buffer, delimiter=";", lineterminator=line_end).writerows(written)
    os.makedirs(os.path.join(workdir, "a"))
    with open(os.path.join(workdir, "a", "2024_Viagem.csv"), "wb") as file:
        file.write(buffer.getvalue().encode("latin-1"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        rows = delivery_lines(spark, workdir).orderBy("ordem").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    records = [next(csv.reader(io.StringIO(bytes(r.texto).decode("latin-1"), newline=""), delimiter=";")) for r in rows]
    assert records == written
    assert all(a.linha < b.linha for a, b in zip(rows, rows[1:]))


def test_files_with_only_a_header_load_no_rows(spark, workdir):
    write(os.path.join(workdir, "a"), "2024_Trecho.csv", LEGS[:1])
    write(os.path.join(workdir, "a"), "2024_Pagamento.csv", [KEY + ";Valor", ""])
    out = os.path.join(workdir, "tables")
    assert jobs.load_csv_files(spark, workdir, out).count() == 0
    store = TableStore(spark, out)
    report = {r.arquivo: (r.situacao, r.linhas) for r in store.read("relatorio_csv").collect()}
    assert report["a/2024_Trecho.csv"] == report["a/2024_Pagamento.csv"] == ("carregado", 0)
    assert store.read("raw_trecho").isEmpty() and store.read("raw_pagamento").isEmpty()
    write(os.path.join(workdir, "b"), "2025_Trecho.csv", LEGS)
    assert jobs.load_csv_files(spark, workdir, out).count() == store.read("raw_trecho").count() == 2


@pytest.fixture()
def exports(workdir):
    folder = os.path.join(workdir, "envio +1")
    write(folder, "2024_Viagem.csv", TRIPS)
    write(folder, "2024_Trecho.csv", LEGS)
    write(folder, "2025_Trecho.csv", LEGS_LATER)
    write(folder, "2024_Passagem.csv", TICKETS)
    return workdir


def test_lines_of_a_file_read_by_many_tasks(spark, workdir):
    lines = [f"registro {i} " + "á" * (i % 50) for i in range(3000)]
    write(os.path.join(workdir, "a"), "2024_Viagem.csv", lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        rows = delivery_lines(spark, workdir).orderBy("ordem").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.linha for r in rows] == list(range(1, 3001))
    assert [bytes(r.texto).decode("latin-1") for r in rows] == lines


def test_loads_a_folder_and_reports_absent_and_failed_files(spark, exports):
    out = os.path.join(exports, "tables")
    rows = {(r.arquivo, r.registro): r for r in jobs.load_csv_files(spark, exports, out).collect()}
    folder = "envio +1"
    assert {k: (r.tabela, r.posicao) for k, r in rows.items()} == {
        (f"{folder}/2024_Viagem.csv", 1): ("raw_viagem", 1), (f"{folder}/2024_Viagem.csv", 2): ("raw_viagem", 2),
        (f"{folder}/2024_Viagem.csv", 3): ("raw_viagem", 3), (f"{folder}/2024_Trecho.csv", 1): ("raw_trecho", 1),
        (f"{folder}/2024_Trecho.csv", 2): ("raw_trecho", 2), (f"{folder}/2025_Trecho.csv", 1): ("raw_trecho", 3)}
    assert "Ana;\nLima" in rows[f"{folder}/2024_Viagem.csv", 1].valores
    later = rows[f"{folder}/2025_Trecho.csv", 1].valores
    assert later[0] == "9" and "Recife" in later

    store = TableStore(spark, out)
    report = {r.arquivo.split("/")[1]: (r.situacao, r.linhas) for r in store.read("relatorio_csv").collect()}
    assert report == {
        "2024_Viagem.csv": ("carregado", 3), "2024_Trecho.csv": ("carregado", 2), "2024_Pagamento.csv": ("ausente", 0),
        "2024_Passagem.csv": ("falhou", 0), "2025_Viagem.csv": ("ausente", 0), "2025_Trecho.csv": ("carregado", 1),
        "2025_Pagamento.csv": ("ausente", 0), "2025_Passagem.csv": ("ausente", 0)}
    assert jobs.load_csv_files(spark, exports, out).count() == 0
    assert store.read("raw_viagem").count() == 3
