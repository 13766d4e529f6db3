"""Delivery parsing against a brute-force parse of the reassembled files."""

import csv
import io
import re
import unicodedata

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from percurso import jobs
from percurso.functions.text import NULL_TOKENS
from percurso.schemas import FILE_SUFFIX_TABLE, RAW_COLUMNS
from percurso.sources.delivery import parse_records
from tests.conftest import data_dir


def _clean(name):
    name = name.replace('"', "").replace("\ufeff", "")
    if name.startswith("ï»¿"):
        name = name[3:]
    return name.replace("\u00a0", " ").strip()


def _fold(name):
    plain = "".join(ch for ch in unicodedata.normalize("NFKD", name) if not unicodedata.combining(ch))
    return re.sub("[^a-z0-9]+", "_", plain.lower()).strip("_")


def brute_force(root):
    """{table: [(arquivo, registro, *columns)]} and {arquivo: (table, records, ok)}."""
    con = duckdb.connect()
    rows = con.execute(f"SELECT arquivo, linha, texto FROM '{root}/csv_entrega.parquet' ORDER BY arquivo, linha").fetchall()
    files = {}
    for arquivo, _, texto in rows:
        files.setdefault(arquivo, []).append(bytes(texto))
    out, status = {t: [] for t in RAW_COLUMNS}, {}
    for arquivo, lines in files.items():
        table = next((t for s, t in FILE_SUFFIX_TABLE.items() if arquivo.endswith(s)), None)
        text = (b"\r\n".join(lines) + b"\r\n").decode("latin-1")
        records = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=";", quotechar='"') if r]
        header = [_fold(_clean(h)) for h in records[0]]
        data = records[1:]
        ok = table is not None and all(len(r) <= len(header) for r in data)
        status[arquivo] = (table, len(data) if ok else 0, ok)
        if not ok:
            continue
        for i, r in enumerate(data, start=1):
            values = dict(zip(header, r + [None] * (len(header) - len(r))))
            row = [values.get(c) for c in RAW_COLUMNS[table]]
            out[table].append((arquivo, i, *[None if v is None or v in NULL_TOKENS else v for v in row]))
    return out, status


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_parse_matches_brute_force(spark, sf):
    root = data_dir(sf)
    expected, _ = brute_force(root)
    for table, name in (("raw_viagem", "parse_delivery_trips"), ("raw_trecho", "parse_delivery_legs"),
                        ("raw_pagamento", "parse_delivery_payments"), ("raw_passagem", "parse_delivery_tickets")):
        got = sorted(tuple(r) for r in getattr(jobs, name)(spark, root).collect())
        assert got == sorted(expected[table]), table


def test_headers_clean_and_fold_to_raw_columns(spark):
    root = data_dir("sf0.01")
    rows = jobs.clean_delivery_headers(spark, root).collect()
    by_file = {}
    for r in rows:
        assert r.cabecalho == r.cabecalho.strip() and '"' not in r.cabecalho and "\u00a0" not in r.cabecalho
        by_file.setdefault(r.arquivo, []).append((r.posicao, _fold(r.cabecalho)))
    for arquivo, cols in by_file.items():
        table = next(t for s, t in FILE_SUFFIX_TABLE.items() if arquivo.endswith(s))
        assert [c for _, c in sorted(cols)] == list(RAW_COLUMNS[table])


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_ingest_reports_each_file_and_reruns_load_nothing_twice(spark, workdir, sf):
    root = data_dir(sf)
    _, status = brute_force(root)
    first = {r.arquivo: (r.tabela, r.linhas, r.ok) for r in jobs.ingest_delivery(spark, root, workdir).collect()}
    assert first == status
    again = {r.arquivo: (r.tabela, r.linhas, r.ok) for r in jobs.ingest_delivery(spark, root, workdir).collect()}
    assert again == status
    from percurso.sources.store import TableStore
    store = TableStore(spark, workdir)
    for table in RAW_COLUMNS:
        before = spark.read.parquet(f"{root}/{table}.parquet").count()
        added = sum(n for t, n, ok in status.values() if t == table and ok)
        df = store.read(table)
        assert df.count() == before + added
        assert df.select("ordem_carga").distinct().count() == before + added
        old_max = spark.read.parquet(f"{root}/{table}.parquet").agg({"ordem_carga": "max"}).first()[0]
        assert df.filter(df.arquivo.startswith("remessa")).filter(df.ordem_carga <= old_max).count() == 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_overwrite_replaces_fed_tables_only(spark, workdir, sf):
    root = data_dir(sf)
    _, status = brute_force(root)
    got = {r.tabela: (r.linhas, r.substituida) for r in jobs.ingest_delivery_overwrite(spark, root, workdir).collect()}
    for table in RAW_COLUMNS:
        fed = [n for t, n, ok in status.values() if t == table and ok]
        if fed:
            assert got[table] == (sum(fed), True)
        else:
            assert got[table] == (spark.read.parquet(f"{root}/{table}.parquet").count(), False)


FIELD = st.one_of(st.sampled_from(["", "NA", "null", " x ", "a;b", 'di"z', "linha\nquebrada", "Ação", "1,50"]),
                  st.text(alphabet="abcÁé;\" \n0,", max_size=6))
RECORDS = st.lists(st.lists(FIELD, min_size=1, max_size=10), min_size=1, max_size=12)


@settings(max_examples=10, deadline=None)
@given(RECORDS, st.booleans())
def test_parser_matches_python_csv_on_generated_files(spark, records, long_row):
    # Made-up leg records written the way the exports are: ';', minimal quoting, CRLF.
    header = list(RAW_COLUMNS["raw_trecho"])
    rows = [r[:len(header)] for r in records]
    if long_row:
        rows.append(["extra"] * (len(header) + 1))
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";", quotechar='"', lineterminator="\r\n").writerows([header] + rows)
    text = buffer.getvalue()
    lines = text.split("\r\n")[:-1]
    arquivo = "gerado_001/2025_Trecho.csv"
    table = spark.createDataFrame(
        [(i, arquivo, i, line.encode("latin-1")) for i, line in enumerate(lines, start=1)],
        "ordem long, arquivo string, linha long, texto binary")
    got = sorted(tuple(r) for r in parse_records(table, "raw_trecho").collect())
    parsed = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=";", quotechar='"') if r][1:]
    if long_row:
        assert got == []
        return
    expected = []
    for i, r in enumerate(parsed, start=1):
        padded = r + [None] * (len(header) - len(r))
        expected.append((arquivo, i, *[None if v is None or v in NULL_TOKENS else v for v in padded]))
    assert got == sorted(expected)


def test_files_loaded_one_by_one_get_the_same_ordinals(spark, workdir):
    from percurso.plans.ingest import ingest_delivery
    from percurso.sources.store import TableStore
    lines = spark.read.parquet(f"{data_dir('odd')}/csv_entrega.parquet")
    together, apart = (TableStore(spark, f"{workdir}/{name}") for name in ("together", "apart"))
    loaded = [r for r in ingest_delivery(together, lines).collect() if r.ok]
    for _ in loaded:
        ingest_delivery(apart, lines, max_files=1)
    for table in {r.tabela for r in loaded}:
        a, b = (sorted(map(repr, s.read(table).drop("carga_ts").collect())) for s in (together, apart))
        assert a == b and len(a) == together.read(table).select("ordem_carga").distinct().count()


def test_loading_shuffles_no_text(spark):
    from percurso.sources.delivery import file_facts, records_to_load
    lines = spark.read.parquet(f"{data_dir('odd')}/csv_entrega.parquet")
    files = [f for f in file_facts(lines) if f.ok]
    plan = records_to_load(lines, files, {f.tabela: 0 for f in files})._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "Exchange rangepartitioning" not in plan and "Window" not in plan


def test_a_file_with_only_a_header_leaves_its_table_readable(spark, workdir):
    # made-up delivery files: one with a header alone, one with a record
    from percurso.plans.ingest import ingest_delivery, ingest_delivery_overwrite
    from percurso.sources.store import TableStore
    header = ";".join(RAW_COLUMNS["raw_pagamento"]).encode()
    lines = spark.createDataFrame([(1, "a/2024_Pagamento.csv", 1, header), (2, "a/2025_Passagem.csv", 1, header),
                                   (3, "b/2025_Pagamento.csv", 1, header), (4, "b/2025_Pagamento.csv", 2, b"7;;;;;1,00")],
                                  "ordem long, arquivo string, linha long, texto binary")
    for name, load in (("append", ingest_delivery), ("replace", ingest_delivery_overwrite)):
        store = TableStore(spark, f"{workdir}/{name}")
        rows = sorted((r.tabela, r.linhas) for r in load(store, lines).collect())
        assert rows == [("raw_pagamento", 0)] * (name == "append") + [("raw_pagamento", 1), ("raw_passagem", 0)]
        assert store.read("raw_pagamento").count() == 1 and store.read("raw_passagem").isEmpty()
