"""Loading a folder of yearly CSV exports into the raw tables, with a report of every expected file.

File names are ``YEAR_Entity.csv``. Wherever a folder holds a file of a year, all four entities of
that year are expected there, so a load that looks complete but lacks a file is noticed.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from percurso.frames import literal_frame
from percurso.operators.ranking import exact_rank
from percurso.plans.ingest import committed_rows, ingest_delivery
from percurso.schemas import FILE_SUFFIX_TABLE, RAW_COLUMNS, RAW_TABLES
from percurso.sources.csv_files import csv_file_names, delivery_lines
from percurso.sources.delivery import target_table
from percurso.sources.store import TableStore

REPORT = "arquivo string, tabela string, situacao string, linhas bigint, segundos double"
ADDED = "arquivo string, registro bigint, tabela string, posicao bigint, valores array<string>"


def expected_files(names: list[str]) -> list[str]:
    """``names`` and the files missing beside them, in code-point order."""
    years = {(folder, name.split("_", 1)[0]) for folder, name in (n.rsplit("/", 1) for n in names)
             if name[:4].isdigit() and name[4:5] == "_"}
    return sorted({*names, *(f"{folder}/{year}{suffix}" for folder, year in years for suffix in FILE_SUFFIX_TABLE)})


def added_rows(store: TableStore, table: str, counts: dict[str, int]) -> DataFrame:
    """The rows that files (with their row ``counts``) added to ``table``, numbered per file and overall."""
    names = sorted(counts)
    before = [sum(counts[n] for n in names[:i]) for i in range(len(names))]
    ranked = exact_rank(store.read_sources(table, names), ["ordem_carga"], descending=False, out="posicao",
                        out_type="bigint")
    files = literal_frame(store.spark, list(zip(names, before)), "arquivo string, _before bigint")
    return ranked.join(files, "arquivo").select(
        "arquivo", (F.col("posicao") - F.col("_before")).alias("registro"), F.lit(table).alias("tabela"), "posicao",
        F.array(*RAW_COLUMNS[table]).alias("valores"))


def load_csv_folder(store: TableStore, path: str) -> tuple[DataFrame, DataFrame]:
    """Append the CSV files under ``path`` to the raw tables; returns the rows added and the report.

    The report says of every expected file whether it is loaded (``carregado``), absent
    (``ausente``) or failed (``falhou``), its rows, and the seconds from the start of the load until the
    file was in its table or known to have failed; all files are parsed together. A file that an earlier load added stays as it is and adds nothing.
    """
    began = time.time()
    earlier = {s for t in RAW_TABLES if store.exists(t) for s in store.committed_sources(t)}
    present = csv_file_names(store.spark, path)
    if present:
        ingest_delivery(store, delivery_lines(store.spark, path))
    checked = time.time()
    stored_at = {s: e["time"] for t in RAW_TABLES if store.exists(t) for e in store.live_commits(t) for s in e["sources"]}
    done = {s: n for t in RAW_TABLES if store.exists(t) for s, n in committed_rows(store, t).items()}
    report, added = [], {t: {} for t in RAW_TABLES}
    for name in expected_files(present):
        table = target_table(name)
        if name not in present:
            report.append((name, table, "ausente", 0, 0.0))
        elif name not in done:
            report.append((name, table, "falhou", 0, checked - began))
        else:
            report.append((name, table, "carregado", done[name], max(0.0, stored_at[name] - began)))
            if name not in earlier:
                added[table][name] = done[name]
    parts = [added_rows(store, t, counts) for t, counts in added.items() if counts]
    rows = reduce(DataFrame.unionByName, parts) if parts else literal_frame(store.spark, [], ADDED)
    return rows, literal_frame(store.spark, report, REPORT)
