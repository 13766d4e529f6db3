"""CSV delivery -> raw tables.

All records of a delivery are parsed and written by one Spark job into a staging folder,
partitioned by table and file. Each file then becomes part of its raw table through its
own commit, in delivery order, so every file is either wholly in its table or not at
all. A rerun skips the files already committed, so a stopped load can simply be started
again. Files with a record longer than their header fail whole and add nothing. A file with only
a header is loaded with no rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from percurso.frames import literal_frame
from percurso.plans.layers import raw_schema
from percurso.schemas import RAW_COLUMNS, RAW_TABLES
from percurso.sources.delivery import FileFacts, file_facts, load_ordinals, records_to_load
from percurso.sources.store import TableStore

STATUS_SCHEMA = "arquivo string, tabela string, linhas bigint, ok boolean"


def table_high_marks(store: TableStore, tables: list[str]) -> dict[str, tuple[int, dt.datetime | None]]:
    """Largest load ordinal and load time of each table, from commit notes or one scan."""
    marks: dict[str, tuple[int, dt.datetime | None]] = {}
    unknown = []
    for t in tables:
        live = store.live_commits(t) if store.exists(t) else []
        if not live:
            marks[t] = (0, None)
        elif all("max_ordem" in e for e in live):
            ordem = max(e["max_ordem"] for e in live)
            times = [dt.datetime.fromisoformat(e["max_carga_ts"]) for e in live if e.get("max_carga_ts")]
            marks[t] = (ordem, max(times) if times else None)
        else:
            unknown.append(t)
    if unknown:
        parts = [store.read(t).agg(F.lit(t).alias("t"), F.max("ordem_carga").alias("o"),
                                   F.max("carga_ts").alias("ts")) for t in unknown]
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        for r in union.collect():
            ts = r["ts"].replace(tzinfo=dt.timezone.utc) if r["ts"] is not None else None
            marks[r["t"]] = (int(r["o"] or 0), ts)
    return marks


def stage_delivery(store: TableStore, lines: DataFrame, files: list[FileFacts], bases: dict[str, int],
                   loaded_at: dt.datetime) -> dict[str, str]:
    """Write the records of ``files`` once; returns the staged folder of each file that has records."""
    if not any(f.records for f in files):
        return {}
    staged = (records_to_load(lines, files, bases)
              .withColumn("carga_ts", F.lit(loaded_at).cast("timestamp"))
              .withColumnRenamed("tabela", "_table"))
    folder = f"{store.root}/_staging/{uuid.uuid4().hex}"
    staged.write.mode("errorifexists").partitionBy("_table", "_file").parquet(folder)
    return {f.arquivo: f"{folder}/_table={f.tabela}/_file={i}" for i, f in enumerate(files) if f.records}


def ingest_delivery(store: TableStore, lines: DataFrame, *, max_files: int | None = None,
                    loaded_at: dt.datetime | None = None) -> DataFrame:
    """Append every valid delivery file to its raw table; one status row per file.

    ``max_files`` bounds how many new files this run commits (the rest wait for the next
    run). Files already committed by an earlier run are reported with their rows and not
    loaded again.
    """
    spark = lines.sparkSession
    facts = file_facts(lines)
    done = {t: store.committed_sources(t) if store.exists(t) else set() for t in RAW_TABLES}
    pending = [f for f in facts if f.ok and f.arquivo not in done[f.tabela]]
    if max_files is not None:
        pending = pending[:max_files]
    tables = sorted({f.tabela for f in pending})
    marks = table_high_marks(store, tables)
    now = loaded_at or dt.datetime.now(dt.timezone.utc)
    latest = max([now] + [m[1] for m in marks.values() if m[1] is not None])
    bases = {t: marks[t][0] for t in tables}
    staged = stage_delivery(store, lines, pending, bases, latest)
    for f, before in zip(pending, load_ordinals(pending, bases)):
        paths = [staged[f.arquivo]] if f.records else []
        store.commit_paths(f.tabela, paths, mode="append", schema=raw_schema(f.tabela),
                           rows=f.records, sources=[f.arquivo],
                           max_ordem=before + f.last_line,
                           max_carga_ts=latest.isoformat())
    committed = {t: committed_rows(store, t) for t in RAW_TABLES if store.exists(t)}
    rows = []
    for f in facts:
        if f.tabela is None or not f.ok:
            rows.append((f.arquivo, f.tabela, 0, False))
        elif f.arquivo in committed.get(f.tabela, {}):
            rows.append((f.arquivo, f.tabela, committed[f.tabela][f.arquivo], True))
    return literal_frame(spark, rows, STATUS_SCHEMA)


def committed_rows(store: TableStore, table: str) -> dict[str, int]:
    """Rows that each file added to ``table`` when it was loaded."""
    return {s: e.get("source_rows", {}).get(s, e.get("rows") or 0)
            for e in store.live_commits(table) for s in e.get("sources", [])}


def ingest_delivery_overwrite(store: TableStore, lines: DataFrame, *,
                              loaded_at: dt.datetime | None = None) -> DataFrame:
    """Replace each raw table fed by a valid delivery file with the delivery's records.

    Tables that receive no valid file keep their rows. One row per raw table: rows after
    the job and whether it was replaced. Each replacement is a single commit, so a failure
    leaves the old rows in place.
    """
    spark = lines.sparkSession
    facts = file_facts(lines)
    valid = [f for f in facts if f.ok]
    now = loaded_at or dt.datetime.now(dt.timezone.utc)
    tables = sorted({f.tabela for f in valid})
    staged = stage_delivery(store, lines, valid, {t: 0 for t in tables}, now)
    rows = []
    for t in RAW_TABLES:
        mine = [f for f in valid if f.tabela == t]
        if mine:
            total = sum(f.records for f in mine)
            store.commit_paths(t, [staged[f.arquivo] for f in mine if f.records], mode="replace", schema=raw_schema(t),
                               rows=total, sources=[f.arquivo for f in mine],
                               source_rows={f.arquivo: f.records for f in mine},
                               max_ordem=sum(f.last_line for f in mine),
                               max_carga_ts=now.isoformat())
            rows.append((t, total, True))
        elif store.exists(t):
            rows.append((t, None, False))
    counts = {r[0]: r[1] for r in rows}
    missing = [t for t, n in counts.items() if n is None]
    if missing:
        parts = [store.read(t).select(F.lit(t).alias("t")) for t in missing]
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        for r in union.groupBy("t").count().collect():
            counts[r["t"]] = int(r["count"])
        for t in missing:
            counts.setdefault(t, 0)
    return literal_frame(spark, [(t, counts[t], s) for t, _, s in rows],
                         "tabela string, linhas bigint, substituida boolean")
