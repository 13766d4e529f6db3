"""The quality report from counts that add up over loads.

Every declared rule can be judged from counts per load: rows that break a rule on their own, rows per trip key, and
legs per key and sequence. They are kept as a table, so a new load is scanned alone and its
counts join those of the loads before it, while the report over all rows stays exact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from percurso.frames import literal_frame
from percurso.functions.keys import coerce_key
from percurso.functions.money import parse_amount
from percurso.plans.quality import (CHILD_TABLES, FOREIGN_KEY, LEG_SEQUENCE, NON_NEGATIVE, NON_NEGATIVE_COLUMNS, NOT_NULL,
                                    NOT_NULL_COLUMNS, PRIMARY_KEY, TABLE_RULES)
from percurso.schemas import KEY
from percurso.sources.store import TableStore

ROWS, PARENT = "linhas", "viagem"


def counted(measure: str, when: Column | None = None, key: Column | None = None) -> Column:
    """What a row adds to the counts: one under ``measure`` and ``key``, if ``when`` holds."""
    entry = F.struct(F.lit(measure).alias("medida"), (F.lit(None) if key is None else key).cast("string").alias("chave"))
    return entry if when is None else F.when(when, entry)


def rule_counts(raw: DataFrame, table: str) -> DataFrame:
    """Counts of one raw table (``tabela``, ``medida``, ``chave``, ``n``) from one scan, added up within each task first."""
    key = coerce_key(F.col(KEY))
    entries = [counted(ROWS),
               counted(NOT_NULL, reduce(Column.__or__, [F.col(c).isNull() for c in NOT_NULL_COLUMNS[table]])),
               counted(NON_NEGATIVE, reduce(Column.__or__, [F.coalesce(parse_amount(F.col(c)) < 0, F.lit(False))
                                                            for c in NON_NEGATIVE_COLUMNS[table]]))]
    if table in CHILD_TABLES:
        entries.append(counted(FOREIGN_KEY, key.isNotNull(), key))
    else:
        entries += [counted(PRIMARY_KEY, None, F.col(KEY)),
                    counted(PARENT, key.isNotNull() & F.col("nome_do_orgao_superior").isNotNull(), key)]
    if LEG_SEQUENCE in TABLE_RULES[table]:
        sequence = coerce_key(F.col("sequencia_trecho"))
        entries.append(counted(LEG_SEQUENCE, key.isNotNull() & sequence.isNotNull(), F.concat_ws(" ", key, sequence)))
    return (raw.select(F.explode(F.array_compact(F.array(*entries))).alias("entry")).groupBy("entry.medida", "entry.chave")
            .agg(F.count(F.lit(1)).alias("n")).select(F.lit(table).alias("tabela"), "medida", "chave", "n"))


def add_new_loads(store: TableStore, raws: dict[str, DataFrame], table: str = "contagens_qualidade") -> DataFrame:
    """Count the loads of ``raws`` that ``table`` doesn't have yet, in one commit; returns all counts."""
    known = store.committed_sources(table) if store.exists(table) else set()
    parts, added = [], []
    for name, raw in raws.items():
        loads = [r.arquivo for r in raw.select("arquivo").distinct().collect()]
        new = [load for load in loads if f"{name}:{load}" not in known]
        if new or not known:
            parts.append(rule_counts(raw if len(new) == len(loads) else raw.filter(F.col("arquivo").isin(new)), name))
            added += [f"{name}:{load}" for load in new]
    if parts:
        store.append(table, reduce(DataFrame.unionByName, parts), sources=added)
    return store.read(table)


def report(counts: DataFrame, tables: list[str]) -> DataFrame:
    """Rows breaking each rule per raw table, zero counts included, beside the table size.

    Rows without a key, or with one that others hold too, break the primary key; keys without a trip are orphans.
    """
    totals = counts.groupBy("tabela", "medida", "chave").agg(F.sum("n").alias("n"))
    trips = totals.filter(F.col("medida") == PARENT).select("chave").distinct()
    orphans = totals.filter(F.col("medida") == FOREIGN_KEY).join(trips, "chave", "left_anti").select(*totals.columns)
    repeated = F.col("medida").isin(PRIMARY_KEY, LEG_SEQUENCE) & (F.col("chave").isNull() | (F.col("n") > 1))
    broken = totals.filter(F.col("medida").isin(NOT_NULL, NON_NEGATIVE) | repeated).unionByName(orphans)
    found = broken.groupBy("tabela", F.col("medida").alias("regra")).agg(F.sum("n").alias("violacoes"))
    sizes = totals.filter(F.col("medida") == ROWS).select("tabela", F.col("n").alias("linhas"))
    rules = literal_frame(counts.sparkSession, [(t, r) for t in tables for r in TABLE_RULES[t]], "tabela string, regra string")
    return (rules.join(F.broadcast(found), ["tabela", "regra"], "left").join(F.broadcast(sizes), "tabela", "left")
            .select("tabela", "regra", F.coalesce("violacoes", F.lit(0)).alias("violacoes"), F.coalesce("linhas", F.lit(0)).alias("linhas")))
