"""Declared-schema rules as data-quality checks over the raw tables.

Each check returns the violating rows (never a yes/no), so they can be counted, tagged,
quarantined or used to refuse a write. Counts per key use partial aggregates and are
joined back with :func:`salted_join`, so a key held by a large share of the rows is
checked by many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from percurso.frames import literal_frame
from percurso.functions.dates import parse_date
from percurso.functions.keys import coerce_key
from percurso.functions.money import parse_amount
from percurso.operators.joins import salted_join
from percurso.operators.ranking import exact_rank
from percurso.plans import silver
from percurso.schemas import DECLARED_SILVER, DECLARED_SOURCES, KEY, TRIP_RENAMES
from percurso.sources.store import TableStore

# Rule names, as reported.
PRIMARY_KEY = "chave_primaria"
NOT_NULL = "nao_nulo"
NON_NEGATIVE = "nao_negativo"
FOREIGN_KEY = "chave_estrangeira"
LEG_SEQUENCE = "unicidade_trecho"

# Rules that apply to each raw table.
TABLE_RULES = {
    "raw_viagem": (PRIMARY_KEY, NOT_NULL, NON_NEGATIVE),
    "raw_trecho": (NOT_NULL, NON_NEGATIVE, FOREIGN_KEY, LEG_SEQUENCE),
    "raw_pagamento": (NOT_NULL, NON_NEGATIVE, FOREIGN_KEY),
    "raw_passagem": (NOT_NULL, NON_NEGATIVE, FOREIGN_KEY),
}

# Columns that must be present.
NOT_NULL_COLUMNS = {
    "raw_viagem": ("nome_do_orgao_superior",),
    "raw_trecho": (KEY,),
    "raw_pagamento": (KEY, "tipo_de_pagamento"),
    "raw_passagem": (KEY,),
}

# Amounts that must not be negative.
NON_NEGATIVE_COLUMNS = {
    "raw_viagem": ("valor_diarias",),
    "raw_trecho": ("numero_diarias",),
    "raw_pagamento": ("valor",),
    "raw_passagem": ("valor_da_passagem", "taxa_de_servico"),
}

CHILD_TABLES = ("raw_trecho", "raw_pagamento", "raw_passagem")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def check_trip_primary_key(raw: DataFrame, *, share_per_task: float | None = None) -> DataFrame:
    """Trip rows with a null key, or whose exact key text occurs in two or more rows."""
    nulls = raw.filter(F.col(KEY).isNull()).select(
        "ordem_carga", F.col(KEY).alias("id_viagem"), F.lit("chave_nula").alias("regra"),
        F.lit(None).cast("bigint").alias("ocorrencias"))
    keyed = raw.filter(F.col(KEY).isNotNull()).select("ordem_carga", KEY)
    counts = keyed.groupBy(KEY).agg(F.count(F.lit(1)).alias("ocorrencias")).filter(F.col("ocorrencias") > 1)
    repeated = salted_join(keyed, counts, KEY, spread=["ordem_carga"], share_per_task=share_per_task)
    repeated = repeated.select("ordem_carga", F.col(KEY).alias("id_viagem"),
                               F.lit("chave_repetida").alias("regra"), "ocorrencias")
    return nulls.unionByName(repeated)


def failing_cells(df: DataFrame, tests: list[tuple[str, F.Column, F.Column]]) -> DataFrame:
    """(ordem_carga, coluna, valor) for every (row, test) that fails, from one pass over ``df``.

    Each test is (column name, failure condition, reported value). All tests of a table
    are evaluated on the same scan; failing ones are exploded into rows.
    """
    cells = F.array(*[F.when(bad, F.struct(F.lit(name).alias("coluna"), value.cast("string").alias("valor")))
                      for name, bad, value in tests])
    return (df.select("ordem_carga", F.explode(F.array_compact(cells)).alias("_cell"))
            .select("ordem_carga", "_cell.coluna", "_cell.valor"))


def check_not_null(raws: dict[str, DataFrame]) -> DataFrame:
    """One row per (row, required column) whose value is null; blank text passes."""
    parts = [failing_cells(raws[t], [(c, F.col(c).isNull(), F.lit(None)) for c in cols])
             .select(F.lit(t).alias("tabela"), "ordem_carga", "coluna")
             for t, cols in NOT_NULL_COLUMNS.items() if t in raws]
    return _union(parts)


def check_nonnegative(raws: dict[str, DataFrame]) -> DataFrame:
    """One row per (row, amount column) whose parsed amount is below zero."""
    parts = []
    for t, cols in NON_NEGATIVE_COLUMNS.items():
        if t in raws:
            tests = [(c, parse_amount(F.col(c)) < 0, parse_amount(F.col(c))) for c in cols]
            parts.append(failing_cells(raws[t], tests).select(
                F.lit(t).alias("tabela"), "ordem_carga", "coluna", F.col("valor").cast("decimal(18,2)").alias("valor")))
    return _union(parts)


def cell_rule_violations(raws: dict[str, DataFrame]) -> DataFrame:
    """(tabela, ordem_carga, regra) for the not-null and non-negative rules, one scan per table."""
    parts = []
    for t, raw in raws.items():
        tests = [(NOT_NULL, F.col(c).isNull(), F.lit(None)) for c in NOT_NULL_COLUMNS.get(t, ())]
        tests += [(NON_NEGATIVE, parse_amount(F.col(c)) < 0, F.lit(None)) for c in NON_NEGATIVE_COLUMNS.get(t, ())]
        if tests:
            parts.append(failing_cells(raw, tests).select(F.lit(t).alias("tabela"), "ordem_carga",
                                                          F.col("coluna").alias("regra")))
    return _union(parts)


def parent_keys(trips_raw: DataFrame) -> DataFrame:
    """Distinct numeric keys of the cleaned trips."""
    trips = silver.silver_trips(trips_raw)
    return (trips.select(coerce_key(F.col("id_viagem")).alias("id_viagem"))
            .filter(F.col("id_viagem").isNotNull()).distinct())


def check_orphans(raws: dict[str, DataFrame], *, share_per_task: float | None = None) -> DataFrame:
    """Child rows whose coerced trip key matches no cleaned trip."""
    parents = parent_keys(raws["raw_viagem"])
    parts = []
    for t in CHILD_TABLES:
        if t not in raws:
            continue
        children = silver.keyed_children(raws[t]).select("ordem_carga", "id_viagem")
        orphans = salted_join(children, parents, "id_viagem", how="left_anti", spread=["ordem_carga"],
                              share_per_task=share_per_task)
        parts.append(orphans.select(F.lit(t).alias("tabela"), "ordem_carga", "id_viagem"))
    return _union(parts)


def check_leg_sequence_unique(legs_raw: DataFrame, *, share_per_task: float | None = None) -> DataFrame:
    """Legs whose (coerced key, coerced sequence) pair occurs in two or more rows."""
    pairs = (legs_raw.select("ordem_carga", coerce_key(F.col(KEY)).alias("id_viagem"),
                             coerce_key(F.col("sequencia_trecho")).alias("sequencia_trecho"))
             .filter(F.col("id_viagem").isNotNull() & F.col("sequencia_trecho").isNotNull()))
    keys = ["id_viagem", "sequencia_trecho"]
    counts = pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("ocorrencias")).filter(F.col("ocorrencias") > 1)
    dup = salted_join(pairs, counts, keys, spread=["ordem_carga"], share_per_task=share_per_task)
    return dup.select("ordem_carga", "id_viagem", "sequencia_trecho", "ocorrencias")


def _declared_rules(df: DataFrame, table: str, columns: dict[str, str]) -> DataFrame:
    """Values of ``df`` (raw names) that do not fit the declared types of ``table``, in one pass."""
    declared = dict(DECLARED_SILVER[table])
    tests = []
    for target, source in columns.items():
        kind = declared[target]
        raw_value = F.col(source)
        if kind.startswith("varchar"):
            limit = int(kind[len("varchar("):-1])
            bad, rule = F.length(raw_value) > limit, "comprimento"
        elif kind.startswith("decimal"):
            parsed = parse_amount(raw_value)
            bad = (raw_value.isNotNull() & parsed.isNull()) | (parsed.isNotNull() & parsed.try_cast(kind).isNull())
            rule = "precisao"
        elif kind == "date":
            bad, rule = raw_value.isNotNull() & parse_date(raw_value).isNull(), "tipo"
        else:
            parsed = coerce_key(raw_value)
            bad = raw_value.isNotNull() & (parsed.isNull() | parsed.try_cast(kind).isNull())
            rule = "tipo"
        tests.append((f"{source}|{rule}", bad, raw_value))
    return failing_cells(df, tests).select(
        F.lit(table).alias("tabela_declarada"), "ordem_carga",
        F.split("coluna", "[|]")[0].alias("coluna"), "valor", F.split("coluna", "[|]")[1].alias("regra"))


def check_declared_types(raws: dict[str, DataFrame]) -> DataFrame:
    """Raw values that do not fit the declared length, precision or type of their column.

    Lengths apply to text, precision to amounts (``decimal(10,2)``: at most 8 integer
    digits), and type to dates (d/m/yyyy) and integers. Unparsable text in a typed
    column counts as a type or precision violation.
    """
    trip_sources = {new: raw for raw, new in TRIP_RENAMES}
    parts = [_declared_rules(raws["raw_viagem"], "silver_viagem", trip_sources).withColumn(
        "tabela", F.lit("raw_viagem"))]
    for raw_table, declared in (("raw_passagem", "silver_passagem"), ("raw_pagamento", "silver_pagamento"),
                                ("raw_trecho", "silver_trecho")):
        if raw_table in raws:
            parts.append(_declared_rules(raws[raw_table], declared, DECLARED_SOURCES[declared])
                         .withColumn("tabela", F.lit(raw_table)))
    return _union(parts).select("tabela", "ordem_carga", "tabela_declarada", "coluna", "valor", "regra")


def rule_violations(raws: dict[str, DataFrame], *, share_per_task: float | None = None) -> DataFrame:
    """(tabela, ordem_carga, regra) for every rule each raw row breaks (duplicates possible)."""
    parts = [
        check_trip_primary_key(raws["raw_viagem"], share_per_task=share_per_task).select(
            F.lit("raw_viagem").alias("tabela"), "ordem_carga", F.lit(PRIMARY_KEY).alias("regra")),
        cell_rule_violations(raws),
        check_orphans(raws, share_per_task=share_per_task).select(
            "tabela", "ordem_carga", F.lit(FOREIGN_KEY).alias("regra")),
    ]
    if "raw_trecho" in raws:
        parts.append(check_leg_sequence_unique(raws["raw_trecho"], share_per_task=share_per_task).select(
            F.lit("raw_trecho").alias("tabela"), "ordem_carga", F.lit(LEG_SEQUENCE).alias("regra")))
    return _union(parts)


def quarantine_tags(violations: DataFrame) -> DataFrame:
    """One row per quarantined raw row with the sorted distinct rules it breaks."""
    return violations.groupBy("tabela", "ordem_carga").agg(
        F.array_sort(F.collect_set("regra")).alias("regras"))


def split_clean_quarantined(store: TableStore, raw: DataFrame, table: str, tags: DataFrame) -> None:
    """Write the whole rows of one raw table to ``limpo_<table>`` or, with ``regras``, to ``quarentena_<table>``.

    Rows meet their tags once, by the unique load ordinal, and both tables are written in that pass.
    """
    mine = tags.filter(F.col("tabela") == table).select("ordem_carga", "regras")
    marked = raw.join(mine, "ordem_carga", "left")
    folder, rows = store.write_parts(marked.withColumn("_quarentena", F.col("regras").isNotNull()), table, ["_quarentena"])
    written = store.spark.read.parquet(folder).groupBy("_quarentena").count().collect() if rows else []
    counts = {r["_quarentena"]: r["count"] for r in written}
    for target, bad, schema in ((f"quarentena_{table}", "true", marked.schema), (f"limpo_{table}", "false", marked.drop("regras").schema)):
        paths = [f"{folder}/_quarentena={bad}"] if bad in counts else []
        store.commit_paths(target, paths, mode="replace", schema=schema, rows=counts.get(bad, 0))


def write_gate_report(raws: dict[str, DataFrame], violations: DataFrame) -> DataFrame:
    """Per raw table: distinct violating rows and whether the declared table may be written."""
    spark = next(iter(raws.values())).sparkSession
    counts = violations.groupBy("tabela").agg(F.countDistinct("ordem_carga").alias("violacoes"))
    tables = literal_frame(spark, [(t,) for t in TABLE_RULES if t in raws], "tabela string")
    return (F.broadcast(tables).join(counts, "tabela", "left")
            .select("tabela", F.coalesce(F.col("violacoes"), F.lit(0)).alias("violacoes"))
            .withColumn("gravada", F.col("violacoes") == 0))


def surrogate_ids(raws: dict[str, DataFrame]) -> DataFrame:
    """Gapless ids 1..n in load order for the rows that enter each cleaned child table."""
    entering = {
        "raw_pagamento": silver.silver_payments(raws["raw_pagamento"], keep_load_order=True),
        "raw_trecho": silver.silver_legs(raws["raw_trecho"], keep_load_order=True),
        "raw_passagem": silver.silver_tickets(raws["raw_passagem"], keep_load_order=True),
    }
    parts = []
    for t, df in entering.items():
        ranked = exact_rank(df.select("ordem_carga"), ["ordem_carga"], descending=False, out="id",
                            out_type="bigint", materialize=False)
        parts.append(ranked.select(F.lit(t).alias("tabela"), "ordem_carga", "id"))
    return _union(parts)
