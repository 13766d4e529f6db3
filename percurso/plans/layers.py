"""The declared layer tables: empty typed tables up front, and the full-width silver build.

Parquet tables cannot enforce keys or checks, so the declared constraints travel as table
metadata and are enforced by the quality checks: a declared silver table is written only
when its raw rows break no rule, and otherwise keeps its previous contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from percurso.frames import literal_frame
from percurso.functions.dates import parse_date
from percurso.functions.keys import coerce_key
from percurso.functions.money import parse_amount
from percurso.operators.ranking import exact_rank
from percurso.plans import quality, silver
from percurso.schemas import DECLARED_SILVER, DECLARED_SOURCES, RAW_COLUMNS
from percurso.sources.store import TableStore

# Declared constraints of each silver table, as text.
DECLARED_CONSTRAINTS = {
    "silver_viagem": ("PRIMARY KEY (id_viagem)", "nome_orgao_superior NOT NULL", "CHECK (valor_diarias >= 0)"),
    "silver_passagem": ("PRIMARY KEY (id_passagem)", "id_viagem NOT NULL",
                        "FOREIGN KEY (id_viagem) REFERENCES silver_viagem", "CHECK (valor_passagem >= 0)",
                        "CHECK (taxa_servico >= 0)"),
    "silver_pagamento": ("PRIMARY KEY (id_pagamento)", "id_viagem NOT NULL", "tipo_pagamento NOT NULL",
                         "FOREIGN KEY (id_viagem) REFERENCES silver_viagem", "CHECK (valor >= 0)"),
    "silver_trecho": ("PRIMARY KEY (id_trecho)", "id_viagem NOT NULL",
                      "FOREIGN KEY (id_viagem) REFERENCES silver_viagem", "CHECK (numero_diarias >= 0)",
                      "UNIQUE (id_viagem, sequencia_trecho)"),
}

RAW_OF_DECLARED = {"silver_viagem": "raw_viagem", "silver_passagem": "raw_passagem",
                   "silver_pagamento": "raw_pagamento", "silver_trecho": "raw_trecho"}
DECLARED_OF_RAW = {raw: declared for declared, raw in RAW_OF_DECLARED.items()}

def _spark_type(kind: str):
    """Spark type of a declared column type; amounts are widened so no value is lost."""
    if kind.startswith("varchar"):
        return StringType()
    if kind.startswith("decimal"):
        return DecimalType(18, 2) if kind == "decimal(10,2)" else DecimalType(20, 2)
    return {"int": IntegerType(), "date": DateType()}[kind]


def declared_schema(table: str) -> StructType:
    """Spark schema of a declared silver table."""
    fields = [StructField(c, _spark_type(k)) for c, k in DECLARED_SILVER[table]]
    if table in DECLARED_SOURCES:
        fields[0] = StructField(fields[0].name, LongType())  # a surrogate id, which can outgrow an int
    return StructType(fields)


def raw_schema(table: str) -> StructType:
    """Schema of a raw table: the three load columns, then every data column as text."""
    load = [StructField("ordem_carga", LongType(), False), StructField("arquivo", StringType(), False),
            StructField("carga_ts", TimestampType(), False)]
    return StructType(load + [StructField(c, StringType()) for c in RAW_COLUMNS[table]])


def create_layer_tables(spark: SparkSession, store: TableStore) -> DataFrame:
    """Create the empty raw and declared silver tables; returns what was created."""
    rows = []
    for table in RAW_COLUMNS:
        schema = raw_schema(table)
        if not store.exists(table):
            store.replace(table, literal_frame(spark, [], schema))
        rows.append((table, "raw", len(schema.fields), []))
    for table in DECLARED_SILVER:
        schema = declared_schema(table)
        if not store.exists(table):
            store.commit_paths(table, [], mode="replace", schema=schema, rows=0,
                               constraints=list(DECLARED_CONSTRAINTS[table]))
        rows.append((table, "silver", len(schema.fields), list(DECLARED_CONSTRAINTS[table])))
    return literal_frame(spark, rows, "tabela string, camada string, colunas int, restricoes array<string>")


def _with_ids(df: DataFrame, name: str) -> DataFrame:
    return exact_rank(df, ["ordem_carga"], descending=False, out=name, out_type="bigint", materialize=False)


def declared_tables(raws: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The full-width declared silver tables built from the raw tables.

    Trips are cleaned as in :func:`percurso.plans.silver.silver_trips`. Child rows keep
    every raw row, with the trip key as text, amounts parsed but not clipped, dates
    parsed, and a gapless surrogate id in load order.
    """
    out = {}
    if "raw_viagem" in raws:
        trips = silver.silver_trips(raws["raw_viagem"])
        out["silver_viagem"] = trips.select(*[c for c, _ in DECLARED_SILVER["silver_viagem"]])
    for declared, sources in DECLARED_SOURCES.items():
        raw_table = RAW_OF_DECLARED[declared]
        if raw_table not in raws:
            continue
        kinds = dict(DECLARED_SILVER[declared])
        cols = []
        for target, source in sources.items():
            c = F.col(source)
            kind = kinds[target]
            if kind.startswith("decimal"):
                c = parse_amount(c)
            elif kind == "date":
                c = parse_date(c)
            elif kind == "int":
                c = coerce_key(c).try_cast("int")
            cols.append(c.alias(target))
        id_col = DECLARED_SILVER[declared][0][0]
        with_ids = _with_ids(raws[raw_table].select("ordem_carga", *cols), id_col)
        out[declared] = with_ids.select(*[c for c, _ in DECLARED_SILVER[declared]])
    return out


def build_declared(raws: dict[str, DataFrame], store: TableStore, *, check_types: bool = False,
                   share_per_task: float | None = None) -> DataFrame:
    """Write each declared silver table whose raw rows break no rule; report every table.

    With ``check_types``, values that do not fit a column's declared length, precision or
    type count as well.

    Returns one row per raw table: ``tabela``, ``violacoes`` (distinct violating rows),
    ``gravada`` (written), ``linhas`` (rows written, null when refused).
    """
    violations = quality.rule_violations(raws, share_per_task=share_per_task)
    if check_types:
        violations = violations.unionByName(quality.check_declared_types(raws).select("tabela", "ordem_carga", "regra"))
    report = quality.write_gate_report(raws, violations).collect()
    tables = declared_tables(raws)
    spark = next(iter(raws.values())).sparkSession
    rows = []
    for r in report:
        declared = DECLARED_OF_RAW[r["tabela"]]
        written = None
        if r["gravada"]:
            written = store.replace(declared, tables[declared])
        rows.append((r["tabela"], int(r["violacoes"]), bool(r["gravada"]), written))
    return literal_frame(spark, rows, "tabela string, violacoes bigint, gravada boolean, linhas bigint")

