"""Equivalent SQL (DuckDB dialect) for the quality checks."""

from percurso.plans.gold_sql import coerce_key_sql
from percurso.plans.silver_sql import KEY, SILVER_TRIPS_CTE, parse_amount_sql

CHECK_TRIP_PRIMARY_KEY_SQL = f"""SELECT ordem_carga, {KEY} AS id_viagem, 'chave_nula' AS regra, NULL::BIGINT AS ocorrencias
FROM raw_viagem WHERE {KEY} IS NULL
UNION ALL
SELECT ordem_carga, id_viagem, 'chave_repetida', ocorrencias FROM (
  SELECT ordem_carga, {KEY} AS id_viagem, count(*) OVER (PARTITION BY {KEY}) AS ocorrencias
  FROM raw_viagem WHERE {KEY} IS NOT NULL) WHERE ocorrencias > 1"""

_NOT_NULL = (("raw_viagem", "nome_do_orgao_superior"), ("raw_trecho", KEY), ("raw_pagamento", KEY),
             ("raw_pagamento", "tipo_de_pagamento"), ("raw_passagem", KEY))
CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tabela, ordem_carga, '{c}' AS coluna FROM {t} WHERE {c} IS NULL" for t, c in _NOT_NULL)

_NON_NEGATIVE = (("raw_viagem", "valor_diarias"), ("raw_trecho", "numero_diarias"), ("raw_pagamento", "valor"),
                 ("raw_passagem", "valor_da_passagem"), ("raw_passagem", "taxa_de_servico"))
CHECK_NONNEGATIVE_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (SELECT '{t}' AS tabela, ordem_carga, '{c}' AS coluna, {parse_amount_sql(c)} AS valor
  FROM {t}) WHERE valor < 0""" for t, c in _NON_NEGATIVE)

_PARENTS = f"""parents AS (
  SELECT DISTINCT {coerce_key_sql('id_viagem')} AS k FROM silver_trips WHERE {coerce_key_sql('id_viagem')} IS NOT NULL
)"""

CHECK_ORPHANS_SQL = f"""WITH {SILVER_TRIPS_CTE}, {_PARENTS}
""" + "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS tabela, ordem_carga, {coerce_key_sql(KEY)} AS id_viagem FROM {t}
WHERE {coerce_key_sql(KEY)} IS NOT NULL AND {coerce_key_sql(KEY)} NOT IN (SELECT k FROM parents)"""
    for t in ("raw_trecho", "raw_pagamento", "raw_passagem"))

_LEG_PAIRS = f"""pairs AS (
  SELECT ordem_carga, {coerce_key_sql(KEY)} AS id_viagem, {coerce_key_sql('sequencia_trecho')} AS sequencia_trecho
  FROM raw_trecho
)"""

CHECK_LEG_SEQUENCE_UNIQUE_SQL = f"""WITH {_LEG_PAIRS}
SELECT * FROM (
  SELECT ordem_carga, id_viagem, sequencia_trecho,
         count(*) OVER (PARTITION BY id_viagem, sequencia_trecho) AS ocorrencias
  FROM pairs WHERE id_viagem IS NOT NULL AND sequencia_trecho IS NOT NULL
) WHERE ocorrencias > 1"""

VIOLATIONS_CTE = f"""{SILVER_TRIPS_CTE}, {_PARENTS}, {_LEG_PAIRS},
violations AS (
  SELECT 'raw_viagem' AS tabela, ordem_carga, 'chave_primaria' AS regra FROM ({CHECK_TRIP_PRIMARY_KEY_SQL})
  UNION ALL SELECT tabela, ordem_carga, 'nao_nulo' FROM ({CHECK_NOT_NULL_SQL})
  UNION ALL SELECT tabela, ordem_carga, 'nao_negativo' FROM ({CHECK_NONNEGATIVE_SQL})
  UNION ALL SELECT tabela, ordem_carga, 'chave_estrangeira' FROM (""" + "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS tabela, ordem_carga FROM {t}
WHERE {coerce_key_sql(KEY)} IS NOT NULL AND {coerce_key_sql(KEY)} NOT IN (SELECT k FROM parents)"""
    for t in ("raw_trecho", "raw_pagamento", "raw_passagem")) + """)
  UNION ALL SELECT 'raw_trecho', ordem_carga, 'unicidade_trecho' FROM (
    SELECT ordem_carga, count(*) OVER (PARTITION BY id_viagem, sequencia_trecho) AS n
    FROM pairs WHERE id_viagem IS NOT NULL AND sequencia_trecho IS NOT NULL) WHERE n > 1
)"""

_RULES = """rules(tabela, regra) AS (VALUES
  ('raw_viagem', 'chave_primaria'), ('raw_viagem', 'nao_nulo'), ('raw_viagem', 'nao_negativo'),
  ('raw_trecho', 'nao_nulo'), ('raw_trecho', 'nao_negativo'), ('raw_trecho', 'chave_estrangeira'),
  ('raw_trecho', 'unicidade_trecho'),
  ('raw_pagamento', 'nao_nulo'), ('raw_pagamento', 'nao_negativo'), ('raw_pagamento', 'chave_estrangeira'),
  ('raw_passagem', 'nao_nulo'), ('raw_passagem', 'nao_negativo'), ('raw_passagem', 'chave_estrangeira')
), sizes AS (
  SELECT 'raw_viagem' AS tabela, count(*) AS linhas FROM raw_viagem
  UNION ALL SELECT 'raw_trecho', count(*) FROM raw_trecho
  UNION ALL SELECT 'raw_pagamento', count(*) FROM raw_pagamento
  UNION ALL SELECT 'raw_passagem', count(*) FROM raw_passagem
)"""

QUALITY_REPORT_SQL = f"""WITH {VIOLATIONS_CTE}, {_RULES}
SELECT r.tabela, r.regra, count(DISTINCT v.ordem_carga) AS violacoes, s.linhas
FROM rules r LEFT JOIN violations v USING (tabela, regra) JOIN sizes s USING (tabela)
GROUP BY r.tabela, r.regra, s.linhas"""

QUARANTINE_BAD_ROWS_SQL = f"""WITH {VIOLATIONS_CTE}
SELECT tabela, ordem_carga, list_sort(list(DISTINCT regra)) AS regras FROM violations GROUP BY tabela, ordem_carga"""

DECLARED_WRITE_GATE_SQL = f"""WITH {VIOLATIONS_CTE}, {_RULES}
SELECT s.tabela, count(DISTINCT v.ordem_carga) AS violacoes, count(DISTINCT v.ordem_carga) = 0 AS gravada
FROM sizes s LEFT JOIN violations v USING (tabela) GROUP BY s.tabela"""

_ENTERING = {
    "raw_pagamento": f"valor IS NOT NULL AND {coerce_key_sql(KEY)} IS NOT NULL",
    "raw_trecho": f"{coerce_key_sql(KEY)} IS NOT NULL",
    "raw_passagem": f"{coerce_key_sql(KEY)} IS NOT NULL",
}
SURROGATE_IDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tabela, ordem_carga, row_number() OVER (ORDER BY ordem_carga) AS id FROM {t} WHERE {cond}"
    for t, cond in _ENTERING.items())


def _declared_types_sql() -> str:
    from percurso.plans.silver_sql import parse_date_sql
    from percurso.schemas import DECLARED_SILVER, DECLARED_SOURCES, TRIP_RENAMES
    sources = {"silver_viagem": ("raw_viagem", {new: raw for raw, new in TRIP_RENAMES})}
    for declared, raw_table in (("silver_passagem", "raw_passagem"), ("silver_pagamento", "raw_pagamento"),
                                ("silver_trecho", "raw_trecho")):
        sources[declared] = (raw_table, DECLARED_SOURCES[declared])
    parts = []
    for declared, (raw_table, columns) in sources.items():
        kinds = dict(DECLARED_SILVER[declared])
        for target, source in columns.items():
            kind = kinds[target]
            if kind.startswith("varchar"):
                bad, rule = f"length({source}) > {int(kind[8:-1])}", "comprimento"
            elif kind.startswith("decimal"):
                parsed = parse_amount_sql(source)
                bad, rule = (f"({source} IS NOT NULL AND ({parsed}) IS NULL) OR abs({parsed}) >= 100000000",
                             "precisao")
            elif kind == "date":
                bad, rule = f"{source} IS NOT NULL AND ({parse_date_sql(source)}) IS NULL", "tipo"
            else:
                key = coerce_key_sql(source)
                bad, rule = (f"{source} IS NOT NULL AND (({key}) IS NULL OR ({key}) NOT BETWEEN -2147483648 "
                             f"AND 2147483647)", "tipo")
            parts.append(f"SELECT '{raw_table}' AS tabela, ordem_carga, '{declared}' AS tabela_declarada, "
                         f"'{source}' AS coluna, {source} AS valor, '{rule}' AS regra FROM {raw_table} WHERE {bad}")
    return "\nUNION ALL\n".join(parts)


CHECK_DECLARED_TYPES_SQL = _declared_types_sql()
