"""Equivalent SQL (DuckDB dialect) for the analytics plans."""

from percurso.plans.silver_sql import KEY, SILVER_LEGS_CTE, SILVER_TRIPS_CTE, coerce_key_sql

TRIP_LEG_JOIN_SQL = f"""WITH {SILVER_TRIPS_CTE}, {SILVER_LEGS_CTE}
SELECT t.id_viagem, l.ordem_carga, l.destino, l.uf_destino, l.meio_transporte, t.valor_total
FROM silver_trips t JOIN silver_legs l ON {coerce_key_sql('t.id_viagem')} = l.id_viagem"""

MONTHLY_AGENCY_COST_SQL = f"""WITH {SILVER_TRIPS_CTE}
SELECT nome_orgao_superior, CAST(date_trunc('month', data_inicio) AS DATE) AS mes, count(*) AS viagens,
       CAST(sum(valor_total) AS DECIMAL(38,2)) AS custo_total
FROM silver_trips GROUP BY ALL"""

LEG_KEY_SKEW_PROFILE_SQL = f"""WITH {SILVER_LEGS_CTE}
SELECT id_viagem, count(*) AS quantidade, count(*) / (SELECT count(*) FROM silver_legs) AS fracao
FROM silver_legs GROUP BY id_viagem ORDER BY quantidade DESC, id_viagem ASC LIMIT 20"""

TRIP_KEY_COLLISIONS_SQL = f"""WITH {SILVER_TRIPS_CTE}
SELECT {coerce_key_sql('id_viagem')} AS numero, list_sort(list(id_viagem)) AS chaves,
       CAST(count(*) AS INTEGER) AS quantidade
FROM silver_trips WHERE {coerce_key_sql('id_viagem')} IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2"""


def _reloads_sql(table: str, cols: str) -> str:
    return f"""SELECT '{table}' AS tabela, arquivo, count(*) FILTER (WHERE rn > 1) AS recargas, count(*) AS linhas
FROM (SELECT arquivo, row_number() OVER (PARTITION BY {cols} ORDER BY ordem_carga) AS rn FROM {table})
GROUP BY arquivo HAVING count(*) FILTER (WHERE rn > 1) > 0"""


def _data_cols(table: str) -> str:
    from percurso.schemas import RAW_COLUMNS
    return ", ".join(RAW_COLUMNS[table])


RELOADED_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    _reloads_sql(t, _data_cols(t)) for t in ("raw_viagem", "raw_trecho", "raw_pagamento", "raw_passagem"))


def _ignored_sql() -> str:
    from percurso.schemas import RAW_COLUMNS
    cols = sorted(c for c in RAW_COLUMNS["raw_viagem"] if c != KEY)
    diffs = ", ".join(f"CASE WHEN r.{c} IS DISTINCT FROM k.{c} THEN '{c}' END" for c in cols)
    return f"""WITH cand AS (
  SELECT *, row_number() OVER (PARTITION BY {KEY} ORDER BY ordem_carga) AS rn FROM raw_viagem
  WHERE {KEY} IS NOT NULL AND nome_do_orgao_superior IS NOT NULL
), pairs AS (
  SELECT r.ordem_carga, r.{KEY} AS id_viagem, k.ordem_carga AS ordem_mantida,
         list_filter([{diffs}], lambda x: x IS NOT NULL) AS colunas
  FROM cand r JOIN cand k ON r.{KEY} = k.{KEY} AND k.rn = 1 AND r.rn > 1
)
SELECT * FROM pairs WHERE len(colunas) > 0"""


IGNORED_TRIP_CORRECTIONS_SQL = _ignored_sql()

RAW_LOAD_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS tabela, arquivo, count(*) AS linhas,
       CAST(min(carga_ts) AT TIME ZONE 'UTC' AS TIMESTAMP) AS carga_ts,
       min(ordem_carga) AS primeira_ordem, max(ordem_carga) AS ultima_ordem FROM {t} GROUP BY arquivo"""
    for t in ("raw_viagem", "raw_trecho", "raw_pagamento", "raw_passagem"))

TRIPS_BY_START_YEAR_SQL = f"""WITH {SILVER_TRIPS_CTE}
SELECT CAST(year(data_inicio) AS INTEGER) AS ano, count(*) AS linhas FROM silver_trips GROUP BY 1"""
