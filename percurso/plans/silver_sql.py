"""Equivalent SQL (DuckDB dialect) for the silver plans, over the raw tables as views.

Each constant is one standalone query; the test suite runs it in DuckDB over the same
Parquet tables and compares the result with the Spark plan.
"""

KEY = "identificador_do_processo_de_viagem"


def parse_amount_sql(col: str) -> str:
    """Decimal-comma amount to decimal(18,2), null when it does not parse."""
    return (f"CASE WHEN contains({col}, '_') THEN NULL "
            f"ELSE try_cast(replace({col}, ',', '.') AS DECIMAL(18,2)) END")


def clean_money_sql(col: str) -> str:
    return f"greatest(coalesce({parse_amount_sql(col)}, 0), 0)::DECIMAL(18,2)"


def thousands_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '-?[0-9]{{1,3}}(\\.[0-9]{{3}})+,[0-9]+') "
            f"THEN replace({col}, '.', '') ELSE {col} END")


def parse_date_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN try_strptime({col}, '%d/%m/%Y')::DATE END")


def coerce_key_sql(col: str) -> str:
    return f"try_cast(trunc(try_cast({col} AS DECIMAL(38,18))) AS BIGINT)"


def _trips_select(money) -> str:
    amounts = ["valor_diarias", "valor_passagens", "valor_devolucao", "valor_outros_gastos"]
    cleaned = ",\n       ".join(f"{money(a)} AS {a}" for a in amounts)
    return f"""
SELECT {KEY} AS id_viagem, numero_da_proposta_pcdp AS num_proposta, situacao, viagem_urgente,
       codigo_do_orgao_superior AS cod_orgao_superior, nome_do_orgao_superior AS nome_orgao_superior,
       nome AS nome_viajante, cargo,
       {parse_date_sql('periodo_data_de_inicio')} AS data_inicio,
       {parse_date_sql('periodo_data_de_fim')} AS data_fim,
       destinos, motivo,
       {cleaned}
FROM (
  SELECT *, row_number() OVER (PARTITION BY {KEY} ORDER BY ordem_carga) AS rn
  FROM raw_viagem
  WHERE {KEY} IS NOT NULL AND nome_do_orgao_superior IS NOT NULL
) WHERE rn = 1"""


def _trips_cte(money) -> str:
    return f"""silver_trips AS (
  SELECT *, CAST(coalesce(data_fim - data_inicio, 0) AS INTEGER) AS duracao_dias,
         CAST(valor_diarias + valor_passagens + valor_devolucao + valor_outros_gastos AS DECIMAL(20,2)) AS valor_total
  FROM ({_trips_select(money)})
)"""


SILVER_TRIPS_CTE = _trips_cte(clean_money_sql)

SILVER_LEGS_CTE = f"""silver_legs AS (
  SELECT ordem_carga, {coerce_key_sql(KEY)} AS id_viagem, origem_cidade AS origem,
         destino_cidade AS destino, destino_uf AS uf_destino, meio_de_transporte AS meio_transporte
  FROM raw_trecho
  WHERE {KEY} IS NOT NULL AND {coerce_key_sql(KEY)} IS NOT NULL
)"""

SILVER_PAYMENTS_CTE = f"""silver_payments AS (
  SELECT ordem_carga, {coerce_key_sql(KEY)} AS id_viagem, tipo_de_pagamento AS tipo_pagamento,
         {clean_money_sql('valor')} AS valor
  FROM raw_pagamento
  WHERE valor IS NOT NULL AND {KEY} IS NOT NULL AND {coerce_key_sql(KEY)} IS NOT NULL
)"""

SILVER_TICKETS_CTE = f"""silver_tickets AS (
  SELECT ordem_carga, {coerce_key_sql(KEY)} AS id_viagem, {clean_money_sql('valor_da_passagem')} AS valor_passagem
  FROM raw_passagem
  WHERE {KEY} IS NOT NULL AND {coerce_key_sql(KEY)} IS NOT NULL
)"""

SILVER_TRIPS_SQL = f"WITH {SILVER_TRIPS_CTE}\nSELECT * FROM silver_trips"

SILVER_TRIPS_THOUSANDS_SQL = f"""WITH {_trips_cte(lambda c: clean_money_sql(thousands_sql(c)))}
SELECT id_viagem, valor_diarias, valor_passagens, valor_devolucao, valor_outros_gastos, valor_total
FROM silver_trips"""

SILVER_LEGS_SQL = f"""WITH {SILVER_LEGS_CTE}
SELECT id_viagem, origem, destino, uf_destino, meio_transporte FROM silver_legs"""

SILVER_PAYMENTS_SQL = f"""WITH {SILVER_PAYMENTS_CTE}
SELECT id_viagem, tipo_pagamento, valor FROM silver_payments"""

SILVER_TICKETS_SQL = f"""WITH {SILVER_TICKETS_CTE}
SELECT id_viagem, valor_passagem FROM silver_tickets"""

# Rows written by each silver table of the silver refresh.
SILVER_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS tabela, count(*) AS linhas FROM ({sql})"
    for table, sql in (("silver_viagem", SILVER_TRIPS_SQL), ("silver_pagamento", SILVER_PAYMENTS_SQL),
                       ("silver_trecho", SILVER_LEGS_SQL), ("silver_passagem", SILVER_TICKETS_SQL)))
