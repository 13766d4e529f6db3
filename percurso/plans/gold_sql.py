"""Equivalent SQL (DuckDB dialect) for the gold answers and rankings."""

from percurso.plans.silver_sql import (
    SILVER_LEGS_CTE, SILVER_PAYMENTS_CTE, SILVER_TRIPS_CTE, coerce_key_sql,
)


def half_up_mean_sql(total: str, count: str) -> str:
    """Mean rounded half-up to cents, on whole cents, as a double."""
    return f"((2 * CAST({total} * 100 AS HUGEINT) + {count}) // (2 * {count})) / 100.0"


AGENCY_TOTALS_CTE = """agency_totals AS (
  SELECT nome_orgao_superior, CAST(sum(valor_total) AS DECIMAL(38,2)) AS custo_total, count(*) AS viagens
  FROM silver_trips GROUP BY nome_orgao_superior
)"""

DESTINATION_MEANS_CTE = f"""destination_means AS (
  SELECT l.destino, {half_up_mean_sql('sum(t.valor_total)', 'count(*)')} AS custo_medio, count(*) AS pares
  FROM silver_trips t JOIN silver_legs l ON {coerce_key_sql('t.id_viagem')} = l.id_viagem
  GROUP BY l.destino
)"""

PAYMENT_TYPES_CTE = f"""payment_types AS (
  SELECT tipo_pagamento, count(*) AS pagamentos, CAST(sum(valor) AS DECIMAL(38,2)) AS valor_total,
         {half_up_mean_sql('sum(valor)', 'count(*)')} AS valor_medio
  FROM silver_payments GROUP BY tipo_pagamento
)"""

GOLD_TOP5_AGENCIES_SQL = f"""WITH {SILVER_TRIPS_CTE}, {AGENCY_TOTALS_CTE}
SELECT nome_orgao_superior, custo_total FROM agency_totals
ORDER BY custo_total DESC, nome_orgao_superior ASC NULLS LAST LIMIT 5"""

GOLD_TOP_SPENDING_AGENCY_SQL = f"""WITH {SILVER_TRIPS_CTE}, {AGENCY_TOTALS_CTE}
SELECT nome_orgao_superior, custo_total AS total_pago FROM agency_totals
ORDER BY custo_total DESC, nome_orgao_superior ASC NULLS LAST LIMIT 1"""

GOLD_TOP5_AGENCIES_FOLDED_SQL = f"""WITH {SILVER_TRIPS_CTE}
SELECT min(nome_orgao_superior) AS nome_orgao_superior, CAST(sum(valor_total) AS DECIMAL(38,2)) AS custo_total
FROM silver_trips GROUP BY lower(strip_accents(nome_orgao_superior))
ORDER BY custo_total DESC, nome_orgao_superior ASC NULLS LAST LIMIT 5"""

AGENCY_COST_RANKING_SQL = f"""WITH {SILVER_TRIPS_CTE}, {AGENCY_TOTALS_CTE}
SELECT nome_orgao_superior, custo_total, viagens,
       CAST(rank() OVER (ORDER BY custo_total DESC) AS INTEGER) AS posicao
FROM agency_totals"""

GOLD_TOP3_DESTINATIONS_SQL = f"""WITH {SILVER_TRIPS_CTE}, {SILVER_LEGS_CTE}, {DESTINATION_MEANS_CTE}
SELECT destino, custo_medio FROM destination_means
ORDER BY custo_medio DESC, destino ASC NULLS LAST LIMIT 3"""

DESTINATION_COST_RANKING_SQL = f"""WITH {SILVER_TRIPS_CTE}, {SILVER_LEGS_CTE}, {DESTINATION_MEANS_CTE}
SELECT destino, custo_medio, pares, CAST(rank() OVER (ORDER BY custo_medio DESC) AS INTEGER) AS posicao
FROM destination_means"""

GOLD_LONGEST_TRIP_SQL = f"""WITH {SILVER_TRIPS_CTE}
SELECT id_viagem, nome_viajante, nome_orgao_superior, duracao_dias, valor_total FROM silver_trips
ORDER BY duracao_dias DESC, id_viagem ASC LIMIT 1"""

GOLD_TOP_PAYMENT_TYPE_SQL = f"""WITH {SILVER_PAYMENTS_CTE}, {PAYMENT_TYPES_CTE}
SELECT tipo_pagamento, valor_medio FROM payment_types
ORDER BY valor_medio DESC, tipo_pagamento ASC NULLS LAST LIMIT 1"""

PAYMENT_TYPE_MEANS_SQL = f"""WITH {SILVER_PAYMENTS_CTE}, {PAYMENT_TYPES_CTE}
SELECT tipo_pagamento, pagamentos, valor_total, valor_medio,
       CAST(rank() OVER (ORDER BY valor_medio DESC) AS INTEGER) AS posicao
FROM payment_types"""


def _leg_count_sql(column: str, top: bool) -> str:
    if top:
        return f"""WITH {SILVER_LEGS_CTE}
SELECT {column}, count(*) AS quantidade FROM silver_legs GROUP BY {column}
ORDER BY quantidade DESC, {column} ASC NULLS LAST LIMIT 1"""
    return f"""WITH {SILVER_LEGS_CTE}
SELECT {column}, count(*) AS quantidade, CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS posicao
FROM silver_legs GROUP BY {column}"""


GOLD_TOP_TRANSPORT_MODE_SQL = _leg_count_sql("meio_transporte", True)
GOLD_TOP_DESTINATION_STATE_SQL = _leg_count_sql("uf_destino", True)
TRANSPORT_MODE_COUNTS_SQL = _leg_count_sql("meio_transporte", False)
DESTINATION_STATE_COUNTS_SQL = _leg_count_sql("uf_destino", False)

AGENCY_PAID_RANKING_SQL = f"""WITH {SILVER_TRIPS_CTE}, {SILVER_PAYMENTS_CTE},
paid AS (
  SELECT t.nome_orgao_superior, CAST(sum(p.valor) AS DECIMAL(38,2)) AS total_pago, count(*) AS pagamentos
  FROM silver_trips t JOIN silver_payments p ON {coerce_key_sql('t.id_viagem')} = p.id_viagem
  GROUP BY t.nome_orgao_superior
)
SELECT nome_orgao_superior, total_pago, pagamentos,
       CAST(rank() OVER (ORDER BY total_pago DESC) AS INTEGER) AS posicao
FROM paid"""

TRIP_PAYMENT_RECONCILIATION_SQL = f"""WITH {SILVER_TRIPS_CTE}, {SILVER_PAYMENTS_CTE},
per_key AS (
  SELECT id_viagem, sum(valor) AS pago, count(*) AS pagamentos FROM silver_payments GROUP BY id_viagem
)
SELECT t.id_viagem, t.valor_total, CAST(coalesce(k.pago, 0) AS DECIMAL(38,2)) AS pago,
       coalesce(k.pagamentos, 0) AS pagamentos,
       CAST(t.valor_total - coalesce(k.pago, 0) AS DECIMAL(38,2)) AS diferenca
FROM silver_trips t LEFT JOIN per_key k ON {coerce_key_sql('t.id_viagem')} = k.id_viagem"""

AGENCY_REFUND_SHARE_SQL = f"""WITH {SILVER_TRIPS_CTE}
SELECT nome_orgao_superior, CAST(sum(valor_devolucao) AS DECIMAL(38,2)) AS devolucao_total,
       CAST(sum(valor_total) AS DECIMAL(38,2)) AS custo_total, count(*) AS viagens,
       CASE WHEN sum(valor_total) > 0 THEN CAST(sum(valor_devolucao) AS DOUBLE) / CAST(sum(valor_total) AS DOUBLE) END
         AS parcela_devolucao
FROM silver_trips GROUP BY nome_orgao_superior"""

PAYMENT_COVERAGE_SQL = f"""WITH {SILVER_TRIPS_CTE}, {SILVER_PAYMENTS_CTE},
paid AS (SELECT DISTINCT id_viagem FROM silver_payments)
SELECT t.nome_orgao_superior, count(*) AS viagens, count(p.id_viagem) AS viagens_pagas,
       count(p.id_viagem) / count(*) AS cobertura
FROM silver_trips t LEFT JOIN paid p ON {coerce_key_sql('t.id_viagem')} = p.id_viagem
GROUP BY t.nome_orgao_superior"""

# Rows written by each gold table of the gold refresh.
GOLD_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS tabela, count(*) AS linhas FROM ({sql})"
    for table, sql in (("gold_top5_orgaos", GOLD_TOP5_AGENCIES_SQL), ("gold_top3_destinos", GOLD_TOP3_DESTINATIONS_SQL),
                       ("gold_maior_viagem", GOLD_LONGEST_TRIP_SQL), ("gold_tipo_pagamento", GOLD_TOP_PAYMENT_TYPE_SQL),
                       ("gold_meio_transporte", GOLD_TOP_TRANSPORT_MODE_SQL),
                       ("gold_uf_destino", GOLD_TOP_DESTINATION_STATE_SQL),
                       ("gold_orgao_maior_gasto", GOLD_TOP_SPENDING_AGENCY_SQL)))
