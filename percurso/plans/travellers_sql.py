"""Equivalent SQL (DuckDB dialect) for the traveller, ticket and history plans, day by day and row by row."""

from percurso.plans.silver_sql import KEY, SILVER_LEGS_CTE, SILVER_TICKETS_CTE, SILVER_TRIPS_CTE, coerce_key_sql, parse_date_sql
from percurso.schemas import RAW_COLUMNS, RAW_TABLES

TRAVELLER_TRIPS_CTE = f"""{SILVER_TRIPS_CTE}, first_rows AS (
  SELECT {KEY} AS id_viagem, arg_min(coalesce(cpf_viajante, chr(1)), ordem_carga) AS cpf
  FROM raw_viagem WHERE {KEY} IS NOT NULL AND nome_do_orgao_superior IS NOT NULL GROUP BY 1
), trips AS (
  SELECT t.*, f.cpf AS cpf_viajante FROM silver_trips t JOIN first_rows f USING (id_viagem)
  WHERE nome_viajante IS NOT NULL AND f.cpf <> chr(1)
)"""

OVERLAPPING_TRIPS_SQL = f"""WITH {TRAVELLER_TRIPS_CTE}, days AS (
  SELECT id_viagem, nome_viajante, cpf_viajante, unnest(generate_series(data_inicio, data_fim - 1, INTERVAL 1 DAY)) AS dia
  FROM trips WHERE data_fim > data_inicio
)
SELECT id_viagem, nome_viajante, cpf_viajante, CAST(count(*) AS INTEGER) AS dias_sobrepostos
FROM (SELECT *, count(*) OVER (PARTITION BY nome_viajante, cpf_viajante, dia) AS n FROM days) WHERE n > 1 GROUP BY ALL"""

# A covered day that follows a day without trips begins an absence.
CONTINUOUS_ABSENCES_SQL = f"""WITH {TRAVELLER_TRIPS_CTE}, days AS (
  SELECT DISTINCT nome_viajante, cpf_viajante,
         CAST(unnest(generate_series(data_inicio, data_fim, INTERVAL 1 DAY)) AS DATE) AS dia
  FROM trips WHERE data_fim >= data_inicio
), islands AS (
  SELECT *, dia - CAST(row_number() OVER (PARTITION BY nome_viajante, cpf_viajante ORDER BY dia) AS INTEGER) AS island FROM days
), absences AS (
  SELECT nome_viajante, cpf_viajante, min(dia) AS inicio, max(dia) AS fim, CAST(count(*) AS INTEGER) AS dias
  FROM islands GROUP BY nome_viajante, cpf_viajante, island
)
SELECT a.*, count(*) AS viagens, CAST(sum(valor_total) AS DECIMAL(38,2)) AS valor_total
FROM absences a JOIN trips t ON a.nome_viajante = t.nome_viajante AND a.cpf_viajante = t.cpf_viajante
 AND t.data_fim >= t.data_inicio AND t.data_inicio BETWEEN a.inicio AND a.fim GROUP BY ALL"""

DATED_TICKETS_CTE = f"""{SILVER_TICKETS_CTE}, tickets AS (
  SELECT s.*, r.* EXCLUDE (ordem_carga, valor_da_passagem), {parse_date_sql('data_da_emissao_compra')} AS data_compra
  FROM silver_tickets s JOIN raw_passagem r USING (ordem_carga)
)"""

TICKET_PRICE_BY_ADVANCE_SQL = f"""WITH {SILVER_TRIPS_CTE}, {DATED_TICKETS_CTE}
SELECT CAST(t.data_inicio - k.data_compra AS INTEGER) AS antecedencia, count(*) AS passagens,
       CAST((2 * CAST(sum(valor_passagem) * 100 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) / 100 AS preco_medio
FROM tickets k JOIN silver_trips t ON {coerce_key_sql('t.id_viagem')} = k.id_viagem GROUP BY 1"""

_ROUTE = "(meio_de_transporte, pais_origem_ida, uf_origem_ida, cidade_origem_ida, pais_destino_ida, uf_destino_ida, cidade_destino_ida)"

TICKET_PRICE_INDEX_SQL = f"""WITH RECURSIVE {DATED_TICKETS_CTE}, monthly AS (
  SELECT CAST(date_trunc('month', data_compra) AS DATE) AS mes, CAST({_ROUTE} AS VARCHAR) AS route, count(*) AS n,
         CAST(sum(valor_passagem) AS DOUBLE) AS paid
  FROM tickets WHERE valor_passagem > 0 AND data_compra IS NOT NULL GROUP BY ALL
), months AS (
  SELECT mes, CAST(sum(n) AS BIGINT) AS passagens, row_number() OVER (ORDER BY mes) AS nth FROM monthly GROUP BY mes
), steps AS (
  SELECT m.nth, count(*) AS rotas, sum(b.paid / b.n * a.n) / sum(a.paid) AS step
  FROM months m JOIN months p ON p.nth = m.nth - 1 JOIN monthly b ON b.mes = m.mes JOIN monthly a ON a.mes = p.mes AND a.route = b.route
  GROUP BY m.nth
), chain AS (
  SELECT mes, passagens, CAST(0 AS BIGINT) AS rotas, CAST(100 AS DOUBLE) AS indice, nth FROM months WHERE nth = 1
  UNION ALL
  SELECT m.mes, m.passagens, coalesce(s.rotas, 0), c.indice * coalesce(s.step, 1), m.nth
  FROM chain c JOIN months m ON m.nth = c.nth + 1 LEFT JOIN steps s ON s.nth = m.nth
)
SELECT mes, passagens, rotas, indice FROM chain"""

DESTINATION_COST_SHARES_SQL = f"""WITH {SILVER_TRIPS_CTE}, {SILVER_LEGS_CTE}, pairs AS (
  SELECT DISTINCT t.id_viagem, CAST(t.valor_total * 100 AS HUGEINT) AS cents, l.destino
  FROM silver_trips t LEFT JOIN silver_legs l ON {coerce_key_sql('t.id_viagem')} = l.id_viagem
), placed AS (
  SELECT *, count(*) OVER (PARTITION BY id_viagem) AS n,
         row_number() OVER (PARTITION BY id_viagem ORDER BY destino NULLS LAST) AS nth FROM pairs
)
SELECT destino, count(*) AS viagens, CAST(sum(cents // n + CASE WHEN nth <= cents % n THEN 1 ELSE 0 END) AS DECIMAL(38,2)) / 100 AS custo
FROM placed GROUP BY destino"""


def _same(table: str) -> str:
    return " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in RAW_COLUMNS[table])


REMOVE_RELOADED_ROWS_SQL = "\nUNION ALL\n".join(f"""SELECT '{t}' AS tabela, ordem_carga, arquivo FROM (
  SELECT r.ordem_carga, r.arquivo, o.first_row, min(o.first_row) OVER (PARTITION BY {', '.join('r.' + c for c in RAW_COLUMNS[t])}) AS earliest
  FROM {t} r JOIN (SELECT arquivo, min(ordem_carga) AS first_row FROM {t} GROUP BY arquivo) o USING (arquivo)
) WHERE first_row > earliest""" for t in RAW_TABLES)

TRIP_VERSION_HISTORY_SQL = f"""WITH rows_kept AS (
  SELECT * FROM raw_viagem WHERE {KEY} IS NOT NULL AND nome_do_orgao_superior IS NOT NULL
), versions AS (
  SELECT * FROM rows_kept b WHERE NOT EXISTS (
    SELECT 1 FROM rows_kept a WHERE a.{KEY} = b.{KEY} AND a.ordem_carga < b.ordem_carga AND {_same('raw_viagem')})
), {SILVER_TRIPS_CTE.replace('FROM raw_viagem', 'FROM (SELECT * REPLACE (CAST(ordem_carga AS VARCHAR) AS ' + KEY + ') FROM versions)')}
SELECT v.{KEY} AS id_viagem, CAST(row_number() OVER by_key AS INTEGER) AS versao, ordem_carga, carga_ts AS valida_de,
       lead(carga_ts) OVER by_key AS valida_ate, v.situacao, nome_do_orgao_superior AS nome_orgao_superior, s.valor_total
FROM versions v JOIN silver_trips s ON s.id_viagem = CAST(v.ordem_carga AS VARCHAR)
WINDOW by_key AS (PARTITION BY v.{KEY} ORDER BY ordem_carga)"""
