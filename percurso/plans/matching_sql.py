"""Equivalent SQL (DuckDB dialect) for the name matching."""

from percurso.plans.matching import CONNECTIVES, MISSPELT_LENGTH


def name_key_sql(col: str) -> str:
    words = ", ".join(f"'{w}'" for w in CONNECTIVES)
    split = f"string_split(trim(regexp_replace(lower(strip_accents({col})), '[^a-z0-9]+', ' ', 'g')), ' ')"
    return f"array_to_string(list_filter({split}, lambda w: w <> '' AND w NOT IN ({words})), ' ')"


def _canonical_sql(source: str) -> str:
    return f"""SELECT grupo, arg_min(variante, (-ocorrencias, length(variante), variante)) AS canonico,
         count(*) AS variantes
  FROM {source} GROUP BY grupo"""


NAME_MATCHES_SQL = f"""WITH named AS (
  SELECT nome_do_orgao_superior AS variante, codigo_do_orgao_superior AS codigo FROM raw_viagem
  UNION ALL SELECT nome_do_orgao_pagador, NULL FROM raw_pagamento
), per_code AS (
  SELECT variante, codigo, count(*) AS n FROM named WHERE variante IS NOT NULL GROUP BY variante, codigo
), counted AS (
  SELECT variante, sum(n) AS ocorrencias,
         arg_min(codigo, (-n, codigo)) FILTER (WHERE codigo IS NOT NULL) AS codigo
  FROM per_code GROUP BY variante
), keyed AS (
  SELECT *, {name_key_sql('variante')} AS chave FROM counted
), by_key AS (
  SELECT chave, min(codigo) AS code FROM keyed WHERE codigo IS NOT NULL GROUP BY chave
), grouped AS (
  SELECT k.variante, k.ocorrencias, k.chave,
         coalesce('codigo:' || coalesce(k.codigo, b.code), 'chave:' || k.chave) AS grupo
  FROM keyed k LEFT JOIN by_key b USING (chave)
), near AS (
  SELECT u.chave, arg_min(c.grupo, (c.chave, c.grupo)) AS grupo
  FROM (SELECT DISTINCT chave FROM grouped WHERE grupo NOT LIKE 'codigo:%') u
  JOIN (SELECT DISTINCT chave, grupo FROM grouped WHERE grupo LIKE 'codigo:%') c ON levenshtein(u.chave, c.chave) = 1
  WHERE len(list_filter(string_split(u.chave, ' '), lambda w: length(w) < {MISSPELT_LENGTH} AND NOT list_contains(string_split(c.chave, ' '), w))) = 0
    AND len(list_filter(string_split(c.chave, ' '), lambda w: length(w) < {MISSPELT_LENGTH} AND NOT list_contains(string_split(u.chave, ' '), w))) = 0
  GROUP BY u.chave
), agencies AS (
  SELECT g.variante, g.ocorrencias, g.chave, CASE WHEN g.grupo LIKE 'codigo:%' THEN g.grupo ELSE coalesce(n.grupo, g.grupo) END AS grupo
  FROM grouped g LEFT JOIN near n USING (chave)
), agency_canon AS ({_canonical_sql('agencies')}
), cities AS (
  SELECT origem_cidade AS variante FROM raw_trecho UNION ALL SELECT destino_cidade FROM raw_trecho
), city_counts AS (
  SELECT variante, count(*) AS ocorrencias FROM cities WHERE variante IS NOT NULL GROUP BY variante
), city_keyed AS (
  SELECT variante, ocorrencias, {name_key_sql('variante')} AS chave,
         'chave:' || {name_key_sql('variante')} AS grupo FROM city_counts
), city_canon AS ({_canonical_sql('city_keyed')}
)
SELECT 'orgao' AS tipo, a.variante, c.canonico, a.chave, a.grupo, a.ocorrencias, c.variantes
FROM agencies a JOIN agency_canon c USING (grupo)
UNION ALL
SELECT 'cidade', k.variante, c.canonico, k.chave, k.grupo, k.ocorrencias, c.variantes
FROM city_keyed k JOIN city_canon c USING (grupo)"""
