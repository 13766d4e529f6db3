"""Equivalent SQL (DuckDB dialect) for the answers whose counts are exact."""

from percurso.plans.silver_sql import SILVER_LEGS_CTE

TOP_DESTINATIONS_SQL = f"""WITH {SILVER_LEGS_CTE}
SELECT destino, CAST(count(*) AS DOUBLE) AS quantidade FROM silver_legs
WHERE destino IS NOT NULL GROUP BY destino
HAVING count(*) >= 0.01 * (SELECT count(*) FROM silver_legs)"""
