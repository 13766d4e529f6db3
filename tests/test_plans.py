"""Physical plans: no Python evaluation, pushdown to the scan, no one-task window over rows."""

import pytest
from pyspark.sql import functions as F

from percurso import jobs
from percurso.operators.ranking import exact_rank
from percurso.plans import silver
from percurso.sources.raw import read_table
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["silver_trips", "silver_legs", "silver_payments", "gold_top3_destinations",
                                  "agency_cost_ranking", "trip_leg_join", "quality_report", "parse_delivery_trips",
                                  "check_orphans", "trip_payment_reconciliation"])
def test_no_python_in_plan(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scan_reads_only_needed_columns_and_pushes_filters(spark):
    df = silver.silver_legs(read_table(spark, data_dir("sf0.01"), "raw_trecho")).select("id_viagem", "meio_transporte")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(identificador_do_processo_de_viagem)]" in plan
    assert "origem_cidade" not in plan and "numero_diarias" not in plan


def test_dedup_trims_before_the_shuffle(spark):
    plan = _plan(silver.silver_trips(read_table(spark, data_dir("sf0.01"), "raw_viagem")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_large_rank_spreads_rows_over_ranges(spark):
    df = spark.range(0, 3 * 50_000, numPartitions=8).select((F.col("id") % 50_000).alias("m"), "id")
    ranked = exact_rank(df, ["m"], materialize=False)
    plan = _plan(ranked)
    assert "hashpartitioning(_rank_bucket" in plan
    rows = 3 * 50_000
    per_value = rows // 50_000
    top = ranked.orderBy("posicao").first()
    assert top.m == 49_999 and top.posicao == 1
    lowest = ranked.filter(F.col("m") == 0).select("posicao").distinct().collect()
    assert [r.posicao for r in lowest] == [rows - per_value + 1]
