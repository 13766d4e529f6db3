"""Laws the jobs must keep, checked on the project tables."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from percurso import jobs
from percurso.operators.joins import salted_join
from percurso.operators.ranking import exact_rank
from percurso.plans import analytics, gold, silver
from percurso.sources.raw import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


def test_amounts_never_null_or_negative(spark, root):
    trips = jobs.silver_trips(spark, root)
    for c in ("valor_diarias", "valor_passagens", "valor_devolucao", "valor_outros_gastos", "valor_total"):
        assert trips.filter(F.col(c).isNull() | (F.col(c) < 0)).count() == 0
    assert jobs.silver_payments(spark, root).filter(F.col("valor").isNull() | (F.col("valor") < 0)).count() == 0


def test_trip_keys_unique(spark, root):
    trips = jobs.silver_trips(spark, root)
    assert trips.count() == trips.select("id_viagem").distinct().count()


def test_top_spending_agency_is_top_row_of_top_five(spark, root):
    top5 = jobs.gold_top5_agencies(spark, root).orderBy(F.col("custo_total").desc(), "nome_orgao_superior").first()
    one = jobs.gold_top_spending_agency(spark, root).first()
    assert (one.nome_orgao_superior, one.total_pago) == (top5.nome_orgao_superior, top5.custo_total)


def test_ranking_law_top5(spark, root):
    ranking = jobs.agency_cost_ranking(spark, root)
    top = (ranking.filter(F.col("posicao") <= 5).orderBy("posicao", "nome_orgao_superior").limit(5)
           .select("nome_orgao_superior", "custo_total").collect())
    expected = jobs.gold_top5_agencies(spark, root).orderBy(F.col("custo_total").desc(), "nome_orgao_superior").collect()
    assert [tuple(r) for r in top] == [tuple(r) for r in expected]


def test_monthly_sums_to_agency_totals(spark, root):
    monthly = jobs.monthly_agency_cost(spark, root).groupBy("nome_orgao_superior").agg(F.sum("custo_total").alias("t"))
    totals = jobs.agency_cost_ranking(spark, root).select("nome_orgao_superior", "custo_total")
    assert monthly.join(totals, "nome_orgao_superior").filter(F.col("t") != F.col("custo_total")).count() == 0


def test_mode_counts_sum_to_legs(spark, root):
    assert jobs.transport_mode_counts(spark, root).agg(F.sum("quantidade")).first()[0] == \
        jobs.silver_legs(spark, root).count()


def test_results_do_not_depend_on_partition_count(spark, root):
    base = {tuple(r) for r in jobs.destination_cost_ranking(spark, root).collect()}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert {tuple(r) for r in jobs.destination_cost_ranking(spark, root).collect()} == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_exact_rank_many_ranges_matches_plain_rank(spark):
    df = spark.range(0, 5000).select((F.col("id") % 997).alias("m"), F.col("id"))
    ranked = exact_rank(df, ["m"], materialize=False, bounds=[-900.0, -500.0, -100.0, -10.0])
    got = {r.id: r.posicao for r in ranked.collect()}
    rows = sorted(((r.m, r.id) for r in df.collect()), key=lambda x: -x[0])
    expected, position = {}, 0
    for i, (m, ident) in enumerate(rows):
        if i == 0 or m != rows[i - 1][0]:
            position = i + 1
        expected[ident] = position
    assert got == expected


def test_salted_join_splits_hot_keys_and_keeps_every_pair(spark, root):
    trips = jobs.silver_trips(spark, root)
    legs = jobs.silver_legs(spark, root)
    pairs = analytics.trip_leg_join(trips, silver.silver_legs(read_table(spark, root, "raw_trecho"),
                                                              keep_load_order=True), share_per_task=0.001)
    plain = gold.trip_keys(trips, "id_viagem").join(legs.withColumnRenamed("id_viagem", "_k"), "_k")
    assert pairs.count() == plain.count()


def test_salted_anti_join_equals_plain(spark):
    big = spark.range(0, 3000).select((F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id"))).alias("k"),
                                      F.col("id").alias("o"))
    small = spark.range(0, 1500, 2).select(F.col("id").alias("k"))
    got = salted_join(big, small, "k", how="left_anti", spread=["o"], share_per_task=0.01)
    assert got.count() == big.join(small, "k", "left_anti").count()


def test_quantiles_within_rank_bounds(spark, root):
    trips = jobs.silver_trips(spark, root)
    got = {r.nome_orgao_superior: (r.mediana, r.p90) for r in jobs.approx_trip_cost_quantiles(spark, root).collect()}
    by_agency = {}
    for r in trips.select("nome_orgao_superior", "valor_total").collect():
        by_agency.setdefault(r[0], []).append(r[1])
    for agency, values in by_agency.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.9), got[agency]):
            target, slack = math.ceil(q * n), max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_distinct_travellers_within_five_percent(spark, root):
    trips = jobs.silver_trips(spark, root)
    exact = {r[0]: r[1] for r in trips.groupBy("nome_orgao_superior").agg(
        F.countDistinct("nome_viajante")).collect()}
    for r in jobs.approx_distinct_travellers(spark, root).collect():
        assert abs(r.viajantes - exact[r.nome_orgao_superior]) <= 0.05 * exact[r.nome_orgao_superior]


def test_top_destinations_bounds(spark, root):
    legs = jobs.silver_legs(spark, root)
    n = legs.count()
    exact = {r[0]: r[1] for r in legs.filter(F.col("destino").isNotNull()).groupBy("destino").count().collect()}
    got = {r.destino: r.quantidade for r in jobs.approx_top_destinations(spark, root).collect()}
    assert {d for d, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[d] >= 0.009 * n and abs(c - exact[d]) <= 0.0002 * n for d, c in got.items())


def test_city_components_match_union_find(spark, root):
    legs = jobs.silver_legs(spark, root).select("origem", "destino").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for o, d in legs:
        for c in (o, d):
            if c is not None:
                find(c)
        if o is not None and d is not None:
            a, b = find(o), find(d)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for c in parent:
        groups.setdefault(find(c), []).append(c)
    expected = {c: (min(g), len(g)) for g in groups.values() for c in g}
    got = {r.cidade: (r.componente, r.tamanho) for r in jobs.city_route_components(spark, root).collect()}
    assert got == expected


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=20), min_size=1, max_size=120),
       st.lists(st.integers(min_value=0, max_value=25), min_size=0, max_size=40),
       st.sampled_from(["inner", "left", "left_semi", "left_anti"]))
def test_salted_join_equals_plain_join(spark, keys, small_keys, how):
    # One key made to hold about a third of the big side, as a hot key would.
    big_rows = [(k, i) for i, k in enumerate(keys)] + [(3, 1000 + i) for i in range(len(keys) // 2)]
    big = spark.createDataFrame(big_rows, "k int, o int")
    small = spark.createDataFrame([(k, f"v{k}") for k in small_keys], "k int, v string")
    salted = salted_join(big, small, "k", how=how, spread=["o"], share_per_task=0.05)
    plain = big.join(small, "k", how)
    assert sorted(map(tuple, salted.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=200), st.booleans(),
       st.lists(st.integers(min_value=-60, max_value=60), max_size=6))
def test_exact_rank_equals_python_rank(spark, values, descending, cuts):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "m int, id int")
    bounds = sorted({float(-c if descending else c) for c in cuts})
    ranked = exact_rank(df, ["m"], descending=descending, materialize=False, bounds=bounds)
    got = {r.id: r.posicao for r in ranked.collect()}
    expected = {i: 1 + sum(1 for w in values if (w > v if descending else w < v)) for i, v in enumerate(values)}
    assert got == expected
