"""Cases with values written by hand: long chains, hot keys, tables read back, and unusual texts."""

import pytest
from pyspark.sql import functions as F

from percurso import jobs
from percurso.functions.keys import coerce_key
from percurso.operators import graph
from percurso.operators.graph import connected_components
from percurso.operators.joins import salted_join
from percurso.operators.ranking import exact_rank
from percurso.plans.gold import top5_agencies_folded
from percurso.plans.matching import agency_variants, name_key
from percurso.plans.outliers import trip_cost_outliers
from percurso.sources.store import TableStore
from tests.conftest import data_dir


LEGS = "id_viagem long, ordem_carga long, uf_destino string, destino string"


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(2000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    rows = connected_components(edges).agg(F.count("v"), F.max("label")).first()
    assert tuple(rows) == (2001, 0)


def test_components_stop_as_soon_as_they_are_stars(spark, monkeypatch):
    tables, keep = [], graph.stored
    monkeypatch.setattr(graph, "stored", lambda df, *rest: tables.append(df) or keep(df, *rest))
    stars = spark.range(1000).select(F.col("id").alias("src"), (F.col("id") % 3).alias("dst"))
    assert {(r.v, r.label) for r in connected_components(stars).collect()} == {(i, i % 3) for i in range(1000)}
    assert len(tables) == 1


def test_small_inputs_split_hot_keys_and_rankings(spark):
    big = spark.range(400).select(F.when(F.col("id") < 300, -1).otherwise(F.col("id")).alias("k"), "id")
    joined = salted_join(big, big.select("k").distinct(), "k", spread=["id"])
    assert joined.count() == 400 and "_split" in joined._jdf.queryExecution().optimizedPlan().toString()
    ranked = exact_rank(big, ["id"])
    assert "_rank_bucket" in ranked._jdf.queryExecution().optimizedPlan().toString()
    assert {r.id: r.posicao for r in ranked.collect()} == {i: 400 - i for i in range(400)}


@pytest.mark.parametrize("job, table", [("silver_trips", "silver_viagem"), ("silver_payments", "silver_pagamento"),
                                        ("silver_legs", "silver_trecho"), ("silver_tickets", "silver_passagem")])
def test_silver_jobs_replace_their_table(spark, workdir, job, table):
    for _ in range(2):
        returned = getattr(jobs, job)(spark, data_dir("sf0.001"), workdir).count()
    assert TableStore(spark, workdir).read(table).count() == returned > 0


def test_keys_truncate_toward_zero(spark):
    cases = {"0.9999999999999999999": 0, "-12.99999999999999999999": -12, ".5": 0, "007": 7, "1e3": 1000, "+8.": 8,
             "99999999999999999999": None, "x": None, ".": None, "": None}
    df = spark.createDataFrame(list(cases.items()), "t string, n long").select("t", coerce_key(F.col("t")).alias("k"))
    assert {r.t: r.k for r in df.collect()} == cases


def test_names_without_latin_letters_stay_apart(spark):
    df = spark.createDataFrame([("Å",), ("Os",), ("北京",), ("東京",)], "n string")
    assert df.select(name_key(F.col("n"))).distinct().count() == 4


def test_any_accent_folds(spark):
    names = ["Ẽxito", "exito", "e\u0303xito", "outro"]
    trips = spark.createDataFrame([(n,) for n in names], "nome_orgao_superior string").withColumn(
        "valor_total", F.lit(1).cast("decimal(12,2)"))
    assert [int(r.custo_total) for r in top5_agencies_folded(trips).collect()] == [3, 1]


def test_signs_that_only_look_alike_stay_apart(spark):
    names = ["1º", "1o", "x²", "x2", "Æ"]
    trips = spark.createDataFrame([(n,) for n in names], "nome_orgao_superior string").withColumn(
        "valor_total", F.lit(1).cast("decimal(12,2)"))
    assert {r.nome_orgao_superior for r in top5_agencies_folded(trips).collect()} == set(names)


def test_one_costly_trip_among_equal_ones_is_flagged(spark):
    trips = spark.range(50).select(
        F.col("id").cast("string").alias("id_viagem"), F.lit("A").alias("nome_orgao_superior"), F.lit(2).alias("duracao_dias"),
        F.when(F.col("id") == 7, 1_000_000).otherwise(100).cast("decimal(12,2)").alias("valor_total"))
    legs = spark.createDataFrame([], LEGS)
    assert [r.id_viagem for r in trip_cost_outliers(trips, legs).filter("atipica").collect()] == ["7"]


def test_trips_are_compared_with_those_to_the_same_city(spark):
    # Made-up trips of one agency: P costs about 100, Q about 1000; trip 0 to P costs as much as one to Q.
    cities = {i: "P" if i < 60 else "Q" for i in range(120)} | {i: f"small {i}" for i in range(120, 125)}
    costs = {i: (100 if c == "P" else 1000) + i % 7 for i, c in cities.items()} | {0: 1000}
    trips = spark.createDataFrame([(str(i), "A" if i else None, 2, c) for i, c in costs.items()] + [("900", "A", 2, 1000)],
                                  "id_viagem string, nome_orgao_superior string, duracao_dias int, valor_total int")
    legs = spark.createDataFrame([(i, i, "SP", c) for i, c in cities.items()]
                                 + [(i, i + 2000, "RJ", "home") for i in cities], LEGS)
    rows = {r.id_viagem: r for r in trip_cost_outliers(trips, legs).collect()}
    assert len(rows) == len(costs) + 1
    assert [i for i, r in rows.items() if r.atipica] == ["0"]
    assert (rows["0"].grupo_pares, rows["0"].pares) == ("cidade", 60)
    assert (rows["121"].grupo_pares, rows["121"].pares) == ("uf", 125)
    assert (rows["900"].grupo_pares, rows["900"].pares) == ("orgao", 1)


def test_a_misspelt_agency_joins_its_group_and_real_ones_stay_apart(spark):
    # Made-up agencies and misspellings.
    trips = spark.createDataFrame([("Ministério da Saúde", "1"), ("Ministério da Saúda", "2"), ("Tribunal Regional 1", "3"),
                                   ("Universidade do Norte", "4"), (None, None)],
                                  "nome_do_orgao_superior string, codigo_do_orgao_superior string")
    paid = ["Minstério da Saúde", "Tribunal Regional 2", "UNIVERSIDADE DO NORTEE", "Universidade do Nordeste", "", None]
    payments = spark.createDataFrame([(n,) for n in paid], "nome_do_orgao_pagador string")
    groups = {r.variante: r.grupo for r in agency_variants(trips, payments).collect()}
    assert groups == {
        "Ministério da Saúde": "codigo:1", "Minstério da Saúde": "codigo:1", "Ministério da Saúda": "codigo:2",
        "Tribunal Regional 1": "codigo:3", "Tribunal Regional 2": "chave:tribunal regional 2",
        "Universidade do Norte": "codigo:4", "UNIVERSIDADE DO NORTEE": "codigo:4",
        "Universidade do Nordeste": "chave:universidade nordeste", "": "chave:"}
