"""The table store, refreshes, merges and exports."""

import pytest
from pyspark.sql import functions as F

from percurso import jobs
from percurso.plans import refresh, silver, trip_merge
from percurso.sources.raw import read_table
from percurso.sources.store import TableStore
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


def test_failed_replace_keeps_old_rows(spark, workdir):
    store = TableStore(spark, workdir)
    store.replace("t", spark.range(5))
    bad = spark.range(3).select((F.lit(1) / F.lit(0) + F.col("id")).cast("long").alias("id"))
    spark.conf.set("spark.sql.ansi.enabled", "true")
    with pytest.raises(Exception):
        store.replace("t", bad)
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2, 3, 4]
    store.append("t", spark.range(5, 7))
    assert store.read("t").count() == 7
    store.replace("t", spark.range(2))
    assert store.read("t").count() == 2


def test_silver_refresh_skips_missing_raw_and_is_stable(spark, workdir, root):
    store = TableStore(spark, workdir)
    store.adopt("raw_viagem", f"{root}/raw_viagem.parquet")
    first = {r.tabela: r.linhas for r in refresh.silver_refresh(store).collect()}
    assert first == {"silver_viagem": jobs.silver_trips(spark, root).count()}
    before = sorted(tuple(r) for r in store.read("silver_viagem").collect())
    refresh.silver_refresh(store)
    assert sorted(tuple(r) for r in store.read("silver_viagem").collect()) == before


def test_gold_refresh_writes_seven_tables(spark, workdir, root):
    report = {r.tabela: r.linhas for r in jobs.gold_refresh(spark, root, workdir).collect()}
    assert report == {"gold_top5_orgaos": 5, "gold_top3_destinos": 3, "gold_maior_viagem": 1,
                      "gold_tipo_pagamento": 1, "gold_meio_transporte": 1, "gold_uf_destino": 1,
                      "gold_orgao_maior_gasto": 1}


def test_trips_by_year_prunes_partitions(spark, workdir, root):
    counts = {r.ano: r.linhas for r in jobs.trips_by_start_year(spark, root, workdir).collect()}
    trips = jobs.silver_trips(spark, root)
    assert sum(counts.values()) == trips.count()
    stored = TableStore(spark, workdir).read("silver_viagem_por_ano")
    one_year = stored.filter(F.col("ano") == 2025)
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "ano" in plan
    assert one_year.count() == counts[2025]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_merge_equals_batch_and_reapplies_nothing(spark, workdir, sf):
    root = data_dir(sf)
    merged = {tuple(r) for r in jobs.silver_trips_merge(spark, root, workdir).collect()}
    batch = {tuple(r) for r in jobs.silver_trips(spark, root).collect()}
    assert merged == batch
    again = {tuple(r) for r in trip_merge.merge_trip_loads(TableStore(spark, workdir),
                                                        read_table(spark, root, "raw_viagem")).collect()}
    assert again == batch


def test_a_small_batch_reads_only_its_buckets(spark, workdir, root):
    store, raw = TableStore(spark, workdir), read_table(spark, root, "raw_viagem")
    loads = [r.arquivo for r in raw.groupBy("arquivo").agg(F.min("ordem_carga").alias("o")).orderBy("o").collect()]
    for end in (1, len(loads)):
        merged = trip_merge.merge_trip_loads(store, raw.filter(F.col("arquivo").isin(loads[:end])), "trips")
    assert {tuple(r) for r in merged.collect()} == {tuple(r) for r in silver.silver_trips(raw).collect()}
    assert [len(e["sources"]) for e in store.commits("trips")] == [1, len(loads) - 1]
    files = trip_merge.stored_keys(store, "trips", {3, 40}).inputFiles()
    assert files and all("_bucket=3/" in f or "_bucket=40/" in f for f in files)
    one = store.read("trips").limit(1)
    trip_merge.add_new_trips(store, "trips", one, ["again"])
    assert store.read("trips").count() == merged.count()


def test_insert_select(spark, workdir, root):
    got = jobs.silver_insert_select(spark, root, workdir)
    expected = jobs.silver_trips(spark, root).filter(F.year("data_inicio") == 2025)
    assert got.count() == expected.count()


def test_outlier_scores(spark, root):
    scored = jobs.trip_cost_outliers(spark, root)
    trips = jobs.silver_trips(spark, root)
    assert scored.count() == trips.count()
    assert scored.filter(F.col("pontuacao").isNull()).count() == 0
    assert scored.filter(F.col("atipica") != (F.abs("pontuacao") > 3.5)).count() == 0


def test_name_matching_groups_case_and_accent_variants(spark, root):
    matches = jobs.agency_name_matching(spark, root)
    raw_names = read_table(spark, root, "raw_viagem").select("nome_do_orgao_superior").distinct().count()
    agencies = matches.filter(F.col("tipo") == "orgao")
    assert agencies.count() >= raw_names - 1
    folded = agencies.groupBy("chave").agg(F.countDistinct("canonico").alias("n"))
    assert folded.filter(F.col("n") > 1).count() == 0 or agencies.filter(F.col("grupo").startswith("codigo")).count() > 0
    assert matches.filter(F.col("canonico").isNull()).count() == 0


def test_declared_tables_have_gapless_ids(spark, workdir, root):
    from percurso.plans.layers import declared_tables
    raws = {t: read_table(spark, root, t) for t in ("raw_viagem", "raw_trecho", "raw_pagamento", "raw_passagem")}
    tables = declared_tables(raws)
    for name, id_col in (("silver_trecho", "id_trecho"), ("silver_pagamento", "id_pagamento"),
                         ("silver_passagem", "id_passagem")):
        ids = tables[name].agg(F.min(id_col), F.max(id_col), F.count(F.lit(1)), F.countDistinct(id_col)).first()
        assert ids[0] == 1 and ids[1] == ids[2] == ids[3]
    report = {r.tabela: r.gravada for r in jobs.silver_declared_tables(spark, root, workdir).collect()}
    assert set(report) == set(raws)


def test_child_cleaning_leaves_out_absent_optional_columns(spark):
    # Made-up raw payments without a payment type column.
    raw = spark.createDataFrame([(1, "007", "10,00"), (2, "x", "5,00")],
                                "ordem_carga long, identificador_do_processo_de_viagem string, valor string")
    rows = silver.silver_payments(raw).collect()
    assert [tuple(r) for r in rows] == [(7, __import__("decimal").Decimal("10.00"))]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_raw_to_gold_equals_gold_queries_over_loaded_raw(spark, workdir, sf):
    root = data_dir(sf)
    from percurso.plans import gold
    long_form = {(r.tabela, r.posicao): (r.chave, r.valor) for r in jobs.raw_to_gold_run(spark, root, workdir).collect()}
    store = TableStore(spark, workdir)
    trips = silver.silver_trips(store.read("raw_viagem"))
    legs = silver.silver_legs(store.read("raw_trecho"))
    payments = silver.silver_payments(store.read("raw_pagamento"))
    expected = {
        "gold_top5_orgaos": gold.top5_agencies(trips), "gold_top3_destinos": gold.top3_destinations(trips, legs),
        "gold_tipo_pagamento": gold.top_payment_type(payments), "gold_meio_transporte": gold.top_transport_mode(legs),
        "gold_uf_destino": gold.top_destination_state(legs), "gold_orgao_maior_gasto": gold.top_spending_agency(trips),
    }
    for table, df in expected.items():
        rows = df.collect()
        for i, r in enumerate(rows, start=1):
            assert long_form[(table, i)] == (r[0], r[1]), table
    longest = gold.longest_trip(trips).first()
    assert long_form[("gold_maior_viagem", 1)] == (longest.id_viagem, longest.valor_total)
    delivered = store.read("raw_viagem").filter(F.col("arquivo").startswith("remessa")).count()
    assert delivered > 0


def test_matched_top_agencies_cover_the_folded_groups(spark, root):
    matched = jobs.gold_top5_agencies_matched(spark, root).collect()
    folded = jobs.gold_top5_agencies_folded(spark, root).collect()
    assert len(matched) == 5
    assert matched[0].custo_total >= folded[0].custo_total
    assert all(a.custo_total >= b.custo_total for a, b in zip(matched, matched[1:]))


def clean_raw_tables(spark, **changed):
    """Made-up raw tables of two rows that break no rule; ``changed`` replaces values of the second row."""
    from percurso.plans.layers import raw_schema
    from percurso.schemas import KEY, RAW_COLUMNS
    typed = {"valor": "10,00", "taxa": "1,50", "numero_diarias": "2,0", "periodo_data": "01/02/2025",
             "origem_data": "01/02/2025", "destino_data": "02/02/2025", "data_da": "03/02/2025"}
    when = __import__("datetime").datetime(2025, 3, 1)
    out = {}
    for table, columns in RAW_COLUMNS.items():
        rows = []
        for n in (1, 2):
            row = {c: next((v for start, v in typed.items() if c.startswith(start)), "x") for c in columns}
            row |= {KEY: str(n)} | ({"sequencia_trecho": "1"} if table == "raw_trecho" else {})
            row |= {c: v for c, v in changed.items() if c in columns and n == 2}
            rows.append((n, "made-up.csv", when, *(row[c] for c in columns)))
        out[table] = spark.createDataFrame(rows, raw_schema(table))
    return out


def test_declared_tables_are_written_when_clean_and_kept_when_not(spark, workdir):
    from percurso.plans.layers import build_declared, declared_schema
    store = TableStore(spark, workdir)
    report = build_declared(clean_raw_tables(spark), store, check_types=True).collect()
    assert sorted(tuple(r) for r in report) == [
        (t, 0, True, 2) for t in ("raw_pagamento", "raw_passagem", "raw_trecho", "raw_viagem")]
    payments = store.read("silver_pagamento")
    assert [f.dataType for f in payments.schema][0] == declared_schema("silver_pagamento")[0].dataType
    assert [(r.id_pagamento, r.id_viagem, str(r.valor)) for r in payments.orderBy("id_pagamento").collect()] == [
        (1, "1", "10.00"), (2, "2", "10.00")]

    # One payment type is longer than its column, which only the type check sees.
    too_long = clean_raw_tables(spark, tipo_de_pagamento="y" * 51, valor="99,00")
    report = {r.tabela: (r.violacoes, r.gravada) for r in build_declared(too_long, store, check_types=True).collect()}
    assert report["raw_pagamento"] == (1, False) and report["raw_trecho"] == (0, True)
    assert {str(r.valor) for r in store.read("silver_pagamento").collect()} == {"10.00"}
