"""The quality report kept up load by load."""

from pyspark.sql import functions as F

from percurso import jobs
from percurso.plans import quality_counts
from percurso.schemas import RAW_TABLES
from percurso.sources.store import TableStore
from tests.conftest import data_dir


def test_counts_of_new_loads_add_up_to_a_full_run(spark, workdir):
    raws = {t: spark.read.parquet(f"{data_dir('odd')}/{t}.parquet") for t in RAW_TABLES}
    store = TableStore(spark, workdir)
    first = {t: df.filter(F.col("arquivo").startswith("2025_a_")) for t, df in raws.items()}
    quality_counts.add_new_loads(store, first)
    grown = quality_counts.report(quality_counts.add_new_loads(store, raws), list(raws))
    whole = jobs.quality_report(spark, data_dir("odd"))
    assert {tuple(r) for r in grown.collect()} == {tuple(r) for r in whole.collect()}
    commits = store.commits("contagens_qualidade")
    assert len(commits) == 2 and not set(commits[0]["sources"]) & set(commits[1]["sources"])
    quality_counts.add_new_loads(store, raws)
    assert len(store.commits("contagens_qualidade")) == 2


def test_empty_tables_have_no_violations(spark, workdir):
    raws = {t: spark.read.parquet(f"{data_dir('odd')}/{t}.parquet").limit(0) for t in RAW_TABLES}
    rows = quality_counts.report(quality_counts.add_new_loads(TableStore(spark, workdir), raws), list(raws)).collect()
    assert len(rows) == 13 and {(r.violacoes, r.linhas) for r in rows} == {(0, 0)}
