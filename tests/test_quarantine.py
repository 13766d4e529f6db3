"""Whole raw rows split into a clean and a quarantine table."""

import os

from percurso.plans import quality
from percurso.sources.store import TableStore


def test_rows_are_split_in_one_write(spark, workdir):
    store = TableStore(spark, os.path.join(workdir, "store"))
    raw = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "ordem_carga long, valor string")
    tags = spark.createDataFrame([("t", 2, ["nao_nulo"]), ("other", 3, ["nao_nulo"])],
                                 "tabela string, ordem_carga long, regras array<string>")
    for table, rows in (("t", raw), ("none_bad", raw), ("empty", raw.limit(0))):
        quality.split_clean_quarantined(store, rows, table, tags)
    assert [tuple(r) for r in store.read("quarentena_t").collect()] == [(2, None, ["nao_nulo"])]
    assert sorted(tuple(r) for r in store.read("limpo_t").collect()) == [(1, "a"), (3, "c")]
    folders = {os.path.dirname(p) for t in ("quarentena_t", "limpo_t") for e in store.live_commits(t) for p in e["paths"]}
    assert len(folders) == 1
    assert (store.read("quarentena_none_bad").count(), store.read("limpo_none_bad").count()) == (0, 3)
    assert (store.read("quarentena_empty").count(), store.read("limpo_empty").count()) == (0, 0)
