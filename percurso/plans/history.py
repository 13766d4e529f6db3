"""Every version of a trip record, with the time in which it was current."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from percurso.operators.dedup import keep_first
from percurso.plans.analytics import data_columns
from percurso.plans.reloads import content_digest
from percurso.plans.silver import clean_trip_columns, trip_candidates
from percurso.schemas import KEY


def trip_versions(raw: DataFrame) -> DataFrame:
    """One row per version of each exact trip key, numbered in load order.

    A row that repeats an earlier one of its key is no new version, so loading a file again changes nothing.
    ``valida_de`` is the version's load time and ``valida_ate`` that of the next one.
    """
    rows = trip_candidates(raw).withColumn("_content", content_digest(data_columns(raw)))
    versions = clean_trip_columns(keep_first(rows, [KEY, "_content"], ["ordem_carga"]), keep=("ordem_carga", "carga_ts"))
    in_order = Window.partitionBy("id_viagem").orderBy("ordem_carga")
    return (versions.select("id_viagem", "ordem_carga", F.col("carga_ts").alias("valida_de"), "situacao",
                            "nome_orgao_superior", "valor_total")
            .select("id_viagem", F.row_number().over(in_order).alias("versao"), "ordem_carga", "valida_de",
                    F.lead("valida_de").over(in_order).alias("valida_ate"), "situacao", "nome_orgao_superior", "valor_total"))
