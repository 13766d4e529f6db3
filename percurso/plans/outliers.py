"""Trips whose cost is unusual among comparable trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from percurso.frames import stored
from percurso.functions.keys import coerce_key
from percurso.operators.joins import salted_join

# Robust z-score above which a trip is flagged, and the scale that makes the middle half's width a std. dev.
FLAG_SCORE = 3.5
MIDDLE_SCALE = 0.7413
QUANTILE_ACCURACY = 10_000
# Spread of log cost assumed at least, so that peers of equal cost don't hide an unusual trip.
LEAST_SPREAD = 0.05
# A destination with fewer comparable trips than this leaves the judgement to the next wider group.
LEAST_PEERS = 20
# Groups of peers, the closest first.
PEERS = {
    "cidade": ["uf_destino", "destino", "faixa_duracao"],
    "uf": ["uf_destino", "faixa_duracao"],
    "orgao": ["nome_orgao_superior", "faixa_duracao", "faixa_trechos"],
}


def duration_band(days) -> F.Column:
    return (F.when(days <= 0, "0").when(days <= 1, "1").when(days <= 3, "2-3").when(days <= 7, "4-7")
            .when(days <= 15, "8-15").when(days <= 30, "16-30").otherwise("31+"))


def legs_band(n) -> F.Column:
    return F.when(n <= 0, "0").when(n <= 1, "1").when(n <= 2, "2").when(n <= 4, "3-4").otherwise("5+")


def with_peers(trips: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """Add ``name``: how many trips share ``columns``, and the quartiles of their log cost.

    It is null for trips without a destination if that is among the columns.
    """
    key = F.to_json(F.struct(*columns))
    if "uf_destino" in columns:
        key = F.when(F.concat(*[c for c in columns if "destino" in c]).isNotNull(), key)
    keyed = trips.withColumn("_peers", key)
    quartiles = F.percentile_approx("_x", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    peers = keyed.filter("_peers IS NOT NULL").groupBy("_peers").agg(
        F.struct(F.lit(name).alias("grupo"), F.count(F.lit(1)).alias("pares"), quartiles.alias("q")).alias(name))
    return salted_join(keyed, peers, "_peers", how="left", spread=["id_viagem"]).drop("_peers")


def trip_cost_outliers(trips: DataFrame, legs: DataFrame) -> DataFrame:
    """Score every trip against trips of like duration to the same city.

    A trip's destination is where its first-loaded leg leads. If fewer than ``LEAST_PEERS`` trips went to
    that city, all trips to its state count, and if those are few too or no leg names a destination, the trips of
    the same agency with about as many legs (``grupo_pares`` tells which). The score is a robust
    z-score of log cost: the distance from the peers' median over the width of their middle half.
    Quartiles come from mergeable sketches, so a large group is summarised per split before it
    moves. ``atipica`` flags scores beyond 3.5 in either direction.
    """
    first = F.struct("ordem_carga", "uf_destino", "destino")
    named = F.col("uf_destino").isNotNull() & F.col("destino").isNotNull()
    per_key = legs.groupBy(F.col("id_viagem").alias("_k")).agg(
        F.count(F.lit(1)).alias("_legs"), F.min(F.when(named, first)).alias("_first"))
    x = F.log1p(F.col("valor_total").cast("double"))
    scored = (trips.select(coerce_key(F.col("id_viagem")).alias("_k"), "id_viagem", "nome_orgao_superior", "duracao_dias", "valor_total")
              .join(per_key, "_k", "left")
              .select("id_viagem", "nome_orgao_superior", "duracao_dias", F.coalesce("_legs", F.lit(0)).alias("trechos"), "valor_total",
                      "_first.uf_destino", "_first.destino", duration_band(F.col("duracao_dias")).alias("faixa_duracao"),
                      legs_band(F.coalesce("_legs", F.lit(0))).alias("faixa_trechos"), x.alias("_x")))
    scored = stored(scored, "trip-costs")
    for name, columns in PEERS.items():
        scored = with_peers(scored, name, columns)
    enough = [F.when(F.col(f"{name}.pares") >= LEAST_PEERS, F.col(name)) for name in PEERS]
    out = scored.withColumn("_p", F.coalesce(*enough, F.col("orgao")))
    spread = F.greatest((F.col("_p.q")[2] - F.col("_p.q")[0]) * F.lit(MIDDLE_SCALE), F.lit(LEAST_SPREAD))
    score = (F.col("_x") - F.col("_p.q")[1]) / spread
    return out.select(
        "id_viagem", "nome_orgao_superior", "duracao_dias", "trechos", "valor_total", "uf_destino", "destino", "faixa_duracao",
        "faixa_trechos", F.col("_p.grupo").alias("grupo_pares"), F.col("_p.pares").alias("pares"),
        F.expm1(F.col("_p.q")[1]).alias("custo_mediano_pares"), score.alias("pontuacao"), (F.abs(score) > FLAG_SCORE).alias("atipica"))
