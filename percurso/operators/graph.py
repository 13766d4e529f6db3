"""Connected components of an undirected graph held as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from percurso.config import shuffle_partitions
from percurso.frames import stored
from percurso.operators.ranking import exact_rank

LINKS_PER_FILE = 100_000


def connected_components(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Label every vertex (``v``, a long) with the smallest vertex of its component.

    ``edges`` has long columns ``src`` and ``dst``. Vertices are those of the edges and, if given,
    of ``vertices``; an isolated one is its own component.

    Every round rewrites the links of each vertex twice: its larger neighbours move to the
    smallest vertex it knows, then so do its smaller ones. Components stay connected and end as
    stars around their smallest vertex, at which the rounds stop. Long chains shrink by a
    factor each round, so rounds grow with the logarithm of a chain's length. Each round is stored in
    the shared checkpoint folder, so a lost executor costs one round at most.
    """
    high, low = F.greatest("src", "dst").alias("v"), F.least("src", "dst").alias("label")
    links = stored(edges.filter(F.col("src") != F.col("dst")).select(high, low).distinct(), "links")
    while (state := _links_and_faults(links)).faults:
        down_links = links.select(F.col("label").alias("v"), F.col("v").alias("other"))
        up_links = links.select("v", F.col("label").alias("other"))
        up = stored(_with_nearest(down_links, up_links.unionByName(down_links), state.links)
                    .select(F.col("other").alias("v"), F.least("nearest", "v").alias("label")).distinct(), "links", state.links // LINKS_PER_FILE)
        ends = F.explode(F.array("v", "other")).alias("v")
        links = stored(_with_nearest(up.select("v", F.col("label").alias("other")), None, state.links)
                       .select(ends, F.col("nearest").alias("label")).filter("v > label").distinct(), "links", state.links // LINKS_PER_FILE)
    labels = links.unionByName(links.select(F.col("label").alias("v"), "label"))
    if vertices is not None:
        labels = labels.unionByName(vertices.select("v", F.col("v").alias("label")))
    return labels.groupBy("v").agg(F.min("label").alias("label"))


def _links_and_faults(links: DataFrame) -> Row:
    """How many ``links`` there are, and how many vertices keep them from being stars around labels."""
    ends = links.select("v", F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("label").alias("v"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return (ends.groupBy("v").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
            .agg(F.coalesce(F.sum("up"), F.lit(0)).alias("links"),
                 F.count_if((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0))).alias("faults")).first())


def _with_nearest(links: DataFrame, neighbours: DataFrame | None, total: int) -> DataFrame:
    """``links`` (``v``, ``other``) with ``nearest``, the smallest ``other`` that ``v`` has in ``neighbours``, by default ``links``.

    Vertices with more neighbours than a task's fair share are few, so theirs are broadcast and their links stay
    where they are; only the links of all others move.
    """
    most = max(1, total // (4 * shuffle_partitions(links.sparkSession)))
    nearest = ((links if neighbours is None else neighbours).groupBy("v")
               .agg(F.min("other").alias("nearest"), F.count(F.lit(1)).alias("n")))
    marked = links.join(F.broadcast(nearest.filter(F.col("n") > most).select("v", "nearest")), "v", "left")
    return marked.filter("nearest IS NOT NULL").unionByName(
        marked.filter("nearest IS NULL").select("v", "other").join(nearest.filter(F.col("n") <= most).select("v", "nearest"), "v")
        .select("v", "other", "nearest"))


def city_components(legs: DataFrame) -> DataFrame:
    """Cities (origin and destination texts) grouped into route networks.

    Cities get dense numeric ids (ranked by a hash of the text, then the text, so ids are
    unique and spread evenly), components are found on the ids, and each component is
    named by its smallest city text. One row per city: ``cidade``, ``componente`` and
    ``tamanho`` (cities in the network).
    """
    cities = (legs.select(F.col("origem").alias("cidade")).unionByName(legs.select(F.col("destino").alias("cidade")))
              .filter(F.col("cidade").isNotNull()).distinct())
    ids = stored(exact_rank(cities.withColumn("_h", F.xxhash64("cidade")), ["_h", "cidade"], descending=False,
                     out="v", out_type="bigint").select("cidade", "v"), "cities")
    links = legs.filter(F.col("origem").isNotNull() & F.col("destino").isNotNull()).select("origem", "destino").distinct()
    edges = (links.join(ids.select(F.col("cidade").alias("origem"), F.col("v").alias("src")), "origem")
             .join(ids.select(F.col("cidade").alias("destino"), F.col("v").alias("dst")), "destino")
             .select("src", "dst"))
    labels = connected_components(edges, ids.select("v"))
    named = labels.join(ids, "v")
    groups = named.groupBy("label").agg(F.min("cidade").alias("componente"), F.count(F.lit(1)).alias("tamanho"))
    return named.join(groups, "label").select("cidade", "componente", "tamanho")
