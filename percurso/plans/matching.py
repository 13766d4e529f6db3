"""Learning which differently written names denote one agency or city."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from percurso.functions.text import fold_accents
from percurso.operators.ranking import top_k

# Short connecting words that writers add, drop or swap in agency and city names.
CONNECTIVES = ("a", "as", "o", "os", "da", "das", "de", "do", "dos", "e")
# Shorter words, such as numbers and state codes, tell agencies apart by one letter; longer ones are misspelt.
MISSPELT_LENGTH = 5


def name_key(c) -> F.Column:
    """Spelling-insensitive key: no case or accents, punctuation as space, no connectives.

    A name that this leaves empty (a connective alone, or another script) is its own key.
    """
    words = F.split(F.trim(F.regexp_replace(fold_accents(c), "[^a-z0-9]+", " ")), " ")
    kept = F.filter(words, lambda w: (w != "") & ~w.isin(*CONNECTIVES))
    return F.when(F.size(kept) > 0, F.array_join(kept, " ")).otherwise(F.lower(F.trim(c)))


def _canonical(variants: DataFrame, group: str) -> DataFrame:
    """Per group, the most frequent variant as canonical name (ties: shortest, then smallest text)."""
    order = F.struct(F.lit(0) - F.col("ocorrencias"), F.length("variante"), F.col("variante"))
    best = variants.groupBy(group).agg(
        F.min_by("variante", order).alias("canonico"),
        F.count(F.lit(1)).alias("variantes"), F.sum("ocorrencias").alias("ocorrencias_grupo"))
    return variants.join(best, group)


def _without_one_letter(keys: DataFrame) -> DataFrame:
    """Every key with ``forma``: the key itself, and the key without each of its letters."""
    shorter = F.expr("transform(sequence(1, length(chave)), i -> concat(left(chave, i - 1), substr(chave, i + 1)))")
    return keys.withColumn("forma", F.explode(F.array_distinct(F.concat(F.array("chave"), shorter))))


def misspelt_agencies(keys: DataFrame) -> DataFrame:
    """For spelling keys without a code, the coded agency whose key is one letter away (``_near``).

    Two keys that differ in one letter become equal once each loses at most one, so an
    equi-join finds every pair and nothing else needs comparing. Ties go to the smallest key.
    """
    forms = _without_one_letter(keys.filter("chave <> ''"))
    known = forms.filter(F.col("grupo").startswith("codigo:")).select("forma", F.col("chave").alias("certa"), F.col("grupo").alias("_near"))
    unknown = forms.filter(~F.col("grupo").startswith("codigo:")).select("forma", "chave")
    changed = F.concat(F.array_except(F.split("chave", " "), F.split("certa", " ")), F.array_except(F.split("certa", " "), F.split("chave", " ")))
    return (unknown.join(known, "forma").filter(F.levenshtein("chave", "certa") == 1)
            .filter(F.forall(changed, lambda w: F.length(w) >= MISSPELT_LENGTH))
            .groupBy("chave").agg(F.min_by("_near", F.struct("certa", "_near")).alias("_near")))


def agency_variants(trips_raw: DataFrame, payments_raw: DataFrame) -> DataFrame:
    """Agency name variants grouped by agency code when known, else by spelling key.

    A name's code is the ``codigo_do_orgao_superior`` it is most often written with (ties:
    the smallest code); names
    sharing a code are one agency whatever their spelling, and names never seen with a
    code fall back to their spelling key. Paying agency names
    from payments join through the spelling key, or through one that differs in a single
    letter of a longer word. Names with different codes always stay apart.
    """
    names = trips_raw.select(F.col("nome_do_orgao_superior").alias("variante"),
                             F.col("codigo_do_orgao_superior").alias("codigo"))
    paid = payments_raw.select(F.col("nome_do_orgao_pagador").alias("variante"),
                               F.lit(None).cast("string").alias("codigo"))
    rows = names.unionByName(paid).filter(F.col("variante").isNotNull())
    per_code = rows.groupBy("variante", "codigo").agg(F.count(F.lit(1)).alias("_n"))
    counted = per_code.groupBy("variante").agg(
        F.sum("_n").alias("ocorrencias"),
        F.min_by("codigo", F.when(F.col("codigo").isNotNull(),
                                  F.struct(F.lit(0) - F.col("_n"), F.col("codigo")))).alias("codigo"))
    keyed = counted.withColumn("chave", name_key(F.col("variante")))
    by_key_code = keyed.filter(F.col("codigo").isNotNull()).groupBy("chave").agg(F.min("codigo").alias("_code"))
    grouped = (keyed.join(by_key_code, "chave", "left")
               .withColumn("grupo", F.coalesce(F.concat(F.lit("codigo:"), F.coalesce("codigo", "_code")),
                                               F.concat(F.lit("chave:"), F.col("chave")))))
    near = misspelt_agencies(grouped.select("chave", "grupo").distinct())
    grouped = grouped.join(near, "chave", "left").withColumn(
        "grupo", F.when(F.col("grupo").startswith("codigo:"), F.col("grupo")).otherwise(F.coalesce("_near", "grupo")))
    return _canonical(grouped.select("variante", "ocorrencias", "chave", "grupo"), "grupo").withColumn(
        "tipo", F.lit("orgao"))


def city_variants(legs_raw: DataFrame) -> DataFrame:
    """City name variants (origins and destinations) grouped by spelling key."""
    cities = (legs_raw.select(F.col("origem_cidade").alias("variante"))
              .unionByName(legs_raw.select(F.col("destino_cidade").alias("variante")))
              .filter(F.col("variante").isNotNull()))
    counted = cities.groupBy("variante").agg(F.count(F.lit(1)).alias("ocorrencias"))
    keyed = counted.withColumn("chave", name_key(F.col("variante"))).withColumn(
        "grupo", F.concat(F.lit("chave:"), F.col("chave")))
    return _canonical(keyed, "grupo").withColumn("tipo", F.lit("cidade"))


def name_matches(trips_raw: DataFrame, legs_raw: DataFrame, payments_raw: DataFrame) -> DataFrame:
    """Every written variant with the canonical name of the entity it denotes.

    Columns: tipo (orgao or cidade), variante, canonico, chave (spelling key), grupo,
    ocorrencias (rows with this variant), variantes (variants in its group).
    """
    cols = ["tipo", "variante", "canonico", "chave", "grupo", "ocorrencias", "variantes"]
    return agency_variants(trips_raw, payments_raw).select(*cols).unionByName(
        city_variants(legs_raw).select(*cols))


def top_agencies_by_canonical_name(trips: DataFrame, matches: DataFrame, k: int = 5) -> DataFrame:
    """Top agencies by total trip cost once every written variant maps to its canonical name.

    Each trip's agency text is replaced by the canonical name of its group (text with no
    learned group stays as written), then costs are summed per canonical name. Ties by
    name ascending, nulls last.
    """
    names = matches.filter(F.col("tipo") == "orgao").select(
        F.col("variante").alias("nome_orgao_superior"), "canonico")
    mapped = trips.join(names, "nome_orgao_superior", "left").withColumn(
        "nome_canonico", F.coalesce("canonico", "nome_orgao_superior"))
    sums = mapped.groupBy("nome_canonico").agg(
        F.sum("valor_total").cast("decimal(38,2)").alias("custo_total"),
        F.count(F.lit(1)).alias("viagens"),
        F.countDistinct("nome_orgao_superior").alias("variantes"))
    return top_k(sums, "custo_total", "nome_canonico", k)
