"""Trips of one traveller side by side: days covered twice, and stays that follow on.

Both plans turn trips into changes of the number of open trips: one more on the first day, one less
after the last. Changes are added up per traveller and day before anything is sorted, so
a traveller with very many trips has at most one row for each day of the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from percurso.operators.joins import salted_join
from percurso.plans.gold import MONEY
from percurso.plans.silver import clean_trip_columns, first_trip_rows

TRAVELLER = ["nome_viajante", "cpf_viajante"]


def traveller_trips(raw: DataFrame) -> DataFrame:
    """Cleaned trips whose traveller is known by name and masked tax number (``cpf_viajante``)."""
    return clean_trip_columns(first_trip_rows(raw), keep=("cpf_viajante",)).dropna(subset=TRAVELLER)


def daily_changes(trips: DataFrame, end: Column) -> DataFrame:
    """Per traveller and ``dia``: change of open trips, trips begun, and their cost. ``end`` is the first free day."""
    begun = F.struct(F.col("data_inicio").alias("dia"), F.lit(1).alias("change"), F.lit(1).alias("begun"), "valor_total")
    ended = F.struct(end.alias("dia"), F.lit(-1).alias("change"), F.lit(0).alias("begun"),
                     F.lit(0).cast("decimal(20,2)").alias("valor_total"))
    return (trips.select(*TRAVELLER, F.explode(F.array(begun, ended)).alias("c")).groupBy(*TRAVELLER, "c.dia")
            .agg(F.sum("c.change").alias("change"), F.sum("c.begun").alias("begun"), F.sum("c.valor_total").alias("valor_total")))


def overlapping_trips(trips: DataFrame) -> DataFrame:
    """Trips with days on which the same traveller is on another trip, too, and how many.

    A trip takes the days from its start up to, not including, its end. Every change of
    the number of open trips knows how many shared days came before it; a trip has those between its two.
    """
    held = trips.filter("data_fim > data_inicio").select("id_viagem", *TRAVELLER, "data_inicio", "data_fim", "valor_total")
    by_day = Window.partitionBy(*TRAVELLER).orderBy("dia")
    shared = (daily_changes(held, F.col("data_fim"))
              .select(*TRAVELLER, "dia", F.sum("change").over(by_day).alias("open"),
                      F.datediff(F.lead("dia").over(by_day), "dia").alias("days"))
              .select(*TRAVELLER, "dia", F.coalesce(F.sum(F.when(F.col("open") > 1, F.col("days"))).over(
                  by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")))
    both = held.drop("valor_total")
    for day, name in (("data_inicio", "until_start"), ("data_fim", "until_end")):
        both = salted_join(both, shared.withColumnsRenamed({"dia": day, "before": name}), [*TRAVELLER, day], spread=["id_viagem"])
    return (both.select("id_viagem", *TRAVELLER, (F.col("until_end") - F.col("until_start")).cast("int").alias("dias_sobrepostos"))
            .filter("dias_sobrepostos > 0"))


def continuous_absences(trips: DataFrame) -> DataFrame:
    """Spells that a traveller was away without a free day between trips, with their trips and cost.

    A trip covers its first and last day. A spell ends on a day after which no trip is open.
    """
    by_day = Window.partitionBy(*TRAVELLER).orderBy("dia")
    spells = (daily_changes(trips.filter("data_fim >= data_inicio"), F.date_add("data_fim", 1))
              .withColumn("free", (F.sum("change").over(by_day) == 0).cast("int"))
              .withColumn("spell", F.sum("free").over(by_day) - F.col("free")))
    return (spells.groupBy(*TRAVELLER, "spell")
            .agg(F.min("dia").alias("inicio"), F.date_sub(F.max("dia"), 1).alias("fim"),
                 F.datediff(F.max("dia"), F.min("dia")).alias("dias"), F.sum("begun").alias("viagens"),
                 F.sum("valor_total").cast(MONEY).alias("valor_total")).drop("spell"))
