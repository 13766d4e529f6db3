"""Dates written as day/month/year."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_date(c: Column) -> Column:
    """Exactly d/m/yyyy naming a real calendar date; anything else is null."""
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "d/M/yyyy"))


def duration_days(start: Column, end: Column) -> Column:
    """End minus start in days; 0 when either date is missing; negatives are kept."""
    return F.coalesce(F.datediff(end, start), F.lit(0)).cast("int")
