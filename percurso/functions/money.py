"""Amounts written with a decimal comma."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from percurso.functions.keys import ZERO_NUMBER

AMOUNT_TYPE = "decimal(18,2)"

# An amount with a thousands dot: optional sign, 1-3 digits, groups of '.ddd', ',' decimals.
THOUSANDS_PATTERN = r"^-?[0-9]{1,3}(\.[0-9]{3})+,[0-9]+$"


def parse_amount(c: Column) -> Column:
    """Parse without clipping: every ',' becomes '.', then a decimal rounded half-up to cents.

    Exponents and surrounding white space are accepted; anything else, infinities and
    values past 16 integer digits give null.
    """
    text = F.translate(c, ",", ".")
    return F.when(text.rlike(ZERO_NUMBER), F.lit(0).cast(AMOUNT_TYPE)).otherwise(text.try_cast(AMOUNT_TYPE))


def clean_money(c: Column) -> Column:
    """Parsed amount with null and unparsable text as 0 and negatives clipped to 0."""
    zero = F.lit(0).cast(AMOUNT_TYPE)
    return F.greatest(F.coalesce(parse_amount(c), zero), zero)


def drop_thousands_dots(c: Column) -> Column:
    """Remove the dots of a thousands-grouped amount such as ``1.234,56``; keep other text."""
    return F.when(c.rlike(THOUSANDS_PATTERN), F.regexp_replace(c, r"\.", "")).otherwise(c)
