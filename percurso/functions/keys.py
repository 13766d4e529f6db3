"""Trip keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number whose digits are all zero, with any exponent: Spark's decimal cast rejects
# such text when the exponent is large (it counts digits before the value), yet it is 0.
ZERO_NUMBER = r"^\s*[+-]?(0+\.?0*|\.0+)([eE][+-]?[0-9]+)?\s*$"

# A number without an exponent. Its integer part is read from the text, whatever the number of decimals.
PLAIN_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"


def coerce_key(c: Column) -> Column:
    """Numeric trip key: a decimal number (exponent allowed) truncated toward zero.

    ``007`` -> 7, ``12.9`` -> 12, ``1e3`` -> 1000; text that does not parse or falls
    outside 64-bit integers gives null.
    """
    whole = F.regexp_extract(c, r"^\s*([+-]?[0-9]*)", 1)
    plain = F.when(whole.isin("", "+", "-"), F.lit(0).cast("bigint")).otherwise(whole.try_cast("bigint"))
    return F.when(c.rlike(ZERO_NUMBER), F.lit(0).cast("bigint")).when(c.rlike(PLAIN_NUMBER), plain).otherwise(
        c.try_cast("decimal(38,18)").try_cast("bigint"))
