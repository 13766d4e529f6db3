"""Text functions: CSV header cleanup, name folding and null tokens."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts that the CSV exports use for a missing value; each becomes null on load.
NULL_TOKENS = (
    "", "NA", "NULL", "n/a", "N/A", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>",
    "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# A UTF-8 byte order mark decoded as Latin-1.
LATIN1_BOM = "ï»¿"

# Accented Latin-1 letters and the plain letters they fold to, position by position.
ACCENTED = "ÀÁÂÃÄÅàáâãäåÇçÈÉÊËèéêëÌÍÎÏìíîïÑñÒÓÔÕÖòóôõöÙÚÛÜùúûüÝýÿ"
UNACCENTED = "AAAAAAaaaaaaCcEEEEeeeeIIIIiiiiNnOOOOOoooooUUUUuuuuYyy"


def clean_header(c: Column) -> Column:
    """Clean one CSV header name: drop quotes, BOMs and no-break spaces, then trim."""
    out = F.regexp_replace(c, '"', "")
    out = F.regexp_replace(out, "\ufeff", "")
    out = F.regexp_replace(out, "^" + LATIN1_BOM, "")
    out = F.regexp_replace(out, "\u00a0", " ")
    return F.regexp_replace(out, r"^\s+|\s+$", "")


def fold_accents(c: Column) -> Column:
    """Lower case with the accents of Latin-1 letters removed."""
    return F.lower(F.translate(c, ACCENTED, UNACCENTED))


@cache
def accented_letters() -> tuple[str, str]:
    """Every letter that Unicode writes as a plain letter with marks, and the plain letters, position by position."""
    parts = {c: unicodedata.normalize("NFD", c) for c in map(chr, range(0xC0, 0x2000))}
    marked = {c: p[0] for c, p in parts.items() if len(p) > 1 and all(map(unicodedata.combining, p[1:]))}
    return "".join(marked), "".join(marked.values())


def fold_case_and_accents(c: Column | str) -> Column:
    """Lower case without accents, in any alphabet; other letters and signs (``æ``, ``º``) stay as they are."""
    return F.lower(F.regexp_replace(F.translate(c, *accented_letters()), r"\p{M}+", ""))


def fold_name(c: Column) -> Column:
    """Fold a cleaned header into a column name: no accents, lower case, ``_`` runs."""
    out = F.regexp_replace(fold_accents(c), "[^a-z0-9]+", "_")
    return F.regexp_replace(out, "^_+|_+$", "")


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def resolve_null_tokens(c: Column | str) -> Column:
    """Null for any of the missing-value tokens, the text itself otherwise.

    Given a column name, the test is planned from one SQL expression (one hash-set
    lookup per value); given a Column, from Column operations.
    """
    if isinstance(c, str):
        tokens = ", ".join(_sql_text(t) for t in NULL_TOKENS)
        return F.expr(f"CASE WHEN `{c}` IN ({tokens}) THEN NULL ELSE `{c}` END")
    return F.when(~c.isin(*NULL_TOKENS), c)
