"""Column-level cleaning functions, all built from JVM-side Spark expressions."""

from percurso.functions.dates import parse_date
from percurso.functions.keys import coerce_key
from percurso.functions.money import clean_money, drop_thousands_dots, parse_amount
from percurso.functions.text import clean_header, fold_accents, fold_name, resolve_null_tokens

__all__ = [
    "clean_header", "clean_money", "coerce_key", "drop_thousands_dots", "fold_accents",
    "fold_name", "parse_amount", "parse_date", "resolve_null_tokens",
]
