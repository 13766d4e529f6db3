"""Cleaning functions on the edge-case vectors."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from percurso.functions import clean_header, clean_money, coerce_key, drop_thousands_dots, fold_name, parse_date
from percurso.functions.text import resolve_null_tokens

D = decimal.Decimal


def _apply(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


MONEY = [("12,5", D("12.50")), ("1.234,56", D("0.00")), ("1.234", D("1.23")), ("1,005", D("1.01")),
         ("-3,2", D("0.00")), ("1e3", D("1000.00")), (",5", D("0.50")), ("123456789,00", D("123456789.00")),
         ("12d", D("0.00")), ("inf", D("0.00")), (None, D("0.00")), (" 12,50", D("12.50")),
         ("R$ 10,00", D("0.00")), ("12345678901234567,00", D("0.00"))]


@pytest.mark.parametrize("text,expected", MONEY)
def test_money(spark, text, expected):
    assert _apply(spark, [text], clean_money) == [expected]


def test_thousands_variant(spark):
    got = _apply(spark, ["1.234,56", "-12.000,5", "1.234", "12,5"], lambda c: clean_money(drop_thousands_dots(c)))
    assert got == [D("1234.56"), D("0.00"), D("1.23"), D("12.50")]


DATES = [("01/02/2025", dt.date(2025, 2, 1)), ("1/2/2025", dt.date(2025, 2, 1)), ("31/02/2025", None),
         ("01/02/25", None), ("2025-02-01", None), ("01/02/2025 10:00", None), (" 01/02/2025", None)]


@pytest.mark.parametrize("text,expected", DATES)
def test_dates(spark, text, expected):
    assert _apply(spark, [text], parse_date) == [expected]


KEYS = [("007", 7), ("12.9", 12), ("-12.9", -12), ("1e3", 1000), ("abc", None), ("9999999999999999999", None),
        ("-1", -1), ("SIGILOSO", None), ("#REF!", None)]


@pytest.mark.parametrize("text,expected", KEYS)
def test_keys(spark, text, expected):
    assert _apply(spark, [text], coerce_key) == [expected]


def test_headers(spark):
    raw = ['"Valor diárias"', "Destino - UF ", "Nome do\u00a0órgão superior", "\ufeffCargo", "ï»¿Cargo"]
    cleaned = _apply(spark, raw, clean_header)
    assert cleaned == ["Valor diárias", "Destino - UF", "Nome do órgão superior", "Cargo", "Cargo"]
    assert _apply(spark, cleaned, fold_name) == ["valor_diarias", "destino_uf", "nome_do_orgao_superior",
                                                 "cargo", "cargo"]


def test_null_tokens(spark):
    values = ["", "NA", "NULL", "n/a", "None", "#N/A N/A", "-1.#QNAN", "na", " NA", "0"]
    expected = [None] * 7 + ["na", " NA", "0"]
    assert _apply(spark, values, resolve_null_tokens) == expected
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(resolve_null_tokens("v")).collect()] == expected


# Brute-force models of the cleaning rules, compared on many random short texts.
NUMBER = __import__("re").compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _number(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not NUMBER.match(t):
        return None
    with decimal.localcontext() as ctx:
        ctx.prec = 400
        value = D(t)
        return value if abs(value) < D("1e40") else None


def money_model(text):
    value = _number(None if text is None else text.replace(",", "."))
    if value is None:
        return D("0.00")
    with decimal.localcontext() as ctx:
        ctx.prec = 400
        cents = value.quantize(D("0.01"), rounding=decimal.ROUND_HALF_UP)
    return max(cents, D("0.00")) if abs(cents) < D("1e16") else D("0.00")


def key_model(text):
    value = _number(text)
    if value is None or "." in (text or "") and len(text.split(".")[1].split("e")[0].split("E")[0]) > 18:
        return "skip"
    whole = int(value)
    return whole if -(2 ** 63) <= whole < 2 ** 63 else None


def date_model(text):
    import re
    if text is None or not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
        return None
    d, m, y = (int(x) for x in text.split("/"))
    try:
        return dt.date(y, m, d) if y > 0 else "skip"
    except ValueError:
        return None


def _random_texts(alphabet, n, longest, seed):
    import random
    rng = random.Random(seed)
    return sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(0, longest))) for _ in range(n)})


@pytest.mark.parametrize("fn,model,alphabet,longest", [
    (clean_money, money_model, "0123456789,.-+ e", 7),
    (coerce_key, key_model, "0123456789.-+ eE", 8),
    (parse_date, date_model, "0123456789/", 10),
])
def test_cleaning_matches_brute_force_model(spark, fn, model, alphabet, longest):
    texts = _random_texts(alphabet, 6000, longest, seed=11)
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = {r.v: r.c for r in df.select("v", fn(F.col("v")).alias("c")).collect()}
    wrong = [(t, got[t], model(t)) for t in texts if model(t) != "skip" and got[t] != model(t)]
    assert wrong == []
