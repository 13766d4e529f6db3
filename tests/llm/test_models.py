"""Learned filters: held-out accuracy, exact counts, and small invented cases."""

import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from percurso.llm import quality_model, quality_rules, text_bytes, toxicity, url_filter
from percurso.llm.labelled import remainder
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def corpus(spark):
    root = data_dir("sf0.01")
    return spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")


@pytest.fixture(scope="module")
def odd(spark):
    """Rows made up for the test: null, empty and blank texts, a very long one, and a repeated row."""
    return spark.createDataFrame([(1, None), (2, ""), (3, " \n "), (4, "word " * 50_000), (4, "word " * 50_000)],
                                 "doc_id long, text string")


def accuracy(scores, labels, label):
    rows = scores.join(labels, "doc_id").collect()
    return sum((r.score >= 0.5) == bool(r[label]) for r in rows) / len(rows)


def test_quality_model_on_held_out_documents(corpus, odd):
    docs, labels = corpus
    held_out = remainder("doc_id", 3) == 1
    model = quality_model.train(docs, labels.filter(~held_out))
    assert accuracy(quality_model.score(docs, model), labels.filter(held_out), "quality") > 0.95
    assert all(0 <= r.score <= 1 for r in quality_model.score(odd, model).collect())
    assert quality_model.score(odd.limit(0), model).isEmpty()


def test_toxicity_on_held_out_documents(corpus, odd):
    docs, labels = corpus
    held_out = remainder("doc_id", 5) == 0
    model = toxicity.train(docs, labels.filter(~held_out))
    assert accuracy(toxicity.score(docs, model), labels.filter(held_out), "toxic") > 0.93
    assert {r.evidence for r in toxicity.score(odd, model).collect()} == {0.0}
    assert toxicity.train(docs.limit(0), labels.limit(0)).terms == {}


def maximal_segments(steps, start=0):
    """The best segment (the shortest, then first), then those left and right of it."""
    totals = [(sum(steps[i:j]), i - j, -i) for i in range(len(steps)) for j in range(i + 1, len(steps) + 1)]
    if not totals or max(totals)[0] <= 0:
        return []
    best, size, begin = max(totals)
    begin, end = -begin, -begin - size
    return maximal_segments(steps[:begin], start) + [(start + begin, start + end, best)] + maximal_segments(steps[end:], start + end)


def test_segments_of_random_steps_equal_brute_force():
    rng = random.Random(7)
    for _ in range(300):
        steps = [float(rng.randrange(-9, 10)) + rng.random() / 8 for _ in range(rng.randrange(25))]
        found = toxicity.top_segments([(i, i + 1, x) for i, x in enumerate(steps)])
        assert [(a, b, pytest.approx(total)) for a, b, total in found] == maximal_segments(steps)


def test_segments_of_a_very_long_text_take_linear_time():
    steps = [(i, i + 1, 2.0 if i % 2 else -3.0) for i in range(400_000)]
    began = time.process_time()
    assert len(toxicity.top_segments(steps)) == 200_000 and time.process_time() - began < 10


def test_top_segments_of_a_textbook_case():
    steps = [4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5]  # a textbook case with three maximal segments
    found = toxicity.top_segments([(i, i + 1, float(x)) for i, x in enumerate(steps)])
    assert found == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]


def test_quality_rules_count_exactly_and_keep_good_documents(corpus, odd):
    docs, labels = corpus
    labeller = quality_rules.train(docs, labels)
    quality = {r.doc_id: r.quality for r in labels.collect()}
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    wrong = 0
    for r in quality_rules.judge(docs, labeller).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        twice = {run for run, n in Counter(runs).items() if n > 1}
        covered = {j for i, run in enumerate(runs) if run in twice for j in range(i, i + 8)}
        lines = [x for x in texts[r.doc_id].split("\n") if x.strip(" \t\v\f\r")]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (r.n_dup_lines, r.n_symbols) == (len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", texts[r.doc_id])))
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        wrong += not r.base_failed and quality.get(r.doc_id, r.kept) != r.kept
    assert wrong <= 2
    assert not any(r.kept for r in quality_rules.judge(odd, labeller).collect())


def test_closing_lines_of_long_pages_shape_the_labeller(spark):
    # made-up pages: all begin alike, and the poor ones close with a long menu
    story = [f"The story goes on here with its part number {i}." for i in range(40)]
    menu = ["Home | Login | $$$ >>>"] * 20
    rows = [(i, "\n".join(story if i % 2 else story[:20] + menu), i % 2) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labeller = quality_rules.train(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    scores = [labeller.content_scores(quality_rules.line_features(t, text_bytes.word_hashes(t))[0])
              for t in ("\n".join(menu), "\n".join(story))]
    assert scores[0].max() < -1 and scores[1].mean() > 0


def test_url_rules_and_templates(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    # invented addresses: /spam/ pages are labelled poor, /news/ pages good
    rows = [(i, f"http://a.org/{'spam' if i % 2 else 'news'}/{i}.html?x=1") for i in range(200)]
    rows += [(900, "https://www.EXAMPLE.net/en/1"), (901, "http://b.example.net/de/1#net"), (902, None), (903, "no address"),
             (904, "http://subnet/x"), (905, "http://a.org"), (906, "http://a.org/spam/new")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    labelled = spark.createDataFrame([(i, i % 2) for i in range(150)], "page_id long, poor int")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, rules, labelled).collect()}
    assert len(got) == len(rows)
    assert (got[900].host, got[900].path, got[900].rule, got[900].verdict) == ("www.example.net", "/en/1", "example.net/en/", "allow")
    assert (got[901].rule, got[901].verdict) == ("net/", "block")
    assert [(got[i].host, got[i].path, got[i].rule) for i in (902, 903, 904)] == [("", "", None), ("", "", None), ("subnet", "/x", None)]
    assert got[906].verdict == got[199].verdict == "block" and got[198].verdict == "allow"
    assert got[199].template == "/spam/*"


def test_small_sections_are_judged_alone(spark):
    # invented addresses: one of 25 equal sections is labelled poor
    pages = spark.createDataFrame([(i, f"http://a.org/part{i % 25}/{i}") for i in range(1000)], "page_id long, url string")
    labelled = pages.select("page_id", F.expr("int(page_id % 25 = 0)").alias("poor"))
    blocked = url_filter.judge_urls(pages, {}, labelled).filter("verdict = 'block'").select("page_id").collect()
    assert {r.page_id for r in blocked} == set(range(0, 1000, 25))


def test_deep_sections_of_a_busy_host_are_told_apart(spark):
    # invented addresses: the seventh segment alone tells good pages from poor ones; others are odd
    rows = [(i, f"http://a.org/1/2/3/4/5/6/{'spam' if i % 2 else 'news'}/{i}") for i in range(400)]
    rows += [(1000, "http://a.org" + "/x" * 3000), (1001, None), (1001, None), (None, "http://a.org/1/2")]
    pages = spark.createDataFrame([(i, u, "extra") for i, u in rows], "page_id long, url string, template string")
    labelled = pages.filter("page_id < 300").select("page_id", F.expr("int(page_id % 2)").alias("poor"))
    got = url_filter.judge_urls(pages, {}, labelled).collect()
    assert len(got) == len(rows)
    assert {r.page_id for r in got if r.verdict == "block"} == set(range(1, 400, 2))
    assert {r.template for r in got if r.page_id == 1} == {"/*/*/*/*/*/*/spam/*"}
    assert url_filter.judge_urls(pages.limit(0), {}, labelled).isEmpty()
