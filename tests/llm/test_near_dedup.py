"""Near duplicates: recall against brute force, and work on texts of one template."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from percurso.llm import near_dedup
from tests.conftest import data_dir


def similar_by_brute_force(texts, least=0.8):
    """Pairs of ids whose five-word runs, repeats included, overlap by at least ``least``."""
    runs = {i: Counter(tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))) for i, t in texts.items() if (w := (t or "").lower().split())}
    holders = defaultdict(list)
    for i, own in runs.items():
        for run in own:
            holders[run].append(i)
    for i, j in {pair for ids in holders.values() for pair in combinations(sorted(ids), 2)}:
        shared = (runs[i] & runs[j]).total()
        if shared >= least * (runs[i].total() + runs[j].total() - shared):
            yield i, j


def template_texts(count, seed=1):
    """Made-up texts that differ from one base in single words, far enough to stay apart."""
    rng = random.Random(seed)
    base = [f"{rng.getrandbits(40):x}" for _ in range(1000)]
    return [" ".join(w if rng.random() < 0.97 else f"{rng.getrandbits(40):x}" for w in base) for _ in range(count)]


def test_recall_against_brute_force(spark):
    rows = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "text").collect()
    texts = {r.doc_id: r.text for r in rows}
    top = max(texts) + 1
    for i, text in enumerate(template_texts(150)):  # each with a near copy, among many texts less alike
        words = text.split()
        texts[top + 2 * i], texts[top + 2 * i + 1] = text, " ".join([*words[:500], "changed", *words[501:]])
    pairs = list(similar_by_brute_force(texts))
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    classes = {r.doc: r.class_id for r in near_dedup.near_duplicate_classes(df).collect()}
    found = sum(classes[i] == classes[j] for i, j in pairs)
    assert len(pairs) > 250 and found >= 0.98 * len(pairs)


def test_work_grows_with_the_texts_of_a_template(spark, monkeypatch):
    compared, verify = [], near_dedup.similar_pairs
    monkeypatch.setattr(near_dedup, "similar_pairs", lambda pairs, *rest: compared.append(pairs.count()) or verify(pairs, *rest))
    for count in (150, 300):
        rows = list(enumerate(template_texts(count)))
        classes = near_dedup.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
        assert classes.filter("doc <> class_id").isEmpty()
        compared.append(None)
    half = compared.index(None)
    assert 0 < sum(compared[half + 1:-1]) < 2.5 * sum(compared[:half])


def test_pairs_in_crowded_groups_are_found_whichever_text_leads(spark):
    # Made-up texts of one template: each changes 24 of the same 200 places, so many others share every run it has.
    def text(places):
        return " ".join(f"new{i}" if i in places else f"base{i}" for i in range(1000))

    rng, texts = random.Random(5), {}
    for i in range(200):
        places = rng.sample(range(0, 1000, 5), 24)
        texts[i] = text(set(places))
        if i % 10 == 0:  # a text that is like this one alone
            texts[1000 + i] = text({*places[:16], *rng.sample(range(0, 1000, 5), 8)})
    alike = set(similar_by_brute_force(texts))
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    classes = {r.doc: r.class_id for r in near_dedup.near_duplicate_classes(df).collect()}
    assert alike == {(i, 1000 + i) for i in range(0, 200, 10)}
    assert {pair for pair in alike if classes[pair[0]] != classes[pair[1]]} == set() and len(set(classes.values())) == 200
