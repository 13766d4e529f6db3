"""Corpus operators on small invented texts, against brute force and the tokenizer libraries."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from percurso.llm import bpe, fingerprints, line_dedup, near_dedup, packing, text_bytes, token_counts
from percurso.llm.tokens import PATTERN, tokenizer_file

SCHEMA = "doc_id long, text string, lines string, copy int"  # two extra columns with names the operators also use
LONG_LINE = "This sentence stands at the end of many a page of this site"


def invented(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(words)]


def texts() -> dict[int, str | None]:
    """Made-up documents: shared lines, exact and near copies, empty, null and long texts."""
    base = invented(1, 120)
    near = [*base[:60], "changed", *base[61:]]
    rows = {i: " ".join(invented(i, 30)) + f"\n {LONG_LINE.upper() if i % 2 else LONG_LINE}\t\nEnd é {i}" for i in range(10, 17)}
    return rows | {1: " ".join(base), 2: " ".join(base), 3: " ".join(near), 4: " ".join(invented(9, 120)), 5: None,
                   6: "", 7: "one two", 8: " \n\n ", 9: "x" * 5000 + " " + " ".join(invented(3, 4000))}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "", 0) for i, t in texts().items()], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_lines_stay_in_the_largest_document(docs):
    kept = line_dedup.drop_lines(docs, line_dedup.keep_bitmaps(docs))
    assert set(docs.columns) <= set(kept.columns)
    for r in kept.collect():
        before = (texts()[r.doc_id] or "").split("\n")
        expected = [x for x in before if r.doc_id == 16 or x.strip().lower() != LONG_LINE.lower()]
        assert (r.text, r.n_lines, r.n_dropped) == ("\n".join(expected), len(before), len(before) - len(expected))


def test_form_feeds_are_blanks_and_the_letter_f_is_not(spark):
    forty = "f" + "abcdefghi " * 3 + "abcdefghi"
    rows = [(i, "\n".join([forty, "\f" * (i % 2) + LONG_LINE, f"after {i}"])) for i in range(6)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id: r.text for r in line_dedup.drop_lines(df, line_dedup.keep_bitmaps(df)).collect()}
    assert kept == {i: t if i == 5 else f"after {i}" for i, t in rows}


def test_keep_bitmap_spans_words_of_64_lines(spark):
    rows = [(i, "\n".join([*["."] * (70 * i), LONG_LINE, "after"])) for i in range(5)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id: r.text for r in line_dedup.drop_lines(df, line_dedup.keep_bitmaps(df)).collect()}
    assert kept == {i: t if i == 4 else t.replace(LONG_LINE + "\n", "") for i, t in rows}


def test_fingerprints_follow_edits(docs):
    ids = sorted(texts(), reverse=True)
    following = dict(zip(ids, ids[1:] + ids[:1]))
    rows = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    assert rows.keys() == texts().keys()
    for i, r in rows.items():
        text, other = texts()[i] or "", texts()[following[i]] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + other[:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert rows[1].fingerprint == rows[2].fingerprint and rows[2].near_next == 1.0 and rows[3].near_next > 0.8
    assert rows[4].near_next < 0.1 and rows[6].near_next == 1.0


def test_near_duplicates_share_a_class(docs):
    classes = {r.doc: r.class_id for r in near_dedup.near_duplicate_classes(docs).collect()}
    assert classes[1] == classes[2] == classes[3] == 1 and classes[5] == classes[6] == classes[8] == 5
    assert {i for i in classes if classes[i] == i} == set(classes) - {2, 3, 6, 8}


def test_near_copies_are_found_among_texts_of_one_template(spark):
    template, rows = invented(20, 880), []
    for pair in range(120):
        shared = invented(1000 + pair, 15) if pair < 20 else []
        rows += [(2 * pair + i, " ".join([*template, *shared, *invented(3000 + 2 * pair + i, 120 - len(shared))])) for i in (0, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    classes = {r.doc: r.class_id for r in near_dedup.near_duplicate_classes(df).collect()}
    assert classes == {i: i - i % 2 if i < 40 else i for i, _ in rows}


def test_alignment_respects_order():
    runs = near_dedup.text_runs(" ".join(invented(5, 200)))
    assert near_dedup.aligned_share(runs, runs) == 1.0
    assert near_dedup.aligned_share(runs, np.concatenate([runs[100:], runs[:100]])) < 0.8
    assert near_dedup.aligned_share(runs, np.delete(runs, range(10))) == pytest.approx(186 / 196)


def test_repeated_runs_are_numbered():
    runs = text_bytes.numbered(text_bytes.run_hashes(text_bytes.word_hashes("ab " * 50), 5))
    assert len(set(runs.tolist())) == 46


def test_packing_places_every_token_once(docs):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json")).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts().keys()
    for i, own in pieces.items():
        ids = np.array([*tokenizer.encode(texts()[i] or "", add_special_tokens=False).ids, 0], dtype="<u4")
        at = 0
        for r in sorted(own, key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    ends = []
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        ends.append(at)
    assert sorted(ends)[1:] == [1024] * (len(ends) - 1)


def share_on_subject(windows):
    """How many of the texts that follow the first one of a window are on its subject."""
    same = [subject == parts[0] for parts in windows for subject in parts[1:]]
    return sum(same) / len(same)


@pytest.mark.parametrize("subjects", [20, 160])
def test_windows_are_as_near_as_with_one_index_at_any_size(spark, subjects):
    path, rng = tokenizer_file("byte_bpe_50k.json"), random.Random(6)
    tokenizer = Tokenizer.from_file(path)
    words = sorted(w[1:] for w in tokenizer.get_vocab() if w[0] == "\u0120" and len(w) > 5 and w[1:].isascii() and w[1:].isalpha())
    rng.shuffle(words)
    common, rows = words[:300], []
    for subject in range(subjects):  # 40 made-up texts on each subject, of its own words and of common ones
        own = words[300 + 25 * subject:325 + 25 * subject]
        rows += [(100 * subject + i, " ".join(rng.choices(own, k=80) + rng.choices(common, k=80))) for i in range(40)]
    rng.shuffle(rows)
    windows, one_index = defaultdict(list), defaultdict(list)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for r in packing.pack_documents(df, path, shard_documents=100).orderBy("offset").collect():
        windows[r.sequence_id].append(r.doc_id // 100)
    for text, _, _, sequence, _ in packing.fill_windows([np.array(tokenizer.encode(t).ids) for _, t in rows]):
        one_index[sequence].append(rows[text][0] // 100)
    found, best = share_on_subject(windows.values()), share_on_subject(one_index.values())
    assert found > 0.9 * best


def test_rank_queue_equals_the_library():
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = bpe.read_ranks(file.read())
    library = tiktoken.Encoding("same", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    coder, rng = bpe.BytePairCodec(ranks), random.Random(4)
    for size in (0, 1, 2, 7, 300, 4000):
        for letters in ("a", "ab", "the ing\n", "é日 1'", "  \n\tx"):
            text = "".join(rng.choice(letters) for _ in range(size))
            ids = coder.encode(text)
            assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
            assert coder.decode(ids) == text.encode()


def test_counts_come_from_the_cache_on_the_second_run(spark, docs, workdir):
    path, cache = tokenizer_file("byte_bpe_50k.json"), os.path.join(workdir, "counts")
    tokenizer = Tokenizer.from_file(path)
    expected = {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids))
                for i, t in texts().items()}
    for _ in range(2):
        got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, path, cache).collect()}
        assert got == expected
        assert spark.read.parquet(cache).count() == len({t or "" for t in texts().values()})


def test_empty_tables_give_empty_results(nothing, workdir):
    path = tokenizer_file("byte_bpe_50k.json")
    assert line_dedup.drop_lines(nothing, line_dedup.keep_bitmaps(nothing)).isEmpty()
    assert fingerprints.compare_with_edits(nothing).isEmpty()
    assert near_dedup.near_duplicate_classes(nothing).isEmpty()
    assert packing.pack_documents(nothing, path).isEmpty()
    assert token_counts.count_tokens(nothing, path, os.path.join(workdir, "none")).isEmpty()
    assert bpe.round_trip(nothing.select("doc_id", F.lit(None).cast("string").alias("text")),
                          tokenizer_file("byte_bpe_50k.tiktoken")).isEmpty()
