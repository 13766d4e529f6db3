"""Document fingerprints: bottom-k sketches of word shingles.

A fingerprint holds the ``k`` smallest distinct 64-bit hashes of a text's shingles (runs of five
words, split at blanks, in lower case). Fingerprints of parts merge into that of the whole, and
two of them estimate how alike their texts are, how much of one lies in the other, and how many
distinct shingles a text has. Everything is built from SQL expressions.

Defined results for odd texts: a null text is empty; an empty text has an empty fingerprint,
which is fully alike to another empty one and not at all to any other; a text of fewer than five
words has one shingle of all its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from percurso.config import shuffle_partitions

WORDS = 5
K = 128


def with_fingerprint(df: DataFrame, text_col: str, out: str, *, k: int = K, words: int = WORDS) -> DataFrame:
    """Add ``out``, the ascending array of the ``k`` smallest shingle hashes of ``text_col``."""
    bare = F.lower(F.btrim(F.coalesce(text_col, F.lit("")), F.lit(" \t\n\x0b\f\r")))
    split = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, "[ \\t-\\r]+"))
    hashed = df.withColumn("_word_hashes", F.transform(split, lambda word: F.xxhash64(word)))
    # the hash skips nulls, so a text of fewer words yields one shingle of what it has
    run = ", ".join(f"get(_word_hashes, i + {j})" for j in range(words))
    shingles = F.expr(f"CASE WHEN size(_word_hashes) = 0 THEN CAST(array() AS array<bigint>) ELSE transform("
                      f"sequence(0, greatest(size(_word_hashes) - {words}, 0)), i -> xxhash64({run})) END")
    return (hashed.withColumn(out, F.slice(F.sort_array(F.array_distinct(shingles)), 1, k))
            .drop("_word_hashes"))


def merged(a: str | Column, b: str | Column, k: int = K) -> Column:
    """The fingerprint of two parts taken together (shingles across the cut are not in it)."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: str, b: str, k: int = K) -> Column:
    """Estimated share of distinct shingles that two texts have in common, 0 to 1."""
    both = merged(a, b, k)
    shared = F.size(F.array_intersect(F.array_intersect(a, b), both))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(shared / F.size(both)).cast("double")


def distinct_shingles(a: str | Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    span = F.element_at(a, -1).cast("double") + F.lit(2.0 ** 63)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise(F.lit((k - 1) * 2.0 ** 64) / span)


def containment(a: str, b: str, k: int = K) -> Column:
    """Estimated share of the first text's distinct shingles that the second one has, 0 to 1."""
    common = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def as_text(a: str | Column) -> Column:
    """A fingerprint as text, 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def with_next(df: DataFrame, id_col: str, columns: dict[str, str]) -> DataFrame:
    """Add each row's values of the next row in descending id order; the last row takes the first's.

    ``columns`` maps columns to the names for the next row's values. The ids are cut into ranges
    at ids that occur, and each range is ordered in its own task. A range ends with a copy of the
    first row of the range below it, so no range depends on another.
    """
    ranges = 4 * shuffle_partitions(df.sparkSession)
    cuts = df.agg(F.percentile_approx(id_col, [i / ranges for i in range(1, ranges)], 100 * ranges).alias("cuts"),
                  F.max(id_col).alias("top")).first()
    tops = sorted({*(cuts["cuts"] or []), *([] if cuts["top"] is None else [cuts["top"]])})
    known = F.array(*map(F.lit, tops)) if tops else F.array().cast("array<bigint>")
    own = F.size(F.filter(known, lambda top: top < F.col(id_col)))
    above = (own + 1) % max(1, len(tops))
    homes = F.when(F.array_contains(known, F.col(id_col)), F.array(own, above)).otherwise(F.array(own))
    placed = df.select("*", F.posexplode(homes).alias("_guest", "_range"))
    order = Window.partitionBy("_range").orderBy("_guest", F.desc(id_col), *columns)
    following = [F.lead(name).over(order).alias(out) for name, out in columns.items()]
    return placed.select("*", *following).filter("_guest = 0").drop("_guest", "_range")


def compare_with_edits(docs: DataFrame, *, k: int = K) -> DataFrame:
    """Fingerprint every text and an edited copy of it, and compare them.

    The edited copy ends in the beginning of the next document (descending id) instead of its own
    second half. It shows how fingerprints follow a change of known size. Needs ``doc_id`` (not
    null) and ``text``.
    """
    own = with_fingerprint(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "text", "own", k=k)
    pairs = with_next(own, "doc_id", {"text": "next_text", "own": "next"})
    n = F.char_length("text").cast("long")
    edited = pairs.select("doc_id", n.alias("n_chars"), "own", "next", F.expr(
        "concat(left(text, char_length(text) - char_length(text) div 2),"
        " left(next_text, char_length(text) div 2))").alias("edited_text"))
    prints = with_fingerprint(edited, "edited_text", "edited", k=k)
    return prints.select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"),
        as_text("own").alias("fingerprint"), as_text("edited").alias("edited_fingerprint"),
        resemblance("own", "edited", k).alias("near_edited"), resemblance("own", "next", k).alias("near_next"),
        containment("own", "edited", k).alias("share_in_edited"), distinct_shingles("own", k).alias("n_shingles"))
