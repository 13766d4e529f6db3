"""Drop lines that repeat across many documents, keeping them in one document.

Lines travel as 128-bit hashes with their document and position; the text itself never moves
while duplicates are looked for. The hashes are range-partitioned and sorted by document
(largest id first) and position, so one pass over a partition meets the first occurrence of
every line before its repeats. What comes back is one compressed keep bitmap for every document
that loses a line, and ``drop_lines`` applies it.

A line so common that its copies would crowd one task (navigation bars, licence headers) is
counted with partial aggregates instead: the table of such lines has a bounded number of rows,
so it travels to the lines and they stay where they are.

Defined results for odd rows: a null text counts as one empty line; documents without an id
keep all lines and are not counted; rows that share an id count as one document, and each keeps
or loses its own lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from percurso.config import shuffle_partitions
from percurso.frames import stored

BLANKS = r" \t\n\u000B\u000C\r"
MIN_CHARS = 40
MIN_DOCUMENTS = 5


def line_key(line: str) -> str:
    """SQL for the text a line is compared by: blanks stripped at both ends, A-Z in lower case."""
    bare = f"btrim({line}, '{BLANKS}')"
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    # lower() equals the A-Z mapping on pure ASCII and is much faster than translate()
    return (f"CASE WHEN octet_length({line}) = char_length({line}) THEN lower({bare}) "
            f"ELSE translate({bare}, '{upper}', '{lower}') END")


def line_hashes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per line of at least ``min_chars`` characters: doc, text hash, position, hashes."""
    lines = (docs.filter(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
             .select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("text_hash"),
                     F.posexplode(F.split(text_col, "\n", -1)).alias("pos", "line"))
             .filter(F.octet_length("line") >= min_chars)
             .select("doc", "text_hash", "pos", F.expr(line_key("line")).alias("key"))
             .filter(F.char_length("key") >= min_chars))
    return lines.select("doc", "text_hash", "pos", F.xxhash64("key").alias("h1"),
                        F.xxhash64(F.lit(1), "key").alias("h2"))


def crowded_lines(lines: DataFrame) -> DataFrame:
    """Lines with more copies than a quarter of a task's fair share: documents and largest id.

    At most ``4 * shuffle partitions`` lines can be that common, whatever the corpus size.
    """
    share = 4 * shuffle_partitions(lines.sparkSession)
    total = lines.agg(F.count(F.lit(1))).scalar()
    hot = (lines.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n"))
           .filter(F.col("n") > F.greatest(F.lit(1), total / share)).select("h1", "h2"))
    return (lines.join(F.broadcast(hot), ["h1", "h2"]).select("h1", "h2", "doc").distinct()
            .groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("documents"), F.max("doc").alias("keeper")))


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                 min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Keep bitmaps of the documents that lose a line: ``doc``, ``text_hash``, ``keep``.

    A line found in at least ``min_documents`` documents stays only in the one with the largest
    id. ``keep`` covers the lines in words of 64 bits, as pairs (``skip``, ``bits``): ``skip``
    words in which every line stays, then one word whose set bits mark the lines that stay.
    """
    lines = stored(line_hashes(docs, id_col, text_col, min_chars), "line-hashes")
    crowded = stored(crowded_lines(lines), "crowded-lines")
    repeats = (lines.join(F.broadcast(crowded), ["h1", "h2"])
               .filter((F.col("documents") >= min_documents) & (F.col("doc") < F.col("keeper"))))

    group = Window.partitionBy("h1", "h2")
    ordered = (lines.join(F.broadcast(crowded.select("h1", "h2")), ["h1", "h2"], "left_anti")
               .repartitionByRange(shuffle_partitions(docs.sparkSession), "h1", "h2")
               .withColumn("nth", F.dense_rank().over(group.orderBy(F.desc("doc"))))
               .withColumn("documents", F.max("nth").over(group)))
    later = ordered.filter((F.col("nth") > 1) & (F.col("documents") >= min_documents))

    dropped = later.select("doc", "text_hash", "pos").unionByName(repeats.select("doc", "text_hash", "pos"))
    words = (dropped.groupBy("doc", "text_hash", F.expr("shiftright(pos, 6)").alias("word"))
             .agg(F.expr("~bit_or(shiftleft(1L, pos & 63))").alias("bits")))
    return (words.groupBy("doc", "text_hash")
            .agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("words"))
            .select("doc", "text_hash", F.expr(
                "transform(words, (w, i) -> struct(w.word - coalesce(get(words, i - 1).word, -1) - 1 AS skip,"
                " w.bits AS bits))").alias("keep")))


def drop_lines(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """``docs`` with the lines that its keep bitmaps clear removed, and ``n_lines``, ``n_dropped``."""
    words = bitmaps.select("doc", "text_hash", F.expr(
        "flatten(transform(keep, k -> concat(array_repeat(-1L, k.skip), array(k.bits))))").alias("bits"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc"),
                       F.xxhash64(text_col).alias("text_hash"))
    text = f"row.`{text_col}`"
    lines = rows.join(words.hint("shuffle_hash"), ["doc", "text_hash"], "left").select(
        "row", F.split(F.coalesce(text, F.lit("")), "\n", -1).alias("lines"), "bits")
    kept = lines.select("row", F.size("lines").cast("long").alias("n_lines"), F.expr(
        "CASE WHEN bits IS NULL THEN lines ELSE filter(lines, (line, i) ->"
        " (shiftrightunsigned(coalesce(get(bits, shiftright(i, 6)), -1L), i & 63) & 1L) = 1L) END").alias("kept"))
    others = [F.col(f"row.`{c}`") for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
    return kept.select(*others, F.array_join("kept", "\n").alias(text_col), "n_lines",
                       (F.col("n_lines") - F.size("kept")).alias("n_dropped"))
