"""Jobs over a folder of corpus tables: each applies one operator to a whole table.

``root`` holds ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``labels.parquet``
(doc_id, quality, toxic) and ``pages.parquet`` (page_id, url, html). Tokenizer files come from the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from percurso.config import checkpoint_dir
from percurso.llm import (bpe, collocations, fingerprints, hard_negatives as negatives, line_dedup, near_dedup, packing, quality_model, quality_rules,
                          simhash, token_counts, toxicity, url_filter)
from percurso.llm.labelled import remainder
from percurso.llm.tables import documents, labels
from percurso.llm.tokens import tokenizer_file

TOKEN_LIMIT = 1024
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines per document, those dropped as repeats across documents, and a digest of the rest."""
    docs = documents(spark, root).select("doc_id", "text")
    kept = line_dedup.drop_lines(docs, line_dedup.keep_bitmaps(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint beside that of an edited copy, and their estimated likeness."""
    return fingerprints.compare_with_edits(documents(spark, root))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of near duplicates, named by its smallest id."""
    return near_dedup.near_duplicate_classes(documents(spark, root)).withColumnRenamed("doc", "doc_id")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    return packing.pack_documents(documents(spark, root), tokenizer_file("byte_bpe_50k.json"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Learned quality of every document; a third of the labels is held out."""
    docs, held_out = documents(spark, root), remainder("doc_id", 3) == 1
    model = quality_model.train(docs, labels(spark, root).filter(~held_out))
    return quality_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its url.

    A page's address ends in the number of its document, whose quality label counts for the page.
    """
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    number = F.expr(r"try_cast(regexp_extract(url, '/([0-9]+)[^/0-9?#]*/?([?#].*)?$', 1) AS bigint)")
    poor = labels(spark, root).groupBy("doc_id").agg((1 - F.min("quality")).alias("poor")).filter("poor IS NOT NULL")
    labelled = (pages.select("page_id", number.alias("doc_id")).join(poor, "doc_id")
                .groupBy("page_id").agg(F.max("poor").alias("poor")))
    return url_filter.judge_urls(pages, URL_RULES, labelled)


def encoded_texts(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    return bpe.round_trip(documents(spark, root), tokenizer_file("byte_bpe_50k.tiktoken"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out."""
    docs, held_out = documents(spark, root), remainder("doc_id", 5) == 0
    model = toxicity.train(docs, labels(spark, root).filter(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of words, symbols and repetition for every document, and whether it is kept."""
    docs = documents(spark, root)
    return quality_rules.judge(docs, quality_rules.train(docs, labels(spark, root)))


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a window of 1,024 tokens.

    Counts stay in one folder beside the session's checkpoints, so a later run encodes only new texts.
    """
    cache = f"{checkpoint_dir(spark).rstrip('/').rsplit('/', 1)[0]}/percurso-token-counts"
    counts = token_counts.count_tokens(documents(spark, root), tokenizer_file("byte_bpe_50k.json"), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def fingerprint_components(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document that similar fingerprints lead to."""
    return simhash.simhash_components(documents(spark, root))


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth vector of ``embeddings`` (vec_id, embedding, label).

    Components become whole numbers, so that scores are exact, and a seventh of the rows moves to the next
    of ten labels, so that the labels hold some noise.
    """
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
    rows = spark.read.parquet(f"{root}/embeddings.parquet").filter(F.expr(finite)).select(
        F.col("vec_id").alias("id"), F.expr("IF(vec_id % 7 = 0, (label + 1) % 10, label)").alias("label"),
        F.expr("transform(embedding, x -> floor(256 * double(x)))").alias("vector"))
    return negatives.mine_hard_negatives(rows, F.col("id") % 100 == 0)


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose two or three words belong together most."""
    return collocations.collocations(documents(spark, root))
