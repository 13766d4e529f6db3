"""Turn raw documents into packed training sequences, one stored stage after another.

Toxic documents go first, then those that are mostly boilerplate, then lines that repeat across documents, then all
but one of each group of near duplicates; what remains is packed. Every stage reads what the one
before it stored, so a run can go on from any of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from percurso.config import scratch_root
from percurso.llm import line_dedup, near_dedup, packing, quality_rules, toxicity
from percurso.llm.tables import labels
from percurso.llm.tokens import tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is under 0.5."""
    scores = toxicity.score(docs, toxicity.train(docs, labels(spark, sf_dir)))
    return docs.join(scores.filter("score >= 0.5").select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_anti")


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    verdicts = quality_rules.judge(docs, quality_rules.train(docs, labels(spark, sf_dir)))
    return docs.join(verdicts.filter("NOT kept").select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that other documents keep; ``n_chars`` follows the text."""
    kept = line_dedup.drop_lines(docs, line_dedup.keep_bitmaps(docs))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    others = near_dedup.near_duplicate_classes(docs).filter("doc <> class_id").select(F.col("doc").alias("doc_id"))
    return docs.join(others.hint("shuffle_hash"), "doc_id", "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 1,024 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, storing each one's result."""
    out = scratch_root(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
