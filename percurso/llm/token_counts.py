"""Token counts with a cache that is keyed by content.

A count depends on the text and on the tokenizer alone, so it is stored under the digests of
both. A run joins its documents to the stored counts, encodes each text that is missing once,
however many copies it has, and appends the new counts. Later runs over a grown corpus
encode only what is new, and a new tokenizer version never meets old counts.

Defined results: a null text counts as empty and has no tokens; repeated rows each get their count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from percurso.frames import stored
from percurso.llm.map_texts import map_texts
from percurso.llm.tokens import encoder
from percurso.operators.joins import salted_join

CACHE = "content string, tokenizer string, n_tokens long"


def tokenizer_counter(path: str) -> tuple[str, Callable[[], Callable[[str], tuple]]]:
    """The digest of a tokenizer file (.json or .model), and what starts its counter in a task."""
    with open(path, "rb") as file:
        content = file.read()

    def start() -> Callable[[str], tuple]:
        if path.endswith(".model"):
            from sentencepiece import SentencePieceProcessor
            pieces = SentencePieceProcessor(model_proto=content)
            return lambda text: (len(pieces.encode(text)),)
        encode = encoder(content.decode())
        return lambda text: (len(encode(text)),)

    return hashlib.sha256(content).hexdigest(), start


def read_cache(spark: SparkSession, path: str, tokenizer: str) -> DataFrame:
    """Stored counts of one tokenizer version; none if nothing was stored yet."""
    try:
        cache = spark.read.schema(CACHE).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        cache = spark.createDataFrame([], CACHE)
    return cache.filter(F.col("tokenizer") == tokenizer).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``cache_path`` is a folder of stored counts that this call reads and appends to.
    """
    spark = docs.sparkSession
    version, start = tokenizer_counter(tokenizer_path)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc"), text.alias("text"), F.sha2(text, 256).alias("content"))
    digests = stored(rows.select("doc", "content", F.octet_length("text").cast("long").alias("n_bytes")), "digests")

    missing = (digests.groupBy("content").agg(F.min("doc").alias("first"))
               .join(read_cache(spark, cache_path, version), "content", "left_anti").withColumnRenamed("content", "of"))
    once = rows.join(missing.hint("shuffle_hash"),
                     (F.col("content") == F.col("of")) & F.col("doc").eqNullSafe(F.col("first")), "left_semi")
    counted = map_texts(once, start, "n_tokens long", "content").dropDuplicates(["content"])
    counted.select("content", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache_path)

    counts = read_cache(spark, cache_path, version)
    return (salted_join(digests, counts, "content", spread=["doc"])
            .select(F.col("doc").alias(id_col), "n_bytes", "n_tokens"))
