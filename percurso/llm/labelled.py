"""Bounded samples of labelled documents to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from percurso.frames import stored


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """``size`` labelled documents (fewer if there are fewer): ``doc_id``, ``text``, ``label``.

    Documents are drawn by a hash of their id, so a run draws the same ones each time. The chosen
    labels have at most ``size`` rows, so they travel to the documents.
    """
    chosen = (labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))
    return stored(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                  .join(F.broadcast(chosen), "doc_id"), "labelled-sample")


def remainder(id_col: str, of: int) -> Column:
    """CRC-32 of the id written as text, modulo ``of``: a fold that any tool can compute."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % of
