"""CSV export files on a file system, turned into the delivery table of lines.

Each file becomes rows of (arquivo, linha, ordem, texto), exactly the shape the delivery
parser reads, so files on disk and deliveries held as tables share one load path. Records
end with LF or CRLF; a line break inside a quoted field stays in its record. A large file
is read by many tasks: each numbers the lines and counts the quotes of its own block, and the
counts of the blocks before it tell where its lines stand in the file and whether it begins
inside a quoted field. A value that holds a quote must be quoted itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from percurso.frames import literal_frame, stored
from percurso.sources.delivery import ENCODING


def file_name(path: F.Column, folder: str | None = None) -> F.Column:
    """``folder/file`` of a path; ``folder`` defaults to the directory that holds the file."""
    parts = F.split(path, "/")
    return F.concat_ws("/", F.lit(folder) if folder else F.element_at(parts, -2), F.element_at(parts, -1))


def csv_file_names(spark: SparkSession, path: str, *, folder: str | None = None, pattern: str = "*.csv") -> list[str]:
    """``folder/file`` of every CSV file under ``path``, in code-point order; no content is read."""
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
               .option("recursiveFileLookup", "true").load(path))
    return sorted(r["arquivo"] for r in listing.select(file_name(F.col("path"), folder).alias("arquivo")).collect())


def quoted_spans(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Lines that a quoted line break joins: ``arquivo``, ``_line`` and ``_head``, the line their record starts on.

    A line with an odd number of quotes opens a field that goes on below, or closes one. Each block
    counts its own such lines, and the counts of the blocks before it tell which of the two its first one does.
    So only these lines are numbered and paired, not the whole file. A field that is never closed
    lasts to the end of its file.
    """
    within = Window.partitionBy("arquivo", "_block").orderBy("_row")
    turns = (lines.filter("_odd = 1").select("arquivo", "_block", "_row", F.row_number().over(within).alias("_nth"))
             .join(blocks, ["arquivo", "_block"])
             .select("arquivo", (F.col("_row") - F.col("_first") + F.col("_before") + 1).alias("_line"), "_lines",
                     F.expr("(_nth + _odd_before + 1) DIV 2").alias("_pair")))
    spans = turns.groupBy("arquivo", "_pair").agg(
        F.min("_line").alias("_head"),
        F.when(F.count(F.lit(1)) == 2, F.max("_line")).otherwise(F.max("_lines")).alias("_last"))
    return spans.select("arquivo", F.explode(F.sequence("_head", "_last")).alias("_line"), "_head")


def delivery_lines(spark: SparkSession, path: str, *, folder: str | None = None,
                   pattern: str = "*.csv") -> DataFrame:
    """Records of every CSV file under ``path`` and its subfolders, bytes kept as written.

    ``arquivo`` is ``<folder>/<file name>``, with ``folder`` defaulting to the name of the
    directory holding the file. ``linha`` is the line on which the record starts, and ``ordem`` orders
    files by ``arquivo``, then lines. An empty file has no lines.
    """
    text = (spark.read.option("lineSep", "\n").option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", "true").text(path))
    written = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    raw = text.select(file_name(written, folder).alias("arquivo"), F.col("_metadata.file_block_start").alias("_block"),
                      F.monotonically_increasing_id().alias("_row"),
                      F.decode(F.col("value").cast("binary"), ENCODING).alias("_text"))
    quotes = F.length("_text") - F.length(F.replace("_text", F.lit('"')))
    lines = stored(raw.withColumn("_odd", quotes % 2), "csv-lines")
    file_blocks = Window.partitionBy("arquivo").orderBy("_block")
    earlier = file_blocks.rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("arquivo", "_block")
              .agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"), F.sum("_odd").alias("_odds"))
              .select("arquivo", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
                      F.coalesce(F.sum("_odds").over(earlier), F.lit(0)).alias("_odd_before"),
                      F.sum("_n").over(Window.partitionBy("arquivo")).alias("_lines")))
    names = csv_file_names(spark, path, folder=folder, pattern=pattern)
    order = literal_frame(spark, list(zip(names, range(len(names)))), "arquivo string, _file bigint")
    # both stored, so that their true size decides whether they travel to the lines
    places = stored(blocks.join(order, "arquivo"), "csv-blocks")
    spans = stored(quoted_spans(lines, places), "csv-quoted-lines")
    placed = (lines.join(places, ["arquivo", "_block"])
              .select("arquivo", "_file", (F.col("_row") - F.col("_first") + F.col("_before") + 1).alias("_line"), "_text")
              .join(spans, ["arquivo", "_line"], "left"))
    alone = placed.filter("_head IS NULL").select("arquivo", "_file", F.col("_line").alias("linha"), "_text")
    parts = F.array_sort(F.collect_list(F.struct("_line", "_text")))
    joined = (placed.filter("_head IS NOT NULL").groupBy("arquivo", "_file", F.col("_head").alias("linha"))
              .agg(F.array_join(F.transform(parts, lambda p: p["_text"]), "\n").alias("_text")))
    record = F.regexp_replace("_text", r"\r\z", "")
    return alone.unionByName(joined).select(
        (F.col("_file") * F.lit(1 << 32) + F.col("linha")).alias("ordem"), "arquivo", "linha",
        F.encode(record, ENCODING).alias("texto"))
