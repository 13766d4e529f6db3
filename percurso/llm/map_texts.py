"""Apply a Python function to every text, in Arrow batches, keeping ids of any type."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from percurso.llm.workers import ship_package


def map_texts(docs: DataFrame, start: Callable[[], Callable[[str], tuple]], results: str,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and the columns ``results`` (a DDL string) computed from its text.

    ``start`` runs once per task and returns the function that turns a whole text into a tuple of
    results. A null text counts as empty. Rows stay where they are; nothing is shuffled.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    fields = StructType.fromDDL(results).fields
    schema = StructType([rows.schema[0], *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute, arrow = start(), to_arrow_schema(schema)
        for batch in batches:
            made = list(zip(*(compute(text.as_py()) for text in batch.column(1)))) or [()] * len(fields)
            columns = [pa.array(values, type=arrow.field(i + 1).type) for i, values in enumerate(made)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=schema.names)

    return rows.mapInArrow(run, schema)
