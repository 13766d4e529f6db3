"""Small literal DataFrames, and intermediate tables kept in the shared folder."""

from __future__ import annotations

import datetime as dt
import decimal
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, _parse_datatype_string

from percurso.config import scratch_root


def sql_literal(v) -> str:
    """A Spark SQL literal for a Python value."""
    if v is None:
        return "NULL"
    if isinstance(v, bool):
        return "TRUE" if v else "FALSE"
    if isinstance(v, int):
        return f"{v}L"
    if isinstance(v, float):
        return f"CAST('{v!r}' AS DOUBLE)"
    if isinstance(v, decimal.Decimal):
        return f"CAST('{v}' AS DECIMAL(38,18))"
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            return f"TIMESTAMP_NTZ '{v.isoformat(sep=' ')}'"
        return f"TIMESTAMP '{v.astimezone(dt.timezone.utc).isoformat(sep=' ')}'"
    if isinstance(v, dt.date):
        return f"DATE '{v.isoformat()}'"
    if isinstance(v, (list, tuple)):
        return "array(" + ", ".join(sql_literal(x) for x in v) + ")"
    text = str(v).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def literal_frame(spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str) -> DataFrame:
    """A DataFrame of the given rows, for driver-side metadata of bounded size."""
    if isinstance(schema, str):
        schema = _parse_datatype_string(schema)
    names = [f"c{i}" for i in range(len(schema.fields))]
    casts = ", ".join(f"CAST({n} AS {f.dataType.simpleString()}) AS `{f.name}`"
                      for n, f in zip(names, schema.fields))
    if not rows:
        nulls = ", ".join("NULL" for _ in names)
        return spark.sql(f"SELECT {casts} FROM VALUES ({nulls}) AS t({', '.join(names)}) WHERE FALSE")
    values = ", ".join("(" + ", ".join(sql_literal(v) for v in r) + ")" for r in rows)
    return spark.sql(f"SELECT {casts} FROM VALUES {values} AS t({', '.join(names)})")


def stored(df: DataFrame, name: str, files: int | None = None) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps start from files that outlive any executor, and a table that several steps read
    is computed once. A small table takes as long to write as it has files, so ``files`` says how many
    suit its size; there are as many as tasks can run at once, if that is more.
    """
    path = scratch_root(df.sparkSession, name)
    if files is not None:
        df = df.coalesce(max(files, df.sparkSession.sparkContext.defaultParallelism))
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
