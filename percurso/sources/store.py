"""A folder of layer tables whose writes become visible all at once.

Each table is a folder holding data parts written by Spark and a commit log::

    <root>/<table>/data/<id>/part-*.parquet
    <root>/<table>/_commits/00000000000000000001.json

A commit lists the parts it adds. ``replace`` starts the table over from its parts;
``append`` adds parts to the current ones. Data is written first, to a folder no reader
looks at, and becomes part of the table only when its commit file appears, so a failed or
stopped job leaves the table as it was. Commit files are written under a temporary name
and renamed, and never overwrite one another. A table can also adopt Parquet files that
live elsewhere (read-only inputs) without copying them.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMIT_DIGITS = 20


class TableStore:
    """Layer tables under one root folder on any Hadoop-supported file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._seen: dict[str, dict[str, dict]] = {}

    # -- file system helpers -------------------------------------------------------------
    def _fs(self, path: str):
        return self._Path(path).getFileSystem(self._conf)

    def _exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._Path(path)))

    def _write_text_once(self, path: str, text: str) -> bool:
        """Write ``text`` to ``path`` unless it already exists; False if it did."""
        fs = self._fs(path)
        final = self._Path(path)
        if fs.exists(final):
            return False
        tmp = self._Path(final.getParent(), f".tmp-{uuid.uuid4().hex}")
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if fs.exists(final) or not fs.rename(tmp, final):
            fs.delete(tmp, False)
            return False
        return True

    def _read_text(self, path: str) -> str:
        fs = self._fs(path)
        stream = fs.open(self._Path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    # -- commits -------------------------------------------------------------------------
    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _commit_dir(self, table: str) -> str:
        return f"{self.table_dir(table)}/_commits"

    def commits(self, table: str) -> list[dict]:
        """All commits of ``table`` in order.

        Commit files never change once written, so each is read once per store object;
        later calls only list the folder and read the new ones.
        """
        cdir = self._commit_dir(table)
        if not self._exists(cdir):
            return []
        names = sorted(s.getPath().getName() for s in self._fs(cdir).listStatus(self._Path(cdir))
                       if s.getPath().getName().endswith(".json"))
        seen = self._seen.setdefault(table, {})
        for n in names:
            if n not in seen:
                seen[n] = json.loads(self._read_text(f"{cdir}/{n}"))
        return [seen[n] for n in names]

    def _commit(self, table: str, entry: dict) -> dict:
        for _ in range(100):
            version = len(self.commits(table)) + 1
            entry = {**entry, "version": version, "time": time.time()}
            path = f"{self._commit_dir(table)}/{version:0{COMMIT_DIGITS}d}.json"
            if self._write_text_once(path, json.dumps(entry)):
                return entry
        raise RuntimeError(f"could not commit to {table}: too many concurrent writers")

    def live_commits(self, table: str) -> list[dict]:
        """The last replace of ``table`` and every append after it."""
        entries = self.commits(table)
        start = max((i for i, e in enumerate(entries) if e["mode"] == "replace"), default=0)
        return entries[start:]

    def exists(self, table: str) -> bool:
        return bool(self.commits(table))

    def committed_sources(self, table: str) -> set[str]:
        """Source labels (such as input file names) of the live commits of ``table``."""
        return {s for e in self.live_commits(table) for s in e.get("sources", [])}

    # -- reading -------------------------------------------------------------------------
    def read_sources(self, table: str, sources: Sequence[str]) -> DataFrame:
        """The rows that the live commits labelled with ``sources`` added to ``table``."""
        wanted = set(sources)
        live = self.live_commits(table)
        paths = [p for e in live if wanted & set(e.get("sources", [])) for p in e["paths"]]
        schema = StructType.fromJson(json.loads(live[-1]["schema"]))
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def last_commit(self, table: str) -> dict | None:
        entries = self.commits(table)
        return entries[-1] if entries else None

    def read(self, table: str) -> DataFrame:
        live = self.live_commits(table)
        if not live:
            raise FileNotFoundError(f"no table {table} under {self.root}")
        paths = [p for e in live for p in e["paths"]]
        schema = StructType.fromJson(json.loads(live[-1]["schema"]))
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    # -- writing -------------------------------------------------------------------------
    def write_parts(self, df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> tuple[str, int]:
        """Write ``df`` to a new data folder of ``table``; returns (folder, rows).

        The row count is observed during the write, with no second pass over the data.
        """
        folder = f"{self.table_dir(table)}/data/{uuid.uuid4().hex}"
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)
        return folder, int(obs.get["rows"])

    def replace(self, table: str, df: DataFrame, *, partition_by: Sequence[str] = (),
                sources: Sequence[str] = (), **extra) -> int:
        """Replace all rows of ``table`` with ``df``; returns the rows written."""
        folder, rows = self.write_parts(df, table, partition_by)
        self._commit(table, {"mode": "replace", "paths": [folder], "rows": rows,
                             "schema": df.schema.json(), "sources": list(sources),
                             "partition_by": list(partition_by), **extra})
        return rows

    def append(self, table: str, df: DataFrame, *, sources: Sequence[str] = ()) -> int:
        """Add the rows of ``df`` to ``table``; returns the rows written."""
        folder, rows = self.write_parts(df, table)
        self.commit_paths(table, [folder], mode="append", schema=df.schema, rows=rows, sources=sources)
        return rows

    def commit_paths(self, table: str, paths: Sequence[str], *, mode: str, schema: StructType,
                     rows: int | None = None, sources: Sequence[str] = (), **extra) -> dict:
        """Make already-written ``paths`` part of ``table`` in one commit."""
        if mode not in ("replace", "append"):
            raise ValueError(mode)
        return self._commit(table, {"mode": mode, "paths": list(paths), "rows": rows,
                                    "schema": schema.json(), "sources": list(sources), **extra})

    def adopt(self, table: str, path: str) -> None:
        """Make the Parquet data at ``path`` the contents of ``table``, without copying it."""
        schema = self.spark.read.parquet(path).schema
        self.commit_paths(table, [path], mode="replace", schema=schema, adopted=True)
