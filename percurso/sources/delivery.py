"""Parsing a delivery of ``;``-separated Latin-1 CSV files held as a table of lines.

The delivery table has one row per physical line: ``arquivo`` (folder/file), ``linha``
(1-based line number), ``ordem`` (delivery order) and ``texto`` (the line's bytes without
its CRLF). Line 1 of each file is its header. A quoted line break is a bare LF inside one
line, so every non-blank line after the header is one record.

Parsing stays in Spark: lines are decoded and split with ``from_csv`` (quotes, doubled
quotes and quoted separators handled by the JVM CSV parser), field counts come from the
separators outside quotes, and record numbers are exact global positions (no window per
file), so one large file is spread over many tasks. Only per-file facts (header names,
record and field counts) reach the driver: one row per file and header column.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from percurso.frames import literal_frame
from percurso.functions.text import clean_header, fold_name, resolve_null_tokens
from percurso.config import shuffle_partitions
from percurso.operators.ranking import exact_rank
from percurso.schemas import FILE_SUFFIX_TABLE, RAW_COLUMNS

ENCODING = "ISO-8859-1"
CSV_OPTIONS = {
    "sep": ";", "quote": '"', "escape": '"', "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
# A quoted field: a quote, then runs of non-quotes or doubled quotes, then a quote.
QUOTED_FIELD = '"(?:[^"]++|"")*+"'


def target_table(arquivo: str) -> str | None:
    """The raw table a delivery file feeds, by its name suffix."""
    for suffix, table in FILE_SUFFIX_TABLE.items():
        if arquivo.endswith(suffix):
            return table
    return None


def target_table_col(arquivo) -> F.Column:
    out = F.lit(None).cast("string")
    for suffix, table in FILE_SUFFIX_TABLE.items():
        out = F.when(arquivo.endswith(suffix), F.lit(table)).otherwise(out)
    return out


def decoded(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_text", F.decode(F.col("texto"), ENCODING))


def header_names(lines: DataFrame) -> DataFrame:
    """Every header name of every file: arquivo, posicao, bruto, cabecalho, coluna.

    ``bruto`` is the name as written, ``cabecalho`` the cleaned name and ``coluna`` the
    cleaned name folded into a column name.
    """
    heads = decoded(lines.filter(F.col("linha") == 1)).select(
        "arquivo", F.posexplode(F.split(F.col("_text"), ";", -1)).alias("_pos", "bruto"))
    return heads.select(
        "arquivo", (F.col("_pos") + 1).cast("int").alias("posicao"), "bruto",
        clean_header(F.col("bruto")).alias("cabecalho"),
        fold_name(clean_header(F.col("bruto"))).alias("coluna"))


def field_count(text) -> F.Column:
    """Fields in a CSV line: one more than the separators outside quoted fields."""
    unquoted = F.regexp_replace(text, QUOTED_FIELD, "")
    return (F.length(unquoted) - F.length(F.regexp_replace(unquoted, ";", "")) + 1).cast("int")


@dataclass
class FileFacts:
    """What the driver knows about one delivery file."""

    arquivo: str
    tabela: str | None
    first_order: int
    columns: list[str] = field(default_factory=list)
    records: int = 0
    max_fields: int = 0
    last_line: int = 0

    @property
    def ok(self) -> bool:
        return self.tabela is not None and self.max_fields <= len(self.columns)


def file_facts(lines: DataFrame) -> list[FileFacts]:
    """Per-file facts in delivery order (ascending smallest ``ordem``), from one aggregate."""
    text = decoded(lines)
    is_record = (F.col("linha") > 1) & (F.length("texto") > 0)
    per_file = text.groupBy("arquivo").agg(
        F.min("ordem").alias("first_order"),
        F.count_if(is_record).alias("records"),
        F.max(F.when(is_record, field_count(F.col("_text")))).alias("max_fields"),
        F.max(F.when(is_record, F.col("linha"))).alias("last_line"),
        F.max(F.when(F.col("linha") == 1, F.col("_text"))).alias("_header"))
    named = per_file.select(
        "arquivo", "first_order", "records", "max_fields", "last_line",
        F.transform(F.split("_header", ";", -1), lambda x: fold_name(clean_header(x))).alias("cols"))
    out = [FileFacts(arquivo=r["arquivo"], tabela=target_table(r["arquivo"]), first_order=int(r["first_order"]),
                     columns=list(r["cols"] or []), records=int(r["records"] or 0),
                     max_fields=int(r["max_fields"] or 0), last_line=int(r["last_line"] or 0))
           for r in named.collect()]
    return sorted(out, key=lambda f: f.first_order)


def _record_bounds(files: list[FileFacts], ranges: int) -> list[float]:
    """Range bounds on the (file, line) order key, from the known record counts."""
    total = sum(f.records for f in files)
    wanted = min(ranges, total)
    if wanted <= 1:
        return []
    step = total / wanted
    bounds, seen, j = [], 0, 1
    for idx, f in enumerate(files):
        while j < wanted and seen + f.records > j * step:
            within = int(j * step - seen)
            bounds.append(float((idx << 32) + 2 + within))
            j += 1
        seen += f.records
    return sorted(set(bounds))


def union_columns(tables: list[str]) -> list[str]:
    """Raw data columns of ``tables`` in order, each name once."""
    out: list[str] = []
    for t in tables:
        out += [c for c in RAW_COLUMNS[t] if c not in out]
    return out


def record_lines(lines: DataFrame, files: list[FileFacts], targets: list[str], offsets: list[int]) -> DataFrame:
    """The record lines of ``files``, each with its file's table, number, offset and column positions."""
    layout_rows = []
    for idx, (f, offset) in enumerate(zip(files, offsets)):
        own = RAW_COLUMNS[f.tabela]
        positions = [f.columns.index(c) + 1 if c in own and c in f.columns else None for c in targets]
        layout_rows.append((f.arquivo, f.tabela, idx, offset, positions))
    layout = literal_frame(lines.sparkSession, layout_rows,
                           "arquivo string, tabela string, _file int, _offset bigint, _pos array<int>")
    return (decoded(lines.filter((F.col("linha") > 1) & (F.length("texto") > 0)))
            .select("arquivo", "linha", "_text")
            .join(F.broadcast(layout), "arquivo"))


def split_records(data: DataFrame, files: list[FileFacts], targets: list[str], keep: dict[str, F.Column]) -> DataFrame:
    """The columns ``keep``, then every record's values under the names ``targets``, null tokens resolved."""
    width = max([len(f.columns) for f in files] + [1])
    schema = ", ".join(f"c{i} string" for i in range(width))
    parsed = data.withColumn("_rec", F.from_csv(F.col("_text"), schema, CSV_OPTIONS))
    parsed = parsed.withColumn("_fields", F.array(*[F.col("_rec").getField(f"c{i}") for i in range(width)]))
    values = parsed.select(*[c.alias(name) for name, c in keep.items()],
                           *[F.expr(f"try_element_at(_fields, _pos[{i}])").alias(c) for i, c in enumerate(targets)])
    return values.select(*keep, *[resolve_null_tokens(c).alias(c) for c in targets])


def parse_records(lines: DataFrame, table: str) -> DataFrame:
    """Records of the valid files feeding ``table``, as text columns named after the raw table.

    Columns: ``arquivo``, ``registro`` (1-based record number in its file, blank lines not
    counted), then the raw data columns. A header name with no raw column is ignored; a raw
    column with no header in a file is null. Values are kept as written, except that the
    null tokens become null.
    """
    files = [f for f in file_facts(lines) if f.tabela == table and f.ok]
    before = [sum(f.records for f in files[:i]) for i in range(len(files))]
    targets = union_columns([table])
    data = record_lines(lines, files, targets, before).withColumn(
        "_order", F.col("_file").cast("bigint") * F.lit(1 << 32) + F.col("linha"))
    ranked = exact_rank(data, ["_order"], descending=False, out="_seq", out_type="bigint", materialize=False,
                        bounds=_record_bounds(files, shuffle_partitions(lines.sparkSession)))
    return split_records(ranked, files, targets,
                         {"arquivo": F.col("arquivo"), "registro": F.col("_seq") - F.col("_offset")})


def load_ordinals(files: list[FileFacts], bases: dict[str, int]) -> list[int]:
    """What to add to a record's line number for its load ordinal, for each of ``files`` in load order.

    A table's files follow each other, starting after its largest ordinal so far (``bases``), so
    the ordinals are the same whether files arrive together or one by one.
    """
    following, out = dict(bases), []
    for f in files:
        out.append(following[f.tabela])
        following[f.tabela] += f.last_line
    return out


def records_to_load(lines: DataFrame, files: list[FileFacts], bases: dict[str, int]) -> DataFrame:
    """All records of ``files`` with ``tabela``, ``_file`` (place in ``files``) and ``ordem_carga``.

    The ordinal comes from the line number, which rises but may leave gaps at headers and blank
    lines; so each task numbers its own lines and nothing is shuffled.
    """
    targets = union_columns(sorted({f.tabela for f in files}))
    data = record_lines(lines, files, targets, load_ordinals(files, bases))
    return split_records(data, files, targets, {
        "tabela": F.col("tabela"), "_file": F.col("_file"), "arquivo": F.col("arquivo"),
        "ordem_carga": F.col("_offset") + F.col("linha")})
