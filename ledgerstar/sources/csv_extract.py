"""CSV source extracts: header names, field splitting and typed reading.

An extract has a header row whose names may carry stray outer spaces (' IP Address '). Fields
are comma-separated and double-quoted when needed, with a doubled quote inside quotes. An empty
field is NULL. Fields are mapped to columns by the trimmed header name of their position, so a
file with reordered columns still reads right.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.functions.parsing import trim_white_space
from ledgerstar.operators.cleaning import cast_measures
from ledgerstar.schemas import SOURCE_COLUMNS

CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "nullValue": ""}
# The source field 'IP Address' is the column IPAddress.
HEADER_ALIASES = {"IP Address": "IPAddress"}
FIELD = r',("(?:[^"]++|"")*+"|[^,]*)'


def header_fields(header_lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per header field: file_name, 1-based position, raw_name as delivered and name
    with outer white space removed (inner spaces and case kept). Header names are unquoted."""
    return header_lines.select(
        "file_name",
        F.posexplode(F.split(F.col(line_col), ",", -1)).alias("pos", "raw_name"),
    ).select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        trim_white_space("raw_name").alias("name"),
    )


def split_fields(data_lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_fields``: the CSV fields of each line, however many, as an array of text (NULL for
    empty). Every field is read together with the comma before it."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.regexp_replace(line_col, r"\r$", "")), F.lit(FIELD), 1)

    def plain(field):
        quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
        inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(quoted, inner).otherwise(field), F.lit(""))
    return data_lines.withColumn("_fields", F.transform(fields, plain))


def extract_text_fields(lines: DataFrame, columns: list[str] = SOURCE_COLUMNS) -> DataFrame:
    """Data lines of extracts (line 1 of each file is its header) with the source fields as
    text, placed by header name: file_name, line_no, then ``columns``."""
    headers = lines.filter(F.col("line_no") == 1)
    data = lines.filter(F.col("line_no") != 1)
    names = header_fields(headers).groupBy("file_name").agg(
        F.sort_array(F.collect_list(F.struct("position", "name"))).alias("_hdr")
    ).select(
        "file_name",
        F.transform("_hdr", lambda h: h["name"]).alias("_names"),
    )
    # One short row per file. A shuffle would give each file's lines, however many, to one task.
    fields = split_fields(data).join(F.broadcast(names), "file_name", "left")
    out = []
    for col in columns:
        header_name = next((k for k, v in HEADER_ALIASES.items() if v == col), col)
        pos = F.array_position(F.col("_names"), header_name)
        out.append(F.when(pos > 0, F.element_at("_fields", pos.cast("int"))).alias(col))
    return fields.select("file_name", "line_no", *out)


def trim_headers(df: DataFrame, aliases: dict[str, str] = HEADER_ALIASES) -> DataFrame:
    """Strip outer white space from column names; 'IP Address' keeps its inner space unless
    an alias renames it."""
    names = [c.strip() for c in df.columns]
    return df.toDF(*[aliases.get(n, n) for n in names])


def header_groups(spark: SparkSession, path: str) -> list[tuple[list[str], list[str]]]:
    """The files of a folder by the column names of their header, outer white space removed. Reads
    every file's text once; only the headers and file names reach the caller."""
    source = F.col("_metadata")
    tops = (spark.read.text(path).where(source["file_block_start"] == 0)
            .groupBy(source["file_path"].alias("file")).agg(F.first("value").alias("header")))
    groups: dict[tuple[str, ...], list[str]] = {}
    for file, header in tops.collect():
        names = tuple(name.strip().strip('"').strip() for name in header.rstrip("\r").split(","))
        groups.setdefault(names, []).append(file)
    return [(list(names), sorted(files)) for names, files in sorted(groups.items())]


def csv_scan(spark: SparkSession, path: str, columns: list[str] = SOURCE_COLUMNS) -> DataFrame:
    """Read CSV extracts with a header row: names trimmed, the 15 source fields typed (money as
    double, counts as int; '25.0' reads as 25, 'NaN' as NaN, anything unfit as NULL).

    Files may order their columns differently or lack some: each is read by its own header, and a
    missing column is NULL. Columns that no file has are left out.
    """
    parts = []
    for names, files in header_groups(spark, path):
        plain = [HEADER_ALIASES.get(name, name) for name in names]
        # Stray columns, repeated names included, are numbered so that they cannot clash.
        schema = ", ".join(f"`{n}` string" if n in columns and n not in plain[:i] else f"`_{i}` string"
                           for i, n in enumerate(plain))
        rows = spark.read.schema(schema).options(**CSV_OPTIONS).option("header", True).csv(files)
        parts.append(rows.select(*[c for c in columns if c in plain]))
    if not parts:
        return cast_measures(spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns)))
    whole = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return cast_measures(whole).select(*[c for c in columns if c in whole.columns])
