"""Landing JSON Lines: typed reading against the fixed 18-field schema, and line checks.

Each non-blank line is parsed once into a VARIANT value. Every schema field is then taken only
when its JSON type fits: integer fields need JSON integers, double fields JSON numbers, string
fields JSON strings. A value of another type makes only that field NULL; a line that is not
one JSON object gives a row whose 18 fields are all NULL. Extra keys are ignored and missing
keys give NULL. The same analysis gives the quarantine flag and the per-line error reasons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerstar.functions.parsing import batch_no_from_path, is_blank
from ledgerstar.schemas import BATCH_COLUMN, LANDING_FIELDS, LANDING_JSON_SCHEMA, RAW_COLUMNS

NUMBER_TYPES = ("BIGINT", "DOUBLE")

# An object's schema fields as they stand in the line, whatever their JSON types.
FIELD_VALUES = "struct<" + ", ".join(f"`{key}`: variant" for key, _, _ in LANDING_FIELDS) + ">"


def _json_type(value: Column) -> Column:
    return F.schema_of_variant(value)


def _fits(json_type: Column, dtype: T.DataType) -> Column:
    """Whether a present, non-null JSON value has the type a schema field accepts."""
    if isinstance(dtype, T.IntegerType):
        return json_type == "BIGINT"
    if isinstance(dtype, T.DoubleType):
        return json_type.isin(*NUMBER_TYPES) | json_type.startswith("DECIMAL")
    return json_type == "STRING"


def _spark_type_name(dtype: T.DataType) -> str:
    return {"integer": "int", "double": "double", "string": "string"}[dtype.typeName()]


def analyse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add, per line: ``_blank``, ``_object`` (one JSON object), the 18 typed fields, and the
    flags ``_type_mismatch``, ``_missing_field`` and ``_extra_field``.

    Built as staged projections (the parsed value; then each field's value and JSON type; then
    the typed fields and flags) so every extraction is computed once and the plan stays small.
    """
    line = F.col(line_col)
    parsed = lines.withColumns({
        # The parser stops after the first value. Inside brackets, anything that follows it makes
        # the line invalid, or a second element.
        "_array": F.try_parse_json(F.concat(F.lit("["), line, F.lit("]"))),
        "_blank": is_blank(line),
        "_keys": F.json_object_keys(line),
    })
    # A line that closes the bracket itself would not also fit into an object.
    closed = F.when(line.contains("]"), F.try_parse_json(F.concat(F.lit('{"line":'), line, F.lit("}"))).isNotNull())
    one = (F.variant_get("_array", "$[1]", "variant").isNull() & line.rlike(r"\}\s*$")
           & F.coalesce(closed, ~line.contains("]")))
    # One value that ends with a brace is an object. Its fields are taken in one pass.
    parsed = parsed.withColumn("_v", F.when(one, F.try_variant_get("_array", "$[0]", FIELD_VALUES))).drop("_array")
    parsed = parsed.withColumn("_object", F.col("_v").isNotNull())

    extracted = parsed.withColumns({f"_x{i}": F.col("_v")[key] for i, (key, _, _) in enumerate(LANDING_FIELDS)})
    types = {f"_t{i}": _json_type(F.col(f"_x{i}")) for i in range(len(LANDING_FIELDS))}
    extracted = extracted.withColumns(types)

    typed, mismatches, missing = {}, [], []
    for i, (_, name, dtype) in enumerate(LANDING_FIELDS):
        value, json_type = F.col(f"_x{i}"), F.col(f"_t{i}")
        present = value.isNotNull()
        fits = _fits(json_type, dtype)
        usable = present & (json_type != "VOID")
        typed[name] = F.when(usable & fits,
                             F.try_variant_get(value, "$", _spark_type_name(dtype))).cast(dtype)
        mismatches.append(usable & ~fits)
        missing.append(F.col("_object") & ~present)

    schema_keys = F.array(*[F.lit(key) for key, _, _ in LANDING_FIELDS])
    extra = F.col("_object") & (F.size(F.array_except(F.col("_keys"), schema_keys)) > 0)

    def any_of(flags: list[Column]) -> Column:
        out = flags[0]
        for f in flags[1:]:
            out = out | f
        return F.coalesce(out, F.lit(False))

    helpers = [f"_x{i}" for i in range(len(LANDING_FIELDS))] + list(types)
    return extracted.withColumns(
        {
            **typed,
            "_type_mismatch": any_of(mismatches),
            "_missing_field": any_of(missing),
            "_extra_field": F.coalesce(extra, F.lit(False)),
        }
    ).drop(*helpers, "_keys")


def parse_landing_lines(lines: DataFrame, line_col: str = "line", file_col: str = "file_name",
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed raw rows from landing lines: one row per non-blank line, the 18 schema columns in
    order, then ``batch_no`` from the file name, then any ``keep`` columns. Blank lines give
    no row; broken lines give all-NULL fields with the batch number still set."""
    analysed = analyse_lines(lines.filter(~is_blank(F.col(line_col))), line_col)
    return analysed.select(
        *RAW_COLUMNS,
        batch_no_from_path(F.col(file_col)).alias(BATCH_COLUMN),
        *keep,
    )


def quarantine_flag(analysed: DataFrame) -> Column:
    """A non-blank line that is not one JSON object or holds a schema field of the wrong
    JSON type."""
    return ~F.col("_blank") & (~F.col("_object") | F.col("_type_mismatch"))


def split_by_quality(lines: DataFrame, line_col: str = "line", file_col: str = "file_name",
                     analysed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """One read, two outputs: (typed raw rows of every non-blank line, quarantined lines kept
    verbatim with their file, batch number and line number). Pass ``analysed`` (the persisted
    result of analyse_lines) to parse each line only once for both outputs."""
    analysed = analysed if analysed is not None else analyse_lines(lines, line_col)
    non_blank = analysed.filter(~F.col("_blank"))
    batch = batch_no_from_path(F.col(file_col)).alias(BATCH_COLUMN)
    raw = non_blank.select(*RAW_COLUMNS, batch)
    bad = non_blank.filter(quarantine_flag(non_blank)).select(
        F.col(file_col).alias("file_name"), batch, "line_no", F.col(line_col).alias("line")
    )
    return raw, bad


def rejected_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every blank, unparsable or off-schema line, verbatim, once for each reason: blank, not_json,
    type_mismatch, missing_field, extra_field."""
    analysed = analyse_lines(lines, line_col)
    reasons = F.filter(
        F.array(
            F.when(F.col("_blank"), F.lit("blank")),
            F.when(~F.col("_blank") & ~F.col("_object"), F.lit("not_json")),
            F.when(F.col("_type_mismatch"), F.lit("type_mismatch")),
            F.when(F.col("_missing_field"), F.lit("missing_field")),
            F.when(F.col("_extra_field"), F.lit("extra_field")),
        ),
        lambda r: r.isNotNull(),
    )
    return analysed.select("file_name", "line_no", F.col(line_col).alias("line"),
                           F.explode(reasons).alias("reason"))


def line_errors(rejected: DataFrame) -> DataFrame:
    """One row per (file_name, line_no, reason) of ``rejected_lines``."""
    return rejected.select("file_name", "line_no", "reason").distinct()


def json_scan_typed(spark: SparkSession, path: str, schema: T.StructType = LANDING_JSON_SCHEMA,
                    corrupt_col: str | None = None, recursive: bool = False) -> DataFrame:
    """Spark's JSON Lines reader with a declared schema, PERMISSIVE mode: missing or mistyped
    fields are NULL, extra fields ignored, a broken line gives an all-NULL row (its text kept
    in ``corrupt_col`` when given). The key 'IP Address' becomes the column IPAddress. Unlike
    parse_landing_lines, the reader takes a number in a text field as its text."""
    reader = spark.read.schema(
        schema if corrupt_col is None
        else T.StructType(schema.fields + [T.StructField(corrupt_col, T.StringType())])
    ).option("mode", "PERMISSIVE")
    if corrupt_col:
        reader = reader.option("columnNameOfCorruptRecord", corrupt_col)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    df = reader.json(path)
    return df.withColumnsRenamed({key: name for key, name, _ in LANDING_FIELDS if key != name})
