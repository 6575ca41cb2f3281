"""Validation and parsing of landed raw JSON log lines.

Each landed line is parsed once into a semi-structured variant.  A line is
valid when, after trimming, it is one JSON object whose every field named
like a column holds JSON null or a value of the column's kind:

* string columns take JSON strings,
* bigint / int columns take JSON integers that fit the column,
* double columns take any JSON number.

Keys match column names exactly (case matters); unknown keys are ignored;
absent keys and nulls give NULL.  Invalid lines go to a quarantine with their
file, line number and raw text, so every line lands in exactly one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from dimlake.operators.loads import strip_space
from dimlake.schemas import LOG_EVENT, STAGING_EVENT

QUARANTINE_COLUMNS = ["src_file", "line_no", "value"]


def _kind_ok(kind: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StringType):
        return kind == F.lit("STRING")
    if isinstance(dtype, (LongType, IntegerType)):
        return kind == F.lit("BIGINT")
    if isinstance(dtype, DoubleType):
        return kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    raise TypeError(f"unsupported column type {dtype}")


def _present(field: Column) -> Column:
    """The key exists and does not hold JSON null."""
    return field.isNotNull() & ~F.is_variant_null(field)


def classify_landed_lines(
    lines: DataFrame,
    paths: Sequence[tuple[str, str, DataType]] | None = None,
    *,
    text_to_int: Sequence[str] = (),
    schema: StructType = LOG_EVENT,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Landed lines with their parsed columns and two flags.

    ``_parsed`` tells that a line is one JSON object, ``_ok`` that it is valid.

    ``lines`` has src_file, line_no and value.  ``paths`` lists (column, JSON
    key, type) triples; by default every column of ``schema`` takes the key of
    its own name and type.  ``schema`` declares the records on the lines: log
    events, or for example song records.  The kind of each key's value is
    checked against the field's declared type; the value is then converted to the
    column's type, and a value that does not fit also makes the line
    invalid.  Columns in ``text_to_int`` take a JSON string holding digits
    (blank gives NULL) and convert it to int.  ``extra`` names further columns
    of ``lines`` to keep.

    Work is staged so that each line is parsed once and each key looked up
    once; later steps read those results instead of repeating them.
    """
    source_types = {f.name: f.dataType for f in schema.fields}
    if paths is None:
        paths = [(f.name, f.name, f.dataType) for f in schema.fields]
    keep = ["src_file", "line_no", "value", *extra]

    text = strip_space("value")
    # The parser ignores what follows a complete value, so the line is parsed
    # as the first of two array elements: the mark comes second only if the
    # line holds one value and nothing else.
    mark = F.md5(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    whole = F.try_variant_get(pair, "$[1]", "string") == mark
    parsed = lines.select(
        *keep, F.when(text.startswith("{") & whole, F.try_variant_get(pair, "$[0]", "variant")).alias("_v")
    )
    fields = parsed.select(
        *keep,
        "_v",
        *[F.try_variant_get("_v", f"$.{key}", "variant").alias(f"_f{i}") for i, (_, key, _) in enumerate(paths)],
    )

    checks: list[Column] = []
    values: list[Column] = []
    for i, (column, key, dtype) in enumerate(paths):
        field = F.col(f"_f{i}")
        present = _present(field)
        kind_ok = _kind_ok(F.schema_of_variant(field), source_types[key])
        if column in text_to_int:
            raw = strip_space(F.try_variant_get(field, "$", "string"))
            value = F.when(raw == F.lit(""), F.lit(None).cast("int")).otherwise(raw.try_cast("int"))
            converts = (raw == F.lit("")) | value.isNotNull()
        else:
            value = F.try_variant_get(field, "$", dtype.simpleString())
            converts = value.isNotNull()
        checks.append((~present | (kind_ok & converts)).alias(f"_c{i}"))
        values.append(value.alias(column))
    checked = fields.select(*keep, F.col("_v").isNotNull().alias("_parsed"), *checks, *values)

    ok = F.col("_parsed")
    for i in range(len(paths)):
        ok = ok & F.coalesce(F.col(f"_c{i}"), F.lit(False))
    return checked.select(*keep, *[c for c, _, _ in paths], "_parsed", ok.alias("_ok"))


def rejection_reason() -> Column:
    """Why a classified line is quarantined: it is empty, malformed (not one JSON object) or ill_typed."""
    return (
        F.when(strip_space("value") == "", "empty").when(~F.col("_parsed"), "malformed").otherwise("ill_typed")
    )


def split_landed_lines(classified: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(staging rows, quarantined lines) of classified lines."""
    staging = classified.where(F.col("_ok")).select(*columns, "src_file", "line_no")
    quarantine = classified.where(~F.col("_ok")).select(*QUARANTINE_COLUMNS)
    return staging, quarantine


def parse_landed_lines(
    lines: DataFrame,
    paths: Sequence[tuple[str, str, DataType]] | None = None,
    *,
    text_to_int: Sequence[str] = (),
    schema: StructType = LOG_EVENT,
) -> tuple[DataFrame, DataFrame]:
    """Split landed lines into (staging rows, quarantined lines)."""
    if paths is None:
        paths = [(f.name, f.name, f.dataType) for f in schema.fields]
    classified = classify_landed_lines(lines, paths, text_to_int=text_to_int, schema=schema)
    return split_landed_lines(classified, [c for c, _, _ in paths])


# The warehouse user id arrives as text and is stored as int.
WAREHOUSE_TEXT_INTS = ("userid",)

# Warehouse staging columns and the JSON key each one reads.
WAREHOUSE_PATHS: list[tuple[str, str, DataType]] = [
    (f.name, key, f.dataType)
    for f, key in zip(
        STAGING_EVENT.fields,
        [
            "artist",
            "auth",
            "firstName",
            "gender",
            "itemInSession",
            "lastName",
            "length",
            "level",
            "location",
            "method",
            "page",
            "registration",
            "sessionId",
            "song",
            "status",
            "ts",
            "userAgent",
            "userId",
        ],
    )
]


def classify_landed_lines_by_path(lines: DataFrame) -> DataFrame:
    return classify_landed_lines(lines, WAREHOUSE_PATHS, text_to_int=WAREHOUSE_TEXT_INTS)

