"""Parsers for JSON exports: either one array of objects per file, or JSON Lines."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    regexp_replace,
    replace,
    schema_of_variant,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from matchmart.functions.text import parse_digits

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
SENTINEL_FIELD = "_seal"
# Captures everything up to the next number with a fraction or exponent, then the number itself.
# String literals are skipped. Possessive quantifiers keep matching linear in the input length.
NEXT_FLOAT_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,}\]])"
)


def _seal(body: Column) -> Column:
    return xxhash64(body).cast("string")


def _build_float_marker(body_hash: Column) -> Column:
    return concat(lit("#"), body_hash, lit("#"))


def _quote_floats(body: Column) -> Column:
    """Wrap float literals in quotes and markers so the parser doesn't round or reformat them."""
    marker = _build_float_marker(_seal(body))
    replacement = concat(lit('$1"'), marker, lit("$2"), marker, lit('"'))
    return regexp_replace(body, lit(NEXT_FLOAT_PATTERN), replacement)


def _unquote_floats(text: Column, marker: Column) -> Column:
    """Restore the original float literals, whether standalone or in a serialized array or object."""
    quote = lit('"')
    return reduce(replace, (concat(quote, marker), concat(marker, quote), marker), text)


def _parse_with_sentinel(body: Column, schema: StructType) -> Column:
    """Parse ``[body, sentinel]`` as a JSON array, where the sentinel holds the body's hash.

    On its own, ``from_json`` accepts a single object as an array and ignores anything after the
    first value. In both cases the sentinel is missing from its expected position. Integers are
    read as variants, so a type mismatch nulls one field instead of rejecting the whole file.
    """
    parse_types = {True: VariantType(), False: StringType()}
    fields = [
        StructField(field.name, parse_types[_is_integer(field)]) for field in schema
    ]
    lenient_schema = StructType(fields).add(SENTINEL_FIELD, "string")
    sentinel = concat(lit(f'[{{"{SENTINEL_FIELD}":'), _seal(body), lit("}]"))
    wrapped_json = concat(lit("["), _quote_floats(body), lit(","), sentinel, lit("]"))
    return from_json(
        wrapped_json, ArrayType(ArrayType(lenient_schema)), STRICT_JSON_OPTIONS
    )


def _is_integer(field: StructField) -> bool:
    return isinstance(field.dataType, IntegralType)


def _cast_field(record: Column, field: StructField) -> Column:
    value = record[field.name]
    if _is_integer(field):
        variant_type = schema_of_variant(value)
        value = when(variant_type == "BIGINT", value.try_cast(field.dataType)).when(
            variant_type == "STRING", parse_digits(value.cast("string"), field.dataType)
        )
    else:
        value = _unquote_floats(value, col("mark")).try_cast(field.dataType)
    return value.alias(field.name)


def parse_json_arrays(files_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each file's ``body`` into one row per object, or a single row if the file is rejected.

    The output has the other input columns, then ``position`` (1-based), ``reject_reason`` and
    the columns of ``schema``. Unknown keys are ignored and missing keys are null. Integer
    columns accept JSON integers and digit strings. String columns accept any value and preserve
    the original number formatting; other scalar columns are cast from that string.
    """
    passthrough_cols = [name for name in files_df.columns if name != "body"]
    body, parsed = col("body"), col("parsed")
    objects = get(parsed, 0)
    has_sentinel = (array_size(parsed) == 2) & (
        get(get(parsed, 1), 0)[SENTINEL_FIELD] == _seal(body)
    )
    is_complete = has_sentinel & forall(objects, lambda record: record.isNotNull())
    reject_reason = (
        when(body.isNull() | ~body.rlike(r"\S"), "empty")
        .when(~body.rlike(r"\A\s*\["), "not an array")
        .when(~coalesce(is_complete, lit(False)), "not a complete array of objects")
    )
    records_df = (
        files_df.withColumns(
            {
                "parsed": _parse_with_sentinel(body, schema),
                "mark": _build_float_marker(_seal(body)),
            }
        )
        .select(
            *passthrough_cols,
            "mark",
            reject_reason.alias("reject_reason"),
            objects.alias("objects"),
        )
        .select(
            *passthrough_cols,
            "mark",
            "reject_reason",
            posexplode_outer(when(isnull("reject_reason"), col("objects"))),
        )
        .filter(isnotnull("pos") | isnotnull("reject_reason"))
    )
    typed_cols = [_cast_field(col("col"), field) for field in schema]
    return records_df.select(
        *passthrough_cols,
        (col("pos") + 1).alias("position"),
        "reject_reason",
        *typed_cols,
    )


def parse_json_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse JSON Lines like ``parse_json_arrays``, using the line number as ``position``.

    Prefer this format for large exports: it is splittable, whereas an array must be parsed by a
    single task. Malformed lines are rejected individually.
    """
    body = concat(lit("["), "line", lit("]")).alias("body")
    arrays_df = lines_df.filter(col("line").rlike(r"\S")).select(
        "file_name", "line_no", body
    )
    reject_reason = when(isnotnull("reject_reason"), "not a complete object")
    return parse_json_arrays(arrays_df, schema).select(
        "file_name",
        col("line_no").alias("position"),
        reject_reason.alias("reject_reason"),
        *schema.names,
    )
