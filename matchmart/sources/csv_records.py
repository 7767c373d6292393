"""Parse CSV exports in which every file has its own header.

Spark's CSV reader applies one column order to all files and silently repairs malformed lines.
Here each line is joined to its file's header, so columns may be reordered or missing, and
malformed lines are kept with a reject reason. The input columns are ``file_name``, ``line_no``
and ``line``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_position,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    map_from_arrays,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    transform_values,
    translate,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from matchmart.functions.text import (
    parse_digits,
    quotes_closed,
    unquoted,
    split_raw_csv_fields,
)
from matchmart.operators.broadcasts import broadcast_if_small
from matchmart.operators.joins import union_by_name
from matchmart.operators.ranking import with_running_sums

# The name given to an unnamed first column, which holds row numbers.
ROW_NUMBER_COLUMN = "ROW_ID"
# Field values that are parsed as null.
NULL_TOKENS = ("", "NA", "N/A", "null", "NaN", "None")
# Map column holding the fields that are not in the schema, keyed by normalized name.
OTHER_FIELDS_COLUMN = "other_fields"
# File-level reject reasons.
NO_HEADER = "no header"
COLLISION = "colliding column names"
# The input is assumed to be invalid if its headers have more distinct column names than this.
MAX_COLUMNS = 10_000


@dataclass(frozen=True)
class CsvFormat:
    """Options for parsing CSV records into rows.

    The output has the columns of ``schema`` plus ``other_fields``. With ``columns_from_headers``
    it has the union of all header columns, and ``schema`` only supplies the non-string types.
    With ``multiline``, quoted fields may contain line breaks. Integers must be digits only, with
    an optional leading minus sign if ``signed`` is set.
    """

    schema: StructType
    null_tokens: Sequence[str] = NULL_TOKENS
    columns_from_headers: bool = False
    multiline: bool = False
    signed: bool = False


def _evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a single-element explode so Spark does not re-evaluate it on every use."""
    return explode(array(expr))


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines spanned by a quoted field into one record, keeping the first line number.

    The input must be split on line feeds only. A line ends a record if the cumulative quote count
    is even. A running sum computes that count without reading a whole file in one task.
    """
    line = col("line")
    partition_cols = ["file_name"]
    order_cols = ["line_no"]
    line_quote_count = length(line) - length(replace(line, lit('"')))
    counted_lines = with_running_sums(
        lines, partition_cols, order_cols, {"quotes": line_quote_count}
    )
    starts_record = (col("quotes") - line_quote_count) % 2 == 0
    ends_record = col("quotes") % 2 == 0

    fragments = with_running_sums(
        counted_lines.filter(~(starts_record & ends_record)),
        partition_cols,
        order_cols,
        {"no": starts_record.cast("int")},
    )
    sorted_fragments = sort_array(collect_list(struct("line_no", "line")))
    merged_records = fragments.groupBy("file_name", "no").agg(
        F.min("line_no").alias("line_no"),
        array_join(sorted_fragments["line"], "\n").alias("line"),
    )
    records = union_by_name(
        counted_lines.filter(starts_record & ends_record), merged_records
    )
    return records.select(
        "file_name", "line_no", regexp_replace(line, r"\r\z", "").alias("line")
    )


def clean_names(raw_names: Column) -> Column:
    """Normalize header names by replacing spaces and hyphens with underscores, preserving case."""

    def normalize_name(name: Column, index: Column) -> Column:
        is_unnamed_first = (index == 0) & (name == "")
        return when(is_unnamed_first, ROW_NUMBER_COLUMN).otherwise(
            translate(name, " -", "__")
        )

    return transform(raw_names, normalize_name)


def parse_headers(lines: DataFrame) -> DataFrame:
    """Return ``raw_names``, ``clean_names`` and ``lower_names`` for each parseable file header."""
    line = col("line")
    raw_fields = split_raw_csv_fields(line)
    return (
        lines.filter(
            (col("line_no") == 1) & (line != "") & quotes_closed(line, raw_fields)
        )
        .select("file_name", transform(raw_fields, unquoted).alias("raw_names"))
        .withColumn("clean_names", clean_names(col("raw_names")))
        .withColumn("lower_names", transform("clean_names", lambda name: lower(name)))
    )


def _has_duplicate_columns() -> Column:
    return size(array_distinct("lower_names")) < size("lower_names")


def count_header_columns(lines: DataFrame) -> DataFrame:
    """Count the ``files`` containing each lowercase ``column_name``, across accepted headers."""
    names = (
        parse_headers(lines)
        .filter(~_has_duplicate_columns())
        .select(explode("lower_names").alias("column_name"))
    )
    return (
        names.filter("column_name != ''")
        .groupBy("column_name")
        .agg(count("*").alias("files"))
    )


def find_rejected_files(lines: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``reject_reason`` for each file without a valid header."""
    collisions = parse_headers(lines).select(
        "file_name", _has_duplicate_columns().alias("collides")
    )
    header_status = (
        lines.select("file_name").distinct().join(collisions, "file_name", "left")
    )
    reason = when(isnull("collides"), NO_HEADER).when(col("collides"), COLLISION)
    return header_status.select("file_name", reason.alias("reject_reason")).dropna()


def explode_header_fields(lines: DataFrame) -> DataFrame:
    """Return one row per header field, with its normalized name and a name collision flag."""

    def is_duplicate(name: Column, index: Column) -> Column:
        return name == get("in_order", index - 1)

    def build_field_metadata(name: Column, index: Column) -> Column:
        return struct(
            (index + 1).alias("position"),
            get("raw_names", index).alias("raw_name"),
            name.alias("clean_name"),
            array_contains("repeats", lower(name)).alias("collides"),
        )

    return (
        parse_headers(lines)
        .withColumn("in_order", sort_array("lower_names"))
        .withColumn("repeats", _evaluate_once(F.filter("in_order", is_duplicate)))
        .select("file_name", inline(transform("clean_names", build_field_metadata)))
    )


def split_records(lines: DataFrame, **header_exprs: Column) -> DataFrame:
    """Split non-empty data lines into ``fields`` and set ``reject_reason`` on invalid ones.

    Each keyword argument adds a column, evaluated once per file on the ``parse_headers`` output.
    """
    header_metadata = parse_headers(lines).select(
        "file_name",
        size("raw_names").alias("width"),
        *(expr.alias(name) for name, expr in header_exprs.items()),
    )
    line, raw_fields = col("line"), col("written")
    reason = (
        when(isnull("width"), NO_HEADER)
        .when(~quotes_closed(line, raw_fields), "unclosed quote")
        .when(size(raw_fields) > col("width"), "surplus fields")
    )
    return (
        lines.filter((col("line_no") != 1) & (line != ""))
        .join(broadcast_if_small(header_metadata), "file_name", "left")
        .withColumn("written", _evaluate_once(split_raw_csv_fields(line)))
        .withColumns(
            {"fields": transform(raw_fields, unquoted), "reject_reason": reason}
        )
    )


def index_of(lower_name: Column | str) -> Column:
    """Return the zero-based header index of a lowercase normalized name, or -1 if it is missing."""
    return (array_position("lower_names", lower_name) - 1).cast("int")


def _resolve_output_fields(
    lines: DataFrame, csv_format: CsvFormat
) -> list[StructField]:
    if not csv_format.columns_from_headers:
        return csv_format.schema.fields
    header_columns = (
        count_header_columns(lines)
        .orderBy("column_name")
        .limit(MAX_COLUMNS + 1)
        .collect()
    )
    if len(header_columns) > MAX_COLUMNS:
        raise ValueError(f"the headers name more than {MAX_COLUMNS} columns")
    types_by_name = {field.name.lower(): field.dataType for field in csv_format.schema}
    # A table needs at least one column, even if no file was accepted.
    names = [row.column_name for row in header_columns] or [ROW_NUMBER_COLUMN.lower()]
    return [StructField(name, types_by_name.get(name, StringType())) for name in names]


def parse_csv(lines: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Parse CSV lines into one row per record, with the typed values in a ``record`` struct.

    Each row also has ``file_name``, ``line_no``, ``reject_reason`` and ``rejected_line``. Fields
    map to columns by normalized name. Missing columns and missing trailing fields are null. If a
    file's normalized names collide, all of its records are rejected.
    """
    output_fields = _resolve_output_fields(lines, csv_format)
    declared_names = lit([field.name.lower() for field in output_fields])
    undeclared_names = array_except("lower_names", declared_names)
    records = split_records(
        lines,
        indexes=transform(declared_names, index_of),
        other_indexes=map_from_arrays(
            undeclared_names, transform(undeclared_names, index_of)
        ),
        collision=_has_duplicate_columns(),
    )
    reason = when(col("collision"), COLLISION).otherwise(col("reject_reason"))
    quoted_null_tokens = (
        '"' + token.replace('"', '""') + '"' for token in csv_format.null_tokens
    )
    null_literals = [
        lit(token) for token in (*csv_format.null_tokens, *quoted_null_tokens)
    ]

    def get_field_text(index: Column) -> Column:
        raw_field = get("written", index)
        return when(~raw_field.isin(*null_literals), unquoted(raw_field))

    def parse_field(position: int, field: StructField) -> Column:
        text = get_field_text(F.expr(f"indexes[{position}]"))
        data_type = field.dataType
        if isinstance(data_type, IntegralType):
            return parse_digits(text, data_type, csv_format.signed).alias(field.name)
        return text.try_cast(data_type.simpleString()).alias(field.name)

    values = [
        parse_field(position, field) for position, field in enumerate(output_fields)
    ]
    if not csv_format.columns_from_headers:
        other_fields = transform_values(
            "other_indexes", lambda _, index: get_field_text(index)
        )
        values.append(other_fields.alias(OTHER_FIELDS_COLUMN))
    return records.withColumn("reject_reason", reason).select(
        "file_name",
        "line_no",
        "reject_reason",
        when(isnotnull("reject_reason"), col("line")).alias("rejected_line"),
        struct(*values).alias("record"),
    )
