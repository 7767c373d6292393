"""Expressions for parsing untrusted text without failing the job on malformed input."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    trim,
    when,
)
from pyspark.sql.types import DataType

# Matches one CSV field, either quoted (with inner quotes doubled) or unquoted. Possessive
# quantifiers keep matching linear in time and constant in stack depth for any field length.
_QUOTED = r'"((?:[^"]++|"")*+)"'
_FIELD = rf'(?:{_QUOTED}|(?!"))[^,]*+'


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return coalesce(trim(text) == "", lit(True))


def parse_digits(text: Column, dtype: DataType, signed: bool = False) -> Column:
    """Cast a string of digits to ``dtype``, returning null for other input or on overflow."""
    sign = "-?" if signed else ""
    return when(text.rlike(rf"\A{sign}[0-9]+\z"), text.try_cast(dtype))


def split_raw_csv_fields(line: Column) -> Column:
    """Split a CSV record (RFC 4180) into fields, keeping quotes and stopping at an unclosed one.

    ``from_csv`` pads and truncates records to a fixed schema, which hides why a line is malformed.
    """
    return regexp_extract_all(concat(line, lit(",")), lit(rf"\G({_FIELD}),"), 1)


def quotes_closed(line: Column, raw_fields: Column) -> Column:
    """Check that all quotes are closed, i.e. ``split_raw_csv_fields`` consumed the whole line."""
    return array_join(raw_fields, ",") == line


def unquoted(field: Column) -> Column:
    """Unquote and unescape a field returned by ``split_raw_csv_fields``."""
    unescaped = replace(
        regexp_replace(field, rf"\A{_QUOTED}", "$1"), lit('""'), lit('"')
    )
    return when(field.startswith('"'), unescaped).otherwise(field)
