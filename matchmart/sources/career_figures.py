"""Unpivot the wide career columns of profile files into one typed row per stat."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    get,
    inline,
    isnull,
    regexp_extract,
    split,
    struct,
    transform,
    when,
)

from matchmart.functions.text import parse_digits
from matchmart.schemas import LONG
from matchmart.sources.csv_records import NULL_TOKENS, index_of, split_records

# Career columns are named DISCIPLINE_FORMAT_STAT, such as 'BOWLING_List A_Econ'.
CAREER_HEADER_PATTERN = r"\A(BATTING|BOWLING)_[^_]*_[^_]*\z"
# A stat is a decimal number; a trailing '+' means "at least". '-' means "not applicable".
STAT_VALUE_PATTERN = r"\A([0-9]+(?:\.[0-9]+)?)\+?\z"
MISSING_STAT_TOKENS = ("-", *NULL_TOKENS)


def _parse_career_header(name: Column, index: Column) -> Column:
    parts = split(name, "_")
    column_metadata = struct(
        index.alias("index"),
        get(parts, 0).alias("discipline"),
        get(parts, 1).alias("format"),
        get(parts, 2).alias("figure"),
    )
    return when(name.rlike(CAREER_HEADER_PATTERN), column_metadata)


def unpivot_career_stats(lines: DataFrame) -> DataFrame:
    """Return one row per record and populated career column.

    Columns are discovered from each file's header, so a new match format needs no code change.
    """
    records = split_records(
        lines,
        id_index=index_of("id"),
        career_columns=array_compact(transform("raw_names", _parse_career_header)),
    )
    person_id = parse_digits(get("fields", "id_index"), LONG).alias("person_id")
    return (
        records.filter(isnull("reject_reason"))
        .select("file_name", "line_no", person_id, "fields", "career_columns")
        .select("*", inline("career_columns"))
        .withColumn("raw_value", get("fields", "index"))
        .filter(~col("raw_value").isin(*MISSING_STAT_TOKENS))
        .withColumn(
            "value",
            regexp_extract("raw_value", STAT_VALUE_PATTERN, 1).try_cast("double"),
        )
        .drop("fields", "career_columns", "index")
    )
