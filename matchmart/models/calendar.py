"""Match date parsing. The other tables keep dates as strings in the source format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    regexp_replace,
    trim,
    when,
    year,
)

# The two source date formats: 2019-04-30 and 30/04/19.
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DAY_FIRST_DATE_PATTERN = r"\A([0-9]{2})/([0-9]{2})/([0-9]{2})\z"


def parsed_date(text: Column) -> Column:
    """Parse a date in either format. Return null for other formats and invalid dates."""
    iso_text = regexp_replace(trim(text), DAY_FIRST_DATE_PATTERN, "20$3-$2-$1")
    return when(iso_text.rlike(ISO_DATE_PATTERN), iso_text.try_cast("date"))


def parse_match_dates(matches: DataFrame) -> DataFrame:
    """Return each distinct id, season and raw date, with a parsed ``match_date`` and ``status``."""
    status = (
        when(isnull("date_text"), "MISSING")
        .when(isnull("match_date"), "UNREADABLE")
        .when(year("match_date") != col("season"), "OUTSIDE_SEASON")
        .otherwise("OK")
    )
    return (
        matches.filter(isnotnull("id"))
        .select(col("id").alias("match_id"), "season", col("date").alias("date_text"))
        .distinct()
        .withColumn("match_date", parsed_date(col("date_text")))
        .withColumn("status", status)
    )
