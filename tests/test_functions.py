"""Test column expressions against hand-computed or standard library results."""

import csv
import hashlib
import io
from datetime import date, datetime
from random import Random

from pyspark.sql.functions import col, transform

from matchmart.functions import names
from matchmart.functions.keys import (
    KEY_NULL_PLACEHOLDER,
    fingerprint,
    surrogate_key,
    wall_clock,
)
from matchmart.functions.text import (
    parse_digits,
    is_blank,
    quotes_closed,
    unquoted,
    split_raw_csv_fields,
)
from matchmart.learning.spellings import plain
from matchmart.models.calendar import parsed_date
from matchmart.schemas import INT
from tests.support import settings, create_df_from_tuples


def assert_maps(spark, column_fn, expected: dict) -> None:
    df = create_df_from_tuples(spark, "text string", [(text,) for text in expected])
    assert dict(df.select("text", column_fn(col("text"))).collect()) == expected


def test_initials_form(spark):
    expected = {
        "Jon Paul Roe": "JP Roe",
        "Jon": " Jon",
        "Jon  Roe": "J Roe",
        'Jon "Pip" Roe': "JP Roe",
        "Jon Roe ": "J ",
        "A B C D E F G H I J K": "ABCDEFGH K",
        "Émile 𝒟ray": "É 𝒟ray",
        "": " ",
        None: None,
    }
    assert_maps(spark, names.initials_form, expected)


def test_removes_only_exact_substitute_marker(spark):
    expected = {" J Roe (sub)": "J Roe", "(sub)(sub)": "", "J Roe (SUB)": "J Roe (SUB)"}
    assert_maps(spark, names.without_marker, expected)


def test_single_word_name_has_empty_surname(spark):
    assert_maps(
        spark, names.after_last_space, {"J de Roe": "Roe", "Solo": "", None: None}
    )


def test_list_items_strips_hyphens_and_keeps_double_quotes(spark):
    expected = {
        "['Alpha Kings,', 'Beta-City Lions']": ["Alpha Kings", "BetaCity Lions"],
        """["King's XI", 'Beta']""": ['"Kings XI" Beta'],
        "[]": [""],
        None: None,
    }
    assert_maps(spark, names.list_items, expected)


def test_normalizes_name_spelling(spark):
    assert_maps(
        spark, plain, {" é.  Dräy (sub)": "E DRAY", 'Jon "Pip" Roe': "JON PIP ROE"}
    )


def test_is_blank_matches_only_null_empty_or_spaces(spark):
    assert_maps(
        spark, is_blank, {None: True, "": True, "  ": True, "\t": False, "x": False}
    )


def test_parse_digits_returns_null_for_non_digits_and_overflow(spark):
    invalid_cases = dict.fromkeys(["-7", " 7", "7\n", "7.0", "", "٧", str(2**31), None])
    assert_maps(spark, lambda text: parse_digits(text, INT), {"007": 7} | invalid_cases)


def test_parses_both_date_formats(spark):
    valid_cases = dict.fromkeys(
        ["2019-04-30", "30/04/19", " 30/04/19"], date(2019, 4, 30)
    )
    assert_maps(
        spark,
        parsed_date,
        valid_cases | dict.fromkeys(["31/04/19", "2019", "TBC", None]),
    )


def test_csv_fields_round_trip(spark):
    rng, expected = Random(0), {}
    records = [
        ["".join(rng.choices('a,," é\\$', k=rng.randint(0, 5))) for _ in range(4)]
    ]
    records += [
        rng.sample(records[0] + ["", '"', ","], rng.randint(2, 7)) for _ in range(99)
    ]
    for fields in [*records, ['long, "field" ' * 20_000, ""]]:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        expected[buffer.getvalue()] = fields
    assert_maps(
        spark, lambda line: transform(split_raw_csv_fields(line), unquoted), expected
    )


def test_detects_unclosed_quotes(spark):
    closed = dict.fromkeys(["a,b", '"a","b"', '""""', 'six" tall,b', ","], True)
    unclosed = dict.fromkeys(['"', 'a,"b', '"a"",b', ',"b,c'], False)
    assert_maps(
        spark,
        lambda line: quotes_closed(line, split_raw_csv_fields(line)),
        closed | unclosed,
    )


def test_surrogate_key_is_md5_of_concatenated_columns(spark):
    df = create_df_from_tuples(
        spark, "id long, `full name` string, note string", [(-1, "É Dray", None)]
    )
    expected = hashlib.md5(f"-1-É Dray-{KEY_NULL_PLACEHOLDER}".encode()).hexdigest()
    assert df.select(surrogate_key(df.columns)).first()[0] == expected


def test_fingerprint_distinguishes_nulls_and_column_boundaries(spark):
    pairs = [
        (None, "a"),
        ("a", None),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    df = create_df_from_tuples(spark, "one string, other string", pairs)
    assert df.select(*fingerprint(df.columns)).distinct().count() == len(pairs)


def test_wall_clock_ignores_session_time_zone(spark):
    dst_gap_time = datetime(2023, 3, 12, 2, 30)
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        actual = spark.range(1).select(wall_clock(dst_gap_time)).first()[0]
    assert actual == dst_gap_time
