"""DuckDB reference SQL for parsing the JSON and CSV files, used by the tests."""

from pyspark.sql.types import StructField

from matchmart.schemas import MATCH_SCHEMA, TEXT

NULL_TOKENS = "'', 'NA', 'N/A', 'null', 'NaN', 'None'"


def _cast_digits_sql(expr: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN try_cast({expr} AS {sql_type}) END"


def _json_value_sql(field: StructField) -> str:
    expr = f"(item ->> '{field.name}')"
    sql_type = field.dataType.simpleString()
    if field.dataType == TEXT:
        return f'{expr} AS "{field.name}"'
    return f"""CASE json_type(item, '{field.name}')
        WHEN 'UBIGINT' THEN try_cast({expr} AS {sql_type}) WHEN 'BIGINT' THEN try_cast({expr} AS {sql_type})
        WHEN 'VARCHAR' THEN {_cast_digits_sql(expr, sql_type)} END AS "{field.name}" """


JSON_FILES = """(
    SELECT file_name, body, items, coalesce(
        json_type(document) = 'ARRAY'
        AND len(list_filter(items, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) = 0,
        false
    ) AS accepted
    FROM (SELECT *, json_extract(document, '$[*]') AS items
          FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM match_files))
)"""

JSON_MATCHES = f"""(
    SELECT {", ".join(map(_json_value_sql, MATCH_SCHEMA))}, file_name, place
    FROM (SELECT file_name, unnest(items) AS item, generate_subscripts(items, 1) AS place
          FROM {JSON_FILES} WHERE accepted)
)"""

_CSV_LINES = """(
    SELECT *, len(string_split(line, '"')) % 2 = 1 AS closed, list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
    ) AS fields
    FROM player_lines WHERE line <> ''
)"""

CSV_HEADERS = f"""(
    SELECT *, list_transform(clean, lambda name: lower(name)) AS lowered
    FROM (
        SELECT file_name, fields AS header, list_transform(fields, lambda name, i:
            if(i = 1 AND name = '', 'ROW_ID', replace(replace(name, ' ', '_'), '-', '_'))) AS clean
        FROM {_CSV_LINES} WHERE line_no = 1 AND closed
    )
)"""

CSV_RECORDS = f"""(
    SELECT *, coalesce(closed AND len(fields) <= len(header), false) AS well_formed,
           CASE WHEN header IS NULL THEN 'no header'
                WHEN list_unique(lowered) < len(lowered) THEN 'colliding column names'
                WHEN NOT closed THEN 'unclosed quote'
                WHEN len(fields) > len(header) THEN 'surplus fields' END AS reject_reason
    FROM {_CSV_LINES} LEFT JOIN {CSV_HEADERS} USING (file_name) WHERE line_no <> 1
)"""


def csv_value_sql(field: StructField) -> str:
    expr = f"fields[list_position(lowered, '{field.name}')]"
    if field.dataType == TEXT:
        return (
            f"CASE WHEN {expr} NOT IN ({NULL_TOKENS}) THEN {expr} END AS {field.name}"
        )
    return f"{_cast_digits_sql(expr, field.dataType.simpleString())} AS {field.name}"


CSV_COLUMN_NAMES = f"""
SELECT *, count(*) OVER (PARTITION BY file_name, lower(clean_name)) > 1 AS collides
FROM (
    SELECT file_name, generate_subscripts(header, 1)::INT AS position,
           unnest(header) AS raw_name, unnest(clean) AS clean_name
    FROM {CSV_HEADERS}
)
"""

PLAYER_CAREER_FIGURES = f"""
SELECT file_name, line_no, {_cast_digits_sql("id", "BIGINT")} AS person_id,
       pieces[1] AS discipline, pieces[2] AS format, pieces[3] AS figure, raw_value,
       CASE WHEN regexp_full_match(raw_value, '[0-9]+([.][0-9]+)?[+]?')
            THEN rtrim(raw_value, '+')::DOUBLE END AS value
FROM (
    SELECT file_name, line_no, fields[list_position(lowered, 'id')] AS id,
           string_split(unnest(header), '_') AS pieces, unnest(fields) AS raw_value
    FROM {CSV_RECORDS} WHERE well_formed
)
WHERE len(pieces) = 3 AND pieces[1] IN ('BATTING', 'BOWLING')
  AND raw_value NOT IN ('-', {NULL_TOKENS})
"""
