"""DuckDB reference queries for the expected output of the data quality checks, used in tests."""

from matchmart.functions.sql import BALL_COLUMNS, BALLS, ROW_HASH, sum_if, trim_spaces
from matchmart.schemas import BALL_SCHEMA, MATCH_SCHEMA, PROFILE_SCHEMA


def _key_audit_sql(table_name: str, relation: str, *key_columns: str) -> str:
    key_not_null = " AND ".join(f'"{column}" IS NOT NULL' for column in key_columns)
    group_by_columns = ", ".join(f'"{column}"' for column in key_columns)
    distinct_keys_sql = f"SELECT 1 FROM (SELECT DISTINCT * FROM {relation}) WHERE {key_not_null} GROUP BY {group_by_columns}"
    return f"""
SELECT '{table_name}' AS table_name, count(*) AS row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {relation})) AS repeated_rows,
       count(*) FILTER (NOT ({key_not_null})) AS null_key_rows,
       (SELECT count(*) FROM ({distinct_keys_sql})) AS distinct_keys,
       (SELECT count(*) FROM ({distinct_keys_sql} HAVING count(*) > 1)) AS conflicting_keys
FROM {relation}
"""


_DELIVERIES_WITHOUT_TS = f"(SELECT {BALL_COLUMNS} FROM deliveries)"
SOURCE_KEY_AUDIT = "UNION ALL".join(
    [
        _key_audit_sql(
            "deliveries", _DELIVERIES_WITHOUT_TS, "match_id", "inning", "over", "ball"
        ),
        _key_audit_sql("match_info", "match_info", "id"),
        _key_audit_sql("players_info", "players_info", "id"),
    ]
)


def _any_blank_sql(*columns: str) -> str:
    return (
        "("
        + " OR ".join(f"coalesce({trim_spaces(name)}, '') = ''" for name in columns)
        + ")"
    )


_RUNS_NON_NEGATIVE = " AND ".join(
    f"{name} >= 0" for name in BALL_SCHEMA.names if name.endswith("_runs")
)
_VALIDATION_RESULTS = f"""
SELECT *, concat_ws(',',
    if(match_id IS NOT NULL AND inning > 0 AND "over" > 0 AND ball > 0, NULL, 'missing_position'),
    if({_any_blank_sql("batting_team", "bowling_team", "batsman", "non_striker", "bowler")},
       'missing_name', NULL),
    if({_RUNS_NON_NEGATIVE}
       AND extra_runs = wide_runs::BIGINT + bye_runs + legbye_runs + noball_runs + penalty_runs
       AND total_runs = batsman_runs::BIGINT + extra_runs, NULL, 'bad_runs'),
    if({_any_blank_sql("player_dismissed")} <> {_any_blank_sql("dismissal_kind")}, 'bad_dismissal', NULL),
    if(match_id IS NULL OR EXISTS (FROM match_info WHERE id = match_id), NULL, 'unknown_match')
) AS broken_rules
FROM {BALLS}
"""
VALIDATE_DELIVERIES = f"SELECT * FROM ({_VALIDATION_RESULTS}) WHERE broken_rules <> ''"

MATCH_COVERAGE = f"""
SELECT *, CASE WHEN match_rows = 0 THEN 'NO_MATCH' WHEN deliveries = 0 THEN 'NO_DELIVERIES'
               WHEN match_rows > 1 THEN 'REPEATED_MATCH' ELSE 'OK' END AS status
FROM (
    SELECT match_id, coalesce(records, 0) AS match_rows, coalesce(balls, 0) AS deliveries,
           coalesce(turns, 0) AS innings
    FROM (SELECT id AS match_id, count(*) AS records FROM match_info GROUP BY id)
    FULL JOIN (
        SELECT match_id, count(*) AS balls, count(DISTINCT inning) AS turns
        FROM {BALLS} GROUP BY match_id
    ) USING (match_id)
)
WHERE match_id IS NOT NULL
"""

RESULT_RECONCILIATION = f"""
SELECT DISTINCT match_id, win_by_runs, first_runs, second_runs,
       greatest(first_runs - second_runs, 0) AS expected_margin,
       coalesce(win_by_runs = expected_margin, false) AS agrees
FROM match_info JOIN (
    SELECT match_id, {sum_if("total_runs", "inning = 1")} AS first_runs,
           {sum_if("total_runs", "inning = 2")} AS second_runs
    FROM {BALLS} GROUP BY match_id HAVING bool_or(inning = 1) AND bool_or(inning = 2)
) ON id = match_id
WHERE result = 'normal' AND dl_applied = 0
"""

DELIVERY_NUMBERING_GAPS = """
WITH overs AS (
    SELECT match_id, inning, "over", max(ball) - count(DISTINCT ball) AS missing_balls
    FROM deliveries
    WHERE match_id IS NOT NULL AND inning IS NOT NULL AND "over" > 0 AND ball > 0 GROUP BY ALL
)
SELECT * FROM (
    SELECT *, "over" - lag("over", 1, 0) OVER in_order > 1 AS follows_missing_over FROM overs
    WINDOW in_order AS (PARTITION BY match_id, inning ORDER BY "over")
)
WHERE missing_balls > 0 OR follows_missing_over
"""

WATERMARK_MISSED_DELIVERIES = f"""
WITH offered AS (
    SELECT {BALL_COLUMNS}, max(elt_update_ts) AS elt_update_ts FROM deliveries GROUP BY ALL
)
SELECT * FROM offered
WHERE elt_update_ts <= ifnull((SELECT max(elt_update_ts) FROM deliveries_prev), '1900-01-01')
  AND json_array({BALL_COLUMNS}) NOT IN (SELECT json_array({BALL_COLUMNS}) FROM deliveries_prev)
"""

LATEST_DELIVERY_VERSIONS = f"""
SELECT *, count(*) OVER position AS versions
FROM (SELECT {BALL_COLUMNS}, max(elt_update_ts) AS elt_update_ts FROM deliveries GROUP BY ALL)
WHERE match_id IS NOT NULL AND inning IS NOT NULL AND "over" IS NOT NULL AND ball IS NOT NULL
WINDOW position AS (PARTITION BY match_id, inning, "over", ball)
QUALIFY row_number() OVER (position ORDER BY elt_update_ts DESC, {BALL_COLUMNS}) = 1
"""

CLASSIFY_DELIVERY_CHANGES = f"""
WITH earlier AS (SELECT DISTINCT {ROW_HASH} AS row_hash_id FROM deliveries_prev),
     later AS (SELECT DISTINCT {ROW_HASH} AS row_hash_id, match_id, inning FROM deliveries)
SELECT *, if(row_hash_id IN (FROM earlier), 'NO_CHANGE', 'INSERT') AS change_indicator FROM later
UNION ALL
SELECT row_hash_id, NULL, NULL, 'DELETE' FROM earlier ANTI JOIN later USING (row_hash_id)
"""


def _classify_changes_sql(table: str, first_column: str, second_column: str) -> str:
    return f"""
SELECT earlier.id AS target_id, later.id AS source_id, later.{first_column}, later.{second_column},
       if(target_id IS NULL, 'INSERT', if(source_id IS NULL, 'DELETE', 'NO_CHANGE'))
           AS change_indicator
FROM {table}_prev earlier FULL JOIN {table} later ON earlier.id = later.id
"""


CLASSIFY_MATCH_CHANGES = _classify_changes_sql("match_info", "season", "winner")

CLASSIFY_PLAYER_CHANGES = _classify_changes_sql("players_info", "name", "country")


def _changed_fields_sql(table: str, id_alias: str, columns: list[str]) -> str:
    unique_id_template = "SELECT * FROM (SELECT DISTINCT * FROM {}) QUALIFY count(*) OVER (PARTITION BY id) = 1"
    changes_sql = "\nUNION ALL\n".join(
        f"""SELECT id AS {id_alias}, '{name}' AS column_name,
               earlier."{name}"::VARCHAR AS old_value, later."{name}"::VARCHAR AS new_value
        FROM earlier JOIN later USING (id) WHERE old_value IS DISTINCT FROM new_value"""
        for name in columns
    )
    previous_sql = unique_id_template.format(f"{table}_prev")
    current_sql = unique_id_template.format(table)
    return f"WITH earlier AS ({previous_sql}), later AS ({current_sql})\n{changes_sql}"


UNCAPTURED_PLAYER_UPDATES = _changed_fields_sql(
    "players_info", "person_id", PROFILE_SCHEMA.names
)

UNCAPTURED_MATCH_UPDATES = _changed_fields_sql(
    "match_info", "match_id", MATCH_SCHEMA.names
)
