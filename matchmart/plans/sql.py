"""DuckDB reference queries for the expected output of the batch jobs, used in tests."""

from matchmart.functions.sql import BALL_COLUMNS, BALLS, ROW_HASH, renamed, teams
from matchmart.models.sql import GAME_PLAYER_ROLES, points_table_sql, scorecard
from matchmart.people.sql import people_ctes_sql, roster
from matchmart.quality.integrity import FOREIGN_KEYS, PRIMARY_KEYS
from matchmart.schemas import PROFILE_SCHEMA, PROFILE_RECORD_SCHEMA
from matchmart.sources.sql import (
    CSV_HEADERS,
    CSV_RECORDS,
    JSON_FILES,
    JSON_MATCHES,
    NULL_TOKENS,
    csv_value_sql,
)

_FIRST, _SECOND, _THIRD = (f"TIMESTAMP '2025-01-0{day} 00:00:00'" for day in (1, 2, 3))


def _capture_by_id_sql(table: str) -> str:
    return f"""(
    SELECT *, {_FIRST} AS elt_update_ts FROM {table}_prev
    UNION ALL
    SELECT *, {_SECOND} FROM {table} later
    WHERE NOT EXISTS (FROM {table}_prev earlier WHERE earlier.id IS NOT DISTINCT FROM later.id)
)"""


_MATCHES = _capture_by_id_sql("match_info")
_PROFILES = _capture_by_id_sql("players_info")
_CAPTURED_DELIVERIES = f"""(
    SELECT {BALL_COLUMNS}, min(run) AS elt_update_ts
    FROM (SELECT *, {_FIRST} AS run FROM deliveries_prev
          UNION ALL SELECT *, {_SECOND} FROM deliveries)
    GROUP BY ALL
)"""

LOAD_DELIVERIES = f"SELECT {BALL_COLUMNS}, {_SECOND} AS elt_update_ts FROM deliveries"

LOAD_MATCHES_JSON = f"SELECT * EXCLUDE (file_name, place) FROM {JSON_MATCHES}"

_CSV_OUTPUT_COLUMNS = [
    "row_id",
    *PROFILE_SCHEMA.names,
    "bowling_first_class_balls",
    "bowling_list_a_econ",
]
LOAD_PLAYERS_CSV = f"""
SELECT {", ".join(csv_value_sql(PROFILE_RECORD_SCHEMA[name]) for name in _CSV_OUTPUT_COLUMNS)}
FROM {CSV_RECORDS} WHERE reject_reason IS NULL
"""

LOAD_PLAYERS_ALL_COLUMNS = f"""
WITH records AS (FROM {CSV_RECORDS} WHERE reject_reason IS NULL), named AS (
    SELECT unnest(lowered) AS column_name FROM {CSV_HEADERS}
    WHERE list_unique(lowered) = len(lowered)
), filled AS (
    FROM (SELECT unnest(lowered) AS column_name, unnest(fields) AS field FROM records)
    WHERE field NOT IN ({NULL_TOKENS})
)
SELECT column_name, files, count(field) AS filled_rows,
       (SELECT count(*) FROM records) - count(field) AS null_rows,
       count(DISTINCT field) AS distinct_values
FROM (SELECT column_name, count(*) AS files FROM named WHERE column_name <> '' GROUP BY ALL)
LEFT JOIN filled USING (column_name) GROUP BY column_name, files
"""

LOAD_ALL_SOURCES = f"""
SELECT 'deliveries' AS table_name, count(*) AS loaded, 0::BIGINT AS rejected FROM deliveries
UNION ALL
SELECT 'match_info', (SELECT count(*) FROM {JSON_MATCHES}), count(*) FILTER (NOT accepted)
FROM {JSON_FILES}
UNION ALL
SELECT 'players_info', count(*) - count(reject_reason), count(reject_reason) FROM {CSV_RECORDS}
"""

REJECTED_SOURCE_FILES = f"""
SELECT 'match_info' AS table_name, file_name,
       CASE coalesce(regexp_extract(body, '[^[:space:]]'), '') WHEN '' THEN 'empty'
            WHEN '[' THEN 'not a complete array of objects' ELSE 'not an array'
       END AS reject_reason, 1::BIGINT AS rejected
FROM {JSON_FILES} WHERE NOT accepted
UNION ALL
SELECT 'players_info', file_name, reject_reason, count(*)
FROM {CSV_RECORDS} WHERE reject_reason IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'players_info', file_name, if(header IS NULL, 'no header', 'colliding column names'), 1
FROM (SELECT file_name FROM player_lines EXCEPT SELECT file_name FROM {CSV_RECORDS})
LEFT JOIN {CSV_HEADERS} USING (file_name)
WHERE header IS NULL OR list_unique(lowered) < len(lowered)
"""

CAPTURE_DELIVERIES = f"SELECT {ROW_HASH} AS row_hash_id, * FROM {_CAPTURED_DELIVERIES}"

CAPTURE_MATCHES = f"SELECT * FROM {_MATCHES}"

CAPTURE_PLAYERS = f"SELECT * FROM {_PROFILES}"

TEAM_DIMENSION = f"SELECT * FROM {teams(_MATCHES)}"

GAME_DIMENSION = f"""
SELECT m.id AS match_id, m.season, m.venue AS match_stadium, m.city AS match_city,
       m."date" AS match_date, {renamed("m.team1")} AS team1, {renamed("m.team2")} AS team2,
       {renamed("m.toss_winner")} AS toss_winner, m.toss_decision, m.result AS match_result,
       m.dl_applied, {renamed("m.winner")} AS match_winner,
       COLUMNS('^(win_by_|player_of_|umpire)'),
       m.elt_update_ts AS src_ts, m.elt_update_ts + INTERVAL 1 HOUR AS elt_update_ts
FROM {_MATCHES} m
"""

PERSON_DIMENSION = f"""
SELECT * RENAME (id AS person_id, name AS person_name, elt_update_ts AS src_ts),
       elt_update_ts + INTERVAL 1 HOUR AS elt_update_ts
FROM {_PROFILES}
"""

FULL_REFRESH_GAME = f"""
SELECT match_id, season, team1, team2, toss_winner, match_winner, src_ts, {_THIRD} AS elt_update_ts
FROM ({GAME_DIMENSION})
"""

_MODELS = {
    "deliveries_cdc": _CAPTURED_DELIVERIES,
    "match_info_cdc": _MATCHES,
    "players_info_cdc": _PROFILES,
    "team": teams(_MATCHES),
    "game": _MATCHES,
    "person": _PROFILES,
    "scorecard": f"({scorecard(_CAPTURED_DELIVERIES, _MATCHES)})",
    "points_table_season": f"({points_table_sql(_MATCHES)})",
    "season": f"({points_table_sql(_MATCHES)} QUALIFY rnk <= 3)",
}
BUILD_ALL_MODELS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {relation}"
    for name, relation in _MODELS.items()
)


def _mart_tables_sql(deliveries: str, matches: str, profiles: str) -> dict[str, str]:
    """Return the SQL for each mart table, without timestamps, built from the given CDC relations."""
    team_columns = ("team1", "team2", "toss_winner", "winner")
    rename_exprs = ", ".join(
        f"{renamed(f'm.{column}')} AS {column}" for column in team_columns
    )
    return {
        "team": teams(matches),
        "game": f"(SELECT * REPLACE ({rename_exprs}) FROM {matches} m)",
        "person": profiles,
        "scorecard": f"({scorecard(deliveries, matches)})",
        "points_table_season": f"({points_table_sql(matches)})",
        "season": f"({points_table_sql(matches)} QUALIFY rnk <= 3)",
        "game_player": f"({roster(people_ctes_sql(deliveries, matches, profiles))})",
    }


def _captured_as_of_sql(run_ts: str) -> dict[str, str]:
    return {
        name: f"(SELECT * EXCLUDE (elt_update_ts) FROM {relation} WHERE elt_update_ts <= {run_ts})"
        for name, relation in _MODELS.items()
        if name.endswith("_cdc")
    }


def _published(run_no: int, run_ts: str, suffix: str) -> str:
    cdc_tables = _captured_as_of_sql(run_ts)
    raw_tables = {
        name: name + suffix for name in ("deliveries", "match_info", "players_info")
    }
    return "\nUNION ALL\n".join(
        f"""SELECT {run_no} AS run_no, '{schema}' AS schema_name, '{name}' AS table_name,
        count(*) AS row_count FROM {relation}"""
        for schema, tables in {
            "raw": raw_tables | cdc_tables,
            "modelled": _mart_tables_sql(*cdc_tables.values()),
        }.items()
        for name, relation in tables.items()
    )


PUBLISH_NAMED_TABLES = (
    f"{_published(1, _FIRST, '_prev')} UNION ALL {_published(2, _SECOND, '')}"
)

_REBUILT_TABLES = _mart_tables_sql(BALLS, "match_info", "players_info")
MART_SOURCE_DRIFT = "\nUNION ALL\n".join(
    f"""(WITH kept AS (FROM {relation}), rebuilt AS (FROM {_REBUILT_TABLES[name]})
    SELECT '{name}' AS table_name,
           (SELECT count(*) FROM kept) AS kept_rows, (SELECT count(*) FROM rebuilt) AS rebuilt_rows,
           (SELECT count(*) FROM (FROM kept EXCEPT ALL FROM rebuilt)) AS only_kept,
           (SELECT count(*) FROM (FROM rebuilt EXCEPT ALL FROM kept)) AS only_rebuilt)"""
    for name, relation in _mart_tables_sql(
        *_captured_as_of_sql(_SECOND).values()
    ).items()
)

RESUME_STOPPED_RUN = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, {run_ts} AS run_ts, count(*) AS row_count
    FROM {_MODELS[name]} WHERE elt_update_ts = {run_ts}"""
    for name in ("deliveries_cdc", "match_info_cdc", "game")
    for run_ts in (_FIRST, _SECOND)
)


def _violation_count_sql(
    table: str, column: str, rule: str, violation_predicate: str
) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
       count(*) AS failing_rows
FROM {table} WHERE {column} {violation_predicate}
"""


_DUPLICATE_KEY_PREDICATE = "IN (SELECT {} FROM {} GROUP BY 1 HAVING count(*) > 1)"
_INTEGRITY_QUERIES = [
    *(
        _violation_count_sql(table, key, "not null", "IS NULL")
        for table, key in PRIMARY_KEYS.items()
    ),
    *(
        _violation_count_sql(
            table, key, "unique", _DUPLICATE_KEY_PREDICATE.format(key, table)
        )
        for table, key in PRIMARY_KEYS.items()
    ),
    *(
        _violation_count_sql(
            *foreign_key,
            f"in {dimension}",
            f"NOT IN (SELECT {PRIMARY_KEYS[dimension]} FROM {dimension} EXCEPT SELECT NULL)",
        )
        for foreign_key, dimension in FOREIGN_KEYS.items()
    ),
]
MART_INTEGRITY_CHECKS = f"""
WITH team AS {teams("match_info")}, game AS (
    SELECT id AS match_id, {renamed("m.toss_winner")} AS toss_winner,
           {renamed("m.winner")} AS match_winner
    FROM match_info m
), person AS (SELECT id AS person_id FROM players_info),
scorecard AS ({scorecard(BALLS, "match_info")}),
points_table_season AS ({points_table_sql("match_info")}),
game_player AS ({GAME_PLAYER_ROLES})
{"UNION ALL".join(_INTEGRITY_QUERIES)}
"""

SOURCES_TO_MART_RUN = f"""
WITH loaded AS {JSON_MATCHES}, cards AS ({scorecard(BALLS, "loaded")})
SELECT season,
       (SELECT count(*) FROM loaded WHERE season IS NOT DISTINCT FROM top.season) AS games,
       team_name AS leader, total_points AS leader_points,
       (SELECT coalesce(sum(runs), 0)::BIGINT FROM cards
        WHERE season IS NOT DISTINCT FROM top.season) AS runs
FROM ({points_table_sql("loaded")}) top WHERE rnk = 1
"""

WATERMARK_DELIVERY_INCREMENT = """
SELECT * FROM deliveries
WHERE elt_update_ts > ifnull((SELECT max(elt_update_ts) FROM deliveries_prev), '1900-01-01')
"""

UPSERT_PLAYER_PROFILES = """
WITH clean AS (
    SELECT * FROM (SELECT DISTINCT * FROM players_info) WHERE id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY id) = 1
)
SELECT clean.*, if(stored.id IS NULL, 'INSERT', 'UPDATE') AS merge_action
FROM clean LEFT JOIN players_info_prev stored ON stored.id = clean.id
UNION ALL
SELECT *, 'KEEP' FROM players_info_prev ANTI JOIN clean USING (id)
"""

POINTS_HISTORY_APPEND = f"""
SELECT {_FIRST} AS run_ts, * EXCLUDE (rnk) FROM ({points_table_sql("match_info_prev")})
UNION ALL
SELECT {_SECOND}, * EXCLUDE (rnk) FROM ({points_table_sql("match_info")})
"""

MATCH_VERSION_HISTORY = f"""
SELECT * EXCLUDE (run), min(run) AS valid_from, if(max(run) = {_FIRST}, {_SECOND}, NULL) AS valid_to
FROM (SELECT *, {_FIRST} AS run FROM match_info_prev UNION ALL SELECT *, {_SECOND} FROM match_info)
WHERE id IS NOT NULL GROUP BY ALL
"""

INCREMENTAL_SCORECARD_REFRESH = f"""
SELECT match_id, inning, batting_team, sum(total_runs)::BIGINT AS runs,
       count(dismissal_kind) AS wicket_gone, max("over") AS "over",
       max(max(elt_update_ts)) OVER (PARTITION BY match_id) AS refreshed_at
FROM {_CAPTURED_DELIVERIES} WHERE match_id IS NOT NULL AND inning IS NOT NULL
GROUP BY match_id, inning, batting_team
"""

INCREMENTAL_ROSTER_REFRESH = roster(
    people_ctes_sql(_CAPTURED_DELIVERIES, _MATCHES, _PROFILES)
)
