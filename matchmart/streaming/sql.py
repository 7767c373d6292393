"""DuckDB reference queries used to test the final table contents of each streaming job."""

from matchmart.functions.sql import BALLS, ROW_HASH, sum_if, strip_substitute_marker
from matchmart.models.sql import points_table_sql
from matchmart.people.sql import PEOPLE_CTES
from matchmart.sources.sql import JSON_MATCHES

STREAM_CAPTURE_DELIVERIES = f"SELECT {ROW_HASH} AS row_hash_id, * FROM {BALLS}"

STREAM_LIVE_SCORECARD = f"""
SELECT match_id, inning, batting_team, sum(total_runs)::BIGINT AS runs,
       count(dismissal_kind) AS wicket_gone, max("over") AS "over",
       count(*) FILTER (in_last_over AND wide_runs = 0 AND noball_runs = 0) AS balls
FROM (
    SELECT *,
           "over" = max("over") OVER (PARTITION BY match_id, inning, batting_team) AS in_last_over
    FROM {BALLS} WHERE match_id IS NOT NULL AND inning IS NOT NULL
)
GROUP BY ALL
"""

STREAM_MATCH_ENRICHMENT = f"""
SELECT * FROM {BALLS}
JOIN (SELECT DISTINCT id AS match_id, season, venue FROM match_info) USING (match_id)
"""

STREAM_HOURLY_LOAD_VOLUME = f"""
SELECT date_trunc('hour', elt_update_ts) AS window_start, count(*) AS row_count,
       count(DISTINCT match_id) AS matches, {sum_if("total_runs")} AS runs
FROM deliveries GROUP BY ALL
"""

STREAM_UNKNOWN_NAMES = f"""{PEOPLE_CTES}
SELECT team_name, player_name, min(elt_update_ts) AS first_seen, max(elt_update_ts) AS last_seen
FROM (
    SELECT elt_update_ts, unnest([batting_team, bowling_team]) AS team_name,
           {strip_substitute_marker("unnest([batsman, bowler])")} AS player_name
    FROM deliveries
)
JOIN bearers USING (team_name, player_name) WHERE people = 0 GROUP BY ALL
"""

STREAM_MATCH_UPSERT = f"""
SELECT * EXCLUDE (place) FROM {JSON_MATCHES} WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, place DESC) = 1
"""

STREAM_POINTS_TABLE = points_table_sql(
    "(SELECT DISTINCT id, season, winner FROM match_info WHERE id IS NOT NULL)"
)
