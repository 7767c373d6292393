"""DuckDB reference queries for tests: the rows each model scores, without prediction columns."""

from matchmart.functions.sql import BALLS, sum_if
from matchmart.people.sql import PEOPLE_CTES

SCORED_REVIEWS = """
SELECT review_id, player_name, person_id, review_id % 5 = 0 AS held_out
FROM name_reviews WHERE person_id IN (SELECT id FROM players_info)
"""

ROSTER_NAMES = f"{PEOPLE_CTES} SELECT team_name, player_name FROM sheet"

CHASE_OUTCOMES = f"""
SELECT match_id, {sum_if("total_runs", "inning = 1")} + 1 AS target,
       {sum_if("total_runs", "inning = 2")} >= target AS succeeded
FROM {BALLS} WHERE match_id IS NOT NULL
GROUP BY match_id HAVING bool_or(inning = 1) AND bool_or(inning = 2)
"""

CHASE_STATES = f"""
WITH chase AS (SELECT * FROM {BALLS} WHERE inning = 2)
SELECT match_id, reached AS "over", match_id % 5 = 0 AS held_out,
       target - {sum_if("total_runs")} AS runs_needed, count(dismissal_kind) AS wickets
FROM (SELECT DISTINCT match_id, "over" AS reached FROM chase WHERE "over" BETWEEN 1 AND 19)
JOIN ({CHASE_OUTCOMES}) USING (match_id) JOIN chase USING (match_id)
WHERE chase."over" <= reached GROUP BY match_id, reached, target
"""

FIRST_INNINGS_AT_TEN_OVERS = f"""
SELECT match_id, match_id % 5 = 0 AS held_out, {sum_if("total_runs", "early")} AS runs_at_10,
       count(dismissal_kind) FILTER (early) AS wickets_at_10, {sum_if("total_runs")} AS final_runs
FROM (SELECT *, "over" <= 10 AS early FROM {BALLS} WHERE match_id IS NOT NULL AND inning = 1)
GROUP BY match_id HAVING max("over") > 10
"""
