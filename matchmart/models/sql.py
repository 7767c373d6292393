"""DuckDB reference queries that give the expected output of the mart's models in tests."""

from matchmart.functions.sql import (
    BALLS,
    LEGAL_BALLS,
    key,
    renamed,
    strip_substitute_marker,
)
from matchmart.people.sql import PEOPLE_CTES, people_ctes_sql, roster


def scorecard(deliveries: str, matches: str) -> str:
    return f"""
SELECT *, (
    SELECT {LEGAL_BALLS} FROM {deliveries} d
    WHERE d.match_id = card.match_id AND d.inning = card.inning AND d."over" = card."over"
) AS balls
FROM (
    SELECT d.match_id, m.season, m.venue, m.city, m."date" AS match_date, m.winner, d.inning,
           d.batting_team, sum(d.total_runs)::BIGINT AS runs,
           count(d.dismissal_kind) AS wicket_gone, max(d."over") AS "over"
    FROM {matches} m, {deliveries} d WHERE m.id = d.match_id GROUP BY ALL
) card
WHERE inning IS NOT NULL AND "over" IS NOT NULL
"""


def points_table_sql(matches: str) -> str:
    return f"""
SELECT season, winner AS team_name, 2 * count(*) AS total_points,
       (rank() OVER (PARTITION BY season ORDER BY count(*) DESC, winner NULLS LAST))::INT AS rnk
FROM {matches} GROUP BY season, winner
"""


INNINGS_SCORECARD = scorecard(BALLS, "match_info")

SEASON_POINTS_TABLE = points_table_sql("match_info")

SEASON_TOP_THREE = f"{SEASON_POINTS_TABLE} QUALIFY rnk <= 3"

GAME_PLAYER_ROLES = roster(PEOPLE_CTES)

CANONICAL_TEAM_DELIVERIES = f"""
SELECT * EXCLUDE (bats, bowls) REPLACE (bats AS batting_team, bowls AS bowling_team),
       coalesce(bats <> d.batting_team OR bowls <> d.bowling_team, false) AS renamed
FROM (
    SELECT *, {renamed("batting_team")} AS bats, {renamed("bowling_team")} AS bowls FROM {BALLS}
) d
"""

_CANONICAL_NAMES = f"""(
    WITH RECURSIVE names AS (
        SELECT unnest([new_name, old_name]) AS spelling, unnest([true, false]) AS is_new,
               unnest([{key("new_name")}, {key("old_name")}]) AS known_as,
               unnest([{key("old_name")}, {key("new_name")}]) AS also
        FROM team_renames
    ), same AS (
        SELECT known_as, also FROM names
        UNION SELECT same.known_as, names.also FROM same JOIN names ON same.also = names.known_as
    )
    SELECT same.known_as, first(
        spelling ORDER BY names.known_as IN (SELECT known_as FROM names WHERE is_new), spelling
    ) AS first_name
    FROM same JOIN names ON same.also = names.known_as GROUP BY ALL
)"""


def _canonical_name_sql(team: str) -> str:
    return f"coalesce((SELECT first_name FROM {_CANONICAL_NAMES} WHERE known_as = {key(team)}), {team})"


RENAMED_CLUB_PLAYER_ROLES = roster(people_ctes_sql(club=_canonical_name_sql))


def _person_id_sql(team: str, player: str) -> str:
    return f"""(
    SELECT if(min(id) = max(id), min(id), NULL) FROM squads
    WHERE club = {key(f"d.{team}")} AND form = {key(strip_substitute_marker(f"d.{player}"))}
) AS {player}_id"""


DELIVERY_FACT_TABLE = f"""{PEOPLE_CTES}
SELECT *, (SELECT if(min(season) = max(season), min(season), NULL)
           FROM match_info WHERE id = d.match_id) AS season,
       {_person_id_sql("batting_team", "batsman")}, {_person_id_sql("batting_team", "non_striker")},
       {_person_id_sql("bowling_team", "bowler")}, {_person_id_sql("batting_team", "player_dismissed")},
       {_person_id_sql("bowling_team", "fielder")}
FROM {BALLS} d
"""

MATCH_CALENDAR = """
SELECT DISTINCT id AS match_id, season, "date" AS date_text,
       try_cast(CASE WHEN bare SIMILAR TO '[0-9]{4}(-[0-9]{2}){2}' THEN bare
                     WHEN bare SIMILAR TO '[0-9]{2}(/[0-9]{2}){2}'
                     THEN concat('20', bare[7:8], '-', bare[4:5], '-', bare[1:2])
                END AS DATE) AS match_date,
       CASE WHEN "date" IS NULL THEN 'MISSING' WHEN match_date IS NULL THEN 'UNREADABLE'
            WHEN year(match_date) <> season THEN 'OUTSIDE_SEASON' ELSE 'OK' END AS status
FROM (SELECT *, trim("date", ' ') AS bare FROM match_info WHERE id IS NOT NULL)
"""
