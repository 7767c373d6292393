"""DuckDB reference queries that produce the expected results for the name resolution tests."""

from collections.abc import Callable

from matchmart.functions.sql import (
    BALLS,
    BOWLING_ANALYSIS,
    initials_form,
    key,
    last_word,
    soundex,
    teams,
    sum_if,
    trim_spaces,
    strip_substitute_marker,
)

_FULL_NAME_WITHOUT_HYPHENS = "replace(full_name, '-', ' ')"
_LISTED_TEAM = trim_spaces(
    "translate(unnest(string_split(major_teams, ''',')), ''',[-]', '')"
)


def _name_variants_sql(full_name: str) -> str:
    return f"[{key('name')}, {key(full_name)}, {key(initials_form(full_name))}]"


def people_ctes_sql(
    deliveries: str = BALLS,
    matches: str = "match_info",
    profiles: str = "players_info",
    club: Callable[[str], str] = str,
) -> str:
    """Build the shared name resolution CTEs. ``club`` transforms each team name expression."""
    return f"""
WITH seen AS (
    SELECT * EXCLUDE (team), {club("team")} AS team_name, {strip_substitute_marker("written")} AS player_name
    FROM (
        SELECT match_id, batsman_runs, wide_runs, noball_runs, dismissal_kind,
               unnest([batting_team, bowling_team, bowling_team]) AS team,
               unnest([batsman, bowler, fielder]) AS written,
               unnest(['BATSMAN', 'BOWLER', '']) AS role
        FROM {deliveries}
    )
    WHERE written IS NOT NULL
), main_roles AS (
    SELECT DISTINCT ON (team_name, written) team_name, written, player_name, role, count(*) AS cnt
    FROM seen GROUP BY team_name, written, player_name, role ORDER BY cnt DESC, role
), sheet AS (
    SELECT *, {soundex("form")} AS code
    FROM (
        SELECT DISTINCT team_name, player_name,
               {key("team_name")} AS club, {key("player_name")} AS form
        FROM seen WHERE team_name IS NOT NULL
    )
), listed AS (
    SELECT *, {key(club("listed_name"))} AS club
    FROM (SELECT *, {_LISTED_TEAM} AS listed_name FROM {profiles})
), squads AS (
    SELECT id, club, {_FULL_NAME_WITHOUT_HYPHENS} AS spaced_name, unnest({_name_variants_sql(_FULL_NAME_WITHOUT_HYPHENS)}) AS form FROM listed
), clubs AS (
    SELECT {key(club("team_name"))} AS club FROM {teams(matches)}
), league AS (
    SELECT *, {soundex("form")} AS code FROM squads WHERE club IN (FROM clubs)
), bearers AS (
    SELECT team_name, player_name, min(id) AS person_id, count(DISTINCT id) AS people
    FROM sheet LEFT JOIN squads USING (club, form) GROUP BY ALL
), styles AS (
    SELECT id, if(batting_style IS NULL, if(bowling_style IS NULL, '', 'BOWLER'), 'BATSMAN') AS role
    FROM {profiles}
), officials AS (
    SELECT DISTINCT umpire, id AS person_id, full_name
    FROM (SELECT unnest([umpire1, umpire2, umpire3]) AS umpire FROM {matches})
    LEFT JOIN (
        SELECT id, full_name, unnest({_name_variants_sql("full_name")}) AS form
        FROM {profiles} WHERE id IS NOT NULL
    ) ON form = {key("umpire")}
    WHERE umpire IS NOT NULL
)"""


def roster(ctes: str) -> str:
    """Build the roster query on top of the CTEs from ``people_ctes_sql``."""
    return f"""{ctes}, resolved AS (
    SELECT team_name, player_name, coalesce(spelt.id, heard.id) AS person_id,
           coalesce(spelt.spaced_name, heard.spaced_name) AS full_name
    FROM sheet
    LEFT JOIN league spelt ON spelt.club = sheet.club AND spelt.form = sheet.form
    LEFT JOIN league heard ON heard.club = sheet.club AND heard.code = sheet.code
)
SELECT person_id, team_name, player_name, full_name,
       coalesce(nullif(main_roles.role, ''), styles.role) AS role
FROM resolved JOIN main_roles USING (team_name, player_name) JOIN styles ON id = person_id
UNION
SELECT person_id, NULL, umpire, full_name, 'UMPIRE' FROM officials WHERE person_id IS NOT NULL
"""


PEOPLE_CTES = people_ctes_sql()

PLAYER_TEAM_MEMBERSHIPS = f"""{PEOPLE_CTES}
SELECT DISTINCT id AS person_id, listed_name FROM listed WHERE club IN (FROM clubs)
"""

PLAYER_NAME_FORMS = f"""
SELECT DISTINCT id AS person_id, full_name, {initials_form(_FULL_NAME_WITHOUT_HYPHENS)} AS player_form,
       {last_word(_FULL_NAME_WITHOUT_HYPHENS)} AS last_name, {initials_form("full_name")} AS umpire_form
FROM players_info
"""

DOMINANT_PLAYER_ROLES = f"""{PEOPLE_CTES}
SELECT team_name, written AS original_player_name, player_name,
       regexp_extract(player_name, ' ([^ ]*)$', 1) AS player_last_name, role, cnt
FROM main_roles
"""

EXACT_NAME_MATCHES = f"""{PEOPLE_CTES}
SELECT DISTINCT team_name, player_name, id AS person_id
FROM sheet LEFT JOIN (FROM league WHERE id IS NOT NULL) USING (club, form)
"""

PHONETIC_NAME_MATCHES = f"""{PEOPLE_CTES}
SELECT DISTINCT team_name, player_name, id AS person_id, code
FROM sheet LEFT JOIN (FROM league WHERE id IS NOT NULL) USING (club, code)
"""

RESOLVE_NAMES_WITH_FALLBACK = f"""{PEOPLE_CTES}, alike AS (
    SELECT team_name, player_name, id AS person_id,
           CASE WHEN id IS NULL THEN 'NONE' WHEN sheet.form = known.form THEN 'EXACT'
                ELSE 'PHONETIC' END AS matched_by
    FROM sheet LEFT JOIN (FROM league WHERE id IS NOT NULL) known USING (club, code)
)
SELECT DISTINCT * FROM alike
QUALIFY matched_by = min(matched_by) OVER (PARTITION BY team_name, player_name)
"""

PROFILE_ROLE_FALLBACK = f"""{PEOPLE_CTES}, fielders AS (
    SELECT team_name, written, player_name FROM seen
    EXCEPT SELECT team_name, written, player_name FROM seen WHERE role <> ''
)
SELECT DISTINCT team_name, player_name, id AS person_id, role
FROM fielders JOIN sheet USING (team_name, player_name)
JOIN squads USING (club, form) JOIN styles USING (id)
"""

UMPIRE_IDENTITIES = f"{PEOPLE_CTES} SELECT * FROM officials"

NAME_RESOLUTION_COVERAGE = f"""{PEOPLE_CTES}
SELECT team_name, count(*) AS names, count(*) FILTER (people = 1) AS resolved,
       count(*) FILTER (people > 1) AS ambiguous, count(*) FILTER (people = 0) AS unmatched
FROM bearers GROUP BY team_name
"""

# DuckDB's levenshtein counts bytes, so it only prefilters pairs for the character-level check.
SIMILAR_NAME_SUGGESTIONS = f"""{PEOPLE_CTES}, known AS (
    SELECT DISTINCT * FROM (SELECT id, unnest({_name_variants_sql(_FULL_NAME_WITHOUT_HYPHENS)}) AS b FROM players_info)
    WHERE id IS NOT NULL AND b <> ''
), strangers AS (
    SELECT {key("player_name")} AS a FROM seen WHERE player_name <> '' EXCEPT SELECT b FROM known
), near AS MATERIALIZED (
    SELECT * FROM strangers, known
    WHERE abs(length(a) - length(b)) <= 1
      AND (a[1] = b[1] OR a[-1] = b[-1] OR length(a) = 1) AND levenshtein(a, b) <= 4
)
SELECT DISTINCT a AS player_name, id AS person_id
FROM (SELECT *, unnest(range(greatest(length(a), length(b)))) AS i FROM near)
WHERE left(a, i) = left(b, i)
  AND (substr(a, i + 2) IN (substr(b, i + 1), substr(b, i + 2))
       OR substr(a, i + 1) = substr(b, i + 2))
"""

MATCH_LINEUPS = f"""{PEOPLE_CTES}
SELECT match_id, team_name, person_id, count(*) FILTER (role = 'BATSMAN') AS as_batsman,
       count(*) FILTER (role = 'BOWLER') AS as_bowler, count(*) FILTER (role = '') AS as_fielder
FROM seen JOIN bearers USING (team_name, player_name)
WHERE people = 1 AND match_id IS NOT NULL GROUP BY ALL
"""

PERSON_CAREER_TOTALS = f"""{PEOPLE_CTES}
SELECT person_id, {sum_if("batsman_runs")} AS runs, count(*) FILTER (wide_runs = 0) AS balls_faced,
       count(DISTINCT match_id) AS matches, count(DISTINCT team_name) AS teams,
       count(DISTINCT written) AS spellings
FROM seen JOIN bearers USING (team_name, player_name)
WHERE people = 1 AND role = 'BATSMAN' GROUP BY person_id
"""

PERSON_BOWLING_TOTALS = f"""{PEOPLE_CTES}
SELECT person_id, {BOWLING_ANALYSIS}, count(DISTINCT match_id) AS matches,
       count(DISTINCT team_name) AS teams, count(DISTINCT written) AS spellings,
       6 * runs_conceded / nullif(balls, 0) AS economy
FROM seen JOIN bearers USING (team_name, player_name)
WHERE people = 1 AND role = 'BOWLER' GROUP BY person_id
"""

PLAYER_OF_MATCH_AWARDS = f"""{PEOPLE_CTES}
SELECT person_id, count(DISTINCT match_id) AS awards, min(season) AS first_season,
       max(season) AS last_season
FROM (
    SELECT m.id AS match_id, season, min(squads.id) AS person_id
    FROM (SELECT *, {strip_substitute_marker("player_of_match")} AS best FROM match_info) m
    JOIN squads ON form = {key("best")} AND club IN ({key("team1")}, {key("team2")})
    WHERE m.id IS NOT NULL GROUP BY m.id, season, best HAVING count(DISTINCT squads.id) = 1
)
GROUP BY person_id
"""

DUPLICATE_PROFILE_CLUSTERS = f"""
WITH RECURSIVE traits AS (
    SELECT id, nullif({key("birthdate")}, '') AS born, nullif({key("name")}, '') AS usual,
           nullif({key("full_name")}, '') AS whole
    FROM players_info WHERE id IS NOT NULL
), links AS (
    SELECT a.id AS here, b.id AS there
    FROM traits a JOIN traits b ON a.born = b.born AND (a.usual = b.usual OR a.whole = b.whole)
), reach(person_id, reached) AS (
    SELECT id, id FROM traits
    UNION SELECT person_id, there FROM reach JOIN links ON here = reached
)
SELECT person_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
"""
