"""Shared fragments of the DuckDB reference SQL for each package's queries.

The reference SQL defines each query's expected result and favors readability over scalability.
Tests compare the Spark results against it; the library never runs it.
"""

from matchmart.functions.keys import KEY_NULL_PLACEHOLDER
from matchmart.schemas import BALL_SCHEMA

BALL_COLUMNS = ", ".join(f'"{name}"' for name in BALL_SCHEMA.names)
BALLS = f"(SELECT DISTINCT {BALL_COLUMNS} FROM deliveries)"
LEGAL_BALLS = "count(*) FILTER (wide_runs = 0 AND noball_runs = 0)"

_KEY_PARTS = ", ".join(
    f"""coalesce("{name}"::VARCHAR, '{KEY_NULL_PLACEHOLDER}')"""
    for name in BALL_SCHEMA.names
)
ROW_HASH = f"md5(concat_ws('-', {_KEY_PARTS}))"


def sum_if(value: str, condition: str = "true") -> str:
    return f"coalesce(sum({value}) FILTER ({condition}), 0)::BIGINT"


BOWLING_ANALYSIS = f"""{LEGAL_BALLS} AS balls,
    {sum_if("batsman_runs")} + {sum_if("wide_runs")} + {sum_if("noball_runs")} AS runs_conceded,
    count(*) FILTER (dismissal_kind IN
        ('bowled', 'caught', 'caught and bowled', 'hit wicket', 'lbw', 'stumped')) AS wickets"""


def trim_spaces(text: str) -> str:
    return f"trim({text}, ' ')"


def key(text: str) -> str:
    return f"upper({trim_spaces(text)})"


def strip_substitute_marker(name: str) -> str:
    return trim_spaces(f"replace({name}, '(sub)', '')")


def renamed(team: str) -> str:
    return (
        f"coalesce((SELECT old_name FROM team_renames WHERE new_name = {team}), {team})"
    )


def teams(matches: str) -> str:
    raw_teams = f"(SELECT unnest([team1, team2]) AS club FROM {matches})"
    return f"(SELECT DISTINCT {renamed('club')} AS team_name FROM {raw_teams})"


def last_word(name: str) -> str:
    return f"""trim(string_split({name}, ' ')[-1], '"')"""


def initials_form(name: str) -> str:
    initials = (
        f"""list_transform(string_split({name}, ' ')[:9], lambda w: trim(w, '"')[1])"""
    )
    return f"(left(array_to_string({initials}, ''), -1) || ' ' || {last_word(name)})"


def soundex(upper_text: str) -> str:
    """Build American Soundex SQL. Vowels and non-letters separate repeated digits; H and W don't."""
    letters = f"regexp_replace({upper_text}, '[^A-Z]', 'A', 'g')"
    without_hw = f"{letters}[1] || translate({letters}[2:], 'HW', '')"
    digits = f"translate({without_hw}, 'BFPVCGJKQSXZDTLMNR', '111122222222334556')"
    for digit in "123456":
        digits = f"regexp_replace({digits}, '{digit}+', '{digit}', 'g')"
    code = f"rpad({upper_text}[1] || regexp_replace({digits}[2:], '[A-Z]', '', 'g'), 4, '0')"
    return f"CASE WHEN regexp_matches({upper_text}, '^[A-Z]') THEN {code} ELSE {upper_text} END"
