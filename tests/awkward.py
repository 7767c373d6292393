"""Generators for small extracts in which nearly every row is an edge case.

All data, including the malformed files, is synthetic. Values are sampled from short lists, so
nulls, ties, name collisions, duplicate rows and duplicate keys frequently occur together.
"""

import csv
import io
import json
from collections.abc import Callable
from datetime import datetime, timedelta
from random import Random

from matchmart.operators.skew import MAX_ROWS_PER_KEY
from matchmart.schemas import PROFILE_SCHEMA
from tests.support import ball, match, profile

TEAMS = [
    "Alpha",
    "Alpha",
    "Beta",
    "Beta",
    " alpha ",
    "New Beta",
    "Newest Beta",
    "Gamma-on-Sea",
]
TEAMS += ["Élan", "", None]
RENAMES = {"New Beta": "Beta", "Newest Beta": "New Beta"}
PLAYER_NAME_VARIANTS = [
    "J Roe",
    "J Roe (sub)",
    "j roe ",
    "JP Roe",
    "J Row",
    "Jon Roe",
    "J. Roe",
    "J  Roe",
]
PLAYER_NAME_VARIANTS += [
    "Solo",
    "É Dray",
    "E Dray",
    "AL Day",
    "A Lee-Day",
    "Ashcraft",
    "(sub)",
    "",
    None,
]
FULL_NAMES = [
    "Jon Paul Roe",
    "John Roe",
    'Jon "Pip" Roe',
    "Jon  Roe",
    " Jon Roe ",
    "Solo",
    "Sollo",
]
FULL_NAMES += [
    "Émile Dray",
    "Ann Lee-Day",
    "A B C D E F G H I J K",
    "Asracroft",
    "",
    None,
]
TEAM_LISTS = [
    "['Alpha']",
    "['Alpha,', 'Beta']",
    "['ALPHA', 'New Beta', 'Gamma-on-Sea']",
]
TEAM_LISTS += [
    """["King's XI", 'Beta']""",
    "['Newest Beta', 'élan', 'Beta', 'Beta']",
    "[]",
    None,
]
DISMISSALS = [None] * 8 + ["bowled", "caught", "run out", "Bowled", ""]
STAT_VALUES = [
    "12",
    "3.50",
    "1200+",
    "-",
    "NA",
    "",
    "1.",
    "x",
    " 7",
    "None",
    'say "no", twice',
]
# Some local times around this timestamp don't exist in time zones with daylight saving time.
DST_START = datetime(2023, 3, 12, 2)

MALFORMED_JSON_BODIES = [
    None,
    "",
    " ",
    "null",
    '{"id": 1}',
    '[{"id": 1}',
    '[{"id": 1}] x',
    "[{}, 1]",
]
MALFORMED_JSON_BODIES += ["[{}, null]", "[{'id': 1}]", "[{}][{}]", '["{}"]', "[[]]"]
PROFILE_HEADER = [
    "",
    "ID",
    "NAME",
    "COUNTRY",
    "Full name",
    "Birthdate",
    "Birthplace",
    "Died",
]
PROFILE_HEADER += [
    "Date_of_death",
    "Age",
    "Major teams",
    "Batting style",
    "Bowling style",
    "Other",
]
PROFILE_HEADER += ["AWARDS", "BOWLING_First-class_Balls", "BOWLING_List A_Econ"]
PROFILE_HEADER += ["BATTING_Tests_Mat"]


def _generate_delivery(random: Random) -> dict:
    choice = random.choice
    batsman_runs = choice([0, 1, 1, 4, 6, -1, None])
    wide_runs = choice([0, 0, 0, 1, None])
    return ball(
        match_id=choice([*range(1, 13), -5, 2**40, None]),
        inning=choice([1, 1, 1, 2, 2, 2, 3, None]),
        batting_team=choice(TEAMS),
        bowling_team=choice(TEAMS),
        over=choice([0, 1, 1, 2, 10, 11, 19, 20, None]),
        ball=choice([1, 1, 2, 3, None]),
        batsman=choice(PLAYER_NAME_VARIANTS[:-6] + [None]),
        non_striker=choice(PLAYER_NAME_VARIANTS),
        bowler=choice(PLAYER_NAME_VARIANTS[3:]),
        wide_runs=wide_runs,
        noball_runs=choice([0, 0, 0, 0, 1, None]),
        batsman_runs=batsman_runs,
        extra_runs=wide_runs,
        total_runs=choice([(batsman_runs or 0) + (wide_runs or 0)] * 4 + [7, None]),
        player_dismissed=choice([None] * 6 + ["J Roe", " "]),
        dismissal_kind=choice(DISMISSALS),
        fielder=choice(PLAYER_NAME_VARIANTS + [None] * 10),
        elt_update_ts=DST_START + timedelta(minutes=15 * random.randint(-12, 12)),
    )


def _generate_match(random: Random) -> dict:
    choice = random.choice
    teams = choice(TEAMS), choice(TEAMS)
    return match(
        id=choice([*range(2, 40), 5, 5, 2**40, None, None]),
        season=choice([2020, 2020, 2021, None]),
        city=choice(["Port", "", None]),
        date=choice(
            ["2020-04-30", "30/04/20", " 01/05/21", "31/04/20", "2020", "TBC", None]
        ),
        team1=teams[0],
        team2=teams[1],
        toss_winner=choice(teams),
        toss_decision=choice(["bat", "Bat", "field", None]),
        result=choice(["normal", "normal", "normal", "tie", None]),
        dl_applied=choice([0, 0, 0, 1, None]),
        winner=choice([*teams, *teams, "Outsider", None]),
        win_by_runs=choice([0, 0, 3, None]),
        venue=choice(["Oval", "oval", "Park " * 500, None]),
        player_of_match=choice(PLAYER_NAME_VARIANTS),
        umpire1=choice(PLAYER_NAME_VARIANTS),
        umpire2=choice(FULL_NAMES),
        umpire3=choice([None, None, ""]),
    )


def _generate_profile(random: Random) -> dict:
    choice = random.choice
    return profile(
        id=choice([*range(1, 50), None, None, None]),
        name=choice(PLAYER_NAME_VARIANTS + FULL_NAMES),
        full_name=choice(FULL_NAMES + [None]),
        birthdate=choice(["1990-05-12", " 1990-05-12", "1990", "1991", " ", None]),
        major_teams=choice(TEAM_LISTS),
        batting_style=choice(["Right-hand bat", "", None, None]),
        bowling_style=choice(["Legbreak", None]),
    )


def _generate_extract_pair(
    random: Random, row_factory: Callable, size: int
) -> tuple[list[dict], list[dict]]:
    """Return an extract and a later version with inserted, updated, deleted and duplicated rows."""
    previous_rows = [row_factory(random) for _ in range(size)]
    current_rows = [row_factory(random) for _ in range(size // 2)]
    for row in previous_rows:
        column = random.choice(list(row))
        updated_row = row | {column: row_factory(random)[column]}
        current_rows += random.choice(
            [[row], [row], [row], [row, row], [updated_row], [row, updated_row], []]
        )
    random.shuffle(current_rows)
    return previous_rows + random.sample(previous_rows, size // 8), current_rows


def _generate_match_files(random: Random) -> list[dict]:
    def generate_record() -> dict:
        record = _generate_match(random) | {"weather": {"rain": True}, "ID": 99}
        edge_values = [
            "7",
            "007",
            "-7",
            -7,
            7.0,
            "n/a",
            "",
            True,
            2**31,
            10**20,
            str(10**20),
            [1],
            "7\n",
        ]
        record[random.choice(["id", "season", "win_by_runs", "dl_applied"])] = (
            random.choice(edge_values)
        )
        record["city"] = random.choice(
            ["Port", 'É "\\', 12, 1.5, False, [1, "a"], {"k": None}]
        )
        return dict(random.sample(list(record.items()), len(record) - 2))

    arrays = [
        [generate_record() for _ in range(random.randint(0, 8))] for _ in range(12)
    ]
    bodies = [json.dumps(array, indent=random.choice([None, 2])) for array in arrays]
    bodies += [bodies[0], "[]", f"\n {bodies[1]} \n", *MALFORMED_JSON_BODIES]
    random.shuffle(bodies)
    return [
        {"file_name": f"m{index}.json", "body": body}
        for index, body in enumerate(bodies)
    ]


def _format_csv_line(fields: list, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _generate_player_lines(random: Random) -> list[dict]:
    headers = {
        "usual.csv": PROFILE_HEADER,
        "reordered.csv": PROFILE_HEADER[::-1],
        "narrow.csv": [
            "id",
            "Full-name",
            "BATTING_T20_Runs",
            "BATTING_a_b_c",
            "FIELDING_T20_Ct",
        ],
        "colliding.csv": [*PROFILE_HEADER, "FULL-NAME"],
        "headless.csv": [],
    }
    rows = []
    for file_name, header in headers.items():
        lines = [
            _format_csv_line(header),
            "",
            '1,"cut off',
            _format_csv_line([1] * 30),
            "4,5",
            ",",
            " ",
        ]
        for index in range(12):
            player = _generate_profile(random) | {
                "id": random.choice([index, "x1", "-1", 10**20, "NA"])
            }
            values_by_column = dict(
                zip(PROFILE_HEADER, [index, *map(player.get, PROFILE_SCHEMA.names)])
            )
            fields = [
                values_by_column.get(name, random.choice(STAT_VALUES))
                for name in header or values_by_column
            ]
            lines.append(
                _format_csv_line(
                    fields, random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
                )
            )
        rows += [
            {"file_name": file_name, "line_no": line_no, "line": line}
            for line_no, line in enumerate(lines, start=1)
        ]
    return rows


def generate_edge_case_extracts(seed: int) -> dict[str, list[dict]]:
    random = Random(seed)
    tables = {
        "match_files": _generate_match_files(random),
        "player_lines": _generate_player_lines(random),
    }
    row_factories = {
        "deliveries": _generate_delivery,
        "match_info": _generate_match,
        "players_info": _generate_profile,
    }
    for name, row_factory in row_factories.items():
        size = 300 if name == "deliveries" else 40
        tables[f"{name}_prev"], tables[name] = _generate_extract_pair(
            random, row_factory, size
        )
    late_update_ts = DST_START + timedelta(days=400)
    tables["deliveries"] += [
        row | {"elt_update_ts": late_update_ts} for row in tables["deliveries"][:20]
    ]
    tables["team_renames"] = [
        {"new_name": new, "old_name": old} for new, old in RENAMES.items()
    ]
    tables["name_reviews"] = [
        {
            "review_id": review_id,
            "team_name": random.choice(TEAMS[:-1]),
            "player_name": random.choice(PLAYER_NAME_VARIANTS[:-1]),
            "person_id": random.randint(1, 55),
            "is_same": random.randint(0, 1),
        }
        for review_id in range(60)
    ]
    return tables


def generate_skewed_extracts(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case extracts with hot keys: a long match, a duplicated row and a null ID."""
    random = Random(seed)
    tables = generate_edge_case_extracts(seed)
    row_indices = range(MAX_ROWS_PER_KEY + 1)
    long_match_rows = [
        _generate_delivery(random) | {"match_id": 5} for _ in row_indices
    ]
    long_match_rows += [
        ball(match_id=5, inning=2, over=over) for over in (-(2**31), 2**31 - 1)
    ]
    duplicate_rows = [
        ball(match_id=match_id) for match_id in (6, None) for _ in row_indices
    ]
    tables["deliveries_prev"] += long_match_rows[::2] + duplicate_rows
    tables["deliveries"] += long_match_rows + duplicate_rows
    return tables
