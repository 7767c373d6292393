"""Explicit schemas for all of the mart's inputs. Schemas are never inferred from data."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def _build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


# Audit column recording when a row was extracted, loaded, captured or merged.
UPDATE_TS_COLUMN = "elt_update_ts"
# Audit column recording which batch of a feed wrote a row.
BATCH_ID_COLUMN = "batch_id"

BALL_SCHEMA = _build_schema(
    match_id=LONG,
    inning=INT,
    batting_team=TEXT,
    bowling_team=TEXT,
    over=INT,
    ball=INT,
    batsman=TEXT,
    non_striker=TEXT,
    bowler=TEXT,
    is_super_over=INT,
    wide_runs=INT,
    bye_runs=INT,
    legbye_runs=INT,
    noball_runs=INT,
    penalty_runs=INT,
    batsman_runs=INT,
    extra_runs=INT,
    total_runs=INT,
    player_dismissed=TEXT,
    dismissal_kind=TEXT,
    fielder=TEXT,
)
DELIVERY_SCHEMA = _build_schema(*BALL_SCHEMA, elt_update_ts=TIME)
BALL_POSITION_COLUMNS = ("match_id", "inning", "over", "ball")

MATCH_SCHEMA = _build_schema(
    id=LONG,
    season=INT,
    city=TEXT,
    date=TEXT,
    team1=TEXT,
    team2=TEXT,
    toss_winner=TEXT,
    toss_decision=TEXT,
    result=TEXT,
    dl_applied=INT,
    winner=TEXT,
    win_by_runs=INT,
    win_by_wickets=INT,
    player_of_match=TEXT,
    venue=TEXT,
    umpire1=TEXT,
    umpire2=TEXT,
    umpire3=TEXT,
)

PROFILE_SCHEMA = _build_schema(
    id=LONG,
    name=TEXT,
    country=TEXT,
    full_name=TEXT,
    birthdate=TEXT,
    birthplace=TEXT,
    died=TEXT,
    date_of_death=TEXT,
    age=TEXT,
    major_teams=TEXT,
    batting_style=TEXT,
    bowling_style=TEXT,
    other=TEXT,
    awards=TEXT,
)

# Profile files have one column per format and stat. These stay strings because they contain
# values such as '-' and '1200+'.
CAREER_FORMATS = ("tests", "first_class", "list_a")
CAREER_STATS = {
    "batting": ("mat", "runs"),
    "bowling": ("balls", "runs", "ave", "econ", "sr"),
}
CAREER_SCHEMA = _build_schema(
    **{
        f"{discipline}_{game_format}_{stat}": TEXT
        for game_format in CAREER_FORMATS
        for discipline, stats in CAREER_STATS.items()
        for stat in stats
    }
)
PROFILE_RECORD_SCHEMA = _build_schema(
    StructField("row_id", LONG), *PROFILE_SCHEMA, *CAREER_SCHEMA
)

TEAM_RENAME_SCHEMA = _build_schema(new_name=TEXT, old_name=TEXT)
NAME_REVIEW_SCHEMA = _build_schema(
    review_id=LONG, team_name=TEXT, player_name=TEXT, person_id=LONG, is_same=INT
)

# Raw text files, stored as one row per file or one row per line.
FILE_BODY_SCHEMA = _build_schema(file_name=TEXT, body=TEXT)
FILE_LINE_SCHEMA = _build_schema(file_name=TEXT, line_no=INT, line=TEXT)
