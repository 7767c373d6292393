"""DuckDB reference queries that the tests use to verify the exact and approximate reports."""

from matchmart.functions.sql import (
    BALLS,
    BOWLING_ANALYSIS,
    LEGAL_BALLS,
    renamed,
    sum_if,
)

SEASONS = (
    "(SELECT DISTINCT id AS match_id, season FROM match_info WHERE season IS NOT NULL)"
)
SEASON_DELIVERIES = (
    f"(SELECT * FROM {BALLS} JOIN {SEASONS} USING (match_id) WHERE inning IN (1, 2))"
)


def _unpivot_teams_sql(columns: str) -> str:
    """Build a subquery that unpivots each distinct match into one row per team."""
    return f"""(
    SELECT *, unnest([one, other]) AS team_name, unnest([other, one]) AS opponent
    FROM (
        SELECT DISTINCT {columns}, {renamed("team1")} AS one, {renamed("team2")} AS other,
               {renamed("winner")} AS victor
        FROM match_info WHERE id IS NOT NULL
    )
    WHERE one <> other
)"""


FRANCHISE_POINTS_TABLE = f"""
SELECT *, (rank() OVER (PARTITION BY season ORDER BY won DESC, team_name))::INT AS rnk
FROM (
    SELECT season, team_name, count(*) AS played, count(*) FILTER (victor = team_name) AS won,
           count(*) - count(victor) AS no_result, 2 * won AS total_points
    FROM {_unpivot_teams_sql("id, season")} WHERE season IS NOT NULL GROUP BY season, team_name
)
"""

HEAD_TO_HEAD_RECORDS = f"""
SELECT team_name AS team_a, opponent AS team_b, count(*) AS played,
       count(*) FILTER (victor = team_name) AS wins_a,
       count(*) FILTER (victor = opponent) AS wins_b, played - wins_a - wins_b AS undecided
FROM {_unpivot_teams_sql("id")} WHERE team_name < opponent GROUP BY team_name, opponent
"""

TEAM_STRENGTH_RATINGS = f"""
WITH RECURSIVE decided AS (
    SELECT team_name, opponent, (victor = team_name)::INT AS won
    FROM {_unpivot_teams_sql("id")} WHERE victor IN (team_name, opponent)
), guesses(pass, rated, rating) AS (
    SELECT DISTINCT 0, team_name, 0.5::DOUBLE FROM decided
    UNION ALL
    SELECT pass + 1, team_name, 0.5 * avg(won) + 0.5 * avg(rating)
    FROM decided JOIN guesses ON rated = opponent WHERE pass < 50 GROUP BY pass, team_name
)
SELECT team_name, count(*) AS games, sum(won)::BIGINT AS wins, any_value(rating) AS rating
FROM decided JOIN guesses ON rated = team_name AND pass = 50 GROUP BY team_name
"""

NET_RUN_RATES = f"""
SELECT season, team_name,
       {sum_if("total_runs", "bats")} AS runs_for, count(*) FILTER (bats AND legal) AS balls_faced,
       {sum_if("total_runs", "NOT bats")} AS runs_against,
       count(*) FILTER (NOT bats AND legal) AS balls_bowled,
       6 * runs_for / nullif(balls_faced, 0) - 6 * runs_against / nullif(balls_bowled, 0)
           AS net_run_rate
FROM (
    SELECT season, total_runs, wide_runs = 0 AND noball_runs = 0 AS legal,
           unnest([batting_team, bowling_team]) AS team_name, unnest([true, false]) AS bats
    FROM {SEASON_DELIVERIES} WHERE batting_team IS NOT NULL AND bowling_team IS NOT NULL
)
GROUP BY season, team_name
"""

VENUE_TOSS_SUMMARY = f"""
SELECT venue, decision, count(*) AS matches, count(*) FILTER (winner = toss_winner) AS toss_wins,
       toss_wins / matches AS toss_win_rate, avg(runs) AS avg_first_innings
FROM (
    FROM (SELECT DISTINCT id, venue, lower(toss_decision) AS decision, toss_winner, winner
          FROM match_info)
    WHERE COLUMNS(*) IS NOT NULL
)
LEFT JOIN (
    SELECT match_id, {sum_if("total_runs")} AS runs FROM {BALLS} WHERE inning = 1 GROUP BY match_id
) ON id = match_id
GROUP BY venue, decision
"""

BATTING_SEASON_LEADERS = f"""
SELECT season,
       (rank() OVER (PARTITION BY season ORDER BY runs DESC, balls_faced, batting_team, batsman))
           ::INT AS rnk,
       * EXCLUDE (season), 100 * runs / nullif(balls_faced, 0) AS strike_rate
FROM (
    SELECT season, batting_team, batsman, {sum_if("batsman_runs")} AS runs,
           count(*) FILTER (wide_runs = 0) AS balls_faced,
           count(*) FILTER (batsman_runs = 4) AS fours, count(*) FILTER (batsman_runs = 6) AS sixes,
           count(DISTINCT match_id) AS matches
    FROM {SEASON_DELIVERIES} WHERE batting_team IS NOT NULL AND batsman IS NOT NULL GROUP BY ALL
)
QUALIFY rnk <= 10
"""

BOWLING_SEASON_FIGURES = f"""
SELECT season, bowling_team, bowler, count(DISTINCT match_id) AS matches, {BOWLING_ANALYSIS},
       6 * runs_conceded / nullif(balls, 0) AS economy
FROM {SEASON_DELIVERIES} WHERE bowling_team IS NOT NULL AND bowler IS NOT NULL
GROUP BY season, bowling_team, bowler
"""

INNINGS_PROGRESS = f"""
SELECT *, (sum(over_runs) OVER so_far)::BIGINT AS runs,
       (sum(over_balls) OVER so_far)::BIGINT AS balls,
       (sum(over_wickets) OVER so_far)::BIGINT AS wickets, 6 * runs / nullif(balls, 0) AS run_rate
FROM (
    SELECT match_id, inning, "over", {sum_if("total_runs")} AS over_runs,
           {LEGAL_BALLS} AS over_balls, count(dismissal_kind) AS over_wickets
    FROM {BALLS} WHERE COLUMNS(['match_id', 'inning', 'over']) IS NOT NULL GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY match_id, inning ORDER BY "over")
"""

BATTING_PARTNERSHIPS = f"""
WITH placed AS (
    SELECT * FROM {BALLS} WHERE COLUMNS(['match_id', 'inning', 'over', 'ball']) IS NOT NULL
), falls AS (
    SELECT DISTINCT match_id, inning, "over", ball FROM placed WHERE dismissal_kind IS NOT NULL
)
SELECT match_id, inning, wicket_no, {sum_if("total_runs")} AS runs, {LEGAL_BALLS} AS balls,
       min("over") AS first_over, max("over") AS last_over, count(dismissal_kind) = 0 AS unbroken
FROM (
    SELECT *, (
        SELECT 1 + count(*) FROM falls f
        WHERE f.match_id = d.match_id AND f.inning = d.inning
          AND (f."over", f.ball) < (d."over", d.ball)
    )::INT AS wicket_no
    FROM placed d
)
GROUP BY ALL
"""

EXACT_DISTINCT_PLAYERS = f"""
SELECT season, count(DISTINCT team || chr(0) || name), count(DISTINCT batsman || chr(0) || bowler)
FROM (
    SELECT *, unnest([batting_team, batting_team, bowling_team, bowling_team]) AS team,
           unnest([batsman, non_striker, bowler, fielder]) AS name
    FROM deliveries JOIN {SEASONS} USING (match_id)
)
GROUP BY season
"""

SEASON_INNINGS_TOTALS = f"""
SELECT season, inning, list(runs)
FROM (
    SELECT season, inning, match_id, {sum_if("total_runs")} AS runs FROM {SEASON_DELIVERIES} GROUP BY ALL
)
GROUP BY ALL
"""
