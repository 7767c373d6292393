"""Tests that compare approximate aggregations with exact results."""

import pytest

from matchmart.reports.queries import approx_distinct_players, approx_innings_quantiles
from matchmart.reports.seasons import QUANTILES
from matchmart.reports.sql import EXACT_DISTINCT_PLAYERS, SEASON_INNINGS_TOTALS
from tests.support import connect_duckdb


@pytest.fixture(params=["awkward", "large", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(f"{request.param}_folder")


def test_distinct_counts_are_within_five_percent(spark, folder):
    estimates = sorted(approx_distinct_players(spark, folder).collect())
    exact_rows = sorted(connect_duckdb(folder).sql(EXACT_DISTINCT_PLAYERS).fetchall())
    for estimate, (season, *counts) in zip(estimates, exact_rows, strict=True):
        assert estimate.season == season
        assert [estimate.players, estimate.pairings] == pytest.approx(
            counts, rel=0.05, abs=2
        )


def test_quantiles_are_observed_totals_within_one_percent_rank_error(spark, folder):
    estimates = sorted(approx_innings_quantiles(spark, folder).collect())
    exact_rows = sorted(connect_duckdb(folder).sql(SEASON_INNINGS_TOTALS).fetchall())
    for estimate, (season, inning, totals) in zip(estimates, exact_rows, strict=True):
        assert estimate[:3] == (season, inning, len(totals))
        for name, quantile in QUANTILES.items():
            value = estimate[name]
            assert value in totals
            assert (
                sum(runs < value for runs in totals)
                <= (quantile + 0.01) * len(totals) + 1
            )
            assert (
                sum(runs <= value for runs in totals)
                >= (quantile - 0.01) * len(totals) - 1
            )
