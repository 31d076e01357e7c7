"""Chronology jobs against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from cinechrono import jobs
from cinechrono.operators import chronology as C
from tests.support import assert_same_rows, duck

CASES = {
    "rating_lag": C.RATING_LAG_SQL,
    "rating_gaps": C.RATING_GAPS_SQL,
    "rating_sessions": C.RATING_SESSIONS_SQL,
    "rating_chronology": C.RATING_CHRONOLOGY_SQL,
    "first_ratings": C.FIRST_RATINGS_SQL,
    "user_activity": C.USER_ACTIVITY_SQL,
    "user_activity_span": C.USER_ACTIVITY_SPAN_SQL,
    "yearly_ratings": C.YEARLY_RATINGS_SQL,
    "rating_cohorts": C.RATING_COHORTS_SQL,
    "distinct_years": C.DISTINCT_YEARS_SQL,
    "yearly_peak": C.YEARLY_PEAK_SQL,
    "yearly_running": C.YEARLY_RUNNING_SQL,
    "yearly_histogram": C.YEARLY_HISTOGRAM_SQL,
    "movie_history_all": C.MOVIE_HISTORY_ALL_SQL,
    "high_rating_label": C.HIGH_RATING_LABEL_SQL,
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, con, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same_rows(df, con, CASES[name])
