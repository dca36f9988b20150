"""Genre and collaboration trends against their reference SQL and hand-made rows."""

from __future__ import annotations

import pytest
from trackstats.plans import trends
from tests.oracle import assert_same_rows

CASES = [
    (trends.genre_popularity_trend, trends.GENRE_POPULARITY_TREND_DUCKDB),
    (trends.collaboration_gap, trends.COLLABORATION_GAP_DUCKDB),
    (trends.genre_top_tracks, trends.GENRE_TOP_TRACKS_DUCKDB),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), root, sql)


@pytest.mark.parametrize("job,sql", CASES[:2], ids=[c[0].__name__ for c in CASES[:2]])
def test_salted_forms_match_reference(spark, odd, job, sql):
    assert_same_rows(job(spark, odd, hot_share=0.001), odd, sql)
