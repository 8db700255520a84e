"""Tests for the movie popularity, profile, chart and catalogue reports."""

from datetime import date

from tallyloom import jobs
from tests.support import rows

JANUARY = 1_704_067_200
FEBRUARY = 1_706_745_600
APRIL = 1_711_929_600


def test_popular_movies_accepts_titles_as_dict(spark, table):
    ratings = table("ratings", [(8, 2, 3, 0), (8, 1, 5, 0), (9, 2, 4, 0)])
    assert rows(jobs.popular_movies(spark, ratings, {2: "Two", 3: "Unrated"})) == [
        (2, 2, "Two"),
        (1, 1, None),
    ]
