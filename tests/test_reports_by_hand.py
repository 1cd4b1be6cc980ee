"""Reports over a few made-up rows, with results worked out by hand: nulls, exact
copies, ties, and spellings that differ in case or spaces."""

from __future__ import annotations

import pytest
from marquee.plans import data_quality as dq
from marquee.plans import grouped_reports as gr
from marquee.plans import movie_reports as mr
from marquee.plans import requests as rq
from tests.conftest import as_multiset, movie_rows

ALPHA = dict(
    movie_title="Alpha", title_year=2000, gross=100, genres="Drama|Crime|Drama||", movie_imdb_link="u/1", imdb_score=6.0,
    director_name="Dee", actor_1_name="Ann", actor_2_name="Bob", actor_3_name="Ann", num_voted_users=5, content_rating="R",
)
MOVIES = [
    ALPHA,
    ALPHA,  # an exact copy
    ALPHA | dict(gross=None, num_voted_users=None),  # another version of the same movie
    dict(movie_title="Beta", title_year=2000, gross=100, genres="Drama", movie_imdb_link="u/2", imdb_score=7.0,
         director_name="Dee ", actor_1_name="Cid", actor_2_name=None, actor_3_name=None, num_voted_users=5, content_rating="R"),
    dict(movie_title=None, title_year=None, gross=None, genres="drama ", movie_imdb_link=None, director_name=None),
    dict(movie_title="Gamma", title_year=1990, gross=None, genres=None, movie_imdb_link="u/3", director_name="Dee"),
    dict(movie_title="Delta", title_year=1990, gross=7, genres="", movie_imdb_link="u/3", director_name="dee", content_rating="PG"),
]

EXPECTED = {
    "director_filmography": (
        lambda m: mr.director_filmography(m, "Dee"),
        [("Alpha", 2000, 100, "Drama|Crime|Drama||", "u/1", 6.0), ("Alpha", 2000, None, "Drama|Crime|Drama||", "u/1", 6.0),
         ("Gamma", 1990, None, None, "u/3", None)],
    ),
    "genre_totals": (
        gr.genre_totals,
        [("Drama", 3, 200, 19 / 3), ("Crime", 2, 100, 6.0), ("drama ", 1, None, None), ("", 1, 7, None)],
    ),
    "most_voted_by_genre": (
        lambda m: gr.most_voted_by_genre(m, 2),
        [("Drama", 1, "Alpha", 2000, 5, "u/1"), ("Drama", 2, "Beta", 2000, 5, "u/2"),
         ("Crime", 1, "Alpha", 2000, 5, "u/1"), ("Crime", 2, "Alpha", 2000, None, "u/1"),
         ("drama ", 1, None, None, None, None), ("", 1, "Delta", 1990, None, "u/3")],
    ),
    "top_actors_by_genre": (
        lambda m: gr.top_actors_by_genre(m, 2),
        [("Drama", 1, None, 200, 0), ("Drama", 2, "Ann", 200, 4), ("Crime", 1, "Ann", 200, 4), ("Crime", 2, "Bob", 100, 2),
         ("drama ", 1, None, 0, 0), ("", 1, None, 21, 0)],
    ),
    "top_directors_by_genre": (
        lambda m: gr.top_directors_by_genre(m, 2),
        [("Drama", 1, "Dee", 100, 2), ("Drama", 2, "Dee ", 100, 1), ("Crime", 1, "Dee", 100, 2),
         ("drama ", 1, None, None, 0), ("", 1, "dee", 7, 1)],
    ),
    "yearly_gross_totals": (
        gr.yearly_gross_totals,
        [(2000, 3, 2, 200, 10), (1990, 2, 1, 7, None), (None, 1, 0, None, None)],
    ),
    "movie_link_duplicates": (dq.movie_link_duplicates, [("u/1", 3, 2), ("u/3", 2, 2)]),
    "conflicting_movie_versions": (
        dq.conflicting_movie_versions,
        [("u/1", 2, ["num_voted_users", "gross"]),
         ("u/3", 2, ["director_name", "gross", "genres", "movie_title", "content_rating"])],
    ),
    "genre_token_variants": (dq.genre_token_variants, [("drama", "Drama", 3, 2), ("drama", "drama ", 1, 2)]),
    "movie_sql_view": (
        lambda m: rq.movie_sql_view(m, rq.MOVIE_VIEW_QUERY, {"since": 1990}),
        [("R", 3, 200), ("PG", 1, 7), (None, 1, None)],
    ),
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_movie_report(spark, name):
    report, expected = EXPECTED[name]
    result = report(movie_rows(spark, MOVIES))
    got = [tuple(r) for r in result.collect()]
    if name == "conflicting_movie_versions":
        # The columns come in table order, which this test need not repeat.
        got, expected = ([(link, n, sorted(columns)) for link, n, columns in rows] for rows in (got, expected))
    assert as_multiset(got) == as_multiset(expected)
