"""The movie reports: ranked movies, directors and actors, genre search and list.

Every report is a function from the movie DataFrame (28 typed columns) to a
lazy result DataFrame. Reports that total or list movie rows first remove rows
equal in all 28 columns, so two rows of one movie that differ only in a like
count both count. Ties are broken by the remaining output columns, ascending,
so results are the same on every run.

Beside each report is a DuckDB statement, over a view named
``movie_metadata``, that states the same result; tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.movies import actor_credits, explode_genres, filter_by_director, filter_by_genre
from marquee.operators.relational import (
    check_n,
    dedup_rows,
    distinct_values,
    group_totals,
    ordering,
    sort_rows,
    top_k,
    total_ordering,
)

TOP_GROSSING_COLUMNS = ["movie_title", "title_year", "gross", "movie_imdb_link"]
MOST_VOTED_COLUMNS = ["movie_title", "title_year", "num_voted_users", "imdb_score", "gross", "movie_imdb_link"]
GENRE_SEARCH_COLUMNS = ["movie_title", "title_year", "gross", "genres", "movie_imdb_link", "imdb_score"]


def top_grossing_movies(movies: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` distinct (title, year, gross, link) tuples with the highest gross.

    Gross alone ranks; budget is not subtracted. Only four columns are read.
    """
    check_n(n)
    tuples = distinct_values(movies, TOP_GROSSING_COLUMNS)
    return top_k(tuples, total_ordering(TOP_GROSSING_COLUMNS, [("gross", "desc")]), n)


TOP_GROSSING_MOVIES_SQL = """
SELECT DISTINCT movie_title, title_year, gross, movie_imdb_link FROM movie_metadata
ORDER BY gross DESC NULLS LAST, movie_title ASC NULLS FIRST, title_year ASC NULLS FIRST,
         movie_imdb_link ASC NULLS FIRST
LIMIT {n}
"""


def most_voted_movies(movies: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` distinct movie tuples with the most user votes (votes, not score)."""
    check_n(n)
    tuples = distinct_values(movies, MOST_VOTED_COLUMNS)
    return top_k(tuples, total_ordering(MOST_VOTED_COLUMNS, [("num_voted_users", "desc")]), n)


MOST_VOTED_MOVIES_SQL = """
SELECT DISTINCT movie_title, title_year, num_voted_users, imdb_score, gross, movie_imdb_link
FROM movie_metadata
ORDER BY num_voted_users DESC NULLS LAST, movie_title ASC NULLS FIRST, title_year ASC NULLS FIRST,
         imdb_score ASC NULLS FIRST, gross ASC NULLS FIRST, movie_imdb_link ASC NULLS FIRST
LIMIT {n}
"""


def director_totals(movies: DataFrame) -> DataFrame:
    """Per director (null names one group): total gross and titled-row count.

    gross_total is null when every gross of the group is null.
    """
    return totals_by_director(dedup_rows(movies))


def totals_by_director(rows: DataFrame) -> DataFrame:
    """The director totals of movie rows that are distinct already."""
    return group_totals(rows, "director_name", "gross", "movie_title", "gross_total", "qtd_movie")


DIRECTOR_TOTALS_SQL = """
SELECT director_name, CAST(sum(gross) AS BIGINT) AS gross_total, count(movie_title) AS qtd_movie
FROM (SELECT DISTINCT * FROM movie_metadata)
GROUP BY director_name
"""


def top_directors(movies: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` directors with the highest total gross, nulls last."""
    check_n(n)
    return top_k(director_totals(movies), ordering([("gross_total", "desc"), ("director_name", "asc")]), n)


TOP_DIRECTORS_SQL = DIRECTOR_TOTALS_SQL + """
ORDER BY gross_total DESC NULLS LAST, director_name ASC NULLS FIRST
LIMIT {n}
"""


def actor_totals(movies: DataFrame) -> DataFrame:
    """Per actor name (null one group): credited gross and credits with a name.

    Each distinct row credits its whole gross (null read as 0) to each of its
    three slots; the null group's qtd_movies is 0.
    """
    return totals_by_actor(dedup_rows(movies))


def totals_by_actor(rows: DataFrame) -> DataFrame:
    """The actor totals of movie rows that are distinct already."""
    return group_totals(actor_credits(rows), "actor_name", "gross", "actor_name", "gross", "qtd_movies")


ACTOR_TOTALS_SQL = """
SELECT actor_name, CAST(sum(g) AS BIGINT) AS gross, count(actor_name) AS qtd_movies
FROM (SELECT unnest([actor_1_name, actor_2_name, actor_3_name]) AS actor_name,
             coalesce(gross, 0) AS g
      FROM (SELECT DISTINCT * FROM movie_metadata))
GROUP BY actor_name
"""


def top_actors(movies: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` actors with the highest gross credited over all their movies."""
    check_n(n)
    return top_k(actor_totals(movies), ordering([("gross", "desc"), ("actor_name", "asc")]), n)


TOP_ACTORS_SQL = ACTOR_TOTALS_SQL + """
ORDER BY gross DESC NULLS LAST, actor_name ASC NULLS FIRST
LIMIT {n}
"""


def top_actors_for_director(movies: DataFrame, director: str, n: int = 10) -> DataFrame:
    """The ``n`` actors with the highest gross over one director's movies.

    The director must match exactly. The equality is pushed below the dedup
    to the scan, so only that director's rows are shuffled.
    """
    check_n(n)
    rows = filter_by_director(dedup_rows(movies), director)
    credits = actor_credits(rows)
    totals = group_totals(credits, "actor_name", "gross", "actor_name", "gross", "qtd_movies")
    return top_k(totals, ordering([("gross", "desc"), ("actor_name", "asc")]), n)


TOP_ACTORS_FOR_DIRECTOR_SQL = """
SELECT actor_name, CAST(sum(g) AS BIGINT) AS gross, count(actor_name) AS qtd_movies
FROM (SELECT unnest([actor_1_name, actor_2_name, actor_3_name]) AS actor_name,
             coalesce(gross, 0) AS g
      FROM (SELECT DISTINCT * FROM movie_metadata)
      WHERE director_name = {director})
GROUP BY actor_name
ORDER BY gross DESC NULLS LAST, actor_name ASC NULLS FIRST
LIMIT {n}
"""


def movies_matching_genre(movies: DataFrame, genre: str) -> DataFrame:
    """Every distinct movie row whose genres contain ``genre``, six columns.

    No further dedup after the projection: two versions of one movie that
    differ only in other columns both appear.
    """
    rows = filter_by_genre(dedup_rows(movies), genre)
    return rows.select(*GENRE_SEARCH_COLUMNS)


MOVIES_MATCHING_GENRE_SQL = """
SELECT movie_title, title_year, gross, genres, movie_imdb_link, imdb_score
FROM (SELECT DISTINCT * FROM movie_metadata)
WHERE contains(genres, {genre})
"""


def movies_by_genre(movies: DataFrame, genre: str, n: int = 20) -> DataFrame:
    """The first ``n`` (20) matching movies ordered by all six columns."""
    check_n(n)
    return top_k(movies_matching_genre(movies, genre), total_ordering(GENRE_SEARCH_COLUMNS, []), n)


MOVIES_BY_GENRE_SQL = MOVIES_MATCHING_GENRE_SQL + """
ORDER BY movie_title ASC NULLS FIRST, title_year ASC NULLS FIRST, gross ASC NULLS FIRST,
         genres ASC NULLS FIRST, movie_imdb_link ASC NULLS FIRST, imdb_score ASC NULLS FIRST
LIMIT {n}
"""


def director_filmography(movies: DataFrame, director: str) -> DataFrame:
    """Every distinct movie row of one exactly named director, six columns."""
    rows = filter_by_director(dedup_rows(movies), director)
    return rows.select(*GENRE_SEARCH_COLUMNS)


DIRECTOR_FILMOGRAPHY_SQL = """
SELECT movie_title, title_year, gross, genres, movie_imdb_link, imdb_score
FROM (SELECT DISTINCT * FROM movie_metadata)
WHERE director_name = {director}
"""


def genre_list(movies: DataFrame) -> DataFrame:
    """Every distinct single genre, sorted by code point.

    Tokens are de-duplicated map-side right after the split, so only the
    small vocabulary of genres is shuffled and sorted.
    """
    return sort_rows(explode_genres(movies).distinct(), [F.col("genre").asc()])


GENRE_LIST_SQL = """
SELECT DISTINCT genre
FROM (SELECT unnest(string_split(rtrim(genres, '|'), '|')) AS genre
      FROM movie_metadata WHERE genres = '' OR rtrim(genres, '|') <> '')
ORDER BY genre
"""

EXPLODE_GENRES_SQL = """
SELECT movie_imdb_link, movie_title, unnest(string_split(rtrim(genres, '|'), '|')) AS genre
FROM movie_metadata WHERE genres = '' OR rtrim(genres, '|') <> ''
"""


def actor_credit_rows(movies: DataFrame) -> DataFrame:
    """Three credit rows per distinct movie row: link, title, slot, name, gross."""
    return actor_credits(dedup_rows(movies), keep=["movie_imdb_link", "movie_title"]).select(
        "movie_imdb_link", "movie_title", F.col("slot").cast("int").alias("slot"), "actor_name", "gross"
    )


ACTOR_CREDITS_SQL = """
WITH d AS (SELECT DISTINCT * FROM movie_metadata)
SELECT movie_imdb_link, movie_title, 1 AS slot, actor_1_name AS actor_name, coalesce(gross, 0) AS gross FROM d
UNION ALL
SELECT movie_imdb_link, movie_title, 2 AS slot, actor_2_name AS actor_name, coalesce(gross, 0) AS gross FROM d
UNION ALL
SELECT movie_imdb_link, movie_title, 3 AS slot, actor_3_name AS actor_name, coalesce(gross, 0) AS gross FROM d
"""

DEDUP_MOVIES_SQL = "SELECT DISTINCT * FROM movie_metadata"
