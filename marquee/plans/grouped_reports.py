"""Reports for every director, genre or year at once.

The single-director and single-genre reports answer one question per run; a
data team usually wants them for all groups at once. Each of these reports is
one aggregation followed, for the rankings, by a per-group ``row_number``
limit that Spark pre-applies before the shuffle (``WindowGroupLimit``), so a
group holding a large share of the rows never ships all of them to one task.

Genre tokens follow the genre list's split rules; a token repeated within one
row counts once for that row. Beside each report is a DuckDB statement over a
view named ``movie_metadata`` stating the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.splitting import genre_tokens
from marquee.operators.movies import actor_credits, explode_genres
from marquee.operators.relational import check_n, dedup_rows, group_totals, ordering, top_k_per_group

# DuckDB: every distinct movie row once per distinct genre token of its list.
_GENRE_ROWS_SQL = """
SELECT m.*, unnest(list_distinct(string_split(rtrim(m.genres, '|'), '|'))) AS genre
FROM (SELECT DISTINCT * FROM movie_metadata) m
WHERE m.genres = '' OR rtrim(m.genres, '|') <> ''
"""
# DuckDB: distinct movie rows numbered once, so self-joins see one numbering.
_NUMBERED_ROWS_CTE = """
d AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM (SELECT DISTINCT * FROM movie_metadata))
"""


def director_actor_totals(movies: DataFrame) -> DataFrame:
    """Gross credited and credit count per (director, actor), null directors left out."""
    rows = dedup_rows(movies).where(F.col("director_name").isNotNull())
    credits = actor_credits(rows, keep=["director_name"])
    return group_totals(
        credits, ["director_name", "actor_name"], "gross", "actor_name", "gross", "qtd_movies"
    )


DIRECTOR_ACTOR_TOTALS_SQL = """
SELECT director_name, actor_name, CAST(sum(g) AS BIGINT) AS gross, count(actor_name) AS qtd_movies
FROM (SELECT director_name, unnest([actor_1_name, actor_2_name, actor_3_name]) AS actor_name,
             coalesce(gross, 0) AS g
      FROM (SELECT DISTINCT * FROM movie_metadata) WHERE director_name IS NOT NULL)
GROUP BY director_name, actor_name
"""


def top_actors_per_director(movies: DataFrame, n: int = 10) -> DataFrame:
    """For every director, the ``n`` actors with the highest credited gross."""
    check_n(n)
    ranked = top_k_per_group(
        director_actor_totals(movies),
        "director_name",
        ordering([("gross", "desc"), ("actor_name", "asc")]),
        n,
    )
    return ranked.select("director_name", "rank", "actor_name", "gross", "qtd_movies")


TOP_ACTORS_PER_DIRECTOR_SQL = f"""
SELECT director_name, CAST(rank AS INTEGER) AS rank, actor_name, gross, qtd_movies FROM (
  SELECT *, row_number() OVER (PARTITION BY director_name
                               ORDER BY gross DESC NULLS LAST, actor_name ASC NULLS FIRST) AS rank
  FROM ({DIRECTOR_ACTOR_TOTALS_SQL}))
WHERE rank <= {{n}}
"""


def _rows_with_genres(movies: DataFrame, keep: list[str]) -> DataFrame:
    """Distinct movie rows, one row per distinct genre token of each."""
    return explode_genres(dedup_rows(movies), keep=keep, distinct_per_row=True)


def genre_totals(movies: DataFrame) -> DataFrame:
    """Per genre: distinct movie rows holding it, their total gross and mean score."""
    rows = _rows_with_genres(movies, ["gross", "imdb_score"])
    return rows.groupBy("genre").agg(
        F.count(F.lit(1)).alias("movies"),
        F.sum("gross").alias("gross_total"),
        F.avg(F.col("imdb_score").cast("double")).alias("mean_score"),
    )


GENRE_TOTALS_SQL = f"""
SELECT m.genre, count(*) AS movies, CAST(sum(m.gross) AS BIGINT) AS gross_total,
       avg(CAST(m.imdb_score AS DOUBLE)) AS mean_score
FROM ({_GENRE_ROWS_SQL}) m
GROUP BY m.genre
"""


def top_directors_by_genre(movies: DataFrame, n: int = 10) -> DataFrame:
    """For every genre, the ``n`` directors with the highest total gross in it."""
    check_n(n)
    rows = _rows_with_genres(movies, ["director_name", "gross", "movie_title"])
    totals = group_totals(rows, ["genre", "director_name"], "gross", "movie_title", "gross_total", "qtd_movie")
    ranked = top_k_per_group(
        totals, "genre", ordering([("gross_total", "desc"), ("director_name", "asc")]), n
    )
    return ranked.select("genre", "rank", "director_name", "gross_total", "qtd_movie")


TOP_DIRECTORS_BY_GENRE_SQL = f"""
SELECT genre, CAST(rank AS INTEGER) AS rank, director_name, gross_total, qtd_movie FROM (
  SELECT *, row_number() OVER (PARTITION BY genre
                               ORDER BY gross_total DESC NULLS LAST, director_name ASC NULLS FIRST) AS rank
  FROM (SELECT m.genre, m.director_name, CAST(sum(m.gross) AS BIGINT) AS gross_total,
               count(m.movie_title) AS qtd_movie
        FROM ({_GENRE_ROWS_SQL}) m
        GROUP BY m.genre, m.director_name))
WHERE rank <= {{n}}
"""


def top_actors_by_genre(movies: DataFrame, n: int = 10) -> DataFrame:
    """For every genre, the ``n`` actors with the highest gross credited in it."""
    check_n(n)
    rows = _rows_with_genres(movies, ["actor_1_name", "actor_2_name", "actor_3_name", "gross"])
    credits = actor_credits(rows, keep=["genre"])
    totals = group_totals(credits, ["genre", "actor_name"], "gross", "actor_name", "gross", "qtd_movies")
    ranked = top_k_per_group(totals, "genre", ordering([("gross", "desc"), ("actor_name", "asc")]), n)
    return ranked.select("genre", "rank", "actor_name", "gross", "qtd_movies")


TOP_ACTORS_BY_GENRE_SQL = f"""
SELECT genre, CAST(rank AS INTEGER) AS rank, actor_name, gross, qtd_movies FROM (
  SELECT *, row_number() OVER (PARTITION BY genre
                               ORDER BY gross DESC NULLS LAST, actor_name ASC NULLS FIRST) AS rank
  FROM (SELECT genre, actor_name, CAST(sum(g) AS BIGINT) AS gross, count(actor_name) AS qtd_movies
        FROM (SELECT m.genre, unnest([m.actor_1_name, m.actor_2_name, m.actor_3_name]) AS actor_name,
                     coalesce(m.gross, 0) AS g
              FROM ({_GENRE_ROWS_SQL}) m)
        GROUP BY genre, actor_name))
WHERE rank <= {{n}}
"""


def top_movies_per_year(movies: DataFrame, n: int = 10) -> DataFrame:
    """For every release year (null one group), the ``n`` highest-grossing movies."""
    check_n(n)
    tuples = movies.select("movie_title", "title_year", "gross", "movie_imdb_link").distinct()
    ranked = top_k_per_group(
        tuples,
        "title_year",
        ordering([("gross", "desc"), ("movie_title", "asc"), ("movie_imdb_link", "asc")]),
        n,
    )
    return ranked.select("title_year", "rank", "movie_title", "gross", "movie_imdb_link")


TOP_MOVIES_PER_YEAR_SQL = """
SELECT title_year, CAST(rank AS INTEGER) AS rank, movie_title, gross, movie_imdb_link FROM (
  SELECT *, row_number() OVER (PARTITION BY title_year
                               ORDER BY gross DESC NULLS LAST, movie_title ASC NULLS FIRST,
                                        movie_imdb_link ASC NULLS FIRST) AS rank
  FROM (SELECT DISTINCT movie_title, title_year, gross, movie_imdb_link FROM movie_metadata))
WHERE rank <= {n}
"""


def yearly_gross_totals(movies: DataFrame) -> DataFrame:
    """Per release year: distinct rows, rows with gross, total gross and votes."""
    return (
        dedup_rows(movies)
        .groupBy("title_year")
        .agg(
            F.count(F.lit(1)).alias("movies"),
            F.count("gross").alias("movies_with_gross"),
            F.sum("gross").alias("gross_total"),
            F.sum("num_voted_users").alias("votes_total"),
        )
    )


YEARLY_GROSS_TOTALS_SQL = """
SELECT title_year, count(*) AS movies, count(gross) AS movies_with_gross,
       CAST(sum(gross) AS BIGINT) AS gross_total, CAST(sum(num_voted_users) AS BIGINT) AS votes_total
FROM (SELECT DISTINCT * FROM movie_metadata)
GROUP BY title_year
"""


def most_voted_by_genre(movies: DataFrame, n: int = 10) -> DataFrame:
    """For every genre, the ``n`` distinct movie tuples with the most votes."""
    check_n(n)
    cols = ["movie_title", "title_year", "num_voted_users", "movie_imdb_link"]
    tuples = _rows_with_genres(movies, cols).distinct()
    ranked = top_k_per_group(
        tuples,
        "genre",
        ordering(
            [("num_voted_users", "desc"), ("movie_title", "asc"), ("title_year", "asc"), ("movie_imdb_link", "asc")]
        ),
        n,
    )
    return ranked.select("genre", "rank", *cols)


MOST_VOTED_BY_GENRE_SQL = f"""
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_title, title_year, num_voted_users, movie_imdb_link FROM (
  SELECT *, row_number() OVER (PARTITION BY genre
                               ORDER BY num_voted_users DESC NULLS LAST, movie_title ASC NULLS FIRST,
                                        title_year ASC NULLS FIRST, movie_imdb_link ASC NULLS FIRST) AS rank
  FROM (SELECT DISTINCT m.genre, m.movie_title, m.title_year, m.num_voted_users, m.movie_imdb_link
        FROM ({_GENRE_ROWS_SQL}) m))
WHERE rank <= {{n}}
"""


def ordered_pairs(values: Column) -> Column:
    """Array of ``(a, b)`` structs for every pair of a sorted, distinct array, a < b."""
    return F.flatten(
        F.transform(
            values,
            lambda a, i: F.transform(
                F.filter(values, lambda b, j: j > i),
                lambda b: F.struct(a.alias("a"), b.alias("b")),
            ),
        )
    )


def genre_pair_counts(movies: DataFrame) -> DataFrame:
    """Distinct movie rows carrying each unordered pair of different genres.

    Pairs are formed inside each row from its own few tokens; empty tokens are
    ignored and repeated ones count once.
    """
    tokens = F.array_sort(F.array_distinct(F.filter(genre_tokens("genres"), lambda t: t != F.lit(""))))
    pairs = dedup_rows(movies).select(F.explode(ordered_pairs(tokens)).alias("p"))
    return pairs.groupBy(F.col("p.a").alias("genre_a"), F.col("p.b").alias("genre_b")).agg(
        F.count(F.lit(1)).alias("movies")
    )


GENRE_PAIR_COUNTS_SQL = f"""
WITH {_NUMBERED_ROWS_CTE},
t AS (SELECT DISTINCT rid, unnest(string_split(genres, '|')) AS genre FROM d),
t2 AS (SELECT * FROM t WHERE genre <> '')
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movies
FROM t2 a JOIN t2 b ON a.rid = b.rid AND a.genre < b.genre
GROUP BY a.genre, b.genre
"""


def actor_pair_collaborations(movies: DataFrame) -> DataFrame:
    """Per unordered pair of different actors sharing a distinct movie row:
    how many rows they share and the gross of those rows (null read as 0)."""
    names = F.array_sort(
        F.array_distinct(
            F.filter(F.array("actor_1_name", "actor_2_name", "actor_3_name"), lambda x: x.isNotNull())
        )
    )
    pairs = dedup_rows(movies).select(
        F.explode(ordered_pairs(names)).alias("p"), F.coalesce("gross", F.lit(0).cast("bigint")).alias("g")
    )
    return pairs.groupBy(F.col("p.a").alias("actor_a"), F.col("p.b").alias("actor_b")).agg(
        F.count(F.lit(1)).alias("movies"), F.sum("g").alias("gross_total")
    )


ACTOR_PAIR_COLLABORATIONS_SQL = f"""
WITH {_NUMBERED_ROWS_CTE},
c AS (SELECT DISTINCT rid, coalesce(gross, 0) AS g,
             unnest([actor_1_name, actor_2_name, actor_3_name]) AS name
      FROM d),
     n AS (SELECT * FROM c WHERE name IS NOT NULL)
SELECT a.name AS actor_a, b.name AS actor_b, count(*) AS movies, CAST(sum(a.g) AS BIGINT) AS gross_total
FROM n a JOIN n b ON a.rid = b.rid AND a.name < b.name
GROUP BY a.name, b.name
"""


#: The columns of the subtotals, in the order in which ``grouped_by`` names them.
ROLLUP = ["title_year", "country", "content_rating"]


def gross_rollup(movies: DataFrame) -> DataFrame:
    """Distinct movie rows and their gross by year, country and rating, with subtotals
    for every combination of the three and the grand total.

    ``grouped_by`` names the columns that a row is grouped by, so a subtotal and a group
    of unknown year, country or rating stay apart. The rows are summed once for the finest
    groups, and only those sums are added up eight times. An empty table has no rows.
    """
    finest = dedup_rows(movies).groupBy(*ROLLUP).agg(F.count(F.lit(1)).alias("n"), F.sum("gross").alias("g"))
    named = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in ROLLUP])
    totals = finest.cube(*ROLLUP).agg(named.alias("grouped_by"), F.sum("n").alias("movies"), F.sum("g").alias("gross_total"))
    return totals.where("movies IS NOT NULL").select("grouped_by", *ROLLUP, "movies", "gross_total")


GROSS_ROLLUP_SQL = """
SELECT concat_ws(',', CASE WHEN grouping(title_year) = 0 THEN 'title_year' END, CASE WHEN grouping(country) = 0 THEN 'country' END,
        CASE WHEN grouping(content_rating) = 0 THEN 'content_rating' END) AS grouped_by,
    title_year, country, content_rating, count(*) AS movies, sum(gross)::BIGINT AS gross_total
FROM (SELECT DISTINCT * FROM movie_metadata) GROUP BY CUBE (title_year, country, content_rating) HAVING count(*) > 0
"""
