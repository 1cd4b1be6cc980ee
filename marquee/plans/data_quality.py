"""Data-quality reports: exact copies, conflicting versions, JSON rendering.

The movie file has no key; ``movie_imdb_link`` names a movie. These reports
show how the rows of one movie relate: exact copies (removed by the reports'
full-row dedup) and versions that disagree in some column (kept as separate
rows by the reports).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.movies import actor_credits, explode_genres
from marquee.operators.relational import dedup_rows
from marquee.schemas import MOVIE_COLUMNS, MOVIE_FIELDS
from marquee.sources.sinks import to_json_rows


def movie_link_duplicates(movies: DataFrame) -> DataFrame:
    """Per link (null one group) seen more than once: rows and distinct rows."""
    versions = movies.groupBy(*movies.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_link = versions.groupBy("movie_imdb_link").agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows")
    )
    return per_link.where(F.col("n_rows") > 1)


MOVIE_LINK_DUPLICATES_SQL = """
SELECT movie_imdb_link, sum(copies)::BIGINT AS n_rows, count(*) AS n_distinct_rows
FROM (SELECT *, count(*) AS copies FROM movie_metadata GROUP BY ALL)
GROUP BY movie_imdb_link
HAVING sum(copies) > 1
"""


def _differs(column: str):
    """True when a group's values of ``column`` are not all equal, null equal to null."""
    some_null = F.count(F.lit(1)) > F.count(column)
    some_value = F.count(column) > 0
    return (F.min(column) != F.max(column)) | (some_null & some_value)


def conflicting_movie_versions(movies: DataFrame) -> DataFrame:
    """For links whose rows disagree: the number of versions and, in column
    order, the columns whose values differ.

    Links with a single row are left out by the link column alone, so few rows
    reach the dedup over all columns and the exact per-column comparison (min,
    max and null counts, text compared exactly).
    """
    columns = [c for c in MOVIE_COLUMNS if c in movies.columns]
    linked = movies.where(F.col("movie_imdb_link").isNotNull())
    several = linked.groupBy("movie_imdb_link").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("movie_imdb_link")
    per_link = (
        dedup_rows(linked.join(several, "movie_imdb_link", "left_semi"))
        .groupBy("movie_imdb_link")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            *[_differs(c).alias(f"d_{i}") for i, c in enumerate(columns)],
        )
        .where("versions > 1")
    )
    flags = F.array(*[F.when(F.col(f"d_{i}"), F.lit(c)) for i, c in enumerate(columns)])
    return per_link.select(
        "movie_imdb_link", "versions", F.filter(flags, lambda x: x.isNotNull()).alias("columns_differing")
    )


def client_id_conflicts(clients: DataFrame) -> DataFrame:
    """Client ids whose rows disagree on city, sex or age: rows and versions."""
    triples = (
        clients.where(F.col("idcli").isNotNull())
        .groupBy("idcli", "cidade", "sexo", "idade")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    per_id = triples.groupBy("idcli").agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")
    )
    return per_id.where(F.col("n_versions") > 1)


CLIENT_ID_CONFLICTS_SQL = """
SELECT idcli, sum(copies)::BIGINT AS n_rows, count(*) AS n_versions
FROM (SELECT idcli, cidade, sexo, idade, count(*) AS copies FROM client_registry
      WHERE idcli IS NOT NULL GROUP BY ALL)
GROUP BY idcli
HAVING count(*) > 1
"""


def movie_json_rows(movies: DataFrame) -> DataFrame:
    """Each distinct movie row as one JSON object, null fields left out."""
    return to_json_rows(dedup_rows(movies))


def _json_piece_sql(column: str, data_type: T.DataType) -> str:
    # 32-bit floats are written as text in their shortest form (7.9, 2.0).
    value = f"CAST({column} AS VARCHAR)" if isinstance(data_type, T.FloatType) else f"to_json({column})"
    return f"CASE WHEN {column} IS NOT NULL THEN '\"{column}\":' || {value} END"


MOVIE_JSON_ROWS_SQL = f"""
SELECT '{{' || array_to_string(
         list_filter([{", ".join(_json_piece_sql(c, t) for c, t in MOVIE_FIELDS)}], lambda x: x IS NOT NULL),
         ',') || '}}' AS json
FROM (SELECT DISTINCT * FROM movie_metadata)
"""


def _differs_sql(column: str) -> str:
    return (
        f"CASE WHEN count(DISTINCT {column}) + max(CASE WHEN {column} IS NULL THEN 1 ELSE 0 END) > 1 "
        f"THEN '{column}' END"
    )


CONFLICTING_MOVIE_VERSIONS_SQL = f"""
SELECT movie_imdb_link, count(*) AS versions,
       list_filter([{", ".join(_differs_sql(c) for c in MOVIE_COLUMNS)}], lambda x: x IS NOT NULL) AS columns_differing
FROM (SELECT DISTINCT * FROM movie_metadata WHERE movie_imdb_link IS NOT NULL)
GROUP BY movie_imdb_link
HAVING count(*) > 1
"""


def _name_key(col: str) -> Column:
    """A name with surrounding spaces removed and letters lower-cased."""
    return F.lower(F.trim(F.col(col), F.lit(" ")))


def _variants(spellings: DataFrame, value: str, key: str, weight: str) -> DataFrame:
    """Rows of ``spellings`` (value, weight) whose key has several spellings.

    Spellings per key are counted by a grouped count joined back, so no key's
    spellings are gathered into one list.
    """
    keyed = spellings.withColumn(key, _name_key(value))
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("spellings"))
    return (
        keyed.join(counts.where(F.col("spellings") > 1), key)
        .select(key, value, weight, "spellings")
    )


def actor_name_variants(movies: DataFrame) -> DataFrame:
    """Actor names that become equal once surrounding spaces are removed and
    letters lower-cased, one row per spelling with its credit count over the
    distinct movie rows."""
    credits = actor_credits(dedup_rows(movies)).where(F.col("actor_name").isNotNull())
    spellings = credits.groupBy("actor_name").agg(F.count(F.lit(1)).alias("credits"))
    return _variants(spellings, "actor_name", "name_key", "credits")


ACTOR_NAME_VARIANTS_SQL = """
WITH c AS (SELECT unnest([actor_1_name, actor_2_name, actor_3_name]) AS actor_name
           FROM (SELECT DISTINCT * FROM movie_metadata)),
s AS (SELECT actor_name, count(*) AS credits FROM c WHERE actor_name IS NOT NULL GROUP BY actor_name),
k AS (SELECT lower(trim(actor_name, ' ')) AS name_key, actor_name, credits FROM s)
SELECT name_key, actor_name, credits, count(*) OVER (PARTITION BY name_key) AS spellings FROM k
QUALIFY count(*) OVER (PARTITION BY name_key) > 1
"""


def genre_token_variants(movies: DataFrame) -> DataFrame:
    """Genre tokens that become equal once surrounding spaces are removed and
    letters lower-cased, one row per spelling with the number of distinct
    movie rows holding it."""
    tokens = explode_genres(dedup_rows(movies), distinct_per_row=True)
    spellings = tokens.groupBy("genre").agg(F.count(F.lit(1)).alias("movies"))
    return _variants(spellings, "genre", "genre_key", "movies")


GENRE_TOKEN_VARIANTS_SQL = """
WITH t AS (SELECT DISTINCT m.rid, m.genre FROM (
             SELECT row_number() OVER () AS rid,
                    unnest(list_distinct(string_split(rtrim(genres, '|'), '|'))) AS genre
             FROM (SELECT DISTINCT * FROM movie_metadata)
             WHERE genres = '' OR rtrim(genres, '|') <> '') m),
s AS (SELECT genre, count(*) AS movies FROM t GROUP BY genre),
k AS (SELECT lower(trim(genre, ' ')) AS genre_key, genre, movies FROM s)
SELECT genre_key, genre, movies, count(*) OVER (PARTITION BY genre_key) AS spellings FROM k
QUALIFY count(*) OVER (PARTITION BY genre_key) > 1
"""

# Ages outside this range are not plausible for a client.
MAX_AGE = 120


def client_age_quality(clients: DataFrame) -> DataFrame:
    """Each client row's age text read as a number where it can be, with the
    issue found: 'ok', 'missing', 'padded' (spaces or leading zeros around a
    valid age), 'out_of_range' (a whole number outside 0 to 120) or
    'not_a_number'."""
    text = F.col("idade")
    trimmed = F.trim(text, F.lit(" "))
    whole = trimmed.rlike(r"^-?[0-9]+\z")
    number = F.when(whole, trimmed.try_cast("bigint"))
    in_range = number.between(0, MAX_AGE)
    canonical = F.when(in_range, number.cast("string"))
    issue = (
        F.when(text.isNull(), F.lit("missing"))
        .when(~whole, F.lit("not_a_number"))
        .when(~F.coalesce(in_range, F.lit(False)), F.lit("out_of_range"))
        .when(text != canonical, F.lit("padded"))
        .otherwise(F.lit("ok"))
    )
    return clients.select(
        "idcli", "idade", F.when(in_range, number.cast("int")).alias("age"), issue.alias("issue")
    )


CLIENT_AGE_QUALITY_SQL = f"""
WITH c AS (SELECT idcli, idade, trim(idade, ' ') AS t FROM client_registry),
n AS (SELECT *, regexp_full_match(t, '-?[0-9]+') AS whole,
             CASE WHEN regexp_full_match(t, '-?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS num FROM c)
SELECT idcli, idade,
       CASE WHEN num BETWEEN 0 AND {MAX_AGE} THEN CAST(num AS INTEGER) END AS age,
       CASE WHEN idade IS NULL THEN 'missing'
            WHEN NOT whole THEN 'not_a_number'
            WHEN NOT coalesce(num BETWEEN 0 AND {MAX_AGE}, false) THEN 'out_of_range'
            WHEN idade <> CAST(num AS VARCHAR) THEN 'padded'
            ELSE 'ok' END AS issue
FROM n
"""


def actor_totals_by_name_key(movies: DataFrame) -> DataFrame:
    """Actor totals with spelling variants counted together.

    Names are keyed with surrounding spaces removed and letters lower-cased;
    null names form one group. Per key: the spelling with the most credits
    (ties: the smallest) as actor_name, the credited gross (null read as 0),
    the credits with a name, and the number of spellings.
    """
    credits = actor_credits(dedup_rows(movies))
    spellings = credits.groupBy("actor_name").agg(
        F.sum("gross").alias("gross"), F.count("actor_name").alias("credits")
    )
    keyed = spellings.withColumn("name_key", _name_key("actor_name"))
    return keyed.groupBy("name_key").agg(
        F.min_by("actor_name", F.struct(-F.col("credits"), F.col("actor_name"))).alias("actor_name"),
        F.sum("gross").alias("gross"),
        F.sum("credits").alias("qtd_movies"),
        F.count("actor_name").alias("spellings"),
    )


ACTOR_TOTALS_BY_NAME_KEY_SQL = """
WITH c AS (SELECT unnest([actor_1_name, actor_2_name, actor_3_name]) AS actor_name, coalesce(gross, 0) AS g
           FROM (SELECT DISTINCT * FROM movie_metadata)),
s AS (SELECT actor_name, sum(g) AS gross, count(actor_name) AS credits FROM c GROUP BY actor_name)
SELECT lower(trim(actor_name, ' ')) AS name_key,
       arg_min(actor_name, struct_pack(a := -credits, b := actor_name)) AS actor_name,
       CAST(sum(gross) AS BIGINT) AS gross, CAST(sum(credits) AS BIGINT) AS qtd_movies,
       count(actor_name) AS spellings
FROM s GROUP BY lower(trim(actor_name, ' '))
"""
