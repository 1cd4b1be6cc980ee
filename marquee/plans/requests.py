"""Report requests: validation, summaries, and answering many requests at once.

A request names a job and carries a body in ``key = value`` form. The body
splits at its first ``=``; key and value are trimmed of spaces and one pair of
enclosing double quotes is removed from the value. Each job requires one key
(case-sensitive) and, for the ranked reports, a row count of digits only that
fits a 32-bit integer. Retries are exact copies of a request, so each
``request_id`` is handled once.

Answering works on all requests together: requests that ask the same question
share one computation, and results reach each request through equi-joins, so
nothing loops over requests on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.movies import actor_credits, explode_genres
from marquee.operators.relational import (
    GROUP_TOP_K_IN_MEMORY,
    dedup_rows,
    distinct_values,
    group_totals,
    join_hot_keys,
    ordering,
    rank_rows,
    top_k_per_group,
    top_k_ranked,
    total_ordering,
)
from marquee.operators.running import as_of_join
from marquee.plans import movie_reports as mr
from marquee.plans.movie_reports import GENRE_SEARCH_COLUMNS
from marquee.schemas import ACTOR_COLUMNS
from marquee.session import saved
from marquee.sources.sinks import query_view

# The jobs that take a row count under the key "top".
TOP_N_JOBS = ["top_grossing_movies", "most_voted_movies", "top_directors", "top_actors"]

# The key each job requires in its request body.
REQUIRED_KEY = {
    "top_grossing_movies": "top",
    "most_voted_movies": "top",
    "top_directors": "top",
    "top_actors": "top",
    "top_actors_for_director": "params",
    "movies_by_genre": "genero",
    "genre_list": "param",
    "export_client_cities": "idCliente",
}

MAX_INT = 2147483647


def _required_key(job: Column) -> Column:
    expr = None
    for name, key in REQUIRED_KEY.items():
        expr = F.when(job == F.lit(name), F.lit(key)) if expr is None else expr.when(job == F.lit(name), F.lit(key))
    return expr


def _count_value(text: Column) -> Column:
    """The row count of a text of digits only, null unless it fits a 32-bit int."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("int"))


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct request_id: job_name, valid, reason and the typed
    parameters (top_n, director, genre) of valid requests.

    Retries are exact copies, so deduplicating on request_id alone is exact
    and shuffles only the id.
    """
    return validation_columns(requests.dropDuplicates(["request_id"]))


def validation_columns(requests: DataFrame) -> DataFrame:
    """Validate each request row as it is (a projection, no dedup), so it
    serves batch tables and streams alike."""
    r = requests.select("request_id", "job_name", "body")
    eq = F.instr("body", "=")
    key = F.trim(F.substring_index("body", "=", 1), F.lit(" "))
    r = r.withColumn("has_eq", eq > 0).withColumn("key", key).withColumn(
        "raw_value", F.trim(F.expr("substr(body, instr(body, '=') + 1)"), F.lit(" "))
    )
    quoted = (
        F.col("raw_value").startswith(F.lit('"'))
        & F.col("raw_value").endswith(F.lit('"'))
        & (F.length("raw_value") >= 2)
    )
    r = r.withColumn(
        "value", F.when(quoted, F.expr("substr(raw_value, 2, length(raw_value) - 2)")).otherwise(F.col("raw_value"))
    )
    job = F.col("job_name")
    value = F.col("value")
    has_semicolon = F.instr(value, ";") > 0
    director = F.substring_index(value, ";", 1)
    rest = F.expr("substr(value, instr(value, ';') + 1)")
    top_count = _count_value(value)
    params_count = _count_value(rest)
    is_top_job = job.isin(TOP_N_JOBS)
    is_params = job == F.lit("top_actors_for_director")
    missing = (
        F.col("body").isNull()
        | ~F.coalesce(F.col("has_eq"), F.lit(False))
        | ~F.coalesce(F.col("key") == _required_key(job), F.lit(False))
    )
    reason = (
        F.when(missing, F.lit("missing_param"))
        .when(is_top_job & top_count.isNull(), F.lit("bad_number"))
        .when(is_params & ~has_semicolon, F.lit("bad_params"))
        .when(is_params & params_count.isNull(), F.lit("bad_number"))
    )
    r = r.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    valid = F.col("valid")
    return r.select(
        "request_id",
        "job_name",
        "valid",
        "reason",
        F.when(valid & is_top_job, top_count).when(valid & is_params, params_count).alias("top_n"),
        F.when(valid & is_params, director).alias("director"),
        F.when(valid & (job == F.lit("movies_by_genre")), value).alias("genre"),
    )


def request_validation_summary(requests: DataFrame) -> DataFrame:
    """Distinct requests per job and outcome (reason null for valid ones)."""
    return (
        validate_requests(requests)
        .groupBy("job_name", "reason")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


# Length of the text pieces that index genre-list texts for substring search.
GRAM = 3


def genre_matches(genre_lists: DataFrame, genres: DataFrame) -> DataFrame:
    """Pairs (genres, genre) where the list text contains the searched text.

    A substring test is not an equi-join, so it is made one exactly: every
    distinct list text is cut into its pieces of 1 to ``GRAM`` characters, and
    each searched text is keyed by its first ``GRAM`` characters (or by itself
    when shorter; the empty text by the empty piece every list carries). A
    list containing a search contains its key, so joining pieces to keys on
    equality finds every match; ``contains`` then confirms the candidates.
    Work grows with the total length of the distinct list texts, never with
    lists times searches.
    """
    text = F.col("genres")
    keys = genres.select(
        "genre",
        F.when(F.length("genre") <= F.lit(GRAM), F.col("genre"))
        .otherwise(F.substring("genre", 1, GRAM))
        .alias("key"),
    )
    # Only piece lengths that some key has are cut (usually just GRAM).
    lengths = keys.select(F.length("key").alias("n")).distinct()
    pieces = (
        genre_lists.select("genres", F.explode(F.sequence(F.lit(1), F.lit(GRAM))).alias("n"))
        .where(F.col("n") <= F.length(text))
        .join(lengths, "n", "left_semi")
        .select(
            "genres",
            F.col("n"),
            F.explode(F.sequence(F.lit(1), F.length(text) - F.col("n") + F.lit(1))).alias("i"),
        )
        .select("genres", F.substring(text, F.col("i"), F.col("n")).alias("key"))
    )
    empty = genre_lists.select("genres", F.lit("").alias("key"))
    candidates = pieces.unionByName(empty).join(keys, "key")
    return candidates.where(F.col("genres").contains(F.col("genre"))).select("genres", "genre").distinct()


def _searches(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("valid") & (F.col("job_name") == F.lit("movies_by_genre"))).select("request_id", "genre")


def _director_questions(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("valid") & (F.col("job_name") == F.lit("top_actors_for_director"))).select(
        "request_id", F.col("director").alias("director_name"), "top_n"
    )


#: Actors of one director that are joined to requests together.
RANKS_PER_BLOCK = 1_000


def genre_search_requests(requests: DataFrame, movies: DataFrame, n: int = 20) -> DataFrame:
    """For every valid genre search: the first ``n`` (20) matching distinct
    movie rows by the six report columns, with a 1-based rank."""
    searches = _searches(validate_requests(requests))
    answers = search_answers(searches.select("genre").distinct(), dedup_rows(movies), movies, n)
    return searches.join(answers, "genre").select("request_id", "rank", *GENRE_SEARCH_COLUMNS)


def search_answers(searched: DataFrame, distinct: DataFrame, movies: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` matching movie rows of each searched ``genre``, from the
    ``distinct`` rows of ``movies``.

    A row among a search's first ``n`` is also among the first ``n`` of its own
    genre list, so each list is cut to ``n`` rows before it meets the searches
    and the join grows with the number of lists, not of movies.
    """
    order = total_ordering(GENRE_SEARCH_COLUMNS, [])
    rows = distinct.where(F.col("genres").isNotNull()).select(*GENRE_SEARCH_COLUMNS)
    first = top_k_per_group(rows, "genres", order, n).drop("rank")
    lists = distinct_values(movies.where(F.col("genres").isNotNull()), ["genres"])
    return top_k_per_group(first.join(genre_matches(lists, searched), "genres"), "genre", order, n)


def director_actor_requests(requests: DataFrame, movies: DataFrame) -> DataFrame:
    """For every valid director request: the director's top actors up to the
    requested count, with a 1-based rank.

    Rankings meet the requests in blocks, and the answers are cut from them behind
    the join: only requests and rankings are moved, not every request's rows.
    """
    questions = _director_questions(validate_requests(requests))
    ranked = director_rankings(questions, dedup_rows(movies))
    block = F.floor((F.col("rank") - 1) / F.lit(RANKS_PER_BLOCK)).alias("block")
    blocks = ranked.groupBy("director_name", block).agg(
        F.sort_array(F.collect_list(F.struct("rank", "actor_name", "gross", "qtd_movies"))).alias("actors")
    )
    found = join_hot_keys(questions, blocks.drop("block").hint("merge"), ["director_name"], ["request_id"])
    return found.select("request_id", F.inline(F.filter("actors", lambda actor: actor["rank"] <= F.col("top_n"))))


def director_rankings(questions: DataFrame, distinct: DataFrame) -> DataFrame:
    """Top actors of every director in ``questions`` (``director_name``,
    ``top_n``), each ranked up to the largest count asked of that director, over
    ``distinct`` movie rows."""
    wanted = questions.groupBy("director_name").agg(F.max("top_n").alias("largest"))
    rows = distinct.join(wanted, "director_name", "left_semi")
    credits = actor_credits(rows, keep=["director_name"])
    totals = group_totals(credits, ["director_name", "actor_name"], "gross", "actor_name", "gross", "qtd_movies")
    order = ordering([("gross", "desc"), ("actor_name", "asc")])
    # Few directors, if any, are asked for more actors than Spark cuts a group
    # to before the shuffle; only those need the distributed ranking.
    many = wanted.where(F.col("largest") > F.lit(GROUP_TOP_K_IN_MEMORY)).select("director_name")
    if many.isEmpty():
        ranked = top_k_per_group(totals, "director_name", order, GROUP_TOP_K_IN_MEMORY)
    else:
        totals = saved(totals, "director-actor-totals")
        few = top_k_per_group(totals.join(many, "director_name", "left_anti"), "director_name", order, GROUP_TOP_K_IN_MEMORY)
        ranked = few.unionByName(
            top_k_per_group(totals.join(many, "director_name", "left_semi"), "director_name", order, MAX_INT)
        )
    return join_hot_keys(ranked, wanted, ["director_name"], ["rank"]).where(F.col("rank") <= F.col("largest")).drop("largest")


# DuckDB: the same validation, stated over a view named report_requests.
VALIDATE_REPORT_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) request_id, job_name, body FROM report_requests),
p AS (SELECT *, instr(body, '=') > 0 AS has_eq, trim(split_part(body, '=', 1), ' ') AS key,
             trim(substr(body, instr(body, '=') + 1), ' ') AS raw FROM r),
q AS (SELECT *, CASE WHEN length(raw) >= 2 AND starts_with(raw, '"') AND ends_with(raw, '"')
                     THEN raw[2:-2] ELSE raw END AS value FROM p),
k AS (SELECT *,
        CASE job_name WHEN 'top_grossing_movies' THEN 'top' WHEN 'most_voted_movies' THEN 'top'
                      WHEN 'top_directors' THEN 'top' WHEN 'top_actors' THEN 'top'
                      WHEN 'top_actors_for_director' THEN 'params' WHEN 'movies_by_genre' THEN 'genero'
                      WHEN 'genre_list' THEN 'param' WHEN 'export_client_cities' THEN 'idCliente' END AS required,
        CASE WHEN regexp_full_match(value, '[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS top_count,
        instr(value, ';') > 0 AS has_semi,
        split_part(value, ';', 1) AS dir,
        CASE WHEN regexp_full_match(substr(value, instr(value, ';') + 1), '[0-9]+')
             THEN TRY_CAST(substr(value, instr(value, ';') + 1) AS INTEGER) END AS params_count
      FROM q),
v AS (SELECT *,
        CASE WHEN body IS NULL OR NOT coalesce(has_eq, false) OR NOT coalesce(key = required, false)
               THEN 'missing_param'
             WHEN job_name IN ('top_grossing_movies', 'most_voted_movies', 'top_directors', 'top_actors')
                  AND top_count IS NULL THEN 'bad_number'
             WHEN job_name = 'top_actors_for_director' AND NOT has_semi THEN 'bad_params'
             WHEN job_name = 'top_actors_for_director' AND params_count IS NULL THEN 'bad_number'
        END AS reason
      FROM k)
SELECT request_id, job_name, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL AND job_name IN ('top_grossing_movies', 'most_voted_movies', 'top_directors',
                                                 'top_actors') THEN top_count
            WHEN reason IS NULL AND job_name = 'top_actors_for_director' THEN params_count END AS top_n,
       CASE WHEN reason IS NULL AND job_name = 'top_actors_for_director' THEN dir END AS director,
       CASE WHEN reason IS NULL AND job_name = 'movies_by_genre' THEN value END AS genre
FROM v
"""

REQUEST_VALIDATION_SUMMARY_SQL = f"""
SELECT job_name, reason, count(*) AS requests FROM ({VALIDATE_REPORT_REQUESTS_SQL}) GROUP BY job_name, reason
"""

GENRE_SEARCH_REQUESTS_SQL = f"""
WITH v AS (SELECT request_id, genre FROM ({VALIDATE_REPORT_REQUESTS_SQL})
           WHERE valid AND job_name = 'movies_by_genre'),
d AS (SELECT DISTINCT * FROM movie_metadata),
h AS (SELECT v.request_id, d.movie_title, d.title_year, d.gross, d.genres, d.movie_imdb_link, d.imdb_score
      FROM v JOIN d ON contains(d.genres, v.genre)),
r AS (SELECT *, row_number() OVER (PARTITION BY request_id
        ORDER BY movie_title ASC NULLS FIRST, title_year ASC NULLS FIRST, gross ASC NULLS FIRST,
                 genres ASC NULLS FIRST, movie_imdb_link ASC NULLS FIRST, imdb_score ASC NULLS FIRST) AS rank
      FROM h)
SELECT request_id, CAST(rank AS INTEGER) AS rank, movie_title, title_year, gross, genres, movie_imdb_link, imdb_score
FROM r WHERE rank <= {{n}}
"""

DIRECTOR_ACTOR_REQUESTS_SQL = f"""
WITH v AS (SELECT request_id, director, top_n FROM ({VALIDATE_REPORT_REQUESTS_SQL})
           WHERE valid AND job_name = 'top_actors_for_director'),
d AS (SELECT DISTINCT * FROM movie_metadata),
c AS (SELECT v.request_id, v.top_n, unnest([d.actor_1_name, d.actor_2_name, d.actor_3_name]) AS actor_name,
             coalesce(d.gross, 0) AS g
      FROM v JOIN d ON d.director_name = v.director),
t AS (SELECT request_id, top_n, actor_name, CAST(sum(g) AS BIGINT) AS gross, count(actor_name) AS qtd_movies
      FROM c GROUP BY request_id, top_n, actor_name),
r AS (SELECT *, row_number() OVER (PARTITION BY request_id
        ORDER BY gross DESC NULLS LAST, actor_name ASC NULLS FIRST) AS rank FROM t)
SELECT request_id, CAST(rank AS INTEGER) AS rank, actor_name, gross, qtd_movies FROM r WHERE rank <= top_n
"""


def _answer(rows: DataFrame, job: str, columns: list[str], asked: str | None = None, row_no: str | None = "rank") -> DataFrame:
    return rows.select(
        F.lit(None).cast("bigint").alias("request_id"),
        F.lit(job).alias("job_name"),
        (F.col(asked) if asked else F.lit(None).cast("string")).alias("asked"),
        F.lit(None).cast("int").alias("top_n"),
        (F.col(row_no) if row_no else F.lit(None)).cast("int").alias("row_no"),
        F.to_json(F.struct(*columns)).alias("json"),
    )


def answer_report_requests(requests: DataFrame, movies: DataFrame, clients: DataFrame) -> DataFrame:
    """Run every valid request against the movie or client table, each
    distinct question once.

    The result holds two kinds of rows, so it grows with the requests plus the
    answers and never with their product:

    - one per valid request: ``request_id``, ``job_name``, ``asked`` (the
      director or genre it names, else null) and ``top_n`` (the rows it wants,
      null for all);
    - one per answer row, with ``request_id`` null: ``job_name``, ``asked``,
      ``row_no`` (1-based place in the answer, null for the unordered client
      export) and ``json`` (the row as a JSON object, null fields left out).

    A request's answer is the answer rows with its job_name and asked, up to
    row_no = top_n.
    """
    # Validated requests feed every branch below, so they are saved once.
    valid = saved(validate_requests(requests).where("valid"), "valid-requests")
    # One row per job name.
    largest = {r["job_name"]: r["n"] for r in valid.groupBy("job_name").agg(F.max("top_n").alias("n")).collect()}
    asked = F.coalesce("director", "genre").alias("asked")
    none = F.lit(None).cast("string").alias("json")
    results = [valid.select("request_id", "job_name", asked, "top_n", F.lit(None).cast("int").alias("row_no"), none)]
    # The other reports share one removal of repeated rows, which compares all columns.
    if {"top_directors", "top_actors", "movies_by_genre", "top_actors_for_director"} & largest.keys():
        columns = dict.fromkeys(["director_name", *ACTOR_COLUMNS, *GENRE_SEARCH_COLUMNS])
        distinct = saved(dedup_rows(movies).select(*columns), "distinct-movies")
    # Each ranked job: its full result relation and its total order.
    ranked_reports = {
        "top_grossing_movies": (
            lambda: distinct_values(movies, mr.TOP_GROSSING_COLUMNS),
            total_ordering(mr.TOP_GROSSING_COLUMNS, [("gross", "desc")]),
        ),
        "most_voted_movies": (
            lambda: distinct_values(movies, mr.MOST_VOTED_COLUMNS),
            total_ordering(mr.MOST_VOTED_COLUMNS, [("num_voted_users", "desc")]),
        ),
        "top_directors": (
            lambda: mr.totals_by_director(distinct),
            ordering([("gross_total", "desc"), ("director_name", "asc")]),
        ),
        "top_actors": (lambda: mr.totals_by_actor(distinct), ordering([("gross", "desc"), ("actor_name", "asc")])),
    }
    for job, (relation, order) in ranked_reports.items():
        if largest.get(job):
            rows = relation()
            results.append(_answer(top_k_ranked(rows, order, largest[job]), job, rows.columns))
    if "genre_list" in largest:
        genres = rank_rows(explode_genres(movies).distinct(), [F.col("genre").asc()])
        results.append(_answer(genres, "genre_list", ["genre"]))
    if "movies_by_genre" in largest:
        found = search_answers(_searches(valid).select("genre").distinct(), distinct, distinct)
        results.append(_answer(found, "movies_by_genre", GENRE_SEARCH_COLUMNS, "genre"))
    if "top_actors_for_director" in largest:
        ranked = director_rankings(_director_questions(valid), distinct)
        results.append(_answer(ranked, "top_actors_for_director", ["actor_name", "gross", "qtd_movies"], "director_name"))
    if "export_client_cities" in largest:
        results.append(_answer(clients, "export_client_cities", ["idcli", "cidade"], row_no=None))
    return reduce(DataFrame.unionByName, results)


def movie_sql_view(movies: DataFrame, sql: str, args: dict | None = None, view: str = "movie_rows") -> DataFrame:
    """Register the distinct movie rows as temporary view ``view`` and run the
    caller's parameterised query over it (``:name`` markers bound from
    ``args`` as literals, never pasted into the text)."""
    return query_view(dedup_rows(movies), view, sql, args)


# A default question for the view: per content rating, distinct movie rows
# released in or after a given year and their total gross.
MOVIE_VIEW_QUERY = """
SELECT content_rating, count(*) AS movies, sum(gross) AS gross_total
FROM movie_rows WHERE title_year >= :since GROUP BY content_rating
"""

MOVIE_SQL_VIEW_SQL = """
SELECT content_rating, count(*) AS movies, CAST(sum(gross) AS BIGINT) AS gross_total
FROM (SELECT DISTINCT * FROM movie_metadata) WHERE title_year >= {since} GROUP BY content_rating
"""


def _json_sql(columns: list[tuple[str, bool]], alias: str = "") -> str:
    """DuckDB text of a JSON object of ``columns`` (name, is_float) with null
    fields left out; 32-bit floats written in their shortest form."""
    prefix = f"{alias}." if alias else ""
    pieces = []
    for name, is_float in columns:
        value = f"CAST({prefix}{name} AS VARCHAR)" if is_float else f"to_json({prefix}{name})"
        pieces.append(f"CASE WHEN {prefix}{name} IS NOT NULL THEN '\"{name}\":' || {value} END")
    return "'{' || array_to_string(list_filter([" + ", ".join(pieces) + "], lambda x: x IS NOT NULL), ',') || '}'"


def _ranked_answer_sql(job: str, relation: str, order: str, columns: list[tuple[str, bool]]) -> str:
    return f"""
SELECT NULL, '{job}', NULL, NULL, CAST(rank AS INTEGER), json
FROM (SELECT row_number() OVER (ORDER BY {order}) AS rank, {_json_sql(columns, "x")} AS json FROM ({relation}) x)
WHERE rank <= (SELECT max(top_n) FROM valid WHERE job_name = '{job}')"""


_GENRE_SEARCH_JSON = [("movie_title", False), ("title_year", False), ("gross", False), ("genres", False),
                      ("movie_imdb_link", False), ("imdb_score", True)]

ANSWER_REPORT_REQUESTS_SQL = f"""
WITH valid AS (SELECT * FROM ({VALIDATE_REPORT_REQUESTS_SQL}) WHERE valid)
SELECT request_id, job_name, coalesce(director, genre) AS asked, top_n, CAST(NULL AS INTEGER) AS row_no,
       CAST(NULL AS VARCHAR) AS json
FROM valid
UNION ALL {_ranked_answer_sql(
    "top_grossing_movies",
    "SELECT DISTINCT movie_title, title_year, gross, movie_imdb_link FROM movie_metadata",
    "gross DESC NULLS LAST, movie_title NULLS FIRST, title_year NULLS FIRST, movie_imdb_link NULLS FIRST",
    [("movie_title", False), ("title_year", False), ("gross", False), ("movie_imdb_link", False)],
)}
UNION ALL {_ranked_answer_sql(
    "most_voted_movies",
    "SELECT DISTINCT movie_title, title_year, num_voted_users, imdb_score, gross, movie_imdb_link FROM movie_metadata",
    "num_voted_users DESC NULLS LAST, movie_title NULLS FIRST, title_year NULLS FIRST, imdb_score NULLS FIRST, "
    "gross NULLS FIRST, movie_imdb_link NULLS FIRST",
    [("movie_title", False), ("title_year", False), ("num_voted_users", False), ("imdb_score", True),
     ("gross", False), ("movie_imdb_link", False)],
)}
UNION ALL {_ranked_answer_sql(
    "top_directors",
    mr.DIRECTOR_TOTALS_SQL,
    "gross_total DESC NULLS LAST, director_name NULLS FIRST",
    [("director_name", False), ("gross_total", False), ("qtd_movie", False)],
)}
UNION ALL {_ranked_answer_sql(
    "top_actors",
    mr.ACTOR_TOTALS_SQL,
    "gross DESC NULLS LAST, actor_name NULLS FIRST",
    [("actor_name", False), ("gross", False), ("qtd_movies", False)],
)}
UNION ALL
SELECT NULL, 'genre_list', NULL, NULL, CAST(row_number() OVER (ORDER BY genre) AS INTEGER), {_json_sql([("genre", False)])}
FROM ({mr.GENRE_LIST_SQL.replace("ORDER BY genre", "")})
WHERE EXISTS (SELECT 1 FROM valid WHERE job_name = 'genre_list')
UNION ALL
SELECT DISTINCT ON (v.genre, a.rank) NULL, 'movies_by_genre', v.genre, NULL, a.rank, {_json_sql(_GENRE_SEARCH_JSON, "a")}
FROM ({GENRE_SEARCH_REQUESTS_SQL.format(n=20)}) a JOIN valid v USING (request_id)
UNION ALL
SELECT DISTINCT ON (v.director, a.rank) NULL, 'top_actors_for_director', v.director, NULL, a.rank,
       {_json_sql([("actor_name", False), ("gross", False), ("qtd_movies", False)], "a")}
FROM ({DIRECTOR_ACTOR_REQUESTS_SQL}) a JOIN valid v USING (request_id)
UNION ALL
SELECT NULL, 'export_client_cities', NULL, NULL, NULL, {_json_sql([("idcli", False), ("cidade", False)], "c")}
FROM client_registry c WHERE EXISTS (SELECT 1 FROM valid WHERE job_name = 'export_client_cities')
"""


def request_delay_by_job(requests: DataFrame) -> DataFrame:
    """Per job, its requests and the spread of their delay from sending to
    receipt, in microseconds. A retry is a copy and counts once; percentiles are
    off by a thousandth of the ranks at most."""
    delay = (F.unix_micros("received_at") - F.unix_micros("sent_at")).alias("delay")
    once = requests.select("request_id", "job_name", delay).distinct()
    spread = F.percentile_approx("delay", [0.5, 0.9, 0.99], 10_000).alias("p")
    return once.groupBy("job_name").agg(
        F.count(F.lit(1)).alias("requests"), F.min("delay").alias("min_delay_us"), spread, F.max("delay").alias("max_delay_us")
    ).select(
        "job_name", "requests", "min_delay_us", F.col("p")[0].alias("p50_us"), F.col("p")[1].alias("p90_us"), F.col("p")[2].alias("p99_us"), "max_delay_us"
    )


def request_data_version(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """For every distinct request, the movie file delivery that was the latest when it
    was received, and how many there had been by then: ``data_version``.

    Before the first delivery that is 0, and file and time are null. Requests with
    equal ``data_version`` were answered from the same data.
    """
    deliveries = lines.select("landed_at", "file_name").distinct()
    numbered = rank_rows(deliveries, [F.asc("landed_at"), F.asc("file_name")], "data_version").select("landed_at", "file_name", "data_version")
    received = requests.groupBy("request_id").agg(F.min("received_at").alias("received_at"))
    return as_of_join(received, "received_at", numbered, "landed_at", "latest").select(
        "request_id", F.coalesce("latest.data_version", F.lit(0)).cast("bigint").alias("data_version"), "latest.file_name", "latest.landed_at"
    )


REQUEST_DATA_VERSION_SQL = """
WITH deliveries AS (
    SELECT file_name, landed_at, row_number() OVER (ORDER BY landed_at, file_name) AS data_version
    FROM (SELECT file_name, landed_at FROM movie_csv_lines UNION SELECT file_name, landed_at FROM movie_file_resends)
), latest AS (
    SELECT * FROM deliveries QUALIFY row_number() OVER (PARTITION BY landed_at ORDER BY data_version DESC) = 1
)
SELECT request_id, coalesce(data_version, 0) AS data_version, file_name, landed_at
FROM (SELECT DISTINCT request_id, received_at FROM report_requests) ASOF LEFT JOIN latest ON received_at >= landed_at
"""
