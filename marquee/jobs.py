"""Runnable jobs: each reads the input tables from a folder and returns a result.

Every job takes a ``SparkSession`` and the folder holding the Parquet copies
of the inputs (``movie_metadata.parquet``, ``movie_csv_lines.parquet``,
``client_registry.parquet``, ``text_lines.parquet``,
``report_requests.parquet``), plus keyword parameters with sensible defaults.
Jobs with side effects (database tables, catalog tables, text files, streams)
write under the session's ``spark.checkpoint.dir`` unless told otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import file_reports, published_reports
from marquee.operators.movies import explode_genres as explode_genre_tokens
from marquee.operators.relational import dedup_rows
from marquee.plans import approximate as ap
from marquee.plans import client_reports as cr
from marquee.plans import collaboration as cg
from marquee.plans import data_quality as dq
from marquee.plans import grouped_reports as gr
from marquee.plans import models as ml
from marquee.plans import movie_reports as mr
from marquee.plans import movie_versions as mv
from marquee.plans import requests as rq
from marquee.plans import similar_plots as sp
from marquee.plans import text_reports as tr
from marquee.session import ensure_checkpoint_dir, fresh_dir, local_path
from marquee.sources import landed_lines as ll
from marquee.sources import readers
from marquee.sources.sinks import read_table, replace_table, write_jdbc


def busiest_director(movies: DataFrame) -> str | None:
    """The director with the most movie rows (ties: smallest name), or None."""
    row = (
        movies.where(F.col("director_name").isNotNull())
        .groupBy("director_name")
        .count()
        .orderBy(F.desc("count"), F.asc("director_name"))
        .select("director_name")
        .first()
    )
    return row[0] if row else None


# DuckDB expression for the same default director, for statements that state
# a job's result with its default parameters.
BUSIEST_DIRECTOR_SQL = """(SELECT director_name FROM movie_metadata WHERE director_name IS NOT NULL
 GROUP BY director_name ORDER BY count(*) DESC, director_name LIMIT 1)"""


def sql_text(value: str) -> str:
    """A SQL string literal for ``value``."""
    return "'" + value.replace("'", "''") + "'"


def _director_or_busiest(movies: DataFrame, director: str | None) -> str:
    if director is not None:
        return director
    found = busiest_director(movies)
    # With no named director at all, an empty name matches nothing.
    return found if found is not None else ""


def top_grossing_movies(
    spark: SparkSession,
    data_dir: str,
    n: int = 10,
    url: str | None = None,
    table: str = "topFilme",
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """The n movies with the highest gross (distinct title/year/gross/link),
    also written over database table ``table`` (an embedded database under
    the work folder when no ``url`` is given, in local mode)."""
    ensure_checkpoint_dir(spark)
    # Saved once so the exported rows and the returned rows are one result.
    top = mr.top_grossing_movies(readers.movie_metadata(spark, data_dir), n).checkpoint()
    write_jdbc(top, url or derby_url(spark), table, properties)
    return top


def most_voted_movies(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n movies with the most user votes."""
    return mr.most_voted_movies(readers.movie_metadata(spark, data_dir), n)


def top_directors(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n directors with the highest total gross."""
    return mr.top_directors(readers.movie_metadata(spark, data_dir), n)


def top_actors(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n actors with the highest credited gross."""
    return mr.top_actors(readers.movie_metadata(spark, data_dir), n)


def top_actors_for_director(
    spark: SparkSession, data_dir: str, director: str | None = None, n: int = 10
) -> DataFrame:
    """The n top actors of one director; by default the director with most rows."""
    movies = readers.movie_metadata(spark, data_dir)
    return mr.top_actors_for_director(movies, _director_or_busiest(movies, director), n)


def movies_by_genre(spark: SparkSession, data_dir: str, genre: str = "Music", n: int = 20) -> DataFrame:
    """The first 20 movies, by title, whose genre list contains ``genre``."""
    return mr.movies_by_genre(readers.movie_metadata(spark, data_dir), genre, n)


def genre_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct single genre, sorted."""
    return mr.genre_list(readers.movie_metadata(spark, data_dir))


def director_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total gross and titled-movie count for every director."""
    return mr.director_totals(readers.movie_metadata(spark, data_dir))


def actor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credited gross and credit count for every actor."""
    return mr.actor_totals(readers.movie_metadata(spark, data_dir))


def actor_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One credit row per cast slot of every distinct movie row."""
    return mr.actor_credit_rows(readers.movie_metadata(spark, data_dir))


def dedup_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movie table without exact duplicate rows."""
    return dedup_rows(readers.movie_metadata(spark, data_dir))


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per genre token of every movie row."""
    return explode_genre_tokens(readers.movie_metadata(spark, data_dir), keep=["movie_imdb_link", "movie_title"])


def movies_matching_genre(spark: SparkSession, data_dir: str, genre: str = "Music") -> DataFrame:
    """All distinct movie rows whose genre list contains ``genre``."""
    return mr.movies_matching_genre(readers.movie_metadata(spark, data_dir), genre)


def director_filmography(spark: SparkSession, data_dir: str, director: str | None = None) -> DataFrame:
    """All distinct movie rows of one director; by default the busiest one."""
    movies = readers.movie_metadata(spark, data_dir)
    return mr.director_filmography(movies, _director_or_busiest(movies, director))


# Reports for every director, genre or year at once.


def director_actor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross and credits for every (director, actor) pair."""
    return gr.director_actor_totals(readers.movie_metadata(spark, data_dir))


def top_actors_per_director(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n top actors of every director."""
    return gr.top_actors_per_director(readers.movie_metadata(spark, data_dir), n)


def genre_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies, total gross and mean score per genre."""
    return gr.genre_totals(readers.movie_metadata(spark, data_dir))


def top_directors_by_genre(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n top directors of every genre."""
    return gr.top_directors_by_genre(readers.movie_metadata(spark, data_dir), n)


def top_actors_by_genre(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n top actors of every genre."""
    return gr.top_actors_by_genre(readers.movie_metadata(spark, data_dir), n)


def top_movies_per_year(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n highest-grossing movies of every year."""
    return gr.top_movies_per_year(readers.movie_metadata(spark, data_dir), n)


def yearly_gross_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies, gross and votes per release year."""
    return gr.yearly_gross_totals(readers.movie_metadata(spark, data_dir))


def most_voted_by_genre(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n most-voted movies of every genre."""
    return gr.most_voted_by_genre(readers.movie_metadata(spark, data_dir), n)


def genre_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies carrying each pair of genres together."""
    return gr.genre_pair_counts(readers.movie_metadata(spark, data_dir))


def actor_pair_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared movies and their gross for each pair of actors."""
    return gr.actor_pair_collaborations(readers.movie_metadata(spark, data_dir))


# Data quality.


def movie_link_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct rows of every movie link seen more than once."""
    return dq.movie_link_duplicates(readers.movie_metadata(spark, data_dir))


def conflicting_movie_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions and differing columns of movies whose rows disagree."""
    return dq.conflicting_movie_versions(readers.movie_metadata(spark, data_dir))


def client_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client ids whose rows disagree on city, sex or age."""
    return dq.client_id_conflicts(readers.client_registry(spark, data_dir))


def movie_json_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct movie row as a JSON object."""
    return dq.movie_json_rows(readers.movie_metadata(spark, data_dir))


# Text corpus.


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of every line with its position."""
    return tr.tokenize_words(readers.text_lines(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Count words, save them as '(word,count)' text in a new folder, return them.

    ``output`` must not exist yet; by default a new folder under the work
    folder is used.
    """
    path = output or fresh_dir(spark, "word_count")
    return tr.save_word_count(readers.text_lines(spark, data_dir), path)


def top_words(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n most frequent tokens."""
    return tr.top_words(readers.text_lines(spark, data_dir), n)


def word_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per corpus file."""
    return tr.word_count_by_file(readers.text_lines(spark, data_dir))


# Clients.


def derby_url(spark: SparkSession) -> str:
    """An embedded Derby database under the work folder (local mode only).

    Embedded Derby lives inside one JVM, so it only serves a local-mode
    session; on a cluster pass the URL of a real database instead.
    """
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("pass a JDBC url: an embedded database only works in local mode")
    return f"jdbc:derby:{local_path(fresh_dir(spark, 'derby'))};create=true"


def export_client_cities(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    table: str = "clienteTemp",
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Overwrite a database table with every client's id and city; return it."""
    return cr.export_client_cities(
        readers.client_registry(spark, data_dir), url or derby_url(spark), table, properties
    )


def load_client_table(spark: SparkSession, data_dir: str, table: str = "cliente") -> DataFrame:
    """Replace the catalog table of clients and read it back."""
    return cr.load_client_table(readers.client_registry(spark, data_dir), table)


def client_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client rows and distinct ids per city."""
    return cr.client_city_counts(readers.client_registry(spark, data_dir))


# Landed movie files.


def read_movies_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed movie rows parsed from every landed data line."""
    return ll.parse_movie_lines(readers.movie_csv_lines(spark, data_dir))


def quarantine_malformed_movie_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write malformed movie lines with their reason to a quarantine table
    (Parquet folder ``output``, by default a new one under the work folder)
    and return its content."""
    path = output or fresh_dir(spark, "movie_quarantine")
    ll.malformed_lines(readers.movie_csv_lines(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def movie_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts, malformed lines, header check and delay per delivery."""
    return ll.movie_file_summary(readers.movie_csv_lines(spark, data_dir))


def load_movie_table(spark: SparkSession, data_dir: str, table: str = "movies") -> DataFrame:
    """Replace the catalog table of movies with every landed file; read it back."""
    replace_table(ll.parse_movie_lines(readers.movie_csv_lines(spark, data_dir)), table)
    return read_table(spark, table)


# Report requests.


def validate_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity, reason and typed parameters of every distinct request."""
    return rq.validate_requests(readers.report_requests(spark, data_dir))


def request_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests per job and outcome."""
    return rq.request_validation_summary(readers.report_requests(spark, data_dir))


def genre_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 matching movies of every valid genre search."""
    return rq.genre_search_requests(
        readers.report_requests(spark, data_dir), readers.movie_metadata(spark, data_dir)
    )


def director_actor_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top actors of the named director of every valid director request."""
    return rq.director_actor_requests(
        readers.report_requests(spark, data_dir), readers.movie_metadata(spark, data_dir)
    )


def answer_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every valid report request with its JSON rows."""
    return rq.answer_report_requests(
        readers.report_requests(spark, data_dir),
        readers.movie_metadata(spark, data_dir),
        readers.client_registry(spark, data_dir),
    )


def movie_sql_view(
    spark: SparkSession, data_dir: str, sql: str = rq.MOVIE_VIEW_QUERY, args: dict | None = None
) -> DataFrame:
    """Run a parameterised SQL query over the distinct movie rows, exposed as
    view ``movie_rows``; by default movies and gross per rating since 2000."""
    return rq.movie_sql_view(readers.movie_metadata(spark, data_dir), sql, args if args is not None else {"since": 2000})


# Estimates.


def approx_distinct_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct actor names."""
    return ap.approx_distinct_actors(readers.movie_metadata(spark, data_dir))


def approx_top_actors(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n actors with the highest credited gross, with their totals."""
    return ap.approx_top_actors(readers.movie_metadata(spark, data_dir), n)


def frequent_words(spark: SparkSession, data_dir: str, phi: float = 0.001) -> DataFrame:
    """Words making up at least a share ``phi`` of all tokens."""
    return ap.frequent_words(readers.text_lines(spark, data_dir), phi)


def frequent_words_sketch(spark: SparkSession, data_dir: str, phi: float = 0.001) -> DataFrame:
    """Words with at least ``phi`` of all tokens and their estimated counts, in one pass."""
    return ap.frequent_words_sketch(readers.text_lines(spark, data_dir), phi)


def approx_gross_quantiles_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of gross per genre."""
    return ap.approx_gross_quantiles_by_genre(readers.movie_metadata(spark, data_dir))


def approx_distinct_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens and estimated distinct tokens per corpus file."""
    return ap.approx_distinct_words_per_file(readers.text_lines(spark, data_dir))


# Collaboration graph.


def actor_collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the shared-movie graph of actors."""
    return cg.actor_collaboration_components(readers.movie_metadata(spark, data_dir))


def actor_collaboration_distance(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Shared-movie distance from ``source`` (by default the most credited
    actor) to every reachable actor."""
    movies = readers.movie_metadata(spark, data_dir)
    if source is None:
        source = cg.busiest_actor(movies) or ""
    return cg.actor_collaboration_distance(movies, source)


# Learned estimates.


def gross_estimate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated gross of every distinct movie row, missing gross filled in."""
    return ml.gross_estimate_model(readers.movie_metadata(spark, data_dir))


def genre_from_keywords_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres predicted for every movie with plot keywords, learned from those
    whose genres are known."""
    return ml.genre_from_keywords_model(readers.read_input_table(spark, data_dir, "movie_plots"), key=["movie_id"])


def actor_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actor names equal after trimming and case folding, with their spellings."""
    return dq.actor_name_variants(readers.movie_metadata(spark, data_dir))


def genre_token_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre tokens equal after trimming and case folding, with their spellings."""
    return dq.genre_token_variants(readers.movie_metadata(spark, data_dir))


def client_age_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's age read as a number, with the issue found in its text."""
    return dq.client_age_quality(readers.client_registry(spark, data_dir))


def actor_totals_by_name_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actor totals with spelling variants of a name counted together."""
    return dq.actor_totals_by_name_key(readers.movie_metadata(spark, data_dir))


# Versions and deliveries.


def client_current_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest city, sex and age of every client."""
    return cr.client_current_version(readers.read_input_table(spark, data_dir, "client_profiles"))


def client_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every client with its period."""
    return cr.client_version_history(readers.read_input_table(spark, data_dir, "client_profiles"))


def _delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of all movie file deliveries, later ones included."""
    lines = readers.read_input_table(spark, data_dir, "movie_csv_lines")
    return lines.unionByName(readers.read_input_table(spark, data_dir, "movie_file_resends"))


def movie_file_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie files that landed more than once, and whether their lines agree."""
    return ll.movie_file_redeliveries(_delivered_lines(spark, data_dir))


def current_movie_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """One current row per movie, merged from all file deliveries into the movie
    table in folder ``table`` (by default a new one under the work folder)."""
    table = table or fresh_dir(spark, "current-movies")
    for name in ("movie_csv_lines", "movie_file_resends"):
        movies = mv.merge_movie_lines(readers.read_input_table(spark, data_dir, name), table)
    return movies


def movie_totals_refreshed(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Every change of a director's totals, brought up to date in folder ``table`` (by
    default a new one under the work folder) with the deliveries that landed since."""
    return mv.refresh_director_totals(_delivered_lines(spark, data_dir), table or fresh_dir(spark, "director-totals"))


def request_delay_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job, how long its requests took from sending to receipt."""
    return rq.request_delay_by_job(readers.report_requests(spark, data_dir))


def request_data_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest movie file delivery at the time of every request."""
    return rq.request_data_version(readers.report_requests(spark, data_dir), _delivered_lines(spark, data_dir))


def gross_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross by year, country and rating, with every subtotal."""
    return gr.gross_rollup(readers.movie_metadata(spark, data_dir))


def similar_plots(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k movies with the most similar plot keywords, for every movie."""
    return sp.similar_plots(readers.read_input_table(spark, data_dir, "movie_plots"), k)


def movie_file_report(spark: SparkSession, data_dir: str, report: str = "top_actors", **params: object) -> DataFrame:
    """Any movie report over the landed movie files, as numbered JSON rows."""
    run = file_reports.movie_report(report, **params)
    return run(ll.parse_movie_lines(readers.read_input_table(spark, data_dir, "movie_csv_lines")))


def actor_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How central each actor is in the network of shared movies."""
    return cg.actor_importance(readers.movie_metadata(spark, data_dir))


def actor_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely knit the best-connected group of each actor is."""
    return cg.actor_core_numbers(readers.movie_metadata(spark, data_dir))


def publish_movie_reports(
    spark: SparkSession, data_dir: str, n: int = 10, folder: str | None = None, url: str | None = None, properties: dict[str, str] | None = None
) -> DataFrame:
    """Merge all landed files into the current movies in ``folder`` (by default a new one
    under the work folder) and publish every general report from them."""
    lines = _delivered_lines(spark, data_dir)
    return published_reports.publish_movie_reports(lines, folder or fresh_dir(spark, "published-reports"), url or derby_url(spark), n, properties=properties)
