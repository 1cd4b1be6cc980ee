"""Every batch job's physical plan: no Python evaluation, no cartesian
product and no nested-loop join."""

from __future__ import annotations

import pytest

from marquee import jobs

JOBS = [
    "top_grossing_movies", "most_voted_movies", "top_directors", "top_actors", "top_actors_for_director",
    "movies_by_genre", "genre_list", "director_totals", "actor_totals", "actor_credits", "dedup_movies",
    "explode_genres", "movies_matching_genre", "director_filmography", "director_actor_totals",
    "top_actors_per_director", "genre_totals", "top_directors_by_genre", "top_actors_by_genre",
    "top_movies_per_year", "yearly_gross_totals", "most_voted_by_genre", "genre_pair_counts",
    "actor_pair_collaborations", "movie_link_duplicates", "conflicting_movie_versions", "client_id_conflicts",
    "movie_json_rows", "tokenize_words", "word_count", "top_words", "word_count_by_file", "export_client_cities",
    "load_client_table", "client_city_counts", "read_movies_csv", "quarantine_malformed_movie_lines",
    "movie_file_summary", "load_movie_table", "validate_report_requests", "request_validation_summary",
    "genre_search_requests", "director_actor_requests", "answer_report_requests", "movie_sql_view",
    "approx_distinct_actors", "approx_top_actors", "frequent_words", "approx_gross_quantiles_by_genre",
    "approx_distinct_words_per_file", "actor_collaboration_components", "actor_collaboration_distance",
    "actor_name_variants", "genre_token_variants", "client_age_quality", "actor_totals_by_name_key",
    "gross_estimate_model", "genre_from_keywords_model",
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_or_cross_join(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [f for f in FORBIDDEN if f in plan]
    assert not found, (name, found)
