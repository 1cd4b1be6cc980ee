"""Request validation on hand-made bodies, and batched answers against
running each request's report on its own."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from marquee.plans import movie_reports as mr
from marquee.plans import requests as rq
from marquee.schemas import REQUEST_SCHEMA
from marquee.sources import readers
from tests.conftest import movie_rows

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

# Invented request bodies, each with the outcome its rules give.
BODIES = [
    ("top_actors", "top = 10", True, None, 10, None, None),
    ("top_actors", 'top = "7"', True, None, 7, None, None),
    ("top_actors", "top=007", True, None, 7, None, None),
    ("top_actors", "Top = 10", False, "missing_param", None, None, None),
    ("top_actors", "limit = 10", False, "missing_param", None, None, None),
    ("top_actors", None, False, "missing_param", None, None, None),
    ("top_actors", "", False, "missing_param", None, None, None),
    ("top_actors", "top 10", False, "missing_param", None, None, None),
    ("top_actors", "top = ten", False, "bad_number", None, None, None),
    ("top_actors", "top = -1", False, "bad_number", None, None, None),
    ("top_actors", "top = 5.5", False, "bad_number", None, None, None),
    ("top_actors", "top = 1e3", False, "bad_number", None, None, None),
    ("top_actors", "top = 2147483647", True, None, 2147483647, None, None),
    ("top_actors", "top = 2147483648", False, "bad_number", None, None, None),
    ("top_actors", "top = ", False, "bad_number", None, None, None),
    ("top_actors_for_director", 'params = "Dee;3"', True, None, 3, "Dee", None),
    ("top_actors_for_director", 'params = " Dee ;3"', True, None, 3, " Dee ", None),
    ("top_actors_for_director", "params = Dee", False, "bad_params", None, None, None),
    ("top_actors_for_director", "params = ;5", True, None, 5, "", None),
    ("top_actors_for_director", "params = Dee;x", False, "bad_number", None, None, None),
    ("top_actors_for_director", "params = Dee;3;4", False, "bad_number", None, None, None),
    ("movies_by_genre", 'genero = "Music"', True, None, None, None, "Music"),
    ("movies_by_genre", "genero = Sci-Fi", True, None, None, None, "Sci-Fi"),
    ("movies_by_genre", "genero =", True, None, None, None, ""),
    ("movies_by_genre", "genre = Music", False, "missing_param", None, None, None),
    ("genre_list", "param = 1", True, None, None, None, None),
    ("export_client_cities", "idCliente = 9", True, None, None, None, None),
    ("export_client_cities", "idcliente = 9", False, "missing_param", None, None, None),
]


@pytest.fixture(scope="module")
def requests(spark):
    rows = [(i, T0, T0, job, body, "ctx") for i, (job, body, *_rest) in enumerate(BODIES)]
    # A retry: an exact copy of request 0.
    rows.append(rows[0])
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def test_validation_rules(requests):
    got = {r["request_id"]: tuple(r)[1:] for r in rq.validate_requests(requests).collect()}
    assert len(got) == len(BODIES)
    for i, (job, _body, valid, reason, top_n, director, genre) in enumerate(BODIES):
        assert got[i] == (job, valid, reason, top_n, director, genre), BODIES[i]


def test_summary_counts_each_request_once(requests):
    total = sum(r["requests"] for r in rq.request_validation_summary(requests).collect())
    assert total == len(BODIES)


@pytest.fixture(scope="module")
def small(spark, data_root):
    folder = f"{data_root}/sf0.001"
    return (
        readers.report_requests(spark, folder),
        readers.movie_metadata(spark, folder),
        readers.client_registry(spark, folder),
    )


@pytest.mark.parametrize("in_memory_limit", [10_000, 2])
def test_answers_match_each_report_run_alone(small, monkeypatch, in_memory_limit):
    from marquee.operators import relational

    monkeypatch.setattr(relational, "TOP_K_IN_MEMORY", in_memory_limit)
    requests, movies, clients = small
    rows = rq.answer_report_requests(requests, movies, clients).collect()
    asked = {r["request_id"]: r for r in rows if r["request_id"] is not None}
    answers: dict[tuple, list] = {}
    for r in rows:
        if r["request_id"] is None:
            answers.setdefault((r["job_name"], r["asked"]), []).append((r["row_no"], r["json"]))
    got = {
        i: [(n, j) for n, j in answers.get((r["job_name"], r["asked"]), []) if r["top_n"] is None or n <= r["top_n"]]
        for i, r in asked.items()
    }
    valid = rq.validate_requests(requests).where("valid").collect()
    reports = {
        "top_grossing_movies": mr.top_grossing_movies,
        "most_voted_movies": mr.most_voted_movies,
        "top_directors": mr.top_directors,
        "top_actors": mr.top_actors,
    }
    for v in valid:
        rows = sorted(got.get(v["request_id"], []), key=lambda x: (x[0] is None, x[0] or 0))
        if v["job_name"] in reports:
            alone = [json.loads(r) for r in reports[v["job_name"]](movies, v["top_n"]).toJSON().collect()]
            assert [json.loads(j) for _, j in rows] == alone
            assert [n for n, _ in rows] == list(range(1, len(alone) + 1))
        elif v["job_name"] == "top_actors_for_director":
            alone = mr.top_actors_for_director(movies, v["director"], v["top_n"]).toJSON().collect()
            assert [json.loads(j) for _, j in rows] == [json.loads(x) for x in alone]
        elif v["job_name"] == "movies_by_genre":
            alone = mr.movies_by_genre(movies, v["genre"]).toJSON().collect()
            assert [json.loads(j) for _, j in rows] == [json.loads(x) for x in alone]
        elif v["job_name"] == "genre_list":
            alone = mr.genre_list(movies).toJSON().collect()
            assert [json.loads(j) for _, j in rows] == [json.loads(x) for x in alone]
        elif v["job_name"] == "export_client_cities":
            alone = clients.select("idcli", "cidade").toJSON().collect()
            assert sorted(j for _, j in rows) == sorted(alone)
    invalid = {r["request_id"] for r in rq.validate_requests(requests).where("not valid").collect()}
    assert not invalid & set(got)


def test_repeated_questions_add_only_request_rows(spark, small):
    requests, movies, clients = small
    again = [requests.withColumn("request_id", F.col("request_id") + F.lit(k * 10**9)) for k in range(3)]
    once = rq.answer_report_requests(requests, movies, clients)
    thrice = rq.answer_report_requests(again[0].union(again[1]).union(again[2]), movies, clients)
    assert thrice.where("request_id IS NULL").count() == once.where("request_id IS NULL").count()
    assert thrice.where("request_id IS NOT NULL").count() == 3 * once.where("request_id IS NOT NULL").count()


def test_a_huge_director_request_leaves_the_others_right(spark, small):
    """One director has more actors than Spark cuts a group to by itself."""
    _, movies, _ = small
    made = movies.limit(1).drop("director_name", "actor_1_name", "actor_2_name", "actor_3_name", "gross").crossJoin(
        spark.range(1200).selectExpr("'Dee' AS director_name", "concat('a', id) AS actor_1_name", "id AS gross")
        .unionByName(spark.range(3).selectExpr("'Eve' AS director_name", "concat('b', id) AS actor_1_name", "id AS gross"))
    )
    made = made.withColumns({"actor_2_name": F.col("actor_1_name"), "actor_3_name": F.col("actor_1_name")}).select(*movies.columns)
    bodies = ["params = Dee;2147483647", "params = Dee;2", "params = Eve;2", "params = Eve;0", "params = Eve;9"]
    asked = spark.createDataFrame(
        [(i, T0, T0, "top_actors_for_director", body, "ctx") for i, body in enumerate(bodies)], REQUEST_SCHEMA
    )
    answers = rq.director_actor_requests(asked, made)
    assert dict(answers.dtypes)["rank"] == "int"
    got: dict[int, dict] = {}
    for r in answers.collect():
        got.setdefault(r["request_id"], {})[r["rank"]] = r["actor_name"]
    assert got[0] == {i + 1: f"a{1199 - i}" for i in range(1200)}
    assert got[1] == {1: "a1199", 2: "a1198"}
    assert got[2] == {1: "b2", 2: "b1"}
    assert 3 not in got
    assert got[4] == {1: "b2", 2: "b1", 3: "b0"}


@pytest.mark.parametrize("ranks", [2, 1_000])
def test_director_answers_are_cut_from_blocks_behind_the_join(spark, monkeypatch, ranks):
    monkeypatch.setattr(rq, "RANKS_PER_BLOCK", ranks)
    # Made-up movies and requests: Dee has seven actors, whose credits grow with their number.
    movies = movie_rows(spark, [{"director_name": "Dee", "actor_1_name": f"A{i}", "actor_2_name": f"A{i}", "actor_3_name": f"A{i}", "gross": i} for i in range(7)])
    asked = {1: 3, 2: 2147483647, 3: 0, 4: 4}
    rows = [(i, T0, T0, "top_actors_for_director", f"params = Dee;{n}", "ctx") for i, n in asked.items()]
    found = rq.director_actor_requests(spark.createDataFrame(rows, REQUEST_SCHEMA), movies)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("Generate")]
    wanted = [(i, k + 1, f"A{6 - k}", 3 * (6 - k), 3) for i, n in asked.items() for k in range(min(n, 7))]
    assert sorted(map(tuple, found.collect())) == wanted


def test_answers_remove_repeated_movies_once(spark, requests, monkeypatch):
    calls = []
    for module in (mr, rq):
        monkeypatch.setattr(module, "dedup_rows", lambda rows: calls.append(rows) or rows.distinct())
    clients = spark.createDataFrame([("1", "Rome")], "idcli string, cidade string")
    rq.answer_report_requests(requests, movie_rows(spark, [{"director_name": "Dee", "actor_1_name": "A", "genres": "Music"}]), clients)
    assert len(calls) == 1
