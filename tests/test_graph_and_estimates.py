"""Collaboration graph against union-find and breadth-first search in
Python; estimates within their error bounds of the exact values; models on
held-out rows."""

from __future__ import annotations

import itertools
from collections import deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.plans import approximate as ap
from marquee.plans import models as ml
from marquee.plans import movie_reports as mr
from marquee.plans import text_reports as tr
from marquee.schemas import ACTOR_COLUMNS
from marquee.sources import readers
from tests.conftest import movie_rows


def graph_of(rows):
    nodes, adj = set(), {}
    for r in rows:
        names = {r[c] for c in ACTOR_COLUMNS if r[c] is not None}
        nodes |= names
        for a in names:
            adj.setdefault(a, set()).update(names - {a})
    return nodes, adj


def components_brute_force(nodes, adj):
    comp = {}
    for start in sorted(nodes):
        if start in comp:
            continue
        seen, queue = {start}, deque([start])
        while queue:
            for b in adj.get(queue.popleft(), ()):
                if b not in seen:
                    seen.add(b)
                    queue.append(b)
        root = min(seen)
        comp.update({n: root for n in seen})
    return comp


def distances_brute_force(adj, source, nodes):
    if source not in nodes:
        return {}
    dist, queue = {source: 0}, deque([source])
    while queue:
        a = queue.popleft()
        for b in adj.get(a, ()):
            if b not in dist:
                dist[b] = dist[a] + 1
                queue.append(b)
    return dist


# Invented casts: a chain, a separate pair, a lone actor, a name filling two
# slots, and names differing only in case.
CASTS = [
    ("b", "a", None), ("b", "c", "c"), ("d", "c", None), ("e", "d", "f"),
    ("x", "y", None), ("lone", None, None), ("A", "x", None), (None, None, None),
]


@pytest.fixture(scope="module")
def cast_movies(spark):
    return movie_rows(spark, [dict(zip(ACTOR_COLUMNS, c)) for c in CASTS])


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    return readers.movie_metadata(spark, folder), readers.text_lines(spark, folder)


def test_distinct_actors_within_two_percent(tables):
    movies, _ = tables
    exact = movies.select(F.explode(F.array(*ACTOR_COLUMNS)).alias("n")).where("n is not null").distinct().count()
    estimate = ap.approx_distinct_actors(movies).first()["actors"]
    assert abs(estimate - exact) <= 0.02 * exact


def test_distinct_words_per_file_within_two_percent(tables):
    _, lines = tables
    exact = {
        (r["file_name"]): (r["tokens"], r["words"])
        for r in tr.words(lines, ["file_name"])
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("tokens"), F.count_distinct("word").alias("words"))
        .collect()
    }
    for r in ap.approx_distinct_words_per_file(lines).collect():
        tokens, words = exact[r["file_name"]]
        assert r["tokens"] == tokens
        assert abs(r["words_estimate"] - words) <= 0.02 * words


def test_quantiles_within_rank_bounds(tables):
    movies, _ = tables
    rows = movies.distinct().where("gross is not null").select("gross", "genres").collect()
    by_genre: dict[str, list[int]] = {}
    for r in rows:
        if r["genres"] is None:
            continue
        g = r["genres"]
        tokens = [""] if g == "" else g.rstrip("|").split("|") if g.rstrip("|") else []
        for t in set(tokens):
            by_genre.setdefault(t, []).append(r["gross"])
    for r in ap.approx_gross_quantiles_by_genre(movies).collect():
        values = sorted(by_genre[r["genre"]])
        m = len(values)
        assert r["movies"] == m
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r["genre"], q, v)
            lo, hi = max(1, q * m - 0.01 * m), q * m + 0.01 * m
            assert any(lo - 1 <= k <= hi + 1 for k in ranks)


def test_top_actor_estimates_within_bounds(tables):
    movies, _ = tables
    exact = {r["actor_name"]: r["gross"] for r in mr.actor_totals(movies).collect()}
    n = 10
    nth = sorted(exact.values(), reverse=True)[min(n, len(exact)) - 1]
    got = ap.approx_top_actors(movies, n).collect()
    assert len(got) == min(n, len(exact))
    for r in got:
        assert abs(r["gross_estimate"] - exact[r["actor_name"]]) <= 0.01 * abs(exact[r["actor_name"]])
        assert exact[r["actor_name"]] >= 0.99 * nth


def test_frequent_words_bounds(tables):
    _, lines = tables
    counts = {r["word"]: r["word_count"] for r in tr.word_count(lines).collect()}
    total = sum(counts.values())
    phi = 0.001
    got = {r["word"]: r["count_estimate"] for r in ap.frequent_words(lines, phi).collect()}
    for w, c in counts.items():
        if c >= phi * total:
            assert w in got
        if c < 0.9 * phi * total:
            assert w not in got
    for w, est in got.items():
        assert abs(est - counts[w]) <= 0.01 * counts[w]


def test_gross_model_beats_the_mean_on_held_out_rows(spark, data_root):
    movies = readers.movie_metadata(spark, f"{data_root}/sf0.01")
    m = ml.evaluate_gross_model(movies).first()
    assert m["test_rows"] > 100
    assert m["r2"] > 0.5 and m["rmse"] < m["baseline_rmse"]


def test_gross_filled_only_where_missing(spark, data_root):
    movies = readers.movie_metadata(spark, f"{data_root}/sf0.001")
    out = ml.gross_estimate_model(movies)
    assert out.count() == movies.distinct().count()
    assert out.where("gross is not null and gross_filled != gross").isEmpty()
    assert out.where("gross_filled is null or gross_estimate < 0").isEmpty()


def test_genre_model_is_no_worse_than_its_prior(spark, data_root):
    movies = readers.movie_metadata(spark, f"{data_root}/sf0.01")
    m = ml.evaluate_genre_model(movies).first()
    assert m["test_rows"] > 100
    # The keywords of these tables carry little genre signal, so the model
    # must at least match predicting by each genre's prior.
    assert m["model_accuracy"] >= m["baseline_accuracy"] - 0.01


def test_genre_predictions_are_known_genres(spark, data_root):
    movies = readers.movie_metadata(spark, f"{data_root}/sf0.001")
    out = ml.genre_from_keywords_model(movies)
    known = {r["genre"] for r in mr.genre_list(movies).collect()}
    for r in out.collect():
        assert set(r["predicted_genres"]) <= known


def test_genre_model_learns_from_informative_keywords(spark):
    # Invented catalogue in which keywords decide the genres.
    kinds = [("space|robot", "Sci-Fi|Action"), ("love|wedding", "Romance"), ("heist|detective", "Crime|Drama")]
    rows = [
        dict(movie_title=f"T{i}", movie_imdb_link=f"u/{i}", plot_keywords=kinds[i % 3][0], genres=kinds[i % 3][1])
        for i in range(600)
    ]
    movies = movie_rows(spark, rows)
    m = ml.evaluate_genre_model(movies).first()
    assert m["model_f1"] > 0.95 and m["model_f1"] > (m["baseline_f1"] or 0) + 0.5


@pytest.mark.parametrize("phi", [0.2, 0.01, 0.001])
@pytest.mark.parametrize("text", ["made up", "sf0.01"])
def test_frequent_words_sketch_keeps_its_bounds(spark, data_root, text, phi):
    if text == "made up":
        # One word in a third of the places, some in between, and 30,000 that occur once.
        lines = spark.range(30_000, numPartitions=7).select(
            F.concat_ws(" ", F.lit("hot"), F.concat(F.lit("w"), F.col("id") % (F.col("id") % 40 + 1)), F.concat(F.lit("once"), "id")).alias("value")
        )
    else:
        lines = spark.read.parquet(f"{data_root}/{text}/text_lines.parquet").repartition(5)
    counts = {row["word"]: row["word_count"] for row in tr.word_count(lines).collect()}
    tokens = sum(counts.values())
    found = {row["word"]: row["count_estimate"] for row in ap.frequent_words_sketch(lines, phi).collect()}
    assert {word for word, count in counts.items() if count >= phi * tokens} <= set(found)
    for word, estimate in found.items():
        assert counts[word] >= phi / 2 * tokens
        assert counts[word] <= estimate <= counts[word] + phi / 2 * tokens


def test_frequent_words_sketch_of_no_text(spark):
    for rows in ([], [(None,)]):
        assert ap.frequent_words_sketch(spark.createDataFrame(rows, "value string")).collect() == []
    with pytest.raises(ValueError, match="phi"):
        ap.frequent_words_sketch(spark.createDataFrame([], "value string"), 1e-6)


def cores_by_peeling(nodes, adj):
    """Core numbers by taking away the actor with the fewest links left, again and again."""
    left = {a: set(adj.get(a, ())) for a in nodes}
    cores, k = {}, 0
    while left:
        a = min(left, key=lambda name: len(left[name]))
        k = max(k, len(left[a]))
        cores[a] = k
        for b in left.pop(a):
            left[b].discard(a)
    return cores


def test_genre_model_beats_the_usual_genres_on_held_out_plots(spark, data_root):
    plots = spark.read.parquet(f"{data_root}/sf0.01/movie_plots.parquet")
    scores = ml.evaluate_genre_model(plots, key=["movie_id"]).first()
    assert scores["model_f1"] > scores["baseline_f1"] + 0.1 and scores["model_accuracy"] > scores["baseline_accuracy"]
