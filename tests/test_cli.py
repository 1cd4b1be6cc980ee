"""The command line runs a job and prints or writes its result."""

from __future__ import annotations

import json

import pytest

import marquee.__main__
from marquee.__main__ import job_names, main


def test_lists_the_jobs():
    names = job_names()
    assert "top_actors" in names and "answer_report_requests" in names and "busiest_director" not in names


def test_prints_rows_as_json(spark, data_root, capsys):
    assert main(["top_actors", f"{data_root}/sf0.001", "n=3"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == 3 and set(json.loads(lines[0])) <= {"actor_name", "gross", "qtd_movies"}


def test_writes_the_whole_result(spark, data_root, tmp_path):
    out = str(tmp_path / "genres")
    assert main(["movies_matching_genre", f"{data_root}/sf0.001", "genre=Drama", "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_runs_a_report_over_a_csv_file(spark, data_root, tmp_path, capsys):
    csv = str(tmp_path / "movies")
    spark.read.parquet(f"{data_root}/sf0.001/movie_metadata.parquet").write.csv(csv, header=True)
    assert main(["top_directors", csv, "n=2", "--files"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == 2 and "director_name" in lines[0]


@pytest.mark.parametrize(
    "params", [["report=best_actors"], ["report=top_actors", "n=-1"], ["report=top_actors", "n=ten"], ["report=movies_by_genre"], ["report=genre_list", "n=3"]]
)
def test_wrong_report_parameters_end_the_call_before_spark_starts(params, monkeypatch, capsys):
    monkeypatch.setattr(marquee.__main__, "SparkSession", None)
    with pytest.raises(SystemExit):
        main(["movie_file_report", "/no/such/file.csv", *params, "--files"])
    assert "error:" in capsys.readouterr().err
