"""The report jobs over CSV and text files written from the test tables give
the same JSON rows as the reports over the Parquet tables."""

from __future__ import annotations

import json

import pytest
from marquee.operators.relational import union_all
from marquee.plans import movie_reports as mr
from marquee.schemas import ACTOR_COLUMNS
from marquee.sources import readers


@pytest.fixture(scope="module")
def files(spark, data_root, tmp_path_factory):
    folder = f"{data_root}/sf0.001"
    root = tmp_path_factory.mktemp("files")
    keep_spaces = dict(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    movies = readers.movie_metadata(spark, folder)
    movies.write.csv(str(root / "movies"), header=True, **keep_spaces)
    readers.client_registry(spark, folder).write.csv(str(root / "clients"), **keep_spaces)
    readers.text_lines(spark, folder).select("value").write.text(str(root / "text"))
    # In a CSV file an empty field reads as null, so an empty text cannot
    # survive the trip; compare with the tables read that way.
    return as_read_from_csv(movies), str(root)


def as_read_from_csv(df):
    from pyspark.sql import functions as F

    return df.select(
        *[F.when(F.col(c) != F.lit(""), F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes]
    )


def as_json(df):
    return [json.loads(r[0]) for r in df.collect()]


def test_csv_round_trip_keeps_every_row(spark, files):
    movies, root = files
    back = readers.read_movies_csv(spark, f"{root}/movies")
    assert back.exceptAll(movies).isEmpty() and movies.exceptAll(back).isEmpty()


def test_credits_equal_a_union_of_the_three_slots(spark, files):
    movies, _ = files
    from pyspark.sql import functions as F

    distinct = movies.distinct()
    slots = [
        distinct.select(F.col(c).alias("actor_name"), F.coalesce("gross", F.lit(0).cast("bigint")).alias("gross"))
        for c in ACTOR_COLUMNS
    ]
    credits = mr.actor_credit_rows(movies).select("actor_name", "gross")
    union = union_all(slots)
    assert credits.exceptAll(union).isEmpty() and union.exceptAll(credits).isEmpty()
