"""Small corpora with odd rows, shared by the tests of the corpus operators."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame, SparkSession

#: Besides what the operators read, columns named like their own results.
SCHEMA = "doc_id bigint, text string, source string, size int, row string, shard string, score string, bucket int, key string"


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents from (doc_id, text, source) rows."""
    return spark.createDataFrame([(*row, 7, "r", "s", None, 3, "k") for row in rows], SCHEMA)


def prose(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=draw.randint(2, 5))) for _ in range(words)]


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Copies, near copies, repeated rows, nulls, empty and very long texts."""
    base = prose(1, 120)
    rows = [(10, " ".join(base), "a"), (3, " ".join(base).upper(), "b"), (3, " ".join(base).upper(), "b")]
    for i in range(12):
        near = list(base)
        near[i * 9] = f"changed{i}"
        rows.append((20 + i, ", ".join(near), "a"))
    shared = prose(2, 40)
    rows += [(50 + i, " ".join(prose(100 + i, 60) + shared), "c") for i in range(8)]
    rows += [
        (90, None, "a"), (91, "", None), (92, "", "a"), (93, "!!! ???", "b"), (94, "!!! ???", "b"), (95, "two words", None),
        (96, "Two words.", "é"), (97, "x" * 100_000, "a"), (98, " ".join(prose(7, 20_000)), "b"),
        (None, "no id " * 9, "a"), (None, "another one without an id", "a"), (-5, "naïve café ÉCOLE 日本語   \x00 end", "b"),
    ]
    return rows


@pytest.fixture(scope="session")
def odd(spark, odd_rows) -> DataFrame:
    return documents(spark, odd_rows).repartition(3).cache()


@pytest.fixture(scope="session")
def nothing(spark) -> DataFrame:
    return documents(spark, [])
