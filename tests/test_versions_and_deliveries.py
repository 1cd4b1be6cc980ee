"""Client versions, repeated deliveries, request delays, and cases that once
lost or changed rows: late request files, large ranks and odd separators."""

from __future__ import annotations

from datetime import datetime, timedelta

import duckdb
import pytest
from pyspark.sql import functions as F
from marquee.operators.relational import top_k_per_group
from marquee.plans import requests, text_reports
from marquee.schemas import REQUEST_SCHEMA, TEXT_LINE_SCHEMA

T0 = datetime(2026, 3, 1)


def at(hours: float) -> datetime:
    return T0 + timedelta(hours=hours)


def test_request_delays_count_retries_once(spark):
    rows = [(i, at(0), at(0) + timedelta(microseconds=i), "a", None, None) for i in range(1, 101)] * 2
    rows.append((500, at(1), at(0), "b", None, None))
    delays = {r.job_name: tuple(r)[1:] for r in requests.request_delay_by_job(spark.createDataFrame(rows, REQUEST_SCHEMA)).collect()}
    assert delays["a"][:2] == (100, 1) and delays["a"][5] == 100
    assert all(abs(got - wanted) <= 1 for got, wanted in zip(delays["a"][2:5], (50, 90, 99)))
    assert delays["b"] == (1, *[-3_600_000_000] * 5)


@pytest.mark.parametrize("n", [10, 1000, 1001, 10_001])
def test_ranks_have_one_type_for_every_n(spark, n):
    rows = spark.range(3000).select((F.col("id") % 2).alias("g"), "id")
    top = top_k_per_group(rows, "g", [F.desc("id")], n)
    assert dict(top.dtypes)["rank"] == "int"
    assert top.count() == 2 * min(n, 1500) and top.where("id + 2 * rank <> 3000 + g").count() == 0


def test_words_may_hold_other_line_separators(spark, tmp_path):
    line = "a\rb c\u0085d c\u0085d e\u2028f a\rb a\rb"
    lines = spark.createDataFrame([(1, "f", 1, line)], TEXT_LINE_SCHEMA)
    expected = {("a\rb", 3), ("c\u0085d", 2), ("e\u2028f", 1)}
    assert {tuple(r) for r in text_reports.save_word_count(lines, str(tmp_path / "out")).collect()} == expected
    assert {tuple(r) for r in text_reports.read_word_count_output(spark, str(tmp_path / "out")).collect()} == expected


def test_a_number_followed_by_a_line_break_is_rejected(spark):
    rows = [(i, at(0), at(0), "top_actors", body, None) for i, body in enumerate(['top = "10"', 'top = "10\n"', "top = 10\n"])]
    checked = requests.validation_columns(spark.createDataFrame(rows, REQUEST_SCHEMA)).collect()
    assert [(r.valid, r.reason) for r in sorted(checked)] == [(True, None), (False, "bad_number"), (False, "bad_number")]
