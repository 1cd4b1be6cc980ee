"""Splitting, word counts and CSV-line parsing against brute-force Python."""

from __future__ import annotations

import csv
import io
import itertools
import re

import numpy
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.splitting import java_split
from marquee.plans import text_reports as tr
from marquee.schemas import MOVIE_FIELDS, MOVIE_HEADER, MOVIE_LINE_SCHEMA, TEXT_LINE_SCHEMA


def java_split_brute_force(text: str, sep: str) -> list[str]:
    """Java's String.split with a literal one-character separator."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_java_split_on_every_short_string(spark):
    strings = ["".join(p) for n in range(6) for p in itertools.product("a|", repeat=n)]
    df = spark.createDataFrame([(s,) for s in strings], "v string")
    got = {r["v"]: r["t"] for r in df.select("v", java_split("v", "|").alias("t")).collect()}
    for s in strings:
        assert got[s] == java_split_brute_force(s, "|"), s


def test_java_split_of_null_is_null(spark):
    df = spark.createDataFrame([(None,)], "v string")
    assert df.select(java_split("v", " ").alias("t")).first()["t"] is None


# Invented corpus lines with the awkward cases: runs of spaces, blank lines,
# tabs, punctuation and both Unicode forms of an accented word.
LINES = ["a b a", " a  b ", "", "  ", "A b,", "tab\there x", "café café", "b c d"]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(i + 1, f"f{i % 2}.txt", i + 1, v) for i, v in enumerate(LINES)]
    return spark.createDataFrame(rows, TEXT_LINE_SCHEMA)


def test_word_count_matches_brute_force(lines):
    expected: dict[str, int] = {}
    for v in LINES:
        for w in java_split_brute_force(v, " "):
            expected[w] = expected.get(w, 0) + 1
    got = {r["word"]: r["word_count"] for r in tr.word_count(lines).collect()}
    assert got == expected
    assert got[""] == 3 and got["a"] == 3 and got["A"] == 1 and got["b,"] == 1


def test_tokenize_words_positions(lines):
    got = sorted((r["line_id"], r["position"], r["word"]) for r in tr.tokenize_words(lines).collect())
    expected = sorted(
        (i + 1, p + 1, w) for i, v in enumerate(LINES) for p, w in enumerate(java_split_brute_force(v, " "))
    )
    assert got == expected


def test_word_count_by_file_sums_to_word_count(lines):
    per_file = tr.word_count_by_file(lines).groupBy("word").agg(F.sum("word_count").alias("n"))
    whole = {r["word"]: r["word_count"] for r in tr.word_count(lines).collect()}
    assert {r["word"]: r["n"] for r in per_file.collect()} == whole


def test_saved_word_count_round_trips_and_refuses_existing_folder(spark, lines, tmp_path):
    path = str(tmp_path / "counts")
    saved = {r["word"]: r["word_count"] for r in tr.save_word_count(lines, path).collect()}
    assert saved == {r["word"]: r["word_count"] for r in tr.word_count(lines).collect()}
    text = sorted(r["value"] for r in spark.read.text(path).collect())
    assert "(,3)" in text and "(b,,1)" in text
    with pytest.raises(Exception):
        tr.save_word_count(lines, path)


def test_top_words_orders_by_count_then_word(lines):
    got = [(r["word"], r["word_count"]) for r in tr.top_words(lines, 3).collect()]
    assert got == [("", 3), ("a", 3), ("b", 2)]


# Parsing landed CSV lines.

INT_RE = re.compile(r"-?[0-9]+")
DEC_RE = re.compile(r"-?[0-9]+(\.[0-9]+)?")
RANGES = {T.LongType: (-(2**63), 2**63 - 1), T.IntegerType: (-(2**31), 2**31 - 1)}


def parse_brute_force(value: str):
    """Fields split at commas outside double quotes, quotes removed."""
    return next(csv.reader(io.StringIO(value)))


def typed_brute_force(text, data_type):
    if text is None or text == "":
        return None
    if isinstance(data_type, (T.LongType, T.IntegerType)):
        if not INT_RE.fullmatch(text):
            return None
        lo, hi = RANGES[type(data_type)]
        v = int(text)
        return v if lo <= v <= hi else None
    if isinstance(data_type, T.FloatType):
        # The column holds 32-bit floats.
        return float(numpy.float32(float(text))) if DEC_RE.fullmatch(text) else None
    return text


def reason_brute_force(value: str):
    fields = parse_brute_force(value)
    if len(fields) != 28:
        return "field_count"
    for text, (_, t) in zip(fields, MOVIE_FIELDS):
        if isinstance(t, (T.LongType, T.IntegerType, T.FloatType)) and text != "":
            if typed_brute_force(text, t) is None:
                return "bad_number"
    return None


def _line(fields):
    return ",".join(f'"{f}"' if "," in f else f for f in fields)


GOOD = ["Color", "Ann Lee", "10", "90", "5", "6", "Bo", "7", "1000", "Drama|War", "Cy", "Title, The ",
        "42", "8", "Di", "0", "kw|kw2", "http://x/1", "3", "English", "USA", "PG", "500", "2001", "4", "7.5",
        "1.85", "12"]


def _with(i, v):
    f = list(GOOD)
    f[i] = v
    return _line(f)


# Invented landed lines covering the malformed shapes.
VALUES = [
    MOVIE_HEADER,
    _line(GOOD),
    "",
    _with(8, "N/A"),
    _with(8, "12.5"),
    _with(8, "1,000"),
    _with(25, "6,5"),
    _with(25, "6"),
    _with(3, "99999999999"),
    _with(8, "99999999999"),
    _with(8, "-12"),
    _with(8, " 12"),
    _with(8, "+12"),
    _with(25, "1e3"),
    _with(8, ""),
    _line(GOOD[:20]),
    _line(GOOD + ["x", "y", "z"]),
    " " + _line(GOOD),
]


@pytest.fixture(scope="module")
def landed(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(100 + i, "f.csv", i + 1, v, t0, t0 + dt.timedelta(seconds=90.5)) for i, v in enumerate(VALUES)]
    return spark.createDataFrame(rows, MOVIE_LINE_SCHEMA)
