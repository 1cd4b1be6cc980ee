"""Random landed CSV lines and request bodies against plain-Python rules."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

import numpy
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from marquee.plans import requests as rq
from marquee.schemas import MOVIE_FIELDS, REQUEST_SCHEMA

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

INT_RE = re.compile(r"-?[0-9]+")
DEC_RE = re.compile(r"-?[0-9]+(\.[0-9]+)?")
RANGES = {T.LongType: (-(2**63), 2**63 - 1), T.IntegerType: (-(2**31), 2**31 - 1)}

# Field texts: numbers in good and bad shapes, text with spaces, accents and
# commas (written quoted), and empties.
FIELD = st.sampled_from(
    ["", "0", "42", "-7", "007", "12.5", "6", "7.25", "-0.5", "1e3", "N/A", "+3", " 4", "4 ", "2147483648",
     "99999999999999999999", "Zoë", "Ann Lee", "a,b", "Title, The ", "Drama|War", "x"]
)


def quote(f: str) -> str:
    return f'"{f}"' if "," in f else f


def typed(text, data_type):
    if text is None or text == "":
        return None
    if isinstance(data_type, (T.LongType, T.IntegerType)):
        if not INT_RE.fullmatch(text):
            return None
        lo, hi = RANGES[type(data_type)]
        return int(text) if lo <= int(text) <= hi else None
    if isinstance(data_type, T.FloatType):
        # The column holds 32-bit floats.
        return float(numpy.float32(float(text))) if DEC_RE.fullmatch(text) else None
    return text


def reason(fields):
    if len(fields) != 28:
        return "field_count"
    for text, (_, t) in zip(fields, MOVIE_FIELDS):
        if isinstance(t, (T.LongType, T.IntegerType, T.FloatType)) and text != "" and typed(text, t) is None:
            return "bad_number"
    return None


LINES = st.lists(st.lists(FIELD, min_size=24, max_size=31), min_size=1, max_size=8)


KEYS = st.sampled_from(["top", "Top", "params", "genero", "param", "idCliente", "limit", ""])
VALUES = st.sampled_from(
    ["10", "007", "-1", "5.5", "ten", "", "2147483647", "2147483648", '"12"', "Dee;3", " Dee ;4", "Dee", ";5",
     "Dee;x", '"Music"', "Sci-Fi", '"', '""']
)
JOBS = st.sampled_from(sorted(rq.REQUIRED_KEY))
BODIES = st.one_of(
    st.none(),
    st.sampled_from(["", "top 10", "="]),
    st.builds(lambda k, sp1, sp2, v: f"{k}{sp1}={sp2}{v}", KEYS, st.sampled_from(["", " ", "  "]),
              st.sampled_from(["", " ", "  "]), VALUES),
)


def validate(job, body):
    """The validation rules, written out in Python."""
    if body is None or "=" not in body:
        return False, "missing_param", None, None, None
    key, value = body.split("=", 1)
    key, value = key.strip(" "), value.strip(" ")
    if len(value) >= 2 and value.startswith('"') and value.endswith('"'):
        value = value[1:-1]
    if key != rq.REQUIRED_KEY[job]:
        return False, "missing_param", None, None, None

    def count(text):
        return int(text) if re.fullmatch(r"[0-9]+", text) and int(text) <= 2147483647 else None

    if job in rq.TOP_N_JOBS:
        n = count(value)
        return (True, None, n, None, None) if n is not None else (False, "bad_number", None, None, None)
    if job == "top_actors_for_director":
        if ";" not in value:
            return False, "bad_params", None, None, None
        director, rest = value.split(";", 1)
        n = count(rest)
        return (True, None, n, director, None) if n is not None else (False, "bad_number", None, None, None)
    if job == "movies_by_genre":
        return True, None, None, None, value
    return True, None, None, None, None


@SETTINGS
@given(st.lists(st.tuples(JOBS, BODIES), min_size=1, max_size=15))
def test_random_requests_validate_like_the_rules(spark, requests):
    rows = [(i, T0, T0, job, body, "c") for i, (job, body) in enumerate(requests)]
    got = {r["request_id"]: tuple(r)[2:] for r in rq.validate_requests(spark.createDataFrame(rows, REQUEST_SCHEMA)).collect()}
    for i, (job, body) in enumerate(requests):
        assert got[i] == validate(job, body), (job, body)


TEXTS = st.text(alphabet="ab| ", max_size=8)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(TEXTS, min_size=1, max_size=12, unique=True), st.lists(TEXTS, min_size=1, max_size=6, unique=True))
def test_substring_join_finds_exactly_the_contained_searches(spark, lists, searches):
    genre_lists = spark.createDataFrame([(t,) for t in lists], "genres string")
    searched = spark.createDataFrame([(g,) for g in searches], "genre string")
    got = sorted(tuple(r) for r in rq.genre_matches(genre_lists, searched).collect())
    expected = sorted((t, g) for t in lists for g in searches if g in t)
    assert got == expected
