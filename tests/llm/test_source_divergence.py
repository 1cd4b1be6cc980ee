"""Source divergence against its SQL statement and plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from marquee.llm import source_divergence as sd
from tests.conftest import assert_same_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, term string, n int, value string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def rows(seed: int, number: int) -> list[tuple]:
    """Texts with short, long and very long terms, nulls and repeated rows."""
    draw = random.Random(seed)
    words = ["the", "The", "É", "é", "abcdefgh", "abcdefghi", "sixteen-letters!", "ABCDEFGHIJKLMNOP", "abcdefghijklmnopq", "日本語" * 9, "x" * 700, "z1z", "a_b"]
    words += ["".join(draw.choices("abcde", k=draw.randint(1, 20))) for _ in range(30)]
    made = []
    for i in range(number):
        lang, source = draw.choice(["en", "en", "de", "", None]), draw.choice(["a", "b", "c", None, "é"])
        text = draw.choice([None, ""]) if i % 17 == 0 else " ".join(draw.choices(words, k=draw.randint(1, 40)))
        made.append((i % 90, text, lang, source, "t", 1, "v"))
    return made + made[:20] + [(500, "alone here", "fr", "a", "t", 1, "v"), (501, None, "it", "a", "t", 1, "v"), (502, None, "it", "b", "t", 1, "v")]


def test_equals_its_sql_on_odd_rows(spark):
    docs = spark.createDataFrame(rows(1, 200), SCHEMA).repartition(5)
    con = duckdb.connect()
    con.register("documents", docs.toArrow())
    assert_same_rows(sd.source_divergence(docs), con, sd.SOURCE_DIVERGENCE_SQL)


def test_counts_equal_plain_counting_in_blocks_or_at_once(monkeypatch):
    texts = [text or "" for _, text, *_ in rows(2, 150)]
    data, at = sd.column_bytes(pa.array(texts))
    group = np.arange(len(texts)) % 3
    found = {}
    for of, terms, times, holding in sd.count_terms(data, at, group):
        found |= {(g, t): (n, d) for g, t, n, d in zip(of.tolist(), terms.to_pylist(), times.tolist(), holding.tolist())}
    wanted, docs = Counter(), Counter()
    for text, g in zip(texts, group.tolist()):
        own = Counter((g, term) for term in TERM.findall(lower(text)))
        wanted += own
        docs.update(own.keys())
    assert found == {key: (n, docs[key]) for key, n in wanted.items()}

    monkeypatch.setattr(sd, "BLOCK", 50)
    terms, times = sd._count_long(sd.column_bytes(pa.array([" ".join(texts)]))[0])
    assert dict(zip(terms.to_pylist(), times.tolist())) == Counter(TERM.findall(lower(" ".join(texts))))


@pytest.mark.parametrize("total", [3, 10**9, 10**13 + 7])
def test_shares_are_exact_beyond_64_bits(total):
    counts = np.array([0, 1, total // 3, total])
    assert sd._shares(counts, np.array(total)).tolist() == [1 + 10**9 * (n + 2) // total for n in counts.tolist()]


def test_empty_table(spark):
    assert sd.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
