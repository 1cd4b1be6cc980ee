"""Columns of the corpus jobs against plain Python, over tables with nulls, repeated
rows and empty texts."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from marquee.llm import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def texts(spark, folder):
    """(doc_id, text) of every document."""
    return [tuple(row) for row in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda found: found[0].lower(), text)


def test_shuffled_documents(spark, folder, texts):
    rows = jobs.shuffled_documents(spark, folder).collect()
    found = Counter((row["doc_id"], row["size"], row["text_crc32"]) for row in rows)
    assert found == Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts)
    slots = defaultdict(list)
    for row in rows:
        slots[row["shard"]].append(row["slot"])
    assert sorted(slots) == list(range(16)) and all(sorted(own) == list(range(len(own))) for own in slots.values())
    counts = [len(own) for own in slots.values()]
    assert max(counts) - min(counts) <= 1 and {row["law"] for row in rows} == {"rows"}


def base_secrets(text: str) -> list[tuple[int, int, int]]:
    kinds = [
        (re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[2]) >= 6),
        (re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
        (re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 24),
    ]
    return sorted((m.start(), kind, m.end()) for kind, (pattern, holds) in enumerate(kinds) for m in pattern.finditer(text) if holds(m))


def test_secrets_found(spark, folder, texts):
    names = ("assign", "access", "hex")
    wanted = Counter()
    for i, text in texts:
        spans = base_secrets(text or "")
        wanted[i, *[sum(kind == k for _, kind, _ in spans) for k in range(3)], sha256(",".join(f"{names[k]}:{a}:{b}" for a, k, b in spans))] += 1
    rows = jobs.secrets_found(spark, folder).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256").collect()
    assert Counter(map(tuple, rows)) == wanted and sum(sum(key[1:4]) for key in wanted) > 0


def test_benchmark_passages(spark, folder, texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect():
        words = word.findall(lower(text or ""))
        size = min(13, len(words))
        for i in range(len(words) - size + 1) if size else ():
            windows[tuple(words[i : i + size])].add("" if item is None else str(item))
    sizes = {len(window) for window in windows}
    wanted = Counter()
    for i, text in texts:
        words, hit, items = word.findall(lower(text or "")), set(), set()
        for size in sizes:
            for a in range(len(words) - size + 1):
                if found := windows.get(tuple(words[a : a + size])):
                    hit.update(range(a, a + size))
                    items |= found
        wanted[i, len(words), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(words)] += 1
    assert Counter(map(tuple, jobs.benchmark_passages(spark, folder).collect())) == wanted


def test_exact_duplicate_groups(spark, folder, texts):
    groups = defaultdict(list)
    for i, text in texts:
        groups[lower(text or "")].append(i)
    wanted = Counter((i, max(ids), len(ids), i == max(ids), sha256(text)) for text, ids in groups.items() for i in ids)
    rows = jobs.exact_duplicate_groups(spark, folder).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert Counter(map(tuple, rows)) == wanted


@pytest.mark.parametrize("job", [jobs.toxic_documents, jobs.document_quality])
def test_classifiers_hold_out_a_third_and_score_every_document(spark, folder, texts, job):
    rows = job(spark, folder).collect()
    limit = 0.7 if job is jobs.toxic_documents else 0.5
    assert Counter(row["doc_id"] for row in rows) == Counter(i for i, _ in texts)
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == int(row["score"] >= limit)
