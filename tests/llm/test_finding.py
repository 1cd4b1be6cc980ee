"""Operators that search texts, against plain Python over whole texts."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm import decontamination, licenses, piece_counts, secrets, toxicity
from marquee.llm.words import hash_words, window_hashes
from tests.llm.conftest import documents, prose

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().lower())


def test_words_are_cut_within_each_text(odd_rows):
    texts = [text for _, text, _ in odd_rows]
    words = hash_words(pa.array(texts))
    cut = [[words.data[a:b].tobytes() for a, b in zip(words.start[i:j], words.end[i:j])] for i, j in zip(words.first, words.first[1:])]
    assert cut == [words_of(t) for t in texts]
    flat = [w for own in cut for w in own]
    assert len({(w, h) for w, h in zip(flat, words.hashes.tolist())}) == len(set(flat)) == len(set(words.hashes.tolist()))
    start, hashes = window_hashes(words, 3)
    windows = [tuple(own[i : i + 3]) for own in cut for i in range(len(own) - 2)]
    assert len(start) == len(windows) and len(set(hashes.tolist())) == len(set(windows))


@pytest.mark.parametrize("at_once", [1, 200_000])
def test_benchmark_passages(spark, odd, odd_rows, at_once):
    passage = prose(2, 40)
    items = [(1, " ".join(passage[5:30])), (2, "Two WORDS"), (3, None), (4, "..."), (5, " ".join(prose(9, 30))), (None, "école"), (2, "café")]
    found = decontamination.find_benchmark_passages(odd, spark.createDataFrame(items, "item_id bigint, text string"), ["doc_id", "text"], at_once)

    def expected(text):
        words, hit, ids = words_of(text), set(), set()
        for item, wanted in items:
            wanted = words_of(wanted)
            size = min(13, len(wanted))
            windows = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    ids.add("" if item is None else str(item))
        return len(words), len(hit), sorted(ids)

    got = sorted(((r["row"]["doc_id"] or 0, r["row"]["text"] or "", r["n_words"], r["n_hit"], r["items"]) for r in found.collect()))
    assert got == sorted((i or 0, t or "", *expected(t)) for i, t, _ in odd_rows)
    assert any(row[3] for row in got)


def test_a_large_benchmark_is_cut_down_to_what_occurs(spark, monkeypatch):
    texts = [prose(seed, 200) for seed in range(6)]
    docs = documents(spark, [(i, " ".join(text), "a") for i, text in enumerate(texts)] + [(6, None, "a")])
    # 4,001 items that occur nowhere, a passage in one text, and an item of two words that another one holds.
    items = [(i, f"absent{i} " * 20) for i in range(4001)] + [(5000, " ".join(texts[2][50:80])), (5001, " ".join(texts[4][7:9]))]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    passes = []
    search = decontamination._search
    monkeypatch.setattr(decontamination, "_search", lambda *args: passes.append(args) or search(*args))
    found = decontamination.find_benchmark_passages(docs, benchmark, ["doc_id"], 1000)
    assert len(passes) == 1
    found = {r["row"]["doc_id"]: (r["n_hit"], r["items"]) for r in found.collect()}
    assert found[2][0] >= 30 and "5000" in found[2][1]
    assert found[4][0] >= 2 and "5001" in found[4][1]
    whole = decontamination.find_benchmark_passages(docs, benchmark, ["doc_id"])
    assert found == {r["row"]["doc_id"]: (r["n_hit"], r["items"]) for r in whole.collect()}


def test_passages_are_dropped_or_cut_out(spark):
    passage, own = prose(3, 20), prose(4, 500)
    docs = documents(spark, [(1, " ".join(passage + own[:50]), "a"), (2, f"{' '.join(own)} {' '.join(passage)}.", "a"), (3, None, "a")])
    benchmark = spark.createDataFrame([(1, " ".join(passage))], "item_id bigint, text string")
    left = decontamination.drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [2, 3]
    cut = {r.doc_id: r.text for r in decontamination.remove_passages(docs, benchmark).collect()}
    assert cut == {1: " " + " ".join(own[:50]), 2: " ".join(own) + " .", 3: None}


def test_no_rows_give_no_rows(spark, nothing):
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert decontamination.find_benchmark_passages(nothing, benchmark).count() == 0
    assert licenses.find_licenses(nothing).count() == 0
    assert secrets.find_secrets(nothing, secrets.train(nothing)).count() == 0
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert toxicity.find_passages(nothing, toxicity.train(nothing, labels)).count() == 0


def test_notices_are_found_however_they_are_laid_out(spark, odd):
    rows = [
        (1, "Some code.\nRELEASED under\n   the MIT license!\nMore code.", "a"),
        (2, "licensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0.", "a"),
        (3, "the license of the work under which it is released", "a"),
        (4, None, "a"),
    ]
    found = {r["row"]["doc_id"]: [(x.license, x.score) for x in r.licenses] for r in licenses.find_licenses(documents(spark, rows)).collect()}
    assert found == {1: [("MIT", 1.0)], 2: [("CC-BY-NC-4.0", 1.0), ("Apache-2.0", 1.0)], 3: [], 4: []}
    assert licenses.find_licenses(odd).where("size(licenses) > 0").count() == 0


def notices_by_search(text: str, templates: list[tuple[str, str]], threshold: float = 0.8) -> list[tuple[str, float]]:
    """Every stretch of a text against every template, the best ones first."""
    words = words_of(text)
    pairs = list(zip(words, words[1:]))
    found = []
    for name, template in templates:
        own = words_of(template)
        own = Counter(zip(own, own[1:]))
        for i in range(len(pairs)):
            best = (0.0, 0, 0)
            for j in range(i + 1, len(pairs) + 1):
                if pairs[i] in own and pairs[j - 1] in own:
                    common = (Counter(pairs[i:j]) & own).total()
                    best = max(best, (2 * common / (j - i + own.total()), -j, common))
            if best[0] >= threshold:
                found.append((-best[2], -best[0], i, -best[1], name))
    taken, notices = set(), []
    for _, score, i, j, name in sorted(found):
        if not taken & set(range(i, j + 1)):
            taken |= set(range(i, j + 1))
            notices.append((i, name, pytest.approx(-score)))
    return [(name, score) for _, name, score in sorted(notices, key=lambda notice: notice[0])]


def test_notices_equal_a_search_of_every_stretch(spark):
    draw = random.Random(11)
    # Made-up notices; in the second the opening recurs.
    templates = [("one", "use of this work is free for all who name the author of it"), ("two", "the work and the work and the work of others is free"), ("three", "use of this work is free for all")]
    texts = []
    for _ in range(60):
        words = draw.choice(templates)[1].split() + draw.choice([[], draw.choice(templates)[1].split()])
        for _ in range(draw.randint(0, 5)):
            words.insert(draw.randrange(len(words)), draw.choice(["really", "the", "work", "free"]))
        texts.append(" ".join(prose(draw.randrange(99), 5) + words + prose(draw.randrange(99), 4)))
    found = licenses.find_licenses(documents(spark, [(i, text, "a") for i, text in enumerate(texts)]), templates).collect()
    assert {r["row"]["doc_id"]: [(x.license, x.score) for x in r.licenses] for r in found} == {
        i: notices_by_search(text, templates) for i, text in enumerate(texts)
    }


def test_standard_headers_and_similar_licences_are_told_apart(spark):
    header = (
        "Copyright (C) 2020 Somebody\n\n This program is free software: you can redistribute it and/or modify\n it under the terms of the GNU "
        "General Public License as published by\n the Free Software Foundation, either version 3 of the License, or\n (at your option) any later version.\n"
    )
    bsd = dict(licenses.NOTICES)["BSD-3-Clause"].replace("the copyright holder", "Example Labs")
    texts = [header, header.replace("version 3", "version 2"), licenses.BSD_CONDITIONS, bsd]
    found = licenses.find_licenses(documents(spark, [(i, text, "a") for i, text in enumerate(texts)])).collect()
    assert {r["row"]["doc_id"]: [x.license for x in r.licenses] for r in found} == {0: ["GPL-3.0"], 1: ["GPL-2.0"], 2: ["BSD-2-Clause"], 3: ["BSD-3-Clause"]}


def test_every_notice_is_found_in_its_own_text(spark):
    found = licenses.find_licenses(documents(spark, [(i, text, "a") for i, (_, text) in enumerate(licenses.NOTICES)])).collect()
    assert {r["row"]["doc_id"]: [(x.license, x.score) for x in r.licenses] for r in found} == {
        i: [(name, 1.0)] for i, (name, _) in enumerate(licenses.NOTICES)
    }


def test_patterns_and_random_strings(spark):
    # All credentials here are made up for the test.
    draw = random.Random(5)
    key = "".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=40))
    texts = {
        1: 'é Password: "hunter22" and token=abc, api-key API_KEY = x.y-z_0',
        2: f"AKIA{'B7' * 9} AKIAB {'0af9' * 7} {'0af9' * 5}",
        3: f"the value {key} of unrecognisable_identifiers and internationalisation",
        4: None,
        5: "secret: token: abcdefgh",
    }
    ordinary = [(100 + i, " ".join(a + b for a, b in zip(prose(i, 300), prose(i + 50, 300))) + " unrecognisable internationalisation", "a") for i in range(20)]
    docs = documents(spark, [(i, t, "a") for i, t in texts.items()] + ordinary)
    scanned = secrets.find_secrets(docs, secrets.train(docs.where("doc_id <> 3"))).collect()
    found = {r["row"]["doc_id"]: [(x.kind, (texts.get(r["row"]["doc_id"]) or "")[x.start : x.stop]) for x in r.secrets] for r in scanned}
    assert found[1] == [("assign", 'Password: "hunter22'), ("assign", "API_KEY = x.y-z_0")]
    # Too short for the hex pattern, the last string still looks random.
    assert found[2] == [("access", "AKIA" + "B7" * 9), ("hex", "0af9" * 7), ("random", "0af9" * 5)]
    assert found[3] == [("random", key)]
    assert found[4] == found[5] == []
    assert not any(found[i] for i, _, _ in ordinary)


def greedy(word: bytes, vocabulary: set[bytes]) -> int:
    count = at = 0
    longest = max(map(len, vocabulary))
    while at < len(word):
        at = max((end for end in range(at + 1, min(at + longest, len(word)) + 1) if word[at:end] in vocabulary), default=at + 1)
        count += 1
    return count


def test_piece_counts_equal_greedy_matching(spark, odd, odd_rows):
    draw = random.Random(3)
    vocabulary = {bytes(draw.choices(b"abcdefgh ", k=draw.randint(1, 7))) for _ in range(600)} | {"é".encode(), b" x", b"xxxx"}
    counter = piece_counts.PieceCounter(sorted(vocabulary))
    for _ in range(3000):
        word = bytes(draw.choices(b"abcdefgh ", k=draw.randint(0, 25)))
        assert counter.count(word) == greedy(word, vocabulary)
    got = piece_counts.count_pieces(odd, sorted(vocabulary), ["doc_id", "text"]).collect()
    assert len(got) == len(odd_rows)
    for r in got:
        text = (r["row"]["text"] or "").encode()
        words = piece_counts.WORD.findall(text)
        assert b"".join(words) == text and r.n_bytes == len(text) and r.n_words == len(words)
        assert r.n_pieces == sum(greedy(w, vocabulary) for w in words)


def test_best_segment_is_the_best_of_all():
    draw = np.random.default_rng(1)
    for size in range(0, 40):
        scores = draw.integers(-4, 4, size).astype(float)
        segments = toxicity.rising_segments(scores)
        sums = np.concatenate([[0], np.cumsum(scores)])
        best = max((sums[b] - sums[a] for a in range(size) for b in range(a + 1, size + 1)), default=0)
        assert max([s[2] for s in segments], default=0) == max(best, 0)
        assert all(a < b <= c for (_, b, _), (a, c, _) in zip(segments, segments[1:]) if a < b) or all(x[1] <= y[0] for x, y in zip(segments, segments[1:]))


def test_toxic_texts_held_out_of_training(spark):
    # The insults are made up for the test.
    rows, labels = [], []
    for i in range(600):
        words = prose(i, 150)
        toxic = i % 5 == 0
        if toxic:
            for k in range(6):
                words[20 + 7 * k] = ("zorgface", "blimhead", "quogbrain", "snarfwit")[(i + k) % 4]
        rows.append((i, " ".join(words), "a"))
        labels.append((i, int(toxic)))
    docs = documents(spark, rows + [(None, None, "a"), (1000, "", "a")])
    learned = spark.createDataFrame([x for x in labels if zlib.crc32(str(x[0]).encode()) % 3 != 1] + [(None, 1), (7000, None)], "doc_id bigint, toxic int")
    scored = toxicity.find_passages(docs, toxicity.train(docs, learned)).collect()
    score = {r["row"]["doc_id"]: r.score for r in scored}
    assert len(scored) == 602 and all(0 <= s <= 1 for s in score.values())
    held = [(i, t) for i, t in labels if zlib.crc32(str(i).encode()) % 3 == 1]
    assert sum((score[i] >= 0.7) == bool(t) for i, t in held) >= 0.97 * len(held)
    assert score[None] < 0.5 and score[1000] < 0.5


def test_a_toxicity_score_depends_on_its_own_text_only():
    scores = np.arange(toxicity.TABLE, dtype=np.float32)
    alone = toxicity._word_scores(pa.array(["bad"]), scores)[1]
    assert toxicity._word_scores(pa.array(["bad", "bad", "so bad"]), scores)[1][1] == alone[0]
