"""The quality network: its gradients, whole texts, and accuracy on texts held out."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm import quality
from tests.llm.conftest import prose

# Made up for the test: ordinary words, and words spoilt by symbols.
SPOILT = ["%%%", "***", "!!", " |"]


def labelled(n: int, seed: int) -> list[tuple[int, str, int]]:
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        words, good = prose(1000 * seed + i, draw.randint(5, 400)), draw.random() < 0.7
        if not good:
            words = [word + draw.choice(SPOILT) for word in words]
        rows.append((i, " ".join(words), int(good)))
    return rows


def chunks_of(texts: list[str]):
    data, at = quality.column_bytes(pa.array(texts))
    start, first = quality.chunk_starts(at)
    return quality._chunk_bytes(data, start, np.repeat(at[1:], np.diff(first))), first


@pytest.mark.parametrize("name", ["code", "filters", "bias", "hidden", "output"])
def test_gradients_equal_differences_of_the_loss(name):
    net = {key: held.astype(np.float64) for key, held in quality.new_network(3).items()}
    texts = ["", "ab", " ".join(prose(1, 90)), " ".join(prose(2, 300))]
    chunks, first = chunks_of(texts)
    good = np.array([1, 0, 1, 0])
    found = quality.gradients(net, chunks, first, good)[name]

    def loss() -> float:
        p = quality.probabilities(net, pa.array(texts))
        return -np.mean(good * np.log(p) + (1 - good) * np.log(1 - p))

    for place in np.argsort(-np.abs(found), axis=None)[:3]:
        at = np.unravel_index(place, found.shape)
        net[name][at] += 1e-4
        above = loss()
        net[name][at] -= 2e-4
        below = loss()
        net[name][at] += 1e-4
        assert (above - below) / 2e-4 == pytest.approx(found[at], rel=0.02, abs=1e-5)


@pytest.mark.parametrize("size", [0, 1, 7, 8, 255, 256, 257, 506, 507, 5000])
def test_chunks_cover_every_run_of_bytes(size):
    start, first = quality.chunk_starts(np.array([0, size]))
    assert first.tolist() == [0, len(start)]
    covered = {place for a in start.tolist() for place in range(a, a + quality.CHUNK - quality.SPAN + 1, quality.STEP)}
    assert set(range(0, size - quality.SPAN + 1, quality.STEP)) <= covered


def test_held_out_accuracy_and_the_same_network_twice(spark):
    rows = labelled(300, 1)
    docs = spark.createDataFrame([row[:2] for row in rows], "doc_id bigint, text string").repartition(3)
    labels = spark.createDataFrame([row[::2] for row in rows], "doc_id bigint, quality int")
    net = quality.train(docs, labels, rounds=3)
    again = quality.train(docs.repartition(5), labels, rounds=3)
    assert all((net[name] == again[name]).all() for name in net)
    others = labelled(200, 2)
    scores = quality.probabilities(net, pa.array([text for _, text, _ in others]))
    right = [(score >= 0.5) == good for score, (_, _, good) in zip(scores, others)]
    assert np.mean(right) > 0.95


def test_scores_do_not_depend_on_other_rows(odd, odd_rows):
    net = quality.new_network(1)
    scored = {(row["row"]["doc_id"], row["row"]["text"]): row["score"] for row in quality.score_quality(odd, net).collect()}
    assert len(scored) == len({row[:2] for row in odd_rows})
    for (_, text), score in scored.items():
        assert score == pytest.approx(quality.probabilities(net, pa.array([text], pa.string()))[0], abs=1e-6)
    assert scored[90, None] == scored[91, ""]


def test_without_labels_or_rows(spark, odd, nothing):
    none = spark.createDataFrame([(10, None), (None, 1)], "doc_id bigint, quality int")
    net = quality.train(odd, none)
    assert {row["score"] for row in quality.score_quality(odd, net).collect()} == {0.5}
    assert quality.score_quality(nothing, net).count() == 0
