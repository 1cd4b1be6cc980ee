"""Toxic passages: the highest-scoring segments of a text's word scores.

Each word scores the logarithm of how much likelier a toxic text holds it than a
clean one. Both rates have a Dirichlet prior centred on the word's overall rate,
so rare words score near 0, and so does a word that follows itself. A small drift is taken off every word, which makes
the score of ordinary prose fall; a linear scan then finds every maximal segment
whose score rises. The best segment of a clean text follows an extreme-value
distribution that moves with the logarithm of its length. That distribution is
fitted to clean texts, and a text's evidence is the sum over its passages of how
far each stands above it. A logistic curve turns evidence into a probability.

Words are hashed into a table of fixed size, so the model's size does not depend
on the vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.rows import map_texts
from marquee.llm.words import hash_words, window_hashes
from marquee.session import saved

TABLE = 1 << 18
#: Prior weight of a word's overall rate, in documents.
PRIOR = 2.0
#: Score taken off every word.
DRIFT = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores; location (constant, per log word) and scale of clean texts'
    best segments; intercept and slope of the probability over the evidence."""

    scores: np.ndarray
    location: tuple[float, float] = (0.0, 0.0)
    scale: float = 1.0
    curve: tuple[float, float] = (-50.0, 0.0)


def rising_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments, as (start, stop, score), in linear time
    (Ruzzo and Tompa, ISMB 1999)."""
    sums = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])
    up = np.concatenate([[False], scores > 0, [False]])
    # Neighbouring positive scores always belong together.
    starts = np.flatnonzero(up[1:] & ~up[:-1])
    stops = np.flatnonzero(up[:-1] & ~up[1:])
    found: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, start, stop, last with a lower sum before
    for start, stop, low, high in zip(starts.tolist(), stops.tolist(), sums[starts].tolist(), sums[stops].tolist()):
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][0] >= low:
                k = found[k][4]
            if k < 0 or found[k][1] >= high:
                found.append((low, high, start, stop, k))
                break
            low, start = found[k][0], found[k][2]
            del found[k:]
    return [(start, stop, high - low) for low, high, start, stop, _ in found]


def _word_scores(texts: pa.Array, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    words = hash_words(texts)
    text_of = words.text_of()
    base = words.at[text_of]
    own = scores[(words.hashes & np.uint64(TABLE - 1)).astype(np.int64)]
    own[1:][(words.hashes[1:] == words.hashes[:-1]) & (text_of[1:] == text_of[:-1])] = 0
    return words.first, own - np.float32(DRIFT), words.start - base, words.end - base


def _distinct_examples(texts: DataFrame) -> DataFrame:
    """Labelled texts without most near copies, whose common words would seem to
    mark their label: of texts with the same smallest run of five words, one
    stays for each label, always the same."""

    def smallest(batch: pa.RecordBatch) -> list[pa.Array]:
        words = hash_words(batch.column("text"))
        start, hashes = window_hashes(words, 5)
        first = np.searchsorted(start, words.first)
        runs = [hashes[a:b].min() if b > a else words.hashes[i:j].sum() for a, b, i, j in zip(first, first[1:], words.first, words.first[1:])]
        return [pa.array(np.array(runs, dtype=np.uint64).view(np.int64))]

    marked = map_texts(texts, smallest, "smallest bigint").select("row.text", "row.toxic", "smallest")
    one = F.min(F.struct(F.xxhash64("text"), "text"))["text"]
    return marked.groupBy("smallest", "toxic").agg(one.alias("text")).select("text", "toxic")


def _word_counts(examples: DataFrame) -> np.ndarray:
    """Toxic and clean documents that hold each word of the table."""

    def count(batches):
        total = np.zeros((2, TABLE), dtype=np.int64)
        for batch in batches:
            words = hash_words(batch.column("text"))
            seen = np.unique(words.text_of() * TABLE + (words.hashes & np.uint64(TABLE - 1)).astype(np.int64))
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)[seen // TABLE] == 1
            total[1] += np.bincount(seen[toxic] % TABLE, minlength=TABLE)
            total[0] += np.bincount(seen[~toxic] % TABLE, minlength=TABLE)
        word = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(total[0, word]), pa.array(total[1, word])], ["word", "clean", "toxic"])

    counted = examples.select("text", "toxic").mapInArrow(count, "word bigint, clean bigint, toxic bigint")
    rows = counted.groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    counts = np.zeros((2, TABLE))
    for k, name in enumerate(("clean", "toxic")):
        counts[k, rows["word"].to_numpy()] = rows[name].to_numpy()
    return counts


def _evidence(best: np.ndarray, n_words: np.ndarray, model: ToxicityModel) -> np.ndarray:
    """How far segment scores stand above the best of clean texts of that length."""
    usual = model.location[0] + model.location[1] * np.log(np.maximum(n_words, 1))
    return np.maximum(0, (best - usual) / model.scale)


def _logistic(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Intercept and slope by Newton steps, with a weak pull of the slope to 0."""
    x = np.column_stack([np.ones(len(evidence)), np.log1p(evidence)])
    pull = np.diag([1e-3, 1e-1])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + pull, x.T @ (toxic - p) - pull @ beta)
        beta += np.clip(step, -5, 5)
    return float(beta[0]), float(beta[1])


def train(docs: DataFrame, labels: DataFrame, examples: int = 20_000) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the texts of the
    documents they name.

    At most ``examples`` labels are used, picked by a hash of the doc_id, so the
    work on the labelled texts is bounded; of near copies with one label a single text
    counts. Null labels are left out. Without labels of both kinds every text scores
    close to 0. The same rows give the same model.
    """
    picked = (
        labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    texts = saved(_distinct_examples(texts), "toxicity-examples")
    sizes = {row["toxic"]: row["count"] for row in texts.groupBy("toxic").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return ToxicityModel(np.zeros(TABLE, dtype=np.float32))
    counts = _word_counts(texts)
    if not counts.any():
        return ToxicityModel(np.zeros(TABLE, dtype=np.float32))
    share = counts.sum(axis=0) / counts.sum()
    clean, toxic = (np.log((counts[k] + PRIOR) / (share * counts[k].sum() + PRIOR)) for k in (0, 1))
    model = ToxicityModel((toxic - clean).astype(np.float32))

    scored = find_passages(texts, model, keep=["toxic"]).select(
        "row.toxic", "n_words", F.coalesce(F.array_max("passages.score"), F.lit(0.0)).alias("best"), "passages.score"
    ).toArrow()
    is_toxic = scored["toxic"].to_numpy() == 1
    best, n_words = scored["best"].to_numpy(), scored["n_words"].to_numpy()
    length = np.log(np.maximum(n_words, 1))
    plain = np.column_stack([np.ones(len(length)), length])[~is_toxic]
    at = np.linalg.lstsq(plain, best[~is_toxic], rcond=None)[0]
    # A Gumbel distribution has standard deviation pi / sqrt(6) times its scale
    # and its mean 0.577 scales above its location.
    scale = max(0.5, float(np.std(best[~is_toxic] - plain @ at)) * 6**0.5 / np.pi)
    model = ToxicityModel(model.scores, (float(at[0]) - 0.577 * scale, float(at[1])), scale)
    evidence = np.array([_evidence(np.array(s), n, model).sum() for s, n in zip(scored["score"].to_pylist(), n_words)])
    return ToxicityModel(model.scores, model.location, scale, _logistic(evidence, is_toxic.astype(float)))


def find_passages(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """Score every text of ``docs``.

    Returns one row per input row: ``row`` (its ``keep`` columns, by default
    all), ``n_words``, ``score`` (probability that the text is toxic) and
    ``passages``, the segments that stand out from clean texts, with ``start``
    and ``stop`` as UTF-8 byte offsets and their ``score``. Null and empty texts
    have no passages and the lowest score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> list[pa.Array]:
        model = shared.value
        first, scores, start, stop = _word_scores(batch.column("text"), model.scores)
        evidence = np.zeros(batch.num_rows)
        passages = []
        for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
            segments = rising_segments(scores[a:b])
            above = _evidence(np.array([s[2] for s in segments]), b - a, model)
            evidence[i] = above.sum()
            passages.append([
                {"start": int(start[a + s]), "stop": int(stop[a + e - 1]), "score": value}
                for (s, e, value), over in zip(segments, above) if over > 0
            ])
        logit = model.curve[0] + model.curve[1] * np.log1p(evidence)
        return [
            pa.array(np.diff(first)),
            pa.array(1 / (1 + np.exp(-np.clip(logit, -50, 50)))),
            pa.array(passages, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("score", pa.float64())]))),
        ]

    return map_texts(docs, score, "n_words bigint, score double, passages array<struct<start:int,stop:int,score:double>>", keep)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs``, all columns, that score below ``threshold``. Null and
    empty texts stay, and so do all copies of a row that stays."""
    return find_passages(docs, model).where(F.col("score") < threshold).select("row.*")
