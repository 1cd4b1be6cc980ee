"""Text quality by a small convolutional network over bytes.

A text is cut into chunks of ``CHUNK`` bytes that overlap by as much as a filter
spans, so every run of bytes is seen whole. Each byte has a learned code, learned
filters slide over the codes, and a chunk keeps each filter's highest response. A
text's responses are the highest and the average of its chunks'; a small hidden layer
and a logistic unit make one probability of them. All of it is numpy, in blocks of
chunks, so a text of any length is read to its end in little memory.

The network is trained by several tasks at once. In each round every task takes
gradient steps on its own part of the labelled texts, and the average of their
weights starts the next round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.rows import map_texts
from marquee.llm.words import bounded_slices, column_bytes
from marquee.session import saved

CHUNK = 256
#: Bytes that a filter spans, and from one of its places to the next.
SPAN, STEP = 8, 2
CODE, FILTERS, HIDDEN = 8, 16, 16
PLACES = (CHUNK - SPAN) // STEP + 1
#: Chunks that are worked on at once.
BLOCK = 256

#: Weights by name: ``code`` of each byte, ``filters`` and their ``bias``, the ``hidden``
#: units' weights of highest and average responses and a constant, and the ``output``
#: weights of these units and a constant.
Network = dict[str, np.ndarray]


def new_network(seed: int = 0) -> Network:
    """Random weights to start from."""
    draw = np.random.default_rng(seed)
    return {
        "code": draw.normal(0, 0.5, (256, CODE)).astype(np.float32),
        "filters": draw.normal(0, (SPAN * CODE) ** -0.5, (SPAN * CODE, FILTERS)).astype(np.float32),
        "bias": np.zeros(FILTERS, dtype=np.float32),
        "hidden": draw.normal(0, (2 * FILTERS) ** -0.5, (2 * FILTERS + 1, HIDDEN)).astype(np.float32),
        "output": np.append(draw.normal(0, 0.1, HIDDEN), 0).astype(np.float32),
    }


def chunk_starts(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the chunks of texts ``at[i]`` to ``at[i + 1]`` start, and the first chunk
    of each text and of the end. An empty text has one chunk, without bytes."""
    number = np.maximum(1, -(-(np.diff(at) - SPAN + STEP) // (CHUNK - SPAN + STEP)))
    first = np.concatenate([[0], np.cumsum(number)])
    within = np.arange(first[-1]) - np.repeat(first[:-1], number)
    return np.repeat(at[:-1], number) + within * (CHUNK - SPAN + STEP), first


def _chunk_bytes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The bytes of chunks as rows, with zeros behind the ends of their texts."""
    place = start[:, None] + np.arange(CHUNK)
    chunks = data[np.minimum(place, len(data) - 1)] if len(data) else np.zeros(place.shape, dtype=np.uint8)
    chunks[place >= end[:, None]] = 0
    return chunks


def _windows(codes: np.ndarray) -> np.ndarray:
    """The codes under a filter at each of its places in each chunk."""
    return np.lib.stride_tricks.sliding_window_view(codes.reshape(len(codes), -1), SPAN * CODE, axis=1)[:, :: STEP * CODE]


def _responses(net: Network, chunks: np.ndarray) -> np.ndarray:
    """Every filter's response at every place of every chunk."""
    windows = _windows(net["code"][chunks]).reshape(-1, SPAN * CODE)
    return (windows @ net["filters"] + net["bias"]).reshape(len(chunks), PLACES, FILTERS)


def _combined(highest: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Highest and average response of each text's chunks, and a constant."""
    number = np.diff(first)[:, None]
    return np.hstack([np.maximum.reduceat(highest, first[:-1]), np.add.reduceat(highest, first[:-1]) / number, np.ones_like(number)])


def _hidden(net: Network, combined: np.ndarray) -> np.ndarray:
    return np.tanh(combined @ net["hidden"].astype(np.float64))


def _probability(net: Network, hidden: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(hidden @ net["output"][:-1] + net["output"][-1], -50, 50)))


def probabilities(net: Network, texts: pa.Array) -> np.ndarray:
    """The probability of each text to be a good one."""
    data, at = column_bytes(texts)
    start, first = chunk_starts(at)
    end = np.repeat(at[1:], np.diff(first))
    highest = np.zeros((len(start), FILTERS), dtype=np.float32)
    for i in range(0, len(start), BLOCK):
        chunks = _chunk_bytes(data, start[i : i + BLOCK], end[i : i + BLOCK])
        np.maximum(_responses(net, chunks).max(axis=1), 0, out=highest[i : i + BLOCK])
    return _probability(net, _hidden(net, _combined(highest, first))) if len(texts) else np.zeros(0)


def gradients(net: Network, chunks: np.ndarray, first: np.ndarray, good: np.ndarray) -> Network:
    """Gradients of the mean log loss of texts that consist of the given chunks."""
    responses = _responses(net, chunks)
    place = responses.argmax(axis=1)
    highest = np.maximum(np.take_along_axis(responses, place[:, None], axis=1)[:, 0], 0)
    combined = _combined(highest, first)
    hidden = _hidden(net, combined)
    error = (_probability(net, hidden) - good) / len(good)
    to_hidden = error[:, None] * net["output"][:-1] * (1 - hidden**2)
    to_combined = to_hidden @ net["hidden"].T
    # Only the place with the highest response of a chunk counts, and for the highest
    # response of a text only that chunk.
    number = np.diff(first)
    text = np.repeat(np.arange(len(good)), number)
    is_top = highest == combined[text, :FILTERS]
    shares = is_top / np.maximum(1, np.add.reduceat(is_top, first[:-1], dtype=np.int64))[text]
    back = (shares * to_combined[text, :FILTERS] + to_combined[text, FILTERS:-1] / number[text, None]) * (highest > 0)
    under = place[..., None] * STEP + np.arange(SPAN)
    seen = chunks[np.arange(len(chunks))[:, None, None], under]
    codes = net["code"][seen].reshape(len(chunks), FILTERS, -1)
    to_codes = (back[..., None] * net["filters"].T).reshape(-1, CODE)
    return {
        "code": np.stack([np.bincount(seen.ravel(), to_codes[:, k], 256) for k in range(CODE)], axis=1),
        "filters": np.einsum("cfw,cf->wf", codes, back),
        "bias": back.sum(axis=0),
        "hidden": combined.T @ to_hidden,
        "output": np.append(hidden.T @ error, error.sum()),
    }


def _train_on(net: Network, texts: list[np.ndarray], good: np.ndarray, steps: int, seed: int, batch: int = 16, rate: float = 0.01) -> Network:
    """The network after ``steps`` steps by Adam; ``texts`` are chunks as rows."""
    draw = np.random.default_rng(seed)
    net = {name: held.astype(np.float32) for name, held in net.items()}
    mean = {name: np.zeros(held.shape) for name, held in net.items()}
    spread = {name: np.zeros(held.shape) for name, held in net.items()}
    order = np.concatenate([draw.permutation(len(texts)) for _ in range(steps * batch // len(texts) + 1)])
    for step in range(steps):
        picked = order[step * batch : (step + 1) * batch]
        own = [texts[i] for i in picked]
        found = gradients(net, np.concatenate(own), np.cumsum([0, *map(len, own)]), good[picked])
        for name, slope in found.items():
            mean[name] += 0.1 * (slope - mean[name])
            spread[name] += 0.01 * (slope**2 - spread[name])
            change = mean[name] / (1 - 0.9 ** (step + 1)) / (np.sqrt(spread[name] / (1 - 0.99 ** (step + 1))) + 1e-8)
            net[name] -= (rate * change).astype(np.float32)
    return net


def train(
    docs: DataFrame, labels: DataFrame, examples: int = 3000, chunks_each: int = 64, rounds: int = 10, steps: int = 50, tasks: int = 4
) -> Network:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) and the texts that they name.

    At most ``examples`` labels are used, picked by a hash of the doc_id, and of a
    longer text ``chunks_each`` chunks, evenly spread, so training takes the same work
    however large the corpus. Null labels are left out; of repeated ones the higher
    counts. Without any label every text is as likely good as not. The same rows give
    the same network.
    """
    picked = (
        labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            data, at = column_bytes(batch.column("text"))
            start, first = chunk_starts(at)
            held = []
            for i in range(batch.num_rows):
                number = first[i + 1] - first[i]
                own = start[first[i] + np.arange(min(number, chunks_each)) * number // min(number, chunks_each)]
                held.append(_chunk_bytes(data, own, np.full(len(own), at[i + 1])).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(held, pa.binary())], ["doc_id", "quality", "chunks"])

    labelled = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", F.col("quality").cast("int").alias("quality"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = saved(labelled.mapInArrow(cut, f"doc_id {id_type}, quality int, chunks binary"), "quality-examples")
    part = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(tasks))
    dealt = texts.withColumn("part", part).repartition(tasks, "part").sortWithinPartitions("part", F.xxhash64("doc_id"), "doc_id", "chunks")

    net = new_network()
    for number in range(rounds):
        now = net

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = [row for batch in batches for row in zip(*[batch.column(c).to_pylist() for c in ("chunks", "quality")])]
            if table:
                own = [np.frombuffer(held, dtype=np.uint8).reshape(-1, CHUNK) for held, _ in table]
                after = _train_on(now, own, np.array([quality for _, quality in table]), steps, number)
                yield pa.RecordBatch.from_pylist([{"texts": len(table), **{name: held.tobytes() for name, held in after.items()}}])

        found = dealt.select("chunks", "quality").mapInArrow(learn, "texts long, " + ", ".join(f"{name} binary" for name in net)).collect()
        if not found:
            return net | {"output": np.zeros_like(net["output"])}
        found.sort(key=lambda row: (row["texts"], row["output"]))
        weight = [row["texts"] for row in found]
        net = {
            name: np.average([np.frombuffer(row[name], dtype=np.float32).reshape(held.shape) for row in found], axis=0, weights=weight).astype(np.float32)
            for name, held in net.items()
        }
    return net


def score_quality(docs: DataFrame, net: Network, keep: list[str] | None = None) -> DataFrame:
    """Score every text of ``docs``, whole.

    Returns one row per input row: ``row`` (its ``keep`` columns, by default all) and
    ``score``, the probability that the text is a good one. Null texts score as empty
    ones do. A score depends on the text and the network only.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)
    return map_texts(docs, lambda batch: [pa.array(probabilities(shared.value, batch.column("text")))], "score double", keep)
