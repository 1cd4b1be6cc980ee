"""Finding secrets in texts: fixed patterns, and random-looking strings.

Three patterns find assigned passwords and tokens, cloud access keys and long hex
strings. Beyond them, a secret gives itself away by looking random. Two character
Markov models judge every long string: one of random strings, trained on the
values that the patterns find, and one of ordinary identifiers, trained on the
other strings of the corpus. A string is reported when the first explains it
better by a clear margin of log-likelihood.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.rows import map_texts

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
IDENTIFIER = re.compile(r"[A-Za-z0-9+/_=-]{8,}")
ASSIGNED_LENGTH = 6
IDENTIFIER_LENGTH = 8
#: Shortest string that the models judge.
RANDOM_LENGTH = 16

_ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
#: Number of each character; 0 is what stands between strings.
_CODE = np.zeros(256, dtype=np.int64)
_CODE[list(_ALPHABET)] = np.arange(1, len(_ALPHABET) + 1)
_SIZE = len(_ALPHABET) + 1

Span = tuple[int, int, int]


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, as (start, kind number, end)."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= ASSIGNED_LENGTH]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def _other_strings(text: str, spans: list[Span], shortest: int) -> Iterator[re.Match]:
    """Identifier-like strings that touch none of the spans."""
    at, upto = 0, 0
    for found in IDENTIFIER.finditer(text):
        while at < len(spans) and spans[at][0] < found.end():
            upto = max(upto, spans[at][2])
            at += 1
        if found.start() >= upto and found.end() - found.start() >= shortest:
            yield found


def _transitions(strings: list[str]) -> np.ndarray:
    """How often each character follows each other one."""
    codes = _CODE[np.frombuffer("\n".join(strings).encode("ascii"), dtype=np.uint8)]
    return np.bincount(codes[:-1] * _SIZE + codes[1:], minlength=_SIZE * _SIZE)


def train(docs: DataFrame) -> np.ndarray:
    """Log-likelihood ratio, random against ordinary, of each pair of
    neighbouring characters, from all texts of ``docs``.

    The patterns label the samples: what they find is random, all other strings
    of the texts are ordinary. Half of the random model is an even draw from all
    characters, as other secrets may use more of them than those in the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, _SIZE * _SIZE), dtype=np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                spans = pattern_spans(text or "")
                if spans:
                    values = [m[2] for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED_LENGTH]
                    total[1] += _transitions(values + [text[a:b] for a, kind, b in spans if kind])
                total[0] += _transitions([m[0] for m in _other_strings(text or "", spans, IDENTIFIER_LENGTH)])
        pair = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[0, pair]), pa.array(total[1, pair])], ["pair", "ordinary", "random"])

    counted = docs.select("text").mapInArrow(count, "pair bigint, ordinary bigint, random bigint")
    rows = counted.groupBy("pair").agg(F.sum("ordinary").alias("ordinary"), F.sum("random").alias("random")).toArrow()
    models = []
    for name in ("random", "ordinary"):
        table = np.zeros(_SIZE * _SIZE)
        table[rows["pair"].to_numpy()] = rows[name].to_numpy()
        table = table.reshape(_SIZE, _SIZE)[1:, 1:] + 1 / _SIZE
        models.append(table / table.sum(axis=1, keepdims=True))
    ratio = np.zeros((_SIZE, _SIZE))
    ratio[1:, 1:] = np.log(0.5 * models[0] + 0.5 / len(_ALPHABET)) - np.log(models[1])
    return ratio


def random_spans(text: str, spans: list[Span], ratio: np.ndarray, margin: float) -> list[Span]:
    """Further strings that look random by more than ``margin``."""
    found = []
    for m in _other_strings(text, spans, RANDOM_LENGTH):
        codes = _CODE[np.frombuffer(m[0].encode("ascii"), dtype=np.uint8)]
        if ratio[codes[:-1], codes[1:]].sum() > margin:
            found.append((m.start(), 3, m.end()))
    return found


def find_secrets(docs: DataFrame, ratio: np.ndarray, keep: list[str] | None = None, margin: float = 15.0) -> DataFrame:
    """Secrets in every text of ``docs``.

    Returns one row per input row: ``row`` (its ``keep`` columns, by default
    all) and ``secrets``, an array of ``kind`` (assign, access, hex or random),
    ``start`` and ``stop`` in characters, by start and then kind in that order.
    Null and empty texts have none. ``ratio`` comes from ``train``; ``margin``
    is how much likelier, in log-likelihood, a string must be as a random one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ratio)

    def find(batch: pa.RecordBatch) -> list[pa.Array]:
        secrets = []
        for text in batch.column("text").to_pylist():
            spans = pattern_spans(text or "")
            spans = sorted(spans + random_spans(text or "", spans, shared.value, margin))
            secrets.append([{"kind": KINDS[kind], "start": a, "stop": b} for a, kind, b in spans])
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())])
        return [pa.array(secrets, pa.list_(kind))]

    return map_texts(docs, find, "secrets array<struct<kind:string,start:int,stop:int>>", keep)
