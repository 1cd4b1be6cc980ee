"""Token counts without tokens: greedy longest-match pieces, counted in linear time.

The vocabulary is a trie. Where a text cannot go on along the trie, the longest
piece it has passed is taken, and the failure link leads to the state after that
piece. How many pieces are taken on the way is stored with the link, so counting
a word visits each byte once and builds no piece (Song et al., "Fast WordPiece
Tokenization", EMNLP 2021). Every single byte counts as a piece, so any text can
be cut.

Words keep one space in front; white space before that is a word of its own.
"""

from __future__ import annotations

import base64
import re
from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.rows import map_texts

WORD = re.compile(rb" ?\S+|\s+(?!\S)|\s+")
#: Words whose count a task remembers before it starts afresh, and the bytes of the
#: longest. Longer ones hardly recur.
REMEMBERED, LONGEST = 500_000, 64


class PieceCounter(dict):
    """Number of pieces of each word; words not asked for before are counted."""

    def __init__(self, vocabulary: list[bytes]) -> None:
        self.step: dict[int, int] = {}
        whole = {0}
        for piece in [*vocabulary, *(bytes([b]) for b in range(256))]:
            state = 0
            for byte in piece:
                state = self.step.setdefault(state << 8 | byte, len(self.step) + 1)
            whole.add(state)
        self.link = [0] * (len(self.step) + 1)
        self.taken = [0] * (len(self.step) + 1)
        after: dict[int, list[tuple[int, int]]] = {}
        for key, state in self.step.items():
            after.setdefault(key >> 8, []).append((key & 255, state))
        queue = deque([0])
        while queue:
            state = queue.popleft()
            for byte, child in after.get(state, ()):
                if child in whole:
                    self.taken[child] = 1
                else:
                    target, taken = self.link[state], self.taken[state]
                    while (target << 8 | byte) not in self.step:
                        taken += self.taken[target]
                        target = self.link[target]
                    self.link[child], self.taken[child] = self.step[target << 8 | byte], taken
                queue.append(child)

    def __reduce__(self):
        return _restored, (self.step, self.link, self.taken)

    def count(self, word: bytes) -> int:
        step, link, taken = self.step, self.link, self.taken
        state = pieces = 0
        for byte in word:
            while (following := step.get(state << 8 | byte)) is None:
                pieces += taken[state]
                state = link[state]
            state = following
        while state:
            pieces += taken[state]
            state = link[state]
        return pieces

    def __missing__(self, word: bytes) -> int:
        pieces = self.count(word)
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = pieces
        return pieces


def _restored(step: dict[int, int], link: list[int], taken: list[int]) -> PieceCounter:
    counter = PieceCounter.__new__(PieceCounter)
    counter.step, counter.link, counter.taken = step, link, taken
    return counter


def read_vocabulary(path: str) -> list[bytes]:
    """The pieces of a rank file: one piece a line, in base64, and its rank."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def count_pieces(docs: DataFrame, vocabulary: list[bytes], keep: list[str] | None = None) -> DataFrame:
    """Words and pieces of every text of ``docs``.

    Returns one row per input row: ``row`` (its ``keep`` columns, by default
    all), ``n_bytes`` (UTF-8), ``n_words`` and ``n_pieces``. Null and empty texts
    have 0 of each. The vocabulary goes to every task once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceCounter(vocabulary))

    def count(batch: pa.RecordBatch) -> list[pa.Array]:
        counter = shared.value
        texts = batch.column("text").fill_null("").cast(pa.binary()).to_pylist()
        words = [WORD.findall(text) for text in texts]
        return [
            pa.array([len(t) for t in texts], pa.int64()),
            pa.array([len(w) for w in words], pa.int64()),
            pa.array([sum(map(counter.__getitem__, w)) for w in words], pa.int64()),
        ]

    return map_texts(docs, count, "n_bytes bigint, n_words bigint, n_pieces bigint", keep)
