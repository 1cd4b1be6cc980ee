"""Finding benchmark passages in training texts, to drop the texts or the passages.

Every run of 13 words of a benchmark item is a window; an item with fewer words
is one window. The windows, hashed, are sent to every task. The texts are
scanned once for windows of the same lengths, each match is verified word by
word, and every word inside a match counts as hit.

A benchmark with more windows than one task should hold is first cut down to the
windows that occur in the texts: one scan with a bit table of fixed size finds the
candidates, a join by hash those that the benchmark holds. If even these are too
many, they are searched in several passes, so no benchmark is bound by memory.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.rows import map_texts
from marquee.llm.words import Words, bounded_slices, hash_words, window_hashes
from marquee.operators.relational import join_hot_keys
from marquee.session import saved

WINDOW_WORDS = 13
RESULTS = "n_words bigint, n_hit bigint, items array<string>, spans array<struct<start:int,stop:int>>"
#: Places of the table that picks candidates, as a power of two; one byte each.
TABLE_BITS = 26

#: For each window length, the item ids of each window's words.
Windows = dict[int, dict[bytes, set[str]]]


def _words_at(words: Words, first: int, count: int) -> bytes:
    ranges = zip(words.start[first : first + count], words.end[first : first + count])
    return b" ".join(words.data[a:b].tobytes() for a, b in ranges)


def _window_parts(benchmark: DataFrame, limit: int) -> Iterator[Windows]:
    """The benchmark's windows, in parts of ``limit`` windows at most."""
    part: Windows = defaultdict(lambda: defaultdict(set))
    held = 0
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.col("text"))
    for item, text in items.toLocalIterator():
        words = hash_words(pa.array([text], pa.string()))
        size = min(WINDOW_WORDS, len(words.hashes))
        for first in range(len(words.hashes) - size + 1) if size else ():
            part[size][_words_at(words, first, size)].add(item)
            held += 1
            if held >= limit:
                yield {size: dict(found) for size, found in part.items()}
                part.clear()
                held = 0
    if held:
        yield {size: dict(found) for size, found in part.items()}


def _all_windows(benchmark: DataFrame) -> DataFrame:
    """Every window as an item of its own, with its length and hash."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            words = hash_words(batch.column("text"))
            text_of = words.text_of()
            sizes = np.minimum(np.diff(words.first), WINDOW_WORDS)
            for size in np.unique(sizes[sizes > 0]):
                start, hashes = window_hashes(words, size)
                own = sizes[text_of[start]] == size
                start, hashes = start[own], hashes[own]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("item_id").take(pa.array(text_of[start])),
                        pa.array([_words_at(words, first, size).decode() for first in start], pa.string()),
                        pa.array(np.full(len(start), size, dtype=np.int32)),
                        pa.array(hashes.view(np.int64)),
                    ],
                    ["item_id", "text", "size", "hash"],
                )

    items = benchmark.select(F.col("item_id").cast("string"), "text")
    return items.mapInArrow(cut, "item_id string, text string, size int, hash bigint")


def _occurring_windows(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark's windows that occur in ``docs``, each as an item of its own."""
    windows = saved(_all_windows(benchmark), "benchmark-windows")
    sizes = [row[0] for row in windows.select("size").distinct().collect()]
    # Each hash marks two places, so at most one number per place reaches the driver.
    low, high = F.col("hash").bitwiseAND((1 << TABLE_BITS) - 1), F.shiftrightunsigned("hash", 64 - TABLE_BITS)
    places = windows.select(F.explode(F.array(low.cast("int"), high.cast("int"))).alias("place")).distinct().toArrow()
    table = np.zeros(1 << TABLE_BITS, dtype=bool)
    table[places.column("place").to_numpy()] = True
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = shared.value
        for batch in bounded_slices(batches, "text"):
            words = hash_words(batch.column("text"))
            for size in sizes:
                hashes = window_hashes(words, size)[1]
                hashes = hashes[marked[hashes & np.uint64(len(marked) - 1)]]
                hashes = np.unique(hashes[marked[hashes >> np.uint64(64 - TABLE_BITS)]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(hashes), size, dtype=np.int32)), pa.array(hashes.view(np.int64))], ["size", "hash"]
                )

    found = docs.select("text").mapInArrow(candidates, "size int, hash bigint").distinct()
    return join_hot_keys(windows, found, ["size", "hash"], ["item_id"], "left_semi").select("item_id", "text")


def _hash_tables(windows: Windows) -> dict[int, np.ndarray]:
    """For each length, a table that is true where a window's hash points."""
    tables = {}
    for size, found in windows.items():
        hashes = window_hashes(hash_words(pa.array(list(found), pa.binary()).cast(pa.string())), size)[1]
        table = np.zeros(1 << (16 * len(found) - 1).bit_length(), dtype=bool)
        table[hashes & np.uint64(len(table) - 1)] = True
        tables[size] = table
    return tables


def _search(docs: DataFrame, windows: Windows, keep: list[str] | None, earlier: bool) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((windows, _hash_tables(windows)))

    def search(batch: pa.RecordBatch) -> list[pa.Array]:
        found, tables = shared.value
        words = hash_words(batch.column("text"))
        text_of = words.text_of()
        edges = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        items: list[set[str]] = [set() for _ in range(batch.num_rows)]
        if earlier:
            for i, (known, spans) in enumerate(zip(batch.column("items").to_pylist(), batch.column("spans").to_pylist())):
                items[i].update(known)
                for span in spans:
                    edges[np.searchsorted(words.start, words.at[i] + span["start"])] += 1
                    edges[np.searchsorted(words.start, words.at[i] + span["stop"])] -= 1
        for size, table in tables.items():
            start, hashes = window_hashes(words, size)
            for first in start[table[hashes & np.uint64(len(table) - 1)]]:
                if ids := found[size].get(_words_at(words, first, size)):
                    edges[first] += 1
                    edges[first + size] -= 1
                    items[text_of[first]].update(ids)
        hit = np.cumsum(edges[:-1]) > 0
        counts = np.concatenate([[0], np.cumsum(hit)])[words.first]
        # A span ends where the next word is not hit or belongs to another text.
        opens = hit.copy()
        closes = hit.copy()
        inner = hit[1:] & hit[:-1] & (text_of[1:] == text_of[:-1])
        opens[1:] &= ~inner
        closes[:-1] &= ~inner
        spans: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        for a, b in zip(np.flatnonzero(opens), np.flatnonzero(closes)):
            base = words.at[text_of[a]]
            spans[text_of[a]].append({"start": int(words.start[a] - base), "stop": int(words.end[b] - base)})
        return [
            pa.array(np.diff(words.first)),
            pa.array(np.diff(counts)),
            pa.array([sorted(i) for i in items], pa.list_(pa.string())),
            pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
        ]

    return map_texts(docs, search, RESULTS, keep, ["items", "spans"] if earlier else None)


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None, windows_at_once: int = 200_000
) -> DataFrame:
    """Benchmark passages in every text of ``docs``.

    Reads ``text`` of ``docs`` and ``item_id`` and ``text`` of ``benchmark``.
    Returns one row per input row: ``row`` (its ``keep`` columns, by default
    all), ``n_words``, ``n_hit`` (words inside a passage), ``items`` (ids, as
    text, of the items found, sorted) and ``spans`` (the hit parts of the text
    as UTF-8 byte offsets, ``stop`` exclusive). Null and empty texts have no
    words; benchmark items without words are never found, and a null item id
    counts as an empty one.
    """
    parts: Iterable[Windows] = list(islice(_window_parts(benchmark, windows_at_once), 2))
    if len(parts) > 1:
        parts = _window_parts(_occurring_windows(docs, benchmark), windows_at_once)
    found = None
    for part in parts:
        if found is None:
            # Later passes need the text again, so it stays in ``row`` for now.
            found = _search(docs, part, None, False)
        else:
            again = saved(found, "benchmark-passages").select("row", "row.text", "items", "spans")
            found = _search(again, part, None, True).select("row.row", "n_words", "n_hit", "items", "spans")
    if found is None:
        found = _search(docs, {}, None, False)
    if keep is None:
        return found
    return found.withColumn("row", F.struct(*[F.col("row")[c].alias(c) for c in keep]))


def contaminated() -> Column:
    """True where at least a twentieth of the words, and one word, is hit."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, without the contaminated texts. Null and
    empty texts stay, and so do all copies of a row that stays."""
    return find_benchmark_passages(docs, benchmark).where(~contaminated()).select("row.*")


def remove_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All rows of ``docs`` with every benchmark passage cut out of ``text``; nulls
    and texts without one stay as they are."""
    found = find_benchmark_passages(docs, benchmark)
    rest = F.expr(
        """array_join(transform(sequence(0, size(spans)), i -> cast(substring(
            cast(row.text AS binary),
            if(i = 0, 0, spans[i - 1].stop) + 1,
            if(i = size(spans), octet_length(row.text), spans[i].start) - if(i = 0, 0, spans[i - 1].stop)
        ) AS string)), '')"""
    )
    cut = F.when(F.size("spans") > 0, rest).otherwise(F.col("row.text"))
    return found.select(F.col("row").withField("text", cut).alias("row")).select("row.*")
