"""How far the word use of text sources lies apart, and which words set them off.

For every language, the terms that occur in enough of its documents are counted in
each source. A source's share of a term, in parts of a thousand million and with two
counts added so that no share is 0, is compared with the other sources' and with
the whole language's. The measure is ``(p - q)**2 / (p + q)``, a symmetric
chi-squared distance, in whole numbers, so results don't depend on the order of sums.

Counting is most of the work. A task packs terms by their length: up to 8 bytes
fill one 64-bit word and up to 16 bytes two. Those are put in order by a radix sort,
16 bits at a time, and equal neighbours are counted as runs. Longer terms, which
are few, are sorted as bytes in buckets of similar length. No term becomes a Python
object unless it is long.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.words import bounded_slices, column_bytes
from marquee.session import saved

#: Parts of a whole in which shares are measured.
WHOLE = 1_000_000_000
#: Counts added to every term.
EXTRA = 2
#: Text bytes that are counted at once.
BLOCK = 4 << 20

_BYTES = np.arange(256)
_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_LOWER = (_BYTES + 32 * _UPPER).astype(np.uint8)
_IN_TERM = _UPPER | ((_BYTES >= ord("a")) & (_BYTES <= ord("z"))) | (_BYTES >= 0x80)


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows by several unsigned columns, the first one foremost."""
    order = np.arange(len(words[0]))
    for column in reversed(words):
        for shift in range(0, 8 * column.itemsize, 16):
            digit = (column >> column.dtype.type(shift)).astype(np.uint16)
            if digit.any():
                # numpy sorts 16-bit numbers by radix.
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _runs(columns: list[np.ndarray], text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First row, rows and different texts of each run of equal rows; the rows of
    a run are in the order of their texts."""
    new = np.ones(len(text), dtype=bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    first = np.flatnonzero(new)
    new[1:] |= text[1:] != text[:-1]
    return first, np.diff(np.append(first, len(text))), np.add.reduceat(new, first, dtype=np.int64)


def _strings(matrix: np.ndarray, length: np.ndarray) -> pa.Array:
    """The first ``length`` bytes of each row as text."""
    held = matrix[np.arange(matrix.shape[1]) < length[:, None]]
    offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(length), pa.py_buffer(offsets), pa.py_buffer(held))


def count_terms(data: np.ndarray, at: np.ndarray, group: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """Terms of texts ``data[at[i]:at[i + 1]]``, counted by the texts' ``group``:
    group, term, occurrences and texts that hold it, in one part per length."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _IN_TERM[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[at] = True
    start = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    length = np.flatnonzero(inside[:-1] & (edge | ~inside[1:])) - start
    text = np.searchsorted(at, start, side="right") - 1
    lower = np.concatenate([_LOWER[data], np.zeros(16, dtype=np.uint8)])
    for words in (1, 2):
        own = np.flatnonzero((length > 8 * words - 8) & (length <= 8 * words))
        if not len(own):
            continue
        size, in_group, in_text = length[own], group[text[own]].astype(np.uint32), text[own]
        packed = lower[start[own, None] + np.arange(8 * words)]
        packed[np.arange(8 * words) >= size[:, None]] = 0
        columns = [in_group, *packed.view(">u8").astype(np.uint64).T]
        order = radix_order(columns)
        first, times, texts = _runs([c[order] for c in columns], in_text[order])
        found = order[first]
        yield in_group[found], _strings(packed[found], size[found]), times, texts
    width = 16
    while width < length.max(initial=0):
        own = np.flatnonzero((length > width) & (length <= 2 * width))
        width *= 2
        if len(own):
            terms = np.array([lower[a : a + n].tobytes() for a, n in zip(start[own], length[own])], dtype=f"S{width}")
            in_group, in_text = group[text[own]], text[own]
            order = np.argsort(terms, kind="stable")
            order = order[np.argsort(in_group[order], kind="stable")]
            first, times, texts = _runs([in_group[order], terms[order]], in_text[order])
            found = order[first]
            yield in_group[found], pa.array(terms[found].tolist(), pa.binary()).cast(pa.string()), times, texts


def _count_long(data: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Terms of one long text and their occurrences, a block at a time; blocks end
    between terms."""
    total: Counter[str] = Counter()
    start = 0
    while start < len(data):
        stop = start + BLOCK
        while stop < len(data) and (inner := _IN_TERM[data[stop : stop + BLOCK]]).all():
            stop += BLOCK
        stop = min(len(data), stop + (int(np.argmin(inner)) if stop < len(data) else 0))
        for _, terms, times, _ in count_terms(data[start:stop], np.array([0, stop - start]), np.zeros(1, dtype=np.int64)):
            total.update(dict(zip(terms.to_pylist(), times.tolist())))
        start = stop
    return pa.array(total, pa.string()), np.fromiter(total.values(), np.int64, len(total))


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of every term and documents that hold it, by language and
    source: ``lang``, ``source``, ``term``, ``n``, ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text", BLOCK):
            data, at = column_bytes(batch.column("text"))
            named = list(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist()))
            number = {name: i for i, name in enumerate(dict.fromkeys(named))}
            group = np.array([number[name] for name in named], dtype=np.int64)
            langs, sources = (pa.array(column, pa.string()) for column in zip(*number))
            if len(data) > BLOCK:
                # A text longer than a block is a slice of its own.
                terms, times = _count_long(data)
                found = [(np.zeros(len(terms), dtype=np.int64), terms, times, np.ones(len(terms), dtype=np.int64))]
            else:
                found = count_terms(data, at, group)
            for of, terms, times, texts in found:
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(of)), sources.take(pa.array(of)), terms, pa.array(times), pa.array(texts)], ["lang", "source", "term", "n", "docs"]
                )

    counted = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: str, total: str) -> Column:
    """A term's share: its count of all counts. The product may pass 64 bits."""
    return F.expr(f"1 + (cast({n} + {EXTRA} AS decimal(20, 0)) * {WHOLE}) div {total}")


def _distance(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _shares(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``_share`` for arrays: long division by thousands, within 64 bits."""
    share, rest = np.divmod(n + EXTRA, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        share = 1000 * share + digits
    return share + 1


def _between_sources(kept: DataFrame, totals: DataFrame) -> DataFrame:
    """The distance of every two sources of a language that have kept terms, summed
    over these: ``(lang, source, item, value)``. A task adds up all its terms before it
    returns anything, so what is shuffled depends on the number of sources only."""
    # One number per source; the result has a row for every two of them.
    by_lang: dict[str, dict[str, int]] = {}
    for row in totals.where("total > 0").select("lang", "source", "total").orderBy("lang", "source").toLocalIterator():
        by_lang.setdefault(row["lang"], {})[row["source"]] = row["total"]
    shared = kept.sparkSession.sparkContext.broadcast(by_lang)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            held: dict[str, list[list[dict]]] = {}
            for lang, sources in zip(batch.column("lang").to_pylist(), batch.column("sources").to_pylist()):
                held.setdefault(lang, []).append(sources)
            for lang, terms in held.items():
                names = shared.value[lang]
                place = {name: i for i, name in enumerate(names)}
                total = np.array(list(names.values()), dtype=np.int64)
                own = sums.setdefault(lang, np.zeros((len(names), len(names)), dtype=np.int64))
                at_once = max(1, (1 << 20) // len(names))
                for first in range(0, len(terms), at_once):
                    part = terms[first : first + at_once]
                    counts = np.zeros((len(part), len(names)), dtype=np.int64)
                    for i, sources in enumerate(part):
                        for s in sources:
                            counts[i, place[s["source"]]] = s["n"]
                    p = _shares(counts, total)
                    for k in range(len(names)):
                        apart = p - p[:, k : k + 1]
                        own[k] += (apart * apart // (p + p[:, k : k + 1])).sum(axis=0)
        for lang, own in sums.items():
            names = list(shared.value[lang])
            for k, name in enumerate(names):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(names)), pa.array([name] * len(names)), pa.array(names, pa.string()), pa.array(own[k])], ["lang", "source", "item", "value"]
                )

    parts = kept.select("lang", "sources").mapInArrow(add_up, "lang string, source string, item string, value bigint")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the sources of every language by their terms.

    Reads ``text``, ``lang`` and ``source``; null counts as empty, and an empty name is a
    name like others. A term is a run of ASCII letters and other characters beyond ASCII; A-Z
    count as a-z. Terms in fewer than ``least_docs`` documents of a language play no
    part in it; repeated rows are documents of their own. Returns ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank``:

    - part ``pair``: every other source of the language, the farthest first;
    - part ``term``: the ``top`` terms that the source uses more than the language
      does, the most telling first.

    Ties go by ``item``. A language without kept terms has distances of 0, one with a
    single source no pairs, and an empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = saved(
        term_counts(docs).groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("sources"))
        .where(F.col("docs") >= least_docs),
        "source-terms",
    )
    per_term = kept.select("lang", "term", F.col("n").alias("lang_n"), F.explode("sources").alias("s")).select("lang", "term", "lang_n", "s.*")
    of_lang = kept.groupBy("lang").agg((F.sum("n") + 2 * F.count(F.lit(1))).alias("lang_total"), F.count(F.lit(1)).alias("terms"))
    of_source = per_term.groupBy("lang", "source").agg(F.sum("n").alias("held"))
    groups = docs.select("lang", "source").distinct()
    totals = saved(
        groups.join(of_lang, "lang", "left").join(of_source, ["lang", "source"], "left")
        .select("lang", "source", "lang_total", (F.coalesce("held", F.lit(0)) + 2 * F.coalesce("terms", F.lit(0))).alias("total")),
        "source-totals",
    )

    others = totals.select("lang", F.col("source").alias("item"))
    pairs = (
        totals.select("lang", "source").join(others, "lang").where(F.col("source") != F.col("item"))
        .join(_between_sources(kept, totals), ["lang", "source", "item"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    )
    telling = (
        per_term.join(totals, ["lang", "source"])
        .select("lang", "source", F.col("term").alias("item"), _share("n", "total").alias("p"), _share("lang_n", "lang_total").alias("q"))
        .where("p > q")
        .select("lang", "source", F.lit("term").alias("part"), "item", _distance("p", "q").alias("value"))
    )
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(
        telling.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    )


#: The same result by DuckDB, over ``documents``.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, row_number() OVER () AS row,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), terms AS (
    SELECT lang, source, row, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*) AS n FROM terms GROUP BY lang, term HAVING count(DISTINCT row) >= 10
), groups AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT g.lang, g.source, k.term, k.n AS lang_n, count(t.term) AS n
    FROM groups g JOIN kept k USING (lang) LEFT JOIN terms t ON t.lang = g.lang AND t.source = g.source AND t.term = k.term
    GROUP BY ALL
), shares AS (
    SELECT *, 1 + (1000000000::HUGEINT * (n + 2)) // (sum(n) OVER s + 2 * count(*) OVER s) AS p,
        1 + (1000000000::HUGEINT * (lang_n + 2)) // (sum(lang_n) OVER s + 2 * count(*) OVER s) AS q
    FROM counts WINDOW s AS (PARTITION BY lang, source)
), parts AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)), 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
    LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 10
"""
