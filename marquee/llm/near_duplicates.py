"""Near-duplicate texts: a chosen-path join over word shingles.

A text is the set of its runs of five words (``words.py`` says what a word is).
A text of one to four words is one shingle of them all, a text that has
characters but no word is one shingle of its own, and a null or empty text has
none and resembles nothing. Texts with equal sets form a class, and only one
text of each class takes part in the join, so thousands of copies cost no more
than one.

Each run of the join samples one token that similar sets probably share, the
smallest shingle under a random order, and puts sets with the same token into
a bucket. A bucket that is still large is split on a second and third sampled
token. Buckets are then compared exactly, set by set; one that stays large is
cut into square tiles, so no task holds it whole and none of its pairs is
skipped. Two sets of similarity s meet in a run with probability s**3 at least,
and the runs are as many as the wanted recall at the threshold needs.

Every pair is counted in the first run in which it shares a bucket, so pairs
are never written out or made distinct. Tiles report one row per set: its
number of links and the smallest set it hangs together with.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.words import bounded_slices, hash_words, window_hashes
from marquee.operators.graph import connected_components
from marquee.operators.relational import join_hot_keys, union_all
from marquee.session import saved

SHINGLE_WORDS = 5
#: Tokens sampled in each run; sets are split on at most this many.
LEVELS = 3


def runs_for(threshold: float, recall: float) -> int:
    """Runs after which a pair at the threshold has met with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**LEVELS))


def _shingle_sets(batch: pa.RecordBatch) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = hash_words(batch.column("text"))
    start, hashes = window_hashes(words, SHINGLE_WORDS)
    first = np.searchsorted(start, words.first)
    sets = []
    for i, (text_hash, size) in enumerate(zip(batch.column("text_hash").to_pylist(), batch.column("size").to_pylist())):
        shingles = hashes[first[i] : first[i + 1]]
        if not len(shingles) and size:
            own = words.hashes[words.first[i] : words.first[i + 1]].tobytes() or text_hash.to_bytes(8, "little", signed=True)
            shingles = np.frombuffer(hashlib.blake2b(own, digest_size=8).digest(), dtype=np.uint64)
        sets.append(np.unique(shingles))
    return sets


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"), F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"))


def _sketches(docs: DataFrame, runs: int) -> DataFrame:
    """Per row: a 128-bit name of its shingle set, and for each run the first
    sampled token and the two further ones, packed into one number."""
    factors = np.random.default_rng(5).integers(0, 2**63, runs * LEVELS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            sets = _shingle_sets(batch)
            filled = np.array([len(s) > 0 for s in sets], dtype=bool)
            least = np.zeros((len(factors), len(sets)), dtype=np.uint64)
            if filled.any():
                ends = np.cumsum([len(s) for s in sets])
                starts = np.concatenate([[0], ends[:-1]])[filled]
                hashes = np.concatenate(sets)
                for k, factor in enumerate(factors):
                    least[k, filled] = np.minimum.reduceat(hashes * factor, starts)
            # The low halves hold the random bits of a minimum.
            low = least & np.uint64(0xFFFFFFFF)
            tokens = least[0::LEVELS].T.reshape(-1)
            more = ((low[1::LEVELS] << np.uint64(32)) | low[2::LEVELS]).T.reshape(-1)
            offsets = pa.array(np.arange(len(sets) + 1) * (len(factors) // LEVELS), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_hash"),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(offsets, pa.array(tokens.view(np.int64))),
                    pa.ListArray.from_arrays(offsets, pa.array(more.view(np.int64))),
                ],
                ["doc_id", "text_hash", "set_name", "tokens", "more"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return _texts(docs).mapInArrow(
        sketch, f"doc_id {id_type}, text_hash bigint, set_name binary, tokens array<bigint>, more array<bigint>"
    )


def _shingles(docs: DataFrame) -> DataFrame:
    """Per row the shingle set itself, as 32-bit numbers."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            held = [np.unique((s >> np.uint64(32)).astype(np.uint32)).tobytes() for s in _shingle_sets(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(held, pa.binary())],
                ["doc_id", "text_hash", "shingles"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return _texts(docs).mapInArrow(shingles, f"doc_id {id_type}, text_hash bigint, shingles binary")


def _buckets(classes: DataFrame, bucket_size: int) -> DataFrame:
    """Per set, run and final bucket that holds another set too: ``(set_id,
    run, bucket, members)``."""
    per_run = F.explode(F.expr("transform(arrays_zip(tokens, more), (t, r) -> struct(r AS run, t.tokens AS token, t.more AS more))"))
    rows = classes.select("set_id", per_run.alias("r")).select("set_id", "r.run", "r.more", F.xxhash64("r.run", "r.token").alias("bucket"))
    final = []
    for level in range(LEVELS):
        shared = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
        rows = saved(join_hot_keys(rows, shared, ["bucket"], ["set_id"]), "near-duplicate-buckets")
        small = F.col("members") <= bucket_size if level < LEVELS - 1 else F.lit(True)
        final.append(rows.where(small).drop("more"))
        token = F.shiftright("more", 32) if level == 0 else F.col("more")
        rows = rows.where(~small).select("set_id", "run", "more", F.xxhash64("bucket", token).alias("bucket"))
        if rows.isEmpty():
            break
    return union_all(final)


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common shingles for each pair of the sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    place = np.cumsum(common) - 1
    kept = common[column]
    owner, column = owner[kept], place[column[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    overlaps = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 4096
    for left in range(0, int(common.sum()), width):
        a, b = np.searchsorted(column, [left, left + width])
        held = np.zeros((len(sets), width), dtype=np.float32)
        held[owner[a:b], column[a:b] - left] = 1
        overlaps += held @ held.T
    return overlaps


def _compare(members: list[dict], threshold: float) -> Iterator[tuple[int, int, int]]:
    """Links inside one tile that no earlier run has counted, as (set, linked
    documents, smallest set of those that hang together)."""
    sets = [np.frombuffer(m["shingles"], dtype=np.uint32) for m in members]
    size = np.array([len(s) for s in sets], dtype=np.float32)
    overlaps = _overlaps(sets)
    alike = overlaps >= threshold * (size[:, None] + size[None, :] - overlaps) - 1e-3
    np.fill_diagonal(alike, False)
    tile = members[0]
    if tile["part_a"] != tile["part_b"]:  # two parts of a large bucket meet; each is compared with itself elsewhere
        part = np.array([m["part"] for m in members])
        alike &= part[:, None] != part[None, :]
    earlier = np.zeros((len(members), tile["run"]), dtype=np.int64)
    for i, m in enumerate(members):
        for run, bucket in zip(m["runs"], m["buckets"]):
            if run < tile["run"]:
                earlier[i, run] = bucket
    for run in range(tile["run"]):
        own = earlier[:, run]
        alike &= (own[:, None] != own[None, :]) | (own == 0)[:, None]
    ids = np.array([m["set_id"] for m in members], dtype=np.int64)
    links = alike @ np.array([m["copies"] for m in members], dtype=np.int64)
    root = ids.copy()
    while True:
        lower = np.minimum(root, np.where(alike, root[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lower == root).all():
            break
        root = lower
    for i in np.flatnonzero(links):
        yield int(ids[i]), int(links[i]), int(root[i])


def _links(docs: DataFrame, classes: DataFrame, threshold: float, bucket_size: int) -> DataFrame:
    """Per set that resembles another one, from each tile: ``(set_id, links, root)``."""
    buckets = saved(_buckets(classes, bucket_size), "near-duplicate-buckets")
    # Sets that resemble each other share their buckets in most runs; a bucket
    # with the same members as one of an earlier run holds no new pair.
    seen = [F.bit_xor(F.xxhash64(F.lit(seed), "set_id")).alias(f"members_{seed}") for seed in (1, 2)]
    new = (
        buckets.groupBy("bucket", "run", "members").agg(*seen)
        .groupBy("members", "members_1", "members_2").agg(F.min(F.struct("run", "bucket")).alias("first"))
        .select("first.bucket", F.lit(True).alias("new"))
    )
    per_set = (
        join_hot_keys(buckets, new, ["bucket"], ["set_id"], "left")
        .groupBy("set_id")
        .agg(F.sort_array(F.collect_list(F.struct("run", "bucket", "members", F.coalesce("new", F.lit(False)).alias("new")))).alias("met"))
        .join(classes.select("set_id", "copies", "first.*"), "set_id")
    )
    texts = _shingles(docs).alias("t")
    held = per_set.alias("s").join(
        texts, F.col("s.doc_id").eqNullSafe(F.col("t.doc_id")) & (F.col("s.text_hash") == F.col("t.text_hash"))
    )
    parts = F.ceil(F.col("here.members") / bucket_size).cast("int")
    tiles = (
        held.select("set_id", "copies", "shingles", F.col("met.run").alias("runs"), F.col("met.bucket").alias("buckets"), F.explode(F.filter("met", lambda m: m["new"])).alias("here"))
        .withColumn("part", F.pmod(F.xxhash64("set_id"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select(
            "set_id", "copies", "shingles", "runs", "buckets", "part", "here.run", "here.bucket",
            F.least("part", "other").alias("part_a"), F.greatest("part", "other").alias("part_b"),
        )
    )
    tile = ["bucket", "part_a", "part_b"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(members: list[dict]) -> Iterator[tuple[int, int, int]]:
            # Rows that repeat a document whole bring its set again.
            once = list({m["set_id"]: m for m in members}.values())
            return _compare(once, threshold) if len(once) > 1 else iter(())

        held: list[dict] = []
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if held and any(row[c] != held[0][c] for c in tile):
                    rows += found(held)
                    held = []
                held.append(row)
            yield _link_batch(rows)
        yield _link_batch(list(found(held)))

    return tiles.repartition(*tile).sortWithinPartitions(*tile).mapInArrow(compare, "set_id bigint, links bigint, root bigint")


def _link_batch(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = np.array(rows, dtype=np.int64).reshape(-1, 3)
    return pa.RecordBatch.from_arrays([pa.array(columns[:, k]) for k in range(3)], ["set_id", "links", "root"])


def near_duplicates(docs: DataFrame, threshold: float = 0.8, recall: float = 0.9999, bucket_size: int = 1000) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least
    ``threshold``, directly or through a chain of others.

    Reads ``doc_id`` (any integer or string type) and ``text``. Returns one row
    per input row: ``doc_id``, ``text_hash`` (xxhash64 of the text), ``group_id``
    (the smallest doc_id of its group, its own if it is alone), ``group_size``,
    ``n_links`` (documents similar to this one, exact copies included) and
    ``kept`` (true for one row of each group). A null doc_id is smaller than any
    other. Rows that repeat a document whole are copies of it; of those with
    the kept doc_id and text, all have ``kept``. ``recall`` is the probability
    that a pair exactly at the threshold is found; pairs above it are found more
    surely. ``bucket_size`` bounds the sets that one comparison holds.
    """
    rows = saved(_sketches(docs, runs_for(threshold, recall)), "near-duplicate-sketches")
    classes = saved(
        rows.where("set_name IS NOT NULL")
        .groupBy("set_name")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "text_hash")).alias("first"), F.first("tokens").alias("tokens"), F.first("more").alias("more"))
        .withColumn("set_id", F.monotonically_increasing_id()),
        "near-duplicate-classes",
    )
    links = saved(_links(docs, classes, threshold, bucket_size), "near-duplicate-links")
    components = connected_components(links.select(F.col("set_id").alias("src"), F.col("root").alias("dst")))
    groups = (
        classes.select("set_id", "set_name", "copies", "first")
        .join(links.groupBy("set_id").agg(F.sum("links").alias("linked")), "set_id", "left")
        .join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
        .where("copies > 1 OR linked > 0")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    heads = groups.groupBy("component").agg(F.min("first").alias("head"), F.sum("copies").alias("group_size"))
    known = join_hot_keys(groups, heads, ["component"], ["set_id"]).select(
        "set_name", "head", "group_size", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links")
    )
    alone = F.col("head").isNull()
    return join_hot_keys(rows.drop("tokens", "more"), known, ["set_name"], ["doc_id", "text_hash"], "left").select(
        "doc_id",
        "text_hash",
        F.when(alone, F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("group_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        (alone | (F.col("head.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("head.text_hash") == F.col("text_hash")))).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **settings: float) -> DataFrame:
    """The rows of ``docs``, all columns, that ``near_duplicates`` keeps: one
    of each group. Of rows that repeat a document whole, one stays."""
    kept = near_duplicates(docs, **settings).where("kept").select("doc_id", "text_hash").distinct()
    whole = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"))
    once = Window.partitionBy("_id", "_hash").orderBy(F.lit(1))
    return (
        whole.join(kept, F.col("_id").eqNullSafe(kept["doc_id"]) & (F.col("_hash") == kept["text_hash"]), "left_semi")
        .withColumn("_copy", F.row_number().over(once))
        .where("_copy = 1")
        .select("row.*")
    )
