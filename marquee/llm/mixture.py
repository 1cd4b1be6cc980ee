"""Mixing sources to target weights.

Every source has a weight and a target number of words. The mix is made of blocks
of equally many words. Sainte-Lague apportionment deals the blocks to the sources:
each block goes to the source with the highest quotient of its target and 1, 3, 5
and so on, which gives every shard of the mix whole numbers of blocks in the right
shares. The method never takes a block back when the mix grows, so shards are the
steps by which the mix grows.

A source's blocks are cut from its documents in a seeded random order, and start
over when the documents are used up. So whether a document is in the mix depends
only on how its place in that order compares with where its source's blocks end.
Finding these ends takes sums over a table of document sizes; the texts themselves
are read but never moved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.relational import join_hot_keys
from marquee.session import saved

#: Blocks that the source with the smallest target gets at least, if it has so many words.
LEAST_BLOCKS = 100
#: Rows that a running sum over the documents of a source takes at a time, about.
GROUP_ROWS = 20_000


def word_count() -> Column:
    """Runs of characters other than white space in ``text``."""
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: int) -> DataFrame:
    """Target words of every source, from its ``key``, ``source`` and ``source_size``.

    Sources, by code point with null last, take the ``weights`` in turn. They
    divide ``share`` times all words by weight; a source stops at ``most`` times
    its own words, and the others divide what it leaves.
    """
    # One row per source: these windows are small.
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weighted = sizes.withColumn("number", F.row_number().over(by_name)).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("number") - 1) % len(weights) + 1).cast("int"))
    )
    # Sources reach their limit in the order of limit to weight. The first one
    # that does not sets the level, words per unit of weight, for the rest.
    full_at = (F.col("source_size") * most / F.col("weight")).alias("full_at")
    by_limit = Window.orderBy("full_at", "number")
    level = (
        F.sum("source_size").over(Window.partitionBy()) * share
        - F.coalesce(F.sum(F.col("source_size") * most).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ) / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levels = weighted.select("*", full_at).withColumn("level", level)
    first_open = F.first(F.when(F.col("level") <= F.col("full_at"), F.col("level")), ignorenulls=True).over(
        by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    target = F.least(F.col("source_size") * F.lit(float(most)), F.coalesce(first_open * F.col("weight"), F.lit(float("inf"))))
    return levels.withColumn("target", target).select("key", "number", "source_size", "target")


def block_quotas(targets: DataFrame, shards: int, block: int) -> DataFrame:
    """Blocks that each source has in the first 1, 2, ... ``shards`` shards:
    ``(key, shard, blocks)``.

    A source gets its exact share of the blocks, less half a block per source of
    the mix, without comparing quotients. That leaves no more blocks than there
    are sources, which go to the highest quotients.
    """
    everything = Window.partitionBy()
    whole = targets.select(
        "key", "number", "target", F.sum("target").over(everything).alias("all"), F.count(F.lit(1)).over(everything).alias("sources")
    ).where("target > 0")
    per_shard = whole.withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards))))
    seats = per_shard.withColumn("seats", F.floor(F.round(F.col("all") / block) * F.col("shard") / shards))
    sure = F.greatest(F.lit(0), F.floor(F.col("target") * (F.col("seats") - F.col("sources") / 2) / F.col("all") + 0.5))
    based = seats.withColumn("sure", sure.cast("bigint")).withColumn("open", F.col("seats") - F.sum("sure").over(Window.partitionBy("shard")))
    more = F.ceil(F.col("target") * F.col("sources") / F.col("all")).cast("bigint") + 1
    bids = based.withColumn("next", F.explode(F.sequence(F.col("sure"), F.col("sure") + more)))
    highest = Window.partitionBy("shard").orderBy(F.desc(F.col("target") / (2 * F.col("next") + 1)), "number")
    won = F.col("rank") <= F.col("open")
    return (
        bids.withColumn("rank", F.row_number().over(highest))
        .groupBy("key", "shard").agg((F.first("sure") + F.count(F.when(won, True))).alias("blocks"))
    )


def _block_ends(measured: DataFrame, quotas: DataFrame, targets: DataFrame, block: int, most: int) -> DataFrame:
    """Where each source's blocks end after every shard, in one row per source.

    An end is the number of times that all documents come before it (``rounds``),
    the ``place`` of the document it falls into, and the words (``part``) before
    it of the ``whole`` document.
    """
    rows = measured.count()
    bits = max(1, (rows // GROUP_ROWS).bit_length())
    measured = measured.withColumn("part_of", F.shiftright("place", 64 - bits))
    at = F.least(F.col("blocks") * block, F.col("source_size") * most)
    ends = quotas.join(targets.where("source_size > 0"), "key").select(
        "key", "shard", F.expr(f"least(blocks * {block}, source_size * {most}) div source_size").alias("rounds"), (at % F.col("source_size")).alias("rest")
    )
    by_place = Window.partitionBy("key").orderBy("part_of")
    groups = measured.groupBy("key", "part_of").agg(F.sum("size").alias("held")).withColumn("before", F.sum("held").over(by_place) - F.col("held"))
    inside = (F.col("rest") >= F.col("before")) & (F.col("rest") < F.col("before") + F.col("held"))
    near = ends.join(groups, "key").where(inside).select("key", "shard", "rounds", "part_of", (F.col("rest") - F.col("before")).alias("rest"))
    in_group = Window.partitionBy("key", "shard").orderBy("place")
    return (
        near.join(measured, ["key", "part_of"])
        .withColumn("before", F.sum("size").over(in_group) - F.col("size"))
        .where((F.col("rest") >= F.col("before")) & (F.col("rest") < F.col("before") + F.col("size")))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("shard", "rounds", "place", (F.col("rest") - F.col("before")).alias("part"), F.col("size").alias("whole")))).alias("ends"))
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2, shards: int = 16, block: int = 128, seed: int = 0
) -> DataFrame:
    """Choose documents so that every source has its target number of words.

    Reads ``doc_id``, ``source`` and ``text``. Returns one row per input row:
    ``row`` (all its columns), ``size`` (words), ``source_size``, ``target``,
    ``taken`` (words of the document in the mix, repeats counted), ``shard_words``
    (the same for each shard) and ``copies`` (how often the document is in the
    mix when the two or so per source that a block's end cuts are rounded to
    whole ones). ``most`` is how often a document is used at most. Blocks have
    ``block`` words, or fewer where a source's target is small. Documents
    without words take no part and have 0 copies. The result depends on the rows
    and the parameters only.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    placed = docs.select(
        F.struct("*").alias("row"), key.alias("key"), F.col("source").cast("string").alias("source"), word_count().alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("place"),
    )
    measured = saved(placed.groupBy("key", "source", "place").agg(F.sum("size").alias("size")), "mixture-sizes")
    sizes = measured.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    targets = saved(source_targets(sizes, weights, share, most), "mixture-targets")
    smallest = targets.where("target > 0").agg(F.min("target")).first()[0]
    block = max(1, min(block, int((smallest or 0) / LEAST_BLOCKS)))
    ends = _block_ends(measured.where("size > 0"), block_quotas(targets, shards, block), targets, block, most)
    plan = saved(targets.join(ends, "key", "left").drop("number"), "mixture-plan")
    words_before = (
        "transform(ends, e -> size * e.rounds + "
        "CASE WHEN place < e.place THEN size WHEN place = e.place THEN e.part * size div e.whole ELSE 0 END)"
    )
    copies = "last.rounds + CAST(place < last.place OR (place = last.place AND 2 * last.part >= last.whole) AS INT)"
    return (
        join_hot_keys(placed.drop("source"), plan, ["key"], ["place"], "left")
        .withColumn("sums", F.coalesce(F.expr(words_before), F.array_repeat(F.lit(0).cast("bigint"), shards)))
        .withColumn("last", F.element_at("ends", -1))
        .select(
            "row", "size", "source_size", "target",
            F.element_at("sums", -1).alias("taken"),
            F.expr("transform(sums, (s, i) -> s - if(i = 0, 0, sums[i - 1]))").alias("shard_words"),
            F.when(F.col("size") > 0, F.expr(copies)).otherwise(0).cast("int").alias("copies"),
        )
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix as rows of ``docs``, all columns, whole documents, repeats included.
    Documents without words, nulls among them, are not in it."""
    times = F.explode(F.expr("array_repeat(row, copies)")).alias("row")
    return mix_sources(docs, **settings).where("copies > 0").select(times).select("row.*")
