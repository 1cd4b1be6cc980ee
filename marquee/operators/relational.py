"""Generic relational building blocks of the reports.

Each is a thin, declarative DataFrame expression so that Catalyst can prune,
push down and fuse it with its neighbours. None collects data to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import ensure_checkpoint_dir


def check_n(n: object, minimum: int = 0) -> int:
    """Validate a row-count parameter: an integer of at least ``minimum``."""
    if isinstance(n, bool) or not isinstance(n, int):
        raise ValueError(f"n must be an integer, got {n!r}")
    if n < minimum:
        raise ValueError(f"n must be at least {minimum}, got {n}")
    return n


def project_columns(df: DataFrame, columns: Sequence[str] | dict[str, str]) -> DataFrame:
    """Select columns, renaming them when given a ``{source: alias}`` mapping."""
    if isinstance(columns, dict):
        return df.select([F.col(src).alias(alias) for src, alias in columns.items()])
    return df.select(*columns)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column, null equal to null.

    Spark plans this as a partial (map-side) aggregate before the shuffle, so
    exact copies collapse where they are read; the shuffle hashes the whole
    row, so no single column's skew concentrates the work.
    """
    return df.distinct()


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``SELECT DISTINCT`` over a projection."""
    return df.select(*columns).distinct()


def group_totals(
    df: DataFrame,
    key: str | Sequence[str],
    amount: Column | str,
    counted: Column | str,
    amount_alias: str,
    count_alias: str,
) -> DataFrame:
    """Per key, the sum of ``amount`` and the count of non-null ``counted``.

    Null keys form one group. Both aggregates combine map-side, so a hot key
    ships one partial row per input partition, not its rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(
        F.sum(amount).alias(amount_alias), F.count(counted).alias(count_alias)
    )


def count_by_key(df: DataFrame, key: str | Sequence[str], alias: str = "count") -> DataFrame:
    """Rows per key, combined map-side before the shuffle."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def sort_rows(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Global sort with no limit (range-partitioned by Spark)."""
    return df.orderBy(*order)


def ordering(spec: Sequence[tuple[str, str]]) -> list[Column]:
    """Sort columns from ``(name, "asc" | "desc")`` pairs.

    Nulls follow Spark's defaults: first when ascending, last when descending.
    """
    return [F.col(name).desc() if how == "desc" else F.col(name).asc() for name, how in spec]


def total_ordering(columns: Sequence[str], spec: Sequence[tuple[str, str]]) -> list[Column]:
    """``spec`` followed by every other column of ``columns`` ascending.

    Appending the remaining output columns makes the order total over distinct
    rows, so ties come out the same way on every run.
    """
    named = {name for name, _ in spec}
    return ordering(list(spec) + [(c, "asc") for c in columns if c not in named])


# Largest n answered by Spark's in-memory top-k. Its final task merges the
# best n rows of every input partition, so beyond this n the rows are ranked
# by a distributed sort instead.
TOP_K_IN_MEMORY = 10_000

# Spark cuts groups to their first n rows before the shuffle up to this n (the
# default of spark.sql.optimizer.windowGroupLimitThreshold).
GROUP_TOP_K_IN_MEMORY = 1_000

# monotonically_increasing_id keeps the partition index above these bits.
_ROW_BITS = 33


def rank_rows(df: DataFrame, order: Sequence[Column], rank_alias: str = "rank") -> DataFrame:
    """Every row with its 1-based position in ``order``, computed without
    moving all rows to one task.

    The rows are range-partitioned and sorted, each tagged with its partition
    and place in it, and saved with ``checkpoint()`` so the numbering is fixed
    even if a task is retried. Per-partition row counts (one row per
    partition) turn into offsets that are broadcast back.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_rid"), _ROW_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition of the sorted rows: a bounded broadcast.
    ranked = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    position = F.col("_offset") + F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)) + F.lit(1)
    return ranked.select(position.alias(rank_alias), *[F.col(c) for c in df.columns])


def top_k_ranked(df: DataFrame, order: Sequence[Column], n: int, rank_alias: str = "rank") -> DataFrame:
    """The first ``n`` rows of a sort with their 1-based rank."""
    check_n(n)
    if n <= TOP_K_IN_MEMORY:
        top = df.orderBy(*order).limit(n)
        # At most n rows, so a window over all of them is bounded.
        return top.select(F.row_number().over(Window.orderBy(*order)).alias(rank_alias), *df.columns)
    ranked = rank_rows(df, order, rank_alias).where(F.col(rank_alias) <= F.lit(n))
    return ranked.withColumn(rank_alias, F.col(rank_alias).cast("int"))


def top_k(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """First ``n`` rows of a sort.

    For n up to ``TOP_K_IN_MEMORY``, ``orderBy`` directly followed by
    ``limit`` is planned as ``TakeOrderedAndProject``: every partition keeps
    only its best ``n`` rows. Larger n goes through :func:`rank_rows`.
    """
    check_n(n)
    if n <= TOP_K_IN_MEMORY:
        return df.orderBy(*order).limit(n)
    ranked = rank_rows(df, order, "_rank").where(F.col("_rank") <= F.lit(n))
    return ranked.sortWithinPartitions("_rank").drop("_rank")


def rank_rows_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], rank_alias: str = "rank"
) -> DataFrame:
    """Every row with its 1-based position in ``order`` within its group,
    without holding any group in one task.

    Rows are range-sorted by (group, order), so a large group spans several
    partitions. Each row's place in its partition is fixed by a checkpoint;
    grouped counts per (partition, group) give every group's rows in earlier
    partitions and its first place in this one.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [F.col(g).asc() for g in group]
    tagged = df.orderBy(*keys, *order).withColumn("_rid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_rid"), _ROW_BITS)
    place = F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    spans = tagged.groupBy(*group, part.alias("_part")).agg(
        F.count(F.lit(1)).alias("_n"), F.min(place).alias("_first")
    )
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)],
        F.col("_part").alias("_opart"),
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
    )
    # Null groups are groups too, so the keys are matched null-safely.
    matches = [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(group)]
    joined = tagged.join(offsets, reduce(lambda a, b: a & b, matches, part == F.col("_opart")))
    position = F.col("_offset") + place - F.col("_first") + F.lit(1)
    return joined.select(*[F.col(c) for c in df.columns], position.alias(rank_alias))


def top_k_per_group(
    df: DataFrame,
    group: str | Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_alias: str = "rank",
) -> DataFrame:
    """Within each group, the first ``n`` rows by ``order`` with a 1-based rank.

    A ``row_number`` filter lets Spark insert a partial ``WindowGroupLimit``
    before the shuffle, so a huge group ships at most ``n`` rows per input
    partition instead of all of its rows. For n above ``GROUP_TOP_K_IN_MEMORY``,
    ranks come from :func:`rank_rows_per_group` instead.
    """
    check_n(n)
    groups = [group] if isinstance(group, str) else list(group)
    if n > GROUP_TOP_K_IN_MEMORY:
        ranked = rank_rows_per_group(df, groups, order, rank_alias).where(F.col(rank_alias) <= F.lit(n))
        return ranked.withColumn(rank_alias, F.col(rank_alias).cast("int"))
    window = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_alias, F.row_number().over(window)).where(
        F.col(rank_alias) <= F.lit(n)
    )


def union_all(*dfs: DataFrame | Iterable[DataFrame]) -> DataFrame:
    """Positional union that keeps duplicates.

    Takes DataFrames as arguments, or one iterable of them.
    """
    frames = list(dfs[0]) if len(dfs) == 1 and not isinstance(dfs[0], DataFrame) else list(dfs)
    return reduce(DataFrame.union, frames)


def join_hot_keys(
    rows: DataFrame, per_key: DataFrame, keys: list[str], spread_by: list[str], how: str = "inner", spread: int = 8
) -> DataFrame:
    """Join rows with a table of one row per key when a few keys may hold much
    of ``rows``.

    Each row of ``per_key`` is repeated ``spread`` times under different salts,
    and every row looks up the one given by its ``spread_by`` columns, so a hot
    key is dealt to several tasks. The repetition also puts a shuffle of its own
    below the join, which lets adaptive execution split what is still too large.
    Null keys match nothing.
    """
    salt = "_join_salt"
    salted = rows.withColumn(salt, F.pmod(F.xxhash64(*spread_by), F.lit(spread)).cast("int"))
    repeated = per_key.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    return salted.join(repeated, [*keys, salt], how).drop(salt)
