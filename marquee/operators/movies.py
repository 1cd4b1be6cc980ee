"""Movie-specific reshaping: cast credits, genre tokens and the report filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.splitting import genre_tokens
from marquee.schemas import ACTOR_COLUMNS


def gross_or_zero(col: str = "gross") -> Column:
    """Gross with null read as 0, as the actor reports credit it."""
    return F.coalesce(F.col(col), F.lit(0).cast("bigint"))


def actor_credits(movies: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Three credit rows per movie row, one per cast slot.

    Output: the ``keep`` columns, ``slot`` (1, 2, 3), ``actor_name`` (null
    names kept) and ``gross`` with null read as 0. One ``stack`` generator pass
    over the input replaces three scans and a union; a name in two slots of one row is
    credited twice and the gross is not divided.
    """
    keep = list(keep or [])
    stacked = F.stack(
        F.lit(3),
        *[item for i, c in enumerate(ACTOR_COLUMNS, start=1) for item in (F.lit(i), F.col(c))],
    ).alias("slot", "actor_name")
    return movies.select(*keep, stacked, gross_or_zero().alias("gross"))


def explode_genres(movies: DataFrame, keep: list[str] | None = None, distinct_per_row: bool = False) -> DataFrame:
    """One row per genre token of each row's pipe-separated ``genres``.

    Null genres give no row. With ``distinct_per_row`` a token repeated within
    one row's list is emitted once.
    """
    keep = list(keep or [])
    tokens = genre_tokens("genres")
    if distinct_per_row:
        tokens = F.array_distinct(tokens)
    return movies.select(*keep, F.explode(tokens).alias("genre"))


def filter_by_director(movies: DataFrame, director: str) -> DataFrame:
    """Rows whose director_name equals ``director`` exactly; null never matches.

    The literal equality reaches the Parquet scan as a pushed filter.
    """
    if not isinstance(director, str):
        raise ValueError(f"director must be a string, got {director!r}")
    return movies.where(F.col("director_name") == F.lit(director))


def filter_by_genre(movies: DataFrame, genre: str) -> DataFrame:
    """Rows whose genres contain ``genre`` as a literal, case-sensitive substring.

    ``contains`` (not ``instr``) is pushed to the scan as a string filter. The
    empty string matches every non-null genres; null never matches.
    """
    if not isinstance(genre, str):
        raise ValueError(f"genre must be a string, got {genre!r}")
    return movies.where(F.col("genres").contains(F.lit(genre)))
