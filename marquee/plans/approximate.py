"""Estimates with bounded error: distinct counts, heavy hitters, quantiles.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna sketch (``percentile_approx``); both are mergeable
aggregates, so each partition builds a small sketch, only sketches are
shuffled, and a group holding a large share of the rows costs no more than
any other. Where an exact answer is as cheap as a sketch (the ranked totals
and frequent words, which need a grouped count anyway), the exact value is
returned; it lies within any error bound.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.movies import actor_credits, explode_genres
from marquee.operators.relational import check_n, dedup_rows, ordering, top_k
from marquee.plans.movie_reports import actor_totals
from marquee.plans.text_reports import word_count, words

# Relative standard deviation asked of HyperLogLog++: a bound of 2% is
# then five deviations away, so even thousands of groups keep it.
DISTINCT_RSD = 0.004

# Accuracy of the quantile sketch: rank error at most 1/10000 of the rows.
QUANTILE_ACCURACY = 10000

# Groups in which the sketches of all partitions are merged before the last merge.
SKETCH_GROUPS = 1000


def approx_distinct_actors(movies: DataFrame) -> DataFrame:
    """Estimated number of distinct non-null actor names over the three slots."""
    names = actor_credits(movies).select("actor_name")
    return names.agg(F.approx_count_distinct("actor_name", DISTINCT_RSD).cast("double").alias("actors"))


def approx_top_actors(movies: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` actors with the highest credited gross and their totals.

    The totals are exact (a grouped sum after the row dedup), so every bound
    on the estimate and on the selection holds.
    """
    check_n(n, minimum=1)
    ranked = top_k(actor_totals(movies), ordering([("gross", "desc"), ("actor_name", "asc")]), n)
    return ranked.select("actor_name", F.col("gross").cast("double").alias("gross_estimate"))


APPROX_TOP_ACTORS_SQL = """
SELECT actor_name, CAST(gross AS DOUBLE) AS gross_estimate FROM (
  SELECT actor_name, sum(g) AS gross
  FROM (SELECT unnest([actor_1_name, actor_2_name, actor_3_name]) AS actor_name, coalesce(gross, 0) AS g
        FROM (SELECT DISTINCT * FROM movie_metadata))
  GROUP BY actor_name
  ORDER BY gross DESC NULLS LAST, actor_name ASC NULLS FIRST LIMIT {n})
"""


def frequent_words(lines: DataFrame, phi: float = 0.001) -> DataFrame:
    """Words whose count is at least ``phi`` times the number of tokens.

    The token total is a scalar subquery, so no row is joined against it.
    """
    if not (0 < phi <= 1):
        raise ValueError(f"phi must be in (0, 1], got {phi!r}")
    total = words(lines).select(F.count(F.lit(1))).scalar()
    counts = word_count(lines)
    return counts.where(F.col("word_count") >= F.lit(phi) * total).select(
        "word", F.col("word_count").cast("double").alias("count_estimate")
    )


FREQUENT_WORDS_SQL = """
WITH t AS (SELECT unnest(string_split(rtrim(value, ' '), ' ')) AS word
           FROM text_lines WHERE value = '' OR rtrim(value, ' ') <> ''),
c AS (SELECT word, count(*) AS n FROM t GROUP BY word)
SELECT word, CAST(n AS DOUBLE) AS count_estimate FROM c WHERE n >= {phi} * (SELECT count(*) FROM t)
"""


def frequent_words_sketch(lines: DataFrame, phi: float = 0.001) -> DataFrame:
    """Words that make up at least ``phi`` of the tokens, found in one pass that
    shuffles no words.

    Every word with that share is returned, and none with less than half of it. An
    estimate is never too low, and too high by ``phi / 2`` of the tokens at most. Each
    task keeps a sketch of the most frequent items; the sketches are merged in groups
    first, so that no task receives one from every partition. Shares below 0.00002
    need a larger sketch than Spark allows: use ``frequent_words`` for them.
    """
    if not (2e-5 <= phi <= 1):
        raise ValueError(f"phi must be in [0.00002, 1], got {phi!r}")
    tracked = math.ceil(10 / phi)
    sketches = (
        words(lines)
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(SKETCH_GROUPS)))
        .agg(F.expr(f"approx_top_k_accumulate(word, {tracked})").alias("sketch"), F.count(F.lit(1)).alias("tokens"))
    )
    # Grouped by a constant, so that no text gives no sketch rather than an empty one.
    merged = sketches.groupBy(F.lit(1)).agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"), F.sum("tokens").alias("tokens"))
    found = merged.select(
        "tokens", F.expr(f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / phi)}))").alias("word", "estimate")
    )
    return found.where(F.col("estimate") >= F.lit(phi) * F.col("tokens")).select(
        "word", F.col("estimate").cast("double").alias("count_estimate")
    )


def approx_gross_quantiles_by_genre(movies: DataFrame) -> DataFrame:
    """Per genre: rows with a gross, and approximate median, 90th and 99th
    percentile of their gross."""
    rows = explode_genres(
        dedup_rows(movies).where(F.col("gross").isNotNull()), keep=["gross"], distinct_per_row=True
    )
    q = F.percentile_approx("gross", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        rows.groupBy("genre")
        .agg(F.count(F.lit(1)).alias("movies"), q.alias("q"))
        .select(
            "genre",
            "movies",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
            F.col("q")[2].cast("bigint").alias("p99"),
        )
    )


def approx_distinct_words_per_file(lines: DataFrame) -> DataFrame:
    """Per corpus file: exact token count and estimated distinct tokens."""
    return (
        words(lines, ["file_name"])
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("tokens"),
            F.approx_count_distinct("word", DISTINCT_RSD).cast("double").alias("words_estimate"),
        )
    )
