"""Connected components of a link table, for graphs larger than any one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.relational import join_hot_keys
from marquee.session import ensure_checkpoint_dir

# Components converge in O(log^2 n) rounds; far more rounds means a bug, and
# the job fails rather than return unfinished components.
MAX_ROUNDS = 200


def both_directions(links: DataFrame) -> DataFrame:
    """Every link ``(src, dst)`` as two rows ``(u, v)``, one from each end."""
    return links.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        links.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest node of u's neighbourhood."""
    both = both_directions(links)
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    larger = both.where(F.col("v") > F.col("u"))
    return join_hot_keys(larger, smallest, ["u"], ["v"]).select(F.col("v").alias("src"), F.col("m").alias("dst")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    both = both_directions(links)
    lower = both.where(F.col("v") < F.col("u"))
    smallest = lower.groupBy("u").agg(F.min("v").alias("m"))
    to_min = join_hot_keys(lower, smallest, ["u"], ["v"]).select(F.col("v").alias("src"), F.col("m").alias("dst"))
    self_to_min = smallest.select(F.col("u").alias("src"), F.col("m").alias("dst"))
    return (
        to_min.unionByName(self_to_min)
        .where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
    )


def _fingerprint(links: DataFrame) -> tuple:
    """Count of the distinct links and two combined hashes of them, in one row."""
    hashed = [F.bit_xor(F.xxhash64(F.lit(seed), "src", "dst")) for seed in (1, 2)]
    return tuple(links.agg(F.count(F.lit(1)), *hashed).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link, as ``(node, component)``.

    ``links`` has columns ``src`` and ``dst`` of one type; a component is named
    by its smallest node. Self-links, repeated links and nulls add nothing.

    Alternates the large-star and small-star rounds of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), until a round
    changes no link. Every round is checkpointed to the shared folder. As the
    rounds converge one node gathers most links, so both joins spread hot keys.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = (
        links.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
        .checkpoint()
    )
    seen = _fingerprint(links)
    for _ in range(MAX_ROUNDS):
        links = _small_star(_large_star(links)).checkpoint()
        now = _fingerprint(links)
        if now == seen:
            return links.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("component")).unionByName(
                links.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
            )
        seen = now
    raise RuntimeError(f"components did not converge in {MAX_ROUNDS} rounds")
