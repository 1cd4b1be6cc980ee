"""Equal texts, found by the chunks they are made of.

Every text is cut into chunks where its content says so: at the first sentence or
line end after 256 characters. A chunk's identifier is two 64-bit hashes. All
distinct chunks are compared once, text by text, to verify that no two of them
share an identifier; if two did, the identifiers would be drawn anew. Texts are
then equal exactly when their ordered lists of identifiers are, and only those
short lists move through the grouping, however long or often copied a text is.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.relational import join_hot_keys
from marquee.session import saved

#: Chunks of 256 to 4096 characters that end a sentence, a line or the text; else
#: what is left, in pieces of 4096.
CHUNK = r"(?s).{256,4096}?(?:[\n.!?]|\z)|.{1,4096}"


def normalised(text: str) -> Column:
    """The text with A-Z as a-z; a null text is empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _identifier(chunk: Column, draw: int) -> Column:
    return F.struct(F.xxhash64(F.lit(2 * draw), chunk).alias("a"), F.xxhash64(F.lit(2 * draw + 1), chunk).alias("b"))


def _verified_draw(docs: DataFrame) -> int:
    """The first drawing of identifiers under which no two chunks share one."""
    for draw in count():
        chunks = docs.select(F.explode(F.regexp_extract_all(normalised("text"), F.lit(CHUNK), F.lit(0))).alias("chunk"))
        distinct = chunks.select(_identifier(F.col("chunk"), draw).alias("id"), "chunk").distinct()
        if distinct.groupBy("id").count().where("count > 1").isEmpty():
            return draw
    raise AssertionError("unreachable")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z.

    Reads ``doc_id`` and ``text``. Returns one row per input row: ``doc_id``,
    ``keep_id`` (the largest doc_id of its group), ``group_size``, ``kept`` (true
    for one row of each group, one with that doc_id) and ``text_sha256`` of the
    normalised text. Null and empty texts are equal. A null doc_id is smaller
    than any other.
    """
    draw = _verified_draw(docs)
    text = docs.select("doc_id", normalised("text").alias("text"))
    recipes = saved(
        text.select(
            F.monotonically_increasing_id().alias("row_id"),
            "doc_id",
            F.transform(F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0)), lambda c: _identifier(c, draw)).alias("recipe"),
            F.sha2("text", 256).alias("text_sha256"),
        ),
        "exact-duplicate-recipes",
    )
    groups = (
        recipes.groupBy("recipe")
        .agg(F.count(F.lit(1)).alias("group_size"), F.max(F.struct("doc_id", "row_id")).alias("last"))
        .where("group_size > 1")
    )
    alone = F.col("group_size").isNull()
    return join_hot_keys(recipes, groups, ["recipe"], ["row_id"], "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("last.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (alone | (F.col("row_id") == F.col("last.row_id"))).alias("kept"),
        "text_sha256",
    )
