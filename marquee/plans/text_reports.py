"""Word counts over a text corpus, one row per line.

Tokens come from splitting each line at the space character only (tabs and
no-break spaces stay inside tokens), with Java's split rules: trailing empty
tokens dropped, leading and inner ones kept. Case, punctuation and Unicode
form are kept. Counting combines map-side, so the few very frequent words
ship one partial count per partition, not one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.splitting import word_tokens
from marquee.operators.relational import check_n, count_by_key, ordering, top_k
from marquee.session import saved
from marquee.sources.sinks import read_counts_text, write_counts_text


def tokenize_words(lines: DataFrame) -> DataFrame:
    """One row per token: the line's id, 1-based position and the token."""
    return lines.select(
        "line_id", F.posexplode(word_tokens("value")).alias("position", "word")
    ).select("line_id", (F.col("position") + 1).cast("int").alias("position"), "word")


TOKENS_SQL = """
SELECT line_id, file_name, CAST(unnest(range(1, len(t) + 1)) AS INTEGER) AS position, unnest(t) AS word
FROM (SELECT line_id, file_name, string_split(rtrim(value, ' '), ' ') AS t
      FROM text_lines WHERE value = '' OR rtrim(value, ' ') <> '')
"""

TOKENIZE_WORDS_SQL = f"SELECT line_id, position, word FROM ({TOKENS_SQL})"


def words(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per token in a ``word`` column, with the ``keep`` columns."""
    return lines.select(*(keep or []), F.explode(word_tokens("value")).alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of each distinct token over all lines."""
    return count_by_key(words(lines), "word", "word_count")


WORD_COUNT_SQL = f"SELECT word, count(*) AS word_count FROM ({TOKENS_SQL}) GROUP BY word"


def save_word_count(lines: DataFrame, path: str) -> DataFrame:
    """Count words, save them as ``(word,count)`` text lines in a new folder
    ``path`` (failing if it exists), and return the counts.

    The counts are also kept as Parquet, so the counting runs once, not again
    for whoever consumes the result.
    """
    counts = saved(word_count(lines), "word-counts")
    write_counts_text(counts, path)
    return counts


def top_words(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent tokens, ties by word ascending."""
    check_n(n)
    return top_k(word_count(lines), ordering([("word_count", "desc"), ("word", "asc")]), n)


TOP_WORDS_SQL = WORD_COUNT_SQL + " ORDER BY word_count DESC, word ASC LIMIT {n}"


def word_count_by_file(lines: DataFrame) -> DataFrame:
    """Occurrences of each token per corpus file."""
    return count_by_key(words(lines, ["file_name"]), ["file_name", "word"], "word_count")


WORD_COUNT_BY_FILE_SQL = f"""
SELECT file_name, word, count(*) AS word_count FROM ({TOKENS_SQL}) GROUP BY file_name, word
"""


def read_word_count_output(spark: SparkSession, path: str) -> DataFrame:
    """Counts from a folder written by :func:`save_word_count`."""
    return read_counts_text(spark, path)
