"""Splitting text the way Java's ``String.split`` does.

Java drops trailing empty tokens and keeps leading and inner ones; an empty
string gives one empty token and a string made only of delimiters gives none.
Spark's ``split`` keeps trailing empty tokens, so the trailing delimiters are
removed first and the two edge cases are handled explicitly. Everything stays a
built-in expression, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def java_split(col: Column | str, delimiter: str) -> Column:
    """Array of tokens of ``col`` split at the literal one-character ``delimiter``.

    Null in, null out (so ``explode`` yields nothing for a null value).
    """
    value = F.col(col) if isinstance(col, str) else col
    trimmed = F.rtrim(value, F.lit(delimiter))
    return (
        F.when(value == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, re.escape(delimiter), -1))
    )


def genre_tokens(col: Column | str = "genres") -> Column:
    """Tokens of a pipe-separated genre list, Java split rules."""
    return java_split(col, "|")


def word_tokens(col: Column | str = "value") -> Column:
    """Tokens of a text line split at the space character U+0020 only."""
    return java_split(col, " ")
