"""Fixed schemas of the movie, client and text inputs.

Schemas are declared, never inferred: a CSV header only names columns, it does
not decide their types, and every field is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 28 columns of the movie file, in file order, with their types.
MOVIE_FIELDS: list[tuple[str, T.DataType]] = [
    ("color", T.StringType()),
    ("director_name", T.StringType()),
    ("num_critic_for_reviews", T.LongType()),
    ("duration", T.IntegerType()),
    ("director_facebook_likes", T.LongType()),
    ("actor_3_facebook_likes", T.LongType()),
    ("actor_2_name", T.StringType()),
    ("actor_1_facebook_likes", T.LongType()),
    ("gross", T.LongType()),
    ("genres", T.StringType()),
    ("actor_1_name", T.StringType()),
    ("movie_title", T.StringType()),
    ("num_voted_users", T.LongType()),
    ("cast_total_facebook_likes", T.LongType()),
    ("actor_3_name", T.StringType()),
    ("facenumber_in_poster", T.IntegerType()),
    ("plot_keywords", T.StringType()),
    ("movie_imdb_link", T.StringType()),
    ("num_user_for_reviews", T.LongType()),
    ("language", T.StringType()),
    ("country", T.StringType()),
    ("content_rating", T.StringType()),
    ("budget", T.LongType()),
    ("title_year", T.IntegerType()),
    ("actor_2_facebook_likes", T.LongType()),
    ("imdb_score", T.FloatType()),
    ("aspect_ratio", T.FloatType()),
    # A like count, but stored as text in the source file; kept as text.
    ("movie_facebook_likes", T.StringType()),
]

MOVIE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in MOVIE_FIELDS])
MOVIE_COLUMNS: list[str] = [n for n, _ in MOVIE_FIELDS]

# The exact header line of a movie file: the 28 column names joined by commas.
MOVIE_HEADER = ",".join(MOVIE_COLUMNS)

# The three cast slots, in slot order.
ACTOR_COLUMNS: list[str] = ["actor_1_name", "actor_2_name", "actor_3_name"]

# The client file: four text fields, no header.
CLIENT_SCHEMA = T.StructType(
    [
        T.StructField("idcli", T.StringType(), True),
        T.StructField("cidade", T.StringType(), True),
        T.StructField("sexo", T.StringType(), True),
        T.StructField("idade", T.StringType(), True),
    ]
)
CLIENT_COLUMNS: list[str] = [f.name for f in CLIENT_SCHEMA.fields]

# Landed movie files, one row per text line.
MOVIE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("value", T.StringType(), False),
        T.StructField("written_at", T.TimestampType(), False),
        T.StructField("landed_at", T.TimestampType(), False),
    ]
)

# The word-count corpus, one row per text line.
TEXT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("value", T.StringType(), False),
    ]
)

# Report requests sent to the job entry points.
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("sent_at", T.TimestampType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("job_name", T.StringType(), False),
        T.StructField("body", T.StringType(), True),
        T.StructField("context", T.StringType(), True),
    ]
)
