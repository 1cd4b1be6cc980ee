"""Reading the movie, client and text inputs.

The CSV readers apply the fixed schemas; nothing is inferred. Parquet copies
of the inputs are read by table name from a folder, one file or folder per
table, so filters and column selections reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.schemas import CLIENT_SCHEMA, MOVIE_SCHEMA


def read_movies_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed scan of movie CSV files: header skipped, columns bound by position."""
    return spark.read.csv(
        path,
        schema=MOVIE_SCHEMA,
        header=True,
        enforceSchema=True,
        mode="PERMISSIVE",
    )


def read_clients_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless client CSV read as four strings; the first line is data."""
    return spark.read.csv(path, schema=CLIENT_SCHEMA, header=False, mode="PERMISSIVE")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of text, in a ``value`` column."""
    return spark.read.text(path)


def read_input_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Parquet copy of an input table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def movie_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movie table as the reports read it (28 typed columns)."""
    return read_input_table(spark, data_dir, "movie_metadata")


def movie_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed movie files, one row per raw text line."""
    return read_input_table(spark, data_dir, "movie_csv_lines")


def client_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The client file parsed as four strings."""
    return read_input_table(spark, data_dir, "client_registry")


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word-count corpus, one row per line."""
    return read_input_table(spark, data_dir, "text_lines")


def report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requests as received by the job entry points."""
    return read_input_table(spark, data_dir, "report_requests")
