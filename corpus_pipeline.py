"""The corpus pipeline: from raw documents to token shards ready for training.

Every stage takes (spark, docs, data_dir) and returns a table that is written as
Parquet and read again for the next. All but the last return rows of documents
with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import decontamination, mixture, near_duplicates, token_shards, toxicity
from marquee.llm.jobs import held_out, read_tokenizer
from marquee.session import fresh_dir, saved


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't score as toxic, by a model learned from ``labels``."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    return toxicity.drop_toxic(docs, toxicity.train(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't consist of benchmark passages to a twentieth or more."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the shares that their sources should have, some of them twice."""
    return mixture.mixed_documents(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in binary shards, and where each document's are."""
    folder = fresh_dir(spark, "token-shards")
    token_shards.write_token_shards(docs, read_tokenizer(), folder)
    return token_shards.read_token_shards(spark, folder)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixture", mix_sources),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
