"""Corpus jobs over a folder of tables: ``documents.parquet``, ``labels.parquet``
and ``benchmark.parquet``. Most return one row per document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    decontamination,
    exact_duplicates,
    licenses,
    mixture,
    near_duplicates,
    piece_counts,
    quality,
    secrets,
    shuffled_shards,
    source_divergence,
    token_shards,
    toxicity,
)
from marquee.session import fresh_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """True for the third of the doc_ids whose labels no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.train(docs, _table(spark, data_dir, "labels").where(~held_out()))
    return toxicity.find_passages(docs, model, keep=["doc_id"]).select(
        "row.doc_id", "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"), F.size("passages").alias("n_passages")
    ).select("doc_id", held_out().alias("held_out"), "score", "predicted", "n_passages")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in a passage of the benchmark."""
    found = decontamination.find_benchmark_passages(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), keep=["doc_id"]
    )
    return found.select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near duplicates and number of similar documents for every document."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents")).select(
        "doc_id", "group_id", "group_size", "n_links", "kept"
    )


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, with counts per pattern."""
    docs = _table(spark, data_dir, "documents")
    found = secrets.find_secrets(docs, secrets.train(docs), keep=["doc_id"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "row.doc_id",
        *[number(kind) for kind in secrets.KINDS[:3]],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        number("random"),
    )


def token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Words and vocabulary pieces of every document; ``vocabulary`` is a rank
    file, by default the 50k byte-level one in the folder TOKENIZER_DIR."""
    pieces = piece_counts.read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return piece_counts.count_pieces(_table(spark, data_dir, "documents"), pieces, keep=["doc_id"]).select(
        "row.doc_id", "n_bytes", "n_words", "n_pieces"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts for every document, and which one stays."""
    return exact_duplicates.exact_duplicates(_table(spark, data_dir, "documents"))


def shuffled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents in a random order as 16 shards; return where each went."""
    written = shuffled_shards.write_shuffled_shards(_table(spark, data_dir, "documents"), fresh_dir(spark, "shuffled-shards"))
    text = F.coalesce("row.text", F.lit(""))
    return written.select(
        "row.doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with weights 3, 1, 2 by source takes of every document."""
    return mixture.mix_sources(_table(spark, data_dir, "documents").select("doc_id", "source", "text")).select(
        "row.doc_id", "size", "source_size", "target", "taken", "shard_words"
    )


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer's JSON, by default the 50k byte-level one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def token_ids(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents as binary shards; return what they hold."""
    folder = fresh_dir(spark, "token-shards")
    token_shards.write_token_shards(_table(spark, data_dir, "documents"), read_tokenizer(tokenizer), folder)
    return token_shards.read_token_shards(spark, folder)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document; ``license`` is the surest one's."""
    found = licenses.find_licenses(_table(spark, data_dir, "documents"), keep=["doc_id"])
    surest = F.array_max(F.transform("licenses", lambda x: F.struct(x["score"], x["license"])))
    return found.select("row.doc_id", surest["license"].alias("license"), surest["score"].alias("score"), "licenses")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels that are not held out."""
    docs = _table(spark, data_dir, "documents")
    network = quality.train(docs, _table(spark, data_dir, "labels").where(~held_out()))
    return quality.score_quality(docs, network, keep=["doc_id"]).select("row.doc_id", "score").select(
        "doc_id", held_out().alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    )


def source_divergence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set them off."""
    return source_divergence.source_divergence(_table(spark, data_dir, "documents"))
