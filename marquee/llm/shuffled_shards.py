"""A random order of all rows, written as shards: an external shuffle in two passes.

The first pass scatters the rows into buckets by a seeded hash, as many as it
takes for a bucket to fit into a task's memory. The second loads one bucket at a
time, shuffles it (numpy's permutation is Fisher and Yates's) and writes it. The
buckets one after another are the new order of the whole table. Shards are equal
stretches of that order, so their row counts differ by one at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType


def write_shuffled_shards(docs: DataFrame, folder: str, shards: int = 16, seed: int = 0, bucket_bytes: int = 32 << 20) -> DataFrame:
    """Write all rows of ``docs`` to a new ``folder`` in a random order.

    Returns the written table: ``row`` (all columns of the row), ``shard`` (0 to
    ``shards`` - 1, a subfolder each) and ``slot``, its place in the shard from
    0. The same rows, ``seed`` and ``bucket_bytes`` give the same order. Reads
    ``doc_id`` and ``text``, of which either may be null or repeated; rows that
    agree in both are scattered together, and a bucket that such rows make too
    large for memory is shuffled in parts.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    buckets = (docs.agg(F.sum(size + 64)).first()[0] or 0) // bucket_bytes + 1
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    bucket = F.pmod(order, F.lit(buckets)).cast("int")
    scattered = docs.select(F.struct("*").alias("row"), order.alias("order"), bucket.alias("bucket"), size.alias("size"))

    def shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        bytes_held = place = 0

        def shuffled() -> Iterator[pa.RecordBatch]:
            nonlocal place
            rows = pa.Table.from_batches(held).sort_by("order")
            draw = np.random.default_rng([seed, rows["bucket"][0].as_py(), place]).permutation(len(rows))
            for part in np.array_split(draw, bytes_held // (4 << 20) + 1):
                out = rows.select(["row", "bucket"]).take(pa.array(part)).combine_chunks()
                places = pa.array(np.arange(place, place + len(part)))
                place += len(part)
                yield from out.append_column("place", places).to_batches()

        for batch in batches:
            held.append(batch)
            bytes_held += batch.column("size").to_numpy().sum()
            if bytes_held > 4 * bucket_bytes:
                yield from shuffled()
                held, bytes_held = [], 0
        if any(batch.num_rows for batch in held):
            yield from shuffled()

    schema = StructType([scattered.schema["row"], StructField("bucket", IntegerType()), StructField("place", LongType())])
    rows = scattered.repartitionById(buckets, "bucket").mapInArrow(shuffle, schema)
    # One row per bucket: where it starts in the order of all rows.
    sizes = scattered.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    starts = sizes.select(
        "bucket",
        F.coalesce(F.sum("n").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("start"),
        F.sum("n").over(Window.partitionBy()).alias("total"),
    )
    at = F.col("start") + F.col("place")
    shard = F.expr(f"((start + place + 1) * {shards} - 1) div total").cast("int")
    (
        rows.join(F.broadcast(starts), "bucket")
        .select("row", shard.alias("shard"), at.alias("at"), "total")
        .select("row", "shard", (F.col("at") - F.expr(f"(shard * total) div {shards}")).alias("slot"))
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard").parquet(folder)
    )
    return spark.read.schema(StructType([scattered.schema["row"], StructField("slot", LongType()), StructField("shard", IntegerType())])).parquet(folder)
