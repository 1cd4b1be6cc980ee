"""Running a function over the texts of a table, with other columns along."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.llm.words import bounded_slices


def map_texts(
    docs: DataFrame, compute: Callable[[pa.RecordBatch], list[pa.Array]], results: str, keep: list[str] | None = None,
    inputs: list[str] | None = None,
) -> DataFrame:
    """Column ``row`` with the ``keep`` columns of each row (by default all of
    them) in a struct, and the columns ``results`` (a DDL string) beside it.

    ``compute`` gets Arrow batches of bounded size with ``text`` and the
    ``inputs`` columns, and returns one array per result. The struct keeps the
    caller's column names apart from those of the results.
    """
    row = F.struct("*") if keep is None else F.struct(*[F.col(c) for c in keep])
    # A text that the row holds anyway is not sent to Python twice.
    packed = docs.select(row.alias("row"), *([] if keep is None else ["text"]), *(inputs or []))
    schema = StructType([packed.schema["row"], *StructType.fromDDL(results)])
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if keep is None:
            batches = (batch.append_column("text", batch.column("row").field("text")) for batch in batches)
        for batch in bounded_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("row"), *compute(batch)], names)

    return packed.mapInArrow(run, schema)
