"""New columns that are computed from Arrow batches, beside all columns that a table has."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankflow.llm import text_arrays


def add_columns(rows: DataFrame, inputs: list[Column], added: Mapping[str, T.DataType], compute: Callable[[list[pa.Array]], list[pa.Array]], size: int = text_arrays.SLICE_BYTES) -> DataFrame:
    """Call ``compute`` with the arrays of ``inputs``, and add the arrays it returns as columns.

    The first input is a text; a call gets at most ``size`` bytes of it, or one
    row.  Columns that have the name of an added one are replaced.
    """
    kept = [c for c in rows.columns if c not in added]
    width = len(kept)
    # numbered names can't clash, whatever the table's columns are called
    plain = rows.select([F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)] + [c.alias(f"c{width + i}") for i, c in enumerate(inputs)])
    schema = T.StructType([T.StructField(f"c{i}", rows.schema[c].dataType) for i, c in enumerate(kept)])
    for i, kind in enumerate(added.values()):
        schema.add(f"c{width + i}", kind)

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_arrays.slices(batches, f"c{width}", size):
            columns = batch.columns[:width] + compute(batch.columns[width:])
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return plain.mapInArrow(step, schema).toDF(*kept, *added)
