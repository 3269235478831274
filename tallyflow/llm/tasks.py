"""Helpers for applying vectorized functions to a task's Arrow batches in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyflow.llm.arrays import chunk_slices
from tallyflow.llm.frames import KEY

# One Arrow array, NumPy array or list per column, in schema order.
Columns = Sequence
Step = Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]]


def map_rows(step: Step, schema: str, text: Column, **extra_cols: Column) -> Column:
    """Apply `step` as an Arrow UDF returning a struct. It must yield one row per input row."""
    output_schema = arrow_schema(schema)

    def apply_step(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in step(
            _iter_chunks(map(pa.RecordBatch.from_struct_array, structs))
        ):
            yield record_batch(columns, output_schema).to_struct_array()

    inputs = (
        column.alias(name) for name, column in {"text": text, **extra_cols}.items()
    )
    return F.arrow_udf(apply_step, StructType.fromDDL(schema))(F.struct(*inputs))


def flat_map(df: DataFrame, step: Step, schema: str) -> DataFrame:
    """Apply `step` to chunks of `df`, producing any number of rows. Requires a `text` column."""
    output_schema = arrow_schema(schema)

    def apply_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in step(_iter_chunks(batches)):
            yield record_batch(columns, output_schema)

    return df.mapInArrow(apply_step, schema)


def make_chunk_step(func: Callable[..., Columns], *args) -> Step:
    """Create a stateless step that calls `func(chunk, *args)` on each chunk."""
    return lambda batches: (func(batch, *args) for batch in batches)


def keys_at(batch: pa.RecordBatch, row_indices: np.ndarray) -> list[pa.Array]:
    """Return the key columns at the given row indices."""
    return [batch[name].take(row_indices) for name in KEY]


def rows_to_columns(rows: Sequence[tuple], n_columns: int) -> Columns:
    """Transpose row tuples into `n_columns` columns."""
    return list(zip(*rows)) or [()] * n_columns


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema. Needs a SparkSession, so call it on the driver."""
    return to_arrow_schema(StructType.fromDDL(schema))


def record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch[chunk_slice] for chunk_slice in chunk_slices(batch["text"]))
    # Python workers are reused across tasks, so release memory before the next operator runs.
    pa.default_memory_pool().release_unused()
