"""Convert rows between Arrow batches and a user-defined Python function within a task.

Values are converted one column at a time. Timestamps appear as naive ``datetime`` values in UTC, and nulls as ``None``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 10_000


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value with the tasks that use them, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def map_partition_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType,
) -> DataFrame:
    """Stream each partition through ``transform`` as plain tuples, holding one batch in memory at a time."""
    arrow_schema = to_arrow_schema(schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in batches for row in zip(*map(_to_values, batch.columns))
        )
        results = iter(transform(rows))
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            columns = zip(zip(*chunk, strict=True), arrow_schema, strict=True)
            yield pa.record_batch(
                [pa.array(values, field.type) for values, field in columns],
                schema=arrow_schema,
            )

    return df.mapInArrow(transform_batches, schema)


def _to_values(column: pa.Array) -> list:
    """Convert an Arrow array to a Python list, using the much faster NumPy path when it is lossless."""
    data_type = column.type
    is_numeric_or_bool = (
        pa.types.is_integer(data_type)
        or pa.types.is_floating(data_type)
        or pa.types.is_boolean(data_type)
    )
    preserves_nulls = (
        pa.types.is_string(data_type)
        or pa.types.is_binary(data_type)
        or pa.types.is_timestamp(data_type)
    )
    if preserves_nulls or (is_numeric_or_bool and not column.null_count):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


register_pickle_by_value(__name__)
