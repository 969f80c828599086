"""Helpers for running vectorized text processing in Spark tasks, in slices of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from beaconframe.runtime import as_struct
from beaconframe.shipping import ship_package

SLICE_BYTES = 2 * 2**20
# Fixed per-row overhead, which bounds the row count of a slice of very short texts.
_BYTES_PER_ROW = 256

Batches = Iterator[pa.RecordBatch]


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches on row boundaries into slices with about ``SLICE_BYTES`` of ``text`` each."""
    for batch in batches:
        for row_slice in _iter_row_slices(batch["text"]):
            yield batch[row_slice]


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[dict]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts of column name to list, NumPy array or Arrow array."""
    ship_package(df.sparkSession)
    spark_schema = as_struct(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(
                [
                    _to_arrow_array(columns[field.name], field.type)
                    for field in arrow_schema
                ],
                spark_schema.names,
            )

    return df.mapInArrow(process_partition, spark_schema)


def make_text_udf(
    spark: SparkSession, func: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF from ``func(texts, *other_columns)``, which returns one value per text in a slice.

    For a struct return type, ``func`` returns a dict keyed by field name.
    """
    ship_package(spark)
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[row_slice] for column in columns))
            for row_slice in _iter_row_slices(columns[0])
        ]
        return pa.chunked_array(
            [_to_arrow_array(result, arrow_type) for result in results], arrow_type
        ).combine_chunks()

    return F.arrow_udf(apply_in_slices, data_type)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )


def _iter_row_slices(texts: pa.Array) -> Iterator[slice]:
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_ROW
    )
    start = 0
    while start < len(cumulative_bytes):
        limit = (cumulative_bytes[start - 1] if start else 0) + SLICE_BYTES
        stop = max(
            start + 1, int(np.searchsorted(cumulative_bytes, limit, side="right"))
        )
        yield slice(start, stop)
        start = stop


def _to_arrow_array(values, arrow_type: pa.DataType) -> pa.Array:
    """Convert values to an Arrow array of the given type. NaN in a NumPy array becomes null."""
    if isinstance(values, dict):
        fields = list(arrow_type)
        return pa.StructArray.from_arrays(
            [_to_arrow_array(values[field.name], field.type) for field in fields],
            fields=fields,
        )
    if isinstance(values, pa.Array):
        return values.cast(arrow_type)
    return pa.array(values, arrow_type, from_pandas=True)
