"""Helpers for applying NumPy functions to Arrow batches in chunks of bounded size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

Columns = Mapping[str, Any]
Value = TypeVar("Value")

BATCH_BYTES = 4 << 20


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of rows whose ``data`` column holds about ``chunk_bytes``, or one oversized text."""
    return flat_map_texts(df, lambda chunk: [func(chunk)], schema, chunk_bytes)


def flat_map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    chunk_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Like ``map_texts``, but ``func`` may yield multiple output batches per chunk."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _iter_batch_slices(batch["data"], chunk_bytes):
                for columns in func(batch[row_slice]):
                    yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def make_text_udf(
    func: Callable[..., Sequence[Any]], return_type: str, chunk_bytes: int = BATCH_BYTES
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF. It takes an array of texts and any extra arrays and returns one value per text."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        slices = _iter_batch_slices(columns[0], chunk_bytes)
        results = [
            pa.array(func(*(column[row_slice] for column in columns)), arrow_type)
            for row_slice in slices
        ]
        return pa.concat_arrays(results) if results else pa.array([], arrow_type)

    return arrow_udf(process_batch, data_type)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
    chunk_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of about ``chunk_bytes`` that contain whole groups, passing the group boundaries too.

    This avoids the per-group call overhead of a grouped map. Keys must be numeric and non-null, and the caller is
    responsible for bounding the group size.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, keys):
            bounds = _group_bounds(batch, keys)
            chunk_rows = max(1, chunk_bytes * batch.num_rows // batch.nbytes)
            for start, end in pairwise(run_bounds(bounds[:-1] // chunk_rows)):
                chunk = batch[bounds[start] : bounds[end]]
                yield pa.RecordBatch.from_pydict(
                    func(chunk, bounds[start : end + 1] - bounds[start]), arrow_schema
                )

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def share(spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast a model of bounded size together with its code, so executors don't need this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def take_columns(
    batch: pa.RecordBatch, names: Iterable[str], indices: np.ndarray
) -> dict[str, pa.Array]:
    """Return the values of the named columns at the given row indices."""
    return {name: batch[name].take(indices) for name in names}


def build_struct_lists(
    fields: Columns, parent_indices: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Build one list of structs per row from field arrays. ``parent_indices`` must be sorted in ascending order."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_rows + 1)), structs
    )


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given sizes, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the array length."""
    if len(values) == 0:
        return np.zeros(1, np.int64)
    return np.concatenate(
        ([0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)])
    )


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the given ranges into two arrays: each element's range index and its value."""
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return range_indices, np.arange(len(range_indices)) + np.repeat(
        starts - sizes_to_offsets(sizes)[:-1], sizes
    )


class _PickleByValue:
    """Wrapper that unpickles as the wrapped value. The broadcast pickler would only store its class by reference."""

    def __init__(self, value: Any) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple[Callable[[bytes], Any], tuple[bytes]]:
        return pickle.loads, (self._pickled,)


def _iter_batch_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    for start, end in pairwise(run_bounds(offsets // chunk_bytes)):
        yield slice(start, end)
        # Python workers are reused across tasks, and Arrow's allocator would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()


def _group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    return np.unique(
        np.concatenate([run_bounds(batch[key].to_numpy()) for key in keys])
    )


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no group is split, carrying each batch's last group over to the next batch."""
    carryover: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*carryover, batch])
        last_group_start = _group_bounds(batch, keys)[-2]
        carryover = [batch[last_group_start:]]
        if last_group_start:
            yield batch[:last_group_start]
    yield from carryover
