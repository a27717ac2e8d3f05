"""Conversions between Spark's Arrow record batches and flat NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from clinimart.llm.arrays import lengths_to_offsets, run_start_mask, concat_ranges

# Approximate amount of text a task processes at a time. A single longer text is never split.
SLICE_BYTES = 2 << 20
BATCH_BYTES = 4 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB instead of Spark's default 64 MB, unless already configured.

    Several copies of each batch are held off-heap on the executor. The setting is not restored,
    because evaluation is lazy and Spark reads it at execution time.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def slices(values: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Return contiguous slices of about ``limit`` bytes each for a string or binary array."""
    starts = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())[:-1]
    boundaries = [
        *np.flatnonzero(run_start_mask(starts // limit)).tolist(),
        len(values),
    ]
    return [slice(start, end) for start, end in pairwise(boundaries)]


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch[column], limit):
            yield batch[rows]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply ``func`` to a text column in slices as an Arrow UDF, treating nulls as empty."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in slices(texts) or [slice(0)]]
        )

    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply_in_slices, return_type)(
        make_valid_utf8(coalesce(text, lit("")))
    )


def combine_chunks(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def to_numpy(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return combine_chunks(values).to_numpy(zero_copy_only=False)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of non-null string or binary values."""
    values = combine_chunks(values.cast(pa.large_binary()))
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements and offsets of a list array, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        to_numpy(lists.value_lengths().fill_null(0))
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert each segment of a flat array to one binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def excerpts(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Extract possibly overlapping ranges of a flat array as binary values."""
    return to_binary_array(
        data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
