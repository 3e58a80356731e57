"""Helpers for running Arrow UDFs on size-bounded text batches and adding the results as columns."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Word delimiters. These are the same characters that ``bytes.split`` splits on.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
SLICE_BYTES = 2 << 20

Kernel = Callable[..., pa.Array]


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    # Single spaces are by far the most common runs, so skipping them is much faster.
    return F.regexp_replace(
        text, rf"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}+|(?<!\x20))", " "
    )


def apply_arrow_kernel(
    make_kernel: Callable[[], Kernel], return_type: pa.DataType, *columns: Column
) -> Column:
    """Apply a function of Arrow arrays to ``columns``. The first must be a text or array column.

    Each task creates its kernel once. The kernel receives about ``SLICE_BYTES`` of text per call,
    or a single longer text, so its memory usage is independent of the session's batch size.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in batches:
            for row_slice in iter_text_slices(batch.field(0)):
                yield kernel(*batch[row_slice].flatten())
            pa.default_memory_pool().release_unused()

    arguments = F.struct(
        *(column.alias(f"_{index}") for index, column in enumerate(columns))
    )
    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter.
    return F.arrow_udf(run, from_arrow_type(return_type)).asNondeterministic()(
        arguments
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the struct's fields as top-level columns, replacing any columns with the same names."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices holding at most ``SLICE_BYTES`` of text, or a single row."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(texts.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_fn(texts).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + SLICE_BYTES, "right")),
        )
        yield slice(start, stop)
        start = stop


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of about ``target_rows`` rows."""
    pending, row_count = [], 0
    for batch in batches:
        pending.append(batch)
        row_count += len(batch)
        if row_count >= target_rows:
            yield pa.Table.from_batches(pending)
            pending, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(pending)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its n + 1 offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes_and_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from concatenated bytes and offsets without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated item, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_element_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent item index and the index within that item for each flattened element."""
    item_idx = np.repeat(np.arange(len(sizes)), sizes)
    return item_idx, np.arange(len(item_idx)) - sizes_to_offsets(sizes)[item_idx]
