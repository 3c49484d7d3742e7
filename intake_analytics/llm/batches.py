"""Helpers for running NumPy and tokenizer code over texts on executors, in bounded-size chunks."""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from intake_analytics.llm.rows import text_or_empty

CHUNK_BYTES = 2**20


def text_bytes() -> Column:
    """Cast ``text`` to binary so that even malformed UTF-8 reaches Python unchanged."""
    return text_or_empty().cast("binary").alias("text")


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the end of the last run."""
    if not len(keys):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))


def chunk_slices(sizes: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices whose ``sizes`` sum to less than ``limit`` plus one row."""
    chunk_ids = np.cumsum(sizes.to_numpy(), dtype=np.int64) // limit
    return (slice(start, end) for start, end in pairwise(run_bounds(chunk_ids)))


def map_chunks(
    func: Callable[[Iterator[pa.StructArray]], Iterable[Sequence | pa.Array]],
    schema: str,
    *extra_cols: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a task's rows in chunks, using an Arrow UDF.

    ``func`` takes an iterator of chunks and yields the output values for each chunk. A chunk's
    fields are ``text`` as bytes, followed by ``extra_cols``.
    """
    result_type = to_arrow_type(DataType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_slices(
                pc.binary_length(batch.field("text")), chunk_bytes
            )
        )
        return (pa.array(values, result_type) for values in func(chunks))

    return arrow_udf(process_batches, schema)(struct(text_bytes(), *extra_cols))


def map_texts(func: Callable[..., object], schema: str, *extra_cols: Column) -> Column:
    """Apply ``func`` to each row's text bytes and ``extra_cols`` values."""

    def process_chunks(chunks: Iterator[pa.StructArray]) -> Iterator[list]:
        for chunk in chunks:
            yield list(map(func, *(field.to_pylist() for field in chunk.flatten())))

    return map_chunks(process_chunks, schema, *extra_cols)


def release_memory() -> None:
    """Release freed buffers to the OS; a reused worker would otherwise hold them until it exits."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def pack_arrays(values: np.ndarray, bounds: Sequence[int]) -> pa.Array:
    """Pack each slice into one binary value, which shuffles far faster than one row per number."""
    return pa.array(
        [values[start:end].tobytes() for start, end in pairwise(bounds)], pa.binary()
    )


def unpack_arrays(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack binary values into a single NumPy array, preserving order."""
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)
