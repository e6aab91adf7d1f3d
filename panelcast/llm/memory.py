"""Utilities that bound Python worker memory usage regardless of input size."""

import ctypes
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.words import run_starts

# Approximate amount of text that a task processes at a time. Bounds its intermediate arrays.
CHUNK_BYTES = 2 * 1024 * 1024


def chunk_batches(
    batches: Iterable[pa.RecordBatch], name: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about ``chunk_bytes`` in column ``name``."""
    release_memory()
    for batch in batches:
        lengths = pc.binary_length(batch[name]).fill_null(0).to_numpy()
        chunk_starts = np.flatnonzero(
            run_starts(np.cumsum(lengths, dtype=np.int64) // chunk_bytes)
        )
        for start, end in zip(chunk_starts, [*chunk_starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
    release_memory()


def release_memory() -> None:
    """Return freed memory to the OS. Otherwise a reused worker stays at its peak memory usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
