"""Keeping Python workers small: they live on after a task, beside the tasks that follow."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa


def release_memory() -> None:
    """Give memory that this process has freed back to the system; its allocators would keep it for later texts."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.pythonapi, "malloc_trim", None)  # of the GNU C library only
    if trim:
        trim(0)


def releasing(task: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """``task`` over the frames of a partition, with its memory released at the end."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from task(frames)
        release_memory()

    return run
