"""Handing memory back between stages.

Spark keeps its Python workers for later stages. What an operator has freed
stays with the process unless it is returned, and then counts against the
executor while other operators run.
"""

from __future__ import annotations

import ctypes
import gc

import pyarrow as pa


def release() -> None:
    """Return freed memory to the system where the platform allows it."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)
