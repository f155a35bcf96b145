"""Giving memory back between tasks.

Python workers live on after a task, several to an executor, and keep what they
have freed.  What one operator leaves behind would then be missing to the next.
"""

from __future__ import annotations

import ctypes
import functools
import inspect
from collections.abc import Callable

import pyarrow as pa

#: Groups of rows below this size leave too little behind to be worth the call.
_LEAST_BYTES = 1 << 20


def release() -> None:
    """Return the memory that this process has freed to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def lean(run: Callable) -> Callable:
    """Let a function for ``mapInArrow`` or ``applyInArrow`` release memory when its rows are done."""
    if inspect.isgeneratorfunction(run):
        @functools.wraps(run)
        def mapped(batches):
            yield from run(batches)
            release()
        return mapped

    def measured(*tables):
        found = run(*tables)
        if sum(t.nbytes for t in tables) >= _LEAST_BYTES:
            release()
        return found

    # Spark tells from the number of arguments how it has to call a function.
    return (lambda table: measured(table)) if len(inspect.signature(run).parameters) == 1 else (lambda left, right: measured(left, right))
