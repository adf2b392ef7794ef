"""Limit a Python worker's memory usage to what its current operator needs.

Spark reuses workers across jobs. Without cleanup, a tokenizer and its word cache would stay in memory indefinitely, on
top of the working arrays of every later operator.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa

_clear_caches: list[Callable[[], None]] = []


def operator_cache(maxsize: int) -> Callable[[Callable], Callable]:
    """Like ``lru_cache``, but cleared when the worker switches to another operator."""

    def decorator(func: Callable) -> Callable:
        cached_func = lru_cache(maxsize)(func)
        _clear_caches.append(cached_func.cache_clear)
        return cached_func

    return decorator


def as_operator(func: Callable) -> Callable:
    """Wrap a task function to first release memory held by other operators. Each module counts as one operator."""
    operator = getattr(func, "func", func).__module__

    def wrapper(*args):
        _switch_operator(operator)
        return func(*args)

    return wrapper


@lru_cache(maxsize=1)
def _switch_operator(operator: str) -> None:
    """Clear operator caches and release unused Arrow memory. Memoized, so it runs only when the operator changes."""
    for clear_cache in _clear_caches:
        clear_cache()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
