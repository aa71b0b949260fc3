"""Utilities for releasing Python worker memory between tasks.

Spark keeps idle workers for reuse, several per core when a plan chains Python operators. Their
allocators retain freed memory, so each worker would otherwise stay at its peak memory usage.
"""

import functools
from collections.abc import Callable, Iterator

import pyarrow as pa


def release_memory() -> None:
    """Release memory freed by Arrow and NumPy to the operating system."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def releasing_memory(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Decorate a ``mapInArrow`` function to call ``release_memory`` after its last batch."""

    @functools.wraps(task)
    def wrapper(*args) -> Iterator:
        yield from task(*args)
        release_memory()

    return wrapper
