"""Cache large column expressions to avoid rebuilding them for every query and batch."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Columns = TypeVar("Columns")


def reusable(build: Callable[..., Columns]) -> Callable[..., Columns]:
    """Memoize a function that builds column expressions from hashable arguments.

    Each step in building an expression is a Py4J call, and a few hundred of them take longer than
    processing a small batch. Columns are immutable and remain valid for the lifetime of their JVM.
    """
    cached_build = lru_cache(lambda _gateway, *args: build(*args))

    @wraps(build)
    def wrapper(*args: object) -> Columns:
        return cached_build(SparkContext._gateway, *args)

    return wrapper
