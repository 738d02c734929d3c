"""Caching for large column expressions, where building each node requires a JVM call."""

from collections.abc import Callable, Hashable
from functools import cache, wraps

from pyspark.sql.utils import get_active_spark_context


def cache_column_builder[T](build: Callable[..., T]) -> Callable[..., T]:
    """Memoize a column builder by arguments and SparkContext, as Columns are tied to their JVM."""
    cached_build = cache(lambda _, *args: build(*args))

    @wraps(build)
    def wrapper(*args: Hashable) -> T:
        return cached_build(get_active_spark_context(), *args)

    return wrapper
