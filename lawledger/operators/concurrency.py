"""Submitting independent Spark actions side by side, so that one's small stages leave no cores idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import wraps
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently[T](
    spark: SparkSession, actions: dict[str, Callable[[], T]]
) -> dict[str, T]:
    """Run the actions in the caller's job group and scratch scope; raise a failure once all have ended."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        started = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in started.items()}


def shared_property[T](compute: Callable[..., T]) -> property:
    """Like `cached_property`, but threads that ask at the same time wait for a single computation."""

    @wraps(compute)
    def get(self) -> T:
        lock, values = vars(self).setdefault(
            f"_shared_{compute.__name__}", (Lock(), [])
        )
        with lock:
            if not values:
                values.append(compute(self))
        return values[0]

    return property(get)
