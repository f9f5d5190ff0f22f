"""Concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENCY = 10


def run_concurrently(
    spark: SparkSession, *funcs: Callable[[], Any], at_once: int = _MAX_CONCURRENCY
) -> list:
    """Run `funcs` concurrently to use idle cores and return results in order. Jobs inherit the caller's job group."""
    with ThreadPoolExecutor(min(at_once, _MAX_CONCURRENCY)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Any], Any],
    items: Iterable,
    at_once: int = _MAX_CONCURRENCY,
) -> list:
    """Apply `func` to each item concurrently."""
    return run_concurrently(
        spark, *(partial(func, item) for item in items), at_once=at_once
    )
