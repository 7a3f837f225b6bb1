"""Concurrent submission of independent Spark actions."""

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Call ``action`` on each item in a separate thread and return the results keyed by item.

    Running jobs on small tables sequentially leaves most of the cluster idle. If an action fails,
    the others run to completion before its error is raised, so none is interrupted partway.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return {item: future.result() for item, future in zip(items, futures, strict=True)}
