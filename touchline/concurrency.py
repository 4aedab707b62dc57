"""Submit independent Spark actions concurrently.

This keeps the cluster utilized while a job waits on straggler tasks. Failures are raised only
after every action has finished, so no writes are in flight when the caller handles the error.
Worker threads inherit the caller's job group and other local properties.
"""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Name = TypeVar("Name")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run all actions concurrently and return their results in input order."""
    return list(
        run_with_dependencies(spark, dict(enumerate(actions)), after={}).values()
    )


def run_with_dependencies(
    spark: SparkSession,
    actions: Mapping[Name, Callable[[], Result]],
    after: Mapping[Name, Iterable[Name]],
) -> dict[Name, Result]:
    """Run each action once its dependencies in ``after`` succeed.

    ``actions`` must be in topological order.
    """

    def run(action: Callable[[], Result], dependencies: list[Future]) -> Result:
        for dependency in dependencies:
            dependency.result()
        return action()

    futures: dict[Name, Future] = {}
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        for name, action in actions.items():
            dependencies = [
                futures[upstream]
                for upstream in after.get(name, ())
                if upstream in actions
            ]
            thread_target = inheritable_thread_target(spark)(run)
            futures[name] = pool.submit(thread_target, action, dependencies)
    return {name: future.result() for name, future in futures.items()}
