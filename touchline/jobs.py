"""Registry of the library's jobs, keyed by name.

A job is a public function that takes a SparkSession and an input root and returns a DataFrame. Any
additional parameters must have defaults.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

JOB_PACKAGES = ("plans", "quality", "reports", "models", "streaming", "recipes")


@cache
def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"touchline.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name)).values()
            jobs |= {
                job.__name__: job for job in members if _is_job(job, module_info.name)
            }
    return jobs


def _is_job(member: object, module_name: str) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__ == module_name
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "input_root"]
    )
