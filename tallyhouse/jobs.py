"""Job discovery. A job is a public function whose first parameters are ``(spark, folder)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_JOB_PACKAGES = ("plans", "quality", "reports", "planning", "streaming", "learning")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in package and module order."""
    jobs = {}
    for package_name in _JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = inspect.getmembers(
                importlib.import_module(module_info.name), _is_job
            )
            jobs |= {
                name: job for name, job in members if job.__module__ == module_info.name
            }
    return jobs


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "folder"]
