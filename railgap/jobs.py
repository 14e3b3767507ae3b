"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from railgap import plans, streaming

Job = Callable[..., DataFrame]


def _is_job(func: Callable) -> bool:
    """Check for a public function requiring exactly ``spark`` and ``data_dir``.

    Shared ``load_`` helpers have the same signature, so they are excluded by name.
    """
    parameters = inspect.signature(func).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not func.__name__.startswith(
        ("_", "load_")
    )


def discover_jobs() -> dict[str, Job]:
    """Return all jobs in the ``plans`` and ``streaming`` packages, keyed by name."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(member)
    }


def get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]
