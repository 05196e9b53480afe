"""Job discovery. A job is a public function in a job module that takes ``spark`` first and returns a DataFrame."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from starloom import plans, streaming

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs() -> Jobs:
    modules = (
        importlib.import_module(f"{package.__name__}.{module_info.name}")
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(package.__path__)
        if module_info.name != "runner"
    )
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def get_module_jobs(module: ModuleType) -> Jobs:
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__["return"] == "DataFrame"
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }
