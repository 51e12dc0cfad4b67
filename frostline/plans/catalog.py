"""Discover jobs and queries by name, for the CLI and for checks that run against all of them."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import walk_packages

from frostline import plans
from frostline.streaming.windows import finish_windows


def discover_entry_points() -> dict[str, Callable]:
    """Return the public functions that take ``spark`` first: jobs, job finalizers and queries."""
    entry_points = {finish_windows.__name__: finish_windows}
    for module in walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            is_local_public = (
                function.__module__ == module.name and not name.startswith("_")
            )
            if is_local_public and _get_parameter_names(function)[:1] == ["spark"]:
                entry_points[name] = function
    return entry_points


def discover_queries() -> dict[str, Callable]:
    """Return the entry points that compute a result from the tables in ``data_dir``."""
    return {
        name: f
        for name, f in discover_entry_points().items()
        if _get_parameter_names(f)[1] == "data_dir"
    }


def _get_parameter_names(function: Callable) -> list[str]:
    return list(inspect.signature(function).parameters)
