"""Discovery of the plans that run as reports on a directory of source tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from closebook import plans


def available_reports() -> dict[str, Callable[..., DataFrame]]:
    """Find the public ``(spark, data_dir, ...) -> DataFrame`` functions in ``closebook.plans``, keyed by name."""
    reports = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            signature = inspect.signature(function)
            has_report_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
            if (
                has_report_params
                and signature.return_annotation is DataFrame
                and not name.startswith("_")
            ):
                reports[name] = function
    return dict(sorted(reports.items()))
