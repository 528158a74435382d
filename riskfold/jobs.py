"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from riskfold.plans import (
    audit,
    evaluation,
    experiments,
    features,
    fitting,
    ingest,
    preparation,
    reports,
    sampling,
    scoring,
    searches,
    trees,
)
from riskfold.streaming import census, results

JOB_MODULES = (
    ingest,
    preparation,
    features,
    sampling,
    fitting,
    experiments,
    searches,
    scoring,
    evaluation,
    audit,
    reports,
    trees,
    census,
    results,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = discover_jobs(*JOB_MODULES)
