"""Named queries over a data directory. Every public query function takes ``(spark, data_dir)``.

The directory contains the Parquet tables listed in ``nextoffer.sources.tables``. Results have flat
schemas, with arrays serialized as compact JSON. A query that runs a job passes it a unique output
directory on shared storage and returns the job's output.

Where a result can be expressed in SQL, a ``*_SQL`` constant next to the function provides a simple
DuckDB reference query over views named after the tables. The tests compare the two results; Spark
never runs the reference SQL.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return all public query functions in this package, keyed by name."""
    module_names = [
        info.name for info in pkgutil.iter_modules(__path__) if info.name != "inputs"
    ]
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in module_names
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
