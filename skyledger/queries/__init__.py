"""Jobs and reports, each exposed as a `(spark, data_dir)` function over a dataset folder.

The dataset is read-only. Jobs that write output use a new folder under `spark.checkpoint.dir`
and return the data written there. Where a result can be reproduced exactly, a `..._SQL` constant
next to the function holds the equivalent DuckDB query, and the tests compare the two.
Date-dependent queries also take `today`.
"""

import datetime
import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_queries_by_name() -> dict[str, Query]:
    """Discover this package's public query functions by signature and return them by name."""
    base_signature = {"spark": SparkSession, "data_dir": str, "return": DataFrame}
    query_signatures = base_signature, base_signature | {"today": datetime.date}
    modules = [
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and inspect.get_annotations(function) in query_signatures
    }
