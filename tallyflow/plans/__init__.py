"""Built-in plans: functions that take a SparkSession and a log directory and return a DataFrame.

The directory holds one Parquet file or folder per log, such as `text_lines.parquet`; `common` lists
the logs and their schemas. Plans write their output to a new folder under `spark.checkpoint.dir`.
Streaming plans replay a stored log through an application, stopping and restarting it partway.
Each module's `*_sql` counterpart independently defines the expected results in DuckDB SQL for tests.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyflow.plans import (
    accounts,
    balances,
    logs,
    preferences,
    records,
    transactions,
    upserts,
    words,
)


def all_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all plan functions, keyed by name."""
    modules = (
        words,
        preferences,
        transactions,
        balances,
        accounts,
        upserts,
        records,
        logs,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
