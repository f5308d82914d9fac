"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from personmonth.queries import (
    accounts,
    costs,
    files,
    occupations,
    overhead,
    survey,
    updates,
    wages,
)
from personmonth.queries.steps import combining, reading, selecting, summarizing, values

Query = Callable[[SparkSession, str], DataFrame]

_TOPIC_MODULES = (costs, occupations, wages, survey, accounts, overhead, files, updates)
_STEP_MODULES = (reading, selecting, combining, summarizing, values)

QUERIES: dict[str, Query] = {
    name: function
    for module in (*_TOPIC_MODULES, *_STEP_MODULES)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
