"""Registry of queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from callveil.queries import (
    analysis,
    flows,
    insights,
    intake,
    languages,
    models,
    muting,
    operations,
    redaction,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        intake,
        redaction,
        analysis,
        muting,
        languages,
        flows,
        insights,
        operations,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
