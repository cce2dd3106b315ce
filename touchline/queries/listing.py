"""Query discovery by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from touchline.queries import (
    bronze,
    competitions,
    features,
    form,
    models,
    quality,
    silver,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            bronze,
            silver,
            features,
            form,
            competitions,
            quality,
            streams,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
