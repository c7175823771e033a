"""Registry of the built-in queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from topicmill.plans import (
    clustering,
    features,
    index,
    posts,
    runs,
    search,
    streams,
    text,
    topics,
    vectors,
)


def queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            text,
            posts,
            index,
            runs,
            features,
            vectors,
            search,
            clustering,
            topics,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
