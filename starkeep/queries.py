"""Query registry, built from the public functions of each package's `queries` module."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from starkeep.plans.dimensions import queries as dimensions
from starkeep.plans.intake import queries as intake
from starkeep.plans.loads import queries as loads
from starkeep.plans.maintenance import queries as maintenance
from starkeep.plans.models import queries as models
from starkeep.plans.quality import queries as quality
from starkeep.plans.reports import queries as reports
from starkeep.plans.steps import queries as steps
from starkeep.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = {
    "Loads": loads,
    "Dimensions": dimensions,
    "Maintenance": maintenance,
    "Intake": intake,
    "Quality": quality,
    "Reports": reports,
    "Models": models,
    "Streams": streams,
    "Single steps": steps,
}


def find_queries() -> dict[str, Query]:
    """Return all queries in the library, keyed by name."""
    return {
        query.__name__: query
        for module in TOPICS.values()
        for query in _get_module_queries(module)
    }


def describe_queries() -> str:
    """Render a Markdown list of the queries and their docstring summaries, grouped by topic."""
    sections = []
    for topic, module in TOPICS.items():
        entries = (
            f"- `{query.__name__}`: {_get_docstring_summary(query)}"
            for query in _get_module_queries(module)
        )
        sections.append(
            "\n".join([f"## {topic}", "", _get_docstring_summary(module), "", *entries])
        )
    return "\n\n".join(sections)


def _get_module_queries(module: ModuleType) -> list[Query]:
    functions = filter(inspect.isfunction, vars(module).values())
    module_functions = (
        func for func in functions if func.__module__ == module.__name__
    )
    return [func for func in module_functions if not func.__name__.startswith("_")]


def _get_docstring_summary(obj: Query | ModuleType) -> str:
    return inspect.getdoc(obj).partition("\n")[0]
