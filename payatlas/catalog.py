"""Registry of built-in queries by name. Each takes a SparkSession and an input directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from payatlas.analysis import queries as analysis
from payatlas.ingest import queries as ingest
from payatlas.models import queries as models
from payatlas.plans import queries as dashboard
from payatlas.plans import step_queries as steps
from payatlas.quality import queries as quality
from payatlas.streaming import queries as streaming
from payatlas.titles import queries as titles

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (
        dashboard,
        ingest,
        quality,
        titles,
        analysis,
        models,
        streaming,
        steps,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member) and member.__module__ == module.__name__
}
