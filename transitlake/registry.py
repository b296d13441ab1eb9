"""Registry of all jobs that run on a data directory, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from transitlake.delays import queries as delay_queries
from transitlake.models import queries as model_queries
from transitlake.plans import queries as warehouse_queries
from transitlake.plans import rehearsals
from transitlake.quality import queries as quality_queries
from transitlake.schedule import queries as schedule_queries
from transitlake.streaming import queries as streaming_queries

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    warehouse_queries,
    rehearsals,
    quality_queries,
    schedule_queries,
    delay_queries,
    model_queries,
    streaming_queries,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
