"""Registry of named queries. Each takes a session and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from staymart.plans.collection import queries as collection
from staymart.plans.hotels import queries as hotels
from staymart.plans.models import queries as models
from staymart.plans.prices import queries as prices
from staymart.plans.quality import queries as quality
from staymart.plans.star import queries as star
from staymart.plans.steps import queries as steps
from staymart.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (collection, star, quality, prices, hotels, models, streaming, steps)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
