"""The named queries: the functions of a session and a folder in each package's `queries` module."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from punctual.audits import queries as audits
from punctual.models import queries as models
from punctual.plans import queries as plans
from punctual.reports import queries as reports
from punctual.streaming import queries as streaming

type Query = Callable[..., DataFrame]


def _discover_queries(*modules: ModuleType) -> dict[str, Query]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and inspect.getmodule(function) is module
        and not name.startswith("_")
    }


# These only read, from a running warehouse or from a snapshot.
ANALYSES = _discover_queries(audits, reports, models)
# These run a job on a snapshot and write to a scratch folder.
REPLAYS = _discover_queries(plans, streaming)
QUERIES = REPLAYS | ANALYSES
