"""Named query registry. Each query takes a session and input directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from paytally.audits import queries as audits
from paytally.jobs import queries as jobs
from paytally.models import queries as models
from paytally.operators import queries as steps
from paytally.plans import queries as plans
from paytally.reports import queries as reports
from paytally.streaming import queries as streams

Query = Callable[..., DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (jobs, plans, steps, audits, reports, streams, models)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}


def describe_query(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).splitlines()[0]
