"""Arrow-batched Python functions that Spark evaluates once per row."""

from __future__ import annotations

from pyspark.sql.functions import pandas_udf


def evaluated_once(return_type):
    """Decorator: a pandas UDF marked non-deterministic.

    The conversions are deterministic, but Catalyst would otherwise push a
    filter on one field of the result below the function and evaluate the
    function a second time for the projection; marked this way it runs once
    per row, and a retried task recomputes the same values.
    """

    def wrap(fn):
        return pandas_udf(fn, return_type).asNondeterministic()

    return wrap
