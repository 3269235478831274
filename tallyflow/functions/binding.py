"""Let-bindings for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark's subexpression elimination does not apply inside a `when` branch or a lambda.
    The body is interpreted rather than code-generated, so use this only for rarely taken branches.
    """
    return F.get(F.transform(F.array(value), body), 0)
