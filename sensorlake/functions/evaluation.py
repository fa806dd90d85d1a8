"""Prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expression: Column) -> Column:
    """Wrap an expression so it is evaluated once per row, regardless of downstream references.

    Catalyst's predicate pushdown inlines projected expressions into the filter, once per
    condition. It does not push filters through a generator. Only one such column is allowed
    per projection.
    """
    return explode(array(expression))
