"""Helpers to avoid repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown on a derived column without changing its value.

    The optimizer pushes a filter below a projection by inlining the column's expression, which is
    then re-evaluated for every reference. It cannot do this with the output of a generator.
    Filters on other columns are still pushed down to the scan.
    """
    return F.explode(F.array(expr))
