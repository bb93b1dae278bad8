"""Statistical column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(a: Column, b: Column) -> Column:
    """Pearson correlation over rows where both values are non-null.

    Null when fewer than two such rows or when either side is constant.
    Built from ``regr_*`` moments with a guarded divide: plain ``corr``
    raises on a constant column under ANSI mode.
    """
    return F.try_divide(F.regr_sxy(b, a), F.sqrt(F.regr_sxx(b, a) * F.regr_syy(b, a)))
