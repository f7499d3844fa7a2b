"""Date arithmetic."""

from __future__ import annotations

import calendar
import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def age_on(birth_date: Column, as_of: datetime.date) -> Column:
    """Age in completed years on ``as_of``.

    The difference in years, less one when the birthday in ``as_of``'s year is still to come.
    A 29 February birthday falls on 1 March in other years. Null birth dates give null.
    The as-of date is a literal, so its parts fold to constants.
    """
    as_of_md = as_of.month * 100 + as_of.day
    birth_md = F.month(birth_date) * 100 + F.dayofmonth(birth_date)
    if not calendar.isleap(as_of.year):
        birth_md = F.when(birth_md == 229, F.lit(301)).otherwise(birth_md)
    years = F.lit(as_of.year) - F.year(birth_date)
    return (years - F.when(birth_md > F.lit(as_of_md), 1).otherwise(0)).cast("int")
