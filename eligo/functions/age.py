"""Customer age by calendar-month difference."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def months_age(dob: Column, as_of: dt.date | str) -> Column:
    """Whole years from ``dob`` to ``as_of``: the month difference
    12*(years) + (months), ignoring days, divided by 12 and truncated toward
    zero.  Someone born 2008-02-14 is 18 on 2026-02-01; a future birth gives 0
    or less; a NULL birth date gives NULL."""
    day = F.lit(str(as_of)).cast("date")
    months = ((F.year(day) - F.year(dob)) * 12 + (F.month(day) - F.month(dob))).cast("bigint")
    # Remainder keeps the dividend's sign, so this truncates toward zero.
    return ((months - months % 12) / 12).cast("bigint")
