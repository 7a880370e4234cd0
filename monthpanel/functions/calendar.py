"""Calendar expressions shared by every feature job.

A feature month M is summarised into the report month R = last day of M + 1
(the output key ``report_next_end``).  Months are handled as integer indices
``year * 12 + month - 1`` so that window frames and explodes work on plain
integers, and every date is rebuilt from an index with ``last_day`` -- never by
adding months to a month-end date, which would not snap to the month end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feature months covered by the pipeline: January to December 2022, so report
# months run from 2022-02-28 to 2023-01-31.
FIRST_FEATURE_MONTH = "2022-01"
LAST_FEATURE_MONTH = "2022-12"
# Start of observation, the origin of the purchase-rate divisor.
OBSERVATION_START = "2022-01-01"


def month_index_of(text: str) -> int:
    """'YYYY-MM' or a date string -> month index."""
    d = dt.date.fromisoformat(text[:7] + "-01")
    return d.year * 12 + d.month - 1


def month_index(c: Column) -> Column:
    """Month index of a date or timestamp column."""
    return F.year(c) * 12 + F.month(c) - 1


def month_start(idx: Column) -> Column:
    """First day of the month with index ``idx``."""
    return F.make_date(F.floor(idx / 12).cast("int"), (F.pmod(idx, F.lit(12)) + 1).cast("int"), F.lit(1))


def month_end(idx: Column) -> Column:
    """Last day of the month with index ``idx``."""
    return F.last_day(month_start(idx))


def report_month(idx: Column) -> Column:
    """R for feature month ``idx``: the last day of the following month."""
    return month_end(idx + 1)


def report_month_of_time(t: Column) -> Column:
    """R of an event: last day of the calendar month after the event's month."""
    return report_month(month_index(t))


def feature_month_of_report(r: Column) -> Column:
    """Feature-month index M of a report month R."""
    return month_index(r) - 1


def lit_date(text: str) -> Column:
    """A date literal from ISO text."""
    return F.lit(dt.date.fromisoformat(text))
