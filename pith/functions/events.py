"""Column expressions over the edge change log.

Timestamps are timezone-naive UTC values, and no expression depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, date_sub, expr, weekday


def rejection_reason() -> Column:
    """Return the reason an event cannot be applied, or null if it is valid."""
    return expr("""CASE WHEN src IS NULL OR dst IS NULL THEN 'missing_endpoint'
                WHEN op IS NULL OR op NOT IN ('add', 'remove') THEN 'unknown_op' END""")


def is_usable() -> Column:
    """Return whether the event adds or removes an edge and both endpoints are non-null."""
    return expr("op IN ('add', 'remove') AND src IS NOT NULL AND dst IS NOT NULL")


def is_addition() -> Column:
    """Return whether the event adds an edge and both endpoints are non-null."""
    return expr("op = 'add' AND src IS NOT NULL AND dst IS NOT NULL")


def is_late() -> Column:
    """Return whether the event was logged more than an hour after its event time."""
    return expr("logged_at > event_time + INTERVAL 1 HOUR")


def event_day() -> Column:
    """Return the date of ``event_time``."""
    return col("event_time").cast("date")


def week_start() -> Column:
    """Return the Monday of the week containing ``event_time``."""
    event_date = event_day()
    return date_sub(event_date, weekday(event_date))
