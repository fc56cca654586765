"""Column expressions on times without a zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from `start` to `end`, whatever the session's time zone; null if one is."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (start, end))
    seconds = (b - a).cast("interval second").cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("long")
