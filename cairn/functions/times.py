"""Instants in landed text and their rendering in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DDTHH:MM:SS', optional fraction, then 'Z' or a '+HH:MM' offset.
_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"


def parse_iso_instant(c: Column) -> Column:
    """The instant an ISO-8601 text names, NULL when the text has another form."""
    return F.when(c.rlike(_ISO_INSTANT), c.try_cast("timestamp"))


def utc_text(ts: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Render an instant as UTC wall-clock text, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), fmt)
