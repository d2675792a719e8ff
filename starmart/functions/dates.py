"""Date columns: strict ISO parsing, calendar parts and UTC day starts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_date(text: Column | str) -> Column:
    """Date for text that is exactly ``YYYY-MM-DD`` naming a real calendar day.

    Anything else is null: padded or unpadded fields, other separators, a time
    suffix, surrounding spaces, impossible days such as February 30th. The
    length test guards against ``$`` matching before a trailing line break.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(
        (F.length(c) == 10) & c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd")
    )


def order_year(date: Column | str) -> Column:
    return F.year(date).cast("int")


def order_quarter(date: Column | str) -> Column:
    return F.quarter(date).cast("int")


def utc_midnight(date: Column | str) -> Column:
    """The instant at 00:00 UTC of a date, independent of the session time zone."""
    c = F.col(date) if isinstance(date, str) else date
    return F.timestamp_seconds(F.unix_date(c).cast("long") * 86400)
