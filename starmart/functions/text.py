"""Text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_EMAIL = "unknown@example.com"


def normalize_email(email: Column | str, default: str = DEFAULT_EMAIL) -> Column:
    """Lower-case an address without trimming; a missing one gets ``default``.

    Lower-casing is Unicode case mapping done in the JVM, the same for every
    locale of the executors.
    """
    c = F.col(email) if isinstance(email, str) else email
    # Each character is mapped by itself: sigma regardless of its place in a word, and dotted I to one letter.
    return F.coalesce(F.lower(F.translate(c, "\u0130\u03a3", "i\u03c3")), F.lit(default))


def vip_flag(is_vip: Column | str) -> Column:
    """1 is true, 0 is false, anything else (including null) is null."""
    c = F.col(is_vip) if isinstance(is_vip, str) else is_vip
    return F.when(c == 1, F.lit(True)).when(c == 0, F.lit(False))
