"""Match keys for joining people across tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_key(c: Column | str) -> Column:
    """Lowercased, untrimmed text; null and '' become null so that they never match anything."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(F.lower(c.cast("string")), F.lit(""))
