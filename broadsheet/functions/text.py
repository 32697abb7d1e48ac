"""Text normalisation used when grouping on free-text attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ad-server event types that are counted; anything else is ignored or quarantined.
EVENT_TYPES = ("impression", "click", "conversion")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


WHITE_SPACE = " \t\n\v\f\r"


def fold(c: Column | str) -> Column:
    """Trim surrounding white space and lower-case; NULL and '' both become NULL."""
    s = F.lower(F.btrim(_c(c), F.lit(WHITE_SPACE)))
    return F.when(s == F.lit(""), F.lit(None).cast("string")).otherwise(s)


def event_type(c: Column | str = "event_type") -> Column:
    """Normalised ad event type: surrounding white space removed, lower-cased."""
    return F.lower(F.btrim(_c(c), F.lit(WHITE_SPACE)))
