"""Timestamp parsing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted forms of a UTC load time: "yyyy-MM-dd HH:mm:ss", or the ISO form
# "yyyy-MM-ddTHH:mm:ss" with an optional trailing Z.
_LOAD_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}Z?)$"


def parse_utc_time(text: Column) -> Column:
    """Parse a load time written in UTC; null when the text is missing, has
    another shape, or names a time that does not exist."""
    plain = F.regexp_replace(F.regexp_replace(text, "Z$", ""), "T", " ")
    return F.when(
        text.rlike(_LOAD_TIME_SHAPE),
        F.try_to_timestamp(F.concat(plain, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z")),
    )


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch (floor), as bigint."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("bigint")
