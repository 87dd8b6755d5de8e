"""Strict parsing of transaction timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text: date, a space, time, and an optional fraction of up to six digits.
TRANSACTION_TS_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def parse_transaction_ts(text, strict: bool = True) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS[.ffffff]`` text to a zone-less timestamp (microseconds kept).

    The shape is checked by one regular expression; text of that shape is then
    cast to ``timestamp_ntz``, which involves no time zone.  A null stays null.
    With ``strict`` (the default) any other text, an impossible calendar date
    included, fails the job whatever the session's ANSI setting; otherwise it
    becomes null.
    """
    c = F.col(text) if isinstance(text, str) else text
    shaped = c.rlike(TRANSACTION_TS_TEXT)
    if not strict:
        return F.when(shaped, c.try_cast("timestamp_ntz"))
    parsed = F.when(shaped, c.cast("timestamp_ntz"))
    return F.when(c.isNull() | parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("unparseable transaction_date: "), c))).cast("timestamp_ntz")


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal.

    ``F.lit(datetime)`` converts through the Python process's and the session's
    time zones, which shifts the value when they differ; going through text
    keeps the wall-clock value exactly.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
