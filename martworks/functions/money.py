"""Money arithmetic: exact decimals, rounding halves away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_money(total, places: int = 3) -> Column:
    """Round a decimal total to ``places`` digits, halves away from zero, as decimal(38, places)."""
    c = F.col(total) if isinstance(total, str) else total
    return F.round(c, places).cast(f"decimal(38,{places})")
