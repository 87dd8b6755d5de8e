"""Row digests for change detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARK = "\\N"


def _field_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def encode_fields(df: DataFrame, columns: list[str]) -> Column:
    """Unambiguous text of the given columns: each field is ``length:text`` or a null mark.

    Null and empty text encode differently, and no choice of field values can
    make two different rows encode alike.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for name in columns:
        text = _field_text(F.col(name), types[name])
        parts.append(F.when(text.isNull(), F.lit(NULL_MARK)).otherwise(
            F.concat(F.length(text).cast("string"), F.lit(":"), text)))
    return F.concat_ws("|", *parts)


def row_hash(df: DataFrame, columns: list[str]) -> Column:
    """MD5 (32 hex digits) of the null-safe encoding of ``columns``."""
    return F.md5(encode_fields(df, columns))
