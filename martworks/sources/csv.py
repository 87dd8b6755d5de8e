"""Headed UTF-8 CSV folders that keep line breaks, quotes, spaces and nulls.

Quoted fields may hold line breaks, so reads use ``multiLine`` (a file is then
read by one task; parallelism comes from writing many part files).  Writers
keep leading and trailing spaces, and nulls are written as ``\\N`` so that an
empty string stays distinct from a null.  Text that is ``\\N`` itself gets one more
backslash on the way out and loses it on the way in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TEXT = "\\N"
_COMMON = {"header": True, "quote": '"', "escape": '"', "nullValue": NULL_TEXT,
           "encoding": "UTF-8", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def _each_text(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.select(*[change(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else f.name
                       for f in df.schema.fields])


def write_csv(df: DataFrame, path: str, num_files: int | None = None) -> None:
    """Overwrite ``path`` with headed CSV part files (no index column)."""
    if num_files:
        df = df.repartition(num_files)
    df = _each_text(df, lambda c: F.when(c.rlike(r"^\\+N$"), F.concat(F.lit("\\"), c)).otherwise(c))
    (df.write.mode("overwrite").options(**_COMMON)
     .option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV folder with a declared schema; malformed rows fail the read."""
    rows = (spark.read.options(**_COMMON).option("multiLine", True).option("mode", "FAILFAST")
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .schema(schema).csv(path))
    return _each_text(rows, lambda c: F.when(c.rlike(r"^\\\\+N$"), c.substr(F.lit(2), F.length(c))).otherwise(c))
