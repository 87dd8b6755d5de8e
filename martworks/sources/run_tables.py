"""Tables that grow run by run, stored as what each run changed.

A load writes each of its tables once per run, into ``<root>/<table>/run=<instant>``:

* a ``WHOLE`` table holds all its rows in each run's folder;
* an ``APPENDED`` table is the rows of all runs together;
* an ``UPSERTED`` table is the newest row of each key over all runs.

So a small change writes few rows, no file is ever overwritten by a later run, and
every table can be read as it stood after any run.  The first run and every
``compact_every``-th after it write appended and upserted tables in full, and
readers start from there.

The load log is written last.  It names each loaded table with its newest run and
the run from which its rows count, so readers see finished runs only, and a
stopped run is done again.  ``current_sql`` gives a table as a query over the log:
a view on it, defined once, shows every later load.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martworks import schemas
from martworks.functions.timeparse import ntz_literal
from martworks.sources.tables import path_exists, read_table, write_table

WHOLE, APPENDED, UPSERTED = "whole", "appended", "upserted"
COMPACT_EVERY = 32
LOG_TABLE = "load_log"
RUN_LOG = schemas.struct(*[(f.name, f.dataType) for f in schemas.LOAD_LOG.fields], ("run", schemas.STR), ("since", schemas.STR))


class Stored(NamedTuple):
    """A table's columns, what a run's folder holds of it, and the columns that name a row of an upserted table."""

    schema: T.StructType
    kind: str = WHOLE
    keys: tuple[str, ...] = ("id",)


def run_name(run_ts: dt.datetime) -> str:
    return run_ts.strftime("%Y%m%dT%H%M%S%f")


def newest_rows(changes: DataFrame, keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """Of several rows with one key the one written last, by ``run``."""
    others = [c for c in changes.columns if c not in (*keys, "run")]
    return changes.groupBy(*keys).agg(F.max_by(F.struct(*others), "run").alias("r")).select(*keys, "r.*")


class RunTables:
    """Reads and writes the tables under one root."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, Stored], compact_every: int = COMPACT_EVERY):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = tables
        self.compact_every = compact_every
        self._in_full = True
        # per table and run, the run from which the table's rows count: logged runs, and what the present one has written
        self._since: dict[str, dict[dt.datetime, str]] = {}
        for row in self._log_rows().collect():
            self._since.setdefault(row.table_name, {})[row.update_dt] = row.since

    def _log_rows(self) -> DataFrame:
        if not path_exists(self.spark, self.path(LOG_TABLE)):
            return self.spark.createDataFrame([], RUN_LOG)
        return read_table(self.spark, self.path(LOG_TABLE), RUN_LOG)

    def path(self, table: str, run_ts: dt.datetime | None = None) -> str:
        return f"{self.root}/{table}" + (f"/run={run_name(run_ts)}" if run_ts else "")

    def load_log(self) -> DataFrame:
        """One row per loaded table and run."""
        return self._log_rows().select(*schemas.LOAD_LOG.fieldNames())

    def logged_runs(self) -> list[dt.datetime]:
        """Times of the finished runs, ascending."""
        return sorted(r.update_dt for r in self._log_rows().select("update_dt").distinct().collect())

    def last_run(self) -> dt.datetime | None:
        return max(self.logged_runs(), default=None)

    def loaded(self, table: str, run_ts: dt.datetime) -> bool:
        """Whether run ``run_ts`` has written ``table``."""
        return run_ts in self._since.get(table, {})

    def start_run(self, prev: dt.datetime | None) -> None:
        """Settle whether the run that follows ``prev`` writes its tables in full."""
        runs = {r for of_table in self._since.values() for r in of_table if prev and r <= prev}
        self._in_full = len(runs) % self.compact_every == 0

    def _extent(self, table: str, run_ts: dt.datetime | None) -> tuple[str, str] | None:
        """The first and the last run whose rows make up ``table`` after ``run_ts``."""
        last = max((r for r in self._since.get(table, {}) if run_ts and r <= run_ts), default=None)
        return last and (self._since[table][last], run_name(last))

    def _all_rows(self, table: str) -> DataFrame:
        schema = T.StructType([*self.tables[table].schema.fields, T.StructField("run", T.StringType())])
        if table not in self._since:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(table))

    def changes(self, table: str, run_ts: dt.datetime | None) -> DataFrame:
        """The stored rows that make up ``table`` after ``run_ts``, with the ``run`` that wrote each."""
        extent = self._extent(table, run_ts)
        return self._all_rows(table).filter(F.col("run").between(*extent) if extent else F.lit(False))

    def read(self, table: str, run_ts: dt.datetime | None) -> DataFrame:
        """The table as it stood after run ``run_ts``; empty before the first run."""
        rows, extent = self.changes(table, run_ts), self._extent(table, run_ts)
        schema, kind, keys = self.tables[table]
        if kind == UPSERTED and extent and extent[0] != extent[1]:
            rows = newest_rows(rows, keys)
        return rows.select(*schema.fieldNames())

    def current(self, table: str) -> DataFrame:
        return self.read(table, self.last_run())

    def history(self, table: str) -> DataFrame:
        """The rows that each finished run wrote of a whole table."""
        last = self.last_run()
        return self._all_rows(table).filter(F.col("run") <= run_name(last) if last else F.lit(False)).drop("run")

    def write(self, table: str, rows: DataFrame, run_ts: dt.datetime, prev: dt.datetime | None, replace: bool = False) -> None:
        """Write what run ``run_ts`` changes of ``table``: all its rows, new rows, or new rows of some keys.

        With ``replace`` the rows are the whole table, whatever its kind: others leave it.
        """
        schema, kind, keys = self.tables[table]
        rows, run = rows.select(*schema.fieldNames()), run_name(run_ts)
        earlier = self._extent(table, prev)
        replace = replace or kind == WHOLE
        in_full = replace or self._in_full or not earlier
        if in_full and earlier and not replace:
            rows = self.changes(table, prev).unionByName(rows.withColumn("run", F.lit(run)))
            rows = newest_rows(rows, keys) if kind == UPSERTED else rows.drop("run")
        write_table(rows, self.path(table, run_ts))
        self._since.setdefault(table, {})[run_ts] = run if in_full else earlier[0]

    def finish_run(self, run_ts: dt.datetime, tables: list[str]) -> None:
        """Log ``tables`` as loaded by this run, which makes their rows visible."""
        entries = [F.struct(F.lit(t).alias("table_name"), ntz_literal(run_ts).alias("update_dt"), F.lit(run_name(run_ts)).alias("run"),
                            F.lit(self._since[t][run_ts]).alias("since")) for t in tables]
        write_table(self.spark.range(1).select(F.inline(F.array(*entries))), self.path(LOG_TABLE), mode="append")

    def run_numbers(self) -> DataFrame:
        """The finished runs, numbered from 0: ``run_at``, ``run`` and ``number``."""
        runs = [(r.strftime("%Y-%m-%d %H:%M:%S.%f"), run_name(r), i) for i, r in enumerate(self.logged_runs())]
        rows = self.spark.createDataFrame(runs, "run_at string, run string, number int")
        return rows.withColumn("run_at", F.col("run_at").cast("timestamp_ntz"))

    def spans(self, table: str) -> DataFrame:
        """Every stored row with the numbers of the runs after which it is in the table: ``from_run`` up to, not including, ``to_run``.

        One pass over the stored rows shows the table after each run, however many there are.
        """
        schema, kind, keys = self.tables[table]
        runs = self.logged_runs()
        full = [i for i, r in enumerate(runs) if self._since.get(table, {}).get(r) == run_name(r)]
        ends = [(run_name(r), i, min((f for f in full if f > i), default=len(runs))) for i, r in enumerate(runs)]
        # one row per run
        rows = self._all_rows(table).join(F.broadcast(self.spark.createDataFrame(ends, "run string, from_run int, to_run int")), "run")
        if kind == UPSERTED:
            following = F.lead("from_run").over(Window.partitionBy(*keys).orderBy("from_run"))
            rows = rows.withColumn("to_run", F.least(following, "to_run"))
        return rows.drop("run")

    def current_sql(self, table: str) -> str:
        """A query for the table as it stands whenever the query runs; every table must have been written once."""
        schema, kind, keys = self.tables[table]
        log = f"FROM parquet.`{self.path(LOG_TABLE)}` WHERE table_name = '{table}'"
        rows = (f"parquet.`{self.path(table)}` WHERE run >= (SELECT max(since) {log}) AND run <= (SELECT max(run) {log})")
        columns = ", ".join(schema.fieldNames())
        if kind != UPSERTED:
            return f"SELECT {columns} FROM {rows}"
        key, others = ", ".join(keys), ", ".join(c for c in schema.fieldNames() if c not in keys)
        return f"SELECT {columns} FROM (SELECT {key}, r.* FROM (SELECT {key}, max_by(struct({others}), run) AS r FROM {rows} GROUP BY {key}))"


def define_view(spark: SparkSession, name: str, query: str) -> None:
    """Publish ``query`` as a view whose tables are looked up again each time it is read."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
