"""Raw client records through a folder of headed CSV files and back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martworks import schemas
from martworks.session import fresh_folder
from martworks.sources.csv import read_csv, write_csv
from martworks.sources.tables import read_input


def client_csv_round_trip(spark: SparkSession, source_dir: str, path: str | None = None,
                          num_files: int | None = None) -> DataFrame:
    """Write every client record as headed CSV part files, then read the folder back."""
    path = path or fresh_folder(spark, "client-csv")
    write_csv(read_input(spark, source_dir, "client_records"), path, num_files)
    return read_csv(spark, path, schemas.CLIENT_RECORDS)
