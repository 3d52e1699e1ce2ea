"""Input tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; projections and filters push down to the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")

