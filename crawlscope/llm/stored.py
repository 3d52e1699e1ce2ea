"""Intermediate tables in the shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from crawlscope.session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared scratch folder that nothing uses yet."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Later steps neither compute it again nor depend on lost executors, and the planner
    knows its true size, so that it broadcasts the table only if it is small.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
