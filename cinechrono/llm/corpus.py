"""Reading the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """``<folder>/<name>.parquet`` with the columns and types its files have."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
