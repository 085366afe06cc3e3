"""Read input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterloom.schemas import TABLE_SCHEMAS


def read_files(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet files using the schema of the named input table."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from ``data_dir``."""
    return read_files(spark, f"{data_dir}/{table}.parquet", table)
