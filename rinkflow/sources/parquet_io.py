"""Parquet datasets: Snappy output that fully replaces earlier output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str) -> str:
    """Write ``df`` as a Snappy Parquet dataset at ``path``, replacing it.

    Spark writes no index column; row order is not kept. The overwrite
    commits through the output committer, so a failed job leaves no partial
    dataset behind as committed output.
    """
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)
    return path


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Full scan of one Parquet dataset."""
    return spark.read.parquet(path)
