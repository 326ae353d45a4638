"""Readers for the landed Parquet tables.

Each reader takes the folder holding the tables; nothing here names a fixed
location. Parquet keeps its own schema, so column pruning and filter pushdown
reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..schema import STORED_COLUMNS


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def read_catalog(spark: SparkSession, base_dir: str, name: str = "instance_catalog") -> DataFrame:
    """The stored catalog: scope, the 27 columns and the shared-family flag, in that order."""
    return read_table(spark, base_dir, name).select(*STORED_COLUMNS)


def read_bench_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "bench_scores").select("instance", "benchmark", "value")
