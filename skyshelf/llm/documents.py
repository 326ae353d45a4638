"""The ``documents`` table and the key that tells its rows apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "documents"))


def text_or_empty(text: str = "text") -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def text_key(text: str = "text") -> Column:
    """Tells rows with the same ``doc_id`` and different texts apart."""
    return F.xxhash64(text_or_empty(text))


def free_name(rows: DataFrame, name: str) -> str:
    """The name, with underscores added until no column of ``rows`` has it."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name
