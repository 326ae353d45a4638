"""Publishing the catalog: the store, the five named views, their description and ad hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import CATALOG_COLUMNS, CLOUDS, SCOPE, SLICE_COLUMNS, STORED_COLUMNS
from ..sources.sinks import read_catalog_store, warn_duplicate_columns, with_comments, write_catalog
from . import views
from .checks import catalog_coverage_report, require_consistent_keys

VIEW_NAMES = ["instances", "instances_family", "instances_accel", "instances_shared", "instances_all"]


def named_views(catalog: DataFrame) -> dict[str, DataFrame]:
    """The five published views over a catalog, each led by cloud, region and snapshot date.

    The comparable and family views then hold the 22 slice columns, the accelerated and shared ones the 27 catalog
    columns, and the view of all rows these 27 and the shared-family flag.
    """
    return {
        "instances": with_comments(views.comparable_instances(catalog)),
        "instances_family": with_comments(views.family_representatives(catalog)),
        "instances_accel": with_comments(views.accelerated_instances(catalog)),
        "instances_shared": with_comments(views.shared_instances(catalog)),
        "instances_all": with_comments(catalog.select(*STORED_COLUMNS)),
    }


def register_views(catalog: DataFrame, per_cloud: bool = True) -> dict[str, DataFrame]:
    """Register the named views as temporary views, the one of all rows also as ``instance_catalog``.

    With ``per_cloud``, each cloud name is also a view of that cloud's comparable slice (22 columns).
    """
    found = named_views(catalog)
    for name, df in found.items():
        df.createOrReplaceTempView(name)
    found["instances_all"].createOrReplaceTempView("instance_catalog")
    if per_cloud:
        for cloud in CLOUDS:
            views.comparable_rows(catalog).where(F.col("cloud") == cloud).select(*SLICE_COLUMNS) \
                .createOrReplaceTempView(cloud)
    return found


def describe_views(spark: SparkSession, catalog: DataFrame) -> DataFrame:
    """One row per (view, column): position from 1, Spark SQL type name and comment."""
    rows = []
    for name, df in named_views(catalog).items():
        for pos, field in enumerate(df.schema.fields, start=1):
            rows.append((name, pos, field.name, field.dataType.simpleString(), field.metadata.get("comment")))
    return spark.createDataFrame(rows, "view string, position int, column_name string, data_type string, "
                                       "comment string")


DEFAULT_SQL = "SELECT * FROM aws"


def ad_hoc_sql(spark: SparkSession, catalog: DataFrame, query: str = DEFAULT_SQL) -> DataFrame:
    """Run user SQL over the published views; warn when output column names repeat."""
    register_views(catalog)
    result = spark.sql(query)
    warn_duplicate_columns(result)
    return result


def store_coverage(stored: DataFrame, path: str) -> None:
    """Write the coverage report of a catalog store beside it."""
    catalog_coverage_report(stored).write.mode("overwrite").parquet(f"{path.rstrip('/')}-coverage")


def publish_catalog(rows: DataFrame, path: str) -> DataFrame:
    """Check keys, write the scopes present in ``rows`` and their coverage report, and return the published all-rows view."""
    require_consistent_keys(rows.select(*SCOPE, *CATALOG_COLUMNS, "is_shared_family"))
    write_catalog(rows, path)
    stored = read_catalog_store(rows.sparkSession, path)
    store_coverage(stored, path)
    return register_views(stored)["instances_all"]


# The published all-rows view in plain SQL over the stored catalog table: every distinct input row.
PUBLISHED_ROWS_SQL = f"SELECT DISTINCT {', '.join(SCOPE + CATALOG_COLUMNS + ['is_shared_family'])} FROM instance_catalog"
