"""Streaming ingest of landed feed pages into a current-version table per URL.

Pages arrive as files in any order and may be re-delivered. The query keeps,
per (provider, url), the page with the latest fetched_at (ties: highest
page_id) and the number of distinct page ids seen. Both live in Structured
Streaming state: ``dropDuplicates`` on (provider, url, page_id) makes a
re-delivered page count once, and a ``max_by`` aggregate picks the current
version, so a late (older) page never replaces a newer one. Progress and state
are in the checkpoint, so a restart resumes without loss or double counting.

The sink is an upsert table written by ``foreachBatch``. URLs are dealt into
buckets by their hash, and each micro-batch merges its changed URLs into their
buckets, which it writes anew under ``batch=<id>``. The latest finished version
of a bucket holds all its URLs, so a read touches each URL once, however many
batches there were. A batch that is repeated after a stop starts from the
versions before it and replaces its own. Older versions stay until the owner of
the table removes them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..session import cut_lineage
from ..sources.sinks import paths_like

KEY = ["provider", "url"]
OUTPUT_COLUMNS = ["provider", "url", "page_id", "feed", "region", "snapshot_date", "fetched_at", "body_length",
                  "versions"]
ROW_SCHEMA = ("provider string, url string, page_id long, feed string, region string, snapshot_date date, "
              "fetched_at timestamp, body_length int, versions long")
BUCKETS = 16


def current_versions(stream: DataFrame) -> DataFrame:
    """The stateful plan: one row per (provider, url) with its current version and version count."""
    slim = stream.select("page_id", "provider", "feed", "region", "snapshot_date", "fetched_at", "url",
                         F.length("body").alias("body_length"))
    unique = slim.dropDuplicates(["provider", "url", "page_id"])
    latest = F.max_by(F.struct("page_id", "feed", "region", "snapshot_date", "fetched_at", "body_length"),
                      F.struct("fetched_at", "page_id"))
    agg = unique.groupBy(*KEY).agg(latest.alias("v"), F.count(F.lit(1)).alias("versions"))
    return agg.select(*KEY, "v.page_id", "v.feed", "v.region", "v.snapshot_date", "v.fetched_at", "v.body_length",
                      "versions")


def latest_buckets(spark: SparkSession, table_path: str, before: int | None = None) -> dict[int, str]:
    """The path of each bucket's latest version, of the finished batches ``before`` a given one."""
    finished = {path.split("/")[-2] for path in paths_like(spark, table_path, "batch=*/_SUCCESS")}
    latest: dict[int, tuple[int, str]] = {}
    for path in paths_like(spark, table_path, "batch=*/bucket=*"):
        folder, bucket = path.split("/")[-2:]
        batch, number = int(folder.removeprefix("batch=")), int(bucket.removeprefix("bucket="))
        if folder in finished and (before is None or batch < before):
            latest[number] = max(latest.get(number, (-1, "")), (batch, path))
    return {number: path for number, (_, path) in latest.items()}


def _upsert(table_path: str, buckets: int):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = cut_lineage(batch.withColumn("bucket", F.pmod(F.xxhash64(*KEY), F.lit(buckets)).cast("int")), "changed-urls")
        touched = {r.bucket for r in changed.select("bucket").distinct().collect()}
        kept = [path for number, path in latest_buckets(spark, table_path, batch_id).items() if number in touched]
        if kept:
            stored = spark.read.schema(changed.schema).option("basePath", table_path).parquet(*kept).select(*changed.columns)
            changed = changed.union(stored.join(changed.select(*KEY), KEY, "left_anti").select(*changed.columns))
        changed.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(
            os.path.join(table_path, f"batch={batch_id}"))

    return write_batch


def start_ingest(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str, schema,
                 file_glob: str = "*.parquet", files_per_trigger: int = 1000,
                 available_now: bool = True, buckets: int = BUCKETS) -> StreamingQuery:
    """Start the ingest of the Parquet page files in ``source_dir`` matching ``file_glob`` into ``table_path``.

    A batch rewrites the buckets that it changes, so tables of many URLs want many ``buckets``. Their number must
    stay the same for a table.
    """
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
              .option("pathGlobFilter", file_glob).parquet(source_dir))
    writer = (current_versions(stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(_upsert(table_path, buckets)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """The upsert table as of its latest batch: one row per (provider, url)."""
    paths = latest_buckets(spark, table_path).values()
    if not paths:
        return spark.createDataFrame([], ROW_SCHEMA)
    return spark.read.schema(ROW_SCHEMA).parquet(*paths).select(*OUTPUT_COLUMNS)


# The end state of the ingest in plain SQL over the feed page table, for cross-checking the streaming plan.
CURRENT_VERSIONS_SQL = """
SELECT provider, url, arg_max(page_id, (fetched_at, page_id)) AS page_id, arg_max(feed, (fetched_at, page_id)) AS feed,
       arg_max(region, (fetched_at, page_id)) AS region, arg_max(snapshot_date, (fetched_at, page_id)) AS snapshot_date,
       max(fetched_at) AS fetched_at, arg_max(length(body), (fetched_at, page_id)) AS body_length,
       count(DISTINCT page_id) AS versions
FROM feed_pages GROUP BY provider, url
"""
